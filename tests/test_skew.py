"""A third of all performances on one athlete: joins are split, counts are combined map-side."""

import pytest
from pyspark.sql import functions as F

from tatami.operators import joins
from tatami.operators.meetings import match_sides
from tatami.plans import reports
from tatami.plans.changes import results_by_url
from tatami.sources.tables import Tables

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture()
def skewed_conf(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _skewed_tables(spark, n=30_000):
    """Made-up tables: athlete 1 (a stub) takes every third performance."""
    matches = spark.range(n).select(
        F.col("id"),
        F.lit("2020").alias("year"),
        F.lit("Open").alias("competition"),
        F.when(F.col("id") % 5 == 0, F.lit("Points")).otherwise(F.lit("Armbar")).alias("method"),
        F.lit("F").alias("stage"),
        F.lit("ABS").alias("weight"),
    )
    perf = spark.range(n).select(
        F.col("id").alias("match_id"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 997 + 2).cast("long").alias("athlete_id"),
        F.when(F.col("id") % 2 == 0, F.lit("W")).otherwise(F.lit("L")).alias("result"),
    )
    athletes = spark.range(1, 1000).select(
        F.col("id"),
        F.concat(F.lit("athlete "), F.col("id").cast("string")).alias("name"),
        F.lit("").alias("nickname"),
        F.when(F.col("id") == 1, F.lit("")).otherwise(F.concat(F.lit("https://records.test/?p="), F.col("id").cast("string"))).alias("url"),
    )
    return Tables(athletes, matches, perf)


def test_row_level_join_on_the_hot_athlete_is_salted(spark, skewed_conf):
    t = _skewed_tables(spark)
    assert [r["athlete_id"] for r in joins.hot_keys(t.performance, "athlete_id").collect()] == [1]
    df = joins.athlete_matches(t.athlete, t.performance, t.match)
    assert df.count() == 30_000
    assert df.filter(F.col("athlete_id") == 1).count() == 10_000
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan


def test_hot_keys_are_split_by_their_size(spark):
    """Made-up facts: one key holds half of all rows, one holds 2 %, the others few."""
    facts = spark.range(100_000).select(
        F.when(F.col("id") % 2 == 0, 1).when(F.col("id") % 50 == 1, 2).otherwise(F.col("id") + 3).cast("long").alias("k")
    )
    parts = {r["k"]: r["_parts"] for r in joins.hot_keys(facts, "k", share=0.01).collect()}
    assert parts == {1: 50, 2: 2}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_key_join_equals_a_plain_join(spark, how):
    # Made-up facts: key 7 holds half of the rows, key 8 a quarter (hot, but without a
    # dimension row), key 9 has no dimension row either, one key is null.
    facts = spark.range(4000).select(
        F.when(F.col("id") % 2 == 0, F.lit(7))
        .when(F.col("id") % 4 == 1, F.lit(8))
        .otherwise(F.col("id") % 50)
        .cast("long")
        .alias("k"),
        F.col("id").alias("v"),
    ).union(spark.createDataFrame([(None, -1)], "k LONG, v LONG"))
    dim = spark.createDataFrame(
        [(k, f"d{k}") for k in range(50) if k not in (8, 9)] + [(7, "second row for 7")], "k LONG, d STRING"
    )
    assert sorted(r["k"] for r in joins.hot_keys(facts, "k", share=0.1).collect()) == [7, 8]
    got = joins.hot_key_join(facts, dim, "k", how=how, share=0.1)
    want = facts.join(dim, "k", how)

    def rows(df):
        return sorted((tuple(r) for r in df.select("k", "v", "d").collect()), key=repr)

    assert rows(got) == rows(want)


def test_row_level_join_on_the_hot_athlete_is_split(spark, skewed_conf):
    t = _skewed_tables(spark)
    pm = t.performance.join(t.match.withColumnRenamed("id", "match_id"), "match_id")
    df = pm.join(t.athlete.withColumnRenamed("id", "athlete_id"), "athlete_id")
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "isSkewJoin=true" in plan or "skew=true" in plan


def test_reports_combine_the_hot_athlete_before_the_shuffle(spark, skewed_conf):
    t = _skewed_tables(spark)
    rec = reports.athlete_records(t)
    rows = {r["id"]: r for r in rec.collect()}
    assert 1 not in rows
    want = t.performance.filter(F.col("athlete_id") == 2).count()
    assert rows[2]["total_matches"] == want
    plan = rec._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan


@pytest.mark.parametrize("find", [match_sides, results_by_url])
def test_rows_of_the_hot_athlete_are_split_until_they_are_left_out(spark, skewed_conf, find):
    found = find(_skewed_tables(spark))
    assert found.count() == 20_000
    assert "_salt" in found._jdf.queryExecution().executedPlan().toString()
