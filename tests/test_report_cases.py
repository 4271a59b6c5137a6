"""Reports on small hand-made tables: both sides of every threshold, odd methods, exact rounding."""

import pytest
from pyspark.sql import functions as F

from tatami.functions import percent
from tatami.operators import aggregates, joins
from tatami.plans import reports
from tatami.sources.tables import Tables, read_tables

URL = "https://records.test/?p="


def _tables(spark, athletes, bouts):
    """Made-up tables for the test.

    ``athletes``: (id, name, url); ``bouts``: (athlete_id, result, method), one match each.
    """
    athlete = spark.createDataFrame([(i, n, "", u) for i, n, u in athletes], "id LONG, name STRING, nickname STRING, url STRING")
    match = spark.createDataFrame(
        [(k, "2020", "Open", m, "F", "ABS") for k, (_, _, m) in enumerate(bouts, start=1)],
        "id LONG, year STRING, competition STRING, method STRING, stage STRING, weight STRING",
    )
    performance = spark.createDataFrame(
        [(k, a, r) for k, (a, r, _) in enumerate(bouts, start=1)], "match_id LONG, athlete_id LONG, result STRING"
    )
    return Tables(athlete, match, performance)


def _by_id(df):
    return {r["id"]: r.asDict() for r in df.collect()}


def test_null_method_win_is_a_finish_only_in_the_records_report(spark):
    t = _tables(spark, [(1, "A", URL + "1")], [(1, "W", None), (1, "W", "Points"), (1, "L", "Armbar")])
    rec = _by_id(reports.athlete_records(t))[1]
    assert (rec["wins"], rec["subs"], rec["total_matches"]) == (2, 1, 3)
    assert rec["win_percent"] == 66.67 and rec["sub_percent"] == 50.0
    excluded = aggregates.finish_counts(t.athlete, t.performance, t.match, null_is_finish=False)
    assert excluded.count() == 0
    included = _by_id(aggregates.finish_counts(t.athlete, t.performance, t.match, null_is_finish=True))
    assert included[1]["subs"] == 1


def test_exact_two_decimal_rounding(spark):
    df = spark.createDataFrame(
        [(23, 160), (1, 3), (2, 3), (1, 8), (0, 5), (5, 0), (3_333_333, 10_000_000), (1, 200_000_001)],
        "n LONG, d LONG",
    )
    got = [r["p"] for r in df.select(percent("n", "d").alias("p")).collect()]
    assert got == [14.38, 33.33, 66.67, 12.5, 0.0, None, 33.33, 0.0]
    big = spark.createDataFrame([(2_000_000_000_000_001, 4_000_000_000_000_000)], "n LONG, d LONG")
    assert big.select(percent("n", "d").alias("p")).first()["p"] == 50.0


def test_specialist_thresholds_are_strict(spark):
    def athlete_bouts(aid, wins, armbars):
        return [(aid, "W", "Armbar")] * armbars + [(aid, "W", "RNC")] * (wins - armbars) + [(aid, "L", "Points")]

    bouts = athlete_bouts(1, 10, 5) + athlete_bouts(2, 11, 1) + athlete_bouts(3, 11, 2)
    t = _tables(spark, [(1, "Ten", URL + "1"), (2, "OneArmbar", URL + "2"), (3, "Both", URL + "3")], bouts)
    got = _by_id(reports.method_specialists(t))
    assert list(got) == [3]
    assert got[3]["wins"] == 11 and got[3]["submissions"] == 2
    assert got[3]["win_percent"] == 91.67 and got[3]["sub_percent"] == 18.18
    assert _by_id(joins.min_support(t.athlete, t.performance, t.match)).keys() == {3}


def test_decision_method_needs_one_real_finish(spark):
    points_only = [(1, "W", "Points")] * 11
    t = _tables(spark, [(1, "Pointer", URL + "1")], points_only)
    assert reports.method_specialists(t, method="Points").count() == 0
    t2 = _tables(spark, [(1, "Pointer", URL + "1")], points_only + [(1, "W", "Triangle")])
    got = _by_id(reports.method_specialists(t2, method="Points"))
    assert got[1]["submissions"] == 11 and got[1]["wins"] == 12


def test_common_finishes_threshold_case_and_order(spark):
    bouts = (
        [(1, "L", "Armbar")] * 41
        + [(1, "L", "Triangle")] * 40
        + [(1, "L", "pts: 2x0")] * 41
        + [(1, "L", "Pts: 2x0")] * 50
        + [(1, "L", "armbar")] * 45
        + [(1, "L", None)] * 60
        + [(1, "L", "")] * 42
    )
    t = _tables(spark, [(1, "A", URL + "1")], bouts)
    got = [(r["method"], r["num_occurrences"]) for r in aggregates.common_finishes(t.match).collect()]
    assert got == [("", 42), ("Armbar", 41), ("armbar", 45), ("pts: 2x0", 41)]
    counts = {r["method"]: r["num_occurrences"] for r in aggregates.method_counts(t.match).collect()}
    assert counts == {"Armbar": 41, "pts: 2x0": 41, "Pts: 2x0": 50, "armbar": 45, None: 60, "": 42}


def test_stubs_and_missing_urls_are_not_profiled(spark):
    t = _tables(
        spark,
        [(1, "Unknown", ""), (2, "NoUrl", None), (3, "Spaces", "  "), (4, "Real", URL + "4")],
        [(1, "W", "Armbar"), (2, "W", "Armbar"), (3, "W", "Armbar"), (4, "W", "Armbar")],
    )
    assert set(_by_id(reports.athlete_records(t))) == {3, 4}
    assert set(_by_id(aggregates.win_counts(t.athlete, t.performance, t.match))) == {1, 2, 3, 4}


def test_repeated_athlete_ids_count_per_row(spark):
    athletes = [(1, "A", URL + "1"), (1, "A", URL + "1b"), (1, "B", URL + "1c")]
    t = _tables(spark, athletes, [(1, "W", "Armbar"), (1, "L", "RNC")])
    rows = {(r["id"], r["name"]): r for r in reports.athlete_records(t).collect()}
    assert rows[(1, "A")]["wins"] == 2 and rows[(1, "A")]["total_matches"] == 4
    assert rows[(1, "B")]["wins"] == 1 and rows[(1, "B")]["total_matches"] == 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_count_laws(spark, data_root, folder):
    t = read_tables(spark, f"{data_root}/{folder}")
    bad = reports.athlete_records(t).filter(
        ~((F.col("subs") >= 0) & (F.col("subs") <= F.col("wins")) & (F.col("wins") <= F.col("total_matches")))
    )
    assert bad.count() == 0


def test_results_do_not_depend_on_partitioning(spark, data_root):
    t = read_tables(spark, f"{data_root}/sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = reports.specialists_all_methods(t).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "29")
        b = reports.specialists_all_methods(t).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(a) == sorted(b) and len(a) > 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_run_without_python_and_scan_performance_once(spark, data_root):
    t = read_tables(spark, f"{data_root}/sf0.01")
    for df in (
        reports.athlete_records(t),
        reports.method_specialists(t),
        aggregates.common_finishes(t.match),
        reports.specialists_all_methods(t),
    ):
        df.write.format("noop").mode("overwrite").save()
        plan = _plan(df)
        assert "Python" not in plan and "MapInArrow" not in plan
    spec = reports.method_specialists(t)
    spec.write.format("noop").mode("overwrite").save()
    assert _plan(spec).count("performance.parquet") == 1


def test_win_predicates(spark):
    from tatami.functions import invert_result, is_finish, is_method_win, is_win

    df = spark.createDataFrame(
        [("W", "Armbar"), ("W", "armbar"), ("w", "Armbar"), ("L", None), ("NC", "Pts: 2x0"), (" W", "")],
        "result STRING, method STRING",
    )
    got = df.select(
        is_win("result").alias("w"),
        is_win("result", "method", "Armbar").alias("wa"),
        is_method_win("result", "method", "Armbar").alias("ma"),
        invert_result("result").alias("inv"),
        is_finish("method").alias("fin"),
    ).collect()
    assert [tuple(r) for r in got] == [
        (True, True, True, "L", True),
        (True, False, False, "L", True),
        (False, False, False, "D", True),
        (False, False, False, "W", None),
        (False, False, False, "D", False),
        (False, False, False, "D", True),
    ]
