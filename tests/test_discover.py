"""Breadth-first discovery on small made-up link graphs."""

from pyspark.sql import functions as F

from tatami.operators.discover import RoundLog, discover, not_reached
from tatami.operators.ids import dense_ids


def _seeds(spark, urls):
    return spark.createDataFrame([(u,) for u in urls], "url STRING")


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "page_url STRING, opponent_url STRING")


def _depths(found):
    return {r["url"]: r["depth"] for r in found.reached.collect()}


def test_cycle_ends_and_unreachable_pages_stay_out(spark):
    edges = _edges(spark, [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("x", "y"), ("y", "x"), ("a", "b")])
    found = discover(_seeds(spark, ["a", "a"]), edges)
    assert found.complete and _depths(found) == {"a": 0, "b": 1, "c": 2, "d": 3}


def test_smallest_depth_wins(spark):
    edges = _edges(spark, [("a", "b"), ("b", "c"), ("a", "c"), ("c", "c")])
    assert _depths(discover(_seeds(spark, ["a"]), edges)) == {"a": 0, "b": 1, "c": 1}


def test_empty_roster(spark):
    found = discover(_seeds(spark, []), _edges(spark, [("a", "b")]))
    assert found.complete and found.reached.count() == 0


def test_a_page_with_many_links_is_spread_over_salts(spark):
    hub = _edges(spark, [("hub", f"p{i}") for i in range(500)] + [("p7", "deep")])
    found = discover(_seeds(spark, ["hub"]), hub, salts=16)
    depths = _depths(found)
    assert len(depths) == 502 and depths["deep"] == 2


def test_a_few_urls_are_looked_up_without_shuffling_the_reached_ones(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    try:
        reached = spark.range(50_000).select(F.concat(F.lit("p"), F.col("id").cast("string")).alias("url"))
        found = _seeds(spark, ["p7", "new", "p49999"]).persist()
        found.count()
        fresh = not_reached(found, reached)
        assert [r["url"] for r in fresh.collect()] == ["new"]
        plan = fresh._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin [url" in plan.split("LeftSemi")[0].splitlines()[-1]
        found.unpersist()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_resumed_discovery_matches_one_run(spark, scratch):
    edges = _edges(spark, [(str(i), str(i + 1)) for i in range(5)] + [("2", "9")])
    whole = _depths(discover(_seeds(spark, ["0"]), edges))
    log = RoundLog(spark, f"{scratch}/discover-resume")
    step = discover(_seeds(spark, ["0"]), edges, log=log, rounds_this_run=2)
    assert not step.complete
    while not step.complete:
        step = discover(_seeds(spark, ["0"]), edges, log=log, rounds_this_run=2)
    assert _depths(step) == whole


def test_dense_ids_are_gapless_and_follow_the_order(spark):
    df = spark.createDataFrame([(f"k{i:04d}", i % 7) for i in range(1000)], "k STRING, g INT")
    numbered = dense_ids(df, ["g", "k"], start=5, partitions=6).collect()
    order = sorted(numbered, key=lambda r: (r["g"], r["k"]))
    assert [r["id"] for r in order] == list(range(5, 1005))
