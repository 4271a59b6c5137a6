"""Snapshots: exact round trips in Parquet and CSV, named versions, all-or-nothing loads."""

import os

import pytest
from tatami.sources import snapshot
from tatami.sources.tables import Tables, read_tables

# Made-up rows for the test: odd text values that must survive a round trip.
ODD_TEXT = ["", None, "N/A", "NA", 'say "hi"', "a,b", "two\nlines", " padded ", "Çonçães ñ ë", "\\", "\\N", "\\\\N"]


def _odd_tables(spark):
    athlete = spark.createDataFrame(
        [(i + 1, f"name {i}", t, t) for i, t in enumerate(ODD_TEXT)] + [(None, None, None, None)],
        "id LONG, name STRING, nickname STRING, url STRING",
    )
    match = spark.createDataFrame(
        [(i + 1, t, f"c{i}", t, t, t) for i, t in enumerate(ODD_TEXT)],
        "id LONG, year STRING, competition STRING, method STRING, stage STRING, weight STRING",
    )
    performance = spark.createDataFrame(
        [(1, None, "W"), (2, 3, ""), (None, 4, None), (3, 3, "L")],
        "match_id LONG, athlete_id LONG, result STRING",
    )
    return Tables(athlete, match, performance)


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_round_trip_is_exact(spark, scratch, fmt):
    t = _odd_tables(spark)
    root = os.path.join(scratch, f"roundtrip-{fmt}")
    name, folder, counts = snapshot.write_snapshot(
        {"athlete": t.athlete, "match": t.match, "performance": t.performance}, root, "2026-06-01", fmt
    )
    assert counts == {"athlete": 13, "match": 12, "performance": 4}
    back = snapshot.read_snapshot(spark, root, "2026-06-01")
    _same(back.athlete, t.athlete)
    _same(back.match, t.match)
    _same(back.performance, t.performance)


def test_csv_binds_columns_by_header(spark, scratch):
    folder = os.path.join(scratch, "reordered")
    perf = spark.createDataFrame([(10, 1, "W"), (11, None, "L")], "match_id LONG, athlete_id LONG, result STRING")
    perf.select("result", "athlete_id", "match_id").write.options(**snapshot.CSV_OPTIONS).csv(f"{folder}/performance")
    for table, cols in (("athlete", "id LONG, name STRING, nickname STRING, url STRING"),
                        ("match", "id LONG, year STRING, competition STRING, method STRING, stage STRING, weight STRING")):
        spark.createDataFrame([], cols).write.options(**snapshot.CSV_OPTIONS).csv(f"{folder}/{table}")
    back = snapshot.read_csv_tables(spark, folder)
    _same(back.performance, perf)


def test_named_snapshots_are_independent_and_replaced_whole(spark, scratch):
    t = _odd_tables(spark)
    root = os.path.join(scratch, "named")
    d = {"athlete": t.athlete, "match": t.match, "performance": t.performance}
    snapshot.write_snapshot(d, root, "2026-05-01")
    smaller = {k: v.limit(1) for k, v in d.items()}
    snapshot.write_snapshot(smaller, root, "2026-06-01")
    assert snapshot.read_snapshot(spark, root, "2026-05-01").match.count() == 12
    assert snapshot.read_snapshot(spark, root, "2026-06-01").match.count() == 1
    snapshot.write_snapshot(d, root, "2026-06-01")
    assert snapshot.read_snapshot(spark, root, "2026-06-01").match.count() == 12
    with pytest.raises(FileNotFoundError):
        snapshot.read_snapshot(spark, root, "1999-01-01")


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_odd_tables_round_trip(spark, scratch, data_root, fmt):
    t = read_tables(spark, f"{data_root}/odd")
    root = os.path.join(scratch, f"odd-{fmt}")
    snapshot.write_snapshot({"athlete": t.athlete, "match": t.match, "performance": t.performance}, root, "odd", fmt)
    back = snapshot.read_snapshot(spark, root, "odd")

    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    assert rows(back.athlete) == rows(t.athlete)
    assert rows(back.match) == rows(t.match)
    assert rows(back.performance) == rows(t.performance)
