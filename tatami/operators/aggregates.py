"""Per-athlete, per-method and per-match counts over the athlete/performance/match tables.

Every report counts "joined triples": an athlete row, one of its performance rows and one
match row of that performance. The counts are taken per ``athlete_id`` straight after the
performance-match join, where Spark combines them map-side before the shuffle, so a hot
athlete (the merged ``Unknown`` stub holds a large share of all performances) costs one
partial row per task instead of one shuffled row per match. The small per-athlete result
is then joined to the athlete rows; an athlete id printed on k rows of the same name counts
k times, exactly as the row-level join would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tatami.functions import (
    finish_or_unrecorded,
    is_method_win,
    is_recorded_finish,
    is_win,
    percent,
)


def performance_methods(performance: DataFrame, match: DataFrame) -> DataFrame:
    """Performance rows joined to their match rows: ``athlete_id, match_id, result, method``.

    An inner equi-join on the match id; performances without a match and matches without a
    performance drop out, and a repeated match id multiplies its performances.
    """
    m = match.select(F.col("id").alias("match_id"), "method")
    p = performance.select("match_id", "athlete_id", "result")
    return p.join(m, "match_id", "inner")


def athlete_tallies(performance: DataFrame, match: DataFrame, method: str | None = None) -> DataFrame:
    """Counts per ``athlete_id`` over performance-match pairs.

    Columns: ``athlete_id, total, wins, finishes_any, finishes_recorded`` and, when a method
    is given, ``method_wins``. ``finishes_any`` counts a win with a null method as a finish,
    ``finishes_recorded`` does not. Rows with a null athlete id are dropped.
    """
    aggs = [
        F.count(F.lit(1)).alias("total"),
        F.count_if(is_win("result")).alias("wins"),
        F.count_if(is_win("result") & finish_or_unrecorded("method")).alias("finishes_any"),
        F.count_if(is_win("result") & is_recorded_finish("method")).alias("finishes_recorded"),
    ]
    if method is not None:
        aggs.append(F.count_if(is_method_win("result", "method", method)).alias("method_wins"))
    return (
        performance_methods(performance.filter(F.col("athlete_id").isNotNull()), match)
        .groupBy("athlete_id")
        .agg(*aggs)
    )


def athlete_groups(athlete: DataFrame) -> DataFrame:
    """One row per ``(id, name)`` of the athlete table with ``copies``: its number of rows.

    The rows are hash-partitioned by id before grouping, which serves both the grouping and
    the join with the per-id tallies, so the athlete table is shuffled once. Ids are meant to
    be unique, so there is nothing to combine before that shuffle.
    """
    return (
        athlete.filter(F.col("id").isNotNull())
        .repartition("id")
        .groupBy("id", "name")
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def tallies_by_athlete(athlete: DataFrame, tallies: DataFrame) -> DataFrame:
    """Join per-id tallies to ``(id, name)`` groups, scaling every count by the group's copies.

    Ids without tallies (no performance) drop out, as in the row-level inner join.
    """
    groups = athlete_groups(athlete)
    counts = [c for c in tallies.columns if c != "athlete_id"]
    joined = groups.join(tallies, groups["id"] == tallies["athlete_id"], "inner")
    return joined.select(
        "id", "name", *[(F.col(c) * F.col("copies")).alias(c) for c in counts]
    )


def win_counts(athlete: DataFrame, performance: DataFrame, match: DataFrame) -> DataFrame:
    """Wins and matches for every athlete row, stubs included: ``id, name, wins, total_matches``."""
    t = tallies_by_athlete(athlete, athlete_tallies(performance, match))
    return t.select("id", "name", "wins", F.col("total").alias("total_matches"))


def finish_counts(
    athlete: DataFrame, performance: DataFrame, match: DataFrame, null_is_finish: bool
) -> DataFrame:
    """Finishing wins per ``(id, name)``: ``id, name, subs``.

    With ``null_is_finish`` (the wins-versus-finishes report) a win with no recorded method
    is a finish and every athlete with a match appears, possibly with 0. Without it (the
    specialists report) only athletes with at least one recorded finishing win appear.
    """
    t = tallies_by_athlete(athlete, athlete_tallies(performance, match))
    if null_is_finish:
        return t.select("id", "name", F.col("finishes_any").alias("subs"))
    return t.filter(F.col("finishes_recorded") > 0).select("id", "name", F.col("finishes_recorded").alias("subs"))


def method_win_counts(
    athlete: DataFrame, performance: DataFrame, match: DataFrame, method: str = "Armbar"
) -> DataFrame:
    """Wins by exactly ``method`` per ``(id, name)`` with a match: ``id, name, submissions``."""
    t = tallies_by_athlete(athlete, athlete_tallies(performance, match, method))
    return t.select("id", "name", F.col("method_wins").alias("submissions"))


def method_counts(match: DataFrame, min_count: int = 40) -> DataFrame:
    """Match rows per method text (null is its own group), kept when above ``min_count``."""
    return (
        match.groupBy("method")
        .agg(F.count(F.lit(1)).alias("num_occurrences"))
        .filter(F.col("num_occurrences") > F.lit(min_count))
    )


def common_finishes(match: DataFrame, min_count: int = 40) -> DataFrame:
    """Recorded finishing methods above ``min_count`` match rows, ordered by method.

    The order is Spark's binary (code point) string order; the result is the dashboard's
    method list.
    """
    return (
        match.filter(is_recorded_finish("method"))
        .groupBy("method")
        .agg(F.count(F.lit(1)).alias("num_occurrences"))
        .filter(F.col("num_occurrences") > F.lit(min_count))
        .orderBy("method")
    )


def athlete_win_rates(performance: DataFrame) -> DataFrame:
    """Wins, matches and exact win percentage per non-null ``athlete_id`` of performance."""
    return (
        performance.filter(F.col("athlete_id").isNotNull())
        .groupBy("athlete_id")
        .agg(F.count_if(is_win("result")).alias("wins"), F.count(F.lit(1)).alias("matches"))
        .withColumn("win_percent", percent("wins", "matches"))
    )


def matches_without_two_sides(match: DataFrame, performance: DataFrame) -> DataFrame:
    """Match ids whose number of performance rows is not 2: ``match_id, sides``.

    Ids with no performance appear with 0; performances of unknown matches are ignored.
    """
    ids = match.filter(F.col("id").isNotNull()).select(F.col("id").alias("match_id")).distinct()
    sides = performance.groupBy("match_id").agg(F.count(F.lit(1)).alias("sides"))
    return (
        ids.join(sides, "match_id", "left")
        .select("match_id", F.coalesce(F.col("sides"), F.lit(0).cast("long")).alias("sides"))
        .filter(F.col("sides") != 2)
    )


def table_counts(**tables: DataFrame) -> DataFrame:
    """One row ``(table_name, rows)`` per named DataFrame, counted in one job each."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
