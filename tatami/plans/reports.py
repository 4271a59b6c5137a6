"""The dashboard reports: wins versus finishes, method specialists and the method list.

Each report is one lazy DataFrame. The performance-match join and the per-athlete counts are
shared by all columns of a report, so every report scans ``performance`` once and shuffles it
once (on the match id); the counts are combined map-side before the second shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tatami.functions import (
    finish_or_unrecorded,
    is_finish,
    is_recorded_finish,
    is_win,
    percent,
    zero_filled,
)
from tatami.operators.aggregates import (
    athlete_groups,
    athlete_tallies,
    common_finishes,
    performance_methods,
    tallies_by_athlete,
)
from tatami.operators.joins import profiled_athletes
from tatami.sources.tables import Tables


def athlete_records(tables: Tables, fill_zero: bool = False) -> DataFrame:
    """Wins, finishing wins and matches per profiled ``(id, name)``, with percentages.

    ``subs`` counts a win with no recorded method as a finish. ``win_percent`` is wins over
    matches and ``sub_percent`` finishes over wins, both exact to two decimals; a zero
    denominator gives null, or 0.0 with ``fill_zero`` (the form a chart consumes).
    """
    t = tallies_by_athlete(profiled_athletes(tables.athlete), athlete_tallies(tables.performance, tables.match))
    win_pct = percent("wins", "total")
    sub_pct = percent("finishes_any", "wins")
    if fill_zero:
        win_pct, sub_pct = zero_filled(win_pct), zero_filled(sub_pct)
    return t.select(
        "name",
        "id",
        "wins",
        F.col("finishes_any").alias("subs"),
        F.col("total").alias("total_matches"),
        win_pct.alias("win_percent"),
        sub_pct.alias("sub_percent"),
    )


def records_by_url(tables: Tables) -> DataFrame:
    """Wins, recorded finishes and matches per profile URL, with percentages.

    Columns ``url, name, wins, subs, total_matches, win_percent, sub_percent``. A URL listed several
    times is one athlete, named by the first of its names in binary order; stubs have none. Each
    distinct result of a match counts once. Surrogate ids do not matter, so runs can be compared.
    """
    athletes = profiled_athletes(tables.athlete)
    urls = athletes.select(F.col("id").alias("athlete_id"), "url").distinct()
    results = tables.performance.join(urls, "athlete_id").select("url", "match_id", "result").distinct()
    counts = (
        performance_methods(results.withColumnRenamed("url", "athlete_id"), tables.match)
        .groupBy(F.col("athlete_id").alias("url"))
        .agg(
            F.count_if(is_win("result")).alias("wins"),
            F.count_if(is_win("result") & is_recorded_finish("method")).alias("subs"),
            F.count(F.lit(1)).alias("total_matches"),
        )
    )
    names = athletes.groupBy("url").agg(F.min("name").alias("name"))
    return counts.join(names, "url").select(
        "url", "name", "wins", "subs", "total_matches",
        percent("wins", "total_matches").alias("win_percent"), percent("subs", "wins").alias("sub_percent"),
    )


def method_specialists(
    tables: Tables, method: str = "Armbar", min_wins: int = 10, min_method_wins: int = 1
) -> DataFrame:
    """Profiled athletes with many wins who won more than once by ``method``.

    Kept when wins > ``min_wins``, method wins > ``min_method_wins`` and the athlete id has at
    least one win by a recorded finishing method (so asking for a decision such as
    ``'Points'`` still requires one real finish). Percentages are exact to two decimals.
    """
    t = tallies_by_athlete(
        profiled_athletes(tables.athlete), athlete_tallies(tables.performance, tables.match, method)
    )
    return t.filter(
        (F.col("wins") > F.lit(min_wins))
        & (F.col("method_wins") > F.lit(min_method_wins))
        & (F.col("finishes_recorded") > 0)
    ).select(
        "name",
        "id",
        "wins",
        F.col("method_wins").alias("submissions"),
        percent("wins", "total").alias("win_percent"),
        percent("method_wins", "wins").alias("sub_percent"),
    )


def specialists_all_methods(
    tables: Tables, min_count: int = 40, min_wins: int = 10, min_method_wins: int = 1
) -> DataFrame:
    """The specialists report for every method of the dashboard's method list, in one job.

    The list is :func:`common_finishes`. Wins, matches and finishing wins are counted once
    per ``(athlete_id, method)`` right after the performance-match join (combined map-side),
    and the per-athlete totals are window sums over those few rows per athlete, so the
    performance table is scanned and shuffled once for all methods.
    """
    methods = common_finishes(tables.match, min_count).select("method")
    pm = performance_methods(tables.performance.filter(F.col("athlete_id").isNotNull()), tables.match)
    per_method = pm.groupBy("athlete_id", "method").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(is_win("result")).alias("wins"),
        F.count_if(is_win("result") & is_recorded_finish("method")).alias("finishes_recorded"),
    )
    athlete = Window.partitionBy("athlete_id")
    per_id = (
        per_method.select(
            "athlete_id",
            "method",
            F.col("wins").alias("method_wins"),
            F.sum("total").over(athlete).alias("total"),
            F.sum("wins").over(athlete).alias("wins"),
            F.sum("finishes_recorded").over(athlete).alias("finishes_recorded"),
        )
        .filter((F.col("method_wins") > 0) & (F.col("finishes_recorded") > 0))
        .join(methods, "method", "left_semi")
    )
    groups = athlete_groups(profiled_athletes(tables.athlete))
    joined = groups.join(per_id, groups["id"] == per_id["athlete_id"], "inner").select(
        "method",
        "name",
        "id",
        (F.col("wins") * F.col("copies")).alias("wins"),
        (F.col("total") * F.col("copies")).alias("total"),
        (F.col("method_wins") * F.col("copies")).alias("submissions"),
    )
    return joined.filter(
        (F.col("wins") > F.lit(min_wins)) & (F.col("submissions") > F.lit(min_method_wins))
    ).select(
        "method",
        "name",
        "id",
        "wins",
        "submissions",
        percent("wins", "total").alias("win_percent"),
        percent("submissions", "wins").alias("sub_percent"),
    )


def finish_flags(match: DataFrame) -> DataFrame:
    """Every match row with ``is_finish``: false for decisions, null for a null method."""
    return match.select("id", "method", is_finish("method").alias("is_finish"))


def recorded_finish_wins(performance: DataFrame, match: DataFrame) -> DataFrame:
    """Winning performance rows whose match ended by a recorded finish (helper for audits)."""
    pm = performance_methods(performance, match)
    return pm.filter(is_win("result") & is_recorded_finish("method"))


def athlete_season_records(tables: Tables) -> DataFrame:
    """The wins-versus-finishes numbers per profiled athlete and season (the year as stored).

    Columns ``id, name, year, wins, subs, total_matches, win_percent``; counted per joined
    triple like :func:`athlete_records`, a win with no recorded method counting as a finish.
    Counts are taken per ``(athlete_id, year)`` before the athlete join, combined map-side.
    """
    pm = (
        tables.performance.filter(F.col("athlete_id").isNotNull())
        .select("match_id", "athlete_id", "result")
        .join(tables.match.select(F.col("id").alias("match_id"), "year", "method"), "match_id")
    )
    per_season = pm.groupBy("athlete_id", "year").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(is_win("result")).alias("wins"),
        F.count_if(is_win("result") & finish_or_unrecorded("method")).alias("subs"),
    )
    groups = athlete_groups(profiled_athletes(tables.athlete))
    joined = groups.join(per_season, groups["id"] == per_season["athlete_id"], "inner")
    return joined.select(
        "id",
        "name",
        "year",
        (F.col("wins") * F.col("copies")).alias("wins"),
        (F.col("subs") * F.col("copies")).alias("subs"),
        (F.col("total") * F.col("copies")).alias("total_matches"),
        percent("wins", "total").alias("win_percent"),
    )


def competition_method_mix(match: DataFrame) -> DataFrame:
    """How matches of each competition ended: share of each recorded finishing method.

    Columns ``competition, method, matches, share_percent``: match rows per competition
    and finishing method, and their share of the competition's rows that ended by a
    recorded finish, exact to two decimals.
    """
    finishes = match.filter(is_recorded_finish("method"))
    per_method = finishes.groupBy("competition", "method").agg(F.count(F.lit(1)).alias("matches"))
    per_competition = Window.partitionBy("competition")
    return per_method.select(
        "competition",
        "method",
        "matches",
        percent("matches", F.sum("matches").over(per_competition)).alias("share_percent"),
    )
