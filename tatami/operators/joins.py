"""Row-level joins of the athlete, performance and match tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tatami.operators.aggregates import athlete_tallies, tallies_by_athlete


def profiled_athletes(athlete: DataFrame) -> DataFrame:
    """Athletes with a profile page: url neither null nor ``''`` (a url of spaces counts).

    Name-only stubs, such as the merged ``Unknown`` opponent, have an empty url and drop out.
    """
    return athlete.filter(F.col("url") != F.lit(""))


def frequent_keys(counts: DataFrame, rows: str, share: float = 0.001) -> DataFrame:
    """The hot keys of a table, as :func:`hot_keys` gives them, from a table that counts its rows by key.

    ``rows`` is the column of ``counts`` that holds the number of rows; all others are the key.
    """
    total = counts.agg(F.sum(rows)).first()[0] or 0
    threshold = max(int(total * share), 1)
    return counts.filter(F.col(rows) > F.lit(threshold)).select(
        *(c for c in counts.columns if c != rows), F.ceil(F.col(rows) / F.lit(threshold)).alias("_parts")
    )


def hot_keys(facts: DataFrame, key: str, share: float = 0.001) -> DataFrame:
    """Values of ``key`` held by more than ``share`` of the rows of ``facts`` (nulls excluded).

    ``_parts`` is the number of parts, each of at most that share of all rows, that hold the key's rows.
    At most ``1 / share`` values can qualify, so the result has a fixed size bound and may
    be broadcast. Counted with one aggregate that Spark combines map-side; the row count that
    sets the threshold is taken when this is called (one job).
    """
    total = facts.count()
    threshold = max(int(total * share), 1)
    return (
        facts.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .filter(F.col("_rows") > F.lit(threshold))
        .select(key, F.ceil(F.col("_rows") / F.lit(threshold)).alias("_parts"))
    )


def hot_key_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str | list[str],
    how: str = "inner",
    share: float = 0.001,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join a large table to one with few rows per key, splitting keys that are hot in it.

    Keys holding more than ``share`` of ``facts`` (see :func:`hot_keys`; or the given ``hot``
    keys, counted on a cheaper source of the same key) are salted: their fact rows get a salt
    from a hash of the whole row and their dimension rows are repeated once per salt. A key
    has as many salts as its number of rows needs, so no part holds much more than ``share`` of
    all rows, and all hot keys together have at most ``2 / share`` salts. Other keys keep salt 0.
    ``how`` is ``'inner'`` or ``'left'`` (facts on the left). A key of several columns needs ``hot``.
    """
    keys = [key] if isinstance(key, str) else key
    hot = F.broadcast(hot if hot is not None else hot_keys(facts, key, share))
    parts = F.coalesce(F.col("_parts"), F.lit(1).cast("long"))
    row_hash = F.xxhash64(*[F.col(c) for c in facts.columns])
    salted_facts = facts.join(hot, keys, "left").withColumn(
        "_salt", F.pmod(row_hash, parts)
    ).drop("_parts")
    salted_dimension = dimension.join(hot, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))
    ).drop("_parts")
    return salted_facts.join(salted_dimension, [*keys, "_salt"], how).drop("_salt")


def athlete_matches(athlete: DataFrame, performance: DataFrame, match: DataFrame) -> DataFrame:
    """Every athlete row joined to its performances and their matches.

    Inner joins on ``athlete.id = performance.athlete_id`` and ``match.id =
    performance.match_id``; repeated ids multiply rows. The performance-match join is done
    first, on the evenly spread match id. The join on the athlete id follows; an athlete
    holding a large share of all performances (the merged ``Unknown`` stub) is split over
    many tasks by :func:`hot_key_join`.
    """
    m = match.select(
        F.col("id").alias("match_id"), "year", "competition", "method", "stage", "weight"
    )
    pm = performance.select("match_id", "athlete_id", "result").join(m, "match_id", "inner")
    a = athlete.select(F.col("id").alias("athlete_id"), "name", "url")
    hot = hot_keys(performance.select("athlete_id"), "athlete_id")
    return hot_key_join(pm, a, "athlete_id", hot=hot).select(
        "athlete_id", "name", "url", "match_id", "result",
        "year", "competition", "method", "stage", "weight",
    )


def with_any_finish(athlete: DataFrame, performance: DataFrame, match: DataFrame) -> DataFrame:
    """Profiled ``(id, name)`` pairs whose id won at least once by a recorded finishing method."""
    t = athlete_tallies(performance, match).filter(F.col("finishes_recorded") > 0)
    return (
        profiled_athletes(athlete)
        .select("id", "name")
        .join(t.select(F.col("athlete_id").alias("id")), "id", "left_semi")
        .distinct()
    )


def min_support(
    athlete: DataFrame,
    performance: DataFrame,
    match: DataFrame,
    method: str = "Armbar",
    min_wins: int = 10,
    min_method_wins: int = 1,
) -> DataFrame:
    """Profiled athletes with more than ``min_wins`` wins and ``min_method_wins`` method wins.

    Columns ``id, name, wins, submissions``; both thresholds are strict.
    """
    t = tallies_by_athlete(profiled_athletes(athlete), athlete_tallies(performance, match, method))
    return t.filter(
        (F.col("wins") > F.lit(min_wins)) & (F.col("method_wins") > F.lit(min_method_wins))
    ).select("id", "name", "wins", F.col("method_wins").alias("submissions"))
