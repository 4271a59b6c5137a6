"""What changed between two stored snapshots.

Athlete ids differ from one extraction to the next, profile URLs do not, so matches are compared by
URL. Either snapshot may be stored in the first schema version, which keeps URLs in their own table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tatami.operators.evolve import FirstVersionTables
from tatami.operators.joins import hot_key_join
from tatami.sources.snapshot import read_any_version
from tatami.sources.tables import Tables


def athlete_urls(tables: Tables | FirstVersionTables) -> DataFrame:
    """Distinct ``athlete_id, url`` of all profile URLs, in either schema version; an id may have several."""
    if isinstance(tables, FirstVersionTables):
        urls = tables.athlete_url.select("athlete_id", "url")
    else:
        urls = tables.athlete.select(F.col("id").alias("athlete_id"), "url")
    return urls.filter((F.col("url") != "") & F.col("athlete_id").isNotNull()).distinct()


def results_by_url(tables: Tables | FirstVersionTables) -> DataFrame:
    """Distinct ``url, match_id, result`` over matches that the snapshot has.

    Stubs have no URL, so the one that holds a large share of all rows is left out before the shuffle
    on the match id. Until then its rows are split over many tasks.
    """
    results = hot_key_join(tables.performance, athlete_urls(tables), "athlete_id").select("url", "match_id", "result")
    known = tables.match.select(F.col("id").alias("match_id"))
    return results.join(known, "match_id", "left_semi").distinct()


def changed_results(earlier: Tables | FirstVersionTables, later: Tables | FirstVersionTables) -> DataFrame:
    """``url, gained, lost, corrected`` per URL whose matches or results differ.

    ``gained`` and ``lost`` count matches that only the later or only the earlier tables have for the
    URL, ``corrected`` those that both have with different results.
    """
    both = results_by_url(earlier).withColumn("side", F.lit(1)).unionByName(results_by_url(later).withColumn("side", F.lit(2)))
    # side becomes 3 where both have it. One shuffle by URL and match serves both steps.
    results = both.groupBy("url", "match_id", "result").agg(F.bit_or("side").alias("side"))
    matches = results.groupBy("url", "match_id").agg(F.bit_or("side").alias("has"), F.min("side").alias("least"))
    counts = matches.filter("least < 3").groupBy("url").agg(
        F.count_if(F.col("has") == 2).alias("gained"),
        F.count_if(F.col("has") == 1).alias("lost"),
        F.count_if(F.col("has") == 3).alias("corrected"),
    )
    return counts


def snapshot_changes(spark: SparkSession, root: str, earlier: str, later: str) -> DataFrame:
    """:func:`changed_results` of two snapshots under ``root``, given by name."""
    return changed_results(read_any_version(spark, root, earlier), read_any_version(spark, root, later))
