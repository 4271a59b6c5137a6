"""Identity resolution: turning bout rows into athletes, matches and performances.

Identity is the profile URL when an opponent is linked and the printed name when not:

* roster rows are athletes as listed (a row listed twice is two athletes);
* a linked opponent whose URL is not on the roster is one new athlete, named as first
  mentioned (mentions ordered by the page's discovery depth, then page URL, then row);
* an unlinked opponent is a name-only stub, one per distinct printed name, never merged
  with a profiled athlete of the same name; every unknown opponent is the one ``Unknown``.

Mentions are grouped by URL or name with partial aggregation, so a name printed on a large
share of all rows (``Unknown``) is combined map-side rather than sent to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tatami.functions import invert_result
from tatami.operators.ids import dense_ids
from tatami.operators.joins import hot_key_join


def with_inverted_result(performance: DataFrame) -> DataFrame:
    """Performance rows with ``inverted``: the result the other side of the match gets."""
    return performance.select("match_id", "athlete_id", "result", invert_result("result").alias("inverted"))


def visited_bouts(bouts: DataFrame, reached: DataFrame) -> DataFrame:
    """Bout rows of the pages discovery reached, with the page's ``depth``."""
    pages = reached.select(F.col("url").alias("page_url"), F.col("depth").alias("page_depth"))
    return bouts.join(pages, "page_url", "inner")


def _first_mention() -> F.Column:
    return F.struct("page_depth", "page_url", "row_pos")


def resolve_linked(vbouts: DataFrame, roster: DataFrame) -> DataFrame:
    """Linked opponents not on the roster: ``url, name, nickname, first_mention``.

    One row per distinct opponent URL, named by its first mention.
    """
    listed = roster.select("url").distinct()
    mentions = vbouts.filter(F.col("opponent_url").isNotNull()).select(
        F.col("opponent_url").alias("url"), F.col("opponent_name").alias("name"), _first_mention().alias("m")
    )
    firsts = mentions.groupBy("url").agg(F.min_by("name", "m").alias("name"), F.min("m").alias("first_mention"))
    return firsts.join(listed, "url", "left_anti").select(
        "url", "name", F.lit("").alias("nickname"), "first_mention"
    )


def resolve_unlinked(vbouts: DataFrame) -> DataFrame:
    """Name-only opponents (stubs): ``name, url, nickname, mentions, first_mention``."""
    return (
        vbouts.filter(F.col("opponent_url").isNull())
        .groupBy(F.col("opponent_name").alias("name"))
        .agg(F.count(F.lit(1)).alias("mentions"), F.min(_first_mention()).alias("first_mention"))
        .select("name", F.lit("").alias("url"), F.lit("").alias("nickname"), "mentions", "first_mention")
    )


def assign_ids(roster: DataFrame, linked: DataFrame, stubs: DataFrame) -> DataFrame:
    """Every extracted athlete with a dense id: ``id, name, nickname, url, kind``.

    Roster rows come first in page and row order, then the athletes found later in order of
    first mention: by discovery round (the depth of the page that first names them), then
    page URL, then row. The order key is unique, so the same input always gives the same ids.
    """
    roster_rows = roster.select(
        F.lit(0).alias("_phase"),
        F.struct(F.lit(0).alias("page_depth"), "page_url", "row_pos").alias("_order"),
        "name", "nickname", "url", F.lit("roster").alias("kind"),
    )
    found = linked.select(
        F.lit(1).alias("_phase"), F.col("first_mention").alias("_order"),
        "name", "nickname", "url", F.lit("linked").alias("kind"),
    ).unionByName(
        stubs.select(
            F.lit(1).alias("_phase"), F.col("first_mention").alias("_order"),
            "name", "nickname", "url", F.lit("stub").alias("kind"),
        )
    )
    everyone = roster_rows.unionByName(found)
    numbered = dense_ids(everyone, ["_phase", "_order"], id_col="id")
    return numbered.select("id", "name", "nickname", "url", "kind")


def url_ids(athletes: DataFrame) -> DataFrame:
    """``url -> athlete_id`` for profiled athletes; a URL listed twice maps to its last id."""
    return (
        athletes.filter(F.col("url") != F.lit(""))
        .groupBy("url")
        .agg(F.max("id").alias("athlete_id"))
    )


def own_performances(vbouts: DataFrame) -> DataFrame:
    """``athlete_url, match_id, result``: each page owner's printed result, once per match."""
    return vbouts.select(F.col("page_url").alias("athlete_url"), "match_id", "result").distinct()


def mirror_performances(vbouts: DataFrame) -> DataFrame:
    """``athlete_name, match_id, result``: the inverted result for each unlinked opponent."""
    return (
        vbouts.filter(F.col("opponent_url").isNull())
        .select(
            F.col("opponent_name").alias("athlete_name"),
            "match_id",
            invert_result("result").alias("result"),
        )
        .distinct()
    )


def project_matches(vbouts: DataFrame) -> DataFrame:
    """The match table: distinct printed matches ``id, year, competition, method, stage, weight``.

    A match printed identically on both athletes' pages is stored once; when the pages
    disagree, both versions stay (validation reports the repeated id).
    """
    return vbouts.select(
        F.col("match_id").alias("id"), "year", "competition", "method", "stage", "weight"
    ).distinct()


def match_versions(vbouts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The match table with the first-mentioned version of each match, and all other versions.

    Mentions go by the page's discovery depth, then page URL, then row. The other versions have
    ``page_url`` and ``row_pos`` of their own first mention.
    """
    columns = ["year", "competition", "method", "stage", "weight"]
    versions = vbouts.groupBy(F.col("match_id").alias("id"), *columns).agg(F.min(_first_mention()).alias("m"))
    versions = versions.withColumn("first", F.col("m") == F.min("m").over(Window.partitionBy("id")))
    other = versions.filter(~F.col("first")).select("id", *columns, "m.page_url", "m.row_pos")
    return versions.filter("first").select("id", *columns), other


def conflicting_match_pages(vbouts: DataFrame) -> DataFrame:
    """Each page's version of every match that visited pages print in more than one way.

    Columns ``match_id, page_url, row_pos, year, competition, method, stage, weight``. The
    match ids with more than one distinct printed version are found with a grouped count of
    distinct versions (combined map-side), then their bout rows are kept with a semi-join.
    """
    cols = ["year", "competition", "method", "stage", "weight"]
    versions = project_matches(vbouts)
    conflicting = (
        versions.groupBy(F.col("id").alias("match_id"))
        .agg(F.count(F.lit(1)).alias("versions"))
        .filter(F.col("versions") > 1)
        .select("match_id")
    )
    return vbouts.join(conflicting, "match_id", "left_semi").select("match_id", "page_url", "row_pos", *cols)


def performance_table(athletes: DataFrame, own: DataFrame, mirror: DataFrame) -> DataFrame:
    """``match_id, athlete_id, result`` with ids of ``athletes``.

    Owners are found by URL and stubs by name; the name lookup splits a name that many rows
    share (``Unknown``) over many tasks. The two parts are already distinct and map to
    disjoint athletes, so their union needs no further deduplication.
    """
    owners = own.join(url_ids(athletes).withColumnRenamed("url", "athlete_url"), "athlete_url", "inner")
    stub_ids = athletes.filter(F.col("kind") == F.lit("stub")).select(
        F.col("name").alias("athlete_name"), F.col("id").alias("athlete_id")
    )
    stubs = hot_key_join(mirror, stub_ids, "athlete_name")
    cols = ["match_id", "athlete_id", "result"]
    return owners.select(*cols).unionByName(stubs.select(*cols))


def dedup_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column kept once (a match printed on both pages is stored once)."""
    return df.dropDuplicates()


def union_rows(*frames: DataFrame) -> DataFrame:
    """Set union by column name: every row of any input, each distinct row once."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()
