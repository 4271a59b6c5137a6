"""Who met whom: the sides of each match, and results between pairs of athletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tatami.functions import is_win
from tatami.operators.joins import hot_key_join, profiled_athletes
from tatami.sources.tables import Tables


def profiled_names(athlete: DataFrame) -> DataFrame:
    """``id, name`` per athlete id with a profile page; of several names, the first in binary order."""
    return profiled_athletes(athlete).filter(F.col("id").isNotNull()).groupBy("id").agg(F.min("name").alias("name"))


def match_sides(tables: Tables) -> DataFrame:
    """``match_id, athlete_id, won, lost``: each profiled athlete of each known match, once.

    won and lost tell whether any of the athlete's rows in the match has that result. Athletes
    without a profile go first. The stub among them that holds a large share of all rows is split
    over many tasks until then; what is left is spread evenly over the matches.
    """
    profiled = profiled_names(tables.athlete).select(F.col("id").alias("athlete_id"))
    known = tables.match.filter(F.col("id").isNotNull()).select(F.col("id").alias("match_id")).distinct()
    return (
        hot_key_join(tables.performance.select("match_id", "athlete_id", "result"), profiled, "athlete_id")
        .groupBy("match_id", "athlete_id")
        .agg(F.max(is_win("result")).alias("won"), F.max(F.col("result").eqNullSafe("L")).alias("lost"))
        .join(known, "match_id", "left_semi")
    )


def head_to_head(tables: Tables, min_meetings: int = 2) -> DataFrame:
    """Results between each pair of profiled athletes who met at least ``min_meetings`` times.

    Columns ``athlete_a, name_a, athlete_b, name_b, meetings, wins_a, wins_b, undecided``, with the
    smaller id as athlete_a. A match with more than two sides is a meeting of each two of them. A
    win counts when only one of the two has it; every other meeting is undecided. Repeated rows
    count a match once.

    Athletes with fewer matches than that cannot be in any pair, so they leave before matches are
    joined with themselves; pairs are then counted map-side.
    """
    sides = match_sides(tables)
    often = sides.groupBy("athlete_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_meetings)
    sides = sides.join(often.select("athlete_id"), "athlete_id", "left_semi")
    a = sides.select("match_id", F.col("athlete_id").alias("athlete_a"), F.col("won").alias("won_a"))
    b = sides.select("match_id", F.col("athlete_id").alias("athlete_b"), F.col("won").alias("won_b"))
    pairs = (
        a.join(b, "match_id")
        .filter(F.col("athlete_a") < F.col("athlete_b"))
        .groupBy("athlete_a", "athlete_b")
        .agg(
            F.count(F.lit(1)).alias("meetings"),
            F.count_if(F.col("won_a") & ~F.col("won_b")).alias("wins_a"),
            F.count_if(F.col("won_b") & ~F.col("won_a")).alias("wins_b"),
        )
        .filter(F.col("meetings") >= min_meetings)
    )
    names = profiled_names(tables.athlete)
    return (
        pairs.join(names.select(F.col("id").alias("athlete_a"), F.col("name").alias("name_a")), "athlete_a")
        .join(names.select(F.col("id").alias("athlete_b"), F.col("name").alias("name_b")), "athlete_b")
        .select(
            "athlete_a", "name_a", "athlete_b", "name_b", "meetings", "wins_a", "wins_b",
            (F.col("meetings") - F.col("wins_a") - F.col("wins_b")).alias("undecided"),
        )
    )


def votes(tables: Tables) -> DataFrame:
    """``voter, winner, votes``: in how many matches ``voter`` lost and the other one won."""
    sides = match_sides(tables)
    losers = sides.filter("lost").select("match_id", F.col("athlete_id").alias("voter"))
    winners = sides.filter("won").select("match_id", F.col("athlete_id").alias("winner"))
    return (
        losers.join(winners, "match_id")
        .filter(F.col("voter") != F.col("winner"))
        .groupBy("voter", "winner")
        .agg(F.count(F.lit(1)).alias("votes"))
    )


def medal_table(tables: Tables) -> DataFrame:
    """Medals of profiled athletes per competition: ``competition, place, athlete_id, name, gold, silver, bronze``.

    Gold is a won final (stage ``F``), silver a final lost and not also won, bronze a won match for
    third place (stage ``3RD``). All years and weight classes of a competition count together, a
    repeated row once, and a match whose rows disagree on competition or stage not at all. Places go
    by gold, then silver, then bronze; equals share one.
    """
    where = F.struct("competition", "stage")
    matches = (
        tables.match.groupBy(F.col("id").alias("match_id"))
        .agg(F.min(where).alias("at"), F.max(where).alias("other"))
        .filter(F.col("at").eqNullSafe(F.col("other")) & F.col("at.stage").isin("F", "3RD"))
        .select("match_id", "at.competition", (F.col("at.stage") == "F").alias("final"))
    )
    medals = (
        match_sides(tables)
        .join(matches, "match_id")
        .groupBy("competition", "athlete_id")
        .agg(
            F.count_if(F.col("final") & F.col("won")).alias("gold"),
            F.count_if(F.col("final") & F.col("lost") & ~F.col("won")).alias("silver"),
            F.count_if(~F.col("final") & F.col("won")).alias("bronze"),
        )
        .filter("gold + silver + bronze > 0")
    )
    order = Window.partitionBy("competition").orderBy(F.desc("gold"), F.desc("silver"), F.desc("bronze"))
    return (
        medals.withColumn("place", F.rank().over(order).cast("long"))
        .join(profiled_names(tables.athlete).withColumnRenamed("id", "athlete_id"), "athlete_id")
        .select("competition", "place", "athlete_id", "name", "gold", "silver", "bronze")
    )
