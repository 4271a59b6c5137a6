"""Ratings of athletes by whom they beat.

Every loss is a vote for the winner. A rating is passed on along the votes its athlete gave: most of
it comes from the ratings of those who were beaten, a small part is the same for everyone. So a win
over a strong athlete counts for more than one over a weak one.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tatami.operators.meetings import profiled_names, votes
from tatami.sources.storage import stored
from tatami.sources.tables import Tables


def athlete_ratings(tables: Tables, passed_on: float = 0.85, tolerance: float = 1e-8) -> DataFrame:
    """``id, name, beaten, rating`` of every profiled athlete.

    An athlete passes ``passed_on`` of its rating to those it lost to, in proportion to the matches.
    What athletes without a loss would pass is shared by all. Ratings average 1 and none is below
    ``1 - passed_on``. ``beaten`` is how many different athletes lost to this one.

    Ratings are improved round by round. They stop when another round would move them by less than
    ``tolerance`` on average: an error shrinks by ``passed_on`` a round at least, so all later rounds
    together move them by at most the last change times ``passed_on / (1 - passed_on)``.

    A rating is what everyone gets plus a share of what the athlete received, so a round keeps only the
    latter, and only for athletes with votes. The votes stay where they are, partitioned by voter; what
    moves is two numbers per athlete and the sums that each task has for a winner.
    """
    shares = votes(tables)
    given = shares.groupBy("voter").agg(F.sum("votes").alias("given"))
    share = (F.col("votes") / F.col("given")).alias("share")
    graph = stored(shares.join(given, "voter").select("voter", "winner", share), "votes")
    athletes = stored(profiled_names(tables.athlete), "athletes")
    count = athletes.count()
    partitions = int(graph.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = graph.repartition(partitions, "voter").persist(StorageLevel.MEMORY_AND_DISK)
    nothing = F.lit(0.0)
    state = graph.select(F.col("voter").alias("id"), nothing.alias("received")).distinct()
    everyone, change = 1.0, float("inf")
    try:
        while count and change * passed_on / (1 - passed_on) > tolerance * count:
            passed = F.col("share") * (F.lit(everyone) + F.lit(passed_on) * F.col("received"))
            given_now = kept.join(state.withColumnRenamed("id", "voter"), "voter").select(
                F.col("winner").alias("id"), passed.alias("received"), nothing.alias("before")
            )
            before = state.select("id", nothing.alias("received"), F.col("received").alias("before"))
            sums = given_now.unionByName(before).groupBy("id").agg(F.sum("received").alias("received"), F.sum("before").alias("before"))
            state = stored(sums, "ratings")
            # What was not received is what athletes without a loss have; it goes to all.
            total = state.agg(F.sum("received").alias("received"), F.count(F.lit(1)).alias("athletes")).first()
            now = 1 - passed_on + passed_on * (count - (total["received"] or 0.0)) / count
            moved = F.abs(F.lit(now - everyone) + F.lit(passed_on) * (F.col("received") - F.col("before")))
            others = abs(now - everyone) * (count - total["athletes"])
            change = (state.agg(F.sum(moved)).first()[0] or 0.0) + others
            everyone = now
    finally:
        kept.unpersist()
    beaten = graph.groupBy(F.col("winner").alias("id")).agg(F.count(F.lit(1)).alias("beaten"))
    return (
        athletes.join(beaten, "id", "left")
        .join(state.select("id", "received"), "id", "left")
        .select(
            "id", "name", F.coalesce("beaten", F.lit(0).cast("long")).alias("beaten"),
            (F.lit(everyone) + F.lit(passed_on) * F.coalesce("received", nothing)).alias("rating"),
        )
    )
