"""Dense, repeatable integer ids without funnelling rows through one task.

A global ``row_number()`` window sorts every row in a single task. Instead the rows are
range-partitioned on the order key and numbered within each partition; a table of one row
per partition (its row count) gives each partition its starting offset. That table is
bounded by the number of partitions, so broadcasting it is always safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tatami.sources.storage import checkpointed

_POS_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits

# Rows per range partition aimed for when sizing the numbering; far below 2**33.
ROWS_PER_PARTITION = 50_000_000


def dense_ids(
    df: DataFrame,
    order_by: list[Column | str],
    id_col: str = "id",
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """``df`` with ``id_col`` numbering its rows ``start, start+1, ...`` in ``order_by`` order.

    The order key should be unique; ties are numbered in an unspecified but fixed order.
    The ranged rows are checkpointed before numbering so that the partition boundaries, and
    therefore the ids, cannot change if a task is re-run. Unless ``partitions`` is given,
    the partition count grows with the row count so that no partition comes near the 2**33
    rows a position can hold.
    """
    spark = df.sparkSession
    if partitions:
        n = partitions
    else:
        rows = df.count()
        n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_PARTITION), 1)
    ranged = checkpointed(
        df.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_rid", F.monotonically_increasing_id())
    )
    ranged = ranged.withColumn("_pid", F.shiftright("_rid", _POS_BITS)).withColumn(
        "_pos", F.col("_rid").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    )
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = sizes.select("_pid", (F.sum("_n").over(running) - F.col("_n")).alias("_base"))
    numbered = ranged.join(F.broadcast(offsets), "_pid").withColumn(
        id_col, (F.col("_base") + F.col("_pos") + F.lit(start)).cast("long")
    )
    return numbered.drop("_rid", "_pid", "_pos", "_base")
