"""Table rows of stored pages, parsed on the executors.

``parse_pages`` is a narrow transformation: each task parses its own pages with
:func:`tatami.functions.html.table_rows` inside ``mapInArrow`` and emits one row per
table row, so no page crosses the network and only the page's url and html columns are read
from the scan. Parsing is CPU-bound, so a scan that yields fewer partitions than the
cluster has cores (a small page table) is spread round-robin first; a large table already
has enough partitions and is parsed where it is read. Pages reach Python in Arrow batches of
``spark.sql.execution.arrow.maxRecordsPerBatch`` rows; lower it when pages are very large. A page whose record table lacks a ``<tbody>`` emits one marker row with a null
``row_pos`` so that validation can report it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tatami.functions.html import table_rows
from tatami.session import ensure_package_on_executors
from tatami.schemas import CELL

# The class of the record table on athlete pages.
RECORD_TABLE_CLASS = "table table-striped sort_table"

PARSED = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("row_pos", T.IntegerType()),
        T.StructField("cells", T.ArrayType(CELL)),
        T.StructField("table_state", T.StringType()),
    ]
)

_ARROW_CELL = pa.struct(
    [("text", pa.string()), ("span_text", pa.string()), ("href", pa.string())]
)
_ARROW_PARSED = pa.schema(
    [
        ("url", pa.string()),
        ("row_pos", pa.int32()),
        ("cells", pa.list_(_ARROW_CELL)),
        ("table_state", pa.string()),
    ]
)


# Pages turned into Python texts at once, and table rows after which they go back to Spark. Both keep a
# worker's memory the same whether its task has few pages or many.
PAGES_AT_ONCE = 64
OUTPUT_ROWS_PER_BATCH = 2_000


def _parser(table_class: str | None):
    def batch(urls, positions, cells, states) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [
                pa.array(urls, pa.string()),
                pa.array(positions, pa.int32()),
                pa.array(cells, pa.list_(_ARROW_CELL)),
                pa.array(states, pa.string()),
            ],
            schema=_ARROW_PARSED,
        )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out_url, out_pos, out_cells, out_state = [], [], [], []
        lots = (b.slice(start, PAGES_AT_ONCE) for b in batches for start in range(0, b.num_rows, PAGES_AT_ONCE))
        for page_batch in lots:
            urls = page_batch.column("url").to_pylist()
            htmls = page_batch.column("html").to_pylist()
            for url, html in zip(urls, htmls):
                state, rows = table_rows(html or "", table_class)
                if state == "no_tbody":
                    out_url.append(url)
                    out_pos.append(None)
                    out_cells.append(None)
                    out_state.append(state)
                for pos, row in enumerate(rows, start=1):
                    out_url.append(url)
                    out_pos.append(pos)
                    out_cells.append(row)
                    out_state.append(state)
                if len(out_url) >= OUTPUT_ROWS_PER_BATCH:
                    yield batch(out_url, out_pos, out_cells, out_state)
                    out_url, out_pos, out_cells, out_state = [], [], [], []
        if out_url:
            yield batch(out_url, out_pos, out_cells, out_state)

    return parse


def parse_pages(pages: DataFrame, table_class: str | None = None) -> DataFrame:
    """``url, row_pos, cells, table_state`` for every table row of every page as given.

    Pages delivered twice are parsed twice; callers deduplicate the (much smaller) rows.
    """
    spark = pages.sparkSession
    ensure_package_on_executors(spark)
    narrow = pages.select("url", "html")
    cores = spark.sparkContext.defaultParallelism
    if not narrow.isStreaming and narrow.rdd.getNumPartitions() < cores:
        narrow = narrow.repartition(cores)
    return narrow.mapInArrow(_parser(table_class), PARSED)


def distinct_page_rows(parsed: DataFrame) -> DataFrame:
    """Parsed rows with repeated deliveries of a page removed.

    Copies of a page are identical, so one row per ``(url, row_pos)`` is kept. Copies that
    land in the same task collapse there before the shuffle, so a page delivered very many
    times never concentrates its copies in one task.
    """
    return parsed.dropDuplicates(["url", "row_pos"])


def html_table_rows(pages: DataFrame, table_class: str | None = RECORD_TABLE_CLASS) -> DataFrame:
    """One row per ``<tr>`` with ``<td>`` cells of each distinct page: ``url, row_pos, cells``.

    With a class, only the ``<tbody>`` of the first table of exactly that class is read and a
    page without it gives no rows; without one, every row of the page is read.
    """
    parsed = distinct_page_rows(parse_pages(pages, table_class))
    return parsed.filter(F.col("row_pos").isNotNull()).select("url", "row_pos", "cells")
