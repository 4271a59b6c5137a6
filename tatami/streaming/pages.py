"""Parse athlete pages as they are saved, so the monthly crawl starts from parsed rows.

A crawler writes pages into a folder as Parquet files of ``(url, html, fetched_at)`` while it
downloads. A streaming query picks up each new file, parses its pages on the executors and
appends the table rows to a Parquet table; its checkpoint folder records which files are
done, so every page is parsed exactly once even across restarts. Parsing is stateless:
copies of a page (a page fetched twice) are both parsed and dropped later, when the crawl
reads the rows with :func:`read_parsed_pages`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tatami.operators.extract import classify_record_rows
from tatami.operators.html import RECORD_TABLE_CLASS, parse_pages
from tatami.schemas import PAGES


def page_stream(spark: SparkSession, pages_folder: str, files_per_batch: int | None = None) -> DataFrame:
    """New page files of ``pages_folder`` as a stream of ``(url, html, fetched_at)``."""
    reader = spark.readStream.schema(PAGES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(pages_folder)


def start_page_parsing(
    spark: SparkSession,
    pages_folder: str,
    parsed_folder: str,
    checkpoint_folder: str,
    table_class: str = RECORD_TABLE_CLASS,
    available_now: bool = False,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start parsing new pages of ``pages_folder`` into the Parquet table ``parsed_folder``.

    ``available_now`` processes the files present at start and stops (a catch-up run);
    otherwise the query keeps running and picks up files as they appear.
    """
    parsed = parse_pages(page_stream(spark, pages_folder, files_per_batch), table_class)
    writer = (
        parsed.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_folder)
        .option("path", parsed_folder)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_parsed_pages(spark: SparkSession, parsed_folder: str) -> DataFrame:
    """The parsed table as record rows ``page_url, row_pos, cells, reason``, copies dropped."""
    return classify_record_rows(spark.read.parquet(parsed_folder))
