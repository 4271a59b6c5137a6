"""Stored pages: from a page table, or from HTML files a crawler saved to a folder.

Extraction reads ``(url, html)`` rows. Pages kept in a Parquet table are read as they are.
Pages saved as one file each are read whole with Spark's text source, and their address is
taken from a table that maps each saved file to the URL it was fetched from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_page_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet page table ``(url, html, fetched_at)``."""
    return spark.read.parquet(path).select("url", "html", "fetched_at")


def read_saved_files(spark: SparkSession, pattern: str, file_urls: DataFrame) -> DataFrame:
    """Pages saved as files matching ``pattern``, as ``(url, html, fetched_at)``.

    ``file_urls`` maps ``file`` (the saved file's full path, as Spark reports it) to ``url``
    and may carry ``fetched_at``; files without a row are skipped. Each file is read whole
    on the executors, so no page passes through the driver.
    """
    files = (
        spark.read.text(pattern, wholetext=True)
        .select(F.input_file_name().alias("file"), F.col("value").alias("html"))
    )
    meta = file_urls.select(
        "file",
        "url",
        (F.col("fetched_at") if "fetched_at" in file_urls.columns else F.lit(None).cast("timestamp")).alias(
            "fetched_at"
        ),
    )
    return files.join(meta, "file", "inner").select("url", "html", "fetched_at")
