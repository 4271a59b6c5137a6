"""The table folder: one Parquet table per name, as the crawler and the loader leave them.

A table folder holds ``roster_pages`` and ``athlete_pages`` (stored web pages) and the
snapshot tables ``athlete``, ``match_entry``, ``performance`` and ``athlete_url`` (the
legacy URL table of the first schema version).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

# File names of the snapshot tables inside a table folder.
ATHLETE_TABLE = "athlete"
MATCH_TABLE = "match_entry"
PERFORMANCE_TABLE = "performance"
ATHLETE_URL_TABLE = "athlete_url"
ROSTER_PAGES_TABLE = "roster_pages"
ATHLETE_PAGES_TABLE = "athlete_pages"


class Tables(NamedTuple):
    """The three tables of one snapshot."""

    athlete: DataFrame
    match: DataFrame
    performance: DataFrame


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a table folder. Column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str) -> Tables:
    """athlete, match and performance of a table folder."""
    return Tables(
        athlete=read_table(spark, tables_dir, ATHLETE_TABLE),
        match=read_table(spark, tables_dir, MATCH_TABLE),
        performance=read_table(spark, tables_dir, PERFORMANCE_TABLE),
    )
