"""Named snapshots of the athlete, match and performance tables, in Parquet or CSV.

Layout under a root folder::

    <root>/<name>/<version>/athlete/        one folder per table
    <root>/<name>/<version>/match/
    <root>/<name>/<version>/performance/
    <root>/<name>/_commits/<version>/       one-row record: the version is complete

A write puts all tables into a fresh version folder and only then adds the commit record.
Readers take the newest committed version of a name, so a snapshot changes for readers in
one step, a write that fails half-way is never seen, and rewriting a name replaces its
content completely while other names are untouched. Nothing is deleted; superseded versions
stay readable by their folder. This assumes one writer per name at a time.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tatami.operators.evolve import FirstVersionTables, upgrade
from tatami.schemas import SNAPSHOT_COLUMNS
from tatami.sources.storage import commit_records, new_run_id
from tatami.sources.tables import Tables

# Snapshot tables in the order they are written.
TABLE_NAMES = ("athlete", "match", "performance")

# Tables of the first schema version, and the mark of a snapshot stored that way.
FIRST_VERSION_COLUMNS = {
    "athlete": ["id", "name", "nickname"],
    "athlete_url": ["id", "url", "athlete_id"],
    "match": ["id", "year", "competition", "method"],
    "performance": ["match_id", "athlete_id", "result"],
}
FIRST_VERSION = "parquet, first schema version"

# CSV options that make text round-trip exactly: quotes doubled, fields may hold newlines,
# spaces kept, '' written as "" and null written as \N.
CSV_NULL = "\\N"
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": CSV_NULL,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    **CSV_OPTIONS,
    "emptyValue": "",
    "multiLine": "true",
    "inferSchema": "false",
    "mode": "FAILFAST",
}


def default_snapshot_name() -> str:
    """Today's date (UTC) as ``YYYY-MM-DD``."""
    return datetime.now(timezone.utc).strftime("%Y-%m-%d")


def snapshot_folder(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _marked_nulls(df: DataFrame) -> DataFrame:
    """``df`` with one more backslash before text that reads like the null mark."""
    text = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    return df.withColumns({c: F.when(F.col(c).rlike(r"^\\+N$"), F.concat(F.lit("\\"), c)).otherwise(F.col(c)) for c in text})


def _unmarked_nulls(df: DataFrame) -> DataFrame:
    """The text that :func:`_marked_nulls` was given."""
    return df.withColumns({c: F.when(F.col(c).rlike(r"^\\{2,}N$"), F.expr(f"substring(`{c}`, 2)")).otherwise(F.col(c)) for c in df.columns})


def write_snapshot(
    tables: dict[str, DataFrame],
    root: str,
    name: str | None = None,
    fmt: str = "parquet",
    extra: dict[str, DataFrame] | None = None,
) -> tuple[str, str, dict[str, int]]:
    """Write a snapshot version and commit it. Returns ``(name, version_folder, counts)``.

    ``tables`` maps ``athlete``, ``match`` and ``performance`` to DataFrames; their columns are
    written in the fixed snapshot order. ``extra`` tables (such as rejects) are written in
    the same version folder as Parquet. Counts are read back from the written files.
    """
    name = name or default_snapshot_name()
    version = new_run_id()
    folder = f"{snapshot_folder(root, name)}/{version}"
    counts: dict[str, int] = {}
    spark = None
    for table in TABLE_NAMES:
        df = tables[table].select(*SNAPSHOT_COLUMNS[table])
        spark = df.sparkSession
        path = f"{folder}/{table}"
        if fmt == "parquet":
            df.write.parquet(path)
            counts[table] = spark.read.parquet(path).count()
        elif fmt == "csv":
            _marked_nulls(df).write.options(**CSV_OPTIONS).csv(path)
            counts[table] = spark.read.options(**CSV_READ_OPTIONS).csv(path).count()
        else:
            raise ValueError(f"unknown snapshot format {fmt!r}")
    for table, df in (extra or {}).items():
        df.write.parquet(f"{folder}/{table}")
    record = spark.createDataFrame(
        [(version, fmt, counts["athlete"], counts["match"], counts["performance"])],
        "version STRING, format STRING, athlete LONG, match LONG, performance LONG",
    )
    record.coalesce(1).write.parquet(f"{snapshot_folder(root, name)}/_commits/{version}")
    return name, folder, counts


def write_first_version(tables: FirstVersionTables, root: str, name: str | None = None) -> str:
    """Write a snapshot in the first schema version, with its URL table, under a name; returns the name."""
    name = name or default_snapshot_name()
    version = new_run_id()
    folder = f"{snapshot_folder(root, name)}/{version}"
    for table, columns in FIRST_VERSION_COLUMNS.items():
        getattr(tables, table).select(*columns).write.parquet(f"{folder}/{table}")
    spark = tables.athlete.sparkSession
    counts = [spark.read.parquet(f"{folder}/{table}").count() for table in TABLE_NAMES]
    record = spark.createDataFrame(
        [(version, FIRST_VERSION, *counts)], "version STRING, format STRING, athlete LONG, match LONG, performance LONG"
    )
    record.coalesce(1).write.parquet(f"{snapshot_folder(root, name)}/_commits/{version}")
    return name


def read_any_version(spark: SparkSession, root: str, name: str) -> Tables | FirstVersionTables:
    """Snapshot ``name`` in the schema version it was stored in."""
    folder, fmt = _committed(spark, root, name)
    if fmt != FIRST_VERSION:
        return read_snapshot_folder(spark, folder, fmt)
    return FirstVersionTables(**{t: spark.read.parquet(f"{folder}/{t}") for t in FIRST_VERSION_COLUMNS})


def current_version(spark: SparkSession, root: str, name: str) -> tuple[str, str] | None:
    """``(version_folder, format)`` of the newest committed version of ``name``, or None."""
    commits = commit_records(spark, f"{snapshot_folder(root, name)}/_commits")
    if commits is None:
        return None
    latest = commits.orderBy(F.col("version").desc()).select("version", "format").limit(1).collect()
    if not latest:
        return None
    return f"{snapshot_folder(root, name)}/{latest[0]['version']}", latest[0]["format"]


def _conformed(df: DataFrame, table: str) -> DataFrame:
    """Bind columns by name and give ids integer type and year text type, whatever stored.

    An id that is no integer stops the read, since a row without its id would lose its link unnoticed.
    """
    cols = []
    for c in SNAPSHOT_COLUMNS[table]:
        if c in ("id", "match_id", "athlete_id"):
            text = F.col(c).cast("string")
            refused = F.raise_error(F.concat(F.lit(f"{table}.{c} is no integer: "), text)).cast("long")
            cols.append(F.when(text.isNotNull(), F.coalesce(text.try_cast("long"), refused)).alias(c))
        else:
            cols.append(F.col(c).cast("string").alias(c))
    return df.select(*cols)


def read_snapshot_folder(spark: SparkSession, folder: str, fmt: str = "parquet") -> Tables:
    """The three tables of one version folder, columns bound by name."""
    out = {}
    for table in TABLE_NAMES:
        path = f"{folder}/{table}"
        if fmt == "csv":
            df = _unmarked_nulls(spark.read.options(**CSV_READ_OPTIONS).csv(path))
        else:
            df = spark.read.parquet(path)
        out[table] = _conformed(df, table)
    return Tables(athlete=out["athlete"], match=out["match"], performance=out["performance"])


def _committed(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    found = current_version(spark, root, name)
    if found is None:
        raise FileNotFoundError(f"no committed snapshot {name!r} under {root}")
    return found


def read_snapshot(spark: SparkSession, root: str, name: str) -> Tables:
    """The tables of the newest committed version of snapshot ``name`` under ``root``.

    One stored in the first schema version is returned in the current one.
    """
    folder, fmt = _committed(spark, root, name)
    if fmt == FIRST_VERSION:
        return upgrade(read_any_version(spark, root, name))[0]
    return read_snapshot_folder(spark, folder, fmt)


def read_csv_tables(spark: SparkSession, folder: str) -> Tables:
    """Three CSV tables with headers in ``folder``, bound by header name, ids cast after reading."""
    return read_snapshot_folder(spark, folder, "csv")


def write_parquet_snapshot(tables: Tables, root: str, name: str | None = None) -> str:
    """Write ``tables`` as Parquet snapshot ``name`` (default: today) under ``root``; returns the name."""
    written, _, _ = write_snapshot(
        {"athlete": tables.athlete, "match": tables.match, "performance": tables.performance}, root, name
    )
    return written


def write_csv_snapshot(tables: Tables, root: str, name: str | None = None) -> str:
    """Write ``tables`` as CSV snapshot ``name`` (default: today) under ``root``; returns the name."""
    written, _, _ = write_snapshot(
        {"athlete": tables.athlete, "match": tables.match, "performance": tables.performance},
        root,
        name,
        fmt="csv",
    )
    return written


def read_parquet_snapshot(spark: SparkSession, root: str, name: str) -> Tables:
    """The newest committed version of snapshot ``name`` (Parquet or CSV) under ``root``."""
    return read_snapshot(spark, root, name)


def store_tables(tables, folder: str):
    """``tables``, a named tuple of DataFrames of any layout, written under ``folder`` and read back.

    Snapshots of the first version, which have a URL table and fewer columns, are stored this way.
    """
    for name, df in tables._asdict().items():
        df.write.parquet(f"{folder}/{name}")
    return type(tables)(*(df.sparkSession.read.parquet(f"{folder}/{name}") for name, df in tables._asdict().items()))
