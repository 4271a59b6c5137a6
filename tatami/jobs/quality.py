"""Validation and schema-evolution jobs over the snapshot tables of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tatami.operators import evolve, quality
from tatami.sources.snapshot import store_tables
from tatami.sources.storage import work_folder
from tatami.sources.tables import (
    ATHLETE_TABLE,
    ATHLETE_URL_TABLE,
    MATCH_TABLE,
    read_table,
    read_tables,
)

# Year text trimmed of whitespace, as the conform step reads it.
_TRIM = r"regexp_replace(CAST(year AS VARCHAR), '^\s+|\s+$', '', 'g')"


def conform_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match rows coerced to database types, with a reject reason where they cannot be stored."""
    return quality.conform_matches(read_table(spark, tables_dir, MATCH_TABLE))


CONFORM_MATCHES_SQL = f"""
SELECT id,
       CASE WHEN regexp_full_match({_TRIM}, '[0-9]+') THEN TRY_CAST({_TRIM} AS INTEGER) END
         AS year_value,
       competition, method, stage, weight,
       CASE WHEN id IS NULL THEN 'null_id'
            WHEN length({_TRIM}) > 0
                 AND (NOT regexp_full_match({_TRIM}, '[0-9]+') OR TRY_CAST({_TRIM} AS INTEGER) IS NULL)
              THEN 'bad_year'
       END AS reject_reason
FROM match_entry
"""


def conform_athletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Athlete rows checked for the required id and name."""
    return quality.conform_athletes(read_table(spark, tables_dir, ATHLETE_TABLE))


CONFORM_ATHLETES_SQL = """
SELECT id, name, nickname, url,
       CASE WHEN id IS NULL THEN 'null_id' WHEN name IS NULL THEN 'null_name' END AS reject_reason
FROM athlete
"""


def duplicate_athlete_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Athlete ids on more than one row."""
    return quality.duplicate_keys(read_table(spark, tables_dir, ATHLETE_TABLE), "id")


DUPLICATE_ATHLETE_IDS_SQL = """
SELECT id, CAST(COUNT(*) AS BIGINT) AS n FROM athlete WHERE id IS NOT NULL
GROUP BY id HAVING COUNT(*) > 1
"""


def duplicate_match_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match ids on more than one row."""
    return quality.duplicate_keys(read_table(spark, tables_dir, MATCH_TABLE), "id")


DUPLICATE_MATCH_IDS_SQL = """
SELECT id, CAST(COUNT(*) AS BIGINT) AS n FROM match_entry WHERE id IS NOT NULL
GROUP BY id HAVING COUNT(*) > 1
"""


def conflicting_match_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each repeated match id, the columns its rows disagree on."""
    return quality.conflicting_match_rows(read_table(spark, tables_dir, MATCH_TABLE))


def _differs(c: str) -> str:
    return f"CASE WHEN COUNT(DISTINCT COALESCE('1' || CAST({c} AS VARCHAR), '0')) > 1 THEN '{c}' END"


CONFLICTING_MATCH_ROWS_SQL = f"""
SELECT id, list_filter([{', '.join(_differs(c) for c in quality.MATCH_VALUE_COLUMNS)}],
                       lambda x: x IS NOT NULL) AS differing
FROM match_entry WHERE id IS NOT NULL
GROUP BY id HAVING COUNT(*) > 1
"""


def orphan_performances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Performance rows whose athlete or match does not exist."""
    t = read_tables(spark, tables_dir)
    return quality.orphan_performances(t.performance, t.athlete, t.match)


ORPHAN_PERFORMANCES_SQL = """
SELECT * FROM (
  SELECT match_id, athlete_id, result,
         CASE WHEN na AND nm THEN 'both' WHEN na THEN 'athlete' WHEN nm THEN 'match' END AS missing
  FROM (
    SELECT p.*,
           p.athlete_id IS NOT NULL AND p.athlete_id NOT IN (SELECT id FROM athlete WHERE id IS NOT NULL) AS na,
           p.match_id IS NOT NULL AND p.match_id NOT IN (SELECT id FROM match_entry WHERE id IS NOT NULL) AS nm
    FROM performance p))
WHERE missing IS NOT NULL
"""


def merge_url_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema upgrade step: each athlete's url filled from the legacy URL table."""
    return evolve.merge_url_table(
        read_table(spark, tables_dir, ATHLETE_TABLE), read_table(spark, tables_dir, ATHLETE_URL_TABLE)
    )


MERGE_URL_TABLE_SQL = """
SELECT a.id, a.name, a.nickname,
       CASE WHEN COALESCE(u.n, 0) = 1 THEN u.url END AS url,
       CAST(COALESCE(u.n, 0) AS BIGINT) AS url_rows
FROM athlete a
LEFT JOIN (SELECT athlete_id, COUNT(*) AS n, ANY_VALUE(url) AS url FROM athlete_url
           WHERE athlete_id IS NOT NULL GROUP BY athlete_id) u
  ON u.athlete_id = a.id
"""


def url_table_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Athletes with more than one legacy URL row."""
    return evolve.url_table_conflicts(read_table(spark, tables_dir, ATHLETE_URL_TABLE))


URL_TABLE_CONFLICTS_SQL = """
SELECT athlete_id, CAST(COUNT(*) AS BIGINT) AS n,
       COALESCE(list_sort(list_distinct(list(url) FILTER (WHERE url IS NOT NULL))), []) AS urls
FROM athlete_url WHERE athlete_id IS NOT NULL
GROUP BY athlete_id HAVING COUNT(*) > 1
"""


def split_url_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema downgrade step: athletes without url and their URL table, both stored; returns the latter."""
    athlete, urls = evolve.split_url_table(read_table(spark, tables_dir, ATHLETE_TABLE))
    folder = work_folder(spark, "split-url")
    athlete.write.parquet(f"{folder}/athlete")
    urls.write.parquet(f"{folder}/athlete_url")
    return spark.read.parquet(f"{folder}/athlete_url")


def evolve_match_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The match table in the first layout, without stage and weight."""
    return evolve.evolve_match(read_table(spark, tables_dir, MATCH_TABLE), current=False)


EVOLVE_MATCH_DROP_SQL = "SELECT id, year, competition, method FROM match_entry"


def downgrade_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current snapshot stored in the first layout; returns the split-out URL table."""
    first = evolve.downgrade(read_tables(spark, tables_dir))
    return store_tables(first, work_folder(spark, "first-version")).athlete_url


def upgrade_snapshot(spark: SparkSession, first: evolve.FirstVersionTables) -> DataFrame:
    """A first-version snapshot stored in the current layout, with its URL conflicts; returns the athletes."""
    upgraded, conflicts = evolve.upgrade(first)
    folder = work_folder(spark, "upgraded")
    conflicts.write.parquet(f"{folder}/url_conflicts")
    return store_tables(upgraded, folder).athlete
