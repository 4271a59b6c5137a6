"""Report jobs over the snapshot tables of a table folder.

The SQL constants beside the jobs state the same results in plain SQL over the tables
``athlete``, ``match_entry`` and ``performance``; the test suite runs them in DuckDB and
compares. Exact two-decimal percentages are written there as integer arithmetic,
``(20000*n + d) // (2*d) / 100``, which rounds halves away from zero for counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tatami.operators import aggregates, joins, meetings
from tatami.operators.resolve import with_inverted_result
from tatami.plans import ratings, reports
from tatami.sources.tables import read_table, read_tables

NON_FINISH_SQL = (
    "(method LIKE 'Pts:%' OR method LIKE 'EBI%' OR method IN "
    "('N/A', 'Points', 'DQ', 'Referee Decision', 'Adv', 'Pen', '---', 'Advantages'))"
)


def _pct(n: str, d: str) -> str:
    return f"CASE WHEN {d} = 0 THEN NULL ELSE ((20000 * {n} + {d}) // (2 * {d})) / 100.0 END"


_TRIPLES = """
    FROM athlete a
    JOIN performance p ON a.id = p.athlete_id
    JOIN match_entry m ON m.id = p.match_id
"""


def athlete_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wins-versus-finishes rows per profiled athlete (percentages may be null)."""
    return reports.athlete_records(read_tables(spark, tables_dir))


def athlete_records_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wins-versus-finishes rows as a chart consumes them: missing percentages are 0.0."""
    return reports.athlete_records(read_tables(spark, tables_dir), fill_zero=True)


def method_specialists(spark: SparkSession, tables_dir: str, method: str = "Armbar") -> DataFrame:
    """Specialists of ``method``: many wins, more than one by it, at least one real finish."""
    return reports.method_specialists(read_tables(spark, tables_dir), method)


def method_specialists_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The specialists report asked for the decision method ``Points``."""
    return reports.method_specialists(read_tables(spark, tables_dir), method="Points")


def specialists_all_methods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The specialists report for every method in the dashboard's list, in one job."""
    return reports.specialists_all_methods(read_tables(spark, tables_dir))


def common_finishes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finishing methods above 40 match rows, in method order: the dashboard's method list."""
    return aggregates.common_finishes(read_table(spark, tables_dir, "match_entry"))


def method_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match rows per method text, finishing or not, above 40."""
    return aggregates.method_counts(read_table(spark, tables_dir, "match_entry"))


METHOD_COUNTS_SQL = """
SELECT method, CAST(COUNT(*) AS BIGINT) AS num_occurrences
FROM match_entry GROUP BY method HAVING COUNT(*) > 40
"""


def win_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wins and matches for every athlete row, stubs included."""
    t = read_tables(spark, tables_dir)
    return aggregates.win_counts(t.athlete, t.performance, t.match)


WIN_COUNTS_SQL = f"""
SELECT a.id, a.name,
       CAST(SUM(CASE WHEN result = 'W' THEN 1 ELSE 0 END) AS BIGINT) AS wins,
       CAST(COUNT(*) AS BIGINT) AS total_matches
{_TRIPLES}
GROUP BY a.id, a.name
"""


def athlete_win_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win rate per athlete id straight from the performance rows."""
    return aggregates.athlete_win_rates(read_table(spark, tables_dir, "performance"))


ATHLETE_WIN_RATES_SQL = f"""
WITH c AS (
  SELECT athlete_id,
         CAST(SUM(CASE WHEN result = 'W' THEN 1 ELSE 0 END) AS BIGINT) AS wins,
         CAST(COUNT(*) AS BIGINT) AS matches
  FROM performance WHERE athlete_id IS NOT NULL GROUP BY athlete_id)
SELECT athlete_id, wins, matches, CAST({_pct('wins', 'matches')} AS DOUBLE) AS win_percent FROM c
"""


def finish_counts_null_as_finish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finishing wins per athlete, a win with no recorded method counting as a finish."""
    t = read_tables(spark, tables_dir)
    return aggregates.finish_counts(t.athlete, t.performance, t.match, null_is_finish=True)


FINISH_COUNTS_NULL_AS_FINISH_SQL = f"""
SELECT a.id, a.name,
       CAST(SUM(CASE WHEN result = 'W' AND (method IS NULL OR NOT {NON_FINISH_SQL})
                     THEN 1 ELSE 0 END) AS BIGINT) AS subs
{_TRIPLES}
GROUP BY a.id, a.name
"""


def finish_counts_null_excluded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finishing wins per athlete, only recorded finishing methods counting."""
    t = read_tables(spark, tables_dir)
    return aggregates.finish_counts(t.athlete, t.performance, t.match, null_is_finish=False)


FINISH_COUNTS_NULL_EXCLUDED_SQL = f"""
SELECT a.id, a.name, CAST(COUNT(*) AS BIGINT) AS subs
{_TRIPLES}
WHERE result = 'W' AND method IS NOT NULL AND NOT {NON_FINISH_SQL}
GROUP BY a.id, a.name
"""


def method_win_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Armbar wins per athlete with a match (0 when none)."""
    t = read_tables(spark, tables_dir)
    return aggregates.method_win_counts(t.athlete, t.performance, t.match, "Armbar")


METHOD_WIN_COUNTS_SQL = f"""
SELECT a.id, a.name,
       CAST(SUM(CASE WHEN result = 'W' AND method = 'Armbar' THEN 1 ELSE 0 END) AS BIGINT)
         AS submissions
{_TRIPLES}
GROUP BY a.id, a.name
"""


def min_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiled athletes above the win and armbar-win thresholds, before the finish test."""
    t = read_tables(spark, tables_dir)
    return joins.min_support(t.athlete, t.performance, t.match)


MIN_SUPPORT_SQL = f"""
SELECT * FROM (
  SELECT a.id, a.name,
         CAST(SUM(CASE WHEN result = 'W' THEN 1 ELSE 0 END) AS BIGINT) AS wins,
         CAST(SUM(CASE WHEN result = 'W' AND method = 'Armbar' THEN 1 ELSE 0 END) AS BIGINT)
           AS submissions
  {_TRIPLES}
  WHERE a.url <> ''
  GROUP BY a.id, a.name)
WHERE wins > 10 AND submissions > 1
"""


def with_any_finish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiled athletes who won at least once by a recorded finishing method."""
    t = read_tables(spark, tables_dir)
    return joins.with_any_finish(t.athlete, t.performance, t.match)


WITH_ANY_FINISH_SQL = f"""
SELECT DISTINCT a.id, a.name
FROM athlete a
WHERE a.url <> '' AND a.id IN (
  SELECT p.athlete_id FROM performance p JOIN match_entry m ON m.id = p.match_id
  WHERE p.result = 'W' AND m.method IS NOT NULL AND NOT {NON_FINISH_SQL})
"""


def profiled_athletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Athlete rows with a profile page."""
    return joins.profiled_athletes(read_table(spark, tables_dir, "athlete"))


PROFILED_ATHLETES_SQL = "SELECT id, name, nickname, url FROM athlete WHERE url <> ''"


def athlete_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every athlete row joined to its performances and their matches."""
    t = read_tables(spark, tables_dir)
    return joins.athlete_matches(t.athlete, t.performance, t.match)


ATHLETE_MATCHES_SQL = f"""
SELECT a.id AS athlete_id, a.name, a.url, p.match_id, p.result,
       m.year, m.competition, m.method, m.stage, m.weight
{_TRIPLES}
"""


def finish_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every match row marked as ending by a finish or not."""
    return reports.finish_flags(read_table(spark, tables_dir, "match_entry"))


FINISH_FLAGS_SQL = f"""
SELECT id, method, CASE WHEN method IS NULL THEN NULL ELSE NOT {NON_FINISH_SQL} END AS is_finish
FROM match_entry
"""


def invert_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every performance row with the result its opponent would be given."""
    return with_inverted_result(read_table(spark, tables_dir, "performance"))


INVERT_RESULTS_SQL = """
SELECT match_id, athlete_id, result,
       CASE WHEN result = 'W' THEN 'L' WHEN result = 'L' THEN 'W' ELSE 'D' END AS inverted
FROM performance
"""


def matches_without_two_sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches whose number of performance rows is not two."""
    t = read_tables(spark, tables_dir)
    return aggregates.matches_without_two_sides(t.match, t.performance)


MATCHES_WITHOUT_TWO_SIDES_SQL = """
SELECT m.id AS match_id, CAST(COUNT(p.match_id) AS BIGINT) AS sides
FROM (SELECT DISTINCT id FROM match_entry WHERE id IS NOT NULL) m
LEFT JOIN performance p ON p.match_id = m.id
GROUP BY m.id
HAVING COUNT(p.match_id) <> 2
"""


def snapshot_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the three snapshot tables."""
    t = read_tables(spark, tables_dir)
    return aggregates.table_counts(athlete=t.athlete, match=t.match, performance=t.performance)


SNAPSHOT_COUNTS_SQL = """
SELECT 'athlete' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows FROM athlete
UNION ALL SELECT 'match', CAST(COUNT(*) AS BIGINT) FROM match_entry
UNION ALL SELECT 'performance', CAST(COUNT(*) AS BIGINT) FROM performance
"""


def athlete_season_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wins, finishing wins and matches per profiled athlete and season."""
    return reports.athlete_season_records(read_tables(spark, tables_dir))


ATHLETE_SEASON_RECORDS_SQL = f"""
WITH c AS (
  SELECT a.id, a.name, m.year,
         CAST(SUM(CASE WHEN result = 'W' THEN 1 ELSE 0 END) AS BIGINT) AS wins,
         CAST(SUM(CASE WHEN result = 'W' AND (method IS NULL OR NOT {NON_FINISH_SQL})
                       THEN 1 ELSE 0 END) AS BIGINT) AS subs,
         CAST(COUNT(*) AS BIGINT) AS total_matches
  {_TRIPLES}
  WHERE a.url <> ''
  GROUP BY a.id, a.name, m.year)
SELECT id, name, year, wins, subs, total_matches,
       CAST({_pct('wins', 'total_matches')} AS DOUBLE) AS win_percent
FROM c
"""


def competition_method_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each finishing method among each competition's finishes."""
    return reports.competition_method_mix(read_table(spark, tables_dir, "match_entry"))


COMPETITION_METHOD_MIX_SQL = f"""
WITH c AS (
  SELECT competition, method, CAST(COUNT(*) AS BIGINT) AS matches
  FROM match_entry
  WHERE method IS NOT NULL AND NOT {NON_FINISH_SQL}
  GROUP BY competition, method),
t AS (SELECT competition, SUM(matches) AS total FROM c GROUP BY competition)
SELECT c.competition, c.method, c.matches,
       CAST({_pct('c.matches', 't.total')} AS DOUBLE) AS share_percent
FROM c JOIN t ON c.competition = t.competition
"""


def head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results between each pair of profiled athletes who met more than once."""
    return meetings.head_to_head(read_tables(spark, tables_dir))


def athlete_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiled athletes rated by whom they beat."""
    return ratings.athlete_ratings(read_tables(spark, tables_dir))


def medal_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiled athletes of each competition by the finals and third-place matches they won."""
    return meetings.medal_table(read_tables(spark, tables_dir))
