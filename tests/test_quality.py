"""Validation and schema-evolution jobs, compared with SQL and checked by round trips."""

import pytest

from tatami.jobs import quality as jobs
from tests.oracle import assert_same, duck

CASES = [
    ("conform_matches", jobs.CONFORM_MATCHES_SQL),
    ("conform_athletes", jobs.CONFORM_ATHLETES_SQL),
    ("duplicate_athlete_ids", jobs.DUPLICATE_ATHLETE_IDS_SQL),
    ("duplicate_match_ids", jobs.DUPLICATE_MATCH_IDS_SQL),
    ("conflicting_match_rows", jobs.CONFLICTING_MATCH_ROWS_SQL),
    ("orphan_performances", jobs.ORPHAN_PERFORMANCES_SQL),
    ("merge_url_table", jobs.MERGE_URL_TABLE_SQL),
    ("url_table_conflicts", jobs.URL_TABLE_CONFLICTS_SQL),
    ("evolve_match_drop", jobs.EVOLVE_MATCH_DROP_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_quality_matches_sql(spark, data_root, folder, name, sql):
    tables_dir = f"{data_root}/{folder}"
    df = getattr(jobs, name)(spark, tables_dir)
    assert_same(df, duck(tables_dir), sql)
