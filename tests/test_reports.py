"""Reports over the snapshot tables, compared with the SQL statements of the same results."""

import pytest

from tatami.jobs import reports as jobs
from tests.oracle import assert_same, duck

CASES = [
    ("method_counts", jobs.METHOD_COUNTS_SQL),
    ("win_counts", jobs.WIN_COUNTS_SQL),
    ("athlete_win_rates", jobs.ATHLETE_WIN_RATES_SQL),
    ("finish_counts_null_as_finish", jobs.FINISH_COUNTS_NULL_AS_FINISH_SQL),
    ("finish_counts_null_excluded", jobs.FINISH_COUNTS_NULL_EXCLUDED_SQL),
    ("method_win_counts", jobs.METHOD_WIN_COUNTS_SQL),
    ("min_support", jobs.MIN_SUPPORT_SQL),
    ("with_any_finish", jobs.WITH_ANY_FINISH_SQL),
    ("profiled_athletes", jobs.PROFILED_ATHLETES_SQL),
    ("athlete_matches", jobs.ATHLETE_MATCHES_SQL),
    ("finish_flags", jobs.FINISH_FLAGS_SQL),
    ("invert_results", jobs.INVERT_RESULTS_SQL),
    ("matches_without_two_sides", jobs.MATCHES_WITHOUT_TWO_SIDES_SQL),
    ("snapshot_counts", jobs.SNAPSHOT_COUNTS_SQL),
    ("athlete_season_records", jobs.ATHLETE_SEASON_RECORDS_SQL),
    ("competition_method_mix", jobs.COMPETITION_METHOD_MIX_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, folder, name, sql):
    tables_dir = f"{data_root}/{folder}"
    df = getattr(jobs, name)(spark, tables_dir)
    n = assert_same(df, duck(tables_dir), sql, ordered=(name == "common_finishes"))
    if name not in ("method_specialists_points",):
        assert n > 0
