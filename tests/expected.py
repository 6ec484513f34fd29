"""Compare job output with its reference SQL, falling back to its row-by-row implementation."""

from pyspark.sql import DataFrame

from fleettrail.plans.sql import sql_equivalents
from tests.brute_force import REFERENCE_JOBS, load_policy_secrets, normalize_row
from tests.composed import COMPOSED_JOBS
from tests.support import assert_same_rows, collect_rows, run_sql

SQL_STATEMENTS = sql_equivalents()
EXACT_JOBS = sorted([*SQL_STATEMENTS, *REFERENCE_JOBS, *COMPOSED_JOBS])


def assert_matches_reference(
    job_name: str, result_df: DataFrame, data_dir: str
) -> None:
    if job_name in SQL_STATEMENTS:
        assert_same_rows(
            result_df, run_sql(SQL_STATEMENTS[job_name], data_dir).to_pylist()
        )
        return
    secrets = load_policy_secrets(data_dir)
    actual_rows = [normalize_row(row, secrets) for row in collect_rows(result_df)]
    assert_same_rows(
        actual_rows, list((REFERENCE_JOBS | COMPOSED_JOBS)[job_name](data_dir))
    )
