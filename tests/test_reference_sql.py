"""Jobs compared with independent DuckDB SQL over the same input tables."""

import pytest

from placetrail import jobs
from placetrail.oracle import ORACLE_SQL

from compare import diff, rows_of_duckdb, rows_of_spark


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, scale):
    import os

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    df = getattr(jobs, name)(spark, data_dir)
    cols = df.columns
    got = rows_of_spark(df, cols)
    want = rows_of_duckdb(ORACLE_SQL[name], data_dir, cols)
    only_spark, only_sql = diff(got, want)
    assert got == want, f"{name}: only in job {only_spark}; only in SQL {only_sql}"
