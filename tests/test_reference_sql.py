"""Each job with reference SQL returns exactly the rows the SQL states, in DuckDB."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_root, duck_rows, duck_with_tables, scale_dir, spark_rows
from wardlake.plans import data_jobs, reference_sql, reference_sql_names, reports
from wardlake.schema import TABLE_NAMES

JOB_MODULES = [reports, data_jobs]
JOBS = {name: getattr(m, name) for name in reference_sql_names() for m in JOB_MODULES if hasattr(m, name)}


@pytest.mark.parametrize("sf", ["0.001", "0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, name, sf):
    folder = scale_dir(sf) if sf != "odd" else os.path.join(data_root(), "odd")
    con = duck_with_tables(folder, TABLE_NAMES)
    cols, expected = duck_rows(con, reference_sql(name))
    df = JOBS[name](spark, folder)
    assert df.columns == cols
    got = spark_rows(df)
    missing, extra = expected - got, got - expected
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
