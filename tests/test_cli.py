"""The command-line entry runs a job over a tables folder and refuses to replace output."""

from __future__ import annotations

import os

import pytest

from hirelens.__main__ import jobs, main
from hirelens.plans import reports

from .helpers import rows_of


def test_cli_writes_a_job_result_and_never_replaces_output(spark, small_tables, scratch):
    assert "monthly_kpis" in jobs() and "build_models" not in jobs()
    out = os.path.join(scratch, "kpis")
    assert main(["monthly_kpis", small_tables, out]) == 0
    assert rows_of(spark.read.parquet(out)) == rows_of(reports.monthly_kpis(spark, small_tables))
    with pytest.raises(Exception):
        main(["monthly_kpis", small_tables, out])
