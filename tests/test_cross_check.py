"""Every report with a SQL statement returns exactly what DuckDB computes from that SQL."""

from __future__ import annotations

import os

import pytest

from hirelens.plans import model_build, parity, reports
from hirelens.plans import sql as report_sql

from .helpers import duckdb_over, normalized, rows_of

_MODULES = (reports, model_build, parity)


def _job(name):
    for module in _MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    if name == "marketing_funnel_stream":
        return reports.channel_funnel
    raise KeyError(name)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_reports_match_sql(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} tables")
    con = duckdb_over(folder)
    mismatched = []
    for name in report_sql.available():
        df = _job(name)(spark, folder)
        rel = con.sql(report_sql.statement(name))
        if df.columns != list(rel.columns) or rows_of(df) != normalized(rel.fetchall()):
            mismatched.append(name)
    assert mismatched == []
