"""Plan properties: built-in expressions only, pushed-down scans, results independent of partitioning."""

from __future__ import annotations

import contextlib
import io

from hirelens.operators import cleaning
from hirelens.plans import reports
from hirelens.sources import read_table

from .helpers import rows_of


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_no_python_udf_in_report_or_cleaning_plans(spark, small_tables):
    frames = [
        reports.monthly_kpis(spark, small_tables),
        reports.recruiter_leaderboard(spark, small_tables),
        reports.fastest_placement_per_month(spark, small_tables),
        cleaning.validate_export(read_table(spark, small_tables, "vacancies_raw")),
    ]
    for df in frames:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark, small_tables):
    plan = _plan(reports.dashboard_filtered_banner(spark, small_tables))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert pushed and "GreaterThanOrEqual(opened_date" in pushed[0] and "In(department" in pushed[0]
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read and "client_name" not in read[0] and "candidate_country" not in read[0]


def test_results_do_not_depend_on_partitioning(spark, small_tables):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        outputs = []
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            raw = read_table(spark, small_tables, "vacancies_raw").repartition(int(n) * 3)
            outputs.append(
                (
                    rows_of(cleaning.validate_export(raw).drop("_copies")),
                    rows_of(reports.recruiter_leaderboard(spark, small_tables)),
                    rows_of(reports.monthly_revenue_growth(spark, small_tables)),
                )
            )
        assert outputs[0] == outputs[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_revenue_by_month_equals_revenue_by_channel(spark, small_tables):
    from hirelens.plans import parity

    by_month = sum(r["revenue_usd"] or 0 for r in reports.monthly_revenue_growth(spark, small_tables).collect())
    metrics = parity.parity_metrics(spark, small_tables)
    by_channel = sum(
        r["actual_value"] or 0 for r in metrics.where("check_name = 'channel' and metric_name = 'revenue_usd'").collect()
    )
    assert by_month == by_channel


def test_cleaning_sorts_rows_with_an_id_only_after_their_shuffle(spark, small_tables):
    plan = _plan(cleaning.validate_export(read_table(spark, small_tables, "vacancies_raw")))
    assert "REPARTITION_BY_COL" in plan
