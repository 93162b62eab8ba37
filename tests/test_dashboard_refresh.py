"""The dashboard refresh, and reports from the status history. Rows and names here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from hirelens import schemas
from hirelens.operators import dashboard, workload
from hirelens.plans import dashboard_refresh, reports
from hirelens.sources import read_table

D = dt.date


def test_every_dataset_is_filtered_and_stored(spark, small_tables):
    found = dashboard_refresh.dashboard_refresh(spark, small_tables).collect()
    assert {r.dataset for r in found} == set(dashboard_refresh.KEYS)
    assert len({r[:4] for r in found}) == len(found)
    v = read_table(spark, small_tables, "vacancies").where(
        "opened_date between '2026-01-01' and '2026-03-31' and department in ('Engineering', 'Data')"
    )
    months = {(str(r.month), m): float(r[m]) for r in dashboard.vacancies_by_status(v).collect() for m in ("open", "filled", "cancelled")}
    assert months == {(r.key_1, r.measure): r.value for r in found if r.dataset == "vacancies_by_status"}
    banner = reports.dashboard_filtered_banner(spark, small_tables).first().asDict()
    assert {k: float(x) for k, x in banner.items()} == {r.measure: r.value for r in found if r.dataset == "kpi_banner"}
    assert spark.table("hirelens_dashboard.role_bottlenecks").columns == [
        "department", "role_title", "placements", "avg_days_to_fill"
    ]


def test_reopened_vacancies_count_again(spark):
    def vacancy(name, recruiter, opened):
        return (name, None, None, None, recruiter, opened, None, None, None, None, None)

    v = spark.createDataFrame(
        [vacancy("A", "R1", D(2025, 12, 5)), vacancy("A", "R1", D(2026, 1, 5)), vacancy("B", None, D(2026, 2, 28)),
         vacancy("C", "R1", None), vacancy(None, "R3", D(2026, 1, 1))],
        schemas.VACANCIES,
    )
    changes = spark.createDataFrame(
        [(1, "A", D(2026, 1, 31), "Open"), (2, "A", D(2026, 1, 31), " FILLED "), (3, "A", D(2026, 2, 1), "On Hold"),
         (4, "A", D(2026, 3, 31), "Cancelled"), (5, "B", D(2026, 4, 1), "Filled"), (6, None, None, None)],
        schemas.VACANCY_STATUS_CHANGES,
    )
    r = spark.createDataFrame([("R1", None, None, None, None), ("R2", None, None, None, None)], schemas.RECRUITERS)
    found = workload.recruiter_workload_at_month_end(v, changes, r, D(2026, 1, 1), D(2026, 3, 1)).collect()
    counts = {(x.month_end.month, x.recruiter_id): x.open_vacancies for x in found}
    assert len(found) == len(counts) == 12
    assert {k: n for k, n in counts.items() if n} == {(2, "R1"): 1, (2, None): 1, (3, None): 1}


def test_open_and_cancelled_vacancies_count_while_watched(spark):
    def vacancy(name, status, filled=None):
        return (name, None, None, "Data", None, D(2026, 1, 1), filled, status, None, None, None)

    v = spark.createDataFrame(
        [vacancy("A", "Filled", D(2026, 1, 11)), vacancy("B", "Filled", D(2026, 1, 21)), vacancy("C", "Open"),
         vacancy("D", "Cancelled"), vacancy("E", "Filled"), vacancy("F", "Filled", D(2025, 12, 1))],
        schemas.VACANCIES,
    )
    changes = spark.createDataFrame([(1, "D", D(2026, 1, 16), " cancelled")], schemas.VACANCY_STATUS_CHANGES)
    found = workload.unfilled_share_by_days_open(v, changes, D(2026, 3, 31)).orderBy("days_open").collect()
    # Four are watched for 10 days and one is filled then; D leaves on day 15, so two are left on day 20.
    assert [tuple(r) for r in found] == [("Data", 10, 4, 1, 75.0), ("Data", 20, 2, 1, 37.5)]
