"""The status history against the vacancy table, the revenue forecast and the KPI cube, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from hirelens import schemas
from hirelens.operators import kpi_cube, marketing, models, status_history, workload

D = dt.date


def vacancies(spark, *rows):
    """Rows of ``vacancy_id, opened, filled, status`` with the other columns the same."""
    return spark.createDataFrame(
        [(i, "Acme", "Analyst", "Data", "R1", a, b, s, "Referral", Decimal("100.00"), "Chile") for i, a, b, s in rows], schemas.VACANCIES
    )


def changes(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.VACANCY_STATUS_CHANGES)


def test_findings(spark):
    v = vacancies(
        spark,
        ("fine", D(2026, 1, 1), D(2026, 1, 9), " FILLED"),
        ("late", D(2026, 1, 1), D(2026, 1, 8), "Filled"),
        ("undated", D(2026, 1, 1), None, "Filled"),
        ("open", D(2026, 1, 1), None, None),
        ("new", D(2026, 1, 1), None, "Open"),
        ("new", D(2026, 1, 1), None, "Open"),
        (None, D(2026, 1, 1), None, "Open"),
    )
    filled = [(n, i, D(2026, 1, 9), "Filled") for n, i in enumerate(["fine", "late", "undated", "gone"])]
    history = changes(spark, *filled, (9, "open", D(2026, 1, 2), "Filled"), (10, "open", D(2026, 1, 2), "Open"))
    found = sorted((r.vacancy_id, r.last_status, r.findings) for r in status_history.status_history_reconciliation(v, history).collect())
    assert found == [
        ("gone", "Filled", ["no vacancy"]), ("late", "Filled", ["fill date differs"]), ("new", None, ["no history"]),
        ("new", None, ["no history"]), ("open", "Open", ["status differs"]), ("undated", "Filled", ["fill date differs"]),
    ]


def test_days_to_fill_are_split(spark):
    v = vacancies(spark, ("a", D(2026, 1, 11), D(2026, 1, 31), "Filled"), ("b", D(2026, 1, 1), D(2026, 1, 1), "Filled"),
                  ("c", D(2026, 1, 9), D(2026, 1, 1), "Filled"), ("d", D(2026, 1, 1), None, "Open"))
    history = changes(
        spark,
        (1, "a", D(2026, 1, 1), "On hold"),  # two of its days come after the opening
        (2, "a", D(2026, 1, 13), "Open"),
        (4, "a", D(2026, 1, 20), " ON HOLD "), (3, "a", D(2026, 1, 20), "Open"),  # the greater id holds
        (5, "a", D(2026, 1, 25), "Cancelled"),
        (6, "a", D(2026, 1, 28), "Open"), (7, "a", D(2026, 1, 31), "Filled"),
    )
    rows = status_history.time_to_fill_breakdown(v, history).collect()
    assert [tuple(r) for r in rows] == [("Data", "Analyst", 2, 10.0, 5.0, 3.5, 1.5)]
    assert status_history.time_to_fill_breakdown(v.limit(0), history).collect() == []


def test_forecast_follows_the_curve(spark):
    # Of four vacancies, one is filled after 10 days and one after 40; two are still open after 20 and 30 days.
    v = vacancies(spark, ("a", D(2026, 5, 1), D(2026, 5, 11), "Filled"), ("b", D(2026, 5, 1), D(2026, 6, 10), "Filled"),
                  ("c", D(2026, 6, 10), D(2026, 8, 3), "Filled"), ("d", D(2026, 5, 31), None, "Open"))
    rows = workload.new_mrr_forecast(v, changes(spark), D(2026, 6, 30), 2).orderBy("month").collect()
    # Nobody outlasts day 40, which both reach in July.
    assert [tuple(r) for r in rows] == [("Data", D(2026, 7, 1), 2, 2.0, 200.0, 0), ("Data", D(2026, 8, 1), 2, 0.0, 0.0, 1)]
    with pytest.raises(ValueError):
        workload.new_mrr_forecast(v, changes(spark), D(2026, 6, 29), 2)


def test_revenue_is_shared_out_by_deals(spark):
    v = vacancies(spark, ("a", D(2026, 1, 1), D(2026, 1, 9), "Filled"), ("b", D(2026, 1, 1), D(2026, 3, 9), "Filled"))
    at = dt.datetime(2026, 4, 1)
    leads = [(D(2026, 1, 5), "Email", Decimal("100.00"), 1, 1, 1, 1, at), (D(2026, 1, 6), "Events", None, 1, 1, 1, 3, at),
             (D(2026, 3, 6), "Events", None, 1, 1, 1, 0, at)]
    monthly = models.fct_marketing_performance(models.stg_marketing_leads(spark.createDataFrame(leads, schemas.MARKETING_LEADS)))
    rows = marketing.channel_roi(monthly, models.stg_vacancies(v)).orderBy("marketing_channel").collect()
    assert [tuple(r) for r in rows] == [("Email", Decimal("100.00"), 1, 300.0, 200.0), ("Events", None, 3, 900.0, None)]


def test_cube_answers_filtered_views(spark):
    v = vacancies(spark, ("a", D(2026, 1, 1), D(2026, 1, 9), "Filled"), ("b", D(2026, 1, 3), None, "Open"), ("c", None, None, "Open"))
    recruiters = spark.createDataFrame([], schemas.RECRUITERS)
    enriched = models.int_vacancies_enriched(models.stg_vacancies(v), models.stg_recruiters(recruiters))
    cube = kpi_cube.vacancy_kpi_cube(models.fct_vacancies(enriched)).cache()
    assert cube.select("grouped_by").distinct().count() == 32
    view = kpi_cube.cube_view(cube, "opened_month", department="Data", recruiter_team=None).orderBy("opened_month")
    assert view.columns[0] == "opened_month"
    assert [tuple(r)[:7] for r in view.collect()] == [(None, 1, 1, 0, 0.0, None, None), (D(2026, 1, 1), 2, 1, 1, 50.0, 8.0, 8.0)]
    assert kpi_cube.cube_view(cube).first().vacancies_opened == 3
    with pytest.raises(ValueError):
        kpi_cube.cube_view(cube, "client_name")


def test_cube_counts_clients_once_without_copying_their_names(spark):
    columns = [*kpi_cube.DIMENSIONS, "client_name", "is_filled", "days_to_fill", "annual_contract_value_usd"]
    types = "opened_month date, department string, source_channel string, recruiter_team string, candidate_country string, client_name string, is_filled boolean, days_to_fill int, annual_contract_value_usd decimal(20,2)"
    places = [("Data", "Chile"), ("Data", "Peru"), (None, "Chile"), ("Data", "Chile"), (None, None)]
    clients = ["Acme", "Acme", "Acme", "Orbit", None]
    rows = [(None, d, "Referral", "North", c, client, False, None, None) for (d, c), client in zip(places, clients)]
    cube = kpi_cube.vacancy_kpi_cube(spark.createDataFrame(rows, types).select(*columns))
    # Each vacancy goes into 32 groupings; its client's name must not.
    plan = cube._jdf.queryExecution().optimizedPlan().toString()
    expands = [line for line in plan.splitlines() if "Expand [" in line]
    assert expands and not any("client_name" in line for line in expands)
    found = {(r.grouped_by, r.department, r.candidate_country): r.clients for r in cube.collect()}
    assert found["", None, None] == 2
    assert [found["department", d, None] for d in ("Data", None)] == [2, 1]
    assert [found["candidate_country", None, c] for c in ("Chile", "Peru", None)] == [2, 1, 0]
