"""Hand-written edge cases of the cleaning job, models, KPIs, rankings, checks and parity.

Rows, names and figures built in this module are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Row
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.operators import checks, cleaning, kpis, models, parity, rankings

D = dt.date


def _vacancy(**kw):
    # Made-up vacancy row for the test.
    base = dict(
        vacancy_id="V1", client_name="Acme", role_title="Analyst", department="Data", recruiter_id="R1",
        opened_date=D(2026, 1, 1), filled_date=D(2026, 1, 11), status="Filled", source_channel="Referral",
        monthly_fee_usd=Decimal("1000.00"), candidate_country="Chile",
    )
    return Row(**{**base, **kw})


def _raw(**kw):
    # Made-up export line for the test.
    base = {c: "" for c in schemas.RAW_TEXT_COLUMNS}
    base.update(status="Open", opened_date="2026-01-01", recruiter_id="R1", source_file="f", line_no=1,
                extracted_at=dt.datetime(2026, 1, 2, 7))
    return Row(**{**base, **kw})


def test_first_row_is_kept_even_when_invalid(spark):
    raw = spark.createDataFrame(
        [_raw(vacancy_id="V1", recruiter_id="", line_no=1), _raw(vacancy_id=" V1 ", line_no=2)], schemas.VACANCIES_RAW
    )
    validated = cleaning.validate_export(raw)
    rows = validated.collect()
    assert len(rows) == 1 and rows[0]["line_no"] == 1 and rows[0]["_valid"] is False
    report = cleaning.quality_report(validated, "f", dt.datetime(2026, 1, 2)).collect()[0]
    assert (report["rows_in"], report["duplicates_removed"], report["rows_valid"], report["rows_invalid"]) == (2, 1, 0, 1)


def test_filled_row_missing_everything_has_three_issues_in_order(spark):
    raw = spark.createDataFrame([_raw(vacancy_id="V1", status="Filled", recruiter_id="", filled_date="", monthly_fee_usd="")], schemas.VACANCIES_RAW)
    row = cleaning.validate_export(raw).collect()[0]
    assert row["_issues"] == ["recruiter_id faltante", "Filled sin filled_date", "Filled sin fee valido"]


def test_staged_status_and_fill_speed_bands(spark):
    v = spark.createDataFrame(
        [_vacancy(vacancy_id="a", status=" FILLED "), _vacancy(vacancy_id="b", status=None)], schemas.VACANCIES
    )
    got = {r["vacancy_id"]: (r["vacancy_status"], r["is_filled"]) for r in models.stg_vacancies(v).collect()}
    assert got == {"a": ("filled", True), "b": (None, False)}
    days = spark.createDataFrame([(d,) for d in (-3, 0, 14, 15, 30, 31, None)], "days_to_fill int")
    bands = [r[0] for r in days.select(models.fill_speed_band()).collect()]
    assert bands == ["fast (0-14d)"] * 3 + ["standard (15-30d)"] * 2 + ["slow (31d+)", "not filled"]


def test_scorecard_median_mean_and_recruiter_without_fills(spark):
    rows = [_vacancy(vacancy_id=f"V{d}", filled_date=D(2026, 1, 1) + dt.timedelta(days=d)) for d in (1, 2, 3, 10)]
    rows.append(_vacancy(vacancy_id="O1", recruiter_id="R2", status="Open", filled_date=None, monthly_fee_usd=None))
    r = spark.createDataFrame(
        [Row(recruiter_id="R1", recruiter_name="Ana", team="Tech", country="Peru", hire_date=None)], schemas.RECRUITERS
    )
    card = {
        x["recruiter_id"]: x
        for x in models.dim_recruiter_performance(models.stg_vacancies(spark.createDataFrame(rows, schemas.VACANCIES)), models.stg_recruiters(r)).collect()
    }
    assert card["R1"]["median_days_to_fill"] == 2.5 and card["R1"]["avg_days_to_fill"] == 4.0
    assert card["R1"]["revenue_generated_usd"] == Decimal("48000.00")
    assert card["R2"]["fill_rate_pct"] == 0.0 and card["R2"]["median_days_to_fill"] is None
    assert card["R2"]["revenue_generated_usd"] == Decimal("0.00") and card["R2"]["recruiter_name"] is None


def test_monthly_kpis_month_edges(spark):
    v = spark.createDataFrame(
        [
            _vacancy(vacancy_id="a", opened_date=D(2026, 1, 5), status="Open", filled_date=None),
            _vacancy(vacancy_id="b", opened_date=D(2026, 1, 20), filled_date=D(2026, 3, 2)),
        ],
        schemas.VACANCIES,
    )
    got = {r["month"]: r for r in kpis.monthly_kpis(v).collect()}
    assert list(got) == [D(2026, 1, 1)]
    jan = got[D(2026, 1, 1)]
    assert (jan["vacancies_opened"], jan["vacancies_filled"], jan["fill_rate_pct"], jan["new_mrr_usd"]) == (2, 0, None, Decimal("0.00"))


def test_time_to_fill_keeps_groups_of_five_or_more(spark):
    rows = [_vacancy(vacancy_id=f"a{i}", role_title="Four") for i in range(4)]
    rows += [_vacancy(vacancy_id=f"b{i}", role_title="Five") for i in range(5)]
    got = kpis.time_to_fill_by_role(spark.createDataFrame(rows, schemas.VACANCIES), exact=True).collect()
    assert [(r["role_title"], r["placements"], r["p90_days_to_fill"]) for r in got] == [("Five", 5, 10)]


def test_growth_uses_previous_month_present(spark):
    v = spark.createDataFrame(
        [
            _vacancy(vacancy_id="j", filled_date=D(2026, 1, 15), monthly_fee_usd=Decimal("100.00")),
            _vacancy(vacancy_id="m", filled_date=D(2026, 3, 15), monthly_fee_usd=Decimal("150.00")),
        ],
        schemas.VACANCIES,
    )
    got = [(r["month"], r["running_total_usd"], r["prev_month_usd"], r["mom_growth_pct"]) for r in rankings.monthly_revenue_growth(v).collect()]
    assert got == [
        (D(2026, 1, 1), Decimal("100.00"), None, None),
        (D(2026, 3, 1), Decimal("250.00"), Decimal("100.00"), 50.0),
    ]


def test_moving_average_spans_rows_not_days(spark):
    days = [1, 2, 3, 5, 6, 7, 8, 9]
    m = spark.createDataFrame(
        [Row(date=D(2026, 1, d), channel="Email", ad_spend_usd=None, leads=9, qualified_leads=q, client_meetings=0,
             deals_closed=0, reported_at=dt.datetime(2026, 1, 10)) for d, q in zip(days, [1, 2, 3, 4, 5, 6, 7, 8])],
        schemas.MARKETING_LEADS,
    )
    got = [r["qualified_leads_7d_avg"] for r in rankings.qualified_leads_moving_avg(m).collect()]
    assert got[0] == 1.0 and got[-1] == 5.0


def test_orphans_include_null_ids_relationships_do_not(spark):
    v = spark.createDataFrame(
        [_vacancy(vacancy_id="a"), _vacancy(vacancy_id="b", recruiter_id=None), _vacancy(vacancy_id="c", recruiter_id="R-unknown")],
        schemas.VACANCIES,
    )
    r = spark.createDataFrame([Row(recruiter_id="R1", recruiter_name="Ana", team="Tech", country=None, hire_date=None)], schemas.RECRUITERS)
    assert sorted(x["vacancy_id"] for x in checks.orphan_rows(v, r, "recruiter_id").collect()) == ["b", "c"]
    rel = checks.check_relationships(v, "recruiter_id", r, "recruiter_id", ["vacancy_id"]).collect()
    assert [x["vacancy_id"] for x in rel] == ["c"]


def test_parity_fails_at_exactly_one_cent_and_on_missing_metrics(spark):
    baseline = parity.load_parity_baseline(
        spark,
        [
            ("totals", "all", "filled", Decimal("10.00")),
            ("totals", "all", "total_mrr_usd", Decimal("100.00")),
            ("marketing", "all", "leads", Decimal("5.00")),
            ("row_count", None, "rows", Decimal("1.00")),
        ],
    )
    actual = spark.createDataFrame(
        [("totals", "all", "filled", Decimal("10.00")), ("totals", "all", "total_mrr_usd", Decimal("100.01")),
         ("extra", "all", "x", Decimal("1.00")), ("row_count", None, "rows", Decimal("1.00"))],
        "check_name string, dim_value string, metric_name string, actual_value decimal(18,2)",
    )
    got = {(r["check_name"], r["metric_name"]): r["status"] for r in parity.parity_compare(baseline, actual).collect()}
    assert got == {("totals", "filled"): "PASS", ("totals", "total_mrr_usd"): "FAIL", ("marketing", "leads"): "FAIL", ("row_count", "rows"): "FAIL"}
    signoff = parity.parity_signoff(parity.parity_compare(baseline, actual)).collect()[0]
    assert (signoff["failures"], signoff["signed_off"]) == (3, False)
    ok = parity.parity_signoff(parity.parity_compare(baseline.where(F.col("metric_name") == "filled"), actual)).collect()[0]
    assert (ok["failures"], ok["signed_off"]) == (0, True)


def test_parity_metrics_of_empty_tables(spark, small_tables):
    from hirelens.operators import parity
    from hirelens.sources import read_table

    empty = [read_table(spark, small_tables, t).limit(0) for t in ("vacancies", "marketing_leads", "recruiters")]
    found = {(r["check_name"], r["dim_value"], r["metric_name"]): r["actual_value"] for r in parity.parity_metrics(*empty).collect()}
    assert len(found) == 9 and found["row_count", "vacancies", "rows"] == 0 and found["totals", "all", "total_mrr_usd"] is None


def test_export_delay_counts_days_in_utc(spark):
    import datetime as dt

    from hirelens.operators import profiling

    at = dt.datetime(2026, 1, 5, 2, 0, tzinfo=dt.timezone.utc)
    raw = spark.createDataFrame([("exports/2026-01-05/a.csv", at)], "source_file string, extracted_at timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert profiling.export_latency(raw).first()["delivery_delay_days"] == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_failing_model_test_fails_the_build(spark, small_tables):
    import pytest

    from hirelens.plans.model_build import BuildFailed, build_and_test

    with pytest.raises(BuildFailed):
        build_and_test(spark, small_tables)
