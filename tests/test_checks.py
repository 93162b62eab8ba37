"""The checks pass on clean rows and find planted faults; the test suite reports each test.

Rows, names and figures built in this module are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Row

from hirelens import schemas
from hirelens.operators import checks, models

D = dt.date


def _vacancy(**kw):
    # Made-up vacancy row for the test.
    base = dict(
        vacancy_id="V1", client_name="Acme", role_title="Analyst", department="Data", recruiter_id="R1",
        opened_date=D(2026, 1, 1), filled_date=D(2026, 1, 11), status="Filled", source_channel="Referral",
        monthly_fee_usd=Decimal("1000.00"), candidate_country="Chile",
    )
    return Row(**{**base, **kw})


def _recruiters(spark):
    return spark.createDataFrame([Row(recruiter_id="R1", recruiter_name="Ana", team="Tech", country="Peru", hire_date=D(2024, 1, 1))], schemas.RECRUITERS)


def test_business_rules_first_match_and_null_status(spark):
    rows = [
        _vacancy(vacancy_id="ok"),
        _vacancy(vacancy_id="no_date", filled_date=None, monthly_fee_usd=None),
        _vacancy(vacancy_id="no_fee", monthly_fee_usd=None),
        _vacancy(vacancy_id="before", filled_date=D(2025, 12, 1)),
        _vacancy(vacancy_id="open_dated", status="Open"),
        _vacancy(vacancy_id="negative", monthly_fee_usd=Decimal("-5.00")),
        _vacancy(vacancy_id="null_status", status=None, monthly_fee_usd=Decimal("-5.00")),
        _vacancy(vacancy_id="lower_filled", status="filled", filled_date=None),
    ]
    v = spark.createDataFrame(rows, schemas.VACANCIES)
    got = dict((r["vacancy_id"], r["violation"]) for r in checks.business_rule_violations(v).collect())
    # A lower-case status is not 'Filled' and a null status breaks neither status rule.
    assert got == {
        "no_date": "Filled without close date",
        "no_fee": "Filled without fee",
        "before": "Closed before opened",
        "open_dated": "Close date without Filled status",
        "negative": "Negative fee",
        "null_status": "Negative fee",
    }



def test_revenue_only_on_filled_catches_a_damaged_fact_table(spark):
    v = spark.createDataFrame([_vacancy(), _vacancy(vacancy_id="V2", status="Open", filled_date=None)], schemas.VACANCIES)
    fct = models.fct_vacancies(models.int_vacancies_enriched(models.stg_vacancies(v), models.stg_recruiters(_recruiters(spark))))
    assert checks.check_revenue_only_on_filled(fct).count() == 0
    from pyspark.sql import functions as F

    damaged = fct.withColumn("annual_contract_value_usd", F.lit(Decimal("12.00")).cast("decimal(20,2)"))
    assert [r["vacancy_id"] for r in checks.check_revenue_only_on_filled(damaged).collect()] == ["V2"]


def test_marts_reconcile_reports_revenue_without_recruiter(spark):
    v = spark.createDataFrame([_vacancy(), _vacancy(vacancy_id="V2", recruiter_id=None)], schemas.VACANCIES)
    stg_v, stg_r = models.stg_vacancies(v), models.stg_recruiters(_recruiters(spark))
    fct = models.fct_vacancies(models.int_vacancies_enriched(stg_v, stg_r))
    diff = checks.check_marts_reconcile(fct, models.dim_recruiter_performance(stg_v, stg_r)).collect()
    assert [(r["revenue_from_fact"], r["revenue_from_scorecard"], r["difference"]) for r in diff] == [
        (Decimal("24000.00"), Decimal("12000.00"), Decimal("12000.00"))
    ]
    only_known = v.where("recruiter_id is not null")
    stg_v = models.stg_vacancies(only_known)
    fct = models.fct_vacancies(models.int_vacancies_enriched(stg_v, stg_r))
    assert checks.check_marts_reconcile(fct, models.dim_recruiter_performance(stg_v, stg_r)).count() == 0


def test_missing_days_and_reversed_range(spark):
    import pytest

    m = spark.createDataFrame(
        [Row(date=D(2026, 1, d), channel=c, ad_spend_usd=None, leads=1, qualified_leads=1, client_meetings=0, deals_closed=0, reported_at=dt.datetime(2026, 1, 9))
         for d, c in [(1, "A"), (3, "A"), (2, "B"), (9, "B")]],
        schemas.MARKETING_LEADS,
    )
    assert [r[0] for r in checks.missing_days(m, "date", "2026-01-01", "2026-01-04").collect()] == [D(2026, 1, 4)]
    per = sorted(tuple(r) for r in checks.missing_days_per_group(m, "channel", "date", "2026-01-01", "2026-01-03").collect())
    assert per == [("A", D(2026, 1, 2)), ("B", D(2026, 1, 1)), ("B", D(2026, 1, 3))]
    with pytest.raises(ValueError):
        checks.missing_days(m, "date", "2026-02-01", "2026-01-01")


def test_model_suite_passes_on_clean_rows_and_counts_faults(spark):
    r = _recruiters(spark)
    clean = spark.createDataFrame([_vacancy(), _vacancy(vacancy_id="V2", status="Open", filled_date=None, monthly_fee_usd=None)], schemas.VACANCIES)
    m = spark.createDataFrame(
        [Row(date=D(2026, 1, 1), channel="Email", ad_spend_usd=Decimal("0.00"), leads=3, qualified_leads=2, client_meetings=1, deals_closed=0, reported_at=dt.datetime(2026, 1, 2))],
        schemas.MARKETING_LEADS,
    )

    def suite(v, m):
        stg_v, stg_r, stg_m = models.stg_vacancies(v), models.stg_recruiters(r), models.stg_marketing_leads(m)
        enriched = models.int_vacancies_enriched(stg_v, stg_r)
        built = {
            "stg_vacancies": stg_v, "stg_recruiters": stg_r, "stg_marketing_leads": stg_m,
            "int_vacancies_enriched": enriched, "fct_vacancies": models.fct_vacancies(enriched),
            "dim_recruiter_performance": models.dim_recruiter_performance(stg_v, stg_r),
            "fct_marketing_performance": models.fct_marketing_performance(stg_m),
        }
        return {(x["model"], x["check"]): x["failures"] for x in checks.run_checks(built).collect()}

    ok = suite(clean, m)
    assert len(ok) == 29 and all(n == 0 for n in ok.values())
    faulty = clean.unionByName(
        spark.createDataFrame(
            [_vacancy(), _vacancy(vacancy_id="V3", recruiter_id="R404", status="On Hold", filled_date=D(2025, 1, 1))],
            schemas.VACANCIES,
        )
    )
    bad_m = m.unionByName(m.withColumn("qualified_leads", m["leads"] + 1))
    got = suite(faulty, bad_m)
    assert got[("stg_vacancies", "unique(vacancy_id)")] == 1
    assert got[("stg_vacancies", "relationships(recruiter_id)")] == 1
    assert got[("stg_vacancies", "accepted_values(vacancy_status)")] == 1
    assert got[("stg_vacancies", "check_filled_after_opened")] == 1
    assert got[("stg_marketing_leads", "check_qualified_within_leads")] == 1
    assert got[("fct_vacancies", "check_marts_reconcile")] == 0
