"""Read-only reports over the vacancy, recruiter and marketing tables.

Every function reads the tables it needs from ``tables_dir`` under their declared
schemas and returns the report lazily; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hirelens.operators import checks, dashboard, kpis, marketing, models, profiling, rankings, status_history, workload
from hirelens.sources import check_stored_types, read_table

# The marketing period the funnel audits cover: the first half of 2026.
MARKETING_START = dt.date(2026, 1, 1)
MARKETING_END = dt.date(2026, 6, 30)

# Default global dashboard filter: first quarter of 2026, two departments.
DASHBOARD_START = dt.date(2026, 1, 1)
DASHBOARD_END = dt.date(2026, 3, 31)
DASHBOARD_DEPARTMENTS = ("Engineering", "Data")

# Months covered by the recruiters' workload report.
WORKLOAD_FIRST = dt.date(2025, 10, 1)
WORKLOAD_LAST = dt.date(2026, 6, 1)

# Day up to which the report on unfilled vacancies looks.
UNFILLED_AS_OF = dt.date(2026, 6, 30)

# Last day that the revenue forecast knows of, and the months it looks ahead.
FORECAST_AS_OF = dt.date(2026, 6, 30)
FORECAST_MONTHS = 3


def _v(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vacancies")


def _r(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "recruiters")


def _m(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "marketing_leads")


# Profiling


def typed_load_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each source table; stored columns that are missing or of another type are an error."""
    for name in ("vacancies", "marketing_leads", "recruiters"):
        check_stored_types(spark, tables_dir, name)
    return profiling.table_row_counts(
        {"vacancies": _v(spark, tables_dir), "marketing_leads": _m(spark, tables_dir), "recruiters": _r(spark, tables_dir)}
    )


def table_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and date range of the vacancy and marketing tables."""
    return profiling.table_overview(
        {"vacancies": (_v(spark, tables_dir), "opened_date"), "marketing_leads": (_m(spark, tables_dir), "date")}
    )


def status_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of vacancies by raw status."""
    return profiling.status_distribution(_v(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness profile of vacancies."""
    return profiling.null_profile(_v(spark, tables_dir))


# KPIs, rankings and marketing


def monthly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly openings, fills, fill rate, time to fill and new MRR."""
    return kpis.monthly_kpis(_v(spark, tables_dir))


def time_to_fill_by_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time to fill per department and role with an approximate 90th percentile."""
    return kpis.time_to_fill_by_role(_v(spark, tables_dir))


def time_to_fill_by_role_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time to fill per department and role with the exact 90th percentile."""
    return kpis.time_to_fill_by_role(_v(spark, tables_dir), exact=True)


def sourcing_effectiveness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, fills and revenue per source channel."""
    return kpis.sourcing_effectiveness(_v(spark, tables_dir))


def recruiter_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recruiters ranked by placed monthly revenue, overall and within team."""
    return rankings.recruiter_leaderboard(_v(spark, tables_dir), _r(spark, tables_dir))


def monthly_revenue_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placed revenue per fill month with running total and growth."""
    return rankings.monthly_revenue_growth(_v(spark, tables_dir))


def qualified_leads_moving_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-row moving average of qualified leads per channel."""
    return rankings.qualified_leads_moving_avg(_m(spark, tables_dir))


def fastest_placement_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fastest filled vacancy of each fill month."""
    return rankings.fastest_placement_per_month(_v(spark, tables_dir))


def channel_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel totals, conversion rates and unit costs per marketing channel."""
    return marketing.channel_funnel(_m(spark, tables_dir))


def weekly_paid_cpl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly blended cost per lead of the paid ad channels."""
    return marketing.weekly_paid_cpl(_m(spark, tables_dir))


def new_clients_vs_openings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New clients won against vacancies opened, per month."""
    return marketing.pipeline_vs_demand(_m(spark, tables_dir), _v(spark, tables_dir))


# Data-quality audits


def duplicate_vacancy_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vacancy ids occurring more than once."""
    return checks.duplicate_keys(_v(spark, tables_dir).select("vacancy_id"), ["vacancy_id"])


def orphan_recruiter_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vacancies whose recruiter is unknown or missing."""
    return checks.orphan_rows(_v(spark, tables_dir), _r(spark, tables_dir), "recruiter_id")


def business_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vacancies breaking a business rule, with the first rule broken."""
    return checks.business_rule_violations(_v(spark, tables_dir))


def reconcile_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placed revenue totalled by fill month and by recruiter."""
    return checks.reconcile_revenue(_v(spark, tables_dir))


def missing_marketing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days of the marketing period without any marketing row."""
    return checks.missing_days(_m(spark, tables_dir), "date", MARKETING_START, MARKETING_END)


def missing_days_per_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days of the marketing period each channel did not report."""
    return checks.missing_days_per_group(_m(spark, tables_dir), "channel", "date", MARKETING_START, MARKETING_END)


# Models and their tests


def stg_vacancies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged vacancies."""
    return models.stg_vacancies(_v(spark, tables_dir))


def stg_recruiters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged recruiters."""
    return models.stg_recruiters(_r(spark, tables_dir))


def stg_marketing_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged marketing funnel."""
    return models.stg_marketing_leads(_m(spark, tables_dir))


def int_vacancies_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged vacancies enriched with recruiter attributes, value, band and month."""
    return models.int_vacancies_enriched(stg_vacancies(spark, tables_dir), stg_recruiters(spark, tables_dir))


def check_unique_vacancy_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uniqueness test on the staged vacancy id."""
    return checks.check_unique(stg_vacancies(spark, tables_dir), "vacancy_id")


def check_not_null_client_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Not-null test on the fact table's client name."""
    staged = stg_vacancies(spark, tables_dir)  # the fact table has one row for each, with the same client
    return checks.check_not_null(staged.select("vacancy_id", "client_name"), "client_name", ["vacancy_id"])


def check_recruiter_relationship(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relationship test from staged vacancies to staged recruiters."""
    return checks.check_relationships(
        stg_vacancies(spark, tables_dir), "recruiter_id", stg_recruiters(spark, tables_dir), "recruiter_id", ["vacancy_id"]
    )


def check_accepted_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted-values test on the staged status."""
    return checks.check_accepted_values(stg_vacancies(spark, tables_dir), "vacancy_status", models.ACCEPTED_STATUSES)


def check_accepted_fill_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted-values test on the fill-speed band."""
    banded = stg_vacancies(spark, tables_dir).select(models.fill_speed_band().alias("fill_speed_band"))
    return checks.check_accepted_values(banded, "fill_speed_band", models.FILL_SPEED_BANDS)


def check_filled_after_opened(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged vacancies filled before they were opened."""
    return checks.check_filled_after_opened(stg_vacancies(spark, tables_dir))


def check_filled_has_fee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled staged vacancies without a fee."""
    return checks.check_filled_has_fee(stg_vacancies(spark, tables_dir))


def check_qualified_within_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marketing rows with more qualified leads than leads."""
    return checks.check_qualified_within_leads(stg_marketing_leads(spark, tables_dir))


def check_revenue_only_on_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unfilled facts carrying annual revenue."""
    return checks.check_revenue_only_on_filled(models.vacancy_revenue(stg_vacancies(spark, tables_dir)))


def check_marts_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual revenue of the fact mart against the recruiter scorecard."""
    stg_v = stg_vacancies(spark, tables_dir)
    scorecard = models.dim_recruiter_performance(stg_v, stg_recruiters(spark, tables_dir))
    return checks.check_marts_reconcile(models.vacancy_revenue(stg_v), scorecard)


# Dashboard


def kpi_banner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures of the dashboard."""
    return dashboard.kpi_banner(_v(spark, tables_dir))


def monthly_revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New MRR per fill month."""
    return dashboard.monthly_revenue_trend(_v(spark, tables_dir))


def vacancies_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open, filled and cancelled vacancies per opening month."""
    return dashboard.vacancies_by_status(_v(spark, tables_dir))


def role_bottlenecks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean days to fill per role and department."""
    return dashboard.role_bottlenecks(_v(spark, tables_dir))


def recruiter_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and fill rate per recruiter id."""
    return dashboard.recruiter_revenue(_v(spark, tables_dir), _r(spark, tables_dir))


def weekly_cpl_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly cost per lead of each paid channel."""
    return dashboard.weekly_cpl_by_channel(_m(spark, tables_dir))


def funnel_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel stage counts per channel."""
    return dashboard.funnel_stages(_m(spark, tables_dir))


def dashboard_filtered_banner(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date = DASHBOARD_START,
    end: dt.date = DASHBOARD_END,
    departments=DASHBOARD_DEPARTMENTS,
) -> DataFrame:
    """Headline figures under the global date and department filter."""
    v = dashboard.dashboard_filter(_v(spark, tables_dir), "opened_date", start, end, departments)
    return dashboard.kpi_banner(v)


def dashboard_filtered_funnel(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date = DASHBOARD_START,
    end: dt.date = DASHBOARD_END,
    departments=DASHBOARD_DEPARTMENTS,
) -> DataFrame:
    """Funnel stages under the global date filter; departments do not apply to marketing."""
    m = dashboard.dashboard_filter(_m(spark, tables_dir), "date", start, end)
    return dashboard.funnel_stages(m)


# Further reports


def unfilled_share_by_days_open(spark: SparkSession, tables_dir: str, as_of: dt.date = UNFILLED_AS_OF) -> DataFrame:
    """Share of vacancies still unfilled after each number of days, per department."""
    changes = read_table(spark, tables_dir, "vacancy_status_changes")
    return workload.unfilled_share_by_days_open(_v(spark, tables_dir), changes, as_of)


def recruiter_workload_at_month_end(
    spark: SparkSession, tables_dir: str, first: dt.date = WORKLOAD_FIRST, last: dt.date = WORKLOAD_LAST
) -> DataFrame:
    """Open vacancies per recruiter at each month end."""
    changes = read_table(spark, tables_dir, "vacancy_status_changes")
    return workload.recruiter_workload_at_month_end(_v(spark, tables_dir), changes, _r(spark, tables_dir), first, last)


def recruiter_monthly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly openings, fills, fill rate and new MRR per recruiter."""
    return kpis.recruiter_monthly_kpis(_v(spark, tables_dir))


def channel_cohort_fill_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill rate of each opening-month cohort per source channel."""
    return kpis.channel_cohort_fill_rate(_v(spark, tables_dir))


def export_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery day and delay of every raw export file."""
    return profiling.export_latency(read_table(spark, tables_dir, "vacancies_raw"))


def marketing_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marketing days and channels reported more than once, and how their figures changed."""
    return marketing.marketing_restatements(_m(spark, tables_dir))


def channel_funnel_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The channel funnel over the latest report of each day and channel."""
    return marketing.channel_funnel_latest(_m(spark, tables_dir))


def channel_roi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return on ad spend per marketing channel, with revenue shared out by deals."""
    monthly = models.fct_marketing_performance(models.stg_marketing_leads(_m(spark, tables_dir)))
    return marketing.channel_roi(monthly, models.stg_vacancies(_v(spark, tables_dir)))


def new_mrr_forecast(
    spark: SparkSession, tables_dir: str, as_of: dt.date = FORECAST_AS_OF, months: int = FORECAST_MONTHS
) -> DataFrame:
    """Fills and new monthly revenue to expect from today's open vacancies, next to what came."""
    changes = read_table(spark, tables_dir, "vacancy_status_changes")
    return workload.new_mrr_forecast(_v(spark, tables_dir), changes, as_of, months)


def status_history_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vacancies that contradict their status history, and ids that only one table has."""
    changes = read_table(spark, tables_dir, "vacancy_status_changes")
    return status_history.status_history_reconciliation(_v(spark, tables_dir), changes)


def time_to_fill_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean days to fill per role, split into open, on-hold and closed days."""
    changes = read_table(spark, tables_dir, "vacancy_status_changes")
    return status_history.time_to_fill_breakdown(_v(spark, tables_dir), changes)
