"""Layered models: staging views, the enriched vacancy model and the three marts.

Staging models rename and normalize; they never drop or merge rows. The marts are what
the warehouse stores as tables; ``MODEL_DESCRIPTIONS`` holds their column descriptions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from hirelens.functions import as_count, days_between, mean_of, month_start, rate_pct, ratio

_ACV = DecimalType(20, 2)

# Fill-speed bands by whole days from opening to fill.
FILL_SPEED_BANDS = ("not filled", "fast (0-14d)", "standard (15-30d)", "slow (31d+)")
# Normalized statuses accepted by the staging tests.
ACCEPTED_STATUSES = ("filled", "open", "cancelled")


def stg_vacancies(v: DataFrame) -> DataFrame:
    """Vacancies with ``status`` replaced by lower-cased, space-trimmed ``vacancy_status``.

    ``is_filled`` is true exactly for ``'filled'`` and never null; ``days_to_fill`` is the
    day difference whenever both dates exist, whatever the status.
    """
    status = F.lower(F.trim(F.col("status")))
    return v.select(
        "vacancy_id",
        "client_name",
        "role_title",
        "department",
        "recruiter_id",
        "source_channel",
        "candidate_country",
        status.alias("vacancy_status"),
        "opened_date",
        "filled_date",
        "monthly_fee_usd",
        F.coalesce(status == F.lit("filled"), F.lit(False)).alias("is_filled"),
        days_between("filled_date", "opened_date").alias("days_to_fill"),
    )


def stg_recruiters(r: DataFrame) -> DataFrame:
    """Recruiters with business column names; values unchanged."""
    return r.select(
        "recruiter_id",
        "recruiter_name",
        "team",
        F.col("country").alias("recruiter_country"),
        F.col("hire_date").alias("recruiter_hire_date"),
    )


def stg_marketing_leads(m: DataFrame) -> DataFrame:
    """The daily funnel with business column names; every row kept, ``reported_at`` dropped."""
    return m.select(
        F.col("date").alias("spend_date"),
        F.col("channel").alias("marketing_channel"),
        "ad_spend_usd",
        "leads",
        "qualified_leads",
        "client_meetings",
        "deals_closed",
    )


def annual_contract_value(fee: str | Column = "monthly_fee_usd", is_filled: str | Column = "is_filled") -> Column:
    """Twelve months of fee for a filled vacancy (2 decimals, null with no fee), else 0."""
    fee_c = F.col(fee) if isinstance(fee, str) else fee
    filled_c = F.col(is_filled) if isinstance(is_filled, str) else is_filled
    return F.when(filled_c, F.round(fee_c * F.lit(12), 2)).otherwise(F.lit(0)).cast(_ACV)


def fill_speed_band(days: str | Column = "days_to_fill") -> Column:
    """Band of the days to fill: not filled, fast (up to 14, negatives included), standard, slow."""
    d = F.col(days) if isinstance(days, str) else days
    return (
        F.when(d.isNull(), F.lit(FILL_SPEED_BANDS[0]))
        .when(d <= 14, F.lit(FILL_SPEED_BANDS[1]))
        .when(d <= 30, F.lit(FILL_SPEED_BANDS[2]))
        .otherwise(F.lit(FILL_SPEED_BANDS[3]))
    )


def int_vacancies_enriched(stg_v: DataFrame, stg_r: DataFrame) -> DataFrame:
    """Every staged vacancy with its recruiter's name, team and country, value, band and month.

    A left join keeps vacancies whose recruiter is unknown. Spark broadcasts the recruiter
    side while its measured size is under the broadcast threshold and otherwise uses a
    sort-merge join, whose hot recruiter partitions adaptive execution splits.
    """
    recruiters = stg_r.select(
        "recruiter_id",
        "recruiter_name",
        F.col("team").alias("recruiter_team"),
        "recruiter_country",
    )
    return stg_v.join(recruiters, "recruiter_id", "left").select(
        "vacancy_id",
        "client_name",
        "role_title",
        "department",
        "source_channel",
        "candidate_country",
        "vacancy_status",
        "is_filled",
        "opened_date",
        "filled_date",
        "days_to_fill",
        "monthly_fee_usd",
        "recruiter_id",
        "recruiter_name",
        "recruiter_team",
        "recruiter_country",
        annual_contract_value().alias("annual_contract_value_usd"),
        fill_speed_band().alias("fill_speed_band"),
        month_start("opened_date").alias("opened_month"),
    )


def vacancy_revenue(stg_v: DataFrame) -> DataFrame:
    """Every staged vacancy with its annual value, as in the fact mart but without recruiter attributes."""
    return stg_v.withColumn("annual_contract_value_usd", annual_contract_value())


def fct_vacancies(enriched: DataFrame) -> DataFrame:
    """The flat vacancy fact table: the enriched rows in the mart's column order."""
    return enriched.select(
        "vacancy_id",
        "client_name",
        "role_title",
        "department",
        "recruiter_id",
        "recruiter_name",
        "recruiter_team",
        "recruiter_country",
        "candidate_country",
        "source_channel",
        "vacancy_status",
        "is_filled",
        "opened_date",
        "opened_month",
        "filled_date",
        "days_to_fill",
        "fill_speed_band",
        "monthly_fee_usd",
        "annual_contract_value_usd",
    )


def dim_recruiter_performance(stg_v: DataFrame, stg_r: DataFrame) -> DataFrame:
    """Recruiter scorecard: workload, fills, fill rate, median and mean days, annual revenue.

    Computed over the enriched rows with a recruiter id, one row per id. The staged
    vacancies are aggregated per id first and only then joined to the recruiter
    attributes, so the join sees one row per recruiter. The exact median is built from
    per-value counts, which Spark merges map-side, so a recruiter with many vacancies
    does not gather them in one task. Ids without a recruiter row keep null attributes.
    """
    filled_days = F.when(F.col("is_filled"), F.col("days_to_fill"))
    per_id = (
        stg_v.where(F.col("recruiter_id").isNotNull())
        .groupBy("recruiter_id")
        .agg(
            F.count(F.lit(1)).alias("vacancies_assigned"),
            F.count_if(F.col("is_filled")).alias("vacancies_filled"),
            F.median(filled_days).alias("median_days_to_fill"),
            F.sum(filled_days).alias("_days_sum"),
            F.count(filled_days).alias("_days_n"),
            F.sum(annual_contract_value()).alias("_revenue"),
        )
    )
    recruiters = stg_r.select(
        "recruiter_id", "recruiter_name", F.col("team").alias("recruiter_team"), "recruiter_country"
    )
    return per_id.join(recruiters, "recruiter_id", "left").select(
        "recruiter_id",
        "recruiter_name",
        "recruiter_team",
        "recruiter_country",
        "vacancies_assigned",
        "vacancies_filled",
        rate_pct("vacancies_filled", "vacancies_assigned").alias("fill_rate_pct"),
        F.col("median_days_to_fill").cast("double").alias("median_days_to_fill"),
        mean_of("_days_sum", "_days_n").alias("avg_days_to_fill"),
        F.col("_revenue").cast(_ACV).alias("revenue_generated_usd"),
    )


def dim_client_performance(stg_v: DataFrame) -> DataFrame:
    """Client scorecard: openings, fills, recruiters involved, annual revenue and its share.

    One row per client name; vacancies without one are left out. Recruiter attributes play no
    part, so the staged vacancies are aggregated without the recruiter join. The share is of
    the revenue of all named clients.
    """
    named = stg_v.where(F.col("client_name").isNotNull())
    total = named.agg(F.sum(annual_contract_value()).cast("double")).scalar()
    per_client = named.groupBy("client_name").agg(
        F.count(F.lit(1)).alias("vacancies_opened"),
        F.count_if(F.col("is_filled")).alias("vacancies_filled"),
        F.count_distinct("recruiter_id").alias("recruiters_involved"),
        F.min("opened_date").alias("first_opened_date"),
        F.max("opened_date").alias("last_opened_date"),
        F.sum(annual_contract_value()).cast(_ACV).alias("revenue_generated_usd"),
    )
    return per_client.select(
        "client_name",
        "vacancies_opened",
        "vacancies_filled",
        rate_pct("vacancies_filled", "vacancies_opened").alias("fill_rate_pct"),
        "recruiters_involved",
        "first_opened_date",
        "last_opened_date",
        "revenue_generated_usd",
        F.try_divide(100 * F.col("revenue_generated_usd").cast("double"), total).alias("revenue_share_pct"),
    )


def fct_marketing_performance(stg_m: DataFrame) -> DataFrame:
    """Monthly funnel totals per channel with unit costs and conversion rates.

    Every row counts, restated ones included; a zero or null divisor gives null.
    """
    sums = stg_m.groupBy("marketing_channel", month_start("spend_date").alias("spend_month")).agg(
        F.sum("ad_spend_usd").cast(_ACV).alias("ad_spend_usd"),
        F.sum("leads").alias("leads"),
        F.sum("qualified_leads").alias("qualified_leads"),
        F.sum("client_meetings").alias("client_meetings"),
        F.sum("deals_closed").alias("deals_closed"),
    )
    return sums.select(
        "marketing_channel",
        "spend_month",
        "ad_spend_usd",
        "leads",
        "qualified_leads",
        "client_meetings",
        "deals_closed",
        ratio(F.col("ad_spend_usd"), as_count("leads"), 2).alias("cost_per_lead_usd"),
        ratio(F.col("ad_spend_usd"), as_count("deals_closed"), 2).alias("cost_per_deal_usd"),
        ratio(as_count("qualified_leads"), as_count("leads"), 1, 100).alias("lead_qualification_rate_pct"),
        ratio(as_count("deals_closed"), as_count("qualified_leads"), 1, 100).alias("qualified_to_deal_rate_pct"),
    )


# Column descriptions stored with the published models.
MODEL_DESCRIPTIONS: dict[str, dict[str, str]] = {
    "dim_client_performance": {
        "client_name": "Client as written in the vacancies",
        "vacancies_opened": "Vacancies of the client, repeated rows included",
        "vacancies_filled": "Those that were filled",
        "fill_rate_pct": "Filled vacancies per 100 opened",
        "recruiters_involved": "Different recruiters on the client's vacancies",
        "first_opened_date": "Day the client's first vacancy opened",
        "last_opened_date": "Day the client's latest vacancy opened",
        "revenue_generated_usd": "Annual contract value of the filled vacancies",
        "revenue_share_pct": "Share of the revenue of all named clients",
    },
    "stg_vacancies": {
        "vacancy_id": "Vacancy identifier as loaded",
        "vacancy_status": "Status lower-cased and trimmed",
        "is_filled": "True when the vacancy was filled; never null",
        "days_to_fill": "Days from opening to fill when both dates exist",
    },
    "stg_recruiters": {
        "recruiter_id": "Recruiter identifier",
        "recruiter_name": "Recruiter name",
        "team": "Recruiting team",
    },
    "stg_marketing_leads": {
        "spend_date": "Activity day",
        "marketing_channel": "Marketing channel",
    },
    "int_vacancies_enriched": {
        "annual_contract_value_usd": "Twelve months of fee for filled vacancies, else 0",
        "fill_speed_band": "Band of days to fill",
        "opened_month": "First day of the opening month",
    },
    "fct_vacancies": {
        "vacancy_id": "Vacancy identifier",
        "client_name": "Client company",
        "role_title": "Role being filled",
        "department": "Department of the role",
        "recruiter_id": "Recruiter in charge",
        "recruiter_name": "Recruiter name, null when the recruiter is unknown",
        "recruiter_team": "Recruiter team",
        "recruiter_country": "Recruiter country",
        "candidate_country": "Country of the placed candidate",
        "source_channel": "Channel the candidate came from",
        "vacancy_status": "Normalized status: filled, open or cancelled",
        "is_filled": "True when the vacancy was filled",
        "opened_date": "Day the vacancy was opened",
        "opened_month": "First day of the opening month",
        "filled_date": "Day the vacancy was filled",
        "days_to_fill": "Days from opening to fill",
        "fill_speed_band": "not filled, fast (0-14d), standard (15-30d) or slow (31d+)",
        "monthly_fee_usd": "Monthly fee agreed at placement, USD",
        "annual_contract_value_usd": "Twelve months of fee for filled vacancies, else 0, USD",
    },
    "dim_recruiter_performance": {
        "recruiter_id": "Recruiter identifier",
        "recruiter_name": "Recruiter name",
        "recruiter_team": "Recruiter team",
        "recruiter_country": "Recruiter country",
        "vacancies_assigned": "Vacancies assigned to the recruiter",
        "vacancies_filled": "Vacancies the recruiter filled",
        "fill_rate_pct": "Filled over assigned, percent, 1 decimal",
        "median_days_to_fill": "Median days to fill over filled vacancies",
        "avg_days_to_fill": "Mean days to fill over filled vacancies, 1 decimal",
        "revenue_generated_usd": "Sum of annual contract value, USD",
    },
    "fct_marketing_performance": {
        "marketing_channel": "Marketing channel",
        "spend_month": "First day of the month",
        "ad_spend_usd": "Spend in the month, USD",
        "leads": "Leads",
        "qualified_leads": "Qualified leads",
        "client_meetings": "Client meetings held",
        "deals_closed": "Deals closed",
        "cost_per_lead_usd": "Spend over leads, 2 decimals",
        "cost_per_deal_usd": "Spend over deals, 2 decimals",
        "lead_qualification_rate_pct": "Qualified over leads, percent, 1 decimal",
        "qualified_to_deal_rate_pct": "Deals over qualified leads, percent, 1 decimal",
    },
    "vacancy_kpi_cube": {
        "grouped_by": "The dimensions of the row's grouping, joined by commas; the others are null",
        "vacancies_opened": "Vacancies, repeated rows included",
        "clients": "Different client names",
        "vacancies_filled": "Those that were filled",
        "fill_rate_pct": "Filled over opened, percent, 1 decimal",
        "median_days_to_fill": "Median days to fill over filled vacancies",
        "avg_days_to_fill": "Mean days to fill over filled vacancies, 1 decimal",
        "revenue_generated_usd": "Sum of annual contract value, USD",
    },
}
