"""The tables behind the recruiting dashboard and its global filters.

Ratios and means here are not rounded; the dashboard formats them. Cost and conversion
ratios always divide sums, never average per-row ratios.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from hirelens.functions import as_count, days_between, filled_exact, mean_of, month_start, rate_pct, ratio, week_start
from hirelens.operators.marketing import PAID_AD_CHANNELS
from hirelens.functions.columns import sorted_small

_MONEY_SUM = DecimalType(20, 2)

# Funnel stages in order, with the column each one sums.
FUNNEL_STAGES = (
    ("leads", "leads"),
    ("qualified", "qualified_leads"),
    ("meetings", "client_meetings"),
    ("deals", "deals_closed"),
)


def dashboard_filter(
    df: DataFrame,
    date_col: str,
    start: str | dt.date,
    end: str | dt.date,
    departments: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows dated within ``[start, end]`` and, when given, in one of ``departments``.

    A null date or department never matches. Marketing rows have no department, so pass
    ``departments=None`` for them. The predicates are plain comparisons, so Spark pushes
    them into the Parquet scan.
    """
    s = dt.date.fromisoformat(start) if isinstance(start, str) else start
    e = dt.date.fromisoformat(end) if isinstance(end, str) else end
    cond = F.col(date_col).between(F.lit(s), F.lit(e))
    if departments is not None:
        cond = cond & F.col("department").isin(list(departments))
    return df.where(cond)


def kpi_banner(v: DataFrame) -> DataFrame:
    """One row: placements, new MRR, fill rate over rows with an id, and mean days to fill."""
    filled = filled_exact()
    days = F.when(filled, days_between("filled_date", "opened_date"))
    return v.agg(
        F.count_if(filled).alias("placements"),
        F.sum(F.when(filled, F.col("monthly_fee_usd"))).alias("_mrr"),
        F.count("vacancy_id").alias("_with_id"),
        F.sum(days).alias("_days_sum"),
        F.count(days).alias("_days_n"),
    ).select(
        "placements",
        F.coalesce(F.col("_mrr"), F.lit(0)).cast(_MONEY_SUM).alias("new_mrr_usd"),
        rate_pct("placements", "_with_id", scale=None).alias("fill_rate_pct"),
        mean_of("_days_sum", "_days_n", scale=None).alias("avg_time_to_fill_days"),
    )


def monthly_revenue_trend(v: DataFrame) -> DataFrame:
    """New MRR from filled vacancies per fill month; fills without a date are left out."""
    return (
        v.where(filled_exact() & F.col("filled_date").isNotNull())
        .groupBy(month_start("filled_date").alias("month"))
        .agg(F.sum("monthly_fee_usd").cast(_MONEY_SUM).alias("new_mrr_usd"))
        .transform(lambda df: sorted_small(df, "month"))
    )


def vacancies_by_status(v: DataFrame) -> DataFrame:
    """Open, filled and cancelled counts per opening month.

    Conditional counts in one aggregate stand in for a pivot, so no pass is spent finding
    the status values. Other statuses count nowhere but still make their month appear.
    """
    status = F.col("status")
    return (
        v.where(F.col("opened_date").isNotNull())
        .groupBy(month_start("opened_date").alias("month"))
        .agg(
            F.count_if(status == F.lit("Open")).alias("open"),
            F.count_if(status == F.lit("Filled")).alias("filled"),
            F.count_if(status == F.lit("Cancelled")).alias("cancelled"),
        )
        .transform(lambda df: sorted_small(df, "month"))
    )


def role_bottlenecks(v: DataFrame) -> DataFrame:
    """Placements and mean days to fill for every department and role, slowest first."""
    days = days_between("filled_date", "opened_date")
    return (
        v.where(filled_exact())
        .select("department", "role_title", days.alias("_days"))
        .groupBy("department", "role_title")
        .agg(
            F.count(F.lit(1)).alias("placements"),
            F.sum("_days").alias("_days_sum"),
            F.count("_days").alias("_days_n"),
        )
        .select("department", "role_title", "placements", mean_of("_days_sum", "_days_n", scale=None).alias("avg_days_to_fill"))
        .orderBy(F.desc_nulls_last("avg_days_to_fill"), "department", "role_title")
    )


def recruiter_revenue(v: DataFrame, r: DataFrame) -> DataFrame:
    """Placed monthly revenue and fill rate per recruiter id, unknown recruiters kept.

    Vacancies are aggregated per recruiter id before the recruiter names are joined, so
    the join sees one row per recruiter.
    """
    filled = filled_exact()
    per_id = v.groupBy("recruiter_id").agg(
        F.count_if(filled).alias("placements"),
        F.sum(F.when(filled, F.col("monthly_fee_usd"))).alias("_revenue"),
        F.count("vacancy_id").alias("_with_id"),
    )
    return per_id.join(r.select("recruiter_id", "recruiter_name", "team"), "recruiter_id", "left").select(
        "recruiter_id",
        "recruiter_name",
        "team",
        F.coalesce(F.col("_revenue"), F.lit(0)).cast(_MONEY_SUM).alias("revenue_usd"),
        "placements",
        rate_pct("placements", "_with_id", scale=None).alias("fill_rate_pct"),
    )


def weekly_cpl_by_channel(m: DataFrame, paid_channels: Sequence[str] = PAID_AD_CHANNELS) -> DataFrame:
    """Spend, leads and cost per lead for each paid channel and Monday-starting week."""
    return (
        m.where(F.col("channel").isin(list(paid_channels)))
        .groupBy("channel", week_start("date").alias("week"))
        .agg(
            F.sum("ad_spend_usd").cast(_MONEY_SUM).alias("ad_spend_usd"),
            F.sum("leads").alias("leads"),
        )
        .withColumn("cost_per_lead_usd", ratio(F.col("ad_spend_usd"), as_count("leads")))
        .orderBy("channel", "week")
    )


def funnel_stages(m: DataFrame) -> DataFrame:
    """Four rows per channel, one per funnel stage, with the channel's lead-to-deal rate."""
    sums = m.groupBy("channel").agg(*[F.sum(col).alias(stage) for stage, col in FUNNEL_STAGES])
    rate = ratio(as_count("deals"), as_count("leads"), factor=100)
    return (
        sums.withColumn("lead_to_deal_pct", rate)
        .unpivot(["channel", "lead_to_deal_pct"], [stage for stage, _ in FUNNEL_STAGES], "stage", "stage_count")
        .select("channel", "stage", "stage_count", "lead_to_deal_pct")
    )
