"""Marketing funnel reports over the daily per-channel feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions import as_count, month_start, ratio, rounded, week_start
from hirelens.functions.columns import sorted_small
from hirelens.operators.models import annual_contract_value

# The named paid advertising channels; partner job boards are reported on their own.
PAID_AD_CHANNELS = ("LinkedIn Ads", "Google Ads", "Meta Ads")


def channel_funnel(m: DataFrame, on_zero: str = "null") -> DataFrame:
    """Spend, funnel counts, conversion rates and unit costs per channel, most deals first.

    Every row counts, including re-sent and restated ones. Costs divide the unrounded
    spend sum; a zero or null divisor gives null (or 0 with ``on_zero="zero"``).
    """
    sums = m.groupBy("channel").agg(
        F.sum("ad_spend_usd").alias("_spend"),
        F.sum("leads").alias("leads"),
        F.sum("qualified_leads").alias("qualified"),
        F.sum("client_meetings").alias("meetings"),
        F.sum("deals_closed").alias("deals"),
    )
    return funnel_rates(sums, on_zero).orderBy(F.desc_nulls_last("deals"), "channel")


def funnel_rates(sums: DataFrame, on_zero: str = "null") -> DataFrame:
    """The ``channel_funnel`` columns from per-channel sums ``_spend, leads, qualified, meetings, deals``."""
    return sums.select(
        "channel",
        rounded("_spend", 0).alias("spend_usd"),
        "leads",
        "qualified",
        "meetings",
        "deals",
        ratio(as_count("qualified"), as_count("leads"), 1, 100, on_zero).alias("lead_to_qualified_pct"),
        ratio(as_count("deals"), as_count("leads"), 1, 100, on_zero).alias("lead_to_deal_pct"),
        ratio(F.col("_spend"), as_count("leads"), 2, on_zero=on_zero).alias("cost_per_lead_usd"),
        ratio(F.col("_spend"), as_count("deals"), 0, on_zero=on_zero).alias("cost_per_deal_usd"),
    )


def weekly_paid_cpl(m: DataFrame, paid_channels: Sequence[str] = PAID_AD_CHANNELS) -> DataFrame:
    """Blended cost per lead of the paid channels together, per Monday-starting week."""
    return (
        m.where(F.col("channel").isin(list(paid_channels)))
        .groupBy(week_start("date").alias("week"))
        .agg(
            F.sum("ad_spend_usd").alias("_spend"),
            F.sum("leads").alias("leads"),
            F.sum("deals_closed").alias("deals"),
        )
        .select(
            "week",
            rounded("_spend", 0).alias("spend_usd"),
            "leads",
            ratio(F.col("_spend"), as_count("leads"), 2).alias("blended_cpl_usd"),
            "deals",
        )
        .transform(lambda df: sorted_small(df, "week"))
    )


def pipeline_vs_demand(m: DataFrame, v: DataFrame) -> DataFrame:
    """New clients won (deals closed, all channels) against vacancies opened, per month.

    Both inputs are reduced to one row per month before the join, and only months present
    in both are reported.
    """
    clients = m.groupBy(month_start("date").alias("month")).agg(F.sum("deals_closed").alias("new_clients"))
    openings = (
        v.where(F.col("opened_date").isNotNull())
        .groupBy(month_start("opened_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("vacancies_opened"))
    )
    return (
        clients.join(openings, "month")
        .select(
            "month",
            "new_clients",
            "vacancies_opened",
            ratio(as_count("vacancies_opened"), as_count("new_clients"), 1).alias("vacancies_per_new_client"),
        )
        .transform(lambda df: sorted_small(df, "month"))
    )


def latest_reports(m: DataFrame) -> DataFrame:
    """One row per day and channel: the row reported last.

    Restated rows (a later ``reported_at`` with new figures) supersede the earlier ones,
    and exact re-sent rows collapse into one. Ties on ``reported_at`` between different
    figures keep the largest figures, so the choice never depends on row order. The
    choice is a ``max`` over a struct led by ``reported_at``, combined map-side.
    """
    figures = ["ad_spend_usd", "leads", "qualified_leads", "client_meetings", "deals_closed"]
    latest = F.max(F.struct("reported_at", *figures)).alias("_latest")
    return m.groupBy("date", "channel").agg(latest).select(
        "date", "channel", *[F.col(f"_latest.{c}").alias(c) for c in figures], F.col("_latest.reported_at").alias("reported_at")
    )


def channel_funnel_latest(m: DataFrame, on_zero: str = "null") -> DataFrame:
    """``channel_funnel`` over the latest report of each day and channel.

    Where ``channel_funnel`` counts every row as delivered, this counts each channel-day
    once, with its final figures, which is what the funnel looks like after restatements.
    """
    return channel_funnel(latest_reports(m), on_zero)


def marketing_restatements(m: DataFrame) -> DataFrame:
    """Days and channels reported more than once, with how the figures changed.

    ``reports`` counts the rows, ``versions`` the distinct sets of figures (re-sent copies
    are one version), ``first_reported_at`` and ``last_reported_at`` bound the reports, and
    ``spend_change_usd`` and ``leads_change`` compare the last report with the first.
    First and last are chosen as ``min`` and ``max`` over structs led by ``reported_at``.
    """
    figures = F.struct("ad_spend_usd", "leads", "qualified_leads", "client_meetings", "deals_closed")
    first = F.min(F.struct("reported_at", F.col("ad_spend_usd"), F.col("leads"))).alias("_first")
    last = F.max(F.struct("reported_at", F.col("ad_spend_usd"), F.col("leads"))).alias("_last")
    grouped = m.groupBy("date", "channel").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct(F.to_json(figures)).alias("versions"),
        first,
        last,
    )
    return grouped.where(F.col("reports") > 1).select(
        "date",
        "channel",
        "reports",
        "versions",
        F.col("_first.reported_at").alias("first_reported_at"),
        F.col("_last.reported_at").alias("last_reported_at"),
        (F.col("_last.ad_spend_usd") - F.col("_first.ad_spend_usd")).cast("decimal(11,2)").alias("spend_change_usd"),
        (F.col("_last.leads") - F.col("_first.leads")).alias("leads_change"),
    )


def channel_roi(monthly: DataFrame, stg_v: DataFrame) -> DataFrame:
    """``marketing_channel, ad_spend_usd, deals_closed, revenue_usd, roi_pct``: what each channel's spend brings in.

    ``monthly`` is the marketing mart. Vacancies and channels have only the calendar in common, so the
    annual value of a month's filled vacancies is shared out by the deals that each channel closed
    in that month. Revenue of months without deals belongs to no channel. Both sides shrink to
    one row per month, or month and channel, before they are joined.
    """
    placed = stg_v.where(F.col("is_filled") & F.col("filled_date").isNotNull())
    revenue = placed.groupBy(F.trunc("filled_date", "month").alias("spend_month")).agg(
        F.sum(annual_contract_value()).cast("double").alias("revenue")
    )
    deals = monthly.groupBy("spend_month").agg(F.sum("deals_closed").alias("all_deals"))
    part = F.col("revenue") * F.try_divide("deals_closed", "all_deals")
    per_channel = (
        monthly.join(deals.join(revenue, "spend_month"), "spend_month", "left")
        .groupBy("marketing_channel")
        .agg(
            F.sum("ad_spend_usd").cast("decimal(20,2)").alias("ad_spend_usd"),
            F.sum("deals_closed").alias("deals_closed"),
            F.coalesce(F.sum(part), F.lit(0.0)).alias("revenue_usd"),
        )
    )
    spend = F.col("ad_spend_usd").cast("double")
    return per_channel.withColumn("roi_pct", F.try_divide(100 * (F.col("revenue_usd") - spend), spend))
