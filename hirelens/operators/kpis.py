"""Recruiting KPIs: monthly figures, time to fill by role and sourcing effectiveness.

Reports treat a vacancy as placed when its stored status is exactly ``'Filled'``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType

from hirelens.functions import (
    as_count,
    days_between,
    filled_exact,
    mean_of,
    month_start,
    rate_pct,
    ratio,
    rounded,
)
from hirelens.functions.columns import sorted_small

_MRR = DecimalType(20, 2)


def monthly_kpis(v: DataFrame) -> DataFrame:
    """Openings, fills, fill rate, average time to fill and new MRR per calendar month.

    Openings are counted by opening month and fills by fill month, so the fill rate of a
    month compares fills of that month with openings of that month and may exceed 100.
    Months with fills but no openings are left out; months without fills report 0 fills,
    0 MRR and a null rate. Each vacancy row contributes an opening event and, when
    filled, a fill event; both are aggregated in one pass over the table.
    """
    filled = filled_exact()
    days = days_between("filled_date", "opened_date")
    events = v.select(
        F.inline(
            F.array(
                F.struct(
                    month_start("opened_date").alias("month"),
                    F.lit(1).alias("opened"),
                    F.lit(0).alias("filled"),
                    F.lit(None).cast(IntegerType()).alias("days"),
                    F.lit(None).cast("decimal(10,2)").alias("fee"),
                ),
                F.struct(
                    F.when(filled, month_start("filled_date")).alias("month"),
                    F.lit(0).alias("opened"),
                    F.lit(1).alias("filled"),
                    days.alias("days"),
                    F.col("monthly_fee_usd").alias("fee"),
                ),
            )
        )
    ).where(F.col("month").isNotNull())
    per_month = events.groupBy("month").agg(
        F.sum("opened").cast(LongType()).alias("vacancies_opened"),
        F.sum("filled").cast(LongType()).alias("vacancies_filled"),
        F.sum("days").alias("_days_sum"),
        F.count("days").alias("_days_n"),
        F.sum("fee").alias("_mrr"),
    )
    return (
        per_month.where(F.col("vacancies_opened") > 0)
        .select(
            "month",
            "vacancies_opened",
            "vacancies_filled",
            F.when(F.col("vacancies_filled") > 0, rate_pct("vacancies_filled", "vacancies_opened")).alias(
                "fill_rate_pct"
            ),
            mean_of("_days_sum", "_days_n").alias("avg_time_to_fill_days"),
            F.coalesce(F.col("_mrr"), F.lit(0)).cast(_MRR).alias("new_mrr_usd"),
        )
    ).transform(lambda df: sorted_small(df, "month"))


def time_to_fill_by_role(v: DataFrame, min_placements: int = 5, exact: bool = False) -> DataFrame:
    """Placements, mean and 90th-percentile days to fill and mean fee per department and role.

    Only groups with at least ``min_placements`` filled rows are kept, slowest first. The
    90th percentile is ``percentile_approx`` by default (a mergeable sketch, so hot groups
    are combined map-side); ``exact=True`` returns the value at position ceil(0.9 n) of
    the sorted days, computed from per-value counts rather than by sorting the group.
    """
    days = days_between("filled_date", "opened_date")
    p90 = (
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY _days)")
        if exact
        else F.percentile_approx("_days", 0.9, 10000)
    )
    grouped = (
        v.where(filled_exact())
        .select("department", "role_title", days.alias("_days"), "monthly_fee_usd")
        .groupBy("department", "role_title")
        .agg(
            F.count(F.lit(1)).alias("placements"),
            F.sum("_days").alias("_days_sum"),
            F.count("_days").alias("_days_n"),
            p90.cast(IntegerType()).alias("p90_days_to_fill"),
            F.sum("monthly_fee_usd").alias("_fee_sum"),
            F.count("monthly_fee_usd").alias("_fee_n"),
        )
        .where(F.col("placements") >= min_placements)
    )
    return grouped.select(
        "department",
        "role_title",
        "placements",
        mean_of("_days_sum", "_days_n").alias("avg_days_to_fill"),
        "p90_days_to_fill",
        ratio(F.col("_fee_sum"), as_count("_fee_n"), scale=0).alias("avg_monthly_fee_usd"),
    ).orderBy(F.desc_nulls_last("avg_days_to_fill"), "department", "role_title")


def sourcing_effectiveness(v: DataFrame) -> DataFrame:
    """Volume, fills, fill rate and placed monthly revenue per source channel, by revenue."""
    filled = filled_exact()
    return (
        v.groupBy("source_channel")
        .agg(
            F.count(F.lit(1)).alias("total_vacancies"),
            F.count_if(filled).alias("filled"),
            F.sum(F.when(filled, F.col("monthly_fee_usd")).otherwise(F.lit(0))).alias("_revenue"),
        )
        .select(
            "source_channel",
            "total_vacancies",
            "filled",
            rate_pct("filled", "total_vacancies").alias("fill_rate_pct"),
            rounded("_revenue", 0).alias("revenue_usd"),
        )
    ).transform(lambda df: sorted_small(df, F.desc_nulls_last("revenue_usd"), "source_channel"))


def recruiter_monthly_kpis(v: DataFrame) -> DataFrame:
    """``monthly_kpis`` per recruiter id: openings, fills, fill rate and new MRR per month.

    One row per recruiter id (null is a value) and calendar month holding an opening of
    that recruiter; fills count in their fill month. Both events come from one pass and
    are combined map-side, so a recruiter holding a large share of the rows stays cheap.
    """
    filled = filled_exact()
    events = v.select(
        "recruiter_id",
        F.inline(
            F.array(
                F.struct(
                    month_start("opened_date").alias("month"),
                    F.lit(1).alias("opened"),
                    F.lit(0).alias("filled"),
                    F.lit(None).cast("decimal(10,2)").alias("fee"),
                ),
                F.struct(
                    F.when(filled, month_start("filled_date")).alias("month"),
                    F.lit(0).alias("opened"),
                    F.lit(1).alias("filled"),
                    F.col("monthly_fee_usd").alias("fee"),
                ),
            )
        ),
    ).where(F.col("month").isNotNull())
    per_month = events.groupBy("recruiter_id", "month").agg(
        F.sum("opened").cast(LongType()).alias("vacancies_opened"),
        F.sum("filled").cast(LongType()).alias("vacancies_filled"),
        F.sum("fee").alias("_mrr"),
    )
    return (
        per_month.where(F.col("vacancies_opened") > 0)
        .select(
            "recruiter_id",
            "month",
            "vacancies_opened",
            "vacancies_filled",
            F.when(F.col("vacancies_filled") > 0, rate_pct("vacancies_filled", "vacancies_opened")).alias(
                "fill_rate_pct"
            ),
            F.coalesce(F.col("_mrr"), F.lit(0)).cast(_MRR).alias("new_mrr_usd"),
        )
        .orderBy(F.asc_nulls_last("recruiter_id"), "month")
    )


def channel_cohort_fill_rate(v: DataFrame) -> DataFrame:
    """Fill rate of each opening-month cohort per source channel, with the median days to fill.

    Unlike the monthly fill rate, which compares a month's fills with its openings, this
    follows the vacancies opened in a month and counts how many of them are filled, so it
    never exceeds 100. The median is exact, built from per-value counts.
    """
    filled = filled_exact()
    days = F.when(filled, days_between("filled_date", "opened_date"))
    return (
        v.where(F.col("opened_date").isNotNull())
        .groupBy("source_channel", month_start("opened_date").alias("cohort_month"))
        .agg(
            F.count(F.lit(1)).alias("vacancies_opened"),
            F.count_if(filled).alias("vacancies_filled"),
            F.median(days).alias("median_days_to_fill"),
        )
        .select(
            "source_channel",
            "cohort_month",
            "vacancies_opened",
            "vacancies_filled",
            rate_pct("vacancies_filled", "vacancies_opened").alias("fill_rate_pct"),
            F.col("median_days_to_fill").cast("double").alias("median_days_to_fill"),
        )
        .orderBy(F.asc_nulls_last("source_channel"), "cohort_month")
    )
