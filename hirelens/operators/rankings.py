"""Rankings and trends: recruiter leaderboard, revenue growth, moving averages, fastest fills."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType
from pyspark.sql.window import Window

from hirelens.functions import as_count, days_between, filled_exact, mean_of, month_start, ratio
from hirelens.functions.columns import sorted_small
from hirelens.functions.ranking import rank_descending

_MONEY_SUM = DecimalType(20, 2)
# A quotient of these two keeps 13 decimals; wider types would leave it only six before rounding.
_GAP_SUM, _TEAM_SIZE = DecimalType(27, 2), DecimalType(10, 0)


def recruiter_leaderboard(v: DataFrame, r: DataFrame) -> DataFrame:
    """Placements and placed monthly revenue per recruiter name and team, ranked.

    Filled vacancies are first reduced to one row per recruiter id (map-side partial
    aggregation absorbs a recruiter holding a large share of the rows), then joined to
    the recruiter table, which drops unknown ids, and combined per name and team.
    Ranks are by descending revenue with null revenue last; ``vs_team_avg_usd`` is the
    gap to the mean revenue of the team, computed exactly before rounding, from per-team
    totals joined back to the board.
    """
    per_id = (
        v.where(filled_exact())
        .select("recruiter_id", "monthly_fee_usd", days_between("filled_date", "opened_date").alias("_days"))
        .groupBy("recruiter_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("monthly_fee_usd").alias("_rev"),
            F.sum("_days").alias("_days_sum"),
            F.count("_days").alias("_days_n"),
        )
    )
    board = (
        per_id.join(r.select("recruiter_id", "recruiter_name", "team"), "recruiter_id")
        .groupBy("recruiter_name", "team")
        .agg(
            F.sum("_n").alias("placements"),
            F.sum("_rev").cast(_MONEY_SUM).alias("revenue_usd"),
            F.sum("_days_sum").alias("_days_sum"),
            F.sum("_days_n").alias("_days_n"),
        )
    )
    ranked = rank_descending(board, "revenue_usd", [], "overall_rank")
    ranked = rank_descending(ranked, "revenue_usd", ["team"], "rank_in_team")
    teams = board.groupBy("team").agg(
        F.sum("revenue_usd").alias("_team_sum"), F.count("revenue_usd").cast(_TEAM_SIZE).alias("_team_n")
    )
    joined = ranked.join(teams, ranked["team"].eqNullSafe(teams["team"])).drop(teams["team"])
    # revenue - team_sum / team_n, kept as one exact quotient: (revenue * n - sum) / n.
    above = (F.col("revenue_usd") * F.col("_team_n") - F.col("_team_sum")).cast(_GAP_SUM)
    gap = ratio(above, F.col("_team_n"), scale=0)
    return joined.select(
        "recruiter_name",
        "team",
        "placements",
        "revenue_usd",
        mean_of("_days_sum", "_days_n").alias("avg_ttf_days"),
        "overall_rank",
        "rank_in_team",
        gap.alias("vs_team_avg_usd"),
    ).orderBy("overall_rank", "recruiter_name", "team")


def monthly_revenue_growth(v: DataFrame) -> DataFrame:
    """Placed revenue per fill month with a running total, the previous month and growth.

    Months are ordered ascending with the null month (fills without a date) last. The
    previous month is the previous row present, not the calendar month, and the running
    total never resets. The window runs over the per-month rows only.
    """
    per_month = (
        v.where(filled_exact())
        .groupBy(month_start("filled_date").alias("month"))
        .agg(F.sum("monthly_fee_usd").cast(_MONEY_SUM).alias("revenue_usd"))
    )
    order = Window.orderBy(F.asc_nulls_last("month"))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag("revenue_usd").over(order)
    return (
        per_month.select(
            "month",
            "revenue_usd",
            F.sum("revenue_usd").over(running).cast(_MONEY_SUM).alias("running_total_usd"),
            prev.cast(_MONEY_SUM).alias("prev_month_usd"),
        )
        .withColumn(
            "mom_growth_pct",
            ratio(F.col("revenue_usd") - F.col("prev_month_usd"), F.col("prev_month_usd"), scale=1, factor=100),
        )
        .transform(lambda df: sorted_small(df, F.asc_nulls_last("month")))
    )


def qualified_leads_moving_avg(m: DataFrame, rows: int = 7) -> DataFrame:
    """Mean qualified leads over each row and the ``rows - 1`` rows before it, per channel.

    Rows are ordered by date, then qualified leads with nulls first; the frame counts rows,
    so missing days are not filled and repeated rows each take a place. Each channel holds
    at most a few rows per calendar day, so its window partition stays small.
    """
    order = Window.partitionBy("channel").orderBy("date", F.asc_nulls_first("qualified_leads"))
    frame = order.rowsBetween(-(rows - 1), Window.currentRow)
    return m.select(
        "date",
        "channel",
        "qualified_leads",
        ratio(
            as_count(F.sum("qualified_leads").over(frame)),
            as_count(F.count("qualified_leads").over(frame)),
            scale=2,
        ).alias("qualified_leads_7d_avg"),
    ).orderBy("channel", "date")


def fastest_placement_per_month(v: DataFrame) -> DataFrame:
    """The filled vacancy with the fewest days to fill in each fill month.

    Ties go to the smallest vacancy id, then role and client, nulls last. The choice is a
    ``min`` over an ordering struct per month, which Spark combines map-side, so no month
    is ever sorted or gathered whole in one task.
    """
    days = days_between("filled_date", "opened_date")
    key = F.struct(
        days.isNull().alias("k0"),
        days.alias("days_to_fill"),
        F.col("vacancy_id").isNull().alias("k1"),
        F.col("vacancy_id").alias("vacancy_id"),
        F.col("role_title").isNull().alias("k2"),
        F.col("role_title").alias("role_title"),
        F.col("client_name").isNull().alias("k3"),
        F.col("client_name").alias("client_name"),
    )
    best = (
        v.where(filled_exact())
        .groupBy(month_start("filled_date").alias("month"))
        .agg(F.min(key).alias("_best"))
    )
    return best.select(
        "month",
        "_best.vacancy_id",
        "_best.role_title",
        "_best.client_name",
        "_best.days_to_fill",
    ).transform(lambda df: sorted_small(df, F.asc_nulls_last("month")))
