"""Profiling: row counts, date ranges, status shares and a completeness profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hirelens.functions import filled_exact, rate_pct
from hirelens.functions.columns import sorted_small


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table: ``t`` and its row count ``rows``."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("t"), "rows") for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def table_overview(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Row count and least and greatest date of each table, given as ``name -> (df, date column)``."""
    parts = [
        df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min(date_col).alias("min_date"),
            F.max(date_col).alias("max_date"),
        ).select(F.lit(name).alias("table_name"), "row_count", "min_date", "max_date")
        for name, (df, date_col) in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def status_distribution(v: DataFrame) -> DataFrame:
    """Row count and share of the total for each raw status value, largest first.

    The total comes from a window over the per-status rows, which are few.
    """
    counts = v.groupBy("status").agg(F.count(F.lit(1)).alias("vacancies"))
    total = F.sum("vacancies").over(Window.partitionBy())
    shares = counts.select("status", "vacancies", rate_pct(F.col("vacancies"), total).alias("pct_of_total"))
    return sorted_small(shares, F.desc("vacancies"), F.asc_nulls_last("status"))


def null_profile(v: DataFrame) -> DataFrame:
    """One row: total rows, null ids and recruiters, and Filled rows missing a date or fee."""
    filled = filled_exact()
    return v.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("vacancy_id").isNull()).alias("null_vacancy_id"),
        F.count_if(F.col("recruiter_id").isNull()).alias("null_recruiter_id"),
        F.count_if(filled & F.col("filled_date").isNull()).alias("filled_without_date"),
        F.count_if(filled & F.col("monthly_fee_usd").isNull()).alias("filled_without_fee"),
    )


def export_latency(raw: DataFrame) -> DataFrame:
    """Delivery of each raw export file: its day, size, first delivery and delay in days.

    The export day is the ``YYYY-MM-DD`` folder in the file name; the delay is the whole
    days from that day to the first delivery (``extracted_at``) in UTC, so a file delivered on
    its own day has delay 0 and a late file a positive delay.
    """
    day = F.try_to_date(F.regexp_extract("source_file", r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
    delivered = F.to_utc_timestamp("first_delivered_at", F.current_timezone())
    per_file = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("extracted_at").alias("first_delivered_at"),
        F.max("extracted_at").alias("last_delivered_at"),
    )
    return (
        per_file.withColumn("export_day", day)
        .withColumn("delivery_delay_days", F.datediff(F.to_date(delivered), F.col("export_day")))
        .select("source_file", "export_day", "rows", "first_delivered_at", "last_delivered_at", "delivery_delay_days")
        .orderBy("source_file")
    )


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column of ``df``: rows, nulls, exact distinct values, least and greatest value as text.

    One aggregate over the table finds all figures. Text is ordered by code point, other types by
    value; a column with only nulls, and one of an empty table, has null for both.
    """
    figures = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.count_if(F.col(c).isNull()).alias("null_count"),
                F.count_distinct(c).alias("distinct_count"),
                F.min(c).cast("string").alias("min_value"),
                F.max(c).cast("string").alias("max_value"),
            ).alias(c)
            for c in df.columns
        ],
    )
    return figures.select("row_count", F.explode(F.array(*df.columns)).alias("c")).select(
        F.lit(table_name).alias("table_name"), "c.column_name", "row_count", "c.null_count", "c.distinct_count", "c.min_value", "c.max_value"
    )
