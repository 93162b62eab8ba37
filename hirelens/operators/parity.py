"""Migration parity: recompute the legacy warehouse's metrics and compare them with its figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from hirelens import schemas
from hirelens.functions import days_between, filled_exact
from hirelens.functions.columns import sorted_small

_VALUE = DecimalType(18, 2)


def _metric(check: str, dim, metric: str, value) -> F.Column:
    return F.struct(
        F.lit(check).alias("check_name"),
        (dim if isinstance(dim, F.Column) else F.lit(dim)).cast("string").alias("dim_value"),
        F.lit(metric).alias("metric_name"),
        value.cast(_VALUE).alias("actual_value"),
    )


def parity_metrics(v: DataFrame, m: DataFrame, r: DataFrame) -> DataFrame:
    """The parity metrics as long rows ``check_name, dim_value, metric_name, actual_value``.

    Row counts of the three tables; over Filled vacancies the new MRR per fill month
    (``yyyy-MM``), fills and revenue per source channel, and overall fills, MRR and mean
    days to fill; over marketing the lead, deal and spend totals. Months and channels come
    from one grouping-sets aggregate; the overall rows have an aggregate of their own, which
    also gives them for an empty table.
    """
    filled = filled_exact()
    facts = v.select(
        F.when(filled, F.date_format("filled_date", "yyyy-MM")).alias("fill_month"),
        F.when(filled, F.col("source_channel")).alias("fill_channel"),
        filled.alias("_filled"),
        F.when(filled, F.col("monthly_fee_usd")).alias("_fee"),
        F.when(filled, days_between("filled_date", "opened_date")).alias("_days"),
    )
    # grouping_id: 1 = grouped by fill_month, 2 = by fill_channel.
    grouped = facts.where("_filled").groupingSets([["fill_month"], ["fill_channel"]], "fill_month", "fill_channel").agg(
        F.grouping_id().alias("_set"), F.count("*").alias("_filled_n"), F.sum("_fee").alias("_fee_sum")
    )
    by_group = grouped.select(
        F.inline(
            F.when(
                F.col("_set") == 1,
                F.array(_metric("monthly_mrr", F.col("fill_month"), "new_mrr_usd", F.col("_fee_sum"))),
            ).otherwise(
                F.array(
                    _metric("channel", F.col("fill_channel"), "filled", F.col("_filled_n")),
                    _metric("channel", F.col("fill_channel"), "revenue_usd", F.col("_fee_sum")),
                )
            )
        )
    )
    overall = facts.agg(
        F.count("*").alias("_rows"),
        F.count_if("_filled").alias("_filled_n"),
        F.sum("_fee").alias("_fee_sum"),
        F.sum("_days").cast("decimal(20,0)").alias("_days_sum"),
        F.count("_days").cast("decimal(20,0)").alias("_days_n"),
    ).select(
        F.inline(
            F.array(
                _metric("row_count", "vacancies", "rows", F.col("_rows")),
                _metric("totals", "all", "filled", F.col("_filled_n")),
                _metric("totals", "all", "total_mrr_usd", F.col("_fee_sum")),
                _metric("totals", "all", "avg_ttf_days", F.round(F.try_divide("_days_sum", "_days_n"), 1)),
            )
        )
    )
    vacancy_rows = by_group.unionByName(overall)
    marketing_rows = m.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("leads").alias("_leads"),
        F.sum("deals_closed").alias("_deals"),
        F.sum("ad_spend_usd").alias("_spend"),
    ).select(
        F.inline(
            F.array(
                _metric("row_count", "marketing_leads", "rows", F.col("_rows")),
                _metric("marketing", "all", "leads", F.col("_leads")),
                _metric("marketing", "all", "deals_closed", F.col("_deals")),
                _metric("marketing", "all", "ad_spend_usd", F.col("_spend")),
            )
        )
    )
    recruiter_rows = r.agg(F.count(F.lit(1)).alias("_rows")).select(
        F.inline(F.array(_metric("row_count", "recruiters", "rows", F.col("_rows"))))
    )
    return vacancy_rows.unionByName(marketing_rows).unionByName(recruiter_rows)


def load_parity_baseline(spark: SparkSession, rows) -> DataFrame:
    """The expected metrics from literal ``(check_name, dim_value, metric_name, expected_value)`` rows."""
    return spark.createDataFrame(rows, schemas.PARITY_BASELINE)


def parity_compare(baseline: DataFrame, actual: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Each baseline metric with its recomputed value and ``PASS`` or ``FAIL``.

    A metric passes when it was recomputed and differs by strictly less than
    ``tolerance``, compared in exact decimals. Recomputed metrics without a baseline row
    are not reported. PASS rows come first.
    """
    keys = ["check_name", "dim_value", "metric_name"]
    joined = baseline.select(*keys, "expected_value").join(actual, keys, "left")
    diff = F.abs(F.col("actual_value") - F.col("expected_value"))
    status = F.when(
        F.col("actual_value").isNotNull() & (diff < F.lit(tolerance).cast("decimal(20,10)")), F.lit("PASS")
    ).otherwise(F.lit("FAIL"))
    rows = joined.select(*keys, "expected_value", F.col("actual_value").cast(_VALUE).alias("actual_value"), status.alias("status"))
    # One row per baseline metric: the baseline is a fixed list, so the sort runs in one task.
    return sorted_small(rows, F.col("status") != F.lit("PASS"), *keys)


def parity_signoff(comparison: DataFrame) -> DataFrame:
    """One row: the number of failed metrics and whether the migration is signed off."""
    return comparison.agg(F.count_if(F.col("status") == F.lit("FAIL")).alias("failures")).withColumn(
        "signed_off", F.col("failures") == 0
    )
