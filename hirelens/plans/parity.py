"""Migration sign-off: recompute the legacy metrics, compare them and count failures."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hirelens.operators import parity
from hirelens.sources import run_folder, read_table


def parity_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parity metrics recomputed on the current tables."""
    return parity.parity_metrics(
        read_table(spark, tables_dir, "vacancies"),
        read_table(spark, tables_dir, "marketing_leads"),
        read_table(spark, tables_dir, "recruiters"),
    )


def parity_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored baseline metric with its recomputed value and PASS or FAIL."""
    return parity.parity_compare(read_table(spark, tables_dir, "parity_baseline"), parity_metrics(spark, tables_dir))


def parity_signoff(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Write the comparison rows, then count failures; sign-off needs zero.

    The comparison is stored at ``<location>/comparison`` (by default under the session's
    shared folder) so the sign-off reads exactly the rows that were written.
    """
    location = location or run_folder(spark, "parity", tables_dir)
    path = os.path.join(location, "comparison")
    parity_compare(spark, tables_dir).write.mode("overwrite").parquet(path)
    return parity.parity_signoff(spark.read.parquet(path))
