"""Row-by-row parity of migrated tables, with the differing rows kept for whoever has to explain them."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from hirelens.operators.row_parity import parity_summary, row_differences, unmatched_rows
from hirelens.sources import read_table

#: What identifies a row of each migrated table.
KEYS = {
    "vacancies": ["vacancy_id"],
    "recruiters": ["recruiter_id"],
    "marketing_leads": ["date", "channel", "reported_at"],
}


def table_parity(spark: SparkSession, source_dir: str, target_dir: str, location: str) -> DataFrame:
    """Compare each table of ``KEYS`` in ``source_dir`` with the one in ``target_dir``; one row per table.

    The changed, missing and extra rows are stored in ``<location>/<table>/differences`` with
    the values of both sides. ``location`` is a new folder.
    """
    summaries = []
    for name, keys in KEYS.items():
        source, target = (read_table(spark, folder, name) for folder in (source_dir, target_dir))
        stored = {step: os.path.join(location, name, step) for step in ("unmatched", "differences")}
        unmatched_rows(source, target).write.parquet(stored["unmatched"])
        row_differences(spark.read.parquet(stored["unmatched"]), keys).write.parquet(stored["differences"])
        summaries.append(parity_summary(name, source, target, spark.read.parquet(stored["differences"])))
    return reduce(DataFrame.union, summaries)
