"""Load CSV files into typed warehouse tables and profile every loaded column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hirelens.operators.profiling import column_profile
from hirelens.sources import JobOutputs, load_csv_typed, table_path


def load_warehouse(spark: SparkSession, files: dict[str, str], types: dict[str, StructType], outputs: JobOutputs) -> dict[str, DataFrame]:
    """Store the CSV files of each table (name to path) under its declared ``types``; returns the tables.

    The new tables take the place of the last load's together, once all are written. A value that
    doesn't fit its type raises an error, and the last load's tables hold on.
    """
    run = outputs.new_run()
    for name, path in files.items():
        load_csv_typed(spark, path, types[name]).write.parquet(table_path(run, name))
    outputs.release(run)
    return {name: spark.read.schema(types[name]).parquet(table_path(run, name)) for name in files}


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: rows, nulls, distinct values, least and greatest value as text."""
    profiles = [column_profile(table, name) for name, table in tables.items()]
    whole = profiles[0]
    for profile in profiles[1:]:
        whole = whole.unionByName(profile)
    return whole
