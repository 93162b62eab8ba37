"""The daily cleaning job as a stream over arriving export files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from hirelens import schemas
from hirelens.functions import strip_space
from hirelens.operators import cleaning
from hirelens.plans.export_store import ExportStore, read_batches
from hirelens.sources.files import json_writer


def read_exports(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the raw export rows from Parquet files arriving in ``landing``.

    The rows of one export file may arrive in several files and micro-batches.
    """
    reader = spark.readStream.schema(schemas.VACANCIES_RAW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def process_batch(batch: DataFrame, batch_id: int, output: str, publish: bool = True) -> None:
    """Clean every export file that the micro-batch has rows of; with ``publish`` write clean rows and reports.

    The rows are kept first. Each file is then cleaned from all its rows so far, with a line that was
    delivered twice counted once; only earlier batches that had rows of the same files are read
    again. Outputs go to ``<output>/<part>/batch=<id>`` and replace what a replay of the same batch
    wrote before.
    """
    spark = batch.sparkSession
    received = os.path.join(output, "received")
    batch.write.mode("overwrite").parquet(os.path.join(received, f"batch={batch_id}"))
    rows = read_batches(spark, received, schemas.VACANCIES_RAW).withColumn("_file", strip_space("source_file"))
    files = rows.where(F.col("batch") == batch_id).select("_file").distinct()
    if files.isEmpty():
        return
    store = ExportStore(spark, output)
    cleaned = store.all_files().where(F.col("batch") < batch_id).withColumnRenamed("source_file", "_file")
    earlier = [row.batch for row in cleaned.join(files, "_file", "left_semi").select("batch").distinct().collect()]
    so_far = rows.where(F.col("batch").isin([*earlier, batch_id]))
    if earlier:
        so_far = so_far.join(F.broadcast(files), "_file", "left_semi")
    # The copies of a line have the same id, so they meet where the cleaning brings together the rows of an id.
    store.apply(so_far.select(*schemas.VACANCIES_RAW.names), batch_id, lines_once=True)
    if publish:
        validated = store.all_rows().where(F.col("batch") == batch_id)
        json_writer(cleaning.valid_records(validated), "gzip").json(os.path.join(output, "clean", f"batch={batch_id}"))
        cleaning.quality_report_per_file(validated).write.mode("overwrite").parquet(
            os.path.join(output, "reports", f"batch={batch_id}")
        )


def start(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    publish: bool = True,
) -> StreamingQuery:
    """Start the cleaning stream; with ``available_now`` it stops once every file is processed."""
    writer = (
        read_exports(spark, landing, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, batch_id: process_batch(df, batch_id, output, publish))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def reports(spark: SparkSession, output: str) -> DataFrame:
    """The latest report of each export file, over all its rows that have arrived."""
    rows = spark.read.parquet(os.path.join(output, "reports"))
    latest = Window.partitionBy("source_file").orderBy(F.desc("batch"))
    return (
        rows.withColumn("_n", F.row_number().over(latest))
        .where(F.col("_n") == 1)
        .drop("_n", "batch")
    )


def clean_rows(spark: SparkSession, output: str) -> DataFrame:
    """Every export file's clean rows, over all its rows that have arrived."""
    return ExportStore(spark, output).clean_rows()
