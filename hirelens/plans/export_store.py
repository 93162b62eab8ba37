"""The store of cleaned export files that the current state, the history and the streams read.

Every export file is cleaned alone, and its rows are appended. What holds for a vacancy is picked
when the store is read, so files may come late, in pieces or again, and no write touches older rows.

A store folder has three Parquet tables, each with a part for every batch: ``rows`` (validated
rows), ``files`` (each file's row count and last delivery) and ``commits``, written last. A batch
that was stopped before its commit is invisible, and the next one takes its number. A store has one writer at
a time.
"""

from __future__ import annotations

import os
import sys

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from hirelens import schemas
from hirelens.functions import strip_space, text
from hirelens.operators import cleaning
from hirelens.sources import code_signature, job_folder, read_table

VALIDATED = StructType(
    [*schemas.CLEAN_ROWS.fields, StructField("_valid", schemas.FLAG), StructField("_issues", schemas.ISSUES), StructField("_copies", LongType())]
)
_STORED = StructType([*VALIDATED.fields, StructField("_latest", BooleanType())])
_FILES = "source_file string, n_rows long, delivered_at timestamp"


def read_batches(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path`` with its ``batch``; empty where nothing has been written."""
    fields = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    fields = StructType([*fields.fields, StructField("batch", LongType())])
    try:
        return spark.read.schema(fields).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], fields)


class ExportStore:
    """Cleaned rows of export files under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _part(self, table: str, batch: int | None = None) -> str:
        return os.path.join(self.folder, table, *([] if batch is None else [f"batch={batch}"]))

    def latest_batch(self) -> int | None:
        """The number of the last finished batch, or None."""
        return read_batches(self.spark, self._part("commits"), "n_files long").agg(F.max("batch")).first()[0]

    def all_files(self, since: int = -1) -> DataFrame:
        """``source_file, n_rows, delivered_at, batch``: every time that a file was cleaned after batch ``since``."""
        last = self.latest_batch()
        files = read_batches(self.spark, self._part("files"), _FILES)
        return files.where(F.col("batch").between(since + 1, -1 if last is None else last))

    def files(self, before: int | None = None) -> DataFrame:
        """The same for the last time that each file was cleaned (before batch ``before``)."""
        files = self.all_files() if before is None else self.all_files().where(F.col("batch") < before)
        latest = files.groupBy("source_file").agg(F.max(F.struct("batch", "n_rows", "delivered_at")).alias("last"))
        return latest.select("source_file", "last.n_rows", "last.delivered_at", "last.batch")

    def all_rows(self) -> DataFrame:
        """The rows of all batches, outdated ones included."""
        return read_batches(self.spark, self._part("rows"), VALIDATED)

    def rows(self) -> DataFrame:
        """Each export file's rows as a run of the cleaning job on the whole file keeps them, valid or not."""
        files = self.files().select("source_file", "batch")
        oldest = files.agg(F.min("batch")).first()[0]
        if oldest is None:
            return self.all_rows().drop("batch").limit(0)
        # The first condition lets the scan skip batches that compaction has replaced.
        return self.all_rows().where(F.col("batch") >= oldest).join(files, ["source_file", "batch"], "left_semi").drop("batch")

    def clean_rows(self) -> DataFrame:
        """Each export file's valid rows."""
        return cleaning.valid_records(self.rows())

    def latest_rows(self) -> DataFrame:
        """Valid rows with the last one, by file name, of every vacancy, and few others.

        Each batch has marked its last valid row of a vacancy. Where one of its files has been cleaned
        again since, another row may be the last, so all rows of that batch count.
        """
        files = self.files().select("source_file", "batch")
        replaced = self.all_files().join(files, ["source_file", "batch"], "left_anti").select("batch").distinct()
        unsure = F.col("_latest").isNull() | F.col("batch").isin([row.batch for row in replaced.collect()])
        rows = read_batches(self.spark, self._part("rows"), _STORED).where(F.col("_valid") & (F.col("_latest") | unsure))
        return cleaning.valid_records(rows.join(files, ["source_file", "batch"], "left_semi"))

    def apply(self, raw: DataFrame, batch: int | None = None, lines_once: bool = False) -> int | None:
        """Clean the files of ``raw`` that are new or have changed; returns the last batch.

        ``raw`` has all rows of each of its files so far. A file has changed when its number of
        rows or its last delivery differs from when it was last cleaned, so applying a file again
        does nothing, and a stopped run goes on with what is missing. ``batch`` numbers the new
        batch, for callers that may repeat one; by default it follows the last.
        With ``lines_once`` a line that ``raw`` has more than once counts as one row of its file.
        """
        last = self.latest_batch()
        batch = (0 if last is None else last + 1) if batch is None else batch
        named = raw.withColumn("_file", strip_space(F.coalesce("source_file", F.lit(""))))
        seen = named.groupBy(F.col("_file").alias("source_file")).agg(
            F.count("*").alias("n_rows"), F.coalesce(F.max("extracted_at"), F.timestamp_seconds(F.lit(0))).alias("delivered_at")
        )
        known = self.files(before=batch).drop("batch")
        pending = seen.join(known, known.columns, "left_anti")
        pending.write.mode("overwrite").parquet(self._part("files", batch))
        pending = self.spark.read.schema(_FILES).parquet(self._part("files", batch))
        n_files = pending.count()
        if n_files == 0:
            return last
        changed = named.join(pending.select(F.col("source_file").alias("_file")), "_file", "left_semi").drop("_file")
        cleaned = cleaning.validate_export(changed, per_file=True, mark_latest=True, lines_once=lines_once)
        cleaned.write.mode("overwrite").parquet(self._part("rows", batch))
        self._commit(batch, n_files)
        return batch

    def compact(self) -> int | None:
        """Write the rows that hold into one new batch, so that reading skips all earlier ones."""
        last = self.latest_batch()
        if last is None:
            return None
        self.rows().write.mode("overwrite").parquet(self._part("rows", last + 1))
        files = self.files().drop("batch")
        files.write.mode("overwrite").parquet(self._part("files", last + 1))
        self._commit(last + 1, files.count())
        return last + 1

    def _commit(self, batch: int, n_files: int) -> None:
        done = self.spark.createDataFrame([(n_files,)], "n_files long").coalesce(1)
        done.write.mode("overwrite").parquet(self._part("commits", batch))


def applied_exports(spark: SparkSession, tables_dir: str) -> ExportStore:
    """The store of the raw table in ``tables_dir``, after applying its new and changed files.

    The store is keyed by the address of the tables and by the cleaning code, so changed rules
    start afresh instead of mixing with rows cleaned before.
    """
    code = code_signature(cleaning, text, schemas, sys.modules[__name__])
    store = ExportStore(spark, os.path.join(job_folder(spark, "exports", tables_dir), code))
    store.apply(read_table(spark, tables_dir, "vacancies_raw"))
    return store
