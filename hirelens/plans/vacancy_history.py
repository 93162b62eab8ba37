"""The stored history of every vacancy across the export files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from hirelens import schemas
from hirelens.operators import versions
from hirelens.plans.export_store import ExportStore, applied_exports, read_batches

HISTORY = StructType(
    [
        StructField("vacancy_id", StringType()),
        StructField("version", IntegerType()),
        *[schemas.CLEAN_ROWS[c] for c in versions.VERSIONED],
        StructField("valid_from", StringType()),
        StructField("valid_to", StringType()),
        StructField("is_current", BooleanType()),
    ]
)


class VacancyHistory:
    """The history table beside an export store.

    A batch has all versions of the vacancies that the files of some store batches name; reading
    takes each vacancy from its last batch. So a late file splits, extends or joins the versions
    of its own vacancies, and the others stay as they were written.
    """

    def __init__(self, store: ExportStore):
        self.store, self.spark = store, store.spark
        self.path = os.path.join(store.folder, "history")

    def _table(self, name: str, schema: StructType | str) -> DataFrame:
        return read_batches(self.spark, os.path.join(self.path, name), schema)

    def refresh(self) -> None:
        """Bring the table up to the store's last batch; without new batches nothing is written."""
        done = self._table("commits", "n_files long").agg(F.max("batch")).first()[0]
        last = self.store.latest_batch()
        if last == done:
            return
        files = self.store.all_files(since=-1 if done is None else done).select("source_file").distinct()
        clean = self.store.clean_rows()
        if done is not None:
            # A file that was cleaned again may also have lost rows, so its earlier rows count too.
            touched = self.store.all_rows().join(files, "source_file", "left_semi").select("vacancy_id").distinct()
            clean = clean.join(touched, "vacancy_id", "left_semi")
        versions.vacancy_versions(clean).write.mode("overwrite").parquet(os.path.join(self.path, "versions", f"batch={last}"))
        finished = self.spark.createDataFrame([(files.count(),)], "n_files long").coalesce(1)
        finished.write.mode("overwrite").parquet(os.path.join(self.path, "commits", f"batch={last}"))

    def rows(self) -> DataFrame:
        """Every version of every vacancy."""
        batches = [row.batch for row in self._table("commits", "n_files long").select("batch").distinct().collect()]
        finished = self._table("versions", HISTORY).where(F.col("batch").isin(batches))
        if len(batches) == 1:  # it has every vacancy once
            return finished.select(*HISTORY.names)
        last = F.max("batch").over(Window.partitionBy("vacancy_id"))
        return finished.withColumn("_last", last).where(F.col("batch") == F.col("_last")).select(*HISTORY.names)


def vacancy_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history after applying the raw table's new and changed export files."""
    history = VacancyHistory(applied_exports(spark, tables_dir))
    history.refresh()
    return history.rows()


def unrepaired_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vacancies that the current state lacks or shows as they were, since their last export row was rejected."""
    return versions.unrepaired_rejections(applied_exports(spark, tables_dir).rows())
