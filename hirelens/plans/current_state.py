"""The current state of every vacancy: the clean row of the last export file, by name, that has one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.functions import pack_fields, unpack_fields
from hirelens.plans.export_store import ExportStore, applied_exports


def merge_latest(rows: DataFrame) -> DataFrame:
    """One row per vacancy id: the one from the greatest ``(source_file, line_no)``.

    The choice is a ``max`` over a struct led by the file name. ``rows`` has at most one row per file
    and id, so rows are shuffled by id as they are, without sorting every input split before. Their
    text fields travel as one text.
    """
    texts = [c for c in schemas.RAW_TEXT_COLUMNS if c not in ("vacancy_id", "monthly_fee_usd")]
    packed = rows.select(
        "vacancy_id", F.struct("source_file", "line_no", pack_fields(*texts).alias("_text"), "monthly_fee_usd", "extracted_at").alias("_row")
    )
    latest = packed.repartition("vacancy_id").groupBy("vacancy_id").agg(F.max("_row").alias("_row")).select("vacancy_id", "_row.*")
    return latest.select("*", *unpack_fields("_text", texts)).select(*schemas.CLEAN_COLUMNS)


def current_rows(store: ExportStore) -> DataFrame:
    """One row per vacancy id: the clean row of the last file of ``store``, by name, that has one."""
    rows = store.latest_rows()
    # The first batch has marked one row of each vacancy; only later ones can have another.
    return rows if store.latest_batch() == 0 else merge_latest(rows)


def vacancy_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-state table after applying the raw table's new and changed export files.

    An invalid row never replaces or deletes a valid one, and a file delivered late ranks by its name.
    """
    return current_rows(applied_exports(spark, tables_dir))
