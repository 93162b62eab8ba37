"""The daily cleaning job: clean and validate the raw export, publish rows and a report.

``run_quality_gate`` treats the whole input as one run. ``run_quality_gate_per_file``
cleans every export file on its own, as the daily schedule does, in one distributed job
grouped by file rather than a loop over files. Validated rows are written once to the
job folder and every output is derived from that stored table, which cuts the lineage
and lets a lost executor's work be recovered from storage instead of the shuffle.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.operators import cleaning
from hirelens.sources import JobOutputs, job_folder, load_csv_raw, read_table, run_folder, write_json
from hirelens.sources.files import json_writer

# Parameters of the standard run: the run time and the name of its input, as reported.
RUN_EXECUTED_AT = dt.datetime(2026, 7, 6, 22, 15, 5, tzinfo=dt.timezone.utc)
RUN_SOURCE_FILE = "vacancies_raw"


# Rows in each file of validated rows that are then written by export file: every task sorts
# the rows that it reads, and those of few small files fit into its memory.
ROWS_PER_PART = 50_000


def _store(df: DataFrame, path: str, rows_per_part: int = 0) -> DataFrame:
    df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_part).parquet(path)
    return df.sparkSession.read.parquet(path)


def run_quality_gate(
    raw: DataFrame,
    location: str,
    source_file: str = RUN_SOURCE_FILE,
    executed_at: dt.datetime = RUN_EXECUTED_AT,
) -> dict[str, DataFrame]:
    """Clean one run's raw rows and write its outputs under ``location``.

    Writes ``validated`` (Parquet), ``clean`` and ``invalid`` rows (gzipped JSON Lines) and the
    one-line ``report`` (JSON, null fields kept); a rerun replaces all of them. Returns
    the four outputs as DataFrames over the stored validated rows.
    """
    validated = _store(cleaning.validate_export(raw), os.path.join(location, "validated"))
    clean = cleaning.valid_records(validated)
    invalid = cleaning.invalid_records(validated)
    report = cleaning.quality_report(validated, source_file, executed_at)
    write_json(clean, os.path.join(location, "clean"), "gzip")
    write_json(invalid, os.path.join(location, "invalid"), "gzip")
    write_json(report, os.path.join(location, "report"))
    return {"validated": cleaning.validated_rows(validated), "clean": clean, "invalid": invalid, "report": report}


def run_quality_gate_on_csv(
    spark: SparkSession,
    src: str,
    location: str,
    source_file: str | None = None,
    executed_at: dt.datetime | None = None,
) -> dict[str, DataFrame]:
    """The whole daily job over CSV exports at ``src``: read as text in file order, clean,
    validate and write the clean rows, rejected rows and report under ``location``.

    Missing export columns read as empty text; without an ``extracted_at`` column the
    file's modification time stands for its delivery time. ``source_file`` defaults to
    ``src`` and ``executed_at`` to the time of the call.
    """
    raw = load_csv_raw(spark, src)
    if "extracted_at" in raw.columns:
        raw = raw.withColumn("extracted_at", F.col("extracted_at").try_cast("timestamp"))
    else:
        raw = raw.withColumn("extracted_at", F.col("delivered_at"))
    missing = {c: F.lit("") for c in schemas.RAW_TEXT_COLUMNS if c not in raw.columns}
    if missing:
        raw = raw.withColumns(missing)
    run_at = executed_at or dt.datetime.now(dt.timezone.utc)
    return run_quality_gate(raw, location, source_file or src, run_at)


def run_quality_gate_per_file(raw: DataFrame, location: str) -> dict[str, DataFrame]:
    """Clean each export file alone and write each file's clean rows and report.

    Clean rows are written per export file under ``clean/_file=<file>``, gzipped; the reports are
    one JSON Lines dataset, ``reports``, one line per export file. Nothing carries over
    between files, so an id seen in an earlier file is not a duplicate.
    """
    validated = _store(cleaning.validate_export(raw, per_file=True), os.path.join(location, "validated"), ROWS_PER_PART)
    clean = cleaning.valid_records(validated)
    reports = cleaning.quality_report_per_file(validated)
    # The validated rows lie in the order of the export files, so each task has rows of few of them,
    # and a very large export file is still written by several tasks.
    by_file = clean.withColumn("_file", F.col("source_file"))
    json_writer(by_file, "gzip").partitionBy("_file").json(os.path.join(location, "clean"))
    json_writer(reports).json(os.path.join(location, "reports"))
    return {"validated": validated, "clean": clean, "reports": reports}


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vacancies_raw")


def _run(spark: SparkSession, tables_dir: str, output: str) -> dict[str, DataFrame]:
    """Run the job; its outputs take the place of the last run's together (see ``JobOutputs``)."""
    outputs = JobOutputs(spark, job_folder(spark, f"quality_gate/{output}", tables_dir))
    run = outputs.new_run()
    written = run_quality_gate(_raw(spark, tables_dir), run)
    outputs.release(run)
    return written


def quality_gate_validated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated rows of a run over the whole raw export, computed lazily without writing."""
    return cleaning.validated_rows(cleaning.validate_export(_raw(spark, tables_dir)))


def quality_gate_clean_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows of a run over the whole raw export."""
    return _run(spark, tables_dir, "clean_rows")["clean"]


def quality_gate_invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows of a run over the whole raw export, with their issues."""
    return _run(spark, tables_dir, "invalid_rows")["invalid"]


def quality_gate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality report of a run over the whole raw export."""
    return _run(spark, tables_dir, "report")["report"]


def quality_report_per_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One quality report per export file, each file cleaned alone."""
    location = run_folder(spark, "quality_gate_per_file", tables_dir)
    return run_quality_gate_per_file(_raw(spark, tables_dir), location)["reports"]


def clean_rows_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows of the whole-export run in the typed vacancy schema, stored as Parquet."""
    location = run_folder(spark, "quality_gate/typed_rows", tables_dir)
    clean = run_quality_gate(_raw(spark, tables_dir), location)["clean"]
    return _store(cleaning.typed_vacancies(clean), os.path.join(location, "typed"))


def clean_export_files(spark: SparkSession, src: str, outputs: JobOutputs) -> DataFrame:
    """Validated rows of a run over the CSV exports at ``src``, whose outputs replace the last run's."""
    run = outputs.new_run()
    written = run_quality_gate_on_csv(spark, src, run)
    outputs.release(run)
    return written["validated"].select(*schemas.RAW_TEXT_COLUMNS, "_valid", "_issues")
