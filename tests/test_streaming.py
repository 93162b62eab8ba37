"""Streams over files arriving in two waves, with a restart between, equal the batch jobs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from hirelens.operators import cleaning, marketing
from hirelens.plans.current_state import merge_latest
from hirelens.plans.export_store import ExportStore
from hirelens.sources import read_table
from hirelens.streaming import marketing_funnel_stream, quality_gate_stream, vacancy_state_stream

from .helpers import normalized, rows_of


def _waves(raw):
    """Whole export files in two waves by delivery time; late files land in the second."""
    delivered = raw.groupBy("source_file").agg(F.min("extracted_at").alias("at"))
    cut = delivered.agg(F.percentile_approx(F.unix_micros("at"), 0.5)).first()[0]
    early = delivered.where(F.unix_micros("at") <= cut).select("source_file")
    late = delivered.where(F.unix_micros("at") > cut).select("source_file")
    return raw.join(early, "source_file").select(*raw.columns), raw.join(late, "source_file").select(*raw.columns)


def _current_state(spark, folder, raw):
    store = ExportStore(spark, folder)
    store.apply(raw)
    return merge_latest(store.clean_rows())


def _run_in_waves(start, waves, landing, key):
    for wave in waves:
        (wave.repartition(3, key) if key else wave.repartition(3)).write.mode("append").parquet(landing)
        query = start()
        query.awaitTermination()
        assert query.exception() is None


def test_quality_gate_stream_equals_per_file_batch(spark, small_tables, scratch):
    raw = read_table(spark, small_tables, "vacancies_raw")
    landing, output, checkpoint = (os.path.join(scratch, p) for p in ("landing", "out", "chk"))
    _run_in_waves(
        lambda: quality_gate_stream.start(spark, landing, output, checkpoint, max_files_per_trigger=2),
        _waves(raw),
        landing,
        "source_file",
    )
    validated = cleaning.validate_export(raw, per_file=True)
    batch = cleaning.quality_report_per_file(validated)
    assert rows_of(quality_gate_stream.reports(spark, output)) == rows_of(batch)
    assert rows_of(quality_gate_stream.clean_rows(spark, output)) == rows_of(cleaning.valid_records(validated))
    # A restart with nothing new to read changes nothing.
    quality_gate_stream.start(spark, landing, output, checkpoint).awaitTermination()
    assert rows_of(quality_gate_stream.reports(spark, output)) == rows_of(batch)


def test_vacancy_state_stream_equals_batch_upsert(spark, small_tables, scratch):
    raw = read_table(spark, small_tables, "vacancies_raw")
    landing, state, checkpoint = (os.path.join(scratch, p) for p in ("landing", "state", "chk"))
    _run_in_waves(
        lambda: vacancy_state_stream.start(spark, landing, state, checkpoint, max_files_per_trigger=2),
        _waves(raw),
        landing,
        "source_file",
    )
    batch = _current_state(spark, os.path.join(scratch, "batch"), raw)
    assert rows_of(vacancy_state_stream.current_table(spark, state)) == rows_of(batch)


def test_marketing_stream_equals_batch_funnel(spark, small_tables, scratch):
    m = read_table(spark, small_tables, "marketing_leads")
    cut = m.agg(F.percentile_approx(F.unix_micros("reported_at"), 0.5)).first()[0]
    waves = [m.where(F.unix_micros("reported_at") <= cut), m.where(F.unix_micros("reported_at") > cut)]
    landing, output, checkpoint = (os.path.join(scratch, p) for p in ("landing", "out", "chk"))
    _run_in_waves(
        lambda: marketing_funnel_stream.start(spark, landing, output, checkpoint, max_files_per_trigger=2),
        waves,
        landing,
        None,
    )
    assert rows_of(marketing_funnel_stream.funnel(spark, output)) == rows_of(marketing.channel_funnel(m))


def test_redelivered_export_file_is_reported_once(spark, small_tables, scratch):
    raw = read_table(spark, small_tables, "vacancies_raw")
    one_file = raw.select("source_file").orderBy("source_file").first()["source_file"]
    rows = raw.where(F.col("source_file") == one_file)
    landing, output, checkpoint = (os.path.join(scratch, p) for p in ("landing", "out", "chk"))
    # The same export file lands twice, in two separate deliveries.
    _run_in_waves(lambda: quality_gate_stream.start(spark, landing, output, checkpoint), [rows, rows], landing, "source_file")
    got = quality_gate_stream.reports(spark, output).collect()
    expected = cleaning.quality_report_per_file(cleaning.validate_export(rows, per_file=True)).collect()
    assert len(got) == 1 and normalized(got) == normalized(expected)
    clean = quality_gate_stream.clean_rows(spark, output)
    assert rows_of(clean) == rows_of(cleaning.valid_records(cleaning.validate_export(rows, per_file=True)))


def test_file_in_two_pieces_is_cleaned_as_a_whole(spark, small_tables, scratch):
    raw = read_table(spark, small_tables, "vacancies_raw")
    largest = raw.groupBy("source_file").count().orderBy(F.desc("count"), "source_file").first()["source_file"]
    rows = raw.where(F.col("source_file") == largest)
    # Later lines arrive before earlier ones.
    pieces = [rows.where("line_no % 3 = 0"), rows.where("line_no % 3 > 0")]
    landing, output, checkpoint = (os.path.join(scratch, p) for p in ("landing", "out", "chk"))
    _run_in_waves(lambda: quality_gate_stream.start(spark, landing, output, checkpoint), pieces, landing, "source_file")
    validated = cleaning.validate_export(rows, per_file=True)
    assert rows_of(quality_gate_stream.reports(spark, output)) == rows_of(cleaning.quality_report_per_file(validated))
    batch = _current_state(spark, os.path.join(scratch, "batch"), rows)
    assert rows_of(vacancy_state_stream.current_table(spark, output)) == rows_of(batch)
