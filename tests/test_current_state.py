"""The export store and what is read from it: current state, version history and rejections.

Rows, names and figures built in this module are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Row

from hirelens import schemas
from hirelens.operators import cleaning, versions
from hirelens.plans.current_state import current_rows, merge_latest
from hirelens.plans.export_store import ExportStore
from hirelens.plans.vacancy_history import VacancyHistory
from hirelens.sources import read_table

from .helpers import rows_of


def _line(vacancy_id, source_file, line_no, status="Open", filled_date="", fee="", recruiter="R0000007"):
    # Made-up export line for the test.
    return Row(
        vacancy_id=vacancy_id, client_name="acme", role_title="Analyst", department="Data", recruiter_id=recruiter,
        opened_date="2025-12-01", filled_date=filled_date, status=status, source_channel="Referral",
        monthly_fee_usd=fee, candidate_country="Chile", source_file=source_file, line_no=line_no,
        extracted_at=dt.datetime(2026, 1, 5, 7, 0),
    )


A = "exports/2026-01-01/vacancies_raw_00.csv"
B = "exports/2026-01-02/vacancies_raw_00.csv"
LATE = "exports/2025-12-31/vacancies_raw_00.csv"


def _files(spark):
    return {
        A: [_line("V1", A, 1), _line("V2", A, 2), _line("V2", A, 3, status="Cancelled")],
        B: [
            _line(" V1", B, 1, status="Filled", filled_date="2026-01-02", fee="$2,000"),
            _line("V2", B, 2, status="Filled"),
        ],
        LATE: [_line("V1", LATE, 1, status="Cancelled"), _line("V3", LATE, 2)],
    }


def _summary(df):
    return sorted((r["vacancy_id"], r["source_file"], r["status"]) for r in df.collect())


def _frame(spark, rows):
    return spark.createDataFrame(rows, schemas.VACANCIES_RAW)


def _applied(spark, folder, *deliveries):
    store = ExportStore(spark, folder)
    for rows in deliveries:
        store.apply(_frame(spark, rows))
    return store


def test_last_named_file_wins_and_invalid_rows_never_replace(spark, scratch):
    files = _files(spark)
    store = _applied(spark, os.path.join(scratch, "ordered"), *(files[name] for name in (A, B, LATE)))
    expected = [("V1", B, "Filled"), ("V2", A, "Open"), ("V3", LATE, "Open")]
    assert _summary(merge_latest(store.clean_rows())) == expected

    # Applying a file again changes nothing and writes no new batch.
    batch = store.latest_batch()
    store.apply(_frame(spark, files[B]))
    assert store.latest_batch() == batch
    assert _summary(merge_latest(store.clean_rows())) == expected

    # Any order of application, or all files at once, gives the same table, and so does compaction.
    reverse = _applied(spark, os.path.join(scratch, "reverse"), *(files[name] for name in (LATE, B, A)))
    together = _applied(spark, os.path.join(scratch, "together"), [r for rows in files.values() for r in rows])
    assert rows_of(reverse.rows()) == rows_of(store.rows()) == rows_of(together.rows())
    store.compact()
    assert rows_of(store.rows()) == rows_of(together.rows())
    assert store.files().select("batch").distinct().count() == 1


def test_a_file_that_grew_is_cleaned_again(spark, scratch):
    files = _files(spark)
    pieces = _applied(spark, os.path.join(scratch, "pieces"), files[A][1:], files[A])
    whole = _applied(spark, os.path.join(scratch, "whole"), files[A])
    assert rows_of(pieces.rows()) == rows_of(whole.rows())
    # The same rows delivered later count as a new delivery.
    later = [Row(**{**r.asDict(), "extracted_at": dt.datetime(2026, 2, 1)}) for r in files[A]]
    whole.apply(_frame(spark, later))
    assert whole.latest_batch() == 1


def test_stopped_write_leaves_earlier_batches(spark, scratch):
    files = _files(spark)
    store = _applied(spark, os.path.join(scratch, "stopped"), files[A])
    before = rows_of(store.rows())
    # A batch whose rows and files were written but never committed is ignored by readers.
    for part in ("rows", "files"):
        written = spark.read.parquet(os.path.join(store.folder, part, "batch=0"))
        written.write.parquet(os.path.join(store.folder, part, "batch=1"))
    assert store.latest_batch() == 0
    assert rows_of(store.rows()) == before
    store.apply(_frame(spark, files[B]))
    assert rows_of(store.rows()) == rows_of(_applied(spark, os.path.join(scratch, "clean"), files[A], files[B]).rows())


def test_empty_store(spark, scratch):
    store = _applied(spark, os.path.join(scratch, "empty"), [])
    history = VacancyHistory(store)
    history.refresh()
    assert store.rows().collect() == history.rows().collect() == [] and store.latest_batch() is None


def _history(spark, folder, *deliveries):
    store, history = ExportStore(spark, folder), None
    for rows in deliveries:
        store.apply(_frame(spark, rows))
        history = VacancyHistory(store)
        history.refresh()
    return history


def _spans(history):
    return sorted((r["vacancy_id"], r["version"], r["status"], r["valid_from"], r["valid_to"], r["is_current"]) for r in history.rows().collect())


def test_late_file_splits_a_version(spark, scratch):
    days = [f"exports/2026-01-0{d}/vacancies_raw_00.csv" for d in range(1, 6)]
    # V1 is open in all files but the third, which comes last; V2 has one invalid row in between.
    other = [[_line("V2", day, 2, recruiter="" if day == days[1] else "R0000007")] for day in days]
    rows = [[_line("V1", day, 1, status="Cancelled" if day == days[2] else "Open"), *more] for day, more in zip(days, other)]
    history = _history(spark, os.path.join(scratch, "history"), rows[0] + rows[1], rows[4], rows[3])
    unsplit = [("V1", 1, "Open", days[0], None, True), ("V2", 1, "Open", days[0], None, True)]
    assert _spans(history) == unsplit
    history.store.apply(_frame(spark, rows[2]))
    history.refresh()
    assert _spans(history) == [
        ("V1", 1, "Open", days[0], days[2], False),
        ("V1", 2, "Cancelled", days[2], days[3], False),
        ("V1", 3, "Open", days[3], None, True),
        ("V2", 1, "Open", days[0], None, True),
    ]
    at_once = _history(spark, os.path.join(scratch, "at once"), [r for day in rows for r in day])
    assert rows_of(at_once.rows()) == rows_of(history.rows())
    # Nothing new: nothing is written.
    history.refresh()
    assert rows_of(at_once.rows()) == rows_of(history.rows())


def test_rejections_until_repaired(spark, scratch):
    days = [f"exports/2026-01-0{d}/vacancies_raw_00.csv" for d in range(1, 5)]
    valid = {"V1": "1011", "V2": "1100", "V3": "0000", "V4": "1111", "V5": "0100"}  # one digit for each day
    rows = [_line(v, day, n, recruiter="R0000007" if flags[i] == "1" else "") for n, (v, flags) in enumerate(valid.items(), 1) for i, day in enumerate(days)]
    found = versions.unrepaired_rejections(_applied(spark, os.path.join(scratch, "rejected"), rows).rows())
    missing = [cleaning.ISSUE_MISSING_RECRUITER]
    assert sorted(map(tuple, found.collect())) == [
        ("V2", days[3], 2, missing, days[2], 2, days[1]),
        ("V3", days[3], 3, missing, days[0], 4, None),
        ("V5", days[3], 5, missing, days[2], 2, days[1]),
    ]


def test_history_and_rejections_agree_with_the_current_state(spark, small_tables, scratch):
    raw = read_table(spark, small_tables, "vacancies_raw")
    store = ExportStore(spark, os.path.join(scratch, "all"))
    # Three deliveries, in an order that has nothing to do with the files' names.
    for part in range(3):
        store.apply(raw.where(f"pmod(hash(source_file), 3) = {part}"))
    history = VacancyHistory(store)
    history.refresh()
    columns = ["vacancy_id", *versions.VERSIONED]
    current = merge_latest(store.clean_rows())
    assert rows_of(history.rows().where("is_current").select(*columns)) == rows_of(current.select(*columns))
    never_shown = versions.unrepaired_rejections(store.rows()).where("shown_from is null").select("vacancy_id")
    assert rows_of(never_shown) == rows_of(store.rows().select("vacancy_id").distinct().join(current, "vacancy_id", "left_anti"))


def test_merge_latest_keeps_greatest_file_then_line(spark):
    base = {c: None for c in schemas.CLEAN_COLUMNS}
    rows = [
        {**base, "vacancy_id": "V9", "source_file": "f1", "line_no": 5, "status": "a"},
        {**base, "vacancy_id": "V9", "source_file": "f2", "line_no": 1, "status": "b"},
        {**base, "vacancy_id": "V9", "source_file": "f2", "line_no": 3, "status": "c"},
    ]
    df = spark.createDataFrame([Row(**r) for r in rows], schemas.CLEAN_ROWS)
    assert [r["status"] for r in merge_latest(df).collect()] == ["c"]


def test_current_state_reads_one_row_of_each_vacancy(spark, scratch):
    files = _files(spark)
    store = _applied(spark, os.path.join(scratch, "latest"), [r for rows in files.values() for r in rows])
    latest = [("V1", B, "Filled"), ("V2", A, "Open"), ("V3", LATE, "Open")]
    assert _summary(store.latest_rows()) == latest
    # V1 is no longer in its last file, so the row before holds again.
    moved = [Row(**{**files[B][1].asDict(), "extracted_at": dt.datetime(2026, 2, 1)})]
    store.apply(_frame(spark, moved))
    assert _summary(merge_latest(store.latest_rows())) == [("V1", A, "Open"), *latest[1:]]


def test_state_of_one_batch_needs_no_shuffle_by_vacancy(spark, scratch):
    files = _files(spark)
    store = _applied(spark, os.path.join(scratch, "one"), [*files[A], *files[B], *files[LATE]])
    current = current_rows(store)
    assert "Exchange hashpartitioning(vacancy_id" not in current._jdf.queryExecution().executedPlan().toString()
    assert rows_of(current) == rows_of(merge_latest(store.clean_rows()))


def test_state_of_several_batches_keeps_nulls_and_texts(spark, scratch, capsys):
    files = _files(spark)
    once = _applied(spark, os.path.join(scratch, "once"), [*files[A], *files[B], *files[LATE]])
    several = _applied(spark, os.path.join(scratch, "several"), files[B], files[A], files[LATE])
    merged = current_rows(several)
    merged.explain("formatted")
    shuffled = [part for part in capsys.readouterr().out.split("\n\n") if "REPARTITION_BY_COL" in part]
    assert shuffled and all("Input [2]" in part for part in shuffled)  # the id, and all else as one value
    assert rows_of(merged) == rows_of(current_rows(once))
