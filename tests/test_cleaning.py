"""The cleaning job against a row-by-row Python version of its rules, and its report laws.

Rows, names and figures built in this module are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row

from hirelens import schemas
from hirelens.functions import pack_fields, unpack_fields
from hirelens.operators import cleaning
from hirelens.plans import quality_gate
from hirelens.sources import read_table

from .helpers import normalized, rows_of

# White space the cleaning job strips: ASCII white space, Unicode space separators,
# line and paragraph separators and the byte-order mark.
_SPACE = "\t\n\x0b\x0c\r \x85\xa0 " + "".join(chr(c) for c in range(0x2000, 0x200B)) + "    　﻿"
_TEXT = schemas.RAW_TEXT_COLUMNS + ["source_file"]


def _trim(v):
    return ("" if v is None else v).strip(_SPACE)


def _title(v):
    return re.sub(r"(?<![A-Za-z0-9_])[a-z]", lambda m: m.group().upper(), v.lower())


def _fee(v):
    digits = re.sub(r"[^0-9.]", "", v)
    m = re.match(r"\d+\.?\d*|\.\d+", digits)
    if not m:
        return None
    try:
        value = Decimal(m.group()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return None if value > Decimal("99999999.99") else value


def _date(v):
    m = re.fullmatch(r"(\d{2})/(\d{2})/(\d{4})", v)
    if m:
        return f"{m.group(3)}-{m.group(1)}-{m.group(2)}"
    return v or None


def _issues(row):
    out = []
    filled = row["status"] == "Filled"
    if row["recruiter_id"] == "":
        out.append("recruiter_id faltante")
    if filled and row["filled_date"] is None:
        out.append("Filled sin filled_date")
    if filled and row["monthly_fee_usd"] is None:
        out.append("Filled sin fee valido")
    if row["opened_date"] is not None and row["filled_date"] is not None and row["filled_date"] < row["opened_date"]:
        out.append("filled_date anterior a opened_date")
    return out


def brute_force_validate(records, per_file=False):
    """The cleaning rules applied row by row in file order, one pass, as a script would."""
    seen = set()
    out = []
    for rec in sorted(records, key=lambda r: (r["source_file"], r["line_no"])):
        row = {c: (_trim(rec[c]) if c in _TEXT else rec[c]) for c in schemas.CLEAN_COLUMNS}
        key = (row["source_file"], row["vacancy_id"]) if per_file else row["vacancy_id"]
        if key in seen:
            continue
        seen.add(key)
        row["client_name"] = _title(row["client_name"])
        row["monthly_fee_usd"] = _fee(row["monthly_fee_usd"])
        row["opened_date"] = _date(row["opened_date"])
        row["filled_date"] = _date(row["filled_date"])
        issues = _issues(row)
        out.append({**row, "_valid": not issues, "_issues": issues})
    return out


@pytest.fixture(scope="module")
def raw_records(small_tables):
    return pq.read_table(os.path.join(small_tables, "vacancies_raw.parquet")).to_pylist()


def test_validated_rows_match_row_by_row_rules(spark, small_tables, raw_records):
    validated = cleaning.validated_rows(cleaning.validate_export(read_table(spark, small_tables, "vacancies_raw")))
    expected = brute_force_validate(raw_records)
    cols = validated.columns
    assert rows_of(validated) == normalized([tuple(r[c] for c in cols) for r in expected])


def test_per_file_cleaning_matches_row_by_row_rules(spark, small_tables, raw_records):
    validated = cleaning.validate_export(read_table(spark, small_tables, "vacancies_raw"), per_file=True)
    expected = brute_force_validate(raw_records, per_file=True)
    cols = schemas.CLEAN_COLUMNS + ["_valid", "_issues"]
    assert rows_of(validated.select(*cols)) == normalized([tuple(r[c] for c in cols) for r in expected])


def test_report_counts_and_laws(spark, small_tables, raw_records, scratch):
    raw = read_table(spark, small_tables, "vacancies_raw")
    out = quality_gate.run_quality_gate(raw, scratch)
    report = out["report"].collect()[0]
    expected = brute_force_validate(raw_records)
    valid = [r for r in expected if r["_valid"]]
    assert report["rows_in"] == len(raw_records)
    assert report["duplicates_removed"] == len(raw_records) - len({_trim(r["vacancy_id"]) for r in raw_records})
    assert report["rows_valid"] == len(valid) == out["clean"].count()
    assert report["rows_invalid"] == len(expected) - len(valid) == out["invalid"].count()
    assert report["reconciliation_check"] == "OK"
    breakdown = {}
    for r in expected:
        for label in r["_issues"]:
            breakdown[label] = breakdown.get(label, 0) + 1
    assert report["issues_breakdown"] == breakdown
    revenue = sum((r["monthly_fee_usd"] for r in valid if r["status"] == "Filled" and r["monthly_fee_usd"] is not None), Decimal(0))
    assert report["total_monthly_revenue_usd"] == int(revenue.quantize(Decimal(1), rounding=ROUND_HALF_UP))
    assert report["executed_at"] == dt.datetime(2026, 7, 6, 22, 15, 5)
    # The written outputs read back with the same rows; null fields are kept in the JSON.
    parts = [f for f in os.listdir(os.path.join(scratch, "clean")) if f.startswith("part-")]
    assert parts and all(f.endswith(".json.gz") for f in parts)
    clean_json = spark.read.schema(out["clean"].schema).json(os.path.join(scratch, "clean"))
    assert rows_of(clean_json) == rows_of(out["clean"])
    first_line = next(
        open(os.path.join(scratch, "report", f)).readline()
        for f in sorted(os.listdir(os.path.join(scratch, "report")))
        if f.endswith(".json") and os.path.getsize(os.path.join(scratch, "report", f)) > 0
    )
    assert '"issues_breakdown"' in first_line


def test_per_file_reports_sum_to_input(spark, small_tables, scratch):
    raw = read_table(spark, small_tables, "vacancies_raw")
    reports = quality_gate.run_quality_gate_per_file(raw, scratch)["reports"]
    rows = reports.collect()
    assert sum(r["rows_in"] for r in rows) == raw.count()
    assert len(rows) == raw.select("source_file").distinct().count()
    assert all(r["reconciliation_check"] == "OK" for r in rows)


def test_empty_input_gives_zero_report(spark):
    # Made-up empty export for the test.
    raw = spark.createDataFrame([], schemas.VACANCIES_RAW)
    report = cleaning.quality_report(cleaning.validate_export(raw), "empty", dt.datetime(2026, 1, 1)).collect()[0]
    assert (report["rows_in"], report["duplicates_removed"], report["rows_valid"], report["rows_invalid"]) == (0, 0, 0, 0)
    assert report["issues_breakdown"] == {}
    assert report["total_monthly_revenue_usd"] == 0
    assert report["reconciliation_check"] == "OK"


def test_odd_values_are_cleaned(spark):
    # Made-up export lines with padding, odd fees and odd dates.
    base = dict(
        vacancy_id=None, client_name=None, role_title="r", department="d", recruiter_id="R1", opened_date="2026-01-02",
        filled_date="", status="Open", source_channel="LinkedIn", monthly_fee_usd="", candidate_country="", source_file="f",
        line_no=1, extracted_at=dt.datetime(2026, 1, 3, 7, 0),
    )
    lines = [
        {**base, "vacancy_id": "﻿ V1\t", "client_name": "o'neil-smith & co", "monthly_fee_usd": "$1,900.50 USD", "line_no": 1},
        {**base, "vacancy_id": "V1", "client_name": "later copy", "line_no": 2},
        {**base, "vacancy_id": "V2　", "client_name": "PEÑA\xa0", "monthly_fee_usd": "1.2.3", "opened_date": "03/05/2026", "line_no": 3},
        {**base, "vacancy_id": "V3", "client_name": None, "monthly_fee_usd": "-1900", "opened_date": "3/5/2026", "line_no": 4},
        {**base, "vacancy_id": "V4", "monthly_fee_usd": "N/A", "status": " Filled ", "recruiter_id": " ", "line_no": 5},
        {**base, "vacancy_id": "V5", "monthly_fee_usd": "1900.005", "status": "Filled", "filled_date": "2026-01-01", "line_no": 6},
        {**base, "vacancy_id": "V6", "monthly_fee_usd": "123456789", "line_no": 7},
    ]
    raw = spark.createDataFrame([Row(**r) for r in lines], schemas.VACANCIES_RAW)
    got = {r["vacancy_id"]: r for r in cleaning.validate_export(raw).collect()}
    assert sorted(got) == ["V1", "V2", "V3", "V4", "V5", "V6"]
    assert got["V1"]["client_name"] == "O'Neil-Smith & Co" and got["V1"]["monthly_fee_usd"] == Decimal("1900.50")
    assert got["V1"]["_copies"] == 2
    assert got["V2"]["client_name"] == "PeñA" and got["V2"]["monthly_fee_usd"] == Decimal("1.20")
    assert got["V2"]["opened_date"] == "2026-03-05"
    assert got["V3"]["client_name"] == "" and got["V3"]["monthly_fee_usd"] == Decimal("1900.00")
    assert got["V3"]["opened_date"] == "3/5/2026"
    assert got["V4"]["monthly_fee_usd"] is None and got["V4"]["status"] == "Filled"
    assert got["V4"]["_issues"] == ["recruiter_id faltante", "Filled sin filled_date", "Filled sin fee valido"]
    assert got["V5"]["monthly_fee_usd"] == Decimal("1900.01")
    assert got["V5"]["_issues"] == ["filled_date anterior a opened_date"]
    assert got["V6"]["monthly_fee_usd"] is None


def test_typed_rows_keep_only_real_iso_dates(spark):
    # Made-up clean rows with date text in several shapes.
    texts = ["2026-02-28", "2026-02-30", "2026-13-45", "3/5/2026", "2026-01-05 10:00:00", None, "2024-02-29", "2026-1-05"]
    base = {c: "x" for c in schemas.CLEAN_COLUMNS}
    rows = [
        Row(**{**base, "vacancy_id": f"V{i}", "opened_date": t, "filled_date": t, "monthly_fee_usd": Decimal("1.00"),
               "line_no": i, "extracted_at": dt.datetime(2026, 1, 1)})
        for i, t in enumerate(texts)
    ]
    typed = cleaning.typed_vacancies(spark.createDataFrame(rows, schemas.CLEAN_ROWS))
    assert typed.schema == schemas.VACANCIES
    got = {r["vacancy_id"]: r["opened_date"] for r in typed.collect()}
    assert got == {
        "V0": dt.date(2026, 2, 28), "V1": None, "V2": None, "V3": None, "V4": None, "V5": None,
        "V6": dt.date(2024, 2, 29), "V7": None,
    }


def test_validated_rows_match_row_by_row_rules_on_odd_tables(spark, data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    records = pq.read_table(os.path.join(folder, "vacancies_raw.parquet")).to_pylist()
    validated = cleaning.validated_rows(cleaning.validate_export(read_table(spark, folder, "vacancies_raw")))
    cols = validated.columns
    assert rows_of(validated) == normalized([tuple(r[c] for c in cols) for r in brute_force_validate(records)])


def test_packed_fields_come_back_exactly(spark):
    # Made-up texts with the characters that packing uses itself.
    rows = [(None, "", "a\x1fb"), ("\x1bn", "\x1b", None), ("\x1bf\x1b\x1f", " x\r\n", "\x1be"), ("", None, "")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    back = df.select(pack_fields("a", "b", "c").alias("packed")).select(*unpack_fields("packed", ["a", "b", "c"]))
    assert [tuple(r) for r in back.collect()] == rows


def _shuffles(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange" in line]


def test_cleaning_shuffles_text_fields_as_one(spark, small_tables, capsys):
    cleaning.validate_export(read_table(spark, small_tables, "vacancies_raw")).explain("formatted")
    shuffled = [part for part in capsys.readouterr().out.split("\n\n") if "REPARTITION_BY_COL" in part]
    assert shuffled and all("Input [5]" in part and "_text#" in part for part in shuffled)


def test_files_cleaned_alone_are_shuffled_once_in_file_order(spark, small_tables):
    raw = read_table(spark, small_tables, "vacancies_raw").where("vacancy_id > ''")
    shuffles = _shuffles(cleaning.validate_export(raw, per_file=True))
    assert "rangepartitioning(source_file" in shuffles[0]
    assert sum("ENSURE_REQUIREMENTS" in line for line in shuffles) <= 1  # the rows without an id
