"""Loaders and sinks: typed and inferred CSV, raw text with line numbers, JSON Lines, layers.

Rows, names and figures built in this module are made up for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import Row
from pyspark.sql.types import StringType, StructField, StructType

from hirelens import schemas
from hirelens.operators.parity import load_parity_baseline
from hirelens.sources import load_csv_inferred, load_csv_raw, load_csv_typed, publish_layers, write_json


def _write_csv(path, header, rows):
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh, lineterminator="\n")
        w.writerow(header)
        w.writerows(rows)


def test_raw_csv_keeps_line_numbers_of_files_larger_than_a_split(spark, scratch):
    folder = os.path.join(scratch, "exports")
    os.makedirs(folder)
    expected = {}
    for f in range(3):
        # Made-up export lines with quotes, commas and empty fields.
        rows = [[f"V{f}{i:05d}", f'Client "{i}", Inc' if i % 7 == 0 else f"client {i}", "" if i % 5 == 0 else "x"] for i in range(2000)]
        path = os.path.join(folder, f"vacancies_raw_{f:02d}.csv")
        _write_csv(path, ["vacancy_id", "client_name", "status"], rows)
        expected[path] = rows
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = load_csv_raw(spark, folder)
        assert df.rdd.getNumPartitions() == 3  # quoted line breaks need each file read as a whole
        got = df.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(got) == 6000
    for r in got:
        path = r["source_file"].removeprefix("file:")
        assert expected[path][r["line_no"] - 1] == [r["vacancy_id"], r["client_name"], r["status"]]


def test_typed_csv_reads_declared_types_and_fails_on_bad_values(spark, scratch):
    good = os.path.join(scratch, "good.csv")
    _write_csv(good, ["t", "dim", "metric", "value"], [["row_count", "vacancies", "rows", "900"], ["totals", "all", "x", ""]])
    df = load_csv_typed(spark, good, schemas.PARITY_BASELINE)
    rows = df.collect()
    assert rows[0]["expected_value"] == Decimal("900.00") and rows[1]["expected_value"] is None
    bad = os.path.join(scratch, "bad.csv")
    _write_csv(bad, ["t", "dim", "metric", "value"], [["row_count", "vacancies", "rows", "not a number"]])
    with pytest.raises(Exception):
        load_csv_typed(spark, bad, schemas.PARITY_BASELINE).collect()


def test_inferred_csv_with_overrides_keeps_leading_zeros(spark, scratch):
    path = os.path.join(scratch, "seed.csv")
    _write_csv(path, ["recruiter_id", "leads", "fee"], [["007", "3", "1.5"], ["012", "4", "2.25"]])
    inferred = load_csv_inferred(spark, path)
    assert dict(inferred.dtypes)["recruiter_id"] == "int"
    patched = load_csv_inferred(spark, path, {"recruiter_id": "string", "fee": "decimal(10,2)"})
    assert dict(patched.dtypes) == {"recruiter_id": "string", "leads": "int", "fee": "decimal(10,2)"}
    assert sorted(r["recruiter_id"] for r in patched.collect()) == ["007", "012"]
    with pytest.raises(ValueError):
        load_csv_inferred(spark, path, {"missing": "string"})


def test_json_lines_keep_nulls_and_replace_earlier_output(spark, scratch):
    schema = StructType([StructField("a", StringType()), StructField("b", StringType())])
    path = os.path.join(scratch, "out")
    write_json(spark.createDataFrame([Row(a="1", b=None)], schema), path)
    write_json(spark.createDataFrame([Row(a="2", b=None)], schema), path)
    lines = [line for f in sorted(os.listdir(path)) if f.endswith(".json") for line in open(os.path.join(path, f))]
    assert lines == ['{"a":"2","b":null}\n']


def test_published_marts_keep_column_descriptions(spark, scratch):
    df = spark.createDataFrame([Row(k=1)])
    stored = publish_layers(spark, {"some_view": df}, {"some_mart": df}, scratch, {"some_mart": {"k": "the key"}})
    assert spark.table("some_view").count() == 1
    assert stored["some_mart"].schema["k"].metadata.get("comment") == "the key"
    comments = {c.name: c.description for c in spark.catalog.listColumns("hirelens.some_mart")}
    assert comments == {"k": "the key"}


def test_builds_leave_other_tables_alone(spark, scratch):
    df = spark.createDataFrame([Row(k=1)])
    spark.sql("CREATE DATABASE IF NOT EXISTS hirelens")
    df.write.mode("overwrite").option("path", os.path.join(scratch, "own")).saveAsTable("hirelens.own_table")
    with pytest.raises(ValueError):
        publish_layers(spark, {}, {"own_table": df.limit(0)}, os.path.join(scratch, "a"))
    assert spark.table("hirelens.own_table").count() == 1
    first = publish_layers(spark, {}, {"again": df}, os.path.join(scratch, "b"))["again"]
    second = publish_layers(spark, {}, {"again": df.union(df)}, os.path.join(scratch, "c"))["again"]
    assert (first.count(), second.count()) == (1, 2)


def test_raw_csv_keeps_line_breaks_and_each_files_columns(spark, scratch):
    folder = os.path.join(scratch, "raw")
    os.makedirs(folder)
    # Made-up exports with the columns in another order.
    _write_csv(os.path.join(folder, "a.csv"), ["id", "name"], [["1", "one\nline"], ["2", ""]])
    _write_csv(os.path.join(folder, "b.csv"), ["name", "id", "extra"], [["three", "3", "x"]])
    rows = sorted((r["id"], r["name"], r["extra"], r["line_no"]) for r in load_csv_raw(spark, folder).collect())
    assert rows == [("1", "one\nline", "", 1), ("2", "", "", 2), ("3", "three", "x", 1)]


def test_raw_csv_has_any_number_of_columns(spark, scratch):
    folder = os.path.join(scratch, "wide")
    os.makedirs(folder)
    # Made-up exports; one column's name holds a comma and a line break.
    wide = [f"c{i}" for i in range(150)] + ["last,\ncolumn"]
    _write_csv(os.path.join(folder, "a.csv"), wide, [[f"v{i}" for i in range(151)]])
    _write_csv(os.path.join(folder, "b.csv"), ["c149"], [["alone"], ["x\r\ny"]])
    rows = {(r["c149"], r["last,\ncolumn"], r["c0"], r["line_no"]) for r in load_csv_raw(spark, folder).collect()}
    assert rows == {("v149", "v150", "v0", 1), ("alone", "", "", 1), ("x\r\ny", "", "", 2)}


def test_typed_and_inferred_csv_keep_line_breaks_and_white_space(spark, scratch):
    path = os.path.join(scratch, "text.csv")
    values = ["two\nlines", " padded\t", 'a "quoted" one', "comma, here", "back\\slash", "carriage\r\nreturn"]
    _write_csv(path, ["id", "text"], [[i, v] for i, v in enumerate(values)] + [[6, ""]])
    schema = StructType([StructField("id", StringType()), StructField("text", StringType())])
    assert [r["text"] for r in load_csv_typed(spark, path, schema).orderBy("id").collect()] == [*values, None]
    inferred = load_csv_inferred(spark, path, {"text": "string"})
    assert dict(inferred.dtypes) == {"id": "int", "text": "string"}
    assert [r["text"] for r in inferred.orderBy("id").collect()] == [*values, None]


def test_typed_counts_refuse_tables_of_other_types(spark, small_tables, scratch):
    from hirelens.plans.reports import typed_load_row_counts

    for name in ("vacancies", "recruiters"):
        spark.read.parquet(os.path.join(small_tables, f"{name}.parquet")).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    leads = spark.read.parquet(os.path.join(small_tables, "marketing_leads.parquet"))
    leads.withColumn("leads", leads["leads"].cast("string")).drop("deals_closed").write.parquet(os.path.join(scratch, "marketing_leads.parquet"))
    with pytest.raises(TypeError, match="leads, deals_closed"):
        typed_load_row_counts(spark, scratch)


def test_parity_baseline_from_literal_rows(spark):
    rows = [("totals", "all", "filled", Decimal("493.00")), ("marketing", "all", "leads", Decimal("6494.00"))]
    df = load_parity_baseline(spark, rows)
    assert df.schema == schemas.PARITY_BASELINE and df.count() == 2


def test_quality_gate_reads_a_csv_export_end_to_end(spark, scratch):
    from hirelens.plans.quality_gate import run_quality_gate_on_csv

    folder = os.path.join(scratch, "exports")
    os.makedirs(folder)
    # Made-up export lines: padding, a quoted name with a comma, a repeated id, no country column.
    header = ["vacancy_id", "client_name", "role_title", "department", "recruiter_id", "opened_date",
              "filled_date", "status", "source_channel", "monthly_fee_usd"]
    rows = [
        [" V1 ", '"acme, inc"', "Analyst", "Data", "R1", "01/05/2026", "2026-01-20", "Filled", "Referral", "$1,900.50 USD"],
        ["V1", "later copy", "Analyst", "Data", "R1", "2026-01-05", "", "Open", "Referral", ""],
        ["V2", "beta", "Engineer", "Data", "", "2026-01-06", "", "Open", "LinkedIn", ""],
    ]
    _write_csv(os.path.join(folder, "vacancies_raw_00.csv"), header, rows)
    out = run_quality_gate_on_csv(spark, folder, os.path.join(scratch, "run"), executed_at=dt.datetime(2026, 1, 21, 7))
    report = out["report"].collect()[0]
    assert (report["rows_in"], report["duplicates_removed"], report["rows_valid"], report["rows_invalid"]) == (3, 1, 1, 1)
    assert report["issues_breakdown"] == {"recruiter_id faltante": 1}
    assert report["total_monthly_revenue_usd"] == 1901
    clean = out["clean"].collect()[0]
    assert (clean["vacancy_id"], clean["client_name"], clean["opened_date"], clean["candidate_country"]) == (
        "V1", '"Acme, Inc"', "2026-01-05", ""
    )
    assert clean["line_no"] == 1 and clean["extracted_at"] is not None
