"""Jobs that replace their outputs: published models, the daily refresh, CSV loads and cleaning.

Rows, names and figures built in this module are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.operators import cleaning, models
from hirelens.operators.profiling import column_profile
from hirelens.plans import daily_refresh, published_models, quality_gate, warehouse_load
from hirelens.plans.current_state import merge_latest
from hirelens.plans.export_store import applied_exports
from hirelens.sources import JobOutputs, read_table

from .helpers import rows_of


def _copy(spark, source, folder, *names):
    for name in names:
        read_table(spark, source, name).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_models_stay_for_later_sessions(spark, small_tables, scratch):
    _copy(spark, small_tables, scratch, "vacancies", "recruiters", "marketing_leads")
    published_models.publish_models(spark, scratch, os.path.join(scratch, "marts"), "published_test")
    listed = {r["model"]: r for r in published_models.list_models(spark, "published_test").collect()}
    assert [listed[m]["stored_as"] for m in published_models.VIEWS] == ["view"] * 4
    assert [listed[m]["stored_as"] for m in published_models.MARTS] == ["table"] * 3

    later = spark.newSession()
    stg_v, stg_r = models.stg_vacancies(read_table(spark, scratch, "vacancies")), models.stg_recruiters(read_table(spark, scratch, "recruiters"))
    expected = {
        "stg_vacancies": stg_v,
        "stg_recruiters": stg_r,
        "stg_marketing_leads": models.stg_marketing_leads(read_table(spark, scratch, "marketing_leads")),
        "int_vacancies_enriched": models.int_vacancies_enriched(stg_v, stg_r),
    }
    for name, df in expected.items():
        view = later.table(f"published_test.{name}")
        assert view.dtypes == df.dtypes and rows_of(view) == rows_of(df), name

    # A view shows new source rows at once, a mart after the next build.
    read_table(spark, small_tables, "vacancies").limit(5).write.mode("append").parquet(os.path.join(scratch, "vacancies.parquet"))
    before = listed["stg_vacancies"]["row_count"]
    spark.catalog.refreshByPath(os.path.join(scratch, "vacancies.parquet"))
    assert later.table("published_test.stg_vacancies").count() == before + 5
    assert later.table("published_test.fct_vacancies").count() == before
    published_models.publish_models(spark, scratch, os.path.join(scratch, "again"), "published_test")
    assert later.table("published_test.fct_vacancies").count() == before + 5


@pytest.mark.parametrize("name", ["stg_recruiters", "fct_vacancies"])
def test_publishing_spares_views_of_others(spark, small_tables, scratch, name):
    database = f"other_owner_{name}"
    spark.sql(f"CREATE DATABASE {database}")
    spark.sql(f"CREATE VIEW {database}.{name} AS SELECT 1 AS one")
    with pytest.raises(ValueError, match=name):
        published_models.publish_models(spark, small_tables, scratch, database)
    assert spark.table(f"{database}.{name}").columns == ["one"]


def test_daily_refresh_replaces_marts_together(spark, small_tables, scratch):
    tables = os.path.join(scratch, "tables")
    raw = read_table(spark, small_tables, "vacancies_raw")
    late = F.pmod(F.hash("source_file"), F.lit(3)) == 0
    _copy(spark, small_tables, tables, "recruiters", "marketing_leads")
    raw.where(~late).write.parquet(os.path.join(tables, "vacancies_raw.parquet"))
    outputs = JobOutputs(spark, os.path.join(scratch, "refresh"))
    with pytest.raises(FileNotFoundError):
        daily_refresh.read_warehouse(spark, outputs)
    daily_refresh.refresh_warehouse(spark, tables, outputs)
    first = outputs.released()
    raw.where(late).write.mode("append").parquet(os.path.join(tables, "vacancies_raw.parquet"))
    found = daily_refresh.refresh_warehouse(spark, tables, outputs)
    assert outputs.released() != first

    current = cleaning.typed_vacancies(merge_latest(applied_exports(spark, tables).clean_rows()))
    assert rows_of(found["vacancies"]) == rows_of(current)
    stg_v, stg_r = models.stg_vacancies(current), models.stg_recruiters(read_table(spark, tables, "recruiters"))
    assert rows_of(found["fct_vacancies"]) == rows_of(models.fct_vacancies(models.int_vacancies_enriched(stg_v, stg_r)))
    assert found["test_results"].count() == 29
    # Without new files, the next run gives the same rows.
    assert rows_of(daily_refresh.daily_warehouse_refresh(spark, tables)) == rows_of(found["fct_vacancies"])


def test_unfinished_runs_are_never_seen(spark, scratch):
    outputs = JobOutputs(spark, os.path.join(scratch, "outputs"))
    assert outputs.released() is None
    runs = [outputs.new_run() for _ in range(3)]
    for run in runs[:2]:
        outputs.release(run)
    assert outputs.released() == runs[1]


def _lines(path, *lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write("\n".join(lines) + "\n")


def test_bad_value_stops_the_load_and_earlier_tables_hold(spark, scratch):
    types = {"recruiters": schemas.RECRUITERS}
    outputs = JobOutputs(spark, os.path.join(scratch, "warehouse"))
    good, bad = os.path.join(scratch, "good.csv"), os.path.join(scratch, "bad.csv")
    header = "recruiter_id,recruiter_name,team,country,hire_date"
    _lines(good, header, 'R1,"Two\nlines, quoted ""here"""," Tech ",,2024-02-29', 'R2,,"",Chile,')
    _lines(bad, header, "R1,A,B,C,not a date")
    loaded = warehouse_load.load_warehouse(spark, {"recruiters": good}, types, outputs)
    profile = {r["column_name"]: tuple(r)[2:] for r in warehouse_load.profile_tables(loaded).collect()}
    assert profile == {
        "recruiter_id": (2, 0, 2, "R1", "R2"),
        "recruiter_name": (2, 1, 1, 'Two\nlines, quoted "here"', 'Two\nlines, quoted "here"'),
        "team": (2, 1, 1, " Tech ", " Tech "),
        "country": (2, 1, 1, "Chile", "Chile"),
        "hire_date": (2, 1, 1, "2024-02-29", "2024-02-29"),
    }
    run = outputs.released()
    with pytest.raises(Exception, match="not a date|MALFORMED"):
        warehouse_load.load_warehouse(spark, {"recruiters": bad}, types, outputs)
    assert outputs.released() == run


def test_profile_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "a string, b decimal(10,2)")
    assert sorted(map(tuple, column_profile(empty, "t").collect())) == [("t", "a", 0, 0, 0, None, None), ("t", "b", 0, 0, 0, None, None)]


def test_cleaning_csv_files_replaces_the_last_output(spark, scratch):
    columns = schemas.RAW_TEXT_COLUMNS
    row = {**dict.fromkeys(columns, "x"), "vacancy_id": "V1", "opened_date": "01/05/2026", "filled_date": "", "status": "Open", "monthly_fee_usd": ""}
    # The second file has its columns in another order; its row of V1 comes later and is dropped.
    folder = os.path.join(scratch, "exports")
    turned = columns[3:] + columns[:3]
    _lines(os.path.join(folder, "1.csv"), ",".join(columns), ",".join({**row, "client_name": '"acme,\nltd"'}[c] for c in columns))
    second = {**row, "recruiter_id": ""}
    _lines(os.path.join(folder, "2.csv"), ",".join(turned), *[",".join({**second, "vacancy_id": v}[c] for c in turned) for v in ("V1", " V2")])
    outputs = JobOutputs(spark, os.path.join(scratch, "cleaned"))
    for _ in range(2):
        found = {r["vacancy_id"]: r for r in quality_gate.clean_export_files(spark, folder, outputs).collect()}
        assert found.keys() == {"V1", "V2"} and found["V1"]["client_name"] == "Acme,\nLtd" and found["V1"]["opened_date"] == "2026-01-05"
        assert (found["V1"]["_valid"], found["V2"]["_issues"]) == (True, [cleaning.ISSUE_MISSING_RECRUITER])
    report = spark.read.json(os.path.join(outputs.released(), "report")).collect()
    assert [(r["rows_in"], r["duplicates_removed"], r["rows_valid"], r["rows_invalid"]) for r in report] == [(3, 1, 1, 1)]
