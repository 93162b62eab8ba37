"""The daily run: new export files to tested marts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hirelens import schemas
from hirelens.operators import checks, cleaning, models
from hirelens.plans.current_state import current_rows
from hirelens.plans.export_store import applied_exports
from hirelens.plans.model_build import make_models
from hirelens.sources import JobOutputs, job_folder, read_table, with_descriptions

#: What a refresh replaces.
TABLES = ("vacancies", "fct_vacancies", "dim_recruiter_performance", "fct_marketing_performance", "test_results")


def refresh_warehouse(spark: SparkSession, tables_dir: str, outputs: JobOutputs) -> dict[str, DataFrame]:
    """Apply the export files of ``tables_dir``, then build and test the models on the cleaned vacancies.

    Only new and changed files are cleaned. The typed current vacancies, the three marts and the
    results of the 29 model tests are written to a run of ``outputs``, which is released once the
    tests have run: all of them take the place of the last run's together. Exports are dirty, so a
    failing test doesn't stop the refresh; its result is kept with the marts it belongs to.
    """
    run = outputs.new_run()
    current = current_rows(applied_exports(spark, tables_dir))
    cleaning.typed_vacancies(current).write.parquet(os.path.join(run, "vacancies"))
    vacancies = spark.read.schema(schemas.VACANCIES).parquet(os.path.join(run, "vacancies"))
    views, marts = make_models(vacancies, *[read_table(spark, tables_dir, name) for name in ("recruiters", "marketing_leads")])
    for name, mart in marts.items():
        # Sorted by month, so that filters on dates skip most of the fact mart's files.
        ordered = mart.repartitionByRange("opened_month", "vacancy_id") if name == "fct_vacancies" else mart
        with_descriptions(ordered, models.MODEL_DESCRIPTIONS.get(name, {})).write.parquet(os.path.join(run, name))
        marts[name] = spark.read.parquet(os.path.join(run, name))
    checks.run_checks({**views, **marts}).write.parquet(os.path.join(run, "test_results"))
    outputs.release(run)
    return read_warehouse(spark, outputs)


def read_warehouse(spark: SparkSession, outputs: JobOutputs) -> dict[str, DataFrame]:
    """The tables of the last finished refresh, by name."""
    run = outputs.released()
    if run is None:
        raise FileNotFoundError(f"no refresh has finished in {outputs.folder}")
    return {name: spark.read.parquet(os.path.join(run, name)) for name in TABLES}


def daily_warehouse_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vacancy fact mart after a refresh."""
    outputs = JobOutputs(spark, job_folder(spark, "daily_refresh", tables_dir))
    return refresh_warehouse(spark, tables_dir, outputs)["fct_vacancies"]
