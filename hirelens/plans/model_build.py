"""Build the layered models, publish them and run the model test suite."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hirelens.operators import checks, models
from hirelens.operators.kpi_cube import vacancy_kpi_cube as make_cube
from hirelens.sources import run_folder, publish_layers, read_table


#: The tables that the models are built from.
SOURCES = ("vacancies", "recruiters", "marketing_leads")


class BuildFailed(RuntimeError):
    """Raised when a model test fails; ``results`` holds the per-test table."""

    def __init__(self, failed: list[tuple[str, str, int]], results: DataFrame):
        super().__init__(f"{len(failed)} model tests failed: {failed}")
        self.failed = failed
        self.results = results


def build_models(
    spark: SparkSession, tables_dir: str, location: str, only: tuple[str, ...] | None = None, database: str = "hirelens"
) -> dict[str, DataFrame]:
    """Publish the staging and intermediate models as views of the session and write the marts as tables.

    Marts are written to ``<location>/<mart>`` with column descriptions and registered in
    ``database``; the vacancy fact mart is stored by ``opened_month`` so date
    filters on it prune whole months. ``only`` limits the build to the named marts. Returns every
    model built; the marts as read back from storage.
    """
    views, marts = make_models(*[read_table(spark, tables_dir, name) for name in SOURCES])
    if only is None or "dim_client_performance" in only:
        marts["dim_client_performance"] = models.dim_client_performance(views["stg_vacancies"])
    if only is not None:
        marts = {name: df for name, df in marts.items() if name in only}
    stored = publish_layers(
        spark, views, marts, location, models.MODEL_DESCRIPTIONS, partition_by={"fct_vacancies": ["opened_month"]}, database=database
    )
    return {**views, **stored}


def make_models(vacancies: DataFrame, recruiters: DataFrame, marketing_leads: DataFrame) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """The staging and intermediate models over the three source tables, and the marts over these."""
    stg_v = models.stg_vacancies(vacancies)
    stg_r = models.stg_recruiters(recruiters)
    stg_m = models.stg_marketing_leads(marketing_leads)
    enriched = models.int_vacancies_enriched(stg_v, stg_r)
    views = {
        "stg_vacancies": stg_v,
        "stg_recruiters": stg_r,
        "stg_marketing_leads": stg_m,
        "int_vacancies_enriched": enriched,
    }
    marts = {
        "fct_vacancies": models.fct_vacancies(enriched),
        "dim_recruiter_performance": models.dim_recruiter_performance(stg_v, stg_r),
        "fct_marketing_performance": models.fct_marketing_performance(stg_m),
    }
    return views, marts


def build_and_test(
    spark: SparkSession, tables_dir: str, location: str | None = None, fail_on_error: bool = True
) -> DataFrame:
    """Build the models, then run all model tests; any failing test fails the build.

    Returns the per-test results. With ``fail_on_error`` a failing test raises
    ``BuildFailed`` after the results are computed.
    """
    location = location or os.path.join(run_folder(spark, "model_build/build", tables_dir), "marts")
    built = build_models(spark, tables_dir, location)
    results = checks.run_checks(built)
    if fail_on_error:
        failed = [(r["model"], r["check"], r["failures"]) for r in results.where("status = 'fail'").collect()]
        if failed:
            raise BuildFailed(failed, results)
    return results


def model_build_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The build's test results, one row per model and test, without raising on failures."""
    return build_and_test(spark, tables_dir, fail_on_error=False)


def fct_vacancies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vacancy fact mart as stored by the build."""
    location = os.path.join(run_folder(spark, "model_build/fct_vacancies", tables_dir), "marts")
    return build_models(spark, tables_dir, location, only=("fct_vacancies",))["fct_vacancies"]


def dim_recruiter_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recruiter scorecard mart as stored by the build."""
    location = os.path.join(run_folder(spark, "model_build/dim_recruiter_performance", tables_dir), "marts")
    return build_models(spark, tables_dir, location, only=("dim_recruiter_performance",))["dim_recruiter_performance"]


def fct_marketing_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The marketing mart as stored by the build."""
    location = os.path.join(run_folder(spark, "model_build/fct_marketing_performance", tables_dir), "marts")
    return build_models(spark, tables_dir, location, only=("fct_marketing_performance",))["fct_marketing_performance"]


def dim_client_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The client scorecard mart as stored by the build."""
    location = os.path.join(run_folder(spark, "model_build/dim_client_performance", tables_dir), "marts")
    return build_models(spark, tables_dir, location, only=("dim_client_performance",))["dim_client_performance"]


def vacancy_kpi_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vacancy KPIs for every combination of dashboard filters, as stored for lookups.

    Its files are sorted by grouping, so a lookup (``kpi_cube.cube_view``) skips the pages of other groupings.
    """
    _, marts = make_models(*[read_table(spark, tables_dir, name) for name in SOURCES])
    cube = make_cube(marts["fct_vacancies"])
    ordered = cube.repartition("grouped_by", "opened_month").sortWithinPartitions("grouped_by", "opened_month")
    location = os.path.join(run_folder(spark, "model_build/vacancy_kpi_cube", tables_dir), "marts")
    stored = publish_layers(spark, {}, {"vacancy_kpi_cube": ordered}, location, models.MODEL_DESCRIPTIONS)
    return stored["vacancy_kpi_cube"]
