"""The seven models under names that outlast the session: four views and three stored marts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.plans.model_build import SOURCES, build_models
from hirelens.sources import job_folder, publish_views, run_folder, table_path

DATABASE = "hirelens_models"
MARTS = ("fct_vacancies", "dim_recruiter_performance", "fct_marketing_performance")

#: The lasting views, each over the source files or the views before it. They say what the
#: functions of the same names in ``hirelens.operators.models`` do.
VIEWS = {
    "stg_vacancies": """
        SELECT vacancy_id, client_name, role_title, department, recruiter_id, source_channel, candidate_country,
               lower(trim(status)) AS vacancy_status, opened_date, filled_date, monthly_fee_usd,
               coalesce(lower(trim(status)) = 'filled', false) AS is_filled,
               datediff(filled_date, opened_date) AS days_to_fill
        FROM {vacancies}""",
    "stg_recruiters": """
        SELECT recruiter_id, recruiter_name, team, country AS recruiter_country, hire_date AS recruiter_hire_date
        FROM {recruiters}""",
    "stg_marketing_leads": """
        SELECT date AS spend_date, channel AS marketing_channel, ad_spend_usd, leads, qualified_leads, client_meetings,
               deals_closed
        FROM {marketing_leads}""",
    "int_vacancies_enriched": """
        SELECT v.vacancy_id, v.client_name, v.role_title, v.department, v.source_channel, v.candidate_country,
               v.vacancy_status, v.is_filled, v.opened_date, v.filled_date, v.days_to_fill, v.monthly_fee_usd,
               v.recruiter_id, r.recruiter_name, r.team AS recruiter_team, r.recruiter_country,
               CAST(CASE WHEN v.is_filled THEN round(v.monthly_fee_usd * 12, 2) ELSE 0 END AS DECIMAL(20, 2))
                   AS annual_contract_value_usd,
               CASE WHEN v.days_to_fill IS NULL THEN 'not filled' WHEN v.days_to_fill <= 14 THEN 'fast (0-14d)'
                    WHEN v.days_to_fill <= 30 THEN 'standard (15-30d)' ELSE 'slow (31d+)' END AS fill_speed_band,
               trunc(v.opened_date, 'month') AS opened_month
        FROM {database}.stg_vacancies v LEFT JOIN {database}.stg_recruiters r ON v.recruiter_id = r.recruiter_id""",
}


def publish_models(spark: SparkSession, tables_dir: str, location: str, database: str = DATABASE) -> None:
    """Publish the models of the tables in ``tables_dir`` in ``database``; marts are stored in ``location``.

    The views read the source files at query time and show later changes; the marts hold until the
    next build. Only what an earlier build made is replaced. If another table or view has one
    of the names, an error is raised.
    """
    files = {name: f"parquet.`{table_path(tables_dir, name).replace('`', '``')}`" for name in SOURCES}
    publish_views(spark, {name: query.format(**files, database=database) for name, query in VIEWS.items()}, database)
    build_models(spark, tables_dir, location, only=MARTS, database=database)


def list_models(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """``model, layer, stored_as, column_count, row_count`` of each published model, read by name."""
    layers = {name: "staging" if name.startswith("stg_") else "intermediate" for name in VIEWS} | dict.fromkeys(MARTS, "marts")
    found = None
    for name, layer in layers.items():
        table = spark.table(f"{database}.{name}")
        kind = "view" if spark.catalog.getTable(f"{database}.{name}").tableType == "VIEW" else "table"
        row = table.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("model"), F.lit(layer).alias("layer"), F.lit(kind).alias("stored_as"),
            F.lit(len(table.columns)).alias("column_count"), "row_count",
        )
        found = row if found is None else found.unionByName(row)
    return found


def published_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the models and list them. Each tables folder has a database of its own."""
    database = f"{DATABASE}_{os.path.basename(job_folder(spark, 'published_models', tables_dir))}"
    publish_models(spark, tables_dir, run_folder(spark, "published_models", tables_dir), database)
    return list_models(spark, database)
