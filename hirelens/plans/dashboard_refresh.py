"""Refresh every table behind the dashboard under one set of global filters."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from hirelens.operators import dashboard
from hirelens.plans.reports import DASHBOARD_DEPARTMENTS, DASHBOARD_END, DASHBOARD_START
from hirelens.sources import publish_layers, read_table, run_folder

#: The columns that identify a row of each dataset.
KEYS = {
    "kpi_banner": (),
    "monthly_revenue_trend": ("month",),
    "vacancies_by_status": ("month",),
    "role_bottlenecks": ("department", "role_title"),
    "recruiter_revenue": ("recruiter_id",),
    "weekly_cpl_by_channel": ("channel", "week"),
    "funnel_stages": ("channel", "stage"),
}


def refresh(
    spark: SparkSession,
    tables_dir: str,
    location: str,
    start: dt.date = DASHBOARD_START,
    end: dt.date = DASHBOARD_END,
    departments: Sequence[str] | None = DASHBOARD_DEPARTMENTS,
) -> dict[str, DataFrame]:
    """Store the seven datasets as tables of the database ``hirelens_dashboard``, and return them.

    Vacancies are filtered by opening date and department, marketing rows by date.
    """
    v = dashboard.dashboard_filter(read_table(spark, tables_dir, "vacancies"), "opened_date", start, end, departments)
    m = dashboard.dashboard_filter(read_table(spark, tables_dir, "marketing_leads"), "date", start, end)
    datasets = {
        "kpi_banner": dashboard.kpi_banner(v),
        "monthly_revenue_trend": dashboard.monthly_revenue_trend(v),
        "vacancies_by_status": dashboard.vacancies_by_status(v),
        "role_bottlenecks": dashboard.role_bottlenecks(v),
        "recruiter_revenue": dashboard.recruiter_revenue(v, read_table(spark, tables_dir, "recruiters")),
        "weekly_cpl_by_channel": dashboard.weekly_cpl_by_channel(m),
        "funnel_stages": dashboard.funnel_stages(m),
    }
    return publish_layers(spark, {}, datasets, location, database="hirelens_dashboard")


def measures(name: str, df: DataFrame) -> DataFrame:
    """Dataset ``name`` with one row per numeric column: ``dataset, key_1, key_2, measure, value``."""
    keys = [F.col(k).cast("string") for k in KEYS[name]] + [F.lit(None).cast("string")] * 2
    numbers = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    each = F.array(*[F.struct(F.lit(n).alias("measure"), F.col(n).cast("double").alias("value")) for n in numbers])
    return df.select(F.lit(name).alias("dataset"), keys[0].alias("key_1"), keys[1].alias("key_2"), F.inline(each))


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the dashboard's tables and return all their figures in long form."""
    stored = refresh(spark, tables_dir, os.path.join(run_folder(spark, "dashboard_refresh", tables_dir), "tables"))
    return reduce(DataFrame.union, [measures(name, df) for name, df in stored.items()])
