"""Publishing model layers: views for staging and intermediate models, tables for marts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def with_descriptions(df: DataFrame, descriptions: dict[str, str]) -> DataFrame:
    """Attach column descriptions as column comments (Spark keeps them in the catalog)."""
    for name, text in descriptions.items():
        if name in df.columns:
            field = df.schema[name]
            df = df.withMetadata(name, {**field.metadata, "comment": text})
    return df


_MARK = "hirelens.build"


def _require_own(spark: SparkSession, full_name: str) -> None:
    """Raise an error if a table or view of that name exists that no build made."""
    if spark.catalog.tableExists(full_name):
        if all(row.key != _MARK for row in spark.sql(f"SHOW TBLPROPERTIES {full_name}").collect()):
            raise ValueError(f"{full_name} exists and was not made by a build")


def publish_views(spark: SparkSession, views: dict[str, str], database: str = "hirelens") -> None:
    """Create each view of ``views`` (name to a SQL query) in ``database``, where later sessions find it.

    Views of earlier builds are replaced; if a name belongs to anything else, an error is raised
    and nothing is published. Views last as long as the catalog does: with a metastore, for good.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in views:
        _require_own(spark, f"{database}.{name}")
    for name, query in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} TBLPROPERTIES ('{_MARK}' = 'true') AS {query}")


def publish_layers(
    spark: SparkSession,
    views: dict[str, DataFrame],
    tables: dict[str, DataFrame],
    location: str,
    descriptions: dict[str, dict[str, str]] | None = None,
    partition_by: dict[str, list[str]] | None = None,
    database: str = "hirelens",
) -> dict[str, DataFrame]:
    """Expose ``views`` as temporary views and store ``tables`` as Parquet tables.

    Each table is written to ``<location>/<name>`` and registered in ``database`` under its
    name, with its column descriptions. It takes the place of an earlier build's table, whose
    files stay; if a table of that name was made by no build, an error is raised and nothing is
    written. Views stay lazy, so Catalyst inlines them into every query that reads them. A table
    named in ``partition_by`` is stored in one folder per value of those columns, so filters on
    them skip whole folders; its rows are first range-partitioned by those columns, which keeps
    the files per folder few without sending one large folder's rows to a single task. Returns the
    stored tables as read back, with their columns in the original order.
    """
    descriptions = descriptions or {}
    partition_by = partition_by or {}
    for name, df in views.items():
        with_descriptions(df, descriptions.get(name, {})).createOrReplaceTempView(name)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in tables:
        _require_own(spark, f"{database}.{name}")
    stored = {}
    for name, df in tables.items():
        full_name = f"{database}.{name}"
        out = with_descriptions(df, descriptions.get(name, {}))
        parts = partition_by.get(name)
        if parts:
            out = out.repartitionByRange(*parts, *[c for c in df.columns if c not in parts][:1])
        spark.sql(f"DROP TABLE IF EXISTS {full_name}")
        # The mark belongs to the same write, so a stopped build leaves no table that later ones must spare.
        writer = out.writeTo(full_name).using("parquet").option("path", os.path.join(location, name)).tableProperty(_MARK, "true")
        if parts:
            writer = writer.partitionedBy(*[F.col(c) for c in parts])
        writer.create()
        stored[name] = spark.table(full_name).select(*df.columns)
    return stored
