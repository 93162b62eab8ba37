"""What the cleaned export files say about each vacancy over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens import schemas

#: The columns whose change starts a new version.
VERSIONED = [c for c in schemas.RAW_TEXT_COLUMNS if c != "vacancy_id"]


def vacancy_versions(clean: DataFrame) -> DataFrame:
    """Each vacancy's versions, with the export files between which they held.

    ``clean`` has at most one row per file and vacancy, so no vacancy has more rows than there are
    export files. Ordered by file name, a version starts where any of the ten value columns
    differs from the row before; nulls are equal. ``valid_to`` is null for the version that holds.
    """
    files = Window.partitionBy("vacancy_id").orderBy("source_file")
    values = F.struct(*VERSIONED)
    # The first row is compared with null, which no struct of values equals.
    starts = clean.withColumn("_same", values.eqNullSafe(F.lag(values).over(files))).where(~F.col("_same"))
    return starts.select(
        "vacancy_id",
        F.row_number().over(files).alias("version"),
        *VERSIONED,
        F.col("source_file").alias("valid_from"),
        F.lead("source_file").over(files).alias("valid_to"),
        F.lead("source_file").over(files).isNull().alias("is_current"),
    )


def unrepaired_rejections(validated: DataFrame) -> DataFrame:
    """Vacancies whose last export row, by file name, was rejected, with the rejections since the last valid one.

    ``validated`` has at most one row per file and vacancy. Each vacancy's rows are reduced by
    aggregates that combine before the shuffle: the last valid file's name, and the few rejected rows.
    """
    rejected = F.when(~F.col("_valid"), F.struct("source_file", "line_no", "_issues"))
    per_id = validated.groupBy("vacancy_id").agg(
        F.max(F.when(F.col("_valid"), F.col("source_file"))).alias("shown_from"), F.collect_list(rejected).alias("_rejected")
    )
    since = F.filter("_rejected", lambda r: F.col("shown_from").isNull() | (r["source_file"] > F.col("shown_from")))
    open_ids = per_id.withColumn("_since", F.sort_array(since)).where(F.size("_since") > 0)
    last = F.element_at("_since", -1)
    return open_ids.select(
        "vacancy_id",
        last["source_file"].alias("source_file"),
        last["line_no"].alias("line_no"),
        last["_issues"].alias("_issues"),
        F.col("_since")[0]["source_file"].alias("rejected_since"),
        F.size("_since").cast("long").alias("times_rejected"),
        "shown_from",
    )
