"""Compare a table with its migrated copy row by row; equal totals can hide errors that cancel out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unmatched_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """``row, surplus``: the rows that one side has more often than the other, over all columns.

    ``surplus`` is how many more times the source has the row, below 0 if the target has more. Nulls
    are equal, text is compared exactly. Equal rows are paired off one to one, and Spark adds up
    copies before the shuffle. Both sides must have the same columns; their order doesn't matter.
    """
    if sorted(source.columns) != sorted(target.columns):
        raise ValueError(f"different columns: {source.columns} and {target.columns}")
    row = F.struct(*source.columns).alias("row")
    sides = source.select(row, F.lit(1).alias("side")).union(target.select(row, F.lit(-1).alias("side")))
    return sides.groupBy("row").agg(F.sum("side").alias("surplus")).where("surplus != 0")


def row_differences(unmatched: DataFrame, keys: list[str]) -> DataFrame:
    """``change, rows, source, target, changed_columns`` for every unmatched row.

    Where a key has exactly one row left on each side, these are one ``changed`` row, with the names
    of the columns that differ. Others are ``missing`` from the target or ``extra`` in it, ``rows``
    times. ``unmatched`` is read twice, so store it first. A key with many rows left is
    counted before the shuffle and never gathered.
    """
    columns = unmatched.schema["row"].dataType.names
    key = F.struct(*[F.col(f"row.{name}") for name in keys]).alias("key")
    left = unmatched.select(key, "row", "surplus")
    in_source, in_target = F.col("surplus") > 0, F.col("surplus") < 0
    changed = (
        left.groupBy("key")
        .agg(
            F.sum(F.greatest("surplus", F.lit(0))).alias("missing"),
            F.sum(F.greatest(-F.col("surplus"), F.lit(0))).alias("extra"),
            F.first(F.when(in_source, F.col("row")), ignorenulls=True).alias("source"),
            F.first(F.when(in_target, F.col("row")), ignorenulls=True).alias("target"),
        )
        .where("missing = 1 and extra = 1")
    )
    differing = [F.when(~F.col(f"source.{c}").eqNullSafe(F.col(f"target.{c}")), c) for c in columns]
    pairs = changed.select(
        F.lit("changed").alias("change"), F.lit(1).cast("long").alias("rows"), "source", "target",
        F.array_compact(F.array(*differing)).alias("changed_columns"),
    )
    paired = changed.select(F.col("key").alias("paired"))
    others = left.join(paired, F.col("key").eqNullSafe(F.col("paired")), "left_anti").select(
        F.when(in_source, "missing").otherwise("extra").alias("change"),
        F.abs("surplus").alias("rows"),
        F.when(in_source, F.col("row")).alias("source"),
        F.when(in_target, F.col("row")).alias("target"),
        F.array().cast("array<string>").alias("changed_columns"),
    )
    return pairs.union(others)


def parity_summary(table_name: str, source: DataFrame, target: DataFrame, differences: DataFrame) -> DataFrame:
    """One row: how many rows are equal, changed, missing and extra, and which columns changed how often."""
    columns = source.columns

    def rows(change: str):
        return F.coalesce(F.sum(F.when(F.col("change") == change, F.col("rows"))), F.lit(0)).alias(f"{change}_rows")

    per_column = F.map_from_arrays(
        F.array(*map(F.lit, columns)), F.array(*[F.count_if(F.array_contains("changed_columns", c)) for c in columns])
    )
    found = differences.agg(rows("changed"), rows("missing"), rows("extra"), per_column.alias("per_column"))
    return found.select(
        F.lit(table_name).alias("table_name"),
        source.agg(F.count(F.lit(1))).scalar().alias("source_rows"),
        target.agg(F.count(F.lit(1))).scalar().alias("target_rows"),
        "changed_rows",
        "missing_rows",
        "extra_rows",
        F.map_filter("per_column", lambda _, n: n > 0).alias("changed_columns"),
    ).select(
        "table_name",
        "source_rows",
        "target_rows",
        (F.col("source_rows") - F.col("changed_rows") - F.col("missing_rows")).alias("equal_rows"),
        "changed_rows",
        "missing_rows",
        "extra_rows",
        "changed_columns",
        (F.col("changed_rows") + F.col("missing_rows") + F.col("extra_rows") == 0).alias("in_parity"),
    )
