"""Ranking over data too large for one window partition."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Values whose whole thousands are equal are ranked among each other.
BUCKET = 1000


def rank_descending(df: DataFrame, value: str, by: Sequence[str] = (), name: str = "rank") -> DataFrame:
    """Add ``name``: 1 plus the number of rows of the same ``by`` group with a greater ``value``.

    Equal values share a rank and null values rank after every non-null one, as SQL
    ``RANK() OVER (PARTITION BY by ORDER BY value DESC NULLS LAST)``.

    Rows are counted per distinct value first. A value's rank is the number of rows in the
    higher buckets of its group plus those above it inside its own bucket, so one window sees
    a row per bucket and the other the distinct values of one bucket, never all rows.
    """
    keys = {c: f"_key{i}" for i, c in enumerate([*by, value])}
    group, held = [keys[c] for c in by], keys[value]
    counts = df.groupBy(*[F.col(c).alias(k) for c, k in keys.items()]).agg(F.count("*").alias("_n"))
    counts = counts.withColumn("_bucket", F.floor(F.col(held) / BUCKET))
    above = Window.partitionBy(*group).orderBy(F.desc_nulls_last("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    higher = counts.groupBy(*group, "_bucket").agg(F.sum("_n").alias("_in_bucket")).select(
        *[F.col(c).alias(f"_of{c}") for c in [*group, "_bucket"]],
        F.coalesce(F.sum("_in_bucket").over(above), F.lit(0)).alias("_higher"),
    )
    inside = Window.partitionBy(*group, "_bucket").orderBy(F.desc_nulls_last(held)).rowsBetween(Window.unboundedPreceding, -1)
    within = counts.withColumn("_before", F.coalesce(F.sum("_n").over(inside), F.lit(0)))
    same = [F.col(c).eqNullSafe(F.col(f"_of{c}")) for c in [*group, "_bucket"]]
    ranks = within.join(higher, reduce(lambda a, b: a & b, same)).select(
        *keys.values(), (F.col("_higher") + F.col("_before") + 1).cast("int").alias(name)
    )
    back = [F.col(c).eqNullSafe(F.col(k)) for c, k in keys.items()]
    return df.join(ranks, reduce(lambda a, b: a & b, back)).drop(*keys.values())
