"""Mixing sources to target weights, with a limit on how often a document may repeat."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hirelens.llm.batches import stored

#: Sources whose plan goes to every task whole, at about 60 bytes each; more of them are joined by a shuffle.
SENT_SOURCES = 50_000
#: The draw of a document has LEVELS times BITS bits; each step looks at BITS of them.
LEVELS, BITS = 4, 12


def word_count(text: Column) -> Column:
    """Runs of bytes other than space and the control characters from tab to carriage return; null: 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_epochs: float) -> DataFrame:
    """``source, source_size, target`` for each source of ``sizes`` (``source, size``).

    Sources take the ``weights`` in the order of their names, null last, and begin again when
    the weights run out. Together they share ``share`` times all sizes by weight. No source gets
    more than ``most_epochs`` times its size; what it can't take goes to the others by weight,
    until none is above. If all are full, the rest stays unused.

    Water rises at the same level per weight in every source until a source is full. Ordered by
    the level at which they fill, the first sources are full and the others end at one level.
    These windows hold one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weighted = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place + 1))
    limited = weighted.withColumn("limit", F.col("source_size") * float(most_epochs))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    fuller = filling.rowsBetween(Window.unboundedPreceding, -1)
    later = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) * float(share) - F.coalesce(F.sum("limit").over(fuller), F.lit(0.0))
    # The level if this source and the later ones were to take all that is left. The first source
    # that it doesn't fill is where the water stops.
    levels = limited.withColumn("fills_at", F.col("limit") / F.col("weight")).withColumn(
        "level", left / F.sum("weight").over(later)
    )
    everywhere = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    stops = F.first(F.when(F.col("level") < F.col("fills_at"), F.col("level")), ignorenulls=True).over(everywhere)
    target = F.least("limit", F.coalesce(stops * F.col("weight"), F.col("limit")))
    return levels.select("source", "source_size", target.alias("target"))


def _draw(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 64 - LEVELS * BITS)


def _plan(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """``targets`` with ``whole`` and ``until``: how often each document is taken, and which once more.

    Documents whose draw is below ``until`` are taken once more. It is found digit by digit:
    each step adds up the sizes of the documents by the next digit of their draw and goes on
    inside the digit in which the sum passes what is wanted. So no step sorts the documents.
    """
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    plan = targets.withColumn("whole", F.floor(epochs + 1e-12).cast("int")).withColumn(
        "wanted", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0))
    )
    plan = stored(plan.withColumn("until", F.lit(0).cast("long")))
    drawn = sizes.select(F.col("source").alias("_source"), "size", _draw(seed).alias("draw"))
    for level in range(LEVELS):
        rest = (LEVELS - 1 - level) * BITS
        inside = F.shiftright("draw", rest + BITS) == F.shiftright("until", rest + BITS)
        digit = F.shiftright("draw", rest).alias("digit")
        digits = drawn.join(plan.select("source", "until"), F.col("source").eqNullSafe(F.col("_source")) & inside)
        sums = digits.groupBy("_source", digit).agg(F.sum("size").alias("size"))
        below = Window.partitionBy("_source").orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)
        placed = sums.withColumn("below", F.coalesce(F.sum("size").over(below), F.lit(0)))
        # At the last digit the documents of one draw are taken if that comes nearer to the target.
        reached = placed.join(plan, F.col("source").eqNullSafe(F.col("_source"))).where(
            F.col("below") <= F.col("wanted") if rest else F.col("below") + F.col("size") / 2 <= F.col("wanted")
        )
        last = reached.groupBy("_source").agg(F.max(F.struct("digit", "below")).alias("last"))
        step = F.shiftleft(F.col("last.digit"), rest) if rest else F.col("last.digit") + 1
        plan = stored(
            plan.join(last, F.col("source").eqNullSafe(F.col("_source")), "left").select(
                "source", "source_size", "target", "whole",
                (F.col("wanted") - F.coalesce("last.below", F.lit(0))).alias("wanted") if rest else "wanted",
                F.coalesce(step, F.col("until")).alias("until"),
            )
        )
    return plan.select("source", "source_size", "target", "whole", "until")


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most_epochs: float = 2, seed: int = 0
) -> DataFrame:
    """``docs`` with ``size, source_size, target, copies``: how often the mix takes each document.

    ``docs`` has ``doc_id, text, source``; sizes are words, see ``word_count``, and targets are
    those of ``source_targets``. A source whose target is 1.3 times its size takes each document
    once and, by a seeded draw of their ids, documents with three tenths of its words once more.
    The same ids and seed give the same mix. Rows with the same id are taken together. Columns of
    ``docs`` with the names of the new ones are replaced; null sources are a source of their own.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    plan = _plan(sizes, source_targets(sizes, weights, share, most_epochs), seed)
    plan = plan.withColumnsRenamed({c: f"_{c}" for c in plan.columns})
    if plan.count() <= SENT_SOURCES:
        plan = F.broadcast(plan)
    taken = F.col("_whole") + (_draw(seed) < F.col("_until")).cast("int")
    return docs.join(plan, F.col("source").eqNullSafe(F.col("_source"))).select(
        *[docs[c] for c in docs.columns],
        word_count(F.col("text")).alias("size"), F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"), taken.alias("copies"),
    )
