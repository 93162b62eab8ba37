"""Hard negatives for contrastive training: rows of another label that score almost like the positives."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.batches import stored
from hirelens.llm.vectors import finite_vectors, matrix

#: Vector components in a length bucket, anchors in a block, and anchors that are looked up together.
BUCKET, BLOCK, GROUP = 1 << 20, 8_192, 64
#: Coordinates in which an anchor's candidates must lie in a feasible range.
FOCUS = 3


def mine(
    anchors: DataFrame, table: DataFrame, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90, scale: int = 256
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for each anchor.

    Both inputs have ``vec_id, embedding, label``. Each component x becomes ``floor(scale * x)``; a
    score is the inner product of these whole numbers. An anchor's positives are the best
    ``positives`` other rows of its label. For each of them, the result has the best ``negatives``
    rows of other labels whose score is ``least`` to ``most`` percent of the positive's. Ties go to
    the smaller ``vec_id``; where there are fewer rows, all are given, and a positive with a score
    below zero has none. Rows with a null label, a null vector, or null or infinite components take
    no part, nor do vectors of another length. Of rows with the same id, one counts.

    The rows are sorted by vector length into buckets. In a bucket, the rows sorted by each
    coordinate give the candidates of an anchor: to reach a score, a vector must lie in a certain
    range in the anchor's largest coordinates. Only rows in all these ranges are scored.
    """
    buckets = stored(_buckets(_whole_numbers(table, scale)))
    asked = _whole_numbers(anchors, scale).withColumnRenamed("vec_id", "anchor_id")
    last = buckets.agg(F.max("bucket")).first()[0] or 0
    bounds = F.array(F.struct(F.lit(None).cast("long").alias("positive_id"), F.lit(_LOWEST).alias("low"), F.lit(-_LOWEST).alias("high")))
    near = _best(asked.withColumn("wanted", bounds), buckets, last, positives, same_label=True)
    positive = near.where("score >= 0").select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    positive = stored(positive)
    low = F.expr(f"(positive_score * {least} + 99) div 100")
    high = F.expr(f"(positive_score * {most}) div 100")
    wanted = positive.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", low.alias("low"), high.alias("high"))).alias("wanted"))
    found = _best(asked.join(wanted, "anchor_id"), buckets, last, negatives, same_label=False)
    return found.join(positive, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


_LOWEST = -(1 << 62)
_FOUND = "anchor_id long, positive_id long, vec_id long, score long"


def _whole_numbers(df: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, vector`` with whole numbers, once for each id."""
    label = F.col("label").cast("string").alias("label")
    whole = F.transform("vector", lambda x: F.floor(x * F.lit(float(scale)))).alias("vector")
    rows = finite_vectors(df, "vec_id", "embedding", label).where("label is not null").select("vec_id", "label", whole)
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")


def _buckets(rows: DataFrame) -> DataFrame:
    """``rows`` with their ``length`` and ``bucket``: longer vectors have lower bucket numbers."""
    total = rows.agg(F.sum(F.size("vector"))).first()[0] or 0
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    # Equal lengths are told apart by id, so that many copies of a vector fill several buckets.
    ranges = rows.withColumn("length", length).repartitionByRange(1 + total // BUCKET, F.desc("length"), F.xxhash64("vec_id"))
    return ranges.withColumn("bucket", F.spark_partition_id())


def _best(asked: DataFrame, buckets: DataFrame, last: int, k: int, same_label: bool) -> DataFrame:
    """``anchor_id, positive_id, vec_id, score, rank``: the ``k`` best rows within each wanted range.

    ``asked`` has ``anchor_id, label, vector, wanted``. Every block of anchors meets every bucket; the
    best of all buckets are ranked at the end.
    """
    n_blocks = 1 + asked.count() // BLOCK
    blocks = asked.withColumn("dim", F.size("vector")).withColumn("block", F.pmod(F.xxhash64("anchor_id"), F.lit(n_blocks)).cast("int"))
    blocks = blocks.withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(last))))
    rows = buckets.withColumn("dim", F.size("vector")).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    tile = ["dim", "block", "bucket"]
    found = blocks.groupBy(*tile).cogroup(rows.groupBy(*tile)).applyInArrow(lambda a, b: _search(a, b, k, same_label), _FOUND)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


class Bucket:
    """Vectors of similar length, with the rows sorted by each coordinate of their directions."""

    def __init__(self, vectors: np.ndarray, lengths: np.ndarray):
        self.longest, self.shortest = lengths.max(), lengths.min()
        directions = (vectors / np.maximum(lengths, 1e-300)[:, None]).T
        self.order = np.argsort(directions, axis=1).astype(np.int32)
        self.values = np.take_along_axis(directions, self.order, axis=1)

    def candidates(self, anchor: np.ndarray, score: float) -> np.ndarray:
        """Which rows may reach ``score`` with ``anchor``; those left out can't.

        The angle between an anchor and a row that reaches the score is at most some angle. So in
        each coordinate, the row's angle to that axis differs from the anchor's by no more.
        """
        size = float(np.linalg.norm(anchor))
        other = self.longest if score > 0 else self.shortest
        if size * other == 0:
            return np.full(self.order.shape[1], score <= 0)
        cosine = score / (size * other) - 1e-9
        if cosine > 1:
            return np.zeros(self.order.shape[1], dtype=bool)
        angle = np.arccos(max(cosine, -1.0))
        focus = np.argsort(-np.abs(anchor), kind="stable")[:FOCUS]
        met = np.zeros(self.order.shape[1], dtype=np.int8)
        for f in focus:
            axis = np.arccos(np.clip(anchor[f] / size, -1, 1))
            low, high = np.cos(min(np.pi, axis + angle)) - 1e-9, np.cos(max(0.0, axis - angle)) + 1e-9
            begin = np.searchsorted(self.values[f], low, side="left")
            end = np.searchsorted(self.values[f], high, side="right")
            met[self.order[f, begin:end]] += 1
        return met == len(focus)


def _search(anchors: pa.Table, rows: pa.Table, k: int, same_label: bool) -> pa.Table:
    """The ``k`` best of ``rows`` for each range that each anchor wants."""
    names = ["anchor_id", "positive_id", "vec_id", "score"]
    found: list[list] = [[], [], [], []]
    if anchors.num_rows and rows.num_rows:
        rows = rows.sort_by([("length", "descending"), ("vec_id", "ascending")])
        ids, lengths = rows.column("vec_id").to_numpy(), rows.column("length").to_numpy()
        # Doubles hold every partial sum exactly while it stays below 2**53.
        vectors, asked = matrix(rows.column("vector")).astype(float), matrix(anchors.column("vector")).astype(float)
        codes = {label: i for i, label in enumerate(rows.column("label").unique().to_pylist())}
        labels = np.array([codes[x] for x in rows.column("label").to_pylist()])
        own = np.array([codes.get(x, -1) for x in anchors.column("label").to_pylist()])
        anchor_ids, wanted = anchors.column("anchor_id").to_pylist(), anchors.column("wanted").to_pylist()
        bucket, head = Bucket(vectors, lengths), max(8 * k, len(ids) // 16)
        for at in range(0, len(asked), GROUP):
            group = range(at, min(at + GROUP, len(asked)))
            allowed = (labels[None, :] == own[group][:, None]) == same_label
            allowed &= ids[None, :] != np.array([anchor_ids[a] for a in group])[:, None]
            # The longest rows are scored first: what the k-th best of them reaches is the least that others must reach.
            first = asked[group] @ vectors[:head].T
            may = np.zeros_like(allowed)
            for i, a in enumerate(group):
                scores = first[i][allowed[i, :head]]
                least = min(max(w["low"], _kth_best(scores[(scores >= w["low"]) & (scores <= w["high"])], k)) for w in wanted[a])
                may[i] = bucket.candidates(asked[a], least) & allowed[i]
            some = np.flatnonzero(may.any(axis=0))
            scores = asked[group] @ vectors[some].T
            for i, a in enumerate(group):
                mine = np.flatnonzero(may[i, some])
                values, mine = scores[i, mine].astype(np.int64), some[mine]
                for w in wanted[a]:
                    fit = np.flatnonzero((values >= w["low"]) & (values <= w["high"]))
                    fit = fit[values[fit] >= _kth_best(values[fit], k)]
                    fit = fit[np.lexsort((ids[mine[fit]], -values[fit]))[:k]]
                    for column, part in zip(found, ([anchor_ids[a]] * len(fit), [w["positive_id"]] * len(fit), ids[mine[fit]], values[fit])):
                        column.extend(part)
    return pa.table([pa.array(column, pa.int64()) for column in found], names=names)


def _kth_best(scores: np.ndarray, k: int) -> float:
    return -np.partition(-scores, k - 1)[k - 1] if len(scores) >= k else _LOWEST
