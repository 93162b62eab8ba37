"""Exact top-k search by inner product, in tiles of queries and shards."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.vectors import finite_vectors, matrix

#: Vectors of a shard and queries of a block; one task multiplies one block with one shard.
SHARD, BLOCK = 32_768, 2_048
#: Lists merged into one in each step of the merging tree.
FAN_IN = 16


def top_k(queries: DataFrame, table: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best rows of ``table`` for each query, exactly.

    Both inputs have ``vec_id, embedding``. Each component x becomes the integer
    ``floor(scale * x)``, and the score is the inner product of these. Ties go to the smaller
    ``vec_id``. A query doesn't find rows with its own id, nor vectors of another length; if
    there are fewer than ``k`` others, it gets them all. Null vectors and vectors with null or
    infinite components take no part. An id that occurs again counts again.
    """
    every, asked = (_whole_numbers(df, scale) for df in (table, queries))
    n_shards = 1 + every.count() // SHARD
    n_blocks = 1 + asked.count() // BLOCK
    shards = every.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    blocks = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
    )
    tile = ["dim", "block", "shard"]
    tops = (
        blocks.groupBy(*tile)
        .cogroup(shards.groupBy(*tile))
        .applyInArrow(lambda q, s: _best(q, s, k), "query_id long, shard int, vec_id long, score long")
        .groupBy("query_id", "shard")
        .agg(_merged(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id")), k))
    )
    while n_shards > 1:
        n_shards = -(-n_shards // FAN_IN)
        tops = tops.groupBy("query_id", F.floor(F.col("shard") / FAN_IN).cast("int").alias("shard")).agg(
            _merged(F.flatten(F.collect_list("top")), k)
        )
    return tops.select("query_id", F.posexplode("top").alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.minus")).alias("score")
    )


def _whole_numbers(df: DataFrame, scale: int) -> DataFrame:
    whole = F.transform("vector", lambda x: F.floor(x * F.lit(float(scale))))
    return finite_vectors(df, "vec_id", "embedding").withColumn("vector", whole)


def _merged(hits, k: int):
    return F.slice(F.sort_array(hits), 1, k).alias("top")


def _best(queries: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """The ``k`` best rows of ``shard`` for each query."""
    names = ["query_id", "shard", "vec_id", "score"]
    if not queries.num_rows or not shard.num_rows:
        return pa.table([pa.array([], pa.int64()), pa.array([], pa.int32()), *[pa.array([], pa.int64())] * 2], names=names)
    ids = shard.column("vec_id").to_numpy()
    by_id = np.argsort(ids, kind="stable")
    ids, vectors = ids[by_id], matrix(shard.column("vector"))[by_id]
    asked, wanted = queries.column("vec_id").to_numpy(), matrix(queries.column("vector"))
    # Doubles hold every partial sum exactly while it stays below 2**53, and multiply faster.
    largest = float(np.abs(vectors).max()) * float(np.abs(wanted).max()) * vectors.shape[1]
    kind = np.float64 if largest < 2**53 else np.int64
    vectors = vectors.astype(kind).T
    found = []
    for at in range(0, len(asked), 256):
        own = asked[at : at + 256]
        scores = (wanted[at : at + 256].astype(kind) @ vectors).astype(np.int64)
        # Rows ascend by id, so the k-th best score and the first rows that reach it decide ties.
        few = min(k + 1, scores.shape[1])
        least = -np.partition(-scores, few - 1, axis=1)[:, few - 1]
        # A query may meet copies of its own row; then its list is taken from all others.
        lowest = np.iinfo(np.int64).min
        copies = np.searchsorted(ids, own, "right") - np.searchsorted(ids, own, "left")
        for q in range(len(own)):
            row = scores[q]
            near = np.flatnonzero(row >= (least[q] if copies[q] <= 1 else lowest))
            near = near[ids[near] != own[q]]
            near = near[np.argsort(-row[near], kind="stable")[:k]]
            found.append((np.full(len(near), own[q]), ids[near], row[near]))
    query_id, vec_id, score = (np.concatenate(c) for c in zip(*found))
    part = np.full(len(query_id), shard.column("shard")[0].as_py(), dtype=np.int32)
    return pa.table([query_id, part, vec_id, score], names=names)
