"""Near copies among embeddings: an exact range join in cells around pivots."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.batches import stored
from hirelens.llm.components import LocalComponents, connected_components
from hirelens.llm.vectors import finite_vectors, matrix

#: Distinct vectors for each pivot, and pivots at most; more vectors than that make larger cells.
PER_PIVOT, MOST_PIVOTS = 16_384, 4_096
#: Vectors of one cell that a task compares with as many others.
PART = 16_384


def near_copies(table: DataFrame, cosine: float = 0.9) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``table`` (``vec_id, embedding``).

    Two vectors are linked when their cosine is ``cosine`` or more. ``n_links`` counts the other
    rows linked directly, ``component_id`` is the smallest id reachable by links, and ``kept``
    marks the row that has it. Vectors that are null, zero or of another length, or hold null or
    infinite components, link with nothing.

    Equal vectors are one vector that counts several times. Unit vectors within the cosine lie
    within a distance r of each other. Each vector belongs to the cell of its nearest pivot p
    and is a guest in every earlier cell q that it could have a neighbour in: by the triangle
    inequality only those whose border with p is at most r away. So the earlier cell of two
    linked vectors finds their link, and no pair is compared twice. Cells with many vectors are
    cut into parts.
    """
    whole = finite_vectors(table, "vec_id", "embedding").where(F.exists("vector", lambda x: x != 0))
    groups = stored(
        whole.groupBy("dim", "vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    )
    n = groups.count()
    pivots = {
        row.dim: np.array(row.vectors)
        for row in groups.orderBy(F.xxhash64("vector"), "first")
        .limit(min(MOST_PIVOTS, 1 + n // PER_PIVOT))
        .groupBy("dim")
        .agg(F.collect_list("vector").alias("vectors"))
        .collect()
    }
    found = stored(_joined(groups, pivots, cosine)) if n else None
    if found is None:
        return table.select(
            F.col("vec_id").cast("long").alias("vec_id"), F.lit(0).cast("long").alias("n_links"),
            F.col("vec_id").cast("long").alias("component_id"), F.col("vec_id").isNotNull().alias("kept"),
        )
    firsts = whole.join(groups, ["dim", "vector"]).select("vec_id", "first")
    links = found.where("links is null").select(F.col("first").alias("a"), F.col("other").alias("b"))
    reached = connected_components(links.union(firsts))
    among_copies = groups.where("copies > 1").select("first", F.col("copies") - 1)
    counts = found.where("links > 0").select("first", "links").union(among_copies)
    counts = counts.groupBy("first").agg(F.sum("links").alias("links"))
    linked = firsts.join(counts, "first").groupBy("vec_id").agg(F.max("links").alias("links"))
    return (
        table.select(F.col("vec_id").cast("long").alias("vec_id"))
        .join(linked, "vec_id", "left")
        .join(reached, F.col("vec_id") == F.col("node"), "left")
        .select(
            "vec_id",
            F.coalesce("links", F.lit(0)).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
            F.coalesce(F.col("vec_id") == F.coalesce("component", "vec_id"), F.lit(False)).alias("kept"),
        )
    )


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _joined(groups: DataFrame, pivots: dict[int, np.ndarray], cosine: float) -> DataFrame:
    """``first, other, links``: rows with a count of links, and rows with one link that connects."""
    reach = np.sqrt(2 - 2 * cosine) + 1e-9
    centres = {dim: _unit(p) for dim, p in pivots.items()}

    def dealt(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column("dim").to_numpy()
            for dim in np.unique(dims):
                rows = batch.filter(pa.array(dims == dim))
                near = np.zeros((rows.num_rows, 1))
                gaps = np.ones((1, 1))
                if dim in centres:
                    near = _unit(matrix(rows.column("vector"))) @ centres[dim].T
                    gaps = np.sqrt(np.maximum(2 - 2 * centres[dim] @ centres[dim].T, 1e-18))
                home = near.argmax(axis=1)
                # The distance from a unit vector to the border between its pivot and another one.
                border = (near[np.arange(len(home)), home][:, None] - near) / gaps[home]
                row, cell = np.nonzero((border <= reach) & (np.arange(border.shape[1]) <= home[:, None]))
                columns = [rows.column(c).take(pa.array(row)) for c in ("first", "copies", "dim", "vector")]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(cell.astype(np.int32)), pa.array(home[row] == cell)],
                    names=["first", "copies", "dim", "vector", "cell", "home"],
                )

    placed = stored(
        groups.select("first", "copies", "dim", "vector").mapInArrow(
            dealt, "first long, copies long, dim int, vector array<double>, cell int, home boolean"
        )
    )
    sizes = placed.groupBy("dim", "cell").agg(
        F.ceil(F.count(F.when(F.col("home"), 1)) / PART).cast("int").alias("own_parts"),
        F.ceil(F.count(F.when(~F.col("home"), 1)) / PART).cast("int").alias("guest_parts"),
    )
    # One row per pivot, of which there are few. The parts of a cell's own vectors come before those of its guests.
    cut = placed.join(F.broadcast(sizes.where("own_parts > 0")), ["dim", "cell"]).withColumn(
        "part",
        F.when(F.col("home"), F.pmod(F.xxhash64("first"), F.col("own_parts")))
        .otherwise(F.col("own_parts") + F.pmod(F.xxhash64("first"), F.col("guest_parts")))
        .cast("int"),
    )
    # Task i, j compares part i, which holds own vectors, with part j, which is the same or a later one.
    later = F.sequence("part", F.col("own_parts") + F.col("guest_parts") - 1)
    earlier = F.sequence(F.lit(0), F.least("part", "own_parts") - 1)
    keys, columns = ["dim", "cell", "i", "j"], ["first", "copies", "vector"]
    left = cut.where("home").withColumn("i", F.col("part")).withColumn("j", F.explode(later))
    right = cut.where("part > 0").withColumn("j", F.col("part")).withColumn("i", F.explode(earlier))
    both = left.select(*keys, *columns, F.lit(True).alias("left")).union(right.select(*keys, *columns, F.lit(False)))

    def linked(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        left = rows.column("left")
        others = None if key[2] == key[3] else rows.filter(pc.invert(left))
        return _links(rows.filter(left), others, cosine)

    return both.groupBy(*keys).applyInArrow(linked, "first long, other long, links long")


def _links(left: pa.Table, right: pa.Table | None, cosine: float) -> pa.Table:
    """How many rows each vector is linked with on the other side, and links that connect them.

    Without ``right``, the vectors of ``left`` are compared with each other. Single precision finds
    the vectors that may have a link, whose cosines are then computed in double precision.
    """
    rows = left if right is None else pa.concat_tables([left, right])
    ids, copies = rows.column("first").to_numpy(), rows.column("copies").to_numpy().astype(np.float64)
    unit = _unit(matrix(rows.column("vector")))
    rough, slack = unit.astype(np.float32), (unit.shape[1] + 4) * 2.0**-23  # twice the largest rounding error
    local, counts = LocalComponents(len(ids)), np.zeros(len(ids))
    for at in range(0, len(left), 512):
        block = np.arange(at, min(at + 512, len(left)))
        after = at if right is None else len(left)
        dots = rough[block] @ rough[after:].T
        if right is None:
            dots[np.tril_indices(len(block))] = -1  # each pair once, and no vector with itself
        busy = block[dots.max(axis=1, initial=-1) >= cosine - slack]
        near = unit[busy] @ unit[after:].T >= cosine
        if right is None:
            near &= np.arange(after, len(ids)) > busy[:, None]
        counts[busy] += near @ copies[after:]
        counts[after:] += copies[busy] @ near
        a, b = np.nonzero(near & (local.label[busy][:, None] != local.label[after:]))
        local.merge(busy[a], after + b)
    counted, joined = np.flatnonzero(counts), np.flatnonzero(local.label != np.arange(len(ids)))
    return pa.table(
        {
            "first": pa.array(np.concatenate([ids[counted], ids[joined]])),
            "other": pa.chunked_array([pa.nulls(len(counted), pa.int64()), pa.array(ids[local.label[joined]])]),
            "links": pa.chunked_array([pa.array(counts[counted].astype(np.int64)), pa.nulls(len(joined), pa.int64())]),
        }
    )
