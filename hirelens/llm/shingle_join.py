"""Near copies among documents: an exact join on the Jaccard similarity of word shingles."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.batches import by_bytes, list_array, stored
from hirelens.llm.components import connected_components
from hirelens.llm.shingles import shingle_sets
from hirelens.llm.signature_tree import components

#: Smallest shingle hashes kept of each document, and how many of them two linked documents
#: share. A document of up to SKETCH shingles is kept whole. For longer ones the hashes are a
#: random draw of the shingles of both documents, of which at least three in four are shared:
#: fewer than SHARED out of SKETCH come up with a chance below 10**-13, which is rarer than a
#: clash of two 64-bit hashes among a few million shingles.
SKETCH, SHARED = 64, 20
#: Shingles that one task compares with each other.
TASK_SHINGLES = 1_000_000


def near_copies(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    Two documents are linked when the Jaccard similarity of their sets of 5-word shingles is
    ``percent`` (75 or more) or higher; ``component_id`` is the smallest id reachable by links.
    Texts with fewer words count as one shingle; null texts and texts without words have no
    shingle and no link. Rows with the same id count as one document, and if their texts
    differ, one of them is compared. A null id is returned with a null component. Other columns
    of ``docs`` aren't read.

    1. Equal sets are joined by their digest, and one document stands for them from then on.
    2. The others share rare shingles with a partner or have none: of the smallest hashes of
       each document, those that no other one has are dropped, and so are the commonest that
       two linked documents can do without. What is left puts documents into cells.
    3. Each cell is joined by a signature tree. Small cells share a task; large ones are cut
       into parts, all of which hold one common document, so that a large group of near copies
       is connected at once. Then only documents outside the main group of their cell are
       still compared with all its parts.
    """
    if not 75 <= percent <= 100:
        raise ValueError("percent must be from 75 to 100")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stored(docs.mapInArrow(_sketches, "doc_id long, n_shingles long, digest binary, hashes array<long>"))
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    first = filled.groupBy("digest").agg(F.min(F.struct("doc_id", "n_shingles", "hashes")).alias("first"))
    copies = filled.join(first.select("digest", F.col("first.doc_id").alias("b")), "digest").select(
        F.col("doc_id").alias("a"), "b"
    )
    originals = first.select("first.*")
    members = stored(_cells(originals, percent).join(originals.select("doc_id", "n_shingles"), "doc_id"))
    links = copies.union(_links(docs, members, percent))
    found = connected_components(links)
    return sketches.join(found, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def _sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_bytes(batches, "text"):
        sets = shingle_sets(_texts(batch))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                list_array([s[:SKETCH].view(np.int64) for s in sets], pa.int64()),
            ],
            names=["doc_id", "n_shingles", "digest", "hashes"],
        )


def _texts(rows: pa.RecordBatch | pa.Table) -> list[bytes]:
    return [t or b"" for t in rows.column("text").cast(pa.binary()).to_pylist()]


def _cells(originals: DataFrame, percent: int) -> DataFrame:
    """``doc_id, cell`` of the documents that may have a partner; partners are in the same cell.

    In any order of the hashes, two documents that share ``needed`` of theirs also share one
    that is not among the last ``needed - 1`` of either. The order is from rare to common.
    """
    needed = F.least(F.lit(SHARED), F.ceil(F.col("n_shingles") * percent / 100)).cast("int")
    keys = originals.select("doc_id", needed.alias("needed"), F.explode("hashes").alias("key"))
    common = keys.groupBy("key").agg(F.count("*").alias("docs")).where("docs > 1")
    ordered = (
        keys.join(common, "key")
        .groupBy("doc_id", "needed")
        .agg(F.sort_array(F.collect_list(F.struct("docs", "key"))).alias("held"))
        .where(F.size("held") >= F.col("needed"))
    )
    probes = stored(
        ordered.select("doc_id", F.explode(F.expr("slice(held, 1, size(held) - needed + 1)")).alias("k")).select(
            "doc_id", "k.key"
        )
    )
    least = probes.groupBy("key").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    found = connected_components(probes.join(least, "key").select(F.col("doc_id").alias("a"), "b"))
    return found.select(F.col("node").alias("doc_id"), F.col("component").alias("cell"))


def _part(of: Column) -> Column:
    """A document's part out of ``of``."""
    return F.pmod(F.xxhash64("doc_id"), of).cast("int")


def _parts(shingles: Column) -> Column:
    return F.ceil(shingles / TASK_SHINGLES).cast("int")


def _links(docs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links that connect all similar documents of each cell (``a, b``)."""
    cells = members.groupBy("cell").agg(F.sum("n_shingles").alias("shingles"))
    small = cells.where(F.col("shingles") <= TASK_SHINGLES).agg(F.sum("shingles")).first()[0] or 0
    tasks = 1 + 2 * small // TASK_SHINGLES
    dealt = members.join(cells.select("cell", _parts(F.col("shingles")).alias("parts")), "cell")
    together = dealt.where("parts = 1").select(
        "doc_id", "cell", F.pmod(F.xxhash64("cell"), F.lit(tasks)).alias("task"), F.lit(0).alias("i"), F.lit(0).alias("j")
    )
    large = stored(dealt.where("parts > 1").withColumn("part", _part(F.col("parts"))))
    # The document that names a cell is in each of its parts.
    everywhere = F.when(F.col("doc_id") == F.col("cell"), F.sequence(F.lit(0), F.col("parts") - 1))
    cut = large.select(
        "doc_id", "cell", F.col("cell").alias("task"), F.lit(-1).alias("i"), F.explode(F.coalesce(everywhere, F.array("part"))).alias("j")
    )
    links = stored(_compared(docs, together.union(cut).withColumn("label", F.col("doc_id")), percent))
    if large.isEmpty():
        return links

    known = connected_components(links)
    labelled = large.join(known, F.col("doc_id") == F.col("node"), "left").withColumn(
        "label", F.coalesce("component", "doc_id")
    )
    sizes = labelled.groupBy("cell", "label").agg(F.sum("n_shingles").alias("shingles"))
    main = sizes.groupBy("cell").agg(
        F.max(F.struct("shingles", "label")).alias("main"), F.sum("shingles").alias("shingles")
    )
    open_cells = main.where(F.col("shingles") > F.col("main.shingles")).select(
        "cell", F.col("main.label").alias("main"), _parts(F.col("shingles") - F.col("main.shingles")).alias("rest_parts")
    )
    rest = stored(labelled.join(open_cells, "cell"))
    apart = rest.where("label != main").select(
        "doc_id", "cell", F.col("cell").alias("task"), _part(F.col("rest_parts")).alias("i"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("j"), "label"
    )
    every = rest.select(
        "doc_id", "cell", F.col("cell").alias("task"), F.explode(F.sequence(F.lit(0), F.col("rest_parts") - 1)).alias("i"), F.col("part").alias("j"), "label"
    )
    return links.union(_compared(docs, apart.union(every).distinct(), percent))


def _compared(docs: DataFrame, dealt: DataFrame, percent: int) -> DataFrame:
    """Links among the documents dealt to each ``task, i, j``; equal labels are connected already."""

    def linked(rows: pa.Table) -> pa.Table:
        ids, cells, labels = (rows.column(c).to_numpy() for c in ("doc_id", "cell", "label"))
        other = ids[components(shingle_sets(_texts(rows)), cells, percent, labels)]
        return pa.table({"a": ids[other != ids], "b": other[other != ids]})

    rows = docs.join(dealt, "doc_id").select("task", "i", "j", "doc_id", "cell", "label", "text")
    return rows.groupBy("task", "i", "j").applyInArrow(linked, "a long, b long")
