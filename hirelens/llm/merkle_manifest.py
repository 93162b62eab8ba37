"""A Merkle manifest of a table: a digest for each row and a proof that leads from it to one root."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.batches import stored

#: Nodes that one parent digests, and rows that may meet at one key when paths are joined.
FAN, MEET = 8, 64

#: The tree over the subroots. Names of the groups' own trees start with another character.
_TOP = "*"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of values written one after another: ``-`` for null, else byte count, ``:`` and value."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and a ``proof`` from :func:`prove` lead to."""
    return F.aggregate(proof, leaf, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def prove(table: DataFrame, leaf: Column, group: str, order: str, keep: Sequence[str] = ()) -> DataFrame:
    """``leaf, subroot, root, proof`` and the columns ``keep`` for every row of ``table``.

    The rows of each value of ``group`` (null is one) are the leaves of a tree, ascending by
    ``order``, null first; equal ones ascend by digest. While a tree has several nodes, every
    ``FAN`` consecutive ones become the digest of their digests; the last is the ``subroot``. The
    subroots, ascending by group, give the ``root`` in the same way. ``proof`` holds a step for each
    level from the leaf up: the siblings' digests ``before`` and ``after`` the own node. An empty
    table has no rows and no root; a lone row is its own root and has an empty proof.

    Proofs are found by pointer jumping. Every node starts with its parent and the step to it.
    Each round joins the nodes with the ancestors they point to and appends these ancestors' steps,
    so the distance doubles until all point past the root. Leaves with the same parent share
    all further steps, so they take part as one row and are told apart at the end.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    leaves = _numbered(table.select(tree.alias("tree"), F.struct(F.col(order), leaf.alias("digest")).alias("place"), F.struct(*keep).alias("kept")))
    runs = stored(
        leaves.groupBy("tree", F.floor(F.col("at") / FAN).alias("at")).agg(
            F.max("width").alias("leaves"),
            F.sort_array(F.collect_list(F.struct("at", F.col("place.digest").alias("digest"), "kept"))).alias("run"),
        )
    )
    widest = runs.agg(F.max("leaves")).first()[0]
    if widest is None:
        return _leaves(runs.select("*", F.lit("").alias("subroot"), F.lit("").alias("root"), F.array(_step(F.lit(""), F.lit(""))).alias("path")), keep)
    own = F.when(F.col("leaves") == 1, F.col("run")[0]["digest"]).otherwise(_joined_digest(F.col("run")))
    nodes = runs.select(
        "tree", "at", F.ceil(F.col("leaves") / FAN).alias("width"), _name(F.lit(0)).alias("node"), own.alias("digest"), F.lit(0).alias("height")
    )
    links, subroots, levels = _climb(nodes, -(-widest // FAN), 0)
    subroots = _numbered(subroots.select(F.lit(_TOP).alias("tree"), F.struct("tree").alias("place"), "node", "digest", "height"))
    more, top, levels = _climb(subroots, subroots.count(), levels)
    paths = links.unionByName(more).join(subroots.select("node", F.col("digest").alias("subroot")), "node", "left")
    root = top.select("node", F.lit(None).cast("string").alias("up"), "height", F.array().cast(_STEPS).alias("path"), F.col("digest").alias("root"))
    root = root.join(subroots.select("node", F.col("digest").alias("subroot")), "node", "left")
    paths = _jump(stored(paths.withColumn("root", F.lit(None).cast("string")).unionByName(root)), levels)
    return _leaves(runs.withColumn("node", _name(F.lit(0))).join(paths, "node"), keep)


_STEPS = "array<struct<before:string,after:string>>"


def _step(before: Column, after: Column) -> Column:
    return F.struct(before.alias("before"), after.alias("after"))


def _name(level: Column) -> Column:
    return F.concat_ws("/", "tree", level.cast("string"), F.col("at").cast("string"))


def _joined_digest(nodes: Column) -> Column:
    return F.sha2(F.array_join(nodes["digest"], ""), 256)


def _siblings(nodes: Column, at: Column) -> Column:
    """The digests before and after place ``at`` of ``nodes``."""
    digests = nodes["digest"]
    return _step(F.array_join(F.slice(digests, F.lit(1), at), ""), F.array_join(F.slice(digests, at + 2, F.lit(FAN)), ""))


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with their number ``at`` in their ``tree``, by ``place``, and the tree's ``width``.

    The rows are sorted in ranges, so a tree with most of them spreads over many tasks.
    """
    ranges = rows.repartitionByRange("tree", "place").sortWithinPartitions("tree", "place")
    ranges = stored(ranges.withColumn("seq", F.monotonically_increasing_id()))
    part = F.shiftright("seq", 33).alias("part")
    pieces = ranges.groupBy("tree", part).agg(F.min("seq").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    before = F.sum("n").over(whole.orderBy("part")) - F.col("n")
    pieces = pieces.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("width"))
    numbered = ranges.withColumn("part", part).join(pieces, ["tree", "part"])
    return numbered.withColumn("at", F.col("seq") + F.col("shift")).drop("seq", "part", "shift")


def _climb(nodes: DataFrame, widest: int, level: int) -> tuple[DataFrame, DataFrame, int]:
    """Links from all ``nodes`` of trees up to their roots, these roots, and the level reached."""
    links, roots = [], [nodes.where("width = 1")]
    while widest > 1:
        level += 1
        parents = stored(
            nodes.where("width > 1")
            .groupBy("tree", F.floor(F.col("at") / FAN).alias("at"))
            .agg(F.max("width").alias("below"), F.sort_array(F.collect_list(F.struct("at", "node", "digest", "height"))).alias("nodes"))
            .withColumn("node", _name(F.lit(level)))
        )
        child = parents.select(F.col("node").alias("up"), "nodes", F.posexplode("nodes").alias("place", "child"))
        links.append(child.select("child.node", "up", "child.height", F.array(_siblings(F.col("nodes"), F.col("place"))).alias("path")))
        nodes = parents.select(
            "tree", "at", F.ceil(F.col("below") / FAN).alias("width"), "node",
            _joined_digest(F.col("nodes")).alias("digest"), (F.array_max(F.col("nodes")["height"]) + 1).alias("height"),
        )
        roots.append(nodes.where("width = 1"))
        widest = -(-widest // FAN)
    none = nodes.select("node", F.col("node").alias("up"), "height", F.array().cast(_STEPS).alias("path")).where("false")
    return _union([none, *links]), _union([r.select("tree", "node", "digest", "height") for r in roots]), level


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def _jump(paths: DataFrame, levels: int) -> DataFrame:
    """``node, path, subroot, root`` of the lowest nodes, with the whole path to the root.

    Up to FAN ** distance nodes point to one ancestor. Ancestors with more than MEET such nodes
    are copied, and each copy meets its share of them; so few are that high that the copies stay
    fewer than the nodes.
    """
    distance = 1
    while distance <= levels:
        copies = max(1, FAN**distance // MEET)
        higher = paths.where(F.col("height") >= distance).select(
            F.col("node").alias("up"), F.col("up").alias("next"), F.col("path").alias("further"),
            F.col("subroot").alias("_subroot"), F.col("root").alias("_root"), F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"),
        )
        distance *= 2
        asking = paths if distance <= levels else paths.where("height = 0")
        paths = stored(
            asking.withColumn("copy", F.pmod(F.xxhash64("node"), F.lit(copies)).cast("int"))
            .join(higher, ["up", "copy"], "left")
            .select(
                "node", F.col("next").alias("up"), "height", F.concat("path", F.coalesce("further", F.array().cast(_STEPS))).alias("path"),
                F.coalesce("subroot", "_subroot").alias("subroot"), F.coalesce("root", "_root").alias("root"),
            )
        )
    return paths.where("height = 0").select("node", "path", "subroot", "root")


def _leaves(runs: DataFrame, keep: Sequence[str]) -> DataFrame:
    each = runs.select("run", "leaves", "path", "subroot", "root", F.posexplode("run").alias("place", "one"))
    first = F.when(F.col("leaves") > 1, F.array(_siblings(F.col("run"), F.col("place")))).otherwise(F.array().cast(_STEPS))
    return each.select(*[F.col("one.kept")[c].alias(c) for c in keep], F.col("one.digest").alias("leaf"), "subroot", "root", F.concat(first, "path").alias("proof"))
