"""Token-id files: frequency-ranked ids in a byte-aligned variable-length coding.

A dataset is a Parquet folder with one row per block of whole documents:

* ``file``, ``block``: the order of the blocks; documents ascend by ``doc_id`` throughout;
* ``doc_ids``, ``lengths``: the block's documents and how many ids each has;
* ``ranked``: the block's distinct ids as 32-bit integers, the most frequent first;
* ``control``: two bits per id, four ids to a byte, the lowest bits first: bytes used less one;
* ``data``: the rank of each id in that many bytes, the lowest byte first.

The most frequent 256 ids of a block take one byte each. Integers are little-endian.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hirelens.llm.batches import by_bytes
from hirelens.llm.byte_pairs import byte_characters, require_byte_level
from hirelens.llm.text_pieces import WORDS, PieceEncoder

#: Ids after which a block ends with its current document.
BLOCK_IDS = 1 << 20
#: Pieces of text that a worker process remembers, at about 200 bytes each.
REMEMBERED = 1_000_000
#: The id that ends each document.
END = 0

SCHEMA = (
    "file int, block int, n_ids long, doc_ids array<long>, lengths array<long>, "
    "ranked binary, control binary, data binary"
)
#: For each control byte, the bytes used by its four ids.
WIDTHS = np.array([[1 + (c >> 2 * k & 3) for k in range(4)] for c in range(256)])


def pack(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """``ranked, control, data`` of ``ids``."""
    position, distinct = pd.factorize(ids)
    order = np.argsort(-np.bincount(position), kind="stable")
    rank = np.empty(len(order), dtype=np.uint32)
    rank[order] = np.arange(len(order))
    values = rank[position]
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    four = np.pad(extra, (0, -len(extra) % 4)).reshape(-1, 4)
    control = (four << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4) <= extra[:, None]
    data = values.astype("<u4").view(np.uint8).reshape(-1, 4)[used]
    return distinct[order].astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def unpack(n: int, ranked: bytes, control: bytes, data: bytes) -> np.ndarray:
    """The ``n`` ids that ``pack`` was given."""
    widths = WIDTHS[np.frombuffer(control, dtype=np.uint8)].ravel()[:n]
    starts = np.cumsum(widths) - widths
    flat = np.frombuffer(data + b"\0\0\0", dtype=np.uint8)
    values = np.zeros(n, dtype=np.int64)
    for k in range(4):
        longer = widths > k
        values[longer] |= flat[starts[longer] + k].astype(np.int64) << 8 * k
    return np.frombuffer(ranked, dtype="<u4")[values]


@lru_cache(maxsize=1)
def _library_encoder(tokenizer: str) -> PieceEncoder:
    """An encoder that stays in the worker process, so that later tasks know the pieces of earlier ones."""
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokenizer)
    model, characters = library.model, {byte: character for character, byte in byte_characters().items()}

    def encode_pieces(pieces: list[str]) -> list[bytes]:
        """The ids of each piece, by the library's model: without the library's own cutting of texts, which takes longer."""
        cut = ([word.encode().decode("latin-1").translate(characters) for word in WORDS.findall(piece)] for piece in pieces)
        return [array("i", [token.id for word in words for token in model.tokenize(word)]).tobytes() for words in cut]

    added = {token.content: i for i, token in library.get_added_tokens_decoder().items()}
    return PieceEncoder(encode_pieces, added, REMEMBERED)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str) -> None:
    """Encode ``docs`` (``doc_id, text``) and write them as a new dataset in ``folder``.

    The tokenizers library encodes with the byte-level tokenizer of ``tokenizer_file``. Each
    document ends with id 0; a null text is empty. ``folder`` must not exist yet. Rows with the
    same ``doc_id`` all stay, next to each other.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = file.read()
    require_byte_level(json.loads(content))
    tokenizer = docs.sparkSession.sparkContext.broadcast(content)

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, file = _library_encoder(tokenizer.value), TaskContext.get().partitionId()
        doc_ids, held, size, block = [], [], 0, 0

        def row() -> pa.RecordBatch:
            parts = pack(np.concatenate(held))
            values = [file, block, size, doc_ids, [len(h) for h in held], *parts]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), *[pa.binary()] * 3]
            names = ["file", "block", "n_ids", "doc_ids", "lengths", "ranked", "control", "data"]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names=names)

        for batch in by_bytes(batches, "text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts)):
                doc_ids.append(doc_id)
                held.append(np.append(ids, np.int32(END)))
                size += len(held[-1])
                if size >= BLOCK_IDS:
                    yield row()
                    doc_ids, held, size, block = [], [], 0, block + 1
        if held:
            yield row()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, SCHEMA).write.option("compression", "none").parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in a dataset.

    ``start`` counts the ids of all documents before it; ``ids`` is binary, with 32 bits per id.
    """
    files = spark.read.schema(SCHEMA).parquet(folder)
    # One row per file, then the blocks of each file: no window holds the whole dataset.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = files.groupBy("file").agg(F.sum("n_ids").alias("ids")).select(
        "file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("file_start")
    )
    starts = files.select("file", "block", F.coalesce(F.sum("n_ids").over(within), F.lit(0)).alias("block_start"))
    placed = starts.join(totals, "file").select("file", "block", (F.col("file_start") + F.col("block_start")).alias("start"))

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                ids = unpack(row["n_ids"], row["ranked"], row["control"], row["data"])
                lengths = np.array(row["lengths"])
                ends = np.cumsum(lengths)
                flat = ids.astype("<u4").tobytes()
                parts = [flat[4 * (end - n) : 4 * end] for n, end in zip(lengths.tolist(), ends.tolist())]
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - lengths), pa.array(lengths), pa.array(parts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids"])

    return files.join(placed, ["file", "block"]).mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids binary"
    )
