"""Byte-level byte-pair encoding in numpy: merge rounds over many words at once, and back.

Vocabulary, merges and added tokens come from a tokenizer file in JSON; nothing is trained.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.batches import by_bytes, list_array
from hirelens.llm.text_pieces import WORDS, PieceEncoder

_NEVER = np.iinfo(np.int64).max


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable characters of Latin-1 stand for themselves, the other bytes, in order, for the
    characters from U+0100 on.
    """
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def require_byte_level(tokenizer: dict) -> None:
    """Raise an error unless the tokenizer is byte-level BPE that takes texts as they are."""
    if tokenizer["model"]["type"] != "BPE" or (tokenizer.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
        raise ValueError("not a byte-level BPE tokenizer")
    if tokenizer.get("normalizer") or tokenizer["pre_tokenizer"].get("add_prefix_space"):
        raise ValueError("normalizers and added spaces aren't supported")


class BytePairCodec:
    """Encodes and decodes as a byte-level BPE tokenizer file says."""

    def __init__(self, tokenizer: dict):
        require_byte_level(tokenizer)
        model = tokenizer["model"]
        characters, vocabulary = byte_characters(), model["vocab"]
        self.added = {t["content"]: t["id"] for t in tokenizer.get("added_tokens", [])}
        self.size = 1 + max([*vocabulary.values(), *self.added.values()])
        self.pieces = [b""] * self.size
        for token, i in vocabulary.items():
            self.pieces[i] = bytes(characters[c] for c in token)
        for token, i in self.added.items():
            self.pieces[i] = token.encode()
        self.byte_ids = np.zeros(256, dtype=np.int64)
        for character, byte in characters.items():
            self.byte_ids[byte] = vocabulary.get(character, 0)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges], dtype=np.int64)
        by_key = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[by_key], by_key
        self.merged = np.array([vocabulary[a + b] for a, b in merges], dtype=np.int64)

    @classmethod
    def from_file(cls, path: str) -> BytePairCodec:
        with open(path, encoding="utf-8") as file:
            return cls(json.load(file))

    def _ranks(self, ids: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The rank of the merge of each symbol at ``at`` with the next one, if there is such a merge."""
        ranks = np.full(len(at), _NEVER)
        inside = np.flatnonzero(at < len(ids) - 1)
        inside = inside[word[at[inside]] == word[at[inside] + 1]]
        if len(inside) and len(self.pair_keys):
            keys = ids[at[inside]] * self.size + ids[at[inside] + 1]
            place = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            known = self.pair_keys[place] == keys
            ranks[inside[known]] = self.pair_ranks[place[known]]
        return ranks

    def merge_words(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and where each word's ids end.

        The symbols of all words lie in one array. In each round every word merges the pair of
        lowest rank that it has, wherever it occurs; words without any more merges leave.
        """
        ids = self.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        ranks = self._ranks(ids, word, np.arange(len(ids)))
        done_ids, done_words = [ids[:0]], [word[:0]]
        while len(ids):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.minimum.reduceat(ranks, starts)
            per_symbol = np.repeat(lowest, np.diff(starts, append=len(ids)))
            over = per_symbol == _NEVER
            if over.any():
                done_ids.append(ids[over])
                done_words.append(word[over])
                ids, word, ranks, per_symbol = ids[~over], word[~over], ranks[~over], per_symbol[~over]
            at = np.flatnonzero(ranks == per_symbol)
            if len(at) > 1:
                # In a run such as aaaa, whose pairs overlap, every second pair merges.
                fresh = np.diff(at, prepend=-2) != 1
                nth = np.arange(len(at))
                at = at[(nth - np.maximum.accumulate(np.where(fresh, nth, 0))) % 2 == 0]
            ids[at] = self.merged[ranks[at]]
            keep = np.ones(len(ids), dtype=bool)
            keep[at + 1] = False
            merged = at - np.arange(len(at))
            ids, word, ranks = ids[keep], word[keep], ranks[keep]
            ranks[merged] = self._ranks(ids, word, merged)
            before = merged[merged > 0] - 1
            ranks[before] = self._ranks(ids, word, before)
        word = np.concatenate(done_words)
        ids = np.concatenate(done_ids)[np.argsort(word, kind="stable")]
        return ids, np.cumsum(np.bincount(word, minlength=len(words)))

    def encode_pieces(self, pieces: Sequence[str]) -> list[bytes]:
        """The ids of each piece as 32-bit integers; a piece is cut into words first."""
        cut = list(map(WORDS.findall, pieces))
        ids, ends = self.merge_words([word.encode("utf-8", "replace") for words in cut for word in words])
        flat = ids.astype(np.int32).tobytes()
        until = np.concatenate([[0], ends])[np.cumsum([0, *map(len, cut)])] * 4
        return [flat[i:j] for i, j in pairwise(until.tolist())]

    def decode(self, ids: Sequence[int]) -> str:
        """The text of ``ids``; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


def encode(docs: DataFrame, tokenizer_file: str, decoded: bool = False) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs`` (``doc_id, text``); a null text has no ids.

    Ids are those of the tokenizers library without its special tokens, truncation and padding.
    With ``decoded``, a column ``text`` holds what the ids decode to, as ``decode`` gives it.
    """
    codec = docs.sparkSession.sparkContext.broadcast(BytePairCodec.from_file(tokenizer_file))

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(codec.value.encode_pieces, codec.value.added)
        for batch in by_bytes(batches, "text"):
            ids = encoder.encode([t or "" for t in batch.column("text").to_pylist()])
            columns = {"doc_id": batch.column("doc_id"), "ids": list_array(ids, pa.int32())}
            if decoded:
                columns["text"] = pa.array([codec.value.decode(i.tolist()) for i in ids], pa.string())
            yield pa.RecordBatch.from_arrays([*columns.values()], names=[*columns])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(encoded, "doc_id long, ids array<int>" + ", text string" * decoded)


def decode(tokens: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, ids, text`` for every row of ``tokens`` (``doc_id, ids``); null ids give an empty text."""
    codec = tokens.sparkSession.sparkContext.broadcast(BytePairCodec.from_file(tokenizer_file))

    def decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [codec.value.decode(i or ()) for i in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, ids array<int>, text string")
