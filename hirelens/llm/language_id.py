"""Language identification with a small convolutional network over bytes, in numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from hirelens.llm.batches import by_bytes

#: Bytes of one window; texts are cut into windows, the last of which is filled up with zeros.
WINDOW = 256
#: Filter widths and filters of each width. The window is a multiple of the widest filter.
WIDTHS, FILTERS, EMBEDDING = (2, 3, 4), 8, 8
#: The answer for texts without a letter, or when no language was learned.
UNKNOWN = "und"
#: Labelled snippets that the network is trained on, for each language at most.
SNIPPETS = 1_000

_WIDEST = max(WIDTHS)
_LETTER = regex.compile(r"\p{L}")
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def windows_of(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of ``texts`` as rows of bytes, and how many each text has (one at least)."""
    encoded = [text.encode("utf-8", "replace").translate(_LOWER) for text in texts]
    counts = np.array([max(1, -(-len(e) // WINDOW)) for e in encoded])
    flat = b"".join(e.ljust(n * WINDOW, b"\0") for e, n in zip(encoded, counts.tolist()))
    return np.frombuffer(flat, dtype=np.uint8).reshape(-1, WINDOW), counts


class ByteConvNet:
    """Byte embeddings, filters of several widths, the maximum of each filter, and a softmax."""

    def __init__(self, languages: Sequence[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = list(languages)
        n = FILTERS * len(WIDTHS)
        # Filters narrower than the widest see zeros in the places beyond their width.
        self.mask = np.repeat(np.arange(_WIDEST)[:, None] < np.repeat(WIDTHS, FILTERS), EMBEDDING, axis=0)
        self.weights = {
            "embedding": rng.normal(0, 0.5, (256, EMBEDDING)),
            "filters": rng.normal(0, 0.3, (_WIDEST * EMBEDDING, n)) * self.mask,
            "bias": np.zeros(n),
            "output": rng.normal(0, 0.3, (n, len(self.languages))),
            "base": np.zeros(len(self.languages)),
        }
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _peaks(self, windows: np.ndarray) -> np.ndarray:
        """The maximum of each filter over each window.

        Filter positions that are a multiple of the widest filter apart don't overlap, so each
        offset is one matrix product over the embedded bytes as they lie in memory.
        """
        embedded = self.weights["embedding"][np.append(windows.ravel(), np.zeros(_WIDEST, np.uint8))]
        peaks = None
        for offset in range(_WIDEST):
            rows = embedded[offset : offset + windows.size].reshape(-1, _WIDEST * EMBEDDING)
            values = (rows @ self.weights["filters"]).reshape(len(windows), WINDOW // _WIDEST, -1)
            best = values[:, : -1 if offset else None].max(axis=1)  # the last one would cross into the next window
            peaks = best if peaks is None else np.maximum(peaks, best)
        return np.maximum(peaks + self.weights["bias"], 0)

    def _softmax(self, peaks: np.ndarray) -> np.ndarray:
        scores = peaks @ self.weights["output"] + self.weights["base"]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray, step: int = 1024) -> np.ndarray:
        """The probability of each language for each window."""
        parts = [self._softmax(self._peaks(windows[i : i + step])) for i in range(0, len(windows), step)]
        return np.concatenate(parts)

    def train(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.01) -> None:
        """Minimise cross-entropy with Adam; ``labels`` are positions in ``languages``."""
        rng = np.random.default_rng(1)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for at in range(0, len(order), batch):
                rows = order[at : at + batch]
                step += 1
                for name, slope in self._slopes(windows[rows], labels[rows]).items():
                    first[name] += 0.1 * (slope - first[name])
                    second[name] += 0.001 * (slope**2 - second[name])
                    move = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8)
                    self.weights[name] -= (rate * move).astype(np.float32)

    def _slopes(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, n = self.weights, len(windows)
        grams = np.lib.stride_tricks.sliding_window_view(windows, _WIDEST, axis=1)
        values = w["embedding"][grams].reshape(n, grams.shape[1], -1) @ w["filters"]
        place = values.argmax(axis=1)
        peaks = np.take_along_axis(values, place[:, None], axis=1)[:, 0] + w["bias"]
        active = np.maximum(peaks, 0)
        error = self._softmax(active)
        error[np.arange(n), labels] -= 1
        error /= n
        back = (error @ w["output"].T) * (peaks > 0)
        chosen = grams[np.arange(n)[:, None], place]  # the bytes under each filter's maximum
        inputs = w["embedding"][chosen].reshape(n, back.shape[1], -1)
        into = (back[:, :, None] * w["filters"].T).reshape(-1, EMBEDDING)
        embedding = np.zeros_like(w["embedding"])
        np.add.at(embedding, chosen.ravel(), into)
        return {
            "embedding": embedding,
            "filters": np.einsum("nf,nfk->kf", back, inputs) * self.mask,
            "bias": back.sum(axis=0),
            "output": active.T @ error,
            "base": error.sum(axis=0),
        }


def train_language_model(examples: DataFrame, snippets: int = SNIPPETS) -> ByteConvNet:
    """A network trained on ``examples`` (``text, lang``); rows with a null or empty one are left out.

    It learns from up to ``snippets`` snippets of each language, each from another text. They
    are drawn by a hash of the text, so the same table gives the same network.
    """
    text = F.col("text").cast("string")
    usable = examples.where(text.rlike(r"\p{L}") & F.col("lang").isNotNull()).select("lang", text.alias("text"))
    draw = F.xxhash64("text")
    begin = 1 + F.pmod(draw, F.greatest(F.length("text") - WINDOW, F.lit(1)))
    drawn = usable.select(
        F.col("lang").cast("string").alias("lang"), draw.alias("draw"), F.pmod(draw, F.lit(snippets)).alias("slot"),
        F.substr("text", begin.cast("int"), F.lit(WINDOW)).alias("snippet"),
    )
    rows = drawn.groupBy("lang", "slot").agg(F.min(F.struct("draw", "snippet")).alias("one")).select("lang", "one.snippet").collect()
    rows = sorted(rows, key=lambda r: (r.lang, r.snippet))
    network = ByteConvNet(sorted({r.lang for r in rows}))
    if rows:
        windows, counts = windows_of([r.snippet for r in rows])
        labels = np.array([network.languages.index(r.lang) for r in rows])
        network.train(windows[np.cumsum(counts) - counts], labels)
    return network


def identify_languages(docs: DataFrame, network: ByteConvNet) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the language of the whole ``text`` and its probability.

    The probabilities of all windows of a text are averaged. Null texts and texts without a
    letter get ``und`` and 0. Columns of ``docs`` with those two names are replaced.
    """
    docs = docs.drop("lang_pred", "score").withColumn("text", F.col("text").cast("string"))
    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    model = docs.sparkSession.sparkContext.broadcast(network)

    def identified(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = model.value
        for batch in by_bytes(batches, "text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            languages, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
            known = np.flatnonzero([bool(network.languages) and _LETTER.search(t) is not None for t in texts])
            if len(known):
                windows, counts = windows_of([texts[i] for i in known])
                sums = np.add.reduceat(network.probabilities(windows).astype(np.float64), np.cumsum(counts) - counts)
                means = sums / counts[:, None]
                languages[known] = np.array(network.languages, dtype=object)[means.argmax(axis=1)]
                scores[known] = np.minimum(means.max(axis=1), 1.0)
            columns = [*batch.columns, pa.array(languages, pa.string()), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.mapInArrow(identified, schema)
