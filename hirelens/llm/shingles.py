"""Sets of word shingles, hashed in numpy over many texts at once."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np

#: Words per shingle.
WIDTH = 5
#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b" \t\n\v\f\r"

#: Bytes hashed at a time, up to the next space; the tables of powers are twice as long.
_PIECE = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + SPACES, b"abcdefghijklmnopqrstuvwxyz" + b" " * len(SPACES))
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values scattered over the whole range, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    up = np.full(n, _BASE, dtype=np.uint64)
    down = np.full(n, pow(_BASE, -1, 2**64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def _words_of(piece: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The start and the hash of each word of ``piece``, whose white space is all spaces."""
    data = np.frombuffer(b" " + piece + b" ", dtype=np.uint8)
    edges = np.flatnonzero(np.diff(data == 32))
    starts, ends = edges[::2], edges[1::2]
    size = 1 << max(19, len(piece).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(piece) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data[1:-1]] * up[: len(piece)], out=sums[1:])
    return starts, mixed((sums[ends] - sums[starts]) * down[starts])


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and where each text's words begin and end.

    A to Z count as a to z. The second array has one entry more than ``texts``.
    """
    flat = b" ".join(texts).translate(_FOLD)
    starts, hashes, at = [], [], 0
    while at < len(flat):
        stop = len(flat) if len(flat) - at <= _PIECE else flat.find(b" ", at + _PIECE)
        stop = len(flat) if stop < 0 else stop
        start, found = _words_of(flat[at:stop])
        starts.append(start + at)
        hashes.append(found)
        at = stop
    begins = np.cumsum([0, *[len(t) + 1 for t in texts]])
    if not starts:
        return np.empty(0, dtype=np.uint64), np.zeros(len(begins), dtype=np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), begins)


def shingle_sets(texts: Sequence[bytes], width: int = WIDTH) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer than ``width`` words has its whole word sequence as its one shingle, and
    a text without words has none.
    """
    words, begins = word_hashes(texts)
    runs = np.zeros(max(len(words) - width + 1, 0), dtype=np.uint64)
    for k in range(width):
        runs = mixed(runs + words[k : k + len(runs)] + np.uint64(k + 1))
    sets = []
    for begin, end in zip(begins[:-1].tolist(), begins[1:].tolist()):
        if end - begin >= width:
            sets.append(np.unique(runs[begin : end - width + 1]))
        elif end > begin:
            whole = np.full(1, end - begin + 1000, dtype=np.uint64)
            for word in words[begin:end]:
                whole = mixed(whole + word)
            sets.append(whole)
        else:
            sets.append(words[:0])
    return sets
