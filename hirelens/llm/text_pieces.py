"""Encoding of whole texts by way of their distinct pieces, for byte-level tokenizers."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: How byte-level tokenizers cut a text into words, which merges never cross.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Pieces after which a task forgets those that its current texts don't have.
REMEMBERED = 500_000

#: A space between white space, where a cut would divide a word.
_INSIDE_A_RUN = re.compile(r"\s \s|\s \Z")


class PieceEncoder:
    """Encodes texts with ``encode_pieces``, each distinct piece once for as long as it is remembered.

    ``encode_pieces`` gives each piece's ids as the bytes of 32-bit integers.

    No word begins before a space and ends after it unless it is all white space, so a text may
    be cut before its spaces. ``added`` are strings that stand for one id wherever they occur.
    """

    def __init__(
        self,
        encode_pieces: Callable[[list[str]], Sequence[bytes]],
        added: Mapping[str, int],
        remembered: int = REMEMBERED,
    ):
        self._remembered = remembered
        self._encode_pieces = encode_pieces
        self._added = {text: np.int32(i).tobytes() for text, i in added.items()}
        self._any_added = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or r"(?!)")
        self._plain: dict[str, bytes] = dict(self._added)
        self._spaced: dict[str, bytes] = {}

    def _odd(self, text: str) -> bool:
        """Whether ``text`` has added strings or cuts that would divide a word."""
        return bool(self._added and self._any_added.search(text) or _INSIDE_A_RUN.search(text))

    def _words(self, text: str) -> list[str]:
        """The words of ``text``, and its added strings as words of their own."""
        words, at = [], 0
        for found in self._any_added.finditer(text):
            words += [*WORDS.findall(text[at : found.start()]), found.group()]
            at = found.end()
        return words + WORDS.findall(text[at:])

    def _remember(self, plain: set[str], spaced: set[str]) -> None:
        """Encode the pieces that aren't known: some as they are, the others after a space."""
        if len(self._plain) + len(self._spaced) > self._remembered:
            self._plain = self._added | {p: self._plain[p] for p in plain if p in self._plain}
            self._spaced = {p: self._spaced[p] for p in spaced if p in self._spaced}
        new, new_spaced = list(plain.difference(self._plain)), list(spaced.difference(self._spaced))
        ids = self._encode_pieces(new + [f" {p}" for p in new_spaced])
        self._plain.update(zip(new, ids))
        self._spaced.update(zip(new_spaced, ids[len(new) :]))

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """The ids of each text.

        Arrow cuts the texts at their spaces and numbers the distinct pieces, so that Python
        handles each piece once; the ids are then put in order in numpy.
        """
        odd = {i: self._words(text) for i, text in enumerate(texts) if self._odd(text)}
        cut = pc.split_pattern(pa.array(["" if i in odd else text for i, text in enumerate(texts)], pa.string()), " ")
        pieces = cut.values.dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        place, bounds = pieces.indices.to_numpy().astype(np.int64), cut.offsets.to_numpy()
        first = [distinct[i] for i in place[bounds[:-1]]]
        self._remember(set(first).union(*odd.values()), set(distinct))

        known = [*map(self._spaced.__getitem__, distinct), *map(self._plain.__getitem__, first)]
        place[bounds[:-1]] = len(distinct) + np.arange(len(first))
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        starts, used = (np.cumsum(sizes) - sizes)[place], sizes[place]
        ends = np.cumsum(used)
        order = np.repeat(starts - ends + used, used) + np.arange(used.sum())
        ids = np.frombuffer(b"".join(known), dtype=np.int32)[order]
        found = np.split(ids, ends[bounds[1:-1] - 1]) if len(texts) else []
        for i, words in odd.items():
            found[i] = np.frombuffer(b"".join(map(self._plain.__getitem__, words)), dtype=np.int32)
        return found
