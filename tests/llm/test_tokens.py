"""Token ids against the tokenizers library, and what files and decoding give back."""

from __future__ import annotations

import json
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from hirelens.llm import byte_pairs, token_files


def test_ids_and_texts_equal_the_library(odd_docs, tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    found = byte_pairs.decode(byte_pairs.encode(odd_docs, tokenizer_file), tokenizer_file).collect()
    expected = sorted((r.doc_id, library.encode(r.text or "", add_special_tokens=False).ids, r.text or "") for r in odd_docs.collect())
    assert sorted((r.doc_id, r.ids, r.text) for r in found) == expected
    assert byte_pairs.encode(odd_docs.limit(0), tokenizer_file).collect() == []


def test_packed_ids_come_back():
    rng = np.random.default_rng(1)
    for ids in (np.zeros(0, int), np.zeros(5, int), np.arange(70_000), rng.zipf(1.3, 9_999) % 50_000):
        assert np.array_equal(token_files.unpack(len(ids), *token_files.pack(ids.astype(np.int32))), ids)


def test_files_hold_all_documents_in_order(spark, odd_docs, tokenizer_file, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 50)
    folder = os.path.join(scratch, "tokens")
    token_files.write_token_files(odd_docs, tokenizer_file, folder)
    library, start = Tokenizer.from_file(tokenizer_file), 0
    found = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: (r.start, r.doc_id))
    for row, doc in zip(found, sorted(odd_docs.collect(), key=lambda r: r.doc_id), strict=True):
        ids = [*library.encode(doc.text or "", add_special_tokens=False).ids, token_files.END]
        assert (row.doc_id, row.start, row.n_tokens) == (doc.doc_id, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


@pytest.mark.parametrize("change", [{"normalizer": {"type": "NFC"}}, {"pre_tokenizer": None}])
def test_tokenizers_that_alter_texts_are_refused(odd_docs, tokenizer_file, scratch, change):
    with open(tokenizer_file, encoding="utf-8") as file:
        altered = json.load(file) | change
    path = os.path.join(scratch, "altered.json")
    with open(path, "w", encoding="utf-8") as file:
        json.dump(altered, file)
    with pytest.raises(ValueError):
        token_files.write_token_files(odd_docs, path, os.path.join(scratch, "ids"))
    with pytest.raises(ValueError):
        byte_pairs.encode(odd_docs, path)
