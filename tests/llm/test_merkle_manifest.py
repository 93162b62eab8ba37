"""Merkle manifests against trees built one node at a time; all rows are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from hirelens.llm import merkle_manifest, queries

_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _digest(*["-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in _COLUMNS])


def _climb(nodes):
    """The root over ``nodes`` and, for each of them, its siblings' digests up to there."""
    siblings, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(places):
            run = place // 8 * 8
            siblings[i] += nodes[run:place] + nodes[place + 1 : run + 8]
            places[i] = place // 8
        nodes = [_digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], siblings


def _manifest(rows):
    trees = {}
    for row in sorted(rows, key=lambda r: (r["doc_id"], _leaf(r))):
        trees.setdefault(row["lang"], []).append(row)
    langs = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    climbed = {lang: _climb([_leaf(r) for r in trees[lang]]) for lang in langs}
    root, above = _climb([climbed[lang][0] for lang in langs])
    return sorted(
        (row["doc_id"], _leaf(row), climbed[lang][0], root, _digest(*climbed[lang][1][i], *above[n]))
        for n, lang in enumerate(langs)
        for i, row in enumerate(trees[lang])
    )


def _docs(spark, rows):
    schema = "doc_id long, text string, lang string, source string, n_chars long, leaf int, root int, received_text string"
    return spark.createDataFrame([(*r, 0, 0, r[1]) for r in rows], schema)


@pytest.mark.parametrize("langs", [["en"], ["en", None, "de", "é", "-", "*"], [f"l{i}" for i in range(70)]])
@pytest.mark.parametrize("copies", [8, 1])
def test_equals_trees_built_one_node_at_a_time(spark, monkeypatch, langs, copies):
    monkeypatch.setattr(merkle_manifest, "MEET", copies)  # also with many copies of each ancestor
    rows = [(i, f"text {i} é" if i % 5 else None, langs[0] if i < 530 else langs[i % len(langs)], None if i % 3 else "", i) for i in range(620)]
    rows += [(7, "again", langs[0], "s", 1), (7, "again", langs[0], "s", 1)]
    found = queries.verified_documents(_docs(spark, rows)).collect()
    expected = _manifest([dict(zip(("doc_id", "text", "lang", "source", "n_chars"), r)) for r in rows])
    assert sorted(tuple(r)[:5] for r in found) == expected
    assert all(r.verified and r.folded_root == r.root for r in found)


def test_changed_rows_fail(spark):
    rows = [(i, f"Text {i}", "en" if i < 20 else "de", "s", 6) for i in range(21)]
    docs = _docs(spark, rows).withColumn("received_text", F.when(F.col("doc_id") % 4 == 0, F.lower("text")).otherwise(F.col("text")))
    found = queries.verified_documents(docs).collect()
    assert {r.doc_id for r in found if not r.verified} == {0, 4, 8, 12, 16, 20}


def test_lone_row_is_its_own_root(spark):
    (row,) = queries.verified_documents(_docs(spark, [(1, None, None, None, None)])).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == _digest("")


def test_empty_table(spark):
    assert queries.verified_documents(_docs(spark, [])).collect() == []
