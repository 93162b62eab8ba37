"""Near copies of documents and vectors against comparisons of all pairs."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from hirelens.llm import shingle_join, vector_near_copies, vector_search
from hirelens.llm.components import connected_components


def smallest_reachable(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    runs = {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
    return runs or ({tuple(words)} if words else set())


def expected_components(texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    links = [
        (a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    labels = smallest_reachable(sets, links)
    return {(i, len(sets[i]), labels[i]) for i in sets}


def edited_copies(seed, groups=12, longest=300):
    """Random texts, each with a few copies in which some words are changed."""
    draw, texts = random.Random(seed), {}
    for _ in range(groups):
        words = [str(draw.randrange(10**6)) for _ in range(draw.randrange(3, longest))]
        for _ in range(draw.randrange(1, 8)):
            copy = list(words)
            for _ in range(draw.randrange(0, 1 + len(words) // 25)):
                copy[draw.randrange(len(copy))] = "changed"
            texts[len(texts)] = " ".join(copy)
    return texts


@pytest.mark.parametrize("task_shingles", [1_000_000, 300])
def test_documents_equal_all_pairs(spark, monkeypatch, task_shingles):
    monkeypatch.setattr(shingle_join, "TASK_SHINGLES", task_shingles)
    texts = edited_copies(3)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert set(map(tuple, shingle_join.near_copies(docs).collect())) == expected_components(texts)


def test_odd_documents(spark, odd_docs):
    rows = odd_docs.collect()
    found = sorted(map(tuple, shingle_join.near_copies(odd_docs).collect()))
    assert len(found) == len(rows)
    assert set(found) == expected_components({r.doc_id: r.text for r in rows})
    assert shingle_join.near_copies(odd_docs.limit(0)).collect() == []


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 200), (200, 150), (7, 7), (None, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 1 for i in range(1, 61)} | {100: 100, 200: 100, 150: 100}


@pytest.fixture()
def vectors(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(9, 16))
    rows = [(i, (centres[i % 9] * 3 + rng.normal(size=16) * (i % 4)).tolist()) for i in range(240)]
    rows += [(300 + i, rows[0][1]) for i in range(20)]
    odd = [(400, None), (401, []), (402, [0.0] * 16), (403, [None] + [1.0] * 15), (404, [float("nan")] * 16), (405, [1.0])]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), rows


@pytest.mark.parametrize("per_pivot,part", [(16_384, 16_384), (40, 30)])
def test_vectors_equal_all_pairs(vectors, monkeypatch, per_pivot, part):
    monkeypatch.setattr(vector_near_copies, "PER_PIVOT", per_pivot)
    monkeypatch.setattr(vector_near_copies, "PART", part)
    table, rows = vectors
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    ids = [i for i, _ in rows]
    labels = smallest_reachable(ids, [(ids[a], ids[b]) for a, b in np.argwhere(near)])
    expected = {(i, int(near[k].sum()) - 1, labels[i], labels[i] == i) for k, i in enumerate(ids)}
    expected |= {(i, 0, i, True) for i in range(400, 406)}
    assert set(map(tuple, vector_near_copies.near_copies(table).collect())) == expected
    assert vector_near_copies.near_copies(table.limit(0)).collect() == []


@pytest.mark.parametrize("shard,block", [(32_768, 2_048), (20, 3)])
def test_search_equals_a_full_sort(vectors, monkeypatch, shard, block):
    monkeypatch.setattr(vector_search, "SHARD", shard)
    monkeypatch.setattr(vector_search, "BLOCK", block)
    table, rows = vectors
    whole = {i: np.floor(np.array(v) * 256).astype(int) for i, v in rows}
    expected = set()
    for q in [i for i in whole if i % 50 == 0]:
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, rank, i, -minus) for rank, (minus, i) in enumerate(best, 1)}
    found = vector_search.top_k(table.where("vec_id % 50 = 0"), table)
    assert set(map(tuple, found.where("query_id < 400").collect())) == expected
    assert vector_search.top_k(table.limit(0), table).collect() == []
