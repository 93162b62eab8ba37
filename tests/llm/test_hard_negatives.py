"""Hard negatives against a search over all pairs; all vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from hirelens.llm import hard_negatives

_SCHEMA = "vec_id long, embedding array<float>, label int, score int, bucket string"


def _all_pairs(rows, anchor_ids, positives=5, negatives=10):
    usable = {}
    for vec_id, vector, label, *_ in rows:
        if label is not None and vector and all(x is not None and np.isfinite(x) for x in vector):
            usable[vec_id] = (str(label), [int(np.floor(256 * float(np.float32(x)))) for x in vector])
    found = []
    for anchor in anchor_ids & usable.keys():
        label, vector = usable[anchor]
        others = [(-int(np.dot(v, vector)), i, own) for i, (own, v) in usable.items() if i != anchor and len(v) == len(vector)]
        others.sort()
        for score, positive, _ in [o for o in others if o[2] == label][:positives]:
            fit = [o for o in others if o[2] != label and 30 * -score <= 100 * -o[0] <= 90 * -score][:negatives]
            found += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fit, 1)]
    return sorted(found)


@pytest.mark.parametrize("bucket", [1 << 20, 400])
def test_equals_search_over_all_pairs(spark, monkeypatch, bucket):
    monkeypatch.setattr(hard_negatives, "BUCKET", bucket)
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 0.3, (4, 8))
    rows = [(i, (centres[i % 4] + rng.normal(0, 0.2, 8)).astype(np.float32).tolist(), int(rng.integers(3))) for i in range(300)]
    # Copies of one vector, a zero vector, one of another length, and rows that take no part.
    rows += [(300 + i, rows[0][1], i % 2) for i in range(60)]
    rows += [(400, [0.0] * 8, 1), (401, [1.0, 2.0], 1), (402, None, 1), (403, [], 1), (404, rows[1][1], None)]
    rows += [(405, [None] * 8, 1), (406, [float("nan")] * 8, 1), (407, [float("inf")] * 8, 2), (408, (np.array(rows[2][1]) * 9).tolist(), 0)]
    table = spark.createDataFrame([(*r, 7, "x") for r in rows], _SCHEMA)
    found = hard_negatives.mine(table.where("vec_id % 10 = 0 or vec_id > 400"), table)
    anchors = {r[0] for r in rows if r[0] % 10 == 0 or r[0] > 400}
    assert sorted(map(tuple, found.collect())) == _all_pairs(rows, anchors)


def test_rows_of_one_id_count_once(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [1.0, 0.1], 0), (3, [0.5, 0.0], 1), (3, [0.5, 0.0], 1)]
    table = spark.createDataFrame([(*r, 7, "x") for r in rows], _SCHEMA)
    found = hard_negatives.mine(table.where("vec_id = 1"), table).collect()
    assert [tuple(r) for r in found] == [(1, 2, 1, 3, 65536, 32768)]


def test_empty_table(spark):
    table = spark.createDataFrame([], _SCHEMA)
    assert hard_negatives.mine(table, table).collect() == []


def test_rows_outside_the_ranges_cannot_reach_the_score():
    rng = np.random.default_rng(5)
    vectors = rng.normal(0, 100, (500, 6)) * rng.uniform(0.1, 1, (500, 1))
    bucket = hard_negatives.Bucket(vectors, np.linalg.norm(vectors, axis=1))
    left_out = 0
    for anchor in vectors[:50]:
        scores = vectors @ anchor
        for score in (scores.max() * 0.8, 0.0, scores.min() * 0.5):
            may = bucket.candidates(anchor, score)
            assert may[scores >= score].all()
            left_out += (~may).sum()
    assert left_out > 10_000
