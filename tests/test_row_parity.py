"""Row-by-row parity against a comparison with counters. All rows are made up for the tests."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from hirelens.operators.row_parity import parity_summary, row_differences, unmatched_rows
from hirelens.plans import table_parity

SCHEMA = "id string, day int, amount decimal(10,2)"


def expected(source, target):
    """``(equal, changed, missing, extra, changed columns)`` of two lists of rows keyed by their first value."""
    one, other = Counter(source), Counter(target)
    left = defaultdict(lambda: ([], []))
    for side, rows in enumerate((one - other, other - one)):
        for row in rows.elements():
            left[row[0]][side].append(row)
    pairs = [(a[0], b[0]) for a, b in left.values() if len(a) == len(b) == 1]
    rest = [(a, b) for a, b in left.values() if not len(a) == len(b) == 1]
    columns = Counter(name for a, b in pairs for name, x, y in zip(("id", "day", "amount"), a, b) if x != y)
    return (one & other).total(), len(pairs), sum(len(a) for a, _ in rest), sum(len(b) for _, b in rest), dict(columns)


SOURCE = [("a", 1, None), ("a", 1, None), ("b", 2, None), ("c", 3, None), (None, 1, None), (None, 2, None), ("e", 5, None), ("f", None, None)]
TARGET = [("a", 1, None), ("b", 7, None), ("d", 4, None), (None, 1, None), (None, 3, None), ("e", 5, None), ("e", 6, None), ("f", None, None)]


@pytest.mark.parametrize("source,target", [(SOURCE, TARGET), (SOURCE, SOURCE), (SOURCE, []), ([], []), (TARGET, SOURCE)])
def test_summary_equals_counters(spark, source, target):
    a, b = (spark.createDataFrame(rows, SCHEMA) for rows in (source, target))
    row = parity_summary("made up", a, b, row_differences(unmatched_rows(a, b), ["id"])).first()
    assert (row.source_rows, row.target_rows) == (len(source), len(target))
    assert (row.equal_rows, row.changed_rows, row.missing_rows, row.extra_rows, row.changed_columns) == expected(source, target)
    assert row.in_parity == (Counter(source) == Counter(target))


def test_differences_hold_both_sides(spark):
    a, b = (spark.createDataFrame(rows, SCHEMA) for rows in (SOURCE, TARGET))
    found = {(r.change, r.source and r.source.id, r.source and r.source.day, r.target and r.target.day, r.rows)
             for r in row_differences(unmatched_rows(a, b.select("amount", "id", "day")), ["id"]).collect()}
    assert found == {("changed", "b", 2, 7, 1), ("changed", None, 2, 3, 1), ("missing", "a", 1, None, 1),
                     ("missing", "c", 3, None, 1), ("extra", None, None, 4, 1), ("extra", None, None, 6, 1)}
    with pytest.raises(ValueError):
        unmatched_rows(a, b.drop("day"))


def test_tables_are_in_parity_with_themselves(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    rows = table_parity.table_parity(spark, folder, folder, os.path.join(scratch, "parity")).collect()
    assert [r.table_name for r in rows] == list(table_parity.KEYS)
    assert all(r.in_parity and r.equal_rows == r.source_rows == r.target_rows and not r.changed_columns for r in rows)
