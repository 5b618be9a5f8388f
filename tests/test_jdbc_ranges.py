"""The parallel JDBC read's range predicates cover every key once, nulls included."""

from __future__ import annotations

import pytest

from tabletext.sources.jdbc import range_predicates


def _matches(pred: str, v):
    if pred.endswith("IS NULL"):
        return v is None
    if v is None:
        return False
    if pred.endswith("IS NOT NULL"):
        return True
    ok = True
    for part in pred.split(" AND "):
        _, op, bound = part.split(" ")
        ok &= (v < int(bound)) if op == "<" else (v >= int(bound))
    return ok


@pytest.mark.parametrize("lower,upper,n", [(1, 100, 4), (0, 0, 3), (5, 7, 10), (-50, 50, 7)])
def test_every_value_in_exactly_one_range(lower, upper, n):
    preds = range_predicates("id", lower, upper, n)
    for v in [None, lower - 1000, lower, (lower + upper) // 2, upper, upper + 1000]:
        assert sum(_matches(p, v) for p in preds) == 1
