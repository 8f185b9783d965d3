"""The dominance count equals a brute-force count, on made-up numbers."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docfold.operators.dominance import dominance_counts, later_smaller


def brute(values, weights=None):
    n = len(values)
    w = weights if weights is not None else [1] * n
    return [sum(w[j] for j in range(i + 1, n) if values[j] < values[i]) for i in range(n)]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 6), max_size=40), st.data())
def test_kernel_matches_brute_force(values, data):
    weights = data.draw(st.lists(st.integers(1, 5), min_size=len(values), max_size=len(values)))
    assert list(later_smaller(np.array(values, dtype=np.int64))) == brute(values)
    assert list(later_smaller(np.array(values, dtype=np.int64), np.array(weights))) == \
        brute(values, weights)


def test_distributed_counts_match_brute_force(spark):
    rng = np.random.default_rng(3)
    n = 3000
    order = rng.permutation(n * 3)[:n]
    # Mostly increasing values with ties and a few large jumps, like late captures.
    value = (order // 3 + rng.integers(-5, 5, n)).astype(int)
    value[rng.integers(0, n, 40)] += 500
    df = spark.createDataFrame([(int(o), int(v)) for o, v in zip(order, value)], "o long, v long")
    got = {r.o: r.c for r in dominance_counts(df, "o", "v", "c", group_rows=400).collect()}
    pairs = sorted(zip(order.tolist(), value.tolist()))
    vals = [v for _, v in pairs]
    want = dict(zip([o for o, _ in pairs], brute(vals)))
    assert got == want


@pytest.mark.parametrize("group_rows", [200, 100])  # one and three levels of cells
def test_value_held_by_a_third_of_rows(spark, group_rows):
    rng = np.random.default_rng(11)
    n = 2400
    order = rng.permutation(n)
    # Made-up values: a third of all rows share one value.
    value = rng.integers(0, 1000, n)
    value[rng.permutation(n)[: n // 3]] = 500
    df = spark.createDataFrame([(int(o), int(v)) for o, v in zip(order, value)], "o long, v long")
    got = {r.o: r.c for r in dominance_counts(df, "o", "v", "c", group_rows=group_rows).collect()}
    pairs = sorted(zip(order.tolist(), value.tolist()))
    want = dict(zip([o for o, _ in pairs], brute([v for _, v in pairs])))
    assert got == want
