"""The latest state per key does not depend on the order or split of the input."""

from hypothesis import given, settings
from hypothesis import strategies as st

from docfold.operators.state import latest_state


@settings(max_examples=15, deadline=None)
@given(st.permutations(list(range(12))), st.integers(1, 4))
def test_latest_state_ignores_input_order(spark, order, parts):
    # Made-up changes for three keys; offsets unique per key.
    rows = [("d", f"k{i % 3}", i, f"v{i}", i % 5 == 0) for i in range(12)]
    shuffled = [rows[i] for i in order]
    df = spark.createDataFrame(shuffled, "destination string, key string, offset long, value string, "
                                         "is_delete boolean").repartition(parts)
    got = sorted(tuple(r) for r in latest_state(df).collect())
    want = []
    for k in ("k0", "k1", "k2"):
        last = max((r for r in rows if r[1] == k), key=lambda r: r[2])
        if not last[4]:
            want.append(("d", k, last[2], last[3], last[4]))
    assert got == sorted(want)
