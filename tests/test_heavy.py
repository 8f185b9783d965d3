"""Heavy hitters found with bounded memory equal a brute-force count."""

import random
from collections import Counter

from docfold.operators.heavy import heavy_hitters


def test_heavy_hitters_match_brute_force(spark):
    rng = random.Random(5)
    # A made-up skewed column: one value a third of all rows, a few near the
    # one-percent line, a long tail of rare values and some nulls.
    values = ["hot"] * 3000 + ["warm"] * 95 + ["edge"] * 91 + ["cool"] * 40
    values += [f"tail-{rng.randrange(4000)}" for _ in range(5800)] + [None] * 50
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "key string").repartition(7)
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
    try:
        got = {r.key: (r.rows, r.total_rows) for r in heavy_hitters(df, "key", share=0.01).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    counts = Counter(v for v in values if v is not None)
    n = sum(counts.values())
    want = {k: (c, n) for k, c in counts.items() if c >= 0.01 * n}
    assert got == want
    assert set(want) >= {"hot", "warm", "edge"}
