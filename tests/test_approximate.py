"""Approximate jobs checked against exact answers computed with DuckDB."""

import math

from docfold.plans import profiles
from tests.compare import duck

ROUTABLE_ROWS = "WITH " + profiles.ROUTABLE + " SELECT * FROM routable"


def test_distinct_key_estimates_within_bounds(spark, sf001):
    got = {r.destination: r.distinct_keys_estimate
           for r in profiles.approx_distinct_keys_per_destination(spark, sf001).collect()}
    exact = dict(duck(sf001).sql(
        "WITH " + profiles.LATEST_CHANGES.split(",\nlatest AS")[0]
        + " SELECT destination, count(DISTINCT key) FROM routed WHERE key IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for dest, n in exact.items():
        bound = 0.02 if n <= 1000 else 0.10
        assert abs(got[dest] - n) <= bound * n + 1e-9, (dest, got[dest], n)


def test_size_quantiles_are_actual_sizes_near_exact_rank(spark, sf001):
    con = duck(sf001)
    sizes = {}
    for dest, size in con.sql(
            "SELECT destination, octet_length(encode(value)) FROM (" + ROUTABLE_ROWS + ")").fetchall():
        sizes.setdefault(dest, []).append(size)
    rows = profiles.payload_size_quantiles(spark, sf001).collect()
    assert {r.destination for r in rows} == set(sizes)
    for r in rows:
        s = sorted(sizes[r.destination])
        n = len(s)
        assert r.rows == n and r.max_size == s[-1]
        tol = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(s) if x == v]
            assert ranks, (r.destination, q, v)
            assert min(abs(k - target) for k in ranks) <= tol, (r.destination, q, v)


def test_audit_sample_is_reproducible_and_sized(spark, sf001):
    first = profiles.sample_changes_for_audit(spark, sf001, seed=7)
    again = profiles.sample_changes_for_audit(spark, sf001, seed=7)
    a = sorted(tuple(r) for r in first.collect())
    assert a == sorted(tuple(r) for r in again.collect())
    population = {}
    for dest, t, p, o in duck(sf001).sql(
            'SELECT DISTINCT destination, topic, "partition", "offset" FROM (' + ROUTABLE_ROWS + ")").fetchall():
        population.setdefault(dest, set()).add((t, p, o))
    per_dest = {}
    for dest, t, p, o, _ in a:
        assert (t, p, o) in population[dest]
        per_dest[dest] = per_dest.get(dest, 0) + 1
    assert len({(t, p, o) for _, t, p, o, _ in a}) == len(a)
    for dest, pos in population.items():
        n = len(pos)
        assert abs(per_dest.get(dest, 0) - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1
