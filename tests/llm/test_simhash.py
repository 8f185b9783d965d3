"""Fingerprints, covering search and grouping against brute force."""

import random

import numpy as np
import pytest
import xxhash

from docfold.llm.simhash import connected_components, covering_masks, fingerprint, near_duplicates, spanning_links


def plain_fingerprint(text, k):
    words = "".join(c.lower() if c.isascii() else c for c in text).encode().split()
    shingles = [b" ".join(words[i:i + k]) for i in range(len(words) - k + 1)] or [b" ".join(words)]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(ids_and_prints, radius):
    parent = list(range(len(ids_and_prints)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, (_, a) in enumerate(ids_and_prints):
        for j in range(i):
            if (a ^ ids_and_prints[j][1]).bit_count() <= radius:
                parent[root(i)] = root(j)
    groups = {}
    for i, (doc, _) in enumerate(ids_and_prints):
        groups.setdefault(root(i), []).append(doc)
    return [min((d for d in groups[root(i)] if d is not None), default=None) for i in range(len(ids_and_prints))]


@pytest.mark.parametrize("text", ["", " \n", "One", "a b c", "A b\tC d", "é É a b c d e f", "x " * 40, "a b c\x1cd e f g"])
def test_fingerprint(text):
    assert int.from_bytes(fingerprint(text.encode())) == plain_fingerprint(text, 4)


def test_every_close_pair_shares_a_key():
    rng = random.Random(1)
    masks = covering_masks(4)
    for _ in range(3000):
        flips = sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4)))
        assert any(flips & m == 0 for m in masks)


def test_spanning_links_connect_a_chain():
    chain = np.array([0, 0b1111, 0b11111111, 0xFFF0000000000000], np.uint64)
    links = [(int(a), int(b)) for x, y in spanning_links(chain, 4) for a, b in zip(x, y)]
    assert sorted(links) == [(0, 15), (15, 255)]


def test_components_of_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 101), (101, 102), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert found == {**{i: 1 for i in range(2, 41)}, 101: 100, 102: 100}


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = [[rng.choice(words) for _ in range(120)] for _ in range(12)]
    rows = []
    for i in range(150):
        text = list(rng.choice(base))
        for _ in range(rng.randint(0, 3)):
            text[rng.randrange(len(text))] = rng.choice(words)
        rows.append((i * 3, " ".join(text), "x"))
    rows += [(900, None, None), (901, "", ""), (None, rows[0][1], "x"), (0, rows[0][1], "x"), (5, "short", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    expected = plain_groups([(d, plain_fingerprint(t or "", 4)) for d, t, _ in rows], 4)
    found = near_duplicates(docs).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(((r.doc_id, r.component_id) for r in found), key=key) == sorted(((r[0], e) for r, e in zip(rows, expected)), key=key)


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
