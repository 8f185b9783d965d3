"""What filters remove in every order, against plain Python. Texts are made up for the test."""

import random
import re
from collections import Counter
from itertools import permutations

from docfold.llm.filters import failure_cells, filter_orders


def failures(docs):
    """The letters that each row fails."""
    first = {}
    for doc_id, text, _ in docs:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    for doc_id, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield {letter for letter, fails in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": re.search(r"[#$%&*|]", text), "E": doc_id != first[text]}.items() if fails}


def test_all_orders_equal_brute_force(spark):
    rng = random.Random(4)
    word = lambda: rng.choice(["a", "É", "B", "cd", "x y", "z"] + [str(i) for i in range(300)])
    texts = [rng.choice([" ", "\n", "\t "]).join(word() for _ in range(rng.choice([3, 190, 199, 200, 201, 900]))) + rng.choice(["", " ", "#", "|"]) for _ in range(25)]
    texts += [None, "", " \n", "a " * 100_000, "CAPS " * 250]
    docs = [(i, rng.choice(texts), rng.choice(["s", "t", None, ""])) for i in range(120)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 120, 2)]
    expected, shapley = Counter(), Counter()
    marks = {i: (q == 1, t == 1) for i, q, t in labels}
    for (doc_id, _, source), failed in zip(docs, failures(docs)):
        good, toxic = marks.get(doc_id, (False, False))
        for order in map("".join, permutations("ABCDE")):
            gone = False
            for step, letter in enumerate(order, 1):
                removed, key = letter in failed and not gone, (source or "", order, step)
                gone |= letter in failed
                for name, one in {"kept": not gone, "removed": removed, "redundant": letter in failed and not removed, "unique_fails": failed == {letter},
                                  "good_lost": removed and good, "toxic_lost": removed and toxic}.items():
                    expected[key, name] += one
                shapley[source or "", letter] += removed
    found = filter_orders(failure_cells(
        spark.createDataFrame([(*d, "extra") for d in docs], "doc_id long, text string, source string, part string").repartition(5),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))).collect()
    assert len(found) == 3 * 120 * 5
    for r in found:
        assert r.shapley == shapley[r.part, r.filter_order[r.step - 1]]
        for name in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"):
            assert r[name] == expected[(r.part, r.filter_order, r.step), name], (r, name)


def test_no_documents_and_repeated_ids(spark):
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1)], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(1, "a", "s"), (1, "a", "s"), (None, "a", "s")], "doc_id long, text string, source string")
    assert filter_orders(failure_cells(docs.limit(0), labels)).count() == 0
    row = filter_orders(failure_cells(docs, labels)).where("filter_order = 'EABCD' and step = 1").first()
    assert (row.kept, row.removed, row.good_lost, row.toxic_lost) == (1, 2, 1, 1)
