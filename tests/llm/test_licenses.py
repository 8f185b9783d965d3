"""Licence phrases and notices against brute force; no Python in the plan."""

import random
import re

from docfold.llm.licenses import NOTICES, PHRASES, document_licenses, scan_licenses

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain(text):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
    return (len(words), len(places), min((p for p, _ in places), default=None), max((p for p, _ in places), default=None),
            ",".join(sorted({label for _, label in places})))


def test_phrases_equal_brute_force(spark):
    rng = random.Random(8)
    parts = ["GNU", "General", "public", "license", "Apache", "cc", "by", "MIT", "é", "-", "\n", "3.0"]
    rows = [(i % 90, " ".join(rng.choice(parts) for _ in range(rng.randint(0, 60))), "own") for i in range(100)]
    rows += [(200, None, None), (201, "", ""), (202, "one", ""), (None, "MIT License", ""), (203, "mit license " * 3000, "")]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, labels string")).collect()
    key = lambda r: repr(r)
    assert sorted(((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found), key=key) == sorted(
        ((i, *plain(t)) for i, t, _ in rows), key=key)


def test_changed_notices(spark):
    notice = next(n for n, label in NOTICES.items() if label == "bsd").split()
    changed = " ".join(notice[:4] + ["new"] + notice[4:8] + notice[9:])
    docs = spark.createDataFrame([(1, f"Some words. {changed.upper()}."), (2, " ".join(notice[:4])), (3, "MIT License")], "doc_id long, text string")
    found = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert (found[1].labels, found[1].base_labels, found[1].spans[0].first_word) == ("bsd", "", 2) and 0.6 <= found[1].score < 1
    assert (found[2].labels, found[2].score) == ("", 0.0)
    assert (found[3].labels, found[3].score) == ("mit", 1.0)


def plain_spans(text, drift=3, share=0.6):
    """Labels of the notices of which enough pairs stand in order, from all pairs of pairs."""
    words, labels = re.findall(WORD, text), set()
    for notice, label in NOTICES.items():
        wanted = list(zip(notice.split(), notice.split()[1:]))
        hits = [(at, place) for at, pair in enumerate(zip(words, words[1:])) for place, other in enumerate(wanted) if pair == other]
        best = {}
        for at, place in hits:
            best[at, place] = 1 + max((n for (a, p), n in best.items() if a < at and p < place and abs(at - place - a + p) <= drift), default=0)
        if max(best.values(), default=0) >= share * len(wanted):
            labels.add(label)
    return ",".join(sorted(labels))


def test_repeated_pairs_are_no_notice(spark):
    ways = "north south east west left right top bottom".split()
    notice = next(n for n, label in NOTICES.items() if label == "mpl")
    texts = [", ".join(f"to the {way}" for way in ways), "and or " * 8, " ".join(reversed(notice.split())), f"to the {notice} to the {notice}"]
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [found[i].labels for i in range(4)] == ["", "", "", "mpl"]
    assert [(s.first_word, s.share) for s in found[3].spans] == [(2, 1.0), (18, 1.0)]


def test_notices_equal_brute_force(spark):
    rng, texts = random.Random(9), []
    for _ in range(150):
        words = " ".join(rng.choices(list(NOTICES), k=2)).split()
        for _ in range(rng.randint(0, 9)):
            at = rng.randrange(len(words))
            words[at:at + rng.randint(0, 2)] = rng.choices(["new", "to", "the", "and", "or"], k=rng.randint(0, 4))
        texts.append(" ".join(words))
    found = {r.doc_id: r.labels for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found == {i: plain_spans(text) for i, text in enumerate(texts)} and "" in found.values()


def test_runs_without_python(spark, sf001):
    plan = document_licenses(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "BroadcastHashJoin" in plan


def test_no_documents(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
