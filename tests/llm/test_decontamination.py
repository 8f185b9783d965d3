"""Word windows of test items found in documents, against brute force."""

import random
import re

from docfold.llm.decontamination import find_test_items

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items, k):
    words, hit, found = lower_words(text), set(), set()
    for item, item_text in items:
        w = lower_words(item_text)
        for window in {tuple(w[i:i + k]) for i in range(max(1, len(w) - k + 1))} if w else ():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found.add(item)
    return len(words), len(hit), sorted(map(str, found)), bool(hit) and 20 * len(hit) >= len(words)


def test_equals_brute_force(spark):
    rng = random.Random(3)
    vocabulary = ["a", "b", "Cé", "d1", "ß", "à", "х", "م", "堅慠"]  # bytes A0 and 85 inside letters, too
    say = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, say(rng.randint(1, 9))) for i in range(12)] + [(20, "..."), (21, None), (None, "a b"), (0, "a")]
    docs = [(i, say(rng.randint(0, 60)), "kept") for i in range(90)] + [(98, None, None), (99, "", "")]
    for size in (4_000_000, 30):  # one automaton, and several
        found = find_test_items(spark.createDataFrame(docs, "doc_id long, text string, matches string"),
                                spark.createDataFrame(items, "item_id long, text string"), window=5, block_chars=size)
        for r in found.collect():
            text = dict((d, t) for d, t, _ in docs)[r.doc_id]
            assert (r.n_words, r.n_hit, r.item_ids, r.contaminated) == plain(text, [i for i in items if i[0] is not None], 5)


def test_offsets_point_into_the_original(spark):
    docs = spark.createDataFrame([(1, "Größe! The QUICK, brown fox – jumps")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "the quick brown fox")], "item_id long, text string")
    row = find_test_items(docs, items).first()
    match = row.matches[0]
    assert row.text[match.start:match.end] == "The QUICK, brown fox"
    assert (match.item_id, match.first_word, match.last_word) == (7, 1, 4)


def test_no_items_and_no_documents(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [(r.n_words, r.n_hit, r.contaminated) for r in find_test_items(docs, none).collect()] == [(2, 0, False)]
    assert find_test_items(docs.limit(0), none).count() == 0
