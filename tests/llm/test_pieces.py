"""Ids against the sentencepiece library, and texts after a round trip."""

import os
import random

import pytest
import sentencepiece

from docfold.llm.pieces import Vocabulary, encode_documents, encode_words, encoded_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=PATH)


def test_ids_equal_the_library(spark, library):
    rng = random.Random(6)
    texts = [None, "", " ", "  two  spaces \n\n tab\t", "a▁b", "<s> </s> <0x0A>", "日本語 🙂 é́", "ab" * 3000, "q" + "er" * 40, "\n"]
    texts += ["".join(rng.choices("etaoin shrdlu \n.éß1🙂", k=rng.randint(1, 300))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)] + [(None, "no id", ""), (1, "", "")], "doc_id long, text string, ids string")
    for words in (0, 5, 1000):
        for r in encode_documents(docs, Vocabulary.load(PATH), words).collect():
            assert r.ids == (library.encode(r.text) if r.text else []), r.text
    assert all(r.round_trip or "▁" in texts[r.doc_id] for r in encoded_documents(docs, PATH).collect())
    assert encode_documents(docs.limit(0), Vocabulary.load(PATH)).count() == 0


def test_lattice_equals_the_library(spark, sf001, library):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").limit(200).collect()
    words = sorted({" " + w for r in documents for w in (r.text or "").split()} | {" 🙂x", " ", " a", "Ὼ"})
    found = encode_words(spark.createDataFrame([(w,) for w in words], "word string"), Vocabulary.load(PATH)).collect()
    assert len(found) == len(words)
    for r in found:
        expected = library.encode("\n" + r.word)  # the line break keeps the library from putting a space before the word
        assert r.ids == expected[2:], r.word


def test_many_words_at_once_equal_single_words():
    rng, vocabulary = random.Random(3), Vocabulary.load(PATH)
    words = ["", "a", " é", "🙂x", " " * 7, "ab" * 40, *(" " + "".join(rng.choices("etaoinshrdlu.1é🙂", k=rng.randint(1, 40))) for _ in range(3000))]
    assert vocabulary.encode_units(words) == [vocabulary.encode_unit(w) for w in words]
    assert vocabulary.encode_units([]) == []
