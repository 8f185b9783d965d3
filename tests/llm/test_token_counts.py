"""Counts against the tokenizer libraries, and what goes into the cache."""

import os

import pytest
import sentencepiece
import tokenizers

from docfold.llm.token_counts import token_counts

TEXTS = ["plain words here", None, "", "plain words here", "<|endoftext|> inside", "Größe\n\n  tabs\t🙂 " * 400, " ",
         "  two  spaces \n \n and\t tabs  ", "a <|endoftext|> b  <|endoftext|>", "\u3000wide \u3000 \u00a0x \x1c y \x85 z", "it's 3 o'clock, 100 % sure ..."]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_and_cache(spark, tmp_path, name):
    path, cache = os.path.join(os.environ["TOKENIZER_DIR"], name), str(tmp_path / "cache")
    if name.endswith(".json"):
        count = lambda t: len(tokenizers.Tokenizer.from_file(path).encode(t, add_special_tokens=False))
    else:
        count = lambda t: len(sentencepiece.SentencePieceProcessor(model_file=path).encode(t))
    rows = [*enumerate(TEXTS), (0, TEXTS[0]), (None, "no id"), (0, "same id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = sorted(((-1 if i is None else i, len((t or "").encode()), count(t or "")) for i, t in rows))
    for _ in range(2):
        found = token_counts(docs, path, cache).collect()
        assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_bytes, r.n_tokens) for r in found) == expected
        assert spark.read.parquet(cache).count() == len({t or "" for _, t in rows})
    more = spark.createDataFrame([(1, "new"), (2, TEXTS[0])], "doc_id long, text string")
    assert token_counts(more, path, cache).count() == 2
    assert spark.read.parquet(cache).count() == len({t or "" for _, t in rows}) + 1
    assert token_counts(docs.limit(0), path, cache).count() == 0
