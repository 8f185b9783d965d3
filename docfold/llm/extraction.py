"""Main text of web pages, by a recurrent labeller of their blocks.

A page is a sequence of leaf blocks: runs of text without a block-level tag in
between. Each block is described by the tags, classes and ids above it, its
words and its length. A bidirectional LSTM reads the whole sequence and decides
for each block whether it belongs to the article.

What a word tells is learned from the pages themselves, in any language: boxes
with telling names, such as ``article`` or ``footer``, label the words they hold.
How far to trust words, names and neighbours, the network learns from layouts
generated here: article and page furniture in random order and nesting, some of it
without telling names, in a made-up language.
"""

from __future__ import annotations

import html
import random
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.llm.adam import minimise
from docfold.llm.quality import BLOCK, BUCKETS, word_buckets
from docfold.llm.text import flat_utf8, row_blocks
from docfold.sources.tables import table_path

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)([^>\"']*(?:\"[^\"]*\"[^>\"']*|'[^']*'[^>\"']*)*)>|<[/!?a-z][^>]*>", re.I | re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
VOID = frozenset("area base col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
ONE_AT_A_TIME = frozenset("p li dt dd tr td th option".split())

PATH_SIZE, WORD_SIZE, HIDDEN = 64, 3, 16
INPUTS = PATH_SIZE + WORD_SIZE + 2
PATH_VECTORS = np.random.default_rng(21).normal(0, 0.35, (4096, PATH_SIZE)).astype(np.float32)

#: Names of elements, classes and ids that hold an article, and that hold something else.
ARTICLE = "article main content post entry story page-content article-body post-content entry-content".split()
OTHER = ("nav menu navbar navigation header masthead topbar footer bottom copyright aside sidebar widget ad ads advert advertisement banner sponsored promo "
         "cookie consent notice alert popup form search login subscribe newsletter comments comment replies discussion respond related recommended share social "
         "breadcrumb pagination tags").split()
TELLING = frozenset(ARTICLE + OTHER)
#: Marks text in a box without a telling name inside one that has it: a notice within an article, say.
INNER_BOX, BOXES = "(inner)", ("div", "section")
ELEMENTS = frozenset("article main nav header footer aside form".split())
#: Kinds of text in the layouts to learn from.
KINDS = ["prose", "menu", "consent", "advert", "form", "comment"]


def leaf_blocks(page: str) -> list[tuple[str, frozenset]]:
    """Text and enclosing names of each leaf block, in page order. Character
    references are decoded and white space is one space."""
    blocks, parts, above = [], [], frozenset()
    stack: list[tuple[str, frozenset]] = [("", frozenset())]
    position = 0

    def close_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((text, above))
        parts.clear()

    def close_element(name: str) -> None:
        while stack.pop()[0] != name:
            pass

    for match in TOKEN.finditer(page):
        if match.start() > position:
            piece = page[position:match.start()]
            if not parts or not piece.isspace() and not "".join(parts).strip():
                above = stack[-1][1]
            parts.append(piece)
        position = match.end()
        if match[3] is None:
            continue
        name = match[3].lower()
        if name == "br":
            parts.append(" ")
            continue
        if name not in INLINE:
            close_block()
        if match[2]:
            if any(name == open_name for open_name, _ in stack):
                close_element(name)
        elif name not in VOID:
            if name not in INLINE:
                parent = next(n for n, _ in reversed(stack) if n not in INLINE)
                if parent == "p" or parent == name and name in ONE_AT_A_TIME:
                    close_element(parent)
            names = {name, *(w for value in NAMES.findall(match[4]) for w in re.findall("[a-z]+", value.lower()))}
            outer = stack[-1][1]
            if not names.isdisjoint(TELLING):
                stack.append((name, (outer | names) - {INNER_BOX}))
            elif name in BOXES and not outer.isdisjoint(TELLING):
                stack.append((name, outer | names | {INNER_BOX}))
            else:
                stack.append((name, outer if names <= outer else outer | names))
    if position < len(page):
        above = above if "".join(parts).strip() else stack[-1][1]
        parts.append(page[position:])
    close_block()
    return blocks


def add_named_words(total: np.ndarray, page: str) -> None:
    """Count the words of a page under an article's names in ``total[0]``, and those
    under names of anything else in ``total[1]``."""
    blocks = [(text.lower(), not names.isdisjoint(OTHER)) for text, names in leaf_blocks(page) if not names.isdisjoint(TELLING)]
    flat, bounds = flat_utf8(pa.array([text for text, _ in blocks], pa.large_string()))
    side = np.array([other for _, other in blocks], np.int64)
    for a, b in row_blocks(bounds, BLOCK):
        buckets, rows = word_buckets(flat[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a])
        total += np.bincount(side[a + rows] * BUCKETS + buckets, minlength=2 * BUCKETS).reshape(2, BUCKETS)


def word_vectors(named: np.ndarray, doubt: float = 5.0) -> np.ndarray:
    """For each word bucket, how much it speaks for an article, how much against,
    and whether it says nothing; from the counts of ``add_named_words``.

    Each side counts in proportion to all its words, and words that the rarer side
    would hold less than about ``doubt`` times say little."""
    share = (named.sum(1, keepdims=True) + 1) / (named.sum() + 2)
    article, other = named / share + doubt / share.min()
    evidence = np.clip(np.log(article / other), -3, 3).astype(np.float32)
    return np.column_stack([np.maximum(evidence, 0), np.maximum(-evidence, 0), np.abs(evidence) < 0.1]).astype(np.float32)


def learned_words(pages: DataFrame) -> np.ndarray:
    """Word vectors from column ``html`` of all pages. One row per bucket reaches the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for page in batch.column(0):
                add_named_words(total, page.as_py() or "")
        found = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), *map(pa.array, total[:, found])], ["bucket", "article", "other"])

    counted = pages.select("html").mapInArrow(count, "bucket int, article long, other long")
    rows = counted.groupBy("bucket").agg(F.sum("article").alias("article"), F.sum("other").alias("other")).toArrow()
    named = np.zeros((2, BUCKETS), np.int64)
    named[:, rows["bucket"].to_numpy()] = rows["article"].to_numpy(), rows["other"].to_numpy()
    return word_vectors(named)


#: For pages without others to learn from.
NO_WORDS = word_vectors(np.zeros((2, BUCKETS), np.int64))


def block_inputs(blocks: list[tuple[str, frozenset]], words: np.ndarray) -> np.ndarray:
    """What the network reads of each block. Right under a telling name, where the
    name is enough, it reads no words."""
    known: dict[frozenset, int] = {}
    paths = [known.setdefault(names, len(known)) for _, names in blocks]
    by_path = np.array([PATH_VECTORS[[zlib.crc32(n.encode()) % 4096 for n in names]].sum(0) if names else np.zeros(PATH_SIZE) for names in known], np.float32)
    flat, bounds = flat_utf8(pa.array([text.lower() for text, _ in blocks], pa.large_string()))
    buckets, rows = word_buckets(flat, bounds)
    inputs = np.zeros((len(blocks), INPUTS), np.float32)
    if len(blocks):
        firsts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]]) if len(rows) else np.zeros(0, int)
        counts = np.diff(np.r_[firsts, len(rows)])
        inputs[:, :PATH_SIZE] = by_path[paths]
        if len(rows):
            inputs[rows[firsts], PATH_SIZE:-2] = np.add.reduceat(words[buckets], firsts, axis=0) / counts[:, None]
            inputs[rows[firsts], -2] = np.log1p(counts) / 4
        inputs[:, -1] = 1
        named = np.array([not names.isdisjoint(TELLING) and INNER_BOX not in names for names in known])
        inputs[named[paths], PATH_SIZE:-2] = 0
    return inputs


def lstm(x: np.ndarray, w: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, tuple]:
    """States of one direction for inputs (step, page, input), and what the slopes need."""
    steps, pages, _ = x.shape
    own = x @ w
    h, c = np.zeros((steps + 1, pages, HIDDEN), x.dtype), np.zeros((steps + 1, pages, HIDDEN), x.dtype)
    gates = np.empty_like(own)
    for t in range(steps):
        z = own[t] + h[t - 1 if t else -1] @ u
        gates[t, :, :-HIDDEN] = 1 / (1 + np.exp(-np.clip(z[:, :-HIDDEN], -30, 30)))
        gates[t, :, -HIDDEN:] = np.tanh(z[:, -HIDDEN:])
        take, keep, show, new = np.split(gates[t], 4, axis=1)
        c[t] = keep * c[t - 1 if t else -1] + take * new
        h[t] = show * np.tanh(c[t])
    return h[:-1], (x, u, gates, h, c)


def lstm_slopes(error: np.ndarray, memory: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of ``w`` and ``u`` from those of the states."""
    x, u, gates, h, c = memory
    dz, dh, dc = np.empty_like(gates), np.zeros_like(h[0]), np.zeros_like(c[0])
    for t in range(len(x) - 1, -1, -1):
        take, keep, show, new = np.split(gates[t], 4, axis=1)
        dh, seen = dh + error[t], np.tanh(c[t])
        dc = dc + dh * show * (1 - seen ** 2)
        dz[t] = np.concatenate([dc * new * take * (1 - take), dc * c[t - 1 if t else -1] * keep * (1 - keep), dh * seen * show * (1 - show), dc * take * (1 - new ** 2)], 1)
        dc, dh = dc * keep, dz[t] @ u.T
    before = np.concatenate([h[-1:], h[:-2]])
    return np.einsum("tpi,tpz->iz", x, dz, optimize=True), np.einsum("tph,tpz->hz", before, dz, optimize=True)


def both_ways(inputs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pages side by side, padded at the end; where each step is when read
    backwards; and which steps are blocks."""
    sizes = np.array([len(page) for page in inputs])
    x = np.zeros((sizes.max(), len(inputs), INPUTS), np.float32)
    for i, page in enumerate(inputs):
        x[:len(page), i] = page
    steps = np.arange(len(x))[:, None]
    return x, np.where(steps < sizes, sizes - 1 - steps, steps), steps < sizes


def block_scores(params: list[np.ndarray], x: np.ndarray, back: np.ndarray) -> tuple[np.ndarray, tuple]:
    w1, u1, w2, u2, out, shift = params
    pages = np.arange(x.shape[1])
    ahead, memory1 = lstm(x, w1, u1)
    behind, memory2 = lstm(x[back, pages], w2, u2)
    states = np.concatenate([ahead, behind[back, pages]], 2)
    return states @ out + shift, (states, memory1, memory2)


def made_up_word(rng: random.Random) -> str:
    return "".join(rng.choices("aeioubcdfghlmnrst", k=rng.randint(1, 9)))


@lru_cache(maxsize=1)
def made_up_language(words: int = 120) -> dict[str, list[str]]:
    """The words that each kind of text often uses."""
    rng = random.Random(3)
    return {kind: [made_up_word(rng) for _ in range(words)] for kind in KINDS}


def made_up_page(rng: random.Random) -> tuple[str, list[bool]]:
    """A layout for training: html, and whether each leaf block is of the article."""
    page, labels = [], []
    language, made_up = made_up_language(), lambda: made_up_word(rng)
    # Some articles are about cookies, shops or forms, and use the words of these.
    topic, on_topic = rng.choice(KINDS), rng.choice([0, 0, 0.3, 0.6])

    def say(most: int, kind: str = "prose", least: int = 1) -> str:
        """Words of a kind of text among others: half of them in prose, most in furniture."""
        own = 0.45 if kind == "prose" else rng.uniform(0.3, 0.6) if kind == "comment" else rng.uniform(0.6, 1)
        about = on_topic if kind == "prose" else 0
        other = lambda: (rng.choice(language[topic]) if rng.random() < about else rng.choice(language["prose"]) if rng.random() < 0.45
                         else rng.choice(language[rng.choice(KINDS)]) if rng.random() < 0.08 else made_up())
        return " ".join(rng.choice(language[kind]) if rng.random() < own else other() for _ in range(rng.randint(least, max(least, most))))

    def leaf(tag: str, article: bool, text: str) -> None:
        page.append(f"<{tag}>" + (f"<a href='/x'>{text}</a>" if rng.random() < (0.05 if article else 0.5) else f"<b>{text}" if rng.random() < 0.1 else text) + f"</{tag}>")
        labels.append(article)

    def box(names: list[str], fill) -> None:
        """A box under one of the names, or without a telling name if there are none."""
        name = rng.choice(names) if names else ""
        tag = name if name in ELEMENTS and rng.random() < 0.7 else rng.choice(["div", "div", "section", "ul" if names is OTHER else "div"])
        extra = rng.choice(["", made_up()])
        page.append(f"<{tag}" + ("" if tag == name or not name + extra else f" {rng.choice(['class', 'class', 'id'])}='{name} {extra}'") + ">")
        fill()
        page.append(f"</{tag}>")

    def furniture() -> None:
        named = rng.random() < 0.6
        kind = rng.choice([k for k in KINDS if named or k != "prose"])  # a name tells enough, whatever the words

        def fill() -> None:
            least = 1 if named else 3 if kind != "comment" else 6
            if rng.random() < 0.3:  # text right inside the box
                page.append(say(30, kind, least))
                labels.append(False)
            else:
                tag = rng.choice(["li", "p", "p", "div", "h1", "h2", "h3", "td"])
                for _ in range(rng.randint(1, 7)):
                    leaf(tag, False, say(rng.choice([2, 30]), kind, 1 if kind == "menu" else least))

        box(OTHER if named else [], fill)

    def paragraphs(most: int) -> None:
        for _ in range(rng.randint(1, most)):
            leaf(rng.choice(["p", "p", "p", "p", "h2", "li", "blockquote", "pre", "td"]), True, say(rng.choice([2, 60, 60])))
            if rng.random() < 0.12:
                furniture()
            elif rng.random() < 0.04:
                box([], lambda: paragraphs(2))

    def article() -> None:
        if rng.random() < 0.8:
            leaf(rng.choice(["h1", "h2"]), True, say(12))
        paragraphs(12)

    page.append(f"<html><head><title>{say(10)}</title></head><body>")
    labels.append(False)
    wrapped = rng.random() < 0.4
    page.append(f"<div class='{made_up()}'>" if wrapped else "")
    for _ in range(rng.randint(0, 4)):
        furniture()
    if rng.random() < 0.95:
        names = ARTICLE if rng.random() < 0.6 else []
        box(names, article if rng.random() < 0.7 else lambda: box(names, article))
    for _ in range(rng.randint(0, 4)):
        furniture()
    page.append("</div>" if wrapped else "")
    return "".join(page) + "</body></html>", labels


@lru_cache(maxsize=1)
def trained_labeller(pages: int = 1500, steps: int = 500, seed: int = 5) -> tuple[np.ndarray, ...]:
    """Weights of the network, the same on every run."""
    rng, start = random.Random(seed), np.random.default_rng(seed)
    examples = [made_up_page(rng) for _ in range(pages)]
    named = np.zeros((2, BUCKETS), np.int64)
    for page, _ in examples:
        add_named_words(named, page)
    words = word_vectors(named)
    inputs = [block_inputs(leaf_blocks(page), words * np.float32(rng.choice([0.4, 0.7, 1, 1]))) for page, _ in examples]  # other tables tell less

    def slopes(step: int, params: list[np.ndarray]) -> list[np.ndarray]:
        chosen = [(step * 48 + i) % pages for i in range(48)]
        x, back, real = both_ways([inputs[i] for i in chosen])
        wanted = np.zeros(real.shape, np.float32)
        for column, i in enumerate(chosen):
            wanted[:len(examples[i][1]), column] = examples[i][1]
        scores, (states, memory1, memory2) = block_scores(params, x, back)
        error = np.where(real, 1 / (1 + np.exp(-np.clip(scores, -30, 30))) - wanted, 0)[..., None] / real.sum()
        into = (error * params[4]).astype(np.float32)
        return [*lstm_slopes(into[..., :HIDDEN], memory1), *lstm_slopes(into[..., HIDDEN:][back, np.arange(len(chosen))], memory2),
                (states * error).sum((0, 1)), error.sum()]

    draw = lambda *shape: start.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
    params = [draw(INPUTS, 4 * HIDDEN), draw(HIDDEN, 4 * HIDDEN), draw(INPUTS, 4 * HIDDEN), draw(HIDDEN, 4 * HIDDEN), draw(2 * HIDDEN), np.zeros((), np.float32)]
    return tuple(np.asarray(p, np.float32) for p in minimise(params, slopes, steps, rate=0.02, decay=1e-4))


def article_texts(pages: list[str], params: tuple[np.ndarray, ...], words: np.ndarray = NO_WORDS, most: int = 20_000) -> list[str]:
    """The article of each page: its blocks by line. Pages of like length are
    labelled together, about ``most`` blocks at once."""
    blocks = [leaf_blocks(page) for page in pages]
    texts = [""] * len(pages)
    order, first = sorted((i for i, b in enumerate(blocks) if b), key=lambda i: -len(blocks[i])), 0
    while first < len(order):
        chosen = order[first:first + max(1, most // len(blocks[order[first]]))]
        first += len(chosen)
        inputs = block_inputs([b for i in chosen for b in blocks[i]], words)
        x, back, _ = both_ways(np.split(inputs, np.cumsum([len(blocks[i]) for i in chosen])[:-1]))
        scores = block_scores(list(params), x, back)[0]
        for column, i in enumerate(chosen):
            texts[i] = "\n".join(text for (text, _), score in zip(blocks[i], scores[:, column]) if score > 0)
    return texts


def article_column(spark: SparkSession, page: Column, words: np.ndarray = NO_WORDS) -> Column:
    """Main text of a column of html; empty for null or empty html and for pages without
    an article. ``words`` comes from ``learned_words``."""
    shared = spark.sparkContext.broadcast((trained_labeller(), words))

    def batch(pages: pa.Array) -> pa.Array:
        texts = []
        for first in range(0, len(pages), 500):
            texts += article_texts([p or "" for p in pages.slice(first, 500).to_pylist()], *shared.value)
        return pa.array(texts, pa.string())

    return F.arrow_udf(batch, "string").asNondeterministic()(page)


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    found = pages.select("page_id", "url", article_column(spark, F.col("html"), learned_words(pages)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
