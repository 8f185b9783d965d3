"""Encode documents into SentencePiece ids, and decode them again.

The words of the corpus are encoded as tables. Every substring that may be a
piece is joined with the vocabulary; what matches are the edges of the word's
lattice; and a higher-order fold walks the lattice. The vocabularies handled
here are byte-pair ones, whose encoding isn't the path of highest total score:
the fold merges the best-scored edge over two neighbouring symbols until none is
left, which gives the ids that the sentencepiece library gives.

The most frequent words are encoded that way once and shared with all tasks in a
dictionary of bounded size. A task merges the rarer words it meets by the same
rule, many words at once, so that no document's words have to be shuffled.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.llm.text import flat_utf8, row_blocks
from docfold.session import job_folder
from docfold.sources.tables import table_path

#: No piece goes over the end of one of these: a word with the spaces before it, spaces at an end, a line break.
UNIT = re.compile(r" *[^ \n]+| +|\n")
SPACE = "▁"
LONG = 48
#: Encoded words that a task remembers, the shared ones included.
REMEMBERED = 1 << 17
#: Bytes of text that are split into words at once.
BLOCK = 1 << 20


@dataclass
class Vocabulary:
    scores: dict[str, float]  # of the pieces that merging can make, with plain spaces
    ids: dict[str, int]
    first_byte: int  # id of byte 0; the other bytes follow
    texts: list[bytes]  # by id, what decoding gives
    characters: np.ndarray  # by code point, the id of its piece or -1
    ranks: np.ndarray  # by id, the place of its score; -1 at the end, for no piece
    pairs: np.ndarray  # ids of two pieces that make a third, as one sorted number
    made: np.ndarray  # the piece that each pair makes

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        every = range(model.vocab_size())
        plain = {i: model.id_to_piece(i).replace(SPACE, " ") for i in every
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
        bytes_at = [i for i in every if model.is_byte(i)]
        if bytes_at != list(range(bytes_at[0], bytes_at[0] + 256)) or any(UNIT.fullmatch(p) is None for p in plain.values()):
            raise ValueError(f"{path}: byte pieces must be in a row, and pieces within a word")
        texts = [plain[i].encode() if i in plain else bytes([i - bytes_at[0]]) if model.is_byte(i) else b"" for i in every]
        scores, ids = {p: model.get_score(i) for i, p in plain.items()}, {p: i for i, p in plain.items()}
        characters, ranks = np.full(0x110000, -1, np.int32), np.full(len(texts) + 1, -1, np.int32)
        for piece, i in ids.items():
            if len(piece) == 1:
                characters[ord(piece)] = i
        ranks[list(ids.values())] = np.unique(list(scores.values()), return_inverse=True)[1]
        joins = sorted((ids[p[:cut]] * len(texts) + ids[p[cut:]], i) for p, i in ids.items()
                       for cut in range(1, len(p)) if p[:cut] in ids and p[cut:] in ids)
        pairs, made = np.array([*joins, (np.iinfo(np.int64).max, -1)], np.int64).T
        return cls(scores, ids, bytes_at[0], texts, characters, ranks, pairs.copy(), made.copy())

    @cached_property
    def laid_out(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The texts of all pieces end to end, their sizes and starts."""
        sizes = np.array([len(t) for t in self.texts])
        return np.frombuffer(b"".join(self.texts), np.uint8), sizes, np.cumsum(sizes) - sizes

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of ``ids``: pieces end to end, without the space before the first."""
        blob, sizes, starts = self.laid_out
        long = sizes[ids]
        return blob[np.arange(long.sum()) + np.repeat(starts[ids] - np.cumsum(long) + long, long)].tobytes().removeprefix(b" ")

    def symbol_ids(self, symbols: list[str]) -> bytes:
        """Ids as 32-bit integers; a character without a piece becomes its bytes."""
        ids = [i for s in symbols for i in ([self.ids[s]] if s in self.ids else [self.first_byte + b for b in s.encode()])]
        return array("i", ids).tobytes()

    def encode_unit(self, unit: str) -> bytes:
        """Merge the best-scored pair of neighbours, the first of equals, until none is a piece."""
        symbols, scores = list(unit), self.scores
        if len(symbols) > LONG:
            return self.symbol_ids(self.merge_long(symbols))
        pairs = [scores.get(a + b) for a, b in zip(symbols, symbols[1:])]
        while True:
            best = at = None
            for i, score in enumerate(pairs):
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if at is None:
                return self.symbol_ids(symbols)
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
            del pairs[at]
            if at:
                pairs[at - 1] = scores.get(symbols[at - 1] + symbols[at])
            if at < len(pairs):
                pairs[at] = scores.get(symbols[at] + symbols[at + 1])

    def pieces_from(self, ids: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The piece that each symbol in ``at`` makes with the next one of its word, or -1."""
        after = np.minimum(at + 1, len(ids) - 1)
        pair = ids[at] * len(self.texts) + ids[after]
        place = np.searchsorted(self.pairs, pair)
        return np.where((self.pairs[place] == pair) & (word[after] == word[at]) & (after > at), self.made[place], -1)

    def encode_units(self, units: list[str]) -> list[bytes]:
        """``encode_unit`` of each word. Every step makes one merge in each word that has one left."""
        sizes = np.array([len(u) for u in units], np.int64)
        ids = self.characters[np.frombuffer("".join(units).encode("utf-32-le"), np.uint32)].astype(np.int64)
        word = np.repeat(np.arange(len(units)), sizes)
        alone = sizes > LONG
        alone[word[ids < 0]] = True  # a character without a piece
        ids, word = ids[~alone[word]], word[~alone[word]]
        made = self.pieces_from(ids, word, np.arange(len(ids)))
        ended = []
        while len(ids):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            ranks = self.ranks[made]
            best = np.repeat(np.maximum.reduceat(ranks, starts), np.diff(starts, append=len(ids)))
            ended.append((word[best < 0], ids[best < 0]))
            more = best >= 0
            ids, word, made, top = ids[more], word[more], made[more], np.flatnonzero((ranks == best)[more])
            left = top[np.diff(word[top], prepend=-1) != 0]  # the first of equals
            ids[left] = made[left]
            rest = np.ones(len(ids), bool)
            rest[left + 1] = False
            ids, word, made = ids[rest], word[rest], made[rest]
            left -= np.arange(len(left))
            changed = np.concatenate([left, np.maximum(left - 1, 0)])
            made[changed] = self.pieces_from(ids, word, changed)
        word, ids = (np.concatenate(part) for part in zip(*ended)) if ended else (word, ids)
        data = ids[np.argsort(word, kind="stable")].astype(np.int32).tobytes()
        ends = 4 * np.cumsum(np.bincount(word, minlength=len(units)))
        return [self.encode_unit(unit) if single else data[start:end]
                for unit, single, (start, end) in zip(units, alone.tolist(), pairwise([0, *ends.tolist()]))]

    def merge_long(self, symbols: list[str]) -> list[str]:
        """The same for very long words, with a heap of candidate pairs."""
        after, before = [*range(1, len(symbols)), -1], [*range(-1, len(symbols) - 1)]
        heap: list[tuple[float, int, int, str]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right >= 0 and (score := self.scores.get(pair := symbols[left] + symbols[right])) is not None:
                heapq.heappush(heap, (-score, left, right, pair))

        for i in range(len(symbols) - 1):
            offer(i, i + 1)
        while heap:
            _, left, right, pair = heapq.heappop(heap)
            if after[left] != right or symbols[left] + symbols[right] != pair or not symbols[left]:
                continue
            symbols[left], symbols[right], after[left] = pair, "", after[right]
            if after[right] >= 0:
                before[after[right]] = left
            after[right] = -1
            offer(before[left], left)
            offer(left, after[left])
        return [s for s in symbols if s]


def frequent_words(docs: DataFrame, most: int) -> DataFrame:
    """The most frequent words of column ``text`` (at most ``most``), each after a space."""
    spark = docs.sparkSession
    store = job_folder(spark, "words")
    words = docs.select(F.explode(F.split(F.translate("text", SPACE, " "), "[ \n]+")).alias("word"))
    (words.groupBy("word").count().where((F.col("count") > 1) & (F.col("word") != "") & (F.length("word") < LONG // 2))
     .select(F.concat(F.lit(" "), "word").alias("word"), "count").write.parquet(store))
    counted = spark.read.parquet(store)
    room, least = most, None
    for count, words_with_it in counted.groupBy("count").agg(F.count("*")).orderBy(F.desc("count")).toLocalIterator():
        if words_with_it > room:
            break
        room, least = room - words_with_it, count
    return counted.where(F.col("count") >= least if least is not None else F.lit(False)).select("word")


def encode_words(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``word`` and its ``ids``, through the lattice of each distinct word."""
    spark = words.sparkSession
    pieces = spark.createDataFrame(pa.table({"piece": list(vocabulary.ids), "id": pa.array(vocabulary.ids.values(), pa.int32()), "score": list(vocabulary.scores.values())}))
    longest = max(map(len, vocabulary.ids))
    size = F.length("word")
    spans = F.flatten(F.transform(F.sequence(F.lit(0), size - 1), lambda i: F.transform(
        F.sequence(i + 1, F.least(i + longest, size)), lambda j: F.struct(i.alias("start"), j.alias("end")))))
    edges = (words.select("word", F.explode(spans).alias("at")).select("word", "at.*")
             .withColumn("piece", F.substring("word", F.col("start") + 1, F.col("end") - F.col("start")))
             .join(F.broadcast(pieces), "piece", "left"))  # as many rows as the vocabulary has pieces
    lattice = edges.groupBy("word").agg(F.collect_list(F.when(F.col("id").isNotNull(), F.struct("score", (-F.col("start")).alias("first"), "start", "end", "id"))).alias("edges"))

    def merge(cuts: Column, _: Column) -> Column:
        over_two = F.filter("edges", lambda e: (F.array_position(cuts, e["start"]) + 2 == F.array_position(cuts, e["end"])) & F.array_contains(cuts, e["start"]))
        best = F.array_max(over_two)
        return F.when(best.isNull(), cuts).otherwise(F.filter(cuts, lambda c: (c <= best["start"]) | (c >= best["end"])))

    cuts = F.aggregate(F.sequence(F.lit(1), size), F.sequence(F.lit(0), size), merge)

    def ids_between(start: Column, end: Column) -> Column:
        edge = F.filter("edges", lambda e: (e["start"] == start) & (e["end"] == end))
        code = F.hex(F.encode(F.substring("word", start + 1, end - start), "UTF-8"))
        in_bytes = F.transform(F.sequence(F.lit(1), F.length(code), F.lit(2)), lambda i: F.conv(F.substring(code, i, F.lit(2)), 16, 10).cast("int") + vocabulary.first_byte)
        return F.when(F.size(edge) > 0, F.transform(edge, lambda e: e["id"])).otherwise(in_bytes)

    symbols = F.zip_with(F.slice("cuts", F.lit(1), F.size("cuts") - 1), F.slice("cuts", F.lit(2), F.size("cuts") - 1), ids_between)
    return lattice.withColumn("cuts", cuts).select("word", F.flatten(symbols).alias("ids"))


def encode_column(text: Column, shared: Broadcast) -> Column:
    """Ids of a text column, and whether they decode to the text again; ``shared``
    holds the frequent words and the vocabulary."""
    def batches(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        frequent, vocabulary = shared.value
        known = dict(frequent)
        for batch in texts:
            flat, bounds = flat_utf8(batch)
            found, sizes, same = [np.zeros(0, np.int32)], [0], []
            for first, last in row_blocks(bounds, BLOCK):
                own_texts = [flat[start:end].tobytes() for start, end in pairwise(bounds[first:last + 1])]
                units = [UNIT.findall(" " + text.decode().replace(SPACE, " ")) if text else [] for text in own_texts]
                if len(known) > REMEMBERED:
                    known = dict(frequent)
                new = list(set().union(*units).difference(known))
                known.update(zip(new, vocabulary.encode_units(new)))
                ids = [np.frombuffer(b"".join(map(known.__getitem__, own)), np.int32) for own in units]
                same += [vocabulary.decode(own) == text for own, text in zip(ids, own_texts)]
                sizes += [len(own) for own in ids]
                found.append(np.concatenate(ids))
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(np.concatenate(found)))
            yield pa.StructArray.from_arrays([lists, pa.array(same, pa.bool_())], ["ids", "round_trip"])

    return F.arrow_udf(batches, "ids array<int>, round_trip boolean").asNondeterministic()(text)


def decode_column(ids: Column, vocabulary: Vocabulary) -> Column:
    """Text of a column of ids; empty for null."""
    def batches(lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in lists:
            found = [vocabulary.decode(own.values.to_numpy()) if own.is_valid and len(own.values) else b"" for own in batch]
            yield pa.array([text.decode(errors="replace") for text in found], pa.string())

    return F.arrow_udf(batches, "string").asNondeterministic()(ids)


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, dictionary_words: int = 1 << 15) -> DataFrame:
    """``docs`` with ``ids``, the pieces of column ``text``, and ``round_trip``, whether
    they decode to the text again (they do unless it holds the sign that stands for
    a space). Null and empty texts have no ids.

    Existing columns of these names are replaced. ``dictionary_words`` bounds the
    shared dictionary and has no effect on the result.
    """
    known = encode_words(frequent_words(docs.select("text"), dictionary_words), vocabulary).toArrow()
    frequent = {word: np.array(ids, np.int32).tobytes() for word, ids in zip(known["word"].to_pylist(), known["ids"].to_pylist())}
    encoded = encode_column(F.col("text"), docs.sparkSession.sparkContext.broadcast((frequent, vocabulary)))
    kept = docs.drop("ids", "round_trip")
    return kept.withColumn("_encoded", encoded).select(*(F.col(f"`{c}`") for c in kept.columns), "_encoded.*")


def encoded_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id``, ``ids``, their number, and whether they decode to the text again."""
    encoded = encode_documents(docs.select("doc_id", "text"), Vocabulary.load(vocabulary_path))
    return encoded.select("doc_id", "ids", F.size("ids").alias("n_tokens"), "round_trip")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids. ``TOKENIZER_DIR`` names the folder of vocabularies."""
    return encoded_documents(spark.read.parquet(table_path(tables_dir, "documents")), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
