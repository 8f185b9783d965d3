"""Licence notices in documents, found by diagonal voting.

Documents and licence templates are compared by the hashes of all pairs of
successive words. A pair that occurs at word ``p`` of a document and word ``t``
of a template votes for the diagonal ``p - t``: where the template would start.
Votes of neighbouring diagonals join, so that a few changed words do no harm,
and a span counts if enough of its template's pairs are there, in their order.
Everything is one scan with DataFrame functions: no row passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.sources.tables import table_path

#: Phrases that name a licence; all their words must stand in a row.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Openings of well-known licence notices; some words may differ.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms": "gpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "this work is licensed under a creative commons attribution": "cc-by",
}

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def template_pairs(spark: SparkSession) -> DataFrame:
    """Each word pair of each template: hash, words, template, place and votes to win."""
    rows = [(text, label, text in PHRASES, i, a, b, len(text.split()) - 1)
            for text, label in {**PHRASES, **NOTICES}.items()
            for i, (a, b) in enumerate(zip(text.split(), text.split()[1:]))]
    pairs = spark.createDataFrame(rows, "template string, label string, phrase boolean, place int, a string, b string, pairs int")
    return pairs.withColumn("hash", F.xxhash64("a", "b"))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def notice_spans(diagonals: Column, drift: int, share: float) -> Column:
    """The spans of a document that hold at least ``share`` of a notice's pairs.

    Each pair of the notice counts once, and only in a row of pairs that stand
    in the notice's order, each at most ``drift`` diagonals from the one before.
    So a span is about as long as its notice, and a pair that a text repeats
    doesn't add up. Of rows that overlap, the longest counts.
    """
    pair = "struct<template:string,at:int,place:int,label:string,pairs:int,votes:int,start:int,first:int>"
    pairs = F.flatten(F.transform(diagonals, lambda d: F.transform(
        F.filter(F.sequence(F.lit(0), d["pairs"] - 1), lambda place: F.getbit(d["places"], place) == 1),
        lambda place: F.struct(d["template"].alias("template"), (d["start"] + place).alias("at"), place.alias("place"),
                               d["label"].alias("label"), d["pairs"].alias("pairs")))))

    def longest_row(near: Column, p: Column) -> Column:
        """``p`` at the end of the longest row that it continues."""
        before = F.filter(near, lambda q: (q["at"] < p["at"]) & (q["place"] < p["place"])
                          & (F.abs(p["at"] - p["place"] - q["at"] + q["place"]) <= drift))
        alone = F.struct(F.lit(0).alias("votes"), p["at"].alias("first"), (p["at"] - p["place"]).alias("start"))
        best = F.array_max(F.concat(F.array(alone), F.transform(before, lambda q: F.struct(q["votes"], q["first"], q["start"]))))
        return F.transform(F.array(best), lambda b: F.struct(
            p["template"].alias("template"), p["at"].alias("at"), p["place"].alias("place"), p["label"].alias("label"), p["pairs"].alias("pairs"),
            (b["votes"] + 1).alias("votes"), b["start"].alias("start"), b["first"].alias("first")))

    def add_pair(s: Column, p: Column) -> Column:
        # No pair further back can be continued.
        near = F.filter(s["near"], lambda q: (q["template"] == p["template"]) & (q["at"] >= p["at"] - p["pairs"] - drift))
        return F.transform(longest_row(near, p), lambda new: add_row(s, near, new))[0]

    def add_row(s: Column, near: Column, new: Column) -> Column:
        counts = new["votes"] >= share * new["pairs"]
        same = (s["open"]["template"] == new["template"]) & (new["first"] <= s["open"]["at"])
        return F.struct(
            F.concat(near, F.array(new)).alias("near"),
            F.when(counts & ~same, F.concat(s["done"], F.array(s["open"]))).otherwise(s["done"]).alias("done"),
            F.when(counts & (~same | (new["votes"] > s["open"]["votes"])), new).otherwise(s["open"]).alias("open"))

    none = F.array().cast(f"array<{pair}>")
    nothing = F.from_json(F.lit('{"template":"","at":-1,"pairs":0}'), pair)
    spans = F.aggregate(F.array_sort(pairs), F.struct(none.alias("near"), none.alias("done"), nothing.alias("open")), add_pair,
                        lambda s: F.concat(s["done"], F.array(s["open"])))
    return F.filter(spans, lambda g: g["pairs"] > 0)


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", drift: int = 3,
                  share: float = 0.6) -> DataFrame:
    """For every row: ``doc_id``, ``n_words``, ``n_base`` (places of phrases),
    ``first_word`` and ``last_word`` (where the first and last of them start),
    ``base_labels``, ``labels`` and ``score`` (the best share of a template
    found); also ``spans`` with the label, first word and share of each find.

    Diagonals up to ``drift`` apart join, and a notice counts from ``share`` of
    its pairs, each counted once and in order. Null and wordless texts have no words and null places, empty
    labels and score 0. Repeated rows stay repeated.
    """
    words = F.array_remove(F.split(ascii_lower(F.coalesce(F.col(text_column), F.lit(""))), NOT_WORD), "")
    rows = docs.select(F.col(id_column).alias("doc_id"), F.monotonically_increasing_id().alias("row"), words.alias("words"))
    rows = rows.withColumn("n_words", F.size("words").cast("long"))
    # One word at least, so that every document keeps a row.
    nexts = F.slice("words", F.lit(2), F.greatest(F.size("words"), F.lit(1)))
    pairs = rows.select("doc_id", "row", "n_words", F.posexplode_outer(F.arrays_zip(F.col("words").alias("a"), nexts.alias("b"))).alias("at", "pair"))
    pairs = pairs.select("doc_id", "row", "n_words", "at", F.col("pair.a").alias("doc_a"), F.col("pair.b").alias("doc_b"))
    templates = F.broadcast(template_pairs(docs.sparkSession))  # the constants above
    hits = pairs.join(templates, (F.xxhash64("doc_a", "doc_b") == F.col("hash")) & (F.col("doc_a") == F.col("a")) & (F.col("doc_b") == F.col("b")), "left")
    # A place votes once for a diagonal at most, so the sum of their bits is the set of places.
    diagonals = (hits.withColumn("start", F.col("at") - F.col("place"))
                 .groupBy("doc_id", "row", "n_words", "template", "label", "phrase", "pairs", "start")
                 .agg(F.count("place").alias("votes"), F.sum(F.expr("shiftleft(1L, place)")).alias("places")))
    of_document = diagonals.groupBy("doc_id", "row", "n_words").agg(
        F.collect_list(F.when(F.col("phrase") & (F.col("votes") == F.col("pairs")), F.struct("start", "label"))).alias("base"),
        F.collect_list(F.when(~F.col("phrase"), F.struct("template", "start", "places", "label", "pairs"))).alias("notices"))
    found = F.transform(notice_spans(F.col("notices"), drift, share), lambda g: F.struct(
        F.greatest(g["start"], F.lit(0)).alias("first_word"), g["label"].alias("label"), (g["votes"] / g["pairs"]).alias("share")))
    base = F.transform("base", lambda b: F.struct(b["start"].alias("first_word"), b["label"].alias("label"), F.lit(1.0).alias("share")))
    spans = of_document.select("doc_id", "n_words", "base", F.array_sort(F.concat(base, found)).alias("spans"))
    names = lambda column: F.array_join(F.array_sort(F.array_distinct(F.col(column)["label"])), ",")
    return spans.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(F.col("base")["start"]).cast("long").alias("first_word"), F.array_max(F.col("base")["start"]).cast("long").alias("last_word"),
        names("base").alias("base_labels"), names("spans").alias("labels"),
        F.coalesce(F.array_max(F.col("spans")["share"]), F.lit(0.0)).alias("score"), "spans")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names or quotes."""
    return scan_licenses(spark.read.parquet(table_path(tables_dir, "documents"))).drop("spans")
