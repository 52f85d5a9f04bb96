"""License phrases and notices in texts, found by an exact set-similarity join.

A text is read as blocks of ``2 * half`` words, each ``half`` words after the
last, where ``half`` is the length of the longest template; so every passage as
long as a template lies whole in the block in whose first half it starts.  A
block meets a template if it contains the template's share of distinct words:
all of a phrase, ``share`` of a notice.

All words are put in one order, rarest in the documents first.  A block that
misses at most m words of a template holds one of its m + 1 rarest ones, so only
these meet in a join (prefix filter).  Pairs with too few words in the block
(length filter) or after the first shared word (positional filter) are dropped,
the rest is counted.  No block that meets a template is lost.

Words are runs of letters, digits and anything outside ASCII, with A-Z in lower
case.  A null text counts as empty; documents without a match keep their row;
repeated rows each get the same result.  Only Spark functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import expressions as E
from . import staging
from .decontamination import words

#: Phrases that name a license wherever their words stand in a row.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Opening sentences of common notices, recognised also if a few words differ.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "licensed under the gnu general public license version 2": "gpl-2.0",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
    "public license as published by the free software foundation": "gpl",
    "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser "
    "general public license as published by the free software foundation": "lgpl",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that "
    "the following conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by-4.0",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

#: Part of a notice's distinct words that a block must contain.
SHARE = 0.9

_TEMPLATE = "word string, at int, label string, phrase array<string>, bag array<string>, least int"


def _index(templates: list[tuple[str, list[str], float, bool]], ordered: list[str]) -> list[tuple]:
    """One row for each word that a matching block may hold first: its place in the template, and the template."""
    place = {word: i for i, word in enumerate(ordered)}
    rows = []
    for label, sequence, share, is_phrase in templates:
        bag = sorted(set(sequence), key=place.__getitem__)
        least = max(1, math.ceil(share * len(bag) - 1e-9))
        rows += [(word, i, label, sequence if is_phrase else None, bag, least)
                 for i, word in enumerate(bag[:len(bag) - least + 1])]
    return rows


def _blocks(w: Column, half: int) -> Column:
    """Overlapping blocks of ``2 * half`` words, numbered from 0."""
    count = F.ceil(F.size(w) / half).cast("int")
    return F.transform(E.positions(count), lambda i: F.struct(
        i.alias("number"), F.slice(w, i * half + 1, 2 * half).alias("words")))


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  share: float = SHARE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its number of words, the places of phrases and the notices that its blocks contain.

    ``places`` holds (start, label), by start; ``notices`` holds (label, share of
    the notice's words in the best block), by label.
    """
    spark = docs.sparkSession
    templates = [(label, text.split(), 1.0, True) for text, label in phrases.items() if text.split()] + \
        [(label, text.split(), share, False) for text, label in notices.items() if text.split()]
    half = max((len(sequence) for _, sequence, _, _ in templates), default=1)
    vocabulary = sorted({word for _, sequence, _, _ in templates for word in sequence})

    text = F.col(text_col)
    counts = dict(docs.select(F.explode(F.array_intersect(words(text), F.lit(vocabulary).cast("array<string>"))).alias("word"))
                  .groupBy("word").count().collect())  # at most one row for each word of the templates
    ordered = sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))
    index = _index(templates, ordered)
    first_words = F.lit(sorted({row[0] for row in index})).cast("array<string>")

    def promising(w: Column) -> Column:
        return F.when(F.arrays_overlap(w, first_words),
                      F.filter(_blocks(w, half), lambda b: F.arrays_overlap(b["words"], first_words)))

    parsed = staging.stored(docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
        E.let(words(text), lambda w: F.struct(F.size(w).cast("bigint").alias("n_words"), promising(w).alias("blocks"))).alias("p"))
        .select("doc_id", "text_hash", "p.*"), "license-blocks")

    left = parsed.select("doc_id", "text_hash", F.explode("blocks").alias("block")).withColumn(
        "known", F.array_intersect(F.lit(ordered).cast("array<string>"), "block.words"))  # in the common order
    pairs = left.select("*", F.posexplode("known").alias("from", "word")).join(spark.createDataFrame(index, _TEMPLATE), "word") \
        .where(F.size("known") >= F.col("least")) \
        .where(F.least(F.size("bag") - F.col("at"), F.size("known") - F.col("from")) >= F.col("least")) \
        .withColumn("shared", F.array_intersect("bag", "known")) \
        .where((F.size("shared") >= F.col("least")) & (F.get("shared", F.lit(0)) == F.col("word")))  # each pair once

    starts = F.filter(E.positions(F.lit(half)), lambda i: F.slice("block.words", i + 1, F.size("phrase")) == F.col("phrase"))
    places = F.transform(starts, lambda i: F.struct(
        (i + F.col("block.number") * half).cast("bigint").alias("start"), F.col("label").alias("label")))
    notice = F.when(F.col("phrase").isNull(), F.struct("label", (F.size("shared") / F.size("bag")).alias("share")))
    hits = pairs.select("doc_id", "text_hash", F.when(F.col("phrase").isNotNull(), places).alias("places"), notice.alias("notice")) \
        .groupBy("doc_id", "text_hash").agg(
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("places")))).alias("places"),
            F.collect_set("notice").alias("notices"))
    best = F.transform(F.array_distinct("notices.label"), lambda x: F.struct(x.alias("label"), F.array_max(F.transform(
        F.filter("notices", lambda n: n["label"] == x), lambda n: n["share"])).alias("share")))
    hits = hits.select(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"), "places", F.array_sort(best).alias("notices"))
    same = parsed["doc_id"].eqNullSafe(hits["_doc_id"]) & (parsed["text_hash"] == hits["_text_hash"])
    return parsed.join(hits, same, "left").select(
        "doc_id", "n_words",
        F.coalesce("places", F.array().cast("array<struct<start:bigint,label:string>>")).alias("places"),
        F.coalesce("notices", F.array().cast("array<struct<label:string,share:double>>")).alias("notices"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which licenses each of the ``documents`` names, where, and how much of the best template it contains."""
    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    found = find_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
    named = F.size("places") > 0
    return found.select(
        "doc_id", "n_words", F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places.start").alias("first_word"), F.array_max("places.start").alias("last_word"),
        joined(F.col("places.label")).alias("base_labels"),
        joined(F.concat("places.label", "notices.label")).alias("labels"),
        F.when(named, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"))
