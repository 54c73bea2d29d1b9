"""License notices in documents, found by diagonal voting.

Every pair of neighbouring words of a text is hashed and joined with the word
pairs of short license phrases. A pair at word ``pos`` that equals the pair at
``at`` of a phrase votes for the diagonal ``pos - at``: the place where the
phrase would start. A phrase whose pairs all vote for one diagonal stands there
word for word; votes of neighbouring diagonals are merged, so that a notice
with a word more or less is found as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.words import word_windows, words

# Phrases that are counted only where their words stand consecutively.
PHRASES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)
# Notices that may differ by a few words.
NOTICES = (
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("this program is free software you can redistribute it and or modify it under the terms", "gpl"),
    ("gnu lesser general public license", "lgpl"),
    ("gnu affero general public license", "agpl"),
    ("mozilla public license", "mpl"),
    ("eclipse public license", "epl"),
    ("creative commons attribution", "cc-by"),
    ("released into the public domain", "public-domain"),
    ("all rights reserved", "all-rights-reserved"),
)


def _phrase_pairs(spark, phrases, notices) -> DataFrame:
    """One row per word pair of each phrase; at most 62 pairs, one bit each."""
    rows = []
    for i, (text, label, exact) in enumerate([(*p, True) for p in phrases] + [(*n, False) for n in notices]):
        parts = text.split()
        if not 2 <= len(parts) <= 63:
            raise ValueError(f"a license phrase needs 2 to 63 words: {text!r}")
        rows += [(a, b, i, at, len(parts) - 1, label, exact) for at, (a, b) in enumerate(zip(parts, parts[1:]))]
    return spark.createDataFrame(
        rows, "t0 string, t1 string, phrase int, at long, pairs int, label string, exact boolean")


def scan_licenses(docs: DataFrame, phrases=PHRASES, notices=NOTICES, drift: int = 2,
                  coverage: float = 0.8) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: number of places
    of ``phrases`` and their first and last word position; ``base_labels`` and
    ``labels``: distinct sorted labels of the phrases, and of phrases and
    notices together; ``score``: share of the best phrase or notice that was
    found, 0 where no label was. A notice counts from ``coverage`` of its word
    pairs within ``drift`` diagonals.

    Null and empty texts have no words, no places (null positions) and empty
    labels. Repeated rows and rows without an id each keep their own result.
    """
    pairs = F.broadcast(_phrase_pairs(docs.sparkSession, phrases, notices)
                        .withColumn("hash", F.xxhash64("t0", "t1")))
    texts = docs.select("doc_id", words(F.col("text")).alias("words")).withColumn(
        "row", F.monotonically_increasing_id())
    places = word_windows(texts, 2, "row", "doc_id").withColumn("hash", F.xxhash64("w0", "w1"))
    # The row after the last word joins a row of its own, which carries the word count.
    end = docs.sparkSession.createDataFrame(
        [(None, None, -1, 0, 1, None, False)], pairs.drop("hash").schema).withColumn(
        "hash", F.xxhash64(F.lit(None).cast("string"), F.lit(None).cast("string")))
    votes = (places.join(F.broadcast(pairs.unionByName(end)), "hash")
             .where(F.col("w0").eqNullSafe(F.col("t0")) & (F.col("w1").eqNullSafe(F.col("t1"))))
             .groupBy("row", "doc_id", "phrase", "pairs", "label", "exact", (F.col("pos") - F.col("at")).alias("start"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(at as int))")).alias("found")))
    # Each diagonal counts in two overlapping bands, so neighbours meet in one of them.
    width = drift + 1
    band = F.floor(F.col("start") / width)
    bands = votes.withColumn("band", F.explode(F.when(F.col("exact") | (F.col("phrase") < 0), F.array(F.col("start")))
                                               .otherwise(F.array(band, band + 1))))
    share = F.bit_count("found") / F.col("pairs")
    matches = (bands.groupBy("row", "doc_id", "phrase", "pairs", "label", "exact", "band")
               .agg(F.bit_or("found").alias("found"), F.min("start").alias("start"))
               .withColumn("share", share)
               .where((F.col("phrase") < 0) | (F.col("share") >= F.when(F.col("exact"), 1.0).otherwise(coverage))))
    base, hit = F.col("exact"), F.col("phrase") >= 0
    joined = lambda c: F.array_join(F.array_sort(F.collect_set(c)), ",")
    return matches.groupBy("row", "doc_id").agg(
        F.max(F.when(~hit, F.col("start"))).alias("n_words"),
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"),
        joined(F.when(base, F.col("label"))).alias("base_labels"),
        joined(F.when(hit, F.col("label"))).alias("labels"),
        F.coalesce(F.max(F.when(hit, F.col("share"))), F.lit(0.0)).alias("score")).drop("row")
