"""Operators on single documents, against plain versions, an exact round trip or held-out labels."""

from __future__ import annotations

import itertools
import os
import struct

import plain
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from shopflow.llm import bpe, jobs, pii
from shopflow.llm.calibration import fit_isotonic
from shopflow.llm.licenses import scan_licenses
from shopflow.llm.toxicity import score_toxicity, toxic_features


def _licenses(df):
    return sorted(((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels)
                   for r in scan_licenses(df).collect()), key=str)


def test_license_places(spark, documents, odd_documents):
    table, texts = documents
    assert _licenses(table) == sorted(((i, *plain.license_places(t)) for i, t in texts.items()), key=str)
    table, rows = odd_documents
    assert _licenses(table) == sorted(((i, *plain.license_places(t)) for i, t, _ in rows), key=str)
    assert scan_licenses(table.limit(0)).count() == 0


def test_license_notices_may_differ_by_a_word(spark):
    text = "Redistribution and use in source and in binary forms, with or without modification, are permitted"
    rows = [(1, text), (2, "the GNU GPL"), (3, "MIT License, then CC-BY; MIT license")]
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1].labels, found[1].n_base) == ("bsd", 0) and 0.8 <= found[1].score < 1
    assert (found[2].labels, found[2].score) == ("", 0)
    assert (found[3].base_labels, found[3].n_base, found[3].first_word, found[3].last_word) == ("cc-by,mit", 3, 0, 5)


def test_tokens_equal_those_of_a_public_tokenizer(spark, documents, odd_documents):
    ranks = bpe.read_ranks()
    public = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    table, texts = documents
    odd = odd_documents[0].where("length(text) < 10000 or text is null")  # the public tokenizer is slow on one long word
    for df in (table, odd):
        known = df.select("doc_id", "text").collect()
        found = bpe.decode_documents(bpe.encode_documents(df)).collect()
        assert len(found) == len(known)
        expected = sorted((str(r.doc_id), public.encode_ordinary(r.text or ""), (r.text or "").encode()) for r in known)
        assert sorted((str(r.doc_id), list(struct.unpack(f"<{len(r.ids) // 4}I", r.ids)), bytes(r.decoded))
                      for r in found) == expected
    whole = odd_documents[0].where("length(text) >= 10000")
    for row in bpe.decode_documents(bpe.encode_documents(whole)).join(whole.select("doc_id", "text"), "doc_id").collect():
        assert bytes(row.decoded).decode() == row.text


# Made-up texts for the patterns.
PERSONAL = ["a@b@c.com, x.y+z@q-1.de.", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8 and 300.1.1.1", "4111 1111 1111 1111-",
            "+1 (555) 010-9999) +12 +49 30 1234567890 1", "@@a@b..c@d.e", "1-1 1--1", "٣+1 234 567 89 00", "", None]


def test_personal_data(spark, documents, odd_documents):
    find = pii.personal_data(spark)
    made = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    for df in (documents[0], made, odd_documents[0].where("doc_id < 5 or doc_id > 7 or doc_id is null")):
        for row in df.select("text", find("text").alias("found")).collect():
            base, spans = ([(s.start, s.end, s.kind) for s in found] for found in (row.found.base, row.found.spans))
            assert base == plain.personal_data(row.text), row.text
            assert set(base) <= set(spans)
    assert odd_documents[0].select(find("text").alias("found")).where("size(found.base) > 0").count() == 0


def test_the_field_adds_what_patterns_miss():
    texts = ["please call (375) 555-4393 today", "in 2024 there were 17 of them", "mail müller@bücher.example, thanks",
             "version 3.10.2 of 12.05.2024"]
    found = [[text[s:e] for s, e, _ in spans] for text, (_, spans) in zip(texts, pii.find_spans(texts, pii.SpanTagger()))]
    assert found == [["(375) 555-4393"], [], ["müller@bücher.example"], []]


def _held_out(df, labels, remainder, divisor):
    known = labels.where(F.crc32(F.col("doc_id").cast("string")) % divisor == remainder)
    return df.join(known, "doc_id").select("score", "label").collect()


def test_quality_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = jobs.quality_scores(spark, folder)
    labels = jobs.read(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    rows = _held_out(found, labels, 0, 5)
    assert sum((r.score >= 0.3) == (r.label == 1) for r in rows) >= 0.93 * len(rows)


def test_quality_without_labels_and_of_odd_rows(spark, odd_documents):
    none = spark.createDataFrame([], "doc_id long, quality int")
    model, statistics = jobs.fitted_quality(odd_documents[0], none)
    scores = [r[0] for r in odd_documents[0].select(model.score(F.col("text"))).collect()]
    assert len(scores) == statistics.count() == len(odd_documents[1]) and all(0 <= s <= 1 for s in scores)


def test_toxic_documents(spark, odd_documents):
    rows = [(i, "you are a pathetic moron" if i % 3 == 0 else f"a calm text of number {i}") for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("label"))
    scores = {r.doc_id: r.score for r in score_toxicity(docs, labels.where("doc_id < 60")).collect()}
    assert min(scores[i] for i in range(0, 90, 3)) >= 0.7 > 0.3 > max(scores[i] for i in range(1, 90, 3))
    odd = score_toxicity(odd_documents[0], labels.limit(0)).collect()
    assert [r.score for r in odd] == [0.0] * len(odd_documents[1])


def test_toxic_documents_of_a_rare_language(spark):
    # Made-up texts: many insults in one language, and one insult in a few texts of another.
    insults = ["".join(pair) + "wit" for pair in itertools.product("bcdfghklmnpr", "aeiouyäöüé")]
    rows = [("en", 1, f"you are a {insults[i // 10]} and number {i}") for i in range(1200)]
    rows += [("es", 1, f"eres un bobazo con el número {i}") for i in range(16)]
    rows += [("en", 0, f"you are a guest and number {i}") for i in range(3600)]
    rows += [("es", 0, f"eres un amigo con el número {i}") for i in range(400)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, lang string, label int, text string")
    held_out = F.col("doc_id") % 4 == 3
    scores = score_toxicity(docs, docs.where(~held_out).select("doc_id", "label"))
    found = docs.where(held_out).join(scores, "doc_id").groupBy("lang", "label").agg(F.avg((F.col("score") >= 0.7).cast("int")))
    assert {tuple(row) for row in found.collect()} == {("en", 1, 1.0), ("es", 1, 1.0), ("en", 0, 0.0), ("es", 0, 0.0)}


def test_disguised_insults_are_counted():
    plain_text, disguised = (toxic_features(t, frozenset([b"idiot"])) for t in (b"an idiot", b"an id1o.t"))
    assert plain_text[0] > 0 and disguised[7] > 0


def test_calibration_never_falls(spark):
    rows = [(i / 100, int(i % 7 < i / 15)) for i in range(100)]
    levels = fit_isotonic(spark.createDataFrame(rows, "score double, label int"))
    assert levels == sorted(levels) and 0 <= levels[0] < levels[-1] <= 1 and len(levels) == 1001
    assert fit_isotonic(spark.createDataFrame([], "score double, label int"))[300] == pytest.approx(0.3, abs=0.01)


def test_texts_of_a_batch_are_taken_in_slices():
    sizes, texts = [], pa.array([str(i) for i in range(1201)])

    def same(part):
        sizes.append(len(part))
        return part

    assert pii._by_slices(same)(texts).equals(texts) and sizes == [500, 500, 201]
    assert pii._by_slices(same)(texts[:0]).equals(texts[:0])
