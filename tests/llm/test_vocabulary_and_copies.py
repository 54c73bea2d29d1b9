"""Exact copies, spelling variants and aligned tokens against plain versions."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import plain
import pytest
from pyspark.sql import functions as F

from shopflow.llm import alignment, copies, jobs, spelling
from shopflow.llm.storage import join_groups, stored


def _copies(df):
    return sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in copies.find_copies(df).collect()), key=str)


def test_exact_copies(spark, documents, odd_documents):
    table, texts = documents
    assert _copies(table) == sorted(plain.copies(texts.items()), key=str)
    odd, rows = odd_documents
    assert _copies(odd) == sorted(plain.copies((i, text) for i, text, _ in rows), key=str)
    assert _copies(odd.limit(0)) == []


def test_copies_that_part_late(spark):
    # Made-up texts: equal lengths and equal starts, so that only the whole text tells them apart.
    long = "a " * copies.START
    rows = [(1, long + "xy"), (2, long + "yx"), (3, long.replace(" ", "\n\t") + "xy"), (4, long + "xy z"), (5, None), (6, "")]
    found = copies.find_copies(spark.createDataFrame(rows, "doc_id long, text string"), F.length("text").alias("keep_id"))
    assert sorted(tuple(r)[:4] for r in found.collect()) == [
        (1, 1, 2, True), (2, 2, 1, True), (3, 1, 2, False), (4, 4, 1, True), (5, 5, 2, True), (6, 5, 2, False)]
    assert {r[0]: r[4] for r in found.collect()}[1] == len(long) + 2


def test_large_groups_are_dealt_to_several_tasks(spark):
    rows = spark.range(900).select("id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key"))
    groups = stored(rows.groupBy("key").agg(F.count("*").alias("size"), F.min("id").alias("low")), "groups")
    joined = join_groups(rows, groups, "key", "size", F.col("id"), share=10)
    expected = {i: (300, 0) if i % 3 == 0 else (1, i) for i in range(900)}
    assert {r.id: (r.size, r.low) for r in joined.collect()} == expected and joined.count() == 900


def _variants(df, **kwargs):
    rows = spelling.spelling_variants(df, **kwargs).collect()
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}
    assert len(found) == len(rows)
    return found


def test_spelling_variants(spark):
    draw = random.Random(5)
    words = {"".join(draw.choices("abé", k=draw.randint(2, 7))): draw.randint(1, 40) for _ in range(400)}
    rows = [(word,) for word, n in words.items() for _ in range(n)] + [(None,), ("",), ("x" * 3000,), ("x" * 2999 + "y",)] * 3
    counts = Counter(word for word, in rows if word and len(word) >= 3)
    counts = {word: n for word, n in counts.items() if n >= 3}
    found = _variants(spark.createDataFrame(rows, "word string"), min_length=3)
    assert found == plain.spelling_variants(counts)
    assert any(form and root != form for form, root, *_ in found.values())
    assert _variants(spark.createDataFrame([], "word string")) == {}


def test_near_words_across_many_blocks(spark, documents):
    words = spelling.letter_runs(documents[0]).groupBy("word").agg(F.count("*").alias("n")).where("length(word) >= 5")
    table = stored(words, "words")
    one, many = ({tuple(r) for r in spelling.near_words(table, size).collect()} for size in (10**6, 700))
    assert one == many and len(one) > 100
    known = sorted(r.word for r in table.collect())
    some = set(known[::40])
    assert {(a, b) for a, b, _ in one if a in some} == {(a, b) for a in some for b in known if plain.one_letter_apart(a, b)}


def test_letter_runs(spark, odd_documents):
    rows = [(1, "Ünder-stood Éa İx naïve3you"), (2, None), (3, "")]
    found = [r.word for r in spelling.letter_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert found == ["Ünder", "stood", "Éa", "x", "naïve", "you"]
    assert spelling.letter_runs(odd_documents[0]).count() > 60_000


@pytest.fixture(scope="module")
def tokenizers():
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (alignment.BYTE_LEVEL, alignment.PIECES)]
    return alignment.Tokenizers(*(open(path, "rb").read() for path in files))


def _check_alignment(df, tokenizers):
    """Compare groups, counts and scores of all rows with those of a plain version; returns the number of texts without tokens."""
    expected, counts, empty = [], Counter(), 0
    for row in df.select("doc_id", "text").collect():
        a, b = tokenizers.encode(row.text)
        groups, links = plain.aligned([(i, tokenizers.bytes_a[i]) for i in a], [(i, tokenizers.bytes_b[i]) for i in b])
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        counts.update(set(links))
        empty += not a
        expected.append((row.doc_id, len(a), len(b), len(groups), written, links))
    highest = defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    aligned = stored(alignment.align_tokens(df).withColumn("row", F.monotonically_increasing_id()), "aligned")
    for most_frequent in (200_000, 50):
        found = alignment.score_links(aligned, most_frequent).collect()
        assert sorted(((r.doc_id, r.n_a, r.n_b, r.n_groups, r.groups, r.n_links, r.n_best, r.count_sum) for r in found), key=str) == sorted(
            ((*most, len(links), sum(counts[pair] == highest[pair[0]] for pair in links), sum(counts[pair] for pair in links))
             for *most, links in expected), key=str)
    return empty


def test_aligned_tokens(spark, documents, odd_documents, tokenizers):
    _check_alignment(documents[0].where("doc_id < 60 and length(text) < 5000"), tokenizers)
    # Made-up rows: special tokens as text, a character that stands for a space, odd white space.
    rows = [(1, "a <|endoftext|> b </s> c"), (2, "one▁two"), (3, "  two  spaces "), (4, "漢字😀é\0x"), (5, "<0x41>")]
    assert _check_alignment(spark.createDataFrame(rows, "doc_id long, text string"), tokenizers) == 1
    assert _check_alignment(odd_documents[0].where("length(text) < 1000 or text is null"), tokenizers) == 2
    assert alignment.align_tokens(odd_documents[0].limit(0)).count() == 0
    long = alignment.align_tokens(odd_documents[0].where("length(text) > 1000")).collect()
    assert len(long) == 3 and all(r.n_groups > 0 and r.n_links >= max(r.n_a, r.n_b) for r in long)


def test_lockstep_of_single_tokens():
    one = np.array([1])
    doc, a, b, cut_a, cut_b = alignment.lockstep(one, one, one, one)
    assert [x.tolist() for x in (doc, a, b, cut_a, cut_b)] == [[0], [0], [0], [True], [True]]


def test_jobs_return_a_row_for_every_document(spark, tiny_dir):
    n = jobs.read(spark, tiny_dir, "documents").count()
    found = jobs.exact_copies(spark, tiny_dir)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"] and found.count() == n
    assert jobs.aligned_tokens(spark, tiny_dir).where("n_groups <= n_a and n_best <= n_links").count() == n
