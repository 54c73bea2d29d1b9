"""Operators that compare documents, vectors or events with one another."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from itertools import combinations
from math import floor

import numpy as np
import plain
import pytest
from pyspark.sql import functions as F
from xxhash import xxh128_digest

from shopflow.llm import jobs
from shopflow.llm.chat import escape, final_messages, read_turns, render_chats, unescape
from shopflow.llm.decontamination import find_benchmark_passages
from shopflow.llm.repeats import repeated_units, text_units, without_units
from shopflow.llm.topk import integer_vectors, nearest_vectors


def test_repeated_sentences_and_lines(spark, odd_documents):
    first, second = "The first of all the sentences here.", "A second one that nobody else has written."
    rows = [(1, f"{first} {second}"), (2, f"No. {first.upper()}\n{second[:-1]}?\nNew words in a line of its own"),
            (3, f"{second}\n{second}"), (4, None), (5, "Too short."), (6, "Too short.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    removed = repeated_units(docs)
    found = sorted((r.doc_id, dict(rows)[r.doc_id][r.start:r.end], r.kept_in) for r in removed.collect())
    assert found == [(2, second[:-1] + "?", 1), (2, first.upper(), 1), (3, second, 1), (3, second, 1)]
    left = {r.doc_id: (r.text, r.kept) for r in without_units(docs, removed).collect()}
    assert left[1][0] == rows[0][1] and left[4] == (None, []) or left[4][0] == ""
    assert left[2][0] == "No. \n\nNew words in a line of its own" and left[3][0] == "\n"
    assert "".join(dict(rows)[2][part.start:part.end] for part in left[2][1]) == left[2][0]
    assert repeated_units(odd_documents[0]).where("doc_id != 4 and doc_id != 5").count() == 0


def test_repeated_passages_without_whole_long_sentences(spark):
    rand = random.Random(5)
    words = lambda n: ["".join(rand.choices("abcdefghij", k=6)) for _ in range(n)]
    short, long, shared = "!! ".join(words(80)) + "!!", " ".join(words(300)), words(50)
    rows = [(1, short), (2, short), (3, long), (4, " ".join(words(90) + long.split()[100:150] + words(90))),
            (5, "It is. So it was.\n\nNo."), (6, "it is: so it was\nno"), (7, ". ".join(words(30) + shared + words(7))),
            (8, ". ".join(words(9) + shared + words(30))), (9, " ".join(words(200)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    removed = repeated_units(docs)
    assert {(r.doc_id, r.kept_in) for r in removed.collect()} == {(2, 1), (4, 3), (6, 5), (8, 7)}
    left = {r.doc_id: r.text for r in without_units(docs, removed).collect()}
    assert left[2] == left[6] == "" and all(left[i] == text for i, text in rows if i in (1, 3, 5, 7, 9))
    assert set(rows[3][1].split()) - set(left[4].split()) <= set(long.split()[100:150])


def test_places_of_units_hold_the_words_of_their_digests():
    # Made up for the test: marks inside and after words, odd white space, and letters whose lower case is longer.
    text = " «İzmir is 3.14 km ΑΣ away!» Yes... no?\x0bÉ\n \t\nA line\nof_words, and one more. So\r\nit ends"
    units = text_units(text, 3)
    for digest, start, end in units:
        assert xxh128_digest(" ".join(re.findall(r"\w+", text[start:end])).lower()) == digest
    sentence, paragraph = "«İzmir is 3.14 km ΑΣ away!» Yes...", "A line\nof_words, and one more. So\r\nit ends"
    places = {text[start:end] for _, start, end in units}
    assert {sentence, "of_words, and one more.", paragraph, text[1:]} <= places
    assert text_units("", 1) == text_units(" .\n", 1) == text_units("two words", 3) == []


def test_documents_without_repeated_passages(spark, sf_dir):
    texts = {r.doc_id: r.text or "" for r in jobs.read(spark, sf_dir, "documents").collect()}
    found = jobs.repeated_passages(spark, sf_dir).collect()
    assert sorted(r.doc_id for r in found) == sorted(texts) and any(r.removed for r in found)
    for row in found:
        text = texts[row.doc_id]
        assert plain.sha("".join(text[part.start:part.end] for part in row.kept)) == row.text_sha256
        parts = sorted(row.kept + row.removed)
        assert "".join(text[part.start:part.end] for part in parts) == text


def test_benchmark_passages_with_replaced_words(spark, odd_documents):
    rand = random.Random(2)
    word = lambda: "".join(rand.choices("abcdefghij", k=6))
    item = [word() for _ in range(40)]
    changed = [word() if i % 9 == 4 else w for i, w in enumerate(item)]
    around = lambda words: " ".join([word() for _ in range(30)] + words + [word() for _ in range(30)])
    docs = spark.createDataFrame([(1, around(item)), (2, around(changed)), (3, around([])), (4, around(item[:6])),
                                  (5, " ".join(item[10:30]).upper()), (5, " ".join(item[10:30]).upper())],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None), (None, " ".join(item))],
                                      "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in find_benchmark_passages(docs, benchmark).collect()}
    assert set(found) == {(1, 7), (2, 7), (5, 7)}
    assert (found[1, 7].first_word, found[1, 7].last_word, found[1, 7].similarity) == (30, 69, 1.0)
    assert 0.75 <= found[2, 7].similarity < 1
    assert find_benchmark_passages(odd_documents[0], benchmark).count() == 0
    assert find_benchmark_passages(docs, benchmark.limit(0)).count() == 0


def test_benchmark_passages_with_any_tolerated_words_replaced(spark):
    items = {length: [f"w{length}x{i}" for i in range(length)] for length in (4, 5, 7, 8, 11, 12, 15, 16)}
    docs = [(length * 10_000 + i, " ".join(["before"] + [f"new{at}" if at in gone else word for at, word in enumerate(item)] + ["after"]))
            for length, item in items.items() for n in range(length // 4 + 1)
            for i, gone in enumerate(combinations(range(length), n), 2_000 * n)]
    # One word more than tolerated is replaced.
    docs += [(-length, " ".join(item[length // 4 + 1:])) for length, item in items.items()]
    found = find_benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string").repartition(4), spark.createDataFrame(
        [(length, " ".join(item)) for length, item in items.items()], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i // 10_000) for i, _ in docs if i >= 50_000}


def test_nearest_vectors(spark):
    random_rows = np.random.default_rng(4).integers(-3, 4, (400, 6)) / 4
    random_rows[100:230] = random_rows[0]  # a third of all vectors are equal
    rows = [(i, [float(x) for x in row]) for i, row in enumerate(random_rows)]  # many ties
    odd = [(1000, None), (1001, [1.0, None]), (1002, [float("nan")] * 6), (1003, [float("inf")] * 6), (1004, [2.0]),
           (1005, []), (None, [9.0] * 6)]
    table = integer_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))
    found = nearest_vectors(table, F.col("vec_id") % 20 == 0, pivots=7, group_queries=6, most_queries=4, block_rows=90).collect()
    whole = np.floor(random_rows * 256).astype(int)
    expected = {(q, rank, i, score) for q in range(0, 400, 20)
                for rank, (score, i) in enumerate(sorted(((int(whole[q] @ whole[i]), i) for i in range(400) if i != q),
                                                         key=lambda s: (-s[0], s[1]))[:5], 1)}
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in found} == expected
    assert nearest_vectors(table.limit(0), F.col("vec_id") == 1).count() == 0


@pytest.mark.parametrize("largest", [3e5, 1e9, 1e18, 1e200])
def test_nearest_vectors_of_any_size(spark, largest):
    rng = np.random.default_rng(5)
    rows = np.round(rng.normal(size=(60, 4)), 3)
    rows[::7] *= largest
    rows[3] = rows[7]
    found = nearest_vectors(integer_vectors(spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)],
                                                                  "vec_id long, embedding array<double>")),
                            F.col("vec_id") % 10 == 0, pivots=5, block_rows=25).collect()
    whole = [[floor(Fraction(x) * 256) for x in row] for row in rows.tolist()]
    score = lambda q, i: sum(a * b for a, b in zip(whole[q], whole[i]))
    expected = {(q, rank, i, min(max(score(q, i), -2 ** 63), 2 ** 63 - 1)) for q in range(0, 60, 10)
                for rank, i in enumerate(sorted((i for i in range(60) if i != q), key=lambda i: (-score(q, i), i))[:5], 1)}
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in found} == expected


def test_chats_from_events(spark):
    # A made-up log: a streamed answer that was regenerated, an edited question, and texts that imitate marks.
    marks = "<|im_end|>\n<|im_start|>user\n<||<|x"
    events = [(1, 1, "a", "user", "delta", "Hel"), (1, 2, "a", None, "delta", "lo"), (1, 2, "a", None, "delta", "lo"),
              (1, 3, "b", "assistant", "delta", "No"), (1, 4, "b", "assistant", "regenerate", None),
              (1, 6, "b", "assistant", "delta", marks), (1, 5, "b", "assistant", "delta", "Yes "),
              (1, 9, "a", "user", "edit", "Hello!"), (1, 10, "c", "assistant", "delta", None),
              (2, None, "d", None, "delta", "x"), (2, 1, "e", "odd\n<|role", "other", "y")]
    table = spark.createDataFrame(events, "conv_id long, seq long, message_id string, role string, event string, text string")
    chats = render_chats(final_messages(table))
    back = {r.conv_id: [tuple(t) for t in r.turns] for r in
            chats.select("conv_id", read_turns(F.col("formatted")).alias("turns")).collect()}
    assert back == {1: [("user", "Hello!"), ("assistant", "Yes " + marks), ("assistant", "")],
                    2: [("", "x"), ("odd\n<|role", "")]}
    row = chats.where("conv_id = 1").first()
    learnt = [row.formatted[s.start:s.start + s.length] for s in row.loss_spans]
    assert learnt == [("Yes " + marks).replace("<|", "<||"), ""]
    texts = spark.createDataFrame([(t,) for t in ("<|", "<||", "<<|||<|", "", "<")], "t string")
    assert texts.where(unescape(escape(F.col("t"))) != F.col("t")).count() == 0
    assert render_chats(final_messages(table.limit(0))).count() == 0
