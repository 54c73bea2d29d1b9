"""Each stage of the corpus pipeline on a few made-up documents, odd ones among them."""

from __future__ import annotations

from hashlib import sha256

import corpus_pipeline as P
import pyarrow as pa
import pytest

from shopflow.llm.storage import few_at_a_time

WORDS = "the quick brown fox went over a quiet field while seven old friends sang about rivers and far blue hills".split()


@pytest.fixture(scope="module")
def leaked(spark, tiny_dir):
    return spark.read.parquet(f"{tiny_dir}/benchmark.parquet").where("length(text) > 60").first().text


def _docs(spark, texts):
    rows = [(i, text, "en", "web", len(text or "")) for i, text in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def _kept(stage, spark, docs, data_dir):
    found = stage(spark, docs, data_dir)
    assert found.columns == docs.columns
    return {(row.doc_id, row.text) for row in found.collect()}


ODD = [(None, "a text without an id"), (90, None), (91, "a row that comes twice"), (91, "a row that comes twice")]


def test_quality_keeps_good_texts_and_drops_bad_ones(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    quality = {row.doc_id: row.quality for row in spark.read.parquet(f"{tiny_dir}/labels.parquet").collect()}
    kept = {doc_id for doc_id, _ in _kept(P.keep_good_quality, spark, docs, tiny_dir)}
    right = [(doc_id in kept) == bool(good) for doc_id, good in quality.items() if good is not None]
    assert sum(right) >= 0.9 * len(right) > 0


def test_one_of_each_group_of_copies_stays(spark, tiny_dir):
    text = " ".join(WORDS * 5)
    docs = _docs(spark, [(1, text), (2, text.upper()), (3, text + " end"), (4, " ".join(WORDS[::-1])), *ODD])
    assert _kept(P.keep_one_of_each_group, spark, docs, tiny_dir) == {(1, text), (4, " ".join(WORDS[::-1])), *ODD}


def test_documents_with_benchmark_passages_go(spark, tiny_dir, leaked):
    clean = " ".join(WORDS)
    docs = _docs(spark, [(1, f"{clean} {leaked} {clean}"), (2, clean), *ODD])
    assert _kept(P.drop_benchmark_leaks, spark, docs, tiny_dir) == {(2, clean), *ODD}


def test_personal_data_is_masked(spark, tiny_dir):
    # A made-up address in a reserved domain.
    docs = _docs(spark, [(1, "Write to jane.doe@example.org today"), (2, "Nothing here"), *ODD])
    found = dict(_kept(P.mask_personal_data, spark, docs, tiny_dir))
    assert "example" not in found[1] and found[1].startswith("Write to ") and found[1].endswith(" today")
    assert found[2] == "Nothing here" and len(found) == 5


def test_tokens_stand_for_the_texts(spark, tiny_dir):
    texts = [(1, "Plain words, 漢字 and <|endoftext|>"), (2, ""), *ODD]
    found = P.encode(spark, _docs(spark, texts), tiny_dir).collect()
    assert sorted((str(r.doc_id), r.text_sha256) for r in found) == sorted(
        (str(i), sha256((text or "").encode()).hexdigest()) for i, text in texts)
    assert all(r.n_tokens * 4 == len(r.ids) for r in found)


def test_a_task_encodes_or_decodes_but_not_both(spark, tiny_dir):
    plan = P.encode(spark, _docs(spark, ODD), tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1


def test_few_values_are_python_objects_at_once():
    column = pa.array([None, *map(str, range(1200))])
    assert list(few_at_a_time(column)) == column.to_pylist() and list(few_at_a_time(column[:0])) == []


@pytest.mark.parametrize("name, stage", P.STAGES[1:])
def test_no_documents(spark, tiny_dir, name, stage):
    assert stage(spark, _docs(spark, []), tiny_dir).count() == 0
