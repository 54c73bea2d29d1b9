from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def documents(spark, sf_dir):
    """A few hundred whole documents of the test data, in a table and in Python."""
    table = spark.read.parquet(f"{sf_dir}/documents.parquet").where("doc_id < 250").select("doc_id", "text").cache()
    return table, {row.doc_id: row.text for row in table.collect()}


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows: nulls, empty and very long texts, repeated rows, and columns named like those of results."""
    rows = [(1, "", "x"), (2, None, None), (None, "a text without an id", "x"), (3, " \n\t", "x"),
            (4, "One repeated row, as it comes now and then.", "x"), (4, "One repeated row, as it comes now and then.", "x"),
            (5, "word " * 60_000, "x"), (6, "x" * 150_000, "x"), (7, "1" * 50_000 + "@" * 9, "x"),
            (8, "İK Éé 漢字 😀   end", "x")]
    return spark.createDataFrame([(i, text, other, other, other, 1) for i, text, other in rows],
                                 "doc_id long, text string, words string, found string, label string, row int"), rows
