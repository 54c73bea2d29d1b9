"""Repeated passages across documents.

Units are the sentences, lines and paragraphs of a text, the text itself, and
passages between words chosen by their hash. Equal passages have the same chosen
words wherever they stand, so they are found inside long sentences too. Units are
compared by the digest of their lower-case words, so white space, punctuation and
case do not matter. Of equal units the one in the smallest ``doc_id`` stays, and
the first one inside that document.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest, xxh128_digest

from shopflow.llm.storage import small_side, stored
from shopflow.session import ship_code

# A paragraph ends before an empty line; a sentence with its closing marks before white space, or with its line.
PARAGRAPH = re.compile(r"\S(?:[^\n]++|\n(?![^\S\n]*+(?:\n|\Z)))*+")
LINE = re.compile(r"\S[^\n]*+")
SENTENCE = re.compile(r"\S(?:[^\n.!?]++|[.!?](?!\s))*+[.!?]?")
WORD = re.compile(r"(\w+)")
# A chosen word has the smallest hash among this many words on either side.
AROUND = 4
_UNITS = "digest binary, doc_id long, start int, end int, again boolean"
# The first word, the word after the last, the start and the end of a part of a text.
Part = tuple[int, int, int, int]


def _joined(parts: list[Part], min_words: int) -> Iterator[Part]:
    """``parts`` of at least ``min_words`` words, and shorter neighbours joined until they have as many."""
    begin = None
    for part in parts:
        a, b, start, end = part
        if b - a >= min_words:
            begin = None
            yield part
            continue
        if begin is None:
            begin = a, start
        if b - begin[0] >= min_words:
            yield begin[0], b, begin[1], end
            begin = None


def _chosen(words: list[str]) -> list[int]:
    """Places of words chosen by the hashes around them alone, more than ``AROUND`` apart."""
    hashes = np.fromiter(map(xxh32_intdigest, words), np.int64, len(words))
    least = hashes.copy()
    for far in range(1, AROUND + 1):
        np.minimum(least[far:], hashes[:-far], out=least[far:])
        np.minimum(least[:-far], hashes[far:], out=least[:-far])
    chosen = []
    for at in np.flatnonzero(hashes == least).tolist():
        if not chosen or at - chosen[-1] > AROUND:  # equal words close together
            chosen.append(at)
    return chosen


def _words(text: str) -> tuple[str, list[int], list[int]]:
    """The words of a text in lower case, joined by spaces, and where each of them starts and ends in the text."""
    pieces = WORD.split(text)  # words stand at the odd places, what is between them at the even ones
    edges = list(accumulate(map(len, pieces)))
    return " ".join(pieces[1::2]).lower(), edges[:-1:2], edges[1::2]


def text_units(text: str, min_words: int) -> list[tuple[bytes, int, int]]:
    """Digest, start and end of each unit of a text, in order of their first words."""
    joined, starts, ends = _words(text)
    if len(starts) < min_words:
        return []
    words = joined.split(" ")
    letters = list(accumulate(map(len, words), initial=0))  # before each word of ``joined``, without the spaces

    def parts_of(kind: re.Pattern, start: int, end: int) -> list[Part]:
        spans = [part.span() for part in kind.finditer(text, start, end)]
        return [(bisect_left(starts, start), bisect_left(starts, end), start, end) for start, end in spans]

    chosen = _chosen(words)
    found = {(a, b): (starts[a], ends[b - 1]) for a, b in zip(chosen, chosen[2:]) if b - a >= min_words}
    parts = []
    paragraphs = parts_of(PARAGRAPH, 0, len(text))
    for *_, start, end in paragraphs:
        lines = parts_of(LINE, start, end)
        for *_, start, end in lines:
            parts += _joined(parts_of(SENTENCE, start, end), min_words)
        parts += _joined(lines, min_words)
    parts += _joined(paragraphs, min_words)
    parts.append((0, len(words), paragraphs[0][2], paragraphs[-1][3]))
    for a, b, start, end in parts:  # of parts with the same words the longest, which comes last, stays
        found[a, b] = start, end
    return [(xxh128_digest(joined[letters[a] + a:letters[b] + b - 1]), *found[a, b]) for a, b in sorted(found)]


def _units(docs: DataFrame, min_words: int) -> DataFrame:
    """One row per unit of at least ``min_words`` words; ``again`` marks those that their own document has before."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts in ((batch.column(0)[i:i + 500], batch.column(1)[i:i + 500])
                               for i in range(0, len(batch), 500)):
                rows = []
                for doc_id, text in zip(ids.to_pylist(), texts.to_pylist()):
                    seen = set()
                    for digest, start, end in text_units(text or "", min_words):
                        rows.append((digest, doc_id, start, end, digest in seen))
                        seen.add(digest)
                columns = list(zip(*rows)) or [()] * 5
                kinds = (pa.binary(), pa.int64(), pa.int32(), pa.int32(), pa.bool_())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 ["digest", "doc_id", "start", "end", "again"])

    ship_code(docs.sparkSession)
    return docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _UNITS)


def repeated_units(docs: DataFrame, min_words: int = 5) -> DataFrame:
    """Passages of ``docs`` (``doc_id``, ``text``) to remove: ``doc_id``, ``start``, ``end``, ``kept_in``.

    ``start`` and ``end`` are code points of the original text, end exclusive.
    Units that overlap are one passage; ``kept_in`` is the first document that
    has the longest of them. Every word removed stays in an earlier place.
    Units of fewer than ``min_words`` words always stay. Null and empty texts
    have no units, rows without an id are left alone, and a repeated row counts
    as one document: its passages are returned once. Other columns are ignored.
    """
    units = stored(_units(docs, min_words), "text-units")
    first = units.groupBy("digest").agg(F.min("doc_id").alias("kept_in"), F.count(F.lit(1)).alias("places")).where(
        "places > 1").drop("places")
    in_order = Window.partitionBy("doc_id").orderBy("start", F.desc("end"))
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (units.join(first, "digest").where(F.col("again") | (F.col("doc_id") != F.col("kept_in")))
            .withColumn("opens", F.coalesce(F.col("start") >= before, F.lit(True)).cast("int"))
            .withColumn("passage", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "passage").agg(
                F.min("start").alias("start"), F.max("end").alias("end"),
                F.min_by("kept_in", F.struct(F.col("start") - F.col("end"), "kept_in")).alias("kept_in"))
            .drop("passage"))


def without_units(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``doc_id``, the ``text`` that stays, and the parts ``kept`` and ``removed`` by original ``start`` and ``end``."""
    cuts = stored(removed.groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("removed")), "cuts")
    empty = F.expr("cast(array() as array<struct<start: int, end: int>>)")
    edge = lambda at: F.array(F.struct(at.cast("int").alias("start"), at.cast("int").alias("end")))
    length = F.length(F.coalesce("text", F.lit("")))
    return (docs.select("doc_id", "text").join(small_side(cuts, 300_000), "doc_id", "left")
            .withColumn("removed", F.coalesce("removed", empty))
            .withColumn("cuts", F.concat(edge(F.lit(0)), "removed", edge(length)))
            .withColumn("kept", F.expr("""filter(transform(slice(cuts, 2, size(cuts)), (cut, i) ->
                named_struct('start', cuts[i].end, 'end', cut.start)), part -> part.end > part.start)"""))
            .select("doc_id", F.expr("array_join(transform(kept, p -> substring(text, p.start + 1, p.end - p.start)), '')")
                    .alias("text"), "kept", "removed"))
