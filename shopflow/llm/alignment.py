"""Tokens of two tokenizers aligned by the bytes they cover.

A byte-level vocabulary (A) and a piece vocabulary (B) cut the same bytes
differently. All documents of a batch are walked in lockstep: one NumPy state
holds each document's place in its A and in its B tokens, every step links the
two tokens at these places and passes the one that ends first, or both and cuts
where they end together. Finished documents leave the state.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.bpe import PATTERN
from shopflow.llm.storage import stored
from shopflow.session import ship_code

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
_LINKS = "array<struct<a: int, b: int, times: int>>"


def _byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level token stands for: itself if printable, else the next one from 256."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokenizers:
    """Both tokenizers with the bytes of each of their tokens."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        model, byte = json.loads(byte_level)["model"], _byte_of_character()
        ranks = {bytes(byte[c] for c in token): i for token, i in model["vocab"].items()}
        merged = [model["vocab"]["".join(pair)] for pair in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the merges of the byte-level vocabulary don't stand in the order of their ids")
        self.a = Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=pieces)
        self.bytes_a = sorted(ranks, key=ranks.get)
        ids_a, ids_b = range(len(ranks)), range(self.b.get_piece_size())
        self.bytes_b = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        self.lengths_a, self.lengths_b = (np.array([*map(len, known)]) for known in (self.bytes_a, self.bytes_b))
        # What the text of all groups has for a token inside its group, and for the last one of its side.
        self.written = [f"{i}{mark}" for i in ids_a for mark in ",|"] + [f"{i}{mark}" for i in ids_b for mark in ",;"]

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """A and B ids of a space and ``text``; none for no text, or if the bytes of the B tokens differ from it.

        Byte-level tokens always cover the very bytes of a text.
        """
        whole, b = f" {text}", self.b.encode(text or "", num_threads=1)
        if not b or b"".join(map(self.bytes_b.__getitem__, b)) != whole.encode():
            return [], []
        return self.a.encode_ordinary(whole), b


@lru_cache(1)
def _loaded(byte_level: bytes, pieces: bytes) -> Tokenizers:
    return Tokenizers(byte_level, pieces)


def _ends(lengths: np.ndarray, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Byte end of each token in its own text, for the tokens of many texts one after another."""
    ends = np.cumsum(lengths)
    return ends - np.repeat(np.append(0, ends)[first], counts)


def lockstep(ends_a: np.ndarray, ends_b: np.ndarray, counts_a: np.ndarray, counts_b: np.ndarray):
    """Links and cuts of many documents, whose tokens follow each other in ``ends_a`` and ``ends_b``.

    Returns the document, A token and B token of every link, and for each token
    whether a group of tokens ends with it. Both sides of a document have tokens or
    none, no token is empty, and their last ends are equal.
    """
    room = counts_a + counts_b
    stop_a = np.cumsum(counts_a)
    # One row each: the document's place in A, in B, in the links, and its end in A.
    state = np.array([stop_a - counts_a, np.cumsum(counts_b) - counts_b, np.cumsum(room) - room, stop_a])
    linked_a, linked_b = (np.full(room.sum(), -1, np.int32) for _ in range(2))
    state = state[:, counts_a > 0]
    while state.size:
        at_a, at_b, link, stop = state
        linked_a[link], linked_b[link] = at_a, at_b
        end_a, end_b = ends_a[at_a], ends_b[at_b]
        at_a += end_a <= end_b
        at_b += end_b <= end_a
        link += 1
        goes_on = at_a < stop
        if not goes_on.all():
            state = state[:, goes_on]
    made = np.flatnonzero(linked_a >= 0)
    doc, linked_a, linked_b = np.repeat(np.arange(len(room)), room)[made], linked_a[made], linked_b[made]
    together = ends_a[linked_a] == ends_b[linked_b]
    cut_a, cut_b = np.zeros(len(ends_a), bool), np.zeros(len(ends_b), bool)
    cut_a[linked_a[together]] = cut_b[linked_b[together]] = True
    return doc, linked_a, linked_b, cut_a, cut_b


def _written_groups(known: Tokenizers, a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray) -> np.ndarray:
    """Entries of ``known.written`` for all groups in order: the A tokens of a group, then its B tokens."""
    until_a, until_b = (np.append(0, np.flatnonzero(cut) + 1) for cut in (cut_a, cut_b))
    group_a, group_b = (np.cumsum(cut) - cut for cut in (cut_a, cut_b))
    written = np.empty(len(a) + len(b), np.int64)
    written[np.arange(len(a)) + until_b[group_a]] = 2 * a + cut_a
    written[np.arange(len(b)) + until_a[group_b + 1]] = 2 * (len(known.bytes_a) + b) + cut_b
    return written


def _aligned(known: Tokenizers, ids: pa.Array, texts: list[str | None]) -> pa.RecordBatch:
    encoded = [[np.array(side, np.int64) for side in known.encode(text)] for text in texts]
    a, b = (np.concatenate([sides[i] for sides in encoded]) for i in (0, 1))
    n_a, n_b = (np.array([len(sides[i]) for sides in encoded]) for i in (0, 1))
    first_a, first_b = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
    doc, link_a, link_b, cut_a, cut_b = lockstep(
        _ends(known.lengths_a[a], first_a, n_a), _ends(known.lengths_b[b], first_b, n_b), n_a, n_b)
    written, entry = _written_groups(known, a, b, cut_a, cut_b), known.written.__getitem__
    groups = ["".join(map(entry, written[start:end].tolist()))[:-1]
              for start, end in zip(first_a + first_b, first_a + first_b + n_a + n_b)]
    n_groups = np.diff(np.append(0, np.cumsum(cut_a))[np.append(first_a, len(a))])
    # Equal links of a document become one with its number of times.
    size_a, size_b = len(known.bytes_a), len(known.bytes_b)
    pairs, times = np.unique((doc * size_a + a[link_a]) * size_b + b[link_b], return_counts=True)
    bounds = np.searchsorted(pairs, np.arange(len(texts) + 1) * size_a * size_b)
    links = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(
        [pa.array(column, pa.int32()) for column in (pairs // size_b % size_a, pairs % size_b, times)], ["a", "b", "times"]))
    counts = (n_a, n_b, n_groups, np.bincount(doc, minlength=len(texts)))
    return pa.RecordBatch.from_arrays([ids, *(pa.array(n, pa.int64()) for n in counts), pa.array(groups, pa.string()), links],
                                      ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])


def _by_size(batch: pa.RecordBatch, most: int = 3_000_000) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """Ids and texts of a batch in parts of about ``most`` bytes; a longer text is a part of its own.

    Texts of similar length go together, so that they finish together.
    """
    length = np.asarray(pc.fill_null(pc.binary_length(batch.column(1)), 0))
    order = np.argsort(length, kind="stable")
    part = np.cumsum(length[order]) // most
    for rows in np.split(order, np.flatnonzero(np.diff(part)) + 1):
        if len(rows):
            some = batch.take(pa.array(rows))
            yield some.column(0), some.column(1).to_pylist()


def align_tokens(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """Aligned tokens of every row of ``docs`` (``doc_id``, ``text``).

    Both tokenizers cut a space and the text. ``groups`` writes the ids between
    places where tokens of both end, ``a1,a2|b1;a3|b2,b3``; ``links`` has each pair
    of overlapping tokens with the number of ``times`` it occurs; ``n_a``, ``n_b``,
    ``n_groups`` and ``n_links`` count tokens, groups and links with their repeats.

    A null or empty text has no tokens, nor has one that a tokenizer changes (such as
    one with ligatures or with the character that stands for a space). Special
    tokens are ordinary text. Repeated rows and rows without an id are kept; other
    columns are ignored. The vocabulary files lie in ``$TOKENIZER_DIR`` by default,
    have a fixed size and go to every executor.
    """
    spark = docs.sparkSession
    ship_code(spark)
    files = [path or os.path.join(os.environ["TOKENIZER_DIR"], name)
             for path, name in ((byte_level, BYTE_LEVEL), (pieces, PIECES))]
    content = []
    for path in files:
        with open(path, "rb") as file:
            content.append(file.read())
    shared = spark.sparkContext.broadcast(content)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _loaded(*shared.value)
        for batch in batches:
            for ids, texts in _by_size(batch):
                yield _aligned(known, ids, texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, links {_LINKS}")


def score_links(aligned: DataFrame, most_frequent: int = 200_000) -> DataFrame:
    """Adds ``n_best`` and ``count_sum`` to a stored table with the ``links`` of :func:`align_tokens`.

    A pair of ids counts once for every row that has it linked. ``count_sum`` adds
    the counts of a row's links; ``n_best`` says how many of them have the highest
    count of their A id. ``aligned`` also needs a unique ``row``.

    Pairs with more than one in ``most_frequent`` of all links are broadcast; there
    are fewer of them than that. Only links of rarer pairs are shuffled, and no
    rare pair has many.
    """
    links, pair = aligned.select("row", F.inline("links")), ["a", "b"]
    counts = stored(links.groupBy(*pair).agg(F.count(F.lit(1)).alias("rows")), "pair-counts")
    highest = counts.groupBy("a").agg(F.max("rows").alias("highest"))  # one row for each id of a vocabulary
    counts = stored(counts.join(F.broadcast(highest), "a").select(
        *pair, "rows", (F.col("rows") == F.col("highest")).cast("int").alias("best")), "pair-counts")
    floor = (counts.agg(F.sum("rows")).first()[0] or 0) / most_frequent
    frequent, rare = F.broadcast(counts.where(F.col("rows") > floor)), counts.where(F.col("rows") <= floor)
    sums = {"n_best": F.sum(F.col("times") * F.col("best")), "count_sum": F.sum(F.col("times") * F.col("rows"))}
    add = lambda found: found.groupBy("row").agg(*(total.alias(name) for name, total in sums.items()))
    both = add(links.join(frequent, pair)).union(add(links.join(frequent, pair, "left_anti").join(rare, pair)))
    totals = both.groupBy("row").agg(*(F.sum(name).alias(name) for name in sums))
    return aligned.join(totals, "row", "left").fillna(0, list(sums))
