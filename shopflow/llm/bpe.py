"""Byte-level BPE with a given vocabulary of ranks.

Each piece of the split pattern is merged on its own. A segment tree over its
byte positions holds the ranks of all neighbouring token pairs; its root is the
leftmost pair of lowest rank, and a merge updates the two pairs beside it in
logarithmic time, so that a piece of any length stays cheap.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from struct import pack
from zlib import crc32

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from shopflow.session import ship_code

# Split pattern of the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
_NONE = 1 << 62


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens and ranks, by default in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def _put(tree: list[int], at: int, value: int) -> None:
    tree[at] = value
    while at > 1:
        at >>= 1
        left, right = tree[2 * at], tree[2 * at + 1]
        low = left if left < right else right
        if tree[at] == low:
            return
        tree[at] = low


def merge_piece(piece: bytes, places: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: the leftmost pair of lowest rank merges until no pair has a rank.

    ``places`` holds each token's rank in the upper half of a number. The lower
    half takes the pair's position, so that of equal ranks the left one is lower.
    """
    if piece in places:
        return [places[piece] >> 32]
    n, rank = len(piece), places.get
    pairs = n - 1
    tree = [0] * pairs + [rank(piece[i:i + 2], _NONE) | i for i in range(pairs)]
    for at in range(pairs - 1, 0, -1):
        left, right = tree[2 * at], tree[2 * at + 1]
        tree[at] = left if left < right else right
    end = list(range(1, n + 1))  # end of the token that starts here
    before = list(range(-1, n))  # start of the token before the one that starts here
    while tree[1] < _NONE:
        start = tree[1] & 0xFFFFFFFF
        middle = end[start]
        stop = end[start] = end[middle]
        before[stop] = start
        if middle < pairs:
            _put(tree, pairs + middle, _NONE)
        _put(tree, pairs + start, rank(piece[start:end[stop]], _NONE) | start if stop < n else _NONE)
        if start:
            previous = before[start]
            _put(tree, pairs + previous, rank(piece[previous:stop], _NONE) | previous)
    ids, at = [], 0
    while at < n:
        ids.append(places[piece[at:end[at]]] >> 32)
        at = end[at]
    return ids


class _Pieces(dict):
    """Packed token ids by piece; forgets all when it holds ``limit`` pieces."""

    def __init__(self, places: dict[bytes, int], limit: int = 200_000):
        self.places, self.limit = places, limit

    def __missing__(self, piece: str) -> bytes:
        ids = merge_piece(piece.encode(), self.places)
        packed = pack(f"<{len(ids)}I", *ids)
        if len(piece) <= 40:
            if len(self) >= self.limit:
                self.clear()
            self[piece] = packed
        return packed


@lru_cache(1)
def _known_pieces(digest: int) -> dict[str, _Pieces]:
    """What this process has encoded with the vocabulary of this digest; later tasks go on with it."""
    return {}


def _slices(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that few texts and results are held at a time."""
    return (batch.slice(start, rows) for batch in batches for start in range(0, len(batch), rows))


def encode_documents(docs: DataFrame, path: str | None = None, pattern: str = PATTERN) -> DataFrame:
    """``doc_id`` and ``ids`` of every row of ``docs`` (``doc_id``, ``text``).

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers, as
    binary: four bytes a token. Special tokens are ordinary text. Null and empty
    texts have no ids; repeated rows and rows without an id are kept; other
    columns are ignored. The vocabulary at ``path`` has a fixed size and goes to
    every executor.
    """
    ship_code(docs.sparkSession)
    ranks = read_ranks(path)
    digest = crc32(b"".join(b"%b %d " % item for item in ranks.items()))
    vocabulary = docs.sparkSession.sparkContext.broadcast({token: rank << 32 for token, rank in ranks.items()})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _known_pieces(digest)
        if "pieces" not in known:
            known["pieces"] = _Pieces(vocabulary.value)
        pieces, split = known["pieces"], regex.compile(pattern).findall
        for batch in _slices(batches):
            ids = [b"".join(map(pieces.__getitem__, split(text or ""))) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids binary")


def decode_documents(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """Adds ``decoded``, the bytes of the token ids, to rows of ``doc_id`` and ``ids``; null ids decode to nothing."""
    ship_code(encoded.sparkSession)
    vocabulary = encoded.sparkSession.sparkContext.broadcast({i: token for token, i in read_ranks(path).items()})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = vocabulary.value.__getitem__
        for batch in _slices(batches):
            decoded = [b"".join(map(token, memoryview(ids or b"").cast("I"))) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())],
                                             ["doc_id", "ids", "decoded"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids binary, decoded binary")
