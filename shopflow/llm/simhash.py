"""Near-duplicate documents by SimHash fingerprints of word shingles.

Fingerprints within a few bits are found by their segment counts: the number of
set bits in each two-bit segment. Two fingerprints differ in at least as many
bits as the Manhattan distance of their counts, so a range join over the counts
loses no pair. The counts are laid out in blocks; at a distance of up to
``max_bits`` most blocks are equal, and every choice of blocks that can be equal
is one grid cell to join on. Candidates are then compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shopflow.llm.components import connected_components
from shopflow.llm.storage import few_at_a_time, stored
from shopflow.session import ship_code

SEED = 42
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1
_BYTE_AT = np.arange(8) * 256


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a UTF-8 text: a bit is set if it is set in over half of all shingle hashes."""
    split = text.lower().split()
    if not split:
        return 0
    line = b" ".join(split)
    ends = np.cumsum(np.fromiter(map(len, split), np.int64, len(split)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(split))
    hashes = np.array([xxh64_intdigest(line[a:b], SEED)
                       for a, b in zip(starts[:len(split) - size + 1].tolist(), ends[size - 1:].tolist())], np.uint64)
    by_byte = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_AT).ravel(), minlength=2048).reshape(8, 256)
    bits = (by_byte @ _BITS_OF_BYTE).ravel() * 2 > len(hashes)
    return int(np.packbits(bits, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row; null and empty texts have fingerprint 0."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text or b"", shingle_words) for text in few_at_a_time(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    ship_code(docs.sparkSession)
    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, f"doc_id {ids}, fingerprint long")


def _bits_between(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))  # of a signed number it would count the absolute value


def _spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what is within ``max_bits``: each found fingerprint is linked once, not with all others."""
    links, left = [], prints
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            one = queue.pop()
            near = _bits_between(left, one) <= max_bits
            links += [(one, other) for other in left[near]]
            queue.extend(left[near])
            left = left[~near]
    return links


def _cell_links(cells: np.ndarray, prints: np.ndarray, max_bits: int, few: int = 24) -> np.ndarray:
    """Links inside the cells of sorted rows: small cells by comparing rows at growing offsets, others one by one."""
    starts = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1])))
    sizes = np.diff(np.append(starts, len(cells)))
    found = [np.array(_spanning_links(prints[s:s + n], max_bits), np.int64).reshape(-1, 2)
             for s, n in zip(starts[sizes > few], sizes[sizes > few])]
    after = np.repeat(starts + sizes, sizes) - np.arange(len(cells)) - 1  # rows that follow in the cell
    after[np.repeat(sizes > few, sizes)] = 0
    for offset in range(1, few):
        at = np.flatnonzero(after >= offset)
        if not len(at):
            break
        a, b = prints[at], prints[at + offset]
        near = _bits_between(a, b) <= max_bits
        found.append(np.stack([a[near], b[near]], axis=1))
    return np.concatenate(found) if found else np.empty((0, 2), np.int64)


def linked_fingerprints(distinct: DataFrame, max_bits: int = 4, blocks: int = 7) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_bits`` of one another.

    ``blocks`` must exceed ``max_bits``; more blocks make more, smaller cells.
    A cell holds distinct fingerprints only, so copies do not make it larger.
    """
    if blocks <= max_bits:
        raise ValueError("blocks must exceed max_bits")
    ship_code(distinct.sparkSession)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    masks = [sum(3 << 2 * int(s) for s in part) for part in np.array_split(np.arange(32), blocks)]
    cells = [F.xxhash64(F.lit(i), F.col("counts").bitwiseAND(F.lit(signed(sum(chosen)))))
             for i, chosen in enumerate(combinations(masks, blocks - max_bits))]
    # Half adder over all segments at once: the two bits of a segment become their count.
    low = F.lit(0x5555555555555555)
    even, odd = F.col("fingerprint").bitwiseAND(low), F.shiftrightunsigned("fingerprint", 1).bitwiseAND(low)
    counts = F.shiftleft(even.bitwiseAND(odd), 1).bitwiseOR(even.bitwiseXOR(odd))
    rows = (distinct.select("fingerprint", counts.alias("counts"))
            .select(F.explode(F.array(*cells)).alias("cell"), "fingerprint")
            .repartition("cell").sortWithinPartitions("cell", "fingerprint"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, prints = np.empty(0, np.int64), np.empty(0, np.int64)
        batch_of = lambda links: pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])
        for batch in batches:
            cells = np.concatenate([cells, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy()])
            cut = np.searchsorted(cells, cells[-1]) if len(cells) else 0  # the last cell may go on
            if cut:
                yield batch_of(_cell_links(cells[:cut], prints[:cut], max_bits))
                cells, prints = cells[cut:], prints[cut:]
        if len(cells):
            yield batch_of(_cell_links(cells, prints, max_bits))

    return rows.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, blocks: int = 7) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` that links lead to. Texts without
    words share fingerprint 0. Repeated rows are returned as often as they come;
    a row without an id gets the component of its fingerprint (null if no row
    there has an id). Other columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(linked_fingerprints(distinct, max_bits, blocks))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    components = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root").select(
        "fingerprint", "component_id")
    return prints.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")
