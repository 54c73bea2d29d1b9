from __future__ import annotations

import random

import numpy as np
import plain
import pytest

from shopflow.llm.components import connected_components
from shopflow.llm.simhash import _spanning_links, linked_fingerprints, near_duplicates


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(0, 60)]
    star = [(100, i) for i in range(101, 140)]
    edges = chain + star + [(-7, 200), (200, -9), (300, 300), (0, 1)]
    random.Random(1).shuffle(edges)
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 140)} | {-7: -9, 200: -9, -9: -9}


@pytest.mark.parametrize("size", [3, 400])
def test_links_connect_all_within_four_bits(spark, size):
    rand = random.Random(size)
    prints = {rand.getrandbits(64) for _ in range(300)}
    centre = rand.getrandbits(64)
    for _ in range(size):  # a dense group, some of it farther than four bits apart
        prints.add(centre ^ sum(1 << b for b in rand.sample(range(64), rand.randint(0, 4))))
    table = spark.createDataFrame([(_signed(p),) for p in prints], "fingerprint long")
    links = [(r.a, r.b) for r in linked_fingerprints(table).collect()]
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 4 for a, b in links)
    expected = plain.groups({p: p for p in prints})
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()} \
        if links else {}
    same = lambda groups: {frozenset(k for k in groups if groups[k] == root) for root in set(groups.values())}
    alone = {frozenset([_signed(p)]) for p in prints if _signed(p) not in found}
    assert same({_signed(k): _signed(v) for k, v in expected.items()}) == same(found) | alone


def test_the_sign_bit_counts_as_one_bit(spark):
    table = spark.createDataFrame([(5,), (_signed(5 | 1 << 63),)], "fingerprint long")
    assert linked_fingerprints(table).count() > 0


def test_dense_groups_get_few_links():
    prints = np.array([1 << a | 1 << b for a in range(60) for b in range(a)], np.int64)
    assert len(_spanning_links(prints, 4)) == len(prints) - 1


def test_groups_of_documents(spark, documents):
    table, texts = documents
    prints = {i: plain.simhash(text) for i, text in texts.items()}
    expected = {i: (_signed(prints[i]), root) for i, root in plain.groups(prints).items()}
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(table).collect()} == expected


def test_odd_rows(spark, odd_documents):
    table, rows = odd_documents
    found = near_duplicates(table).collect()
    assert len(found) == len(rows)
    assert {r.component_id for r in found if r.doc_id in (1, 2, 3)} == {1}
    assert [r.component_id for r in found if r.doc_id == 4] == [4, 4]
    assert near_duplicates(table.limit(0)).count() == 0
