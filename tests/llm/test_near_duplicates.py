"""SimHash groups and connected components against brute force."""

from __future__ import annotations

import random

import pytest
import xxhash

from gamestream.llm.components import connected_components
from gamestream.llm.simhash import close_pairs, keep_one_per_group, near_duplicates


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_roots(links, nodes):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed = changed or root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_stars_and_random_links(spark):
    chance = random.Random(4)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 240)] + [(3, 3), (5, 5)]
    links += [(chance.randint(300, 400), chance.randint(300, 400)) for _ in range(70)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = plain_roots(links, {n for link in links for n in link})
    assert all(found.get(n, n) == root for n, root in want.items())


@pytest.mark.parametrize("width", [1, 2, 5])
def test_close_pairs_lose_none(spark, width):
    chance = random.Random(9)
    base = [chance.getrandbits(64) for _ in range(60)]
    values = {v ^ sum(1 << b for b in chance.sample(range(64), k)) for v in base for k in range(5)} | {0, 1, (1 << 64) - 1}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = [frozenset(r) for r in close_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), width=width).collect()]
    mask = (1 << 64) - 1
    want = {frozenset((a, b)) for a in signed for b in signed if a < b and ((a ^ b) & mask).bit_count() <= 3}
    assert set(found) == want and len(want) > 60


def test_groups_equal_brute_force(docs, texts):
    rows = near_duplicates(docs).collect()
    prints = {(i, t): plain_fingerprint(t) for i, t in texts}
    got = sorted((r.doc_id if r.doc_id is not None else -1, r.fingerprint & ((1 << 64) - 1)) for r in rows)
    assert got == sorted((i if i is not None else -1, prints[i, t]) for i, t in texts)
    values = set(prints.values())
    roots = plain_roots([(a, b) for a in values for b in values if (a ^ b).bit_count() <= 3], values)
    least = {}
    for (i, _), value in prints.items():
        if i is not None:
            least[roots[value]] = min(i, least.get(roots[value], i))
    assert all(r.component_id == least.get(roots[r.fingerprint & ((1 << 64) - 1)]) for r in rows)


def test_one_document_of_each_group_stays(docs, texts):
    kept = keep_one_per_group(docs)
    groups = {(r.component_id, r.component_id is None and r.fingerprint) for r in near_duplicates(docs).collect()}
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert {r.doc_id for r in kept.collect()} >= {0, 100, 103, 106} and not {101, 104} & {r.doc_id for r in kept.collect()}


def test_empty_table(docs):
    assert near_duplicates(docs.limit(0)).count() == 0 and keep_one_per_group(docs.limit(0)).count() == 0
