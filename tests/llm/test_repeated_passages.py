"""Repeated passages against a brute-force search; all texts are made up."""

from __future__ import annotations

import random
import tracemalloc

import pytest

from gamestream.llm import repeated_passages as passages
from tests.llm.conftest import SCHEMA, prose


def plain_kept(texts, size):
    """(bytes kept, runs removed) of each text: bytes covered by a string of ``size`` bytes that starts anywhere else go."""
    data = [(t or "").encode() for t in texts]
    seen = {}
    for text in data:
        for i in range(len(text) - size + 1):
            seen[text[i:i + size]] = seen.get(text[i:i + size], 0) + 1
    result = []
    for text in data:
        gone = [False] * len(text)
        for i in range(len(text) - size + 1):
            if seen[text[i:i + size]] > 1:
                gone[i:i + size] = [True] * size
        runs = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        result.append((bytes(b for b, g in zip(text, gone) if not g), runs))
    return result


def corpus():
    chance = random.Random(8)
    shared = [prose(900 + i, 60) for i in range(5)]
    texts = [prose(i, 40) + chance.choice(shared) + prose(50 + i, 30) + chance.choice(shared)[chance.randint(0, 60):] for i in range(40)]
    texts += ["ab" * 400, "ab" * 300 + "c", " " * 1500, "é" * 300, None, "", "short", texts[3], texts[3], texts[4] + "!", prose(7, 200) * 2]
    return texts + [shared[0][:90] + prose(300 + i, 9) for i in range(30)]


@pytest.mark.parametrize("common", [passages.COMMON_TEXTS, 3])
def test_removed_bytes_equal_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(passages, "COMMON_TEXTS", common)
    monkeypatch.setattr(passages, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(passages, "BUCKET_BYTES", 5000)
    texts = corpus()
    docs = spark.createDataFrame([(i, t, None, "s", 1, "x", 1, "f", 2) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (bytes(r.kept), r.n_spans) for r in passages.remove_repeats(docs, min_bytes=90).collect()}
    want = plain_kept(texts, 90)
    assert [got[i] for i in range(len(texts))] == want
    assert sum(runs > 0 for _, runs in want) > 40 and any(runs == 2 for _, runs in want)


def test_repeats_list_every_occurrence():
    texts = [b"xxHELLO WORLD1", b"yyHELLO WORLD2", b"zzHELLO WORD", b"HELLO WORLD1"]
    found = passages.maximal_repeats(texts, [1] * 4, [False] * 4, 7)
    text = lambda row: texts[row[0]][row[1]:row[1] + row[2]]
    longest = {(row[0], row[1]): text(row) for row in found}
    assert longest == {(0, 2): b"HELLO WORLD1", (1, 2): b"HELLO WORLD", (2, 2): b"HELLO WOR", (3, 0): b"HELLO WORLD1"}
    names = {row[3]: text(row) for row in found}
    assert {names[row[3]]: names.get(row[4]) for row in found} == {
        b"HELLO WORLD1": b"HELLO WORLD", b"HELLO WORLD": b"HELLO WOR", b"HELLO WOR": None}


def test_covered_stretches_join_repeats():
    texts = [b"xxHELLO WORLD1", b"yyHELLO WORLD2", b"HELLO WORLD1", b"WORLD1 again", b"nothing"]
    found = passages.covered_stretches(texts, [1] * 5, [False] * 5, 6)
    assert [texts[t][start:start + length] for t, start, length, *_ in found] == [b"HELLO WORLD1", b"HELLO WORLD", b"HELLO WORLD1", b"WORLD1"]


def test_memory_is_bounded_when_many_texts_share_a_passage():
    """Three hundred texts end alike, so that 45,000 suffixes of some 3,000 bytes are to be sorted."""
    base = prose(4, 1700).encode()[:6000]
    texts = [base[10 * i:] for i in range(300)]
    tracemalloc.start()
    found = passages.maximal_repeats(texts, [1] * 300, [False] * 300, 400)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert {row[0]: row[2] for row in found if row[1] == 0} == {i: len(texts[i]) for i in range(1, 300)}
    assert peak < 150_000_000


def test_odd_rows(spark, docs):
    rows = passages.remove_repeats(docs).collect()
    assert len(rows) == docs.count()
    assert {r.doc_id: r.n_removed for r in rows if r.doc_id in (100, 103, 104, 108)} == {100: len(prose(1, 400)), 103: 0, 104: 0, 108: 0}
    assert passages.remove_repeats(docs.limit(0)).count() == 0 == passages.repeated_passages(docs.limit(0)).count()
