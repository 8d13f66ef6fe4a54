"""The corpus jobs over whole tables with odd rows, against plain Python versions of what they return."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gamestream.llm import jobs
from tests.conftest import tables_dir
from tests.llm.test_near_duplicates import plain_fingerprint, plain_roots

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def folder():
    return tables_dir("odd")


@pytest.fixture(scope="module")
def bodies(spark, folder):
    rows = jobs.read(spark, folder, "documents").select("doc_id", "text").collect()
    assert len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: r.text for r in rows}


def by_id(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def joined(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_personal(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
    return [(kind, *m.span()) for kind, (pattern, right) in kinds.items() for m in re.finditer(pattern, text) if right(m)]


def plain_secrets(text):
    assign = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    kinds = {"assign": (assign, lambda m: len(m[2]) >= 6), "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
             "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 24)}
    spans = [(kind, *m.span()) for kind, (pattern, right) in kinds.items() for m in re.finditer(pattern, text, re.ASCII) if right(m)]
    return sorted(spans, key=lambda s: (s[1], list(kinds).index(s[0])))


@pytest.mark.parametrize("job,plain,kinds", [(jobs.find_personal_data, plain_personal, ["email", "ip", "card", "phone"]),
                                             (jobs.find_document_secrets, plain_secrets, ["assign", "access", "hex"])])
def test_spans(spark, folder, bodies, job, plain, kinds):
    found, total = by_id(job(spark, folder)), 0
    assert set(found) == set(bodies)
    for i, text in bodies.items():
        spans = plain(text or "")
        total += len(spans)
        assert [found[i][f"n_{kind}"] for kind in kinds] == [sum(s[0] == kind for s in spans) for kind in kinds]
        assert found[i].base_sha256 == sha256(joined(spans).encode()).hexdigest()
        every = found[i].spans.split(",") if found[i].spans else []
        assert [s for s in every if s.split(":")[0] in kinds] == [joined([s]) for s in spans]
    assert total > 10


def test_quality_counts(spark, folder, bodies):
    found = by_id(jobs.judge_document_quality(spark, folder))
    assert set(found) == set(bodies)
    for i, text in bodies.items():
        words = WORD.findall(text or "")
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        seen = Counter(windows)
        repeated = {k + j for k, window in enumerate(windows) if seen[window] > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words)) and not (row.base_failed and row.kept)
    assert 0 < sum(r.kept for r in found.values()) < len(found)


def test_fingerprints_and_groups(spark, folder, bodies):
    found = by_id(jobs.near_duplicate_documents(spark, folder))
    prints = {i: plain_fingerprint(text) for i, text in bodies.items()}
    values = sorted(set(prints.values()))
    roots = plain_roots([(a, b) for n, a in enumerate(values) for b in values[n + 1:] if (a ^ b).bit_count() <= 3], values)
    least = {}
    for i, value in prints.items():
        least[roots[value]] = min(i, least.get(roots[value], i))
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == {i: (f"{v:016x}", least[roots[v]]) for i, v in prints.items()}


def test_shards(spark, folder, bodies):
    found = by_id(jobs.shard_all_documents(spark, folder))
    slots = defaultdict(list)
    for i, text in bodies.items():
        row, data = found[i], (text or "").encode()
        assert (row.size, row.text_crc32, row.law) == (len(data) + 8, zlib.crc32(data), "key")
        assert row.grown_shard in (row.shard, 24)
        slots[row.shard].append(row.slot)
    assert set(slots) == set(range(24)) and all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert 0 < sum(r.grown_shard == 24 for r in found.values()) < len(found) / 8


def test_repeated_passages(spark, folder, bodies):
    found, data, size = by_id(jobs.remove_repeated_passages(spark, folder)), {i: (t or "").encode() for i, t in bodies.items()}, 400
    seen = Counter(hash(text[k:k + size]) for text in data.values() for k in range(len(text) - size + 1))
    for i, text in data.items():
        kept, runs, gone = [], 0, 0
        for k in range(len(text)):
            if k + size <= len(text) and seen[hash(text[k:k + size])] > 1:
                runs += k >= gone and (k == 0 or k > gone or not gone)
                gone = k + size
            if k >= gone:
                kept.append(text[k])
        row = found[i]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(text), len(text) - len(kept), runs)
        assert row.kept_sha256 == sha256(bytes(kept)).hexdigest()


def test_whitened_embeddings(spark, folder):
    rows = jobs.whiten_embeddings(spark, folder).collect()
    sizes = Counter(r.vec_id for r in rows)
    assert rows and set(sizes.values()) == {16} and all(r.identity_error < 1e-9 and r.deviation is not None for r in rows)


def test_pipeline_stages_work_on_what_is_left(spark, folder, docs):
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality rules", "near duplicates", "personal data", "packing"]
    mail = docs.limit(1).withColumn("doc_id", F.lit(500).cast("long")).withColumn("text", F.lit(" ".join(f"word{i} is here" for i in range(30)) + " made.up@example.com"))
    kept = docs.union(mail)  # these documents have a column named spans of their own
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, folder).persist()
        assert kept.columns == docs.columns and 0 < kept.count() <= before.count()
    left = {r.doc_id: r for r in kept.collect()}
    assert 100 in left and not left.keys() & {101, 103, 104, 106}  # a copy, and texts without enough words
    assert left[500].text.endswith("[email]") and left[500].n_chars == len(left[500].text) and left[500].spans == 2
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, folder)
    assert {r.doc_id for r in packed.collect()} == set(left)
