"""Pieces, addresses, shards, packing, language model and vector links against brute force and laws."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gamestream.llm import language_model, packing, sentence_pieces, sharding, url_filter
from gamestream.llm.jobs import URL_RULES, held_out
from gamestream.llm.language_model import discount_of, score_documents, tokens_of
from gamestream.llm.vector_duplicates import MIN_COSINE, Audit, link_vectors, linked_rows
from gamestream.llm.vector_graph import VectorGraph
from tests.llm.conftest import prose

TOKENIZERS = os.environ["TOKENIZER_DIR"]
PIECES = os.path.join(TOKENIZERS, "piece_bpe_32k.model")


def test_pieces_restore_every_text(docs, texts):
    coded = sentence_pieces.encode_documents(docs.select("doc_id", "text"), PIECES)
    rows = sentence_pieces.decode_documents(coded, PIECES, text="again").collect()
    assert len(rows) == len(texts) and all(r.again == r.text for r in rows)
    assert {r.ids is None for r in rows if r.text is None} == {True} and [r.ids for r in rows if r.text == ""] == [[]]


def test_long_stretches_get_the_same_pieces(monkeypatch):
    chance = random.Random(6)
    text = "".join(chance.choice("abcdeé漢th") for _ in range(9000))
    encoder = sentence_pieces.load_encoder(PIECES)
    compact = encoder.encode(text)
    monkeypatch.setattr(sentence_pieces, "LONG_SEGMENT", 1 << 30)
    assert compact == encoder.encode(text) and encoder.decode(np.frombuffer(compact, dtype="i4").tolist()) == text


def test_segmentation_has_the_best_score():
    pieces = ["<unk>", *(f"<{b}>" for b in range(256)), "▁", "a", "b", "ab", "ba", "aba", "▁a", "▁ab", "bb", "é", "aé"]
    chance = random.Random(3)
    scores = [-9.0] * 257 + [chance.uniform(-6, -1) for _ in pieces[257:]]
    encoder = sentence_pieces.PieceEncoder(pieces, scores, range(1, 257), [0])
    known = dict(zip(pieces[257:], scores[257:]))

    def best(text):
        options = [known[text[:n]] + best(text[n:]) for n in range(1, len(text) + 1) if text[:n] in known]
        return max(options + [encoder.unknown + best(text[1:])] * (text[0] not in known)) if text else 0.0

    for _ in range(60):
        text = "".join(chance.choice("ab éc") for _ in range(chance.randint(1, 9)))
        ids = np.frombuffer(encoder.encode(text), dtype="i4").tolist()
        unknown = sum(1 for c in text if c == "c")
        total = sum(scores[i] for i in ids if i > 256) + unknown * encoder.unknown
        assert encoder.decode(ids) == text and total == pytest.approx(best("▁" + text.replace(" ", "▁")))


def plain_rule(host, path):
    fits = [r for r in URL_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fits, key=lambda r: len(r.host + r.path), default=None)


def test_addresses(spark):
    urls = ["https://A.Example.ORG/es/1?q#x", "http://x.example.org/en/12", "http://org/", "http://aorg/x", "http://b.com/fr/", "http://b.com/de/x",
            "http://b.com/fr", "http://org", "no address", None, "", "http://casino-x.example.net/en/5", "http://library.example.net/en/5",
            "a://b://c/d", "http://h?x/y", "http://h/\n/p#z", "http://" + "x" * 20000 + ".net/" + "y" * 20000]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit(1)).withColumn("features", F.lit(2))
    sample = url_filter.sample_labelled_urls(pages)
    got = {r.page_id: r for r in url_filter.judge_urls(pages, url_filter.fit_url_model(sample), URL_RULES).collect()}
    for i, url in enumerate(urls):
        _, found, rest = (url or "").partition("://")
        host = rest[:min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))] if found else ""
        path = rest[len(host):].split("?")[0].split("#")[0]
        rule = plain_rule(host.lower(), path)
        assert (got[i].host, got[i].path, got[i].rule) == (host.lower(), path, rule and rule.host + rule.path)
        assert rule is None or got[i].verdict == rule.action
    assert got[11].verdict == "block" and got[12].verdict == "allow"


def test_held_out_addresses_are_judged_right(spark):
    chance = random.Random(8)
    hosts = [f"{chance.choice(['casino', 'pills', 'news', 'library'])}-{prose(i, 1)}{i}.example.net" for i in range(600)]
    rows = spark.createDataFrame([(i, f"http://{h}/en/{i}", float("casino" in h or "pills" in h)) for i, h in enumerate(hosts)], "page_id long, url string, label double")
    model = url_filter.fit_url_model(rows.where("page_id < 300").select("url", "label"))
    judged = url_filter.judge_urls(rows.where("page_id >= 300"), model, []).join(rows, "page_id")
    assert judged.where("(verdict = 'block') = (label = 1)").count() >= 294


def test_judgement_goes_beyond_the_word_list(spark):
    """Addresses that are not labelled, many of which a search for the listed words gets wrong."""
    unwanted = ["http://megacasinos.example/en/4", "http://rowing.example/casino-spins", "http://m.pillsmart.example/de/1", "http://poems.example/cheap-pills",
                "http://pornsite.example/x", "http://tea.example/viagra/order", "http://spamlinks.example/", "http://luckycasino.example/about"]
    wanted = ["http://alphabets-for-kids.example/en/7", "http://threads.example/soil", "http://uploads.example/de/3", "http://roads-news.example/visit",
              "http://downloads.example/manual", "http://rowing.example/threads/9", "http://poems.example/en/5", "http://beads.example/letters"]
    ordinary = spark.createDataFrame([(f"http://{prose(i, 1)}.example.com/en/{i}",) for i in range(400)], "url string")
    model = url_filter.fit_url_model(url_filter.sample_labelled_urls(ordinary))
    rows = spark.createDataFrame(list(enumerate(unwanted + wanted)), "page_id long, url string")
    verdicts = {r.page_id: r.verdict for r in url_filter.judge_urls(rows, model, []).collect()}
    wrong = [u for i, u in enumerate(unwanted + wanted) if verdicts[i] != ("block" if i < len(unwanted) else "allow")]
    assert len(wrong) <= 1, wrong


def test_shards_take_records_only_into_the_new_one(docs, texts, spark):
    rows = sharding.shard_documents(docs, [1.0] * 24, [1.0] * 25).collect()
    assert all(r.grown_shard in (r.shard, 24) for r in rows)
    for shard in range(24):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    plain = {i: (t or "").encode() for i, t in texts}
    assert all((r.size, r.text_crc32) == (8 + len(plain[r.doc_id]), zlib.crc32(plain[r.doc_id])) for r in rows if r.doc_id is not None)
    shares = spark.range(40000).groupBy(sharding.rendezvous_shard(F.col("id"), [1.0, 3.0]).alias("shard")).count().collect()
    assert abs({r.shard: r["count"] for r in shares}[1] - 30000) < 500
    assert sharding.shard_documents(docs.limit(0), [1.0], [1.0, 1.0]).count() == 0


def test_packed_ids_and_places(docs, texts):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    ranks = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    rows = packing.pack_documents(docs, ranks).collect()
    want = []
    for i, text in texts:
        ids = np.array(reference.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        starts = packing.cut(len(ids), 2048)
        want += [(i or -1, k, s, zlib.crc32(ids[s:e].tobytes())) for k, (s, e) in enumerate(zip(starts, [*starts[1:], len(ids)]))]
    assert sorted((r.doc_id or -1, r.piece, r.start, r.ids_crc32) for r in rows) == sorted(want)
    sequences: dict = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(places))]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 2048
    assert len(sequences) <= math.ceil(sum(r.length for r in rows) / 2048) + 1
    assert packing.pack_documents(docs.limit(0), ranks).count() == 0


def test_blank_runs_do_not_change_ids():
    import tiktoken

    ids = packing.TokenIds(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"))
    chance = random.Random(2)
    for _ in range(3000):
        text = "".join(chance.choice([" ", " ", "\n", "\t", "a", "'s", "É", "9", "!", "\u00a0", "\x1c", "\u3000", "don't"]) for _ in range(12))
        assert ids.encode(text) == np.array(ids.tokenizer.encode_ordinary(text), dtype="<u4").tobytes(), repr(text)


def test_added_tokens_and_long_blank_runs():
    ids = packing.TokenIds(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"))
    assert 50256 in np.frombuffer(ids.encode("one  <|endoftext|> two"), "<u4")
    for text in ("one  <|endoftext|> two  <|endoftext|>", "x" + " " * 1_000_000 + "y", "x" + "\n" * 3_000_000 + " y", "ab" * 3000 + "  c", "q \n" + "\t \n" * 700 + " w"):
        assert ids.encode(text) == ids.encode_fully(text), repr(text[:20])
    assert max(map(len, ids)) <= packing.LONG_UNIT


@pytest.mark.parametrize("seed", [0, 5, 7, 16, 23])
def test_evolution_beats_best_fit(seed):
    chance = random.Random(seed)
    lengths = [chance.randint(15, 60) for _ in range(36)]
    greedy = []
    packing.best_fit(greedy, range(len(lengths)), lengths, 100)
    bins = packing.evolve(lengths, 100, seed=1)
    assert sorted(i for b in bins for i in b) == list(range(len(lengths)))
    assert all(sum(lengths[i] for i in b) <= 100 for b in bins) and len(bins) < len(greedy)


def test_many_regions_leave_one_poor_bin(spark):
    items = spark.range(4000).select(F.col("id").alias("item"), (F.xxhash64("id") % 700 + 800).alias("length"))
    packed = packing.pack(items, region_items=500).join(items, "item")
    assert packed.count() == 4000
    fills = [r.fill for r in packed.groupBy("bin").agg(F.sum("length").alias("fill")).collect()]
    assert max(fills) <= 2048 and len(fills) <= 1.03 * max(sum(fills) / 2048, 2000 * 0.9)


def test_language_model_is_a_distribution_and_learns(docs, texts, spark):
    common = [(1000 + i, " ".join(random.Random(i).choice(["new york", "old rome", "grey sky"]) for _ in range(40))) for i in range(300)]
    every = docs.select("doc_id", "text", F.lit(1).alias("score"), F.lit(2).alias("block")).union(
        spark.createDataFrame(common, "doc_id long, text string").selectExpr("*", "1", "2"))
    rows = score_documents(every, ~held_out(F.col("doc_id"))).collect()
    assert len(rows) == len(texts) + len(common)
    counts: dict = {}
    learned = [(i, t) for i, t in texts + common if i is None or zlib.crc32(str(i).encode()) % 7 != 2]
    words = lambda t: [*(t or "").encode().lower().split(), b"\n"]
    for _, text in learned:
        for word in words(text):
            counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    by_id = {i: t for i, t in texts + common}
    for r in rows:
        if r.doc_id is not None:
            tokens = words(by_id[r.doc_id])
            base = sum(math.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in tokens)
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
            assert r.base_score == pytest.approx(base) and r.score < 0
    unseen = [r for r in rows if (r.doc_id or 0) >= 1000 and zlib.crc32(str(r.doc_id).encode()) % 7 == 2]
    assert len(unseen) > 20 and all(r.score > r.base_score + 5 for r in unseen)


def plain_model(lines):
    """Probability of a word after another, by direct counting over ``lines``."""
    tokens = [b"\n", *(w for t in lines for w in tokens_of(t))]
    words, pairs = Counter(tokens[1:]), Counter(zip(tokens, tokens[1:]))
    followers = Counter(a for a, _ in pairs)
    lost, pair_lost = (discount_of(*[sum(n == k for n in c.values()) for k in (1, 2)]) for c in (words, pairs))
    total = sum(words.values())

    def chance(before, word):
        alone = max(words[word] - lost, 0) / total + lost * len(words) / total / (len(words) + 1)
        seen = words[before]
        return (max(pairs[before, word] - pair_lost, 0) + pair_lost * followers[before] * alone) / seen if seen else alone

    return words, chance


def test_every_pair_counts_in_every_state(spark, monkeypatch):
    common = [prose(i % 9, 300) for i in range(60)]
    rare = ["zig zag", "zig zag", "once only", "zig zig"]
    asked = ["zig zag", "zag zig", "once only", "only once", "never seen", "", None, prose(3, 40) + " zig zag"]
    words, chance = plain_model(common + rare)
    for state in [*words, b"never"]:
        assert sum(chance(state, w) for w in [*words, b"never"]) == pytest.approx(1)
    rows = [(i, t, i < 1000) for i, t in [*enumerate(common + rare), *enumerate(asked, 1000)]]
    frame = spark.createDataFrame(rows, "doc_id long, text string, learn boolean").repartition(3)
    by_id = {i: [b"\n", *tokens_of(t)] for i, t, _ in rows}
    for chars, state_parts in ((language_model.BLOCK_CHARS, 64), (5000, 64), (5000, 2)):  # one block, many, and states in several parts
        monkeypatch.setattr(language_model, "BLOCK_CHARS", chars)
        monkeypatch.setattr(language_model, "STATE_PARTS", state_parts)
        scored = score_documents(frame, F.col("learn")).collect()
        assert len(scored) == len(rows)
        for r in scored:
            tokens = by_id[r.doc_id]
            assert r.score == pytest.approx(sum(math.log10(chance(a, b)) for a, b in zip(tokens, tokens[1:]))), r.doc_id


def test_without_training_texts_every_word_is_unknown(docs):
    assert all((r.n_known, r.train_tokens, r.score) == (0, 0, 0) for r in score_documents(docs, F.lit(False)).collect())
    assert score_documents(docs.limit(0), F.lit(True)).count() == 0


def test_audit_rejects_a_damaged_graph():
    points = np.random.default_rng(5).normal(size=(1500, 16))
    points[700:720] = points[0] + 0.01 * points[700:720]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    graph = VectorGraph(points.astype(np.float32))
    stored, own = points[graph.order], np.arange(len(points))
    unlinked = np.flatnonzero((stored @ stored.T >= MIN_COSINE).sum(1) == 1)
    audit = Audit(stored, stored[unlinked], unlinked, MIN_COSINE)

    def met():
        return {i: graph.search(stored[unlinked[i]][None].astype(np.float32), 48)[1][0] for i in audit.sample.tolist()}

    assert audit.passes(met())
    graph.layers[0][:, 3:] = -1
    assert not audit.passes(met())
    links = linked_rows(graph, stored, stored, own)
    assert all(np.array_equal(rows, np.flatnonzero(stored @ stored[i] >= MIN_COSINE)) for i, rows in enumerate(links))


def test_vector_links_equal_brute_force(spark):
    chance = np.random.default_rng(1)
    centres = chance.normal(size=(60, 24))
    points = [(centres[i % 60] + chance.normal(size=24) * (0.05 if i % 60 else 0.02) * (i % 5)).tolist() for i in range(900)]
    points += [centres[0].tolist()] * 300 + [(centres[0] * 1e-200).tolist()]
    rows = [(i, p, int(i % 3 == 0)) for i, p in enumerate(points)]
    odd = [None, [], [0.0] * 24, [math.nan] + [1.0] * 23, [math.inf] * 24, [None] + [1.0] * 23, [1.0, 2.0]]
    rows += [(5000 + i, p, 1) for i, p in enumerate(odd)] + [(6000, points[0], None), (6001, points[0], None)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("node", F.lit(1)).withColumn("root", F.lit(1))
    got = {r.vec_id: r for r in link_vectors(frame, shard_vectors=400).collect()}
    units = np.array(points) / np.abs(np.array(points)).max(1, keepdims=True)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows[:len(points)]])
    linked = (units @ units.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    assert len(got) == len(rows)
    assert sum(got[i].n_links for i in range(len(points))) >= 0.99 * linked.sum() and all(got[i].n_links <= linked[i].sum() for i in range(len(points)))
    for i in range(len(points)):
        assert got[i].component_id <= i and got[i].kept == (got[i].component_id == i)
        assert all(got[j].component_id == got[i].component_id for j in np.flatnonzero(linked[i])[:5])
    assert all((r.n_links, r.component_id, r.kept) == (0, i, True) for i, r in got.items() if i >= 5000)
    assert link_vectors(frame.limit(0)).count() == 0
