"""Score texts with a smoothed word n-gram model, run as a weighted backoff automaton.

A state is a context: nothing, or the word before.  A state's arcs carry the probabilities of the words
seen after it.  For any other word the automaton takes the state's failure arc, which costs its backoff
weight, and reads the word in the empty state.

Every word of the training texts is a state and every pair of neighbours an arc, so the model grows with
the corpus and stays distributed.  Documents are dealt to blocks.  Each block counts its own arcs and sends
them, packed by part of the model, to be added up; the sums come back in the order in which the counts were
sent, so nothing has to be named again.  A state's arcs are dealt to several parts once there are many, so
a frequent word doesn't weigh on one task.  Words travel as 64-bit hashes; among a billion words the chance that
any two share one is about 3 in 100.  The words after a state are told apart by 40 bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamestream.session import RoundTables

END = b"\n"
BLOCK_CHARS = 8_000_000
#: With more parts than this, a state's arcs are dealt to several of them.
STATE_PARTS = 64


def tokens_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space with A-Z lower-cased, then the end token."""
    return [*(text or "").encode().lower().split(), END]


def discount_of(once: int, twice: int) -> float:
    """What is taken off every count, from how many things were seen once and twice."""
    return once / (once + 2 * twice) if once and twice else 0.5


@dataclass
class BackoffAutomaton:
    """Probabilities from counts; in every state they sum to one over the ``vocabulary`` and one more for all unknown words."""

    total: int
    vocabulary: int
    discount: float
    pair_discount: float

    def alone(self, count: np.ndarray) -> np.ndarray:
        """Probability in the empty state of words seen ``count`` times."""
        if not self.total:
            return np.ones(len(count))
        spared = self.discount * self.vocabulary / self.total / (self.vocabulary + 1)
        return np.maximum(count - self.discount, 0) / self.total + spared

    def after(self, count: np.ndarray, seen: np.ndarray, followers: np.ndarray, alone: np.ndarray) -> np.ndarray:
        """Probability of words seen ``count`` times after a word that was ``seen`` so often, with so many different ``followers``.

        ``alone`` is their probability in the empty state, which is all that counts after an unknown word.
        """
        seen_once = np.maximum(seen, 1)
        backoff = np.where(seen > 0, self.pair_discount * followers / seen_once, 1.0)
        return np.maximum(count - self.pair_discount, 0) / seen_once + backoff * alone


def squeeze(values: np.ndarray) -> bytes:
    """Mostly small whole numbers, compressed: equal places of all numbers stand together."""
    return zstandard.ZstdCompressor(level=1).compress(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes())


def unsqueeze(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()


def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each block as one compressed table; the last column names the block."""
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    for batch in batches:
        blocks, packed = batch["block"].to_numpy(), []
        order = np.argsort(blocks, kind="stable")
        starts = np.flatnonzero(np.r_[True, blocks[order][1:] != blocks[order][:-1]]) if len(order) else []
        for rows in np.split(order, starts[1:]) if len(order) else []:
            sink = pa.BufferOutputStream()
            part = batch.take(pa.array(rows)).drop_columns(["block"])
            with pa.ipc.new_stream(sink, part.schema, options=options) as stream:
                stream.write_batch(part)
            packed.append(sink.getvalue().to_pybytes())
        yield pa.RecordBatch.from_arrays([pa.array(blocks[order][starts], pa.int64()), pa.array(packed, pa.binary())], names=["block", "texts"])


def unpack_texts(packed: pa.Table) -> pa.Table:
    return pa.concat_tables(pa.ipc.open_stream(texts.as_buffer()).read_all() for texts in packed["texts"])


class Block:
    """The tokens of some texts as codes, and the arcs between neighbours with their counts in the training texts.

    A text starts where another one ended.  ``arcs`` holds (code before) * (number of words) + (code), in order,
    and ``arc_of`` the place in it for each token.  Codes follow the words' hashes, so a block's words and arcs have the
    same order whenever it is built.
    """

    def __init__(self, texts: pa.Table, parts: int):
        training = texts["training"].to_numpy()
        self.order = np.argsort(~training, kind="stable")  # training texts first
        bodies = texts["text"].to_pylist()
        tokens, starts = [END], []
        for i in self.order.tolist():
            starts.append(len(tokens) - 1)
            tokens += tokens_of(bodies[i])
        self.starts = np.array(starts)
        learned = starts[training.sum()] if training.sum() < len(starts) else len(tokens) - 1
        coded = pa.array(tokens, pa.binary()).dictionary_encode()
        words = np.array(coded.dictionary.to_pylist(), dtype=object)
        self.names, ranks = np.unique(pd.util.hash_array(words, categorize=False), return_inverse=True)
        codes = ranks[coded.indices.to_numpy()].astype(np.int64)
        self.codes = codes[1:]
        self.arcs, self.arc_of = np.unique(codes[:-1] * len(self.names) + self.codes, return_inverse=True)
        self.word_counts = np.bincount(self.codes[:learned], minlength=len(self.names))
        self.arc_counts = np.bincount(self.arc_of[:learned], minlength=len(self.arcs))
        self.before, self.after = np.divmod(self.arcs, len(self.names))
        spread = np.uint64(math.ceil(parts / STATE_PARTS))
        self.words_of = self.deal(self.names, parts)
        self.arcs_of = self.deal(self.names[self.before] + self.names[self.after] % spread * np.uint64(0x9E3779B97F4A7C15), parts)

    @staticmethod
    def deal(keys: np.ndarray, parts: int) -> dict[int, np.ndarray]:
        """The places of the keys that go to each part."""
        part = (keys % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        turns = np.flatnonzero(np.r_[True, part[order][1:] != part[order][:-1]])
        return dict(zip(part[order][turns].tolist(), np.split(order, turns[1:])))


#: Packed counts or sums on their way between a block and a part of the model; ``totals`` is set where they are final.
PARCEL = "kind string, block long, part long, data array<binary>, totals array<long>"


def parcels(rows: list[tuple]) -> pa.Table:
    types = [pa.string(), pa.int64(), pa.int64(), pa.list_(pa.binary()), pa.list_(pa.int64())]
    columns = zip(*rows) if rows else ([],) * 5
    return pa.table([pa.array(list(c), t) for c, t in zip(columns, types)], names=["kind", "block", "part", "data", "totals"])


def count_block(block: Block, number: int) -> pa.Table:
    """A block's words and arcs with their counts, for each part of the model."""
    rows = [("words", number, part, [block.names[own].tobytes(), squeeze(block.word_counts[own])], None) for part, own in block.words_of.items()]
    for part, own in block.arcs_of.items():
        before = block.before[own]
        turns = np.flatnonzero(np.r_[True, before[1:] != before[:-1]])
        after = (block.names[block.after[own]] >> np.uint64(24)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]
        rows.append(("arcs", number, part, [block.names[before[turns]].tobytes(), squeeze(np.diff(np.r_[turns, len(own)])), after.tobytes(),
                                            squeeze(block.arc_counts[own])], None))
    return parcels(rows)


def sums_of(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the sum of each, and the place of every key among them."""
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place, weights=counts, minlength=len(distinct)).astype(np.int64), place


def add_arcs(received: pa.Table, parts: int) -> pa.Table:
    """Sums of one part's arcs for each block, and how many different words follow each state here.  Words are passed on."""
    rows = received.to_pylist()
    out = [tuple(r.values()) for r in rows if r["kind"] == "words"]
    arcs = [r for r in rows if r["kind"] == "arcs"]
    if arcs:
        states = np.concatenate([np.repeat(np.frombuffer(r["data"][0], np.uint64), unsqueeze(r["data"][1])) for r in arcs])
        after = np.concatenate([np.frombuffer(r["data"][2], np.uint8) for r in arcs]).reshape(-1, 5)
        names, state = np.unique(states, return_inverse=True)
        keys = np.ascontiguousarray(np.pad(after, ((0, 0), (0, 3)))).view("<u8").ravel() | state.astype(np.uint64) << np.uint64(40)
        counts = [unsqueeze(r["data"][3]) for r in arcs]
        distinct, sums, place = sums_of(keys, np.concatenate(counts))
        for r, own in zip(arcs, np.split(sums[place], np.cumsum([len(c) for c in counts])[:-1])):
            out.append(("arc sums", r["block"], r["part"], [squeeze(own)], None))
        followers = np.bincount((distinct[sums > 0] >> np.uint64(40)).astype(np.int64), minlength=len(names))
        for part, own in Block.deal(names, parts).items():
            out.append(("followers", None, part, [names[own].tobytes(), squeeze(followers[own])], None))
        out.append(("arc totals", None, None, None, [int((sums == 1).sum()), int((sums == 2).sum())]))
    return parcels(out)


def add_words(received: pa.Table) -> pa.Table:
    """For each block, the sums of one part's words and how many different words follow each."""
    rows = [r for r in received.to_pylist()]
    names = [np.frombuffer(r["data"][0], np.uint64) for r in rows]
    counts = np.concatenate([unsqueeze(r["data"][1]) for r in rows])
    is_word = np.repeat([r["kind"] == "words" for r in rows], [len(n) for n in names])
    _, seen, place = sums_of(np.concatenate(names), counts * is_word)
    followers = np.bincount(place, weights=counts * ~is_word, minlength=len(seen)).astype(np.int64)
    places = np.split(place, np.cumsum([len(n) for n in names])[:-1])
    out = [("word sums", r["block"], r["part"], [squeeze(seen[own]), squeeze(followers[own])], None) for r, own in zip(rows, places) if r["kind"] == "words"]
    return parcels([*out, ("word totals", None, None, None, [int(seen.sum()), *(int(n.sum()) for n in (seen > 0, seen == 1, seen == 2))])])


def fit_automaton(sums: DataFrame) -> BackoffAutomaton:
    """The model's totals, from those of its parts."""
    totals = sums.where("totals IS NOT NULL").select("kind", F.posexplode("totals").alias("at", "n")).groupBy("kind", "at").agg(F.sum("n").alias("n"))
    found = {(r.kind, r["at"]): r.n for r in totals.collect()}
    total, vocabulary, *seen = (found.get(("word totals", i), 0) for i in range(4))
    return BackoffAutomaton(total, vocabulary, discount_of(*seen), discount_of(*(found.get(("arc totals", i), 0) for i in range(2))))


def score_documents(docs: DataFrame, training: Column, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Learn from the documents where ``training`` holds and score them all.

    Returns per row: id, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10, single words
    with one added to every count) and ``score`` (log10, the automaton).  Null and empty texts are one end token.
    Repeated rows count and are scored as often as they occur; other columns are ignored.  Without training
    documents every token is unknown.
    """
    tables = RoundTables(docs.sparkSession, "language-model")
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    parts = max(1, math.ceil((rows.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARS))
    block = F.pmod(F.xxhash64("id", F.length("text"), F.crc32(F.col("text").cast("binary"))), F.lit(parts))
    dealt = rows.withColumn("block", block).mapInArrow(pack_texts, "block long, texts binary")

    def count_texts(packed: pa.Table) -> pa.Table:
        return count_block(Block(unpack_texts(packed), parts), packed["block"][0].as_py())

    def add_part(received: pa.Table) -> pa.Table:
        return add_arcs(received, parts)

    arc_sums = tables.write(dealt.groupBy("block").applyInArrow(count_texts, PARCEL).groupBy("part").applyInArrow(add_part, PARCEL))
    word_sums = tables.write(arc_sums.where("kind IN ('words', 'followers')").groupBy("part").applyInArrow(add_words, PARCEL))
    model = fit_automaton(arc_sums.union(word_sums))
    answers = arc_sums.where("kind = 'arc sums'").union(word_sums.where("kind = 'word sums'"))
    id_type = docs.schema[id_column].dataType.simpleString()
    names = [id_column, "n_tokens", "n_known", "train_tokens", "base_score", "score"]

    def traverse(packed: pa.Table, answers: pa.Table) -> pa.Table:
        texts = unpack_texts(packed)
        block = Block(texts, parts)
        seen, followers, counts = (np.zeros(n, np.int64) for n in (len(block.names), len(block.names), len(block.arcs)))
        for answer in answers.to_pylist():
            if answer["kind"] == "arc sums":
                counts[block.arcs_of[answer["part"]]] = unsqueeze(answer["data"][0])
            else:
                own = block.words_of[answer["part"]]
                seen[own], followers[own] = map(unsqueeze, answer["data"])
        weights = np.log10(model.after(counts, seen[block.before], followers[block.before], model.alone(seen)[block.after]))
        base = np.log10((seen + 1) / (model.total + model.vocabulary + 1))
        lengths = np.diff(np.r_[block.starts, len(block.codes)])
        add = lambda values: np.add.reduceat(values, block.starts)
        columns = [lengths, add((seen > 0).astype(np.int64)[block.codes]), np.full(len(lengths), model.total),
                   add(base[block.codes]), add(weights[block.arc_of])]
        return pa.table([texts["id"].take(pa.array(block.order)), *map(pa.array, columns)], names=names)

    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        traverse, f"`{id_column}` {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
