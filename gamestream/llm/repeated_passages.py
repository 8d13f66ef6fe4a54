"""Find and remove long passages that repeat anywhere in the corpus, through suffix arrays.

A passage of ``min_bytes`` that occurs twice has the same lowest hash among its short stretches, its key, in both
places.  So texts are cut where the key of the window that starts there changes, and all suffixes that could share a
passage meet under one key.  Keys that occur once are dropped before any text moves, unless their cutting folds: it
holds the key's stretch twice, so it may repeat itself.  Equal cuttings travel as one.

Each task sorts the suffixes of its cuttings and scans the common prefixes of neighbours with a stack.  It takes a few
groups of equal windows at a time, since only suffixes within a group share a passage.  That gives the tree of
common-prefix intervals, and an interval whose occurrences continue differently to the left is a maximal repeat.  An
occurrence is listed once, under the longest repeat that starts there; ``within`` names the next shorter repeat, so the
occurrences of a repeat are its own and those of the repeats below it, and output stays linear.  Repeats end where a
cutting ends: a passage that covers several cuttings is reported as overlapping parts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamestream.session import RoundTables

MIN_BYTES = 400
SLICE = 1 << 18
MAX_CUT = 512
#: Keys with more different cuttings than this, or than one in 100,000 of all, have their windows keyed one by one.
COMMON_TEXTS = 20_000
BLOCK_BYTES = 8_000_000
BUCKET_BYTES = 1_000_000
#: What a task holds at once: cuttings on their way out, windows being grouped, and bytes of suffixes being sorted.
CUT_ROWS = 50_000
PART_WINDOWS = 1_000_000
SUFFIX_BYTES = 8_000_000

Repeat = tuple[int, int, int, int | None, int | None]


@cache
def hash_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte value, and the powers of an odd base and of its inverse."""
    base, size = 0x5851F42D4C957F2D, 2 * SLICE
    power = lambda b: np.cumprod(np.r_[np.uint64(1), np.full(size - 1, b, np.uint64)])
    return np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64), power(base), power(pow(base, -1, 1 << 64))


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """One hash for each stretch of ``length`` bytes."""
    codes, powers, inverse = hash_tables()
    parts = []
    for at in range(0, len(data) - length + 1, SLICE):
        part = data[at:at + SLICE + length - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(codes[part] * powers[:len(part)], out=sums[1:])
        hashes = (sums[length:] - sums[:-length]) * inverse[:len(part) - length + 1]
        parts.append((hashes ^ (hashes >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15))
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:])


def cuttings(data: bytes, min_bytes: int, common: np.ndarray) -> Iterator[tuple[int, int, int, int, bool]]:
    """(start, windows, key, content hash, folds) of every cutting; it holds ``windows`` + ``min_bytes`` - 1 bytes.

    Windows whose key is in ``common`` are cut one by one, with their content as key.
    """
    gram = max(1, min_bytes // 3)
    width = min_bytes - gram + 1
    for base in range(0, len(data) - min_bytes + 1, SLICE):
        part = data[base:base + SLICE + min_bytes - 1]
        grams = window_hashes(np.frombuffer(part, np.uint8), gram)
        keys = sliding_minimum(grams, width)
        single = np.isin(keys, common)
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | single[1:]])
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(keys)]):
            for at in range(start, end, MAX_CUT):
                windows = min(MAX_CUT, end - at)
                content = xxhash.xxh3_64_intdigest(part[at:at + windows + min_bytes - 1])
                folds = np.count_nonzero(grams[at:at + windows + width - 1] == keys[at]) > 1 and not single[at]
                yield base + at, windows, content if single[at] else int(keys[at]), content, folds


def repeat_tree(shared: list[int], left: list[int], min_bytes: int) -> tuple[list[tuple[int, int, int]], list[int]]:
    """Maximal repeats among sorted suffixes, and each suffix's longest one (-1: none).

    ``shared[i]`` is the common prefix of suffixes i - 1 and i, ``left[i]`` the byte before suffix i or a number of its
    own where there is none.  A repeat is (length, one of its suffixes, the next shorter repeat around it or -1).
    """
    repeats, longest, loose, orphans = [], [-1] * len(left), [], []
    changed, last_change = [0] * len(left), 0
    intervals = [(0, 0)]
    for i in range(1, len(left) + 1):
        loose.append(i - 1)
        if i < len(left):
            last_change = i if left[i] != left[i - 1] else last_change
            changed[i] = last_change
        now = shared[i] if i < len(left) and shared[i] >= min_bytes else 0
        first = i - 1
        while intervals[-1][0] > now:
            length, first = intervals.pop()
            if changed[i - 1] <= first:  # the same byte stands before all of them, so a longer repeat holds this one
                continue
            while loose and loose[-1] >= first:
                longest[loose.pop()] = len(repeats)
            while orphans and orphans[-1][0] >= first:
                child = orphans.pop()[1]
                repeats[child] = (*repeats[child][:2], len(repeats))
            orphans.append((first, len(repeats)))
            repeats.append((length, first, -1))
        if now > intervals[-1][0]:
            intervals.append((now, first))
    return repeats, longest


def repeated_windows(
        data: bytes, starts: np.ndarray, windows: np.ndarray, twice: np.ndarray, min_bytes: int) -> Iterator[tuple[list[int], list[int]]]:
    """Places and texts of the windows whose suffixes may start a maximal repeat; equal windows come together.

    Text i has ``windows[i]`` windows from ``starts[i]`` on, and each counts double if it is there ``twice``.
    """
    raw = np.frombuffer(data, np.uint8)
    ends = np.r_[starts[1:], len(raw)]
    parts = -(-int(windows.sum()) // PART_WINDOWS)
    for part in range(parts):
        chosen = []
        for base in range(0, len(raw) - min_bytes + 1, SLICE):
            hashes = window_hashes(raw[base:base + SLICE + min_bytes - 1], min_bytes)
            places = np.arange(base, base + len(hashes))
            owner = np.searchsorted(starts, places, side="right") - 1
            here = (places < starts[owner] + windows[owner]) & (hashes % np.uint64(parts) == part)
            chosen.append((hashes[here], places[here], owner[here]))
        hashes, places, owner = (np.concatenate(c) for c in zip(*chosen))
        again = twice[owner]
        hashes, places, owner = (np.r_[c, c[again]] for c in (hashes, places, owner))
        if not len(hashes):
            continue
        before = np.where(places == starts[owner], -1, raw[places - 1].astype(np.int16))
        # Equal windows whose occurrences all follow the same byte lie within longer repeats; the rest are sorted.
        order = np.argsort(hashes, kind="stable")
        turns = np.flatnonzero(np.r_[True, hashes[order][1:] != hashes[order][:-1]])
        size = np.diff(np.r_[turns, len(order)])
        low, high = np.minimum.reduceat(before[order], turns), np.maximum.reduceat(before[order], turns)
        wanted = (size > 1) & ((low < 0) | (low != high))
        kept, size = order[np.repeat(wanted, size)], size[wanted]
        if not len(kept):
            continue
        firsts = np.cumsum(size) - size
        volume = np.cumsum(ends[owner[kept]] - places[kept])[firsts] // SUFFIX_BYTES
        for group in np.split(kept, firsts[1:][volume[1:] != volume[:-1]]):
            yield places[group].tolist(), owner[group].tolist()


def repeat_groups(texts: list[bytes], copies: list[int], alone: list[bool], min_bytes: int) -> Iterator[set[Repeat]]:
    """(text, start, length, passage, within) of every occurrence of a maximal repeat; passages are named by their hash.

    A text with more than one copy takes part twice, which is enough to make it a repeat.  Of a text that is ``alone``
    under its key only the whole is sorted, since its other suffixes never continue differently to the left.
    """
    data = b"".join(texts)
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes) - sizes
    windows = np.where(alone, 1, sizes - min_bytes + 1)
    for places, owner in repeated_windows(data, starts, windows, np.array(copies) > 1, min_bytes):
        suffixes = sorted((texts[t][p - int(starts[t]):], p, t) for p, t in zip(places, owner))
        shared = [0]
        for (one, *_), (two, *_) in zip(suffixes, suffixes[1:]):
            size = min(len(one), len(two))
            differing = int.from_bytes(one[:size], "big") ^ int.from_bytes(two[:size], "big")
            shared.append(size - (differing.bit_length() + 7) // 8)
        left = [data[p - 1] if p > starts[t] else -1 - i for i, (_, p, t) in enumerate(suffixes)]
        repeats, longest = repeat_tree(shared, left, min_bytes)
        names = [xxhash.xxh3_64_intdigest(suffixes[first][0][:length]) for length, first, _ in repeats]
        yield {(t, p - int(starts[t]), repeats[r][0], names[r], names[repeats[r][2]] if repeats[r][2] >= 0 else None)
               for (_, p, t), r in zip(suffixes, longest) if r >= 0}


def maximal_repeats(texts: list[bytes], copies: list[int], alone: list[bool], min_bytes: int) -> list[Repeat]:
    """All of ``repeat_groups``, by text and start."""
    return sorted((row for group in repeat_groups(texts, copies, alone, min_bytes) for row in group), key=lambda row: row[:2])


def covered_stretches(texts: list[bytes], copies: list[int], alone: list[bool], min_bytes: int) -> list[Repeat]:
    """The stretches that maximal repeats cover, without names; repeats that overlap or touch come as one."""
    sizes = np.array([len(t) + 1 for t in texts])  # one place more, so that stretches of neighbours never touch
    starts = np.cumsum(sizes) - sizes
    change = np.zeros(sizes.sum(), np.int32)
    for group in repeat_groups(texts, copies, alone, min_bytes):
        rows = np.array([row[:3] for row in group], np.int64).reshape(-1, 3)
        first = starts[rows[:, 0]] + rows[:, 1]
        np.add.at(change, first, 1)
        np.add.at(change, first + rows[:, 2], -1)
    edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False))
    first, end = edges[::2], edges[1::2]
    text = np.searchsorted(starts, first, side="right") - 1
    return [(*row, None, None) for row in zip(text.tolist(), (first - starts[text]).tolist(), (end - first).tolist())]


def signed(values: list[int | None]) -> pa.Array:
    return pa.array([None if v is None else v - (1 << 64) if v >> 63 else v for v in values], pa.int64())


class PassageSearch:
    """The search for repeats in one table of documents; a document is known by its id and the hash of its text."""

    def __init__(self, docs: DataFrame, id_column: str, text: str, min_bytes: int):
        self.tables = RoundTables(docs.sparkSession, "passages")
        self.min_bytes = min_bytes
        self.id_type = docs.schema[id_column].dataType.simpleString()
        rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
        blocks = max(1, math.ceil((rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BLOCK_BYTES))
        self.docs = rows.withColumn("body", F.xxhash64("text")).withColumn("block", F.pmod(F.xxhash64("id", "body"), F.lit(blocks)))

    def cut(self, common: list[int]) -> DataFrame:
        """Every cutting of every document, without its text."""
        min_bytes, known = self.min_bytes, np.array(common, np.int64).view(np.uint64)

        def cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = ((i, *row) for i, text in enumerate(batch["text"]) for row in cuttings(text.as_py().encode(), min_bytes, known))
                while rows := list(islice(found, CUT_ROWS)):
                    owner, start, windows, key, content, folds = zip(*rows)
                    own = batch.select(["id", "body", "block"]).take(pa.array(owner, pa.int64()))
                    yield pa.RecordBatch.from_arrays(
                        [*own.columns, pa.array(start, pa.int64()), pa.array(windows, pa.int32()), signed(key), signed(content), pa.array(folds, pa.bool_())],
                        names=["id", "body", "block", "start", "windows", "key", "content", "folds"])

        return self.docs.where(F.octet_length("text") >= min_bytes).mapInArrow(
            cut_texts, f"id {self.id_type}, body long, block long, start long, windows int, key long, content long, folds boolean")

    def shared_cuttings(self, cut: DataFrame) -> DataFrame:
        """One row per different cutting that may hold repeats, with the place of one copy; ``alone`` if it is the only one
        under its key and doesn't fold."""
        place = F.min(F.struct("block", "id", "body", "start", "windows")).alias("at")
        different = cut.groupBy("key", "content").agg(F.count("*").alias("copies"), F.max("folds").alias("folds"), place)
        keys = (different.groupBy("key").agg(F.count("*").alias("texts"), F.sum("copies").alias("all"), F.max("folds").alias("fold"))
                .where("all > 1 OR fold").select("key", "texts", ((F.col("texts") == 1) & ~F.col("fold")).alias("alone")))
        return different.join(keys, "key").select("key", "content", "copies", "texts", "alone", "at.*")

    def occurrences(self, merged: bool = False) -> DataFrame:
        """``block``, ``id``, ``body``, ``start``, ``length``, ``passage`` and ``within`` of every occurrence of a repeat.

        With ``merged``, those that overlap within a cutting come as one, without names.
        """
        cut = self.tables.write(self.cut([]))
        shared = self.tables.write(self.shared_cuttings(cut))
        limit = max(COMMON_TEXTS, cut.count() // 100_000)
        common = [r.key for r in shared.where(F.col("texts") > limit).select("key").distinct().collect()]
        if common:
            cut = self.tables.write(self.cut(common))
            shared = self.tables.write(self.shared_cuttings(cut))
        min_bytes = self.min_bytes
        volume = shared.agg(F.sum(F.col("windows") + min_bytes)).first()[0] or 0
        buckets = max(1, math.ceil(volume / BUCKET_BYTES))

        def fetch(docs: pa.Table, wanted: pa.Table) -> pa.Table:
            bodies = dict(zip(zip(docs["id"].to_pylist(), docs["body"].to_pylist()), docs["text"])) if len(wanted) else {}
            places = zip(*(wanted[c].to_pylist() for c in ("id", "body", "start", "windows")))
            last, data, texts = None, b"", []
            for i, body, start, windows in places:
                if last != (i, body):
                    last, data = (i, body), bodies[i, body].as_py().encode()
                texts.append(data[start:start + windows + min_bytes - 1])
            return wanted.select(["key", "content", "copies", "alone"]).append_column("text", pa.array(texts, pa.binary()))

        def search(found: pa.Table) -> pa.Table:
            find = covered_stretches if merged else maximal_repeats
            repeats = find(found["text"].to_pylist(), found["copies"].to_pylist(), found["alone"].to_pylist(), min_bytes)
            text, start, length, passage, within = zip(*repeats) if repeats else ([],) * 5
            own = found.select(["key", "content"]).take(pa.array(text, pa.int64()))
            return pa.table([*own.columns, pa.array(start, pa.int64()), pa.array(length, pa.int64()), signed(passage), signed(within)],
                            names=["key", "content", "from", "length", "passage", "within"])

        texts = self.docs.groupBy("block").cogroup(shared.orderBy("block", "id", "body").groupBy("block")).applyInArrow(
            fetch, "key long, content long, copies long, alone boolean, text binary")
        repeats = texts.groupBy(F.pmod(F.xxhash64("key"), F.lit(buckets))).applyInArrow(
            search, "key long, content long, from long, length long, passage long, within long")
        return cut.join(repeats, ["key", "content"]).select(
            "block", "id", "body", (F.col("start") + F.col("from")).alias("start"), "length", "passage", "within")


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text: str = "text", min_bytes: int = MIN_BYTES) -> DataFrame:
    """One row per occurrence of a maximal repeat: id, ``start`` and ``length`` in bytes, ``passage`` and ``within``.

    Null texts count as empty.  Repeated rows are documents of their own, so their texts repeat.  Other columns are
    ignored, and an empty table gives an empty result.
    """
    found = PassageSearch(docs, id_column, text, min_bytes).occurrences()
    return found.select(F.col("id").alias(id_column), "start", "length", "passage", "within")


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text", min_bytes: int = MIN_BYTES) -> DataFrame:
    """One row per document: id, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes outside all repeats.

    Every copy of a repeated passage goes, the first one too.  Cuts may fall within a character, so ``kept`` is
    binary.  Odd rows are treated as by ``repeated_passages``.
    """
    search = PassageSearch(docs, id_column, text, min_bytes)
    found = search.occurrences(merged=True).select("block", "id", "body", "start", "length")

    def remove(docs: pa.Table, found: pa.Table) -> pa.Table:
        spans: dict[tuple, list[tuple[int, int]]] = {}
        for i, body, start, length in zip(*(found[c].to_pylist() for c in ("id", "body", "start", "length"))):
            spans.setdefault((i, body), []).append((start, start + length))
        rows = []
        for i, body, text in zip(docs["id"].to_pylist(), docs["body"].to_pylist(), docs["text"]):
            data, kept, at, runs = text.as_py().encode(), [], 0, 0
            for start, end in sorted(spans.get((i, body), [])):
                if start > at or not runs:
                    kept.append(data[at:start])
                    runs += 1
                at = max(at, end)
            kept.append(data[at:])
            left = b"".join(kept)
            rows.append((len(data), len(data) - len(left), runs, left))
        columns = zip(*rows) if rows else ([],) * 4
        return pa.table([docs["id"], *[pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.binary()])]],
                        names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    result = search.docs.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        remove, f"id {search.id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
    return result.withColumnRenamed("id", id_column)
