"""Pack tokenised documents into as few fixed-length training sequences as possible.

A grouping genetic algorithm works on whole bins: a child takes well-filled bins of one parent, drops
the bins of the other that share documents with them, and puts the displaced documents back where
they fit best.  Documents are dealt to regions of bounded size.  Each region is packed on several
islands apart; their best packings then migrate to one island, which crosses them.
"""

from __future__ import annotations

import base64
import math
import os
import random
import re
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamestream.session import RoundTables

CAPACITY = 2048
END_ID = 0
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A token never crosses a blank that stands before a visible character.
UNIT = re.compile(r" (?=\S)")

Bins = list[list[int]]


#: Longer units aren't remembered, and go to the slower tokenizer, which takes blank runs of any length.
LONG_UNIT = 1000


class TokenIds(dict):
    """Maps units of text to their token ids, as little-endian 32-bit numbers; remembers a bounded number of units.

    The full tokenizer lies beside ``ranks_file`` with the ending ``.json``.  It also encodes texts that hold one of its
    added tokens, since these change how the text around them is split.
    """

    def __init__(self, ranks_file: str, memory: int = 1 << 19):
        super().__init__()
        import tiktoken
        from tokenizers import Tokenizer

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokenizer = tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.full = Tokenizer.from_file(os.path.splitext(ranks_file)[0] + ".json")
        self.added = [token.content for token in self.full.get_added_tokens_decoder().values()]
        self.memory = memory

    def encode_fully(self, text: str) -> bytes:
        return np.array(self.full.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __missing__(self, unit: str) -> bytes:
        if len(unit) > LONG_UNIT:
            return self.encode_fully(unit)
        if len(self) >= self.memory:
            self.clear()
        self[unit] = ids = np.array(self.tokenizer.encode_ordinary(unit), dtype="<u4").tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.added):
            return self.encode_fully(text)
        first, *rest = UNIT.split(text)
        return self[first] + b"".join([self[" " + unit] for unit in rest])


_TOKENIZERS: dict[str, TokenIds] = {}


def tokenizer(ranks_file: str) -> TokenIds:
    """The tokenizer of this process, loaded once."""
    if ranks_file not in _TOKENIZERS:
        _TOKENIZERS[ranks_file] = TokenIds(ranks_file)
    return _TOKENIZERS[ranks_file]


def cut(length: int, capacity: int) -> list[int]:
    """Starts of the pieces of a document; only the first piece may be shorter than ``capacity``."""
    return [0, *range(length % capacity or capacity, length, capacity)]


def document_pieces(docs: DataFrame, ranks_file: str, id_column: str = "doc_id", text: str = "text",
                    capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of a document: id, ``piece``, ``start``, ``length`` and ``ids_crc32``.

    A document is its token ids and one end id, so null and empty texts have length 1.
    """
    schema = (f"`{id_column}` {docs.schema[id_column].dataType.simpleString()}, "
              "piece int, start long, length long, ids_crc32 long")

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(ranks_file).encode
        for batch in batches:
            rows, owner = [], []
            for i, body in enumerate(batch.column(1).to_pylist()):
                ids = encode(body or "") + END_ID.to_bytes(4, "little")
                starts = cut(len(ids) // 4, capacity)
                for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids) // 4])):
                    rows.append((piece, start, end - start, zlib.crc32(ids[4 * start:4 * end])))
                    owner.append(i)
            columns = np.array(rows, dtype=np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner, type=pa.int64())), pa.array(columns[0].astype(np.int32)),
                 *map(pa.array, columns[1:])],
                names=[id_column, "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_column), F.col(text)).mapInArrow(tokenise, schema)


def best_fit(bins: Bins, items: Sequence[int], lengths: Sequence[int], capacity: int) -> None:
    """Put each item, longest first, into the bin it fills best; open a new bin where none has room."""
    room: dict[int, list[int]] = {}
    for at, members in enumerate(bins):
        room.setdefault(capacity - sum(lengths[i] for i in members), []).append(at)
    open_rooms = sum(1 << free for free in room)
    for item in sorted(items, key=lambda i: -lengths[i]):
        fitting = open_rooms >> lengths[item]
        if fitting:
            free = lengths[item] + (fitting & -fitting).bit_length() - 1
            at = room[free].pop()
            if not room[free]:
                open_rooms ^= 1 << free
        else:
            free, at = capacity, len(bins)
            bins.append([])
        bins[at].append(item)
        room.setdefault(free - lengths[item], []).append(at)
        open_rooms |= 1 << (free - lengths[item])


def fitness(bins: Bins, lengths: Sequence[int], capacity: int) -> tuple[int, float]:
    """Fewer bins are better; of as many, uneven fills are, since they leave one bin that can vanish."""
    return -len(bins), sum((sum(lengths[i] for i in b) / capacity) ** 2 for b in bins)


def cross(one: Bins, other: Bins, lengths: Sequence[int], capacity: int, chance: random.Random) -> Bins:
    """A child of ``one`` with some of the fullest bins of ``other``."""
    ranked = sorted(other, key=lambda b: -sum(lengths[i] for i in b))
    injected = [list(b) for b in ranked[:max(1, len(ranked) // 2)] if chance.random() < 0.5] or [list(ranked[0])]
    taken = {i for b in injected for i in b}
    kept = [list(b) for b in one if taken.isdisjoint(b)]
    displaced = [i for b in one if not taken.isdisjoint(b) for i in b if i not in taken]
    child = injected + kept
    if len(child) > 1:  # a mutation: the emptiest bin is dealt out anew
        displaced += child.pop(min(range(len(child)), key=lambda k: sum(lengths[i] for i in child[k])))
    best_fit(child, displaced, lengths, capacity)
    return child


def evolve(lengths: Sequence[int], capacity: int, seed: int, elites: Sequence[Bins] = (), population: int = 6,
           generations: int = 40) -> Bins:
    """The best packing found.  Evolution stops early once no packing can have fewer bins."""
    chance, fewest = random.Random(seed), math.ceil(sum(lengths) / capacity)
    ranked = [(fitness(bins, lengths, capacity), bins) for bins in elites]
    while len(ranked) < population and all(len(bins) > fewest for _, bins in ranked):
        start: Bins = [[i] for i in chance.sample(range(len(lengths)), len(ranked) and len(lengths) // 8)]
        placed = {i for b in start for i in b}
        best_fit(start, [i for i in range(len(lengths)) if i not in placed], lengths, capacity)
        ranked.append((fitness(start, lengths, capacity), start))
    for _ in range(generations):
        if len(max(ranked)[1]) <= fewest:
            break
        (_, one), (_, other) = chance.sample(ranked, 2)
        child = cross(one, other, lengths, capacity, chance)
        ranked.append((fitness(child, lengths, capacity), child))
        ranked.remove(min(ranked))
    return max(ranked)[1]


def _bins_of(labels: np.ndarray) -> Bins:
    order = np.argsort(labels, kind="stable")
    return [part.tolist() for part in np.split(order, np.flatnonzero(np.diff(labels[order])) + 1)]


def pack_regions(items: DataFrame, capacity: int, islands: int, leave_emptiest: bool) -> DataFrame:
    """Pack each ``region`` of ``items`` (``item``, ``length``) on its own.

    Returns ``item``, ``length``, ``bin`` (the smallest item in it), ``offset`` in the bin and ``settled``, which
    is false for the emptiest bin of a region if ``leave_emptiest``.
    """
    def on_island(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("item", ignore_index=True)
        labels = np.empty(len(rows), dtype=np.int64)
        for members in evolve(rows["length"].tolist(), capacity, seed=int(key[1])):
            labels[members] = min(members)
        return rows.assign(bin=labels)

    def after_migration(rows: pd.DataFrame) -> pd.DataFrame:
        arrived = [part.sort_values("item", ignore_index=True) for _, part in rows.groupby("island")]
        own = arrived[0]
        lengths = own["length"].tolist()
        bins = evolve(lengths, capacity, seed=islands, elites=[_bins_of(part["bin"].to_numpy()) for part in arrived])
        emptiest = min(range(len(bins)), key=lambda k: sum(lengths[i] for i in bins[k]))
        names, offsets, settled = (np.empty(len(own), dtype=t) for t in (np.int64, np.int64, bool))
        for k, members in enumerate(bins):
            sizes = own["length"].to_numpy()[members]
            names[members], offsets[members] = own["item"].to_numpy()[members].min(), np.cumsum(sizes) - sizes
            settled[members] = k != emptiest or not leave_emptiest
        return pd.DataFrame({"item": own["item"], "length": own["length"], "bin": names, "offset": offsets, "settled": settled})

    apart = items.withColumn("island", F.explode(F.array(*map(F.lit, range(islands)))))
    evolved = apart.groupBy("region", "island").applyInPandas(on_island, "item long, length long, region int, island int, bin long")
    return evolved.groupBy("region").applyInPandas(after_migration, "item long, length long, bin long, offset long, settled boolean")


def pack(items: DataFrame, capacity: int = CAPACITY, region_items: int = 8192, islands: int = 2) -> DataFrame:
    """Pack ``items`` (unique ``item``, ``length`` of at most ``capacity``): ``item``, ``bin`` and ``offset``.

    Regions hold about ``region_items`` items.  The emptiest bin of each region is opened again, and those
    items are packed together in the next round, until one region is left; so at most one bin of
    the whole result is there for want of neighbours.
    """
    tables = RoundTables(items.sparkSession, "packing")
    rest, done = items.select("item", F.col("length").cast("long").alias("length")), None
    while True:
        regions = max(1, math.ceil(rest.count() / region_items))
        dealt = rest.withColumn("region", F.pmod(F.xxhash64("item"), F.lit(regions)).cast("int"))
        packed = tables.write(pack_regions(dealt, capacity, islands, leave_emptiest=regions > 1))
        settled = packed.where("settled").select("item", "bin", "offset")
        done = settled if done is None else done.unionByName(settled)
        if regions == 1:
            return done
        rest = packed.where("NOT settled").select("item", "length")


def pack_documents(docs: DataFrame, ranks_file: str | None = None, id_column: str = "doc_id", text: str = "text",
                   capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: id, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.

    ``ranks_file`` holds byte-pair ranks; by default it is ``byte_bpe_50k.tiktoken`` in the folder named by
    ``TOKENIZER_DIR``.  Every row of ``docs`` is packed, repeated rows and null ids included.  Other columns are
    ignored, and an empty table gives an empty result.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tables = RoundTables(docs.sparkSession, "pieces")
    pieces = tables.write(document_pieces(docs, ranks_file, id_column, text, capacity)
                          .withColumn("item", F.monotonically_increasing_id()))
    places = pack(pieces.where(F.col("length") < capacity).select("item", "length"), capacity)
    return pieces.join(places, "item", "left").select(
        id_column, "piece", "start", "length", "ids_crc32", F.coalesce("bin", "item").alias("sequence_id"),
        F.coalesce("offset", F.lit(0)).cast("long").alias("offset"))
