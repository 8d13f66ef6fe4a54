"""SentencePiece encoding and decoding: the best segmentation under piece log scores, found by Viterbi.

Pieces lie in a double-array trie over UTF-8 bytes.  Blanks are written as markers, one marker is put
before the text, and characters without a piece fall back to their bytes, so decoding restores every
text exactly.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKER = "▁"
UNKNOWN_PENALTY = 10.0
LONG_SEGMENT = 1 << 12
#: No piece crosses these boundaries (checked on loading), so segments are solved one by one.
SEGMENT = re.compile(f"{MARKER}*[^{MARKER}\n]+|{MARKER}+|\n")


class PieceTrie:
    """A double-array trie: from state s, byte b leads to t = base[s] + b + 1 if check[t] is s."""

    def __init__(self, words: dict[bytes, int]):
        root: dict = {}
        for word, value in words.items():
            node = root
            for byte in word:
                node = node.setdefault(byte, {})
            node[-1] = value
        self.base, self.check, self.value = [0], [-2], [-1]
        single = several = 1  # where the search for room starts: states with one child fill the gaps others leave
        queue = [(0, root)]
        for state, node in queue:
            self.value[state] = node.pop(-1, -1)
            if not node:
                continue
            labels = sorted(node)
            at = single if len(labels) == 1 else several
            tried = 0
            while at <= labels[0] or any(at + b - labels[0] < len(self.check) and self.check[at + b - labels[0]] != -1 for b in labels):
                at, tried = at + 1, tried + 1
            if len(labels) == 1:
                single = at
            elif tried > 32:
                several = at
            start = at - labels[0] - 1
            grow = start + labels[-1] + 2 - len(self.check)
            for column, empty in ((self.base, 0), (self.check, -1), (self.value, -1)):
                column.extend([empty] * grow)
            self.base[state] = start
            for b in labels:
                self.check[start + b + 1] = state
                queue.append((start + b + 1, node[b]))
        # A step past the end of the arrays then finds a free cell.
        self.check.extend([-1] * 257)


class PieceEncoder(dict):
    """Maps segments to their piece ids, as the bytes of 32-bit numbers; each new segment is solved once.

    At most ``memory`` segments are remembered, and no long ones, which bounds the size and never changes a result.
    """

    def __init__(self, pieces: Sequence[str], scores: Sequence[float], byte_ids: Sequence[int], silent: Sequence[int] = (),
                 memory: int = 1 << 19):
        super().__init__()
        self.byte_ids, self.memory = list(byte_ids), memory
        skipped = {*byte_ids, *silent}
        known = {p.encode(): i for i, p in enumerate(pieces) if i not in skipped}
        self.trie, self.scores = PieceTrie(known), list(scores)
        self.unknown = min((scores[i] for i in known.values()), default=0.0) - UNKNOWN_PENALTY
        self.split = not any("\n" in p or MARKER in p.lstrip(MARKER) for i, p in enumerate(pieces) if i not in skipped)
        self.texts = [b"" if i in silent else p.replace(MARKER, " ").encode() for i, p in enumerate(pieces)]
        for byte, i in enumerate(byte_ids):
            self.texts[i] = bytes([byte])

    def __reduce__(self):
        return _restore, (self.__dict__,)

    def __missing__(self, segment: str) -> bytes:
        if len(self) >= self.memory:
            self.clear()
        found = array("i", self.best_pieces(segment.encode())).tobytes()
        if len(segment) < LONG_SEGMENT:
            self[segment] = found
        return found

    def best_pieces(self, data: bytes) -> Sequence[int]:
        """Viterbi: the ids with the highest total score; of equal totals the one met first stays.

        Each byte takes 16 bytes of memory, so a stretch of many million characters without a blank fits a task.
        """
        base, check, value, scores = self.trie.base, self.trie.check, self.trie.value, self.scores
        size = len(data) + 1
        # Lists are faster but take more room; short segments are by far the most.
        best, origin, chosen = (([-math.inf] * size, [0] * size, [-1] * size) if size < LONG_SEGMENT else
                                (array("d", [-math.inf]) * size, array("i", [0]) * size, array("i", [-1]) * size))
        best[0] = 0.0
        for start in range(len(data)):
            here = best[start]
            if here == -math.inf:
                continue
            first = data[start]
            after = start + (1 if first < 0x80 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4)
            state, single = 0, False
            for end in range(start + 1, len(data) + 1):
                step = base[state] + data[end - 1] + 1
                if check[step] != state:
                    break
                state = step
                piece = value[state]
                if piece >= 0:
                    single = single or end == after
                    if here + scores[piece] > best[end]:
                        best[end], origin[end], chosen[end] = here + scores[piece], start, piece
            if not single and here + self.unknown > best[after]:
                best[after], origin[after], chosen[after] = here + self.unknown, start, -1
        ids = [] if size < LONG_SEGMENT else array("i")
        end = len(data)
        while end:
            start, piece = origin[end], chosen[end]
            ids.extend([piece] if piece >= 0 else [self.byte_ids[b] for b in reversed(data[start:end])])
            end = start
        return ids[::-1]

    def encode(self, text: str) -> bytes:
        """Ids of a text as 32-bit numbers.  A marker that stands in the text itself is spelled in bytes."""
        if not text:
            return b""
        parts = (" " + text).split(MARKER)
        spelled = array("i", [self.byte_ids[b] for b in MARKER.encode()]).tobytes()
        cut = SEGMENT.findall if self.split else lambda marked: [marked] if marked else []
        return spelled.join(b"".join(map(self.__getitem__, cut(part.replace(" ", MARKER)))) for part in parts)

    def decode(self, ids: Sequence[int]) -> str:
        """The text of ids: bytes joined, markers read as blanks, the leading one dropped."""
        return b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


def _restore(state: dict) -> PieceEncoder:
    encoder = PieceEncoder.__new__(PieceEncoder)
    encoder.__dict__.update(state)
    return encoder


def load_encoder(model_file: str) -> PieceEncoder:
    """Read a model with byte fallback.

    Unigram models hold log scores.  Merge models hold ranks (whole numbers); rank r then gets the log
    probability of Zipf's law, which is proportional to 1 / r.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    pieces, scores = [model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids]
    byte_ids = [i for i in ids if model.is_byte(i)]
    if len(byte_ids) != 256:
        raise ValueError("the model has no byte fallback")
    silent = [i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)]
    if all(float(s).is_integer() for s in scores):
        total = sum(1 / r for r in range(1, len(pieces) + 1))
        for rank, i in enumerate(sorted(ids, key=lambda i: (-scores[i], i)), 1):
            scores[i] = -math.log(rank * total)
    return PieceEncoder(pieces, scores, byte_ids, silent)


def encode_documents(docs: DataFrame, model_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add ``ids``, the piece ids of the whole ``text``, replacing a column of that name.

    A null text has null ids and an empty one no ids.  Repeated rows are encoded alike, and an empty
    table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_encoder(model_file))

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        coded = [shared.value.encode(t or "") for t in texts.to_pylist()]
        ends = np.cumsum([0] + [len(c) // 4 for c in coded]).astype("i4")
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(coded), dtype="i4")), mask=texts.is_null())

    return docs.withColumn(ids, encoded(F.col(text)))


def decode_documents(coded: DataFrame, model_file: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add ``text``, decoded from ``ids``; null ids give a null text."""
    shared = coded.sparkSession.sparkContext.broadcast(load_encoder(model_file))

    @F.arrow_udf("string")
    def decoded(column: pa.Array) -> pa.Array:
        decode, flat = shared.value.decode, column.flatten().to_numpy()
        lengths = column.value_lengths().fill_null(0).to_numpy()
        ends = np.cumsum(lengths)
        return pa.array([decode(flat[e - n:e].tolist()) if valid else None
                         for e, n, valid in zip(ends, lengths, column.is_valid().to_pylist())], type=pa.string())

    # The condition stops Spark from repeating, inside this call, the call that computes the ids.
    return coded.withColumn(text, decoded(F.when(F.col(ids).isNotNull(), F.col(ids))))
