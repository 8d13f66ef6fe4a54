"""Find secrets in texts: known key shapes, and long strings whose characters look random.

A candidate string is scanned with a sliding window that keeps character counts, so its Shannon
entropy is updated in constant time per step.  Each character class has its own threshold, and an
allow-list suppresses strings that only look like secrets.
"""

from __future__ import annotations

import math
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")

#: Character classes, narrowest first, with the entropy in bits per character that a window must reach.  Every candidate
#: fits one.  Names and paths made of words come close to random letters, so classes that hold them ask for more.
CLASSES = [("hex", re.compile(r"(?=.*[0-9])(?=.*[a-f])[0-9a-f]+"), 2.8),
           ("upper", re.compile(r"(?=.*[0-9])(?=.*[A-Z])[A-Z0-9]+"), 3.3),
           ("mixed", re.compile(r"(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9+/_=-]+"), 3.7),
           ("lower", re.compile(r"(?=.*[0-9])(?=.*[a-z])[a-z0-9]+"), 3.5),
           ("digits", re.compile(r"[0-9]+"), 2.9),
           ("one case", re.compile(r"[a-z]+|[A-Z]+"), 3.6),
           ("letters", re.compile(r"[A-Za-z]+"), 3.8),
           ("parts", re.compile(r"(?=.*[0-9])[A-Za-z0-9+/_=-]+"), 3.7),
           ("words", re.compile(r"[A-Za-z+/_=-]+"), 3.9)]
#: Identifiers that are random by design but open no door, and placeholders.
ALLOWED = re.compile(r"(?i)example|sample|placeholder|dummy|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$")
#: Parts of names and paths; those that can be spoken count as words.
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
SPOKEN = re.compile(r"(?i)(?=.*[aeiouy])(?!.*[^aeiouy]{5})[a-z]{4,15}")
KINDS = ["assign", "access", "hex", "entropy"]
WINDOW = 20
SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())]))


def max_entropy(value: str, window: int = WINDOW) -> float:
    """Highest Shannon entropy, in bits per character, over all windows of ``value``."""
    size = min(window, len(value))
    weight = [0.0] + [c * math.log2(c) for c in range(1, size + 1)]
    counts: dict[str, int] = {}
    total = best = 0.0
    for i, char in enumerate(value):
        have = counts.get(char, 0)
        total += weight[have + 1] - weight[have] if have < size else 0.0
        counts[char] = have + 1
        if i >= size:
            old = value[i - size]
            total += weight[counts[old] - 1] - weight[min(counts[old], size)]
            counts[old] -= 1
        if i >= size - 1:
            best = max(best, math.log2(size) - total / size)
    return best


def made_of_words(value: str) -> bool:
    """Whether words make up at least half of ``value``, as in paths and class names."""
    return 2 * sum(len(part) for part in NAME_PART.findall(value) if SPOKEN.fullmatch(part)) >= len(value)


def looks_random(value: str) -> bool:
    """Whether some window reaches the threshold of the value's character class and the allow-lists don't fit."""
    threshold = next((bits for _, shape, bits in CLASSES if shape.fullmatch(value)), None)
    return threshold is not None and not ALLOWED.search(value) and max_entropy(value) >= threshold and not made_of_words(value)


def find_secrets(text: str | None) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) in code points, by start, then kind; high-entropy strings only outside other spans."""
    text = text or ""
    lowered = text.lower()
    spans = []
    if any(word in lowered for word in ASSIGN_WORDS):
        spans += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    known = sorted(spans)
    at = reach = 0
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        while at < len(known) and known[at][0] < end:
            reach = max(reach, known[at][1])
            at += 1
        if reach <= start and looks_random(m[0]):
            spans.append((start, end, "entropy"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


@F.pandas_udf(SPANS)
def secret_spans(texts: pd.Series) -> pd.Series:
    return pd.Series([[{"kind": k, "start": a, "end": b} for a, b, k in find_secrets(t)] for t in texts], dtype=object)


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id and the array ``secrets`` of (kind, start, end).

    Null and empty texts have an empty array.  Repeated rows are scanned alike, other columns are
    ignored, and an empty table gives an empty result.
    """
    return docs.select(F.col(id_column), secret_spans(F.col(text)).alias("secrets"))
