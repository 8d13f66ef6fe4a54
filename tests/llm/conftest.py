"""Documents with odd rows, all made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, ids string, block int, fingerprint string, spans int"


def prose(seed: int, words: int) -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choice("abcdefgh") for _ in range(chance.randint(1, 5))) for _ in range(words))


@pytest.fixture(scope="session")
def texts():
    """(id, text) pairs: prose, near and exact copies, nulls, blanks, a very long text and repeated rows."""
    near = prose(1, 400)
    rows = [(i, prose(i, 30 + i)) for i in range(40)]
    rows += [(100, near), (101, near), (102, near + " tail"), (103, None), (104, ""), (105, " \n\t "), (106, "One"), (107, "ÀB éß ▁ 梦\x00  x"),
             (108, prose(5, 30000)), (109, "Two  words\n\nline\r\nline\n two   \n  x"), (None, prose(77, 20)), (None, None), (3, prose(3, 33)), (3, prose(3, 33))]
    return rows


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as documents, with columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "en" if (i or 0) % 3 else None, "s", len(t or ""), "x", 1, "f", 2) for i, t in texts], SCHEMA).repartition(5)
