"""Find and mask personal data: patterns propose spans, checksums confirm them, context adjusts the score.

Everything is built from DataFrame expressions, so no text leaves the JVM.  Spans count code points
from 0 with an exclusive end.  The patterns use possessive loops and start only where a run of their
characters starts, which keeps very long texts linear and free of deep recursion.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Account code lengths by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def iban_pattern() -> str:
    """Codes of their country's length, in one piece or in groups of four; for other countries, of any length."""
    def groups(length: int) -> str:
        fours, rest = divmod(length - 4, 4)
        last = rf"\x20[A-Z0-9]{{{rest}}}" if rest else ""
        return rf"(?:[A-Z0-9]{{{length - 4}}}|(?:\x20[A-Z0-9]{{4}}){{{fours}}}{last})"

    known = [f"(?:{codes.replace(' ', '|')})[0-9]{{2}}{groups(length)}" for length, codes in IBAN_LENGTHS.items()]
    listed = "|".join(IBAN_LENGTHS.values()).replace(" ", "|")
    other = rf"(?!{listed})[A-Z]{{2}}[0-9]{{2}}(?:[A-Z0-9]{{11,30}}|(?:\x20[A-Z0-9]{{4}}){{2,7}}(?:\x20[A-Z0-9]{{1,3}})?)"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*known, other])})(?![A-Za-z0-9])"


class Kind(NamedTuple):
    """A kind of personal data; ``score`` rises by 0.3 when a ``context`` word stands near the span or its list."""

    name: str
    pattern: str
    score: float
    context: str


KINDS = [
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9, "mail|contact"),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}", 0.6, "address|host|server"),
    Kind("card", r"(?:(?<![0-9])|\G)[0-9](?:[\x20-]?[0-9])++", 0.8, "card|visa|credit"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.7, "phone|call|mobile|tel"),
    Kind("iban", iban_pattern(), 0.9, "iban|account"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.4, "ssn|social security"),
]
BASE_KINDS = ["email", "ip", "card", "phone"]
CONTEXT_CHARS = 40
#: What may stand between two entries of a list.
LIST_GAP = r"^[\s,;/|&*-]*+(?:(?:and|or)[\s,;/|&*-]*+)?$"
MIN_SCORE = 0.6
BLOCK_CHARS = 1000


def mod_97(code: Column) -> Column:
    """Remainder of an account code by 97, its first four characters moved to the end and letters read as 10 to 35."""
    letters = F.filter(F.split(F.concat(F.substring(code, 5, 40), F.substring(code, 1, 4)), ""), lambda c: c != "")
    return F.aggregate(letters, F.lit(0), lambda rest, c: F.when(c.between("0", "9"), (rest * 10 + F.ascii(c) - 48) % 97)
                       .otherwise((rest * 100 + F.ascii(c) - 55) % 97))


def confirmed(kind: str, value: Column) -> Column:
    """Whether a proposed span holds what it looks like."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+(?=[0-9])", "").rlike(
            "^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        return mod_97(F.regexp_replace(value, r"\x20", "")) == 1
    return F.lit(True)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """``values`` combined from the first up to each one, in as many passes as the array's length has binary digits.

    ``combine`` takes a value and the one before it, which is null at the start.
    """
    passes = F.sequence(F.lit(0), F.length(F.bin(F.size(values))) - 1)
    return F.aggregate(passes, values, lambda done, k: F.transform(
        done, lambda value, i: combine(value, F.get(done, i - F.call_function("shiftleft", F.lit(1), k)))))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def edges(text: Column) -> Column:
    """``text``, or both its ends if it is longer than the context on either side."""
    long = F.length(text) > 2 * CONTEXT_CHARS
    return F.when(long, F.concat(F.substring(text, 1, CONTEXT_CHARS), F.substring(text, -CONTEXT_CHARS, CONTEXT_CHARS))).otherwise(text)


def near_context(kind: Kind, parts: Column, i: Column) -> Column:
    """Whether a context word stands near match ``i``; ``parts`` holds the edges of gaps and matches in turn.

    Matches have five characters or more, so eight of them and the gaps between reach far enough.
    """
    reach = 2 * (CONTEXT_CHARS // 5) + 1
    first = F.greatest(2 * i + 1 - reach, F.lit(0))
    before = F.array_join(F.slice(parts, first + 1, 2 * i + 1 - first), "")
    after = F.array_join(F.slice(parts, 2 * i + 3, F.lit(reach)), "")
    return F.lower(F.concat(F.substring(before, -CONTEXT_CHARS, CONTEXT_CHARS), F.lit("|"), F.substring(after, 1, CONTEXT_CHARS))).rlike(kind.context)


def context_flags(kind: Kind, found: Column, gaps: Column, sure: Column, parts: Column) -> Column:
    """For each match "1" if it, or any entry of the list that it stands in, has context, else "0"."""
    def flag(i: Column) -> Column:
        follows = (i > 0) & F.get(sure, i) & F.get(sure, i - 1) & (F.length(F.get(gaps, i)) <= CONTEXT_CHARS) & F.get(gaps, i).rlike(LIST_GAP)
        return F.concat(F.when(F.coalesce(follows, F.lit(False)), "").otherwise(" "),
                        F.when(F.get(sure, i) & near_context(kind, parts, i), "1").otherwise("0"))

    lists = F.split(F.array_join(F.transform(found, lambda _, i: flag(i)), ""), " ")
    shared = F.transform(lists, lambda entries: F.when(F.contains(entries, F.lit("1")), F.translate(entries, "0", "1")).otherwise(entries))
    return F.split(F.array_join(shared, ""), "")


def with_personal_data(rows: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Add the array ``spans`` of (kind, start, end, value, score), ordered by kind as in ``KINDS``, then start.

    Kinds in ``BASE_KINDS`` stay once confirmed; the others also need a score of ``MIN_SCORE``.  A
    null or empty text has no spans.  Repeated rows and rows of an empty table need no special care.
    The time grows with the text and, nearly, with the number of matches.
    """
    keep = [F.col(f"`{c}`") for c in rows.columns]
    body = F.coalesce(F.col(text), F.lit(""))
    column = lambda name, kind: F.col(f"_{name}_{kind.name}")

    def add(rows: DataFrame, **columns: Callable[[Kind], Column]) -> DataFrame:
        """Add columns for each kind, null where the text has no match of it."""
        return rows.select("*", *[F.when(F.size(column("found", k)) > 0, value(k)).alias(f"_{name}_{k.name}")
                                  for name, value in columns.items() for k in KINDS])

    rows = rows.select("*", *[F.regexp_extract_all(body, F.lit(k.pattern), 0).alias(f"_found_{k.name}") for k in KINDS])
    rows = add(rows, gaps=lambda k: F.split(body, k.pattern, -1),
               sure=lambda k: F.transform(column("found", k), lambda value: confirmed(k.name, value)))
    rows = add(rows, parts=lambda k: F.concat(
        F.flatten(F.transform(column("found", k), lambda value, i: F.array(edges(F.get(column("gaps", k), i)), edges(value)))),
        F.array(edges(F.element_at(column("gaps", k), -1)))),
        lengths=lambda k: F.transform(column("found", k), lambda value, i: F.length(F.get(column("gaps", k), i)) + F.length(value)))
    rows = add(rows, ends=lambda k: running(column("lengths", k), lambda value, before: value + F.coalesce(before, F.lit(0))),
               near=lambda k: context_flags(k, *[column(c, k) for c in ("found", "gaps", "sure", "parts")]))
    return rows.select(*keep, F.concat(*map(kept_spans, KINDS)).alias(spans))


def kept_spans(kind: Kind) -> Column:
    """The confirmed and scored spans of one kind, from the columns that ``with_personal_data`` adds for it."""
    found, sure, ends, near = (F.col(f"_{name}_{kind.name}") for name in ("found", "sure", "ends", "near"))
    spans = F.transform(found, lambda value, i: F.struct(
        F.lit(kind.name).alias("kind"), (F.get(ends, i) - F.length(value)).alias("start"), F.get(ends, i).alias("end"), value.alias("value"),
        F.round(F.lit(kind.score) + F.when(F.get(near, i) == "1", 0.3).otherwise(0.0), 2).alias("score")))
    least = 0.0 if kind.name in BASE_KINDS else MIN_SCORE
    return F.filter(spans, lambda span, i: F.get(sure, i) & (span["score"] >= least))


def text_between(blocks: Column, start: Column, end: Column) -> Column:
    """Characters ``start`` to ``end`` of a text cut into ``blocks`` of ``BLOCK_CHARS``; only the blocks concerned are read."""
    first = F.floor(start / BLOCK_CHARS).cast("int")
    count = F.floor(end / BLOCK_CHARS).cast("int") - first + 1
    return F.substring(F.array_join(F.slice(blocks, first + 1, count), ""), start - first * BLOCK_CHARS + 1, end - start)


def mask_spans(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; of overlapping spans the first names the mask."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def masked(known: Column) -> Column:
        def part(span: Column, i: Column) -> Column:
            done = F.coalesce(F.get(known["reach"], i - 1), F.lit(0))
            return F.when(span["start"] < done, "").otherwise(
                F.concat(text_between(known["blocks"], done, span["start"]), F.lit("["), span["kind"], F.lit("]")))
        rest = text_between(known["blocks"], F.element_at(known["reach"], -1), F.length(text))
        return F.concat(F.array_join(F.transform(known["spans"], part), ""), rest)

    def known(spans: Column) -> Column:
        return F.struct(spans.alias("spans"), running(F.transform(spans, lambda s: s["end"]), F.greatest).alias("reach"),
                        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), 0).alias("blocks"))

    return F.when(F.size(spans) > 0, bound(ordered, lambda spans: bound(known(spans), masked))).otherwise(text)


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
