"""Cleaning of text columns read from CSV files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LABELS = ("white", "black", "draw")


def strip(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (not only spaces)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def clean_int(col: Column) -> Column:
    """An integer when the trimmed text is an optional sign and digits only, else null."""
    text = strip(col)
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))


def clean_label(col: Column, labels=LABELS) -> Column:
    """The trimmed, lower-cased label when it is one of ``labels``, else null."""
    text = F.lower(strip(col))
    return F.when(text.isin(*labels), text)
