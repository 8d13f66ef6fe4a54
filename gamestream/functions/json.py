"""JSON decoding, validation and encoding as Spark column expressions.

All checks run inside the JVM (``from_json``, ``json_array_length``), so they
stay in whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Strict JSON: double-quoted names and strings only, no NaN or Infinity.
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}

_CORRUPT = "_corrupt_record"
_PROBE = StructType([StructField("_probe", StringType()), StructField(_CORRUPT, StringType())])


def _text(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_json(text: Column | str, schema: StructType) -> Column:
    """Decode JSON text against a fixed schema.

    Keys outside the schema are dropped; a value that does not fit its field's
    type becomes null while the other fields keep theirs; a numeric value read
    into a string field becomes its decimal text.  Text that is not JSON gives
    an all-null struct, and of two glued objects only the first is read.
    """
    parsed = F.from_json(_text(text), schema, STRICT_JSON)
    # A syntax error can leave the fields read before it; such text is not JSON at all.
    return F.when(starts_with_json_object(text), parsed).otherwise(
        F.from_json(F.lit("{}"), schema, STRICT_JSON))


def starts_with_json_object(text: Column | str) -> Column:
    """True when the text begins with one complete, valid JSON object (white space aside)."""
    t = _text(text)
    probe = F.from_json(t, _PROBE, {**STRICT_JSON, "columnNameOfCorruptRecord": _CORRUPT})
    return F.coalesce(
        t.rlike(r"^\s*\{") & probe.isNotNull() & probe[_CORRUPT].isNull(),
        F.lit(False))


def is_one_json_object(text: Column | str) -> Column:
    """True when the text is exactly one JSON object, surrounding white space aside.

    Glued objects or trailing text fail.  Inside an array, with one more element after it and then
    before it, such a text breaks one of the arrays or changes its length.
    """
    t = _text(text)
    followed = F.json_array_length(F.concat(F.lit("["), t, F.lit(",0]")))
    preceded = F.json_array_length(F.concat(F.lit("[0,"), t, F.lit("]")))
    return starts_with_json_object(t) & F.coalesce((followed == 2) & (preceded == 2), F.lit(False))


def has_extra_data(text: Column | str) -> Column:
    """True when a valid JSON object is followed by more than white space."""
    return starts_with_json_object(text) & ~is_one_json_object(text)


def json_field_text(text: Column | str, field: str) -> Column:
    """The raw value of top-level ``field`` as text (numbers as written), null when absent or null."""
    schema = StructType([StructField(field, StringType())])
    return F.from_json(_text(text), schema, STRICT_JSON)[field]


def encode_record(columns: list[str], optional: str | None = None) -> Column:
    """JSON text of the given columns, writing nulls as JSON null.

    ``optional`` names a column that is left out of the object when it is null
    (a record without a winner has no winner key).
    """
    opts = {"ignoreNullFields": "false"}
    base = F.to_json(F.struct(*[F.col(c) for c in columns]), opts)
    if optional is None:
        return base
    full = F.to_json(F.struct(*[F.col(c) for c in columns + [optional]]), opts)
    return F.when(F.col(optional).isNull(), base).otherwise(full)
