"""Game records as JSON messages: encoding, routing to topics and decoding topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamestream.functions.json import (
    STRICT_JSON,
    encode_record,
    is_one_json_object,
    json_field_text,
    parse_json,
    starts_with_json_object,
)
from gamestream.schemas import ENDED, LIVE, RECORD_FIELDS

ENDED_TOPIC = "all_games"
LIVE_TOPIC = "real_time"


def encode_records(records: DataFrame) -> DataFrame:
    """JSON value per record: the nine record keys, plus winner only when it is not null."""
    return records.select("id", "type", "observed_at",
                          encode_record(RECORD_FIELDS, optional="winner").alias("value"))


def topic_for_type(type_col) -> F.Column:
    """``all_games`` for records of type exactly ``ended``, ``real_time`` for anything else."""
    return F.when(type_col == F.lit("ended"), F.lit(ENDED_TOPIC)).otherwise(F.lit(LIVE_TOPIC))


def game_records(live: DataFrame, ended: DataFrame) -> DataFrame:
    """Live and ended records as one table of (topic, id, observed_at, value)."""
    both = encode_records(live).unionByName(encode_records(ended))
    return both.select(topic_for_type(F.col("type")).alias("topic"), "id", "observed_at", "value")


def route_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Topic of each received line: ``all_games`` only for exactly one JSON object whose type is ``ended``.

    The topic depends on the line alone, so this is a map-only step that works
    the same on a batch or a stream.
    """
    text = F.col(line_col)
    # A bare word is not JSON, so a type whose text is "ended" was the JSON string "ended".
    is_ended = is_one_json_object(text) & F.coalesce(json_field_text(text, "type") == F.lit("ended"), F.lit(False))
    return lines.select("received_at",
                        F.when(is_ended, F.lit(ENDED_TOPIC)).otherwise(F.lit(LIVE_TOPIC)).alias("topic"),
                        text.alias("value"))


def decode_messages(messages: DataFrame, schema=ENDED) -> DataFrame:
    """Decode each message value (UTF-8 JSON) into the schema's columns, keyed by offset; nothing is filtered."""
    decoded = parse_json(F.col("value").cast("string"), schema).alias("d")
    return messages.select("offset", decoded).select("offset", *[F.col(f"d.{f.name}").alias(f.name) for f in schema.fields])


def decode_ended(messages: DataFrame) -> DataFrame:
    """Every all_games message decoded into the ten ended-game columns."""
    return decode_messages(messages.where(F.col("topic") == ENDED_TOPIC), ENDED)


def decode_live(messages: DataFrame) -> DataFrame:
    """Every real_time message decoded into the seven live-game columns."""
    return decode_messages(messages.where(F.col("topic") == LIVE_TOPIC), LIVE)


_RAW_FIELDS = "id STRING, white_rating STRING, black_rating STRING"
# As doubles, numbers of any size are read and quoted ones are not.
_NUMERIC_RATINGS = "white_rating DOUBLE, black_rating DOUBLE"


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """Messages of either topic that fail a check, with the first reason found and the value as text.

    Checks, in order: null value, zero bytes, not valid UTF-8 or not starting
    with one JSON object, more than white space after the object, no id, a
    rating present but not a JSON integer.
    """
    text = F.col("value").cast("string")
    parsed = messages.select(
        "offset", "topic", "value", text.alias("text"),
        starts_with_json_object(text).alias("starts"),
        is_one_json_object(text).alias("single"),
        F.from_json(text, _RAW_FIELDS, STRICT_JSON).alias("raw"),
        F.from_json(text, _NUMERIC_RATINGS, STRICT_JSON).alias("numeric"))
    bad_rating = F.lit(False)
    for side in ("white_rating", "black_rating"):
        whole = F.col(f"numeric.{side}").isNotNull() & F.col(f"raw.{side}").rlike("^-?[0-9]+$")
        bad_rating = bad_rating | (F.col(f"raw.{side}").isNotNull() & ~whole)
    reason = (F.when(F.col("value").isNull(), F.lit("null"))
              .when(F.length("value") == 0, F.lit("empty"))
              .when(~F.is_valid_utf8("text") | ~F.col("starts"), F.lit("not_json"))
              .when(~F.col("single"), F.lit("extra_data"))
              .when(F.col("raw.id").isNull(), F.lit("no_id"))
              .when(bad_rating, F.lit("bad_rating")))
    return (parsed.select("offset", "topic", reason.alias("reason"), F.col("text").alias("value"))
            .where(F.col("reason").isNotNull()))


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """First delivery (smallest offset) of each distinct (topic, value bytes); null values are left out.

    Partial aggregation collapses redeliveries before the shuffle on (topic, value).
    """
    first = F.min(F.struct("offset", "ts")).alias("f")
    return (messages.where(F.col("value").isNotNull())
            .groupBy("topic", "value").agg(first)
            .select(F.col("f.offset").alias("offset"), "topic", F.col("f.ts").alias("ts"), "value"))


def repeated_ended_ids(messages: DataFrame) -> DataFrame:
    """Games emitted as ended under two or more different message values."""
    ended = messages.where(F.col("topic") == ENDED_TOPIC)
    ids = ended.select("value", "ts", parse_json(F.col("value").cast("string"), ENDED)["id"].alias("id"))
    return (ids.where(F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.countDistinct("value").alias("distinct_values"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
            .where(F.col("distinct_values") >= 2))
