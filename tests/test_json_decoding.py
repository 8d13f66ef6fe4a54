"""Decoding, validation and routing of JSON messages (values are made up for the tests)."""

from __future__ import annotations

from gamestream.operators import records

VALUES = [
    '{"id": "g1", "type": "ended", "white_rating": 1500, "winner": "white", "extra": 1}',
    '{"id": 7, "white_rating": "1500", "black_rating": 1.5}',
    'not json',
    '',
    None,
    '{"id": "g2", "type": "ended"}{"id": "g3"}',
    '{"id": "g4", "type": "ENDED"}',
    '{"type": "ended"}',
    "{'id': 'g5', 'type': 'ended'}",
    '{"id": "g6", "type": " ended"}',
    '{"id": "g7", "white_rating": 1200, "opening_name": "Trunc',
]


def messages(spark):
    rows = [(i, "all_games", v) for i, v in enumerate(VALUES)]
    return spark.createDataFrame(rows, "offset BIGINT, topic STRING, v STRING") \
        .selectExpr("offset", "topic", "CAST(NULL AS TIMESTAMP) AS ts", "CAST(v AS BINARY) AS value")


def test_decode_keeps_siblings_of_mistyped_fields(spark):
    out = {r["offset"]: r for r in records.decode_ended(messages(spark)).collect()}
    assert len(out) == len(VALUES)
    assert out[0]["id"] == "g1" and out[0]["white_rating"] == 1500 and out[0]["winner"] == "white"
    assert out[1]["id"] == "7" and out[1]["white_rating"] is None and out[1]["black_rating"] is None
    for k in (2, 3, 4, 8, 10):
        assert all(out[k][c] is None for c in ("id", "speed", "white_rating", "opening_name")), k
    assert out[5]["id"] == "g2"


def test_quarantine_reasons_in_order(spark):
    out = {r["offset"]: r["reason"] for r in records.quarantine_messages(messages(spark)).collect()}
    assert out == {1: "bad_rating", 2: "not_json", 3: "empty", 4: "null", 5: "extra_data", 7: "no_id",
                   8: "not_json", 10: "not_json"}


def test_routing_needs_exactly_one_object_typed_ended(spark):
    lines = spark.createDataFrame([(v,) for v in VALUES if v is not None] + [(None,)], "line STRING") \
        .selectExpr("CAST(NULL AS TIMESTAMP) AS received_at", "line")
    topics = [(r["value"], r["topic"]) for r in records.route_lines(lines).collect()]
    ended = {v for v, t in topics if t == "all_games"}
    assert ended == {VALUES[0], VALUES[7]}
    assert len(topics) == len(VALUES)


def test_dedupe_keeps_first_delivery_per_value(spark):
    rows = [(1, "real_time", "a"), (2, "real_time", "a"), (3, "all_games", "a"), (4, "real_time", "b"), (5, "real_time", None)]
    df = spark.createDataFrame(rows, "offset BIGINT, topic STRING, v STRING") \
        .selectExpr("offset", "topic", "CAST(NULL AS TIMESTAMP) AS ts", "CAST(v AS BINARY) AS value")
    assert sorted(r["offset"] for r in records.dedupe_messages(df).collect()) == [1, 3, 4]
