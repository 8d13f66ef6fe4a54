"""Builders for small hand-written feed rows used by the tests (all made up for the tests)."""

from __future__ import annotations

import datetime as dt

from gamestream.schemas import FEED_ROW

T0 = dt.datetime(2026, 6, 1, 12, 0, 0)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def game(gid, minute, status="started", channel="blitz", speed="blitz", white="w1", black="b1",
         wr=1500, br=1500, opening="Opening A", winner=None, lag_minutes=1.0, black_user=True):
    black_side = ({"user": {"name": black}, "rating": br} if black_user else {"user": None, "rating": None})
    return {
        "id": gid, "speed": speed, "status": status,
        "players": {"white": {"user": {"name": white}, "rating": wr}, "black": black_side},
        "opening": None if opening is None else {"name": opening}, "winner": winner,
        "channel": channel, "observed_at": at(minute), "landed_at": at(minute + lag_minutes),
    }


def feed(spark, rows):
    return spark.createDataFrame(rows, FEED_ROW)
