"""Split stored feed response bodies into game rows, and set aside what cannot be parsed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamestream.functions.json import is_one_json_object, parse_json
from gamestream.operators.flatten import flat_game_columns
from gamestream.schemas import RAW_GAME

OK_STATUS = 200


def body_lines(bodies: DataFrame) -> DataFrame:
    """Lines of every status-200 body: (body_id, line_no from 1, line without its trailing CR, is_blank)."""
    lines = (bodies.where(F.col("http_status") == OK_STATUS)
             .select("body_id", "feed", "channel", "fetched_at",
                     F.posexplode(F.split(F.col("body"), "\n", -1)).alias("pos", "raw")))
    return lines.select("body_id", "feed", "channel", "fetched_at",
                        (F.col("pos") + 1).cast("int").alias("line_no"),
                        F.regexp_replace("raw", r"\r\z", "").alias("line"),
                        F.col("raw").rlike(r"^\s*$").alias("is_blank"))


def _parsed(lines: DataFrame) -> DataFrame:
    return lines.where(~F.col("is_blank")).withColumn("one", is_one_json_object(F.col("line"))) \
        .withColumn("g", parse_json(F.col("line"), RAW_GAME))


def explode_ndjson(bodies: DataFrame) -> DataFrame:
    """One flat game row per line that is exactly one JSON object with a non-null id."""
    parsed = _parsed(body_lines(bodies)).where(F.col("one") & F.col("g.id").isNotNull())
    game = parsed.select("body_id", "line_no", "feed", "channel", "fetched_at", "g.*")
    return game.select("body_id", "line_no", "feed", "channel", "fetched_at", *flat_game_columns())


def quarantine_feed_lines(bodies: DataFrame) -> DataFrame:
    """Bodies with another HTTP status (line_no 0) and non-blank lines that give no game, with a reason."""
    bad_status = (bodies.where(F.col("http_status").isNull() | (F.col("http_status") != OK_STATUS))
                  .select("body_id", F.lit(0).alias("line_no"), F.lit("http_status").alias("reason"),
                          F.col("body").alias("line")))
    parsed = _parsed(body_lines(bodies))
    reason = F.when(~F.col("one"), F.lit("not_json")).when(F.col("g.id").isNull(), F.lit("no_id"))
    bad_lines = (parsed.select("body_id", "line_no", reason.alias("reason"), "line")
                 .where(F.col("reason").isNotNull()))
    return bad_status.unionByName(bad_lines)
