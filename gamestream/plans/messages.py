"""Jobs over the topic log and the router's inbound lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamestream.operators import records
from gamestream.plans import tables
from gamestream.session import run_dir
from gamestream.sources.sinks import write_table


def route_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic of every received record line."""
    return records.route_lines(tables.inbound_events(spark, tables_dir))


def decode_ended(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every all_games message decoded into ended-game columns."""
    return records.decode_ended(tables.messages(spark, tables_dir, records.ENDED_TOPIC))


def decode_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every real_time message decoded into live-game columns."""
    return records.decode_live(tables.messages(spark, tables_dir, records.LIVE_TOPIC))


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that do not decode cleanly, written to a quarantine table with their reason."""
    out = f"{run_dir(spark, 'message-quarantine')}/quarantine"
    write_table(records.quarantine_messages(tables.messages(spark, tables_dir)), out)
    return spark.read.parquet(out)


def dedupe_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First delivery of each distinct message per topic."""
    return records.dedupe_messages(tables.messages(spark, tables_dir))


def repeated_ended_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games emitted as ended with more than one distinct message."""
    return records.repeated_ended_ids(tables.messages(spark, tables_dir, records.ENDED_TOPIC))


def backfill_ended_index(spark: SparkSession, tables_dir: str, index_path: str | None = None) -> DataFrame:
    """Rebuild the ended-games index from the whole all_games topic, replacing its content.

    The index is overwritten as a whole, so running the job again leaves the same rows.
    """
    index_path = index_path or f"{run_dir(spark, 'ended-index')}/chess"
    decoded = records.decode_ended(tables.messages(spark, tables_dir, records.ENDED_TOPIC))
    write_table(decoded, index_path, mode="overwrite")
    return spark.read.parquet(index_path)


# DuckDB reference SQL over the tables registered as views under their own names.

DEDUPE_MESSAGES_SQL = """
SELECT min("offset") AS "offset", topic, arg_min(ts, "offset") AS ts, value
FROM messages WHERE value IS NOT NULL GROUP BY topic, value"""

ROUTE_TOPICS_SQL = """
SELECT received_at,
       CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' AND json_type(line, '$.type') = 'VARCHAR'
                 AND json_extract_string(line, '$.type') = 'ended' THEN 'all_games' ELSE 'real_time' END AS topic,
       line AS value
FROM inbound_events"""
