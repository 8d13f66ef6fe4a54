"""Continuous ingest: finished-game messages into the ended index, response bodies into game tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gamestream.operators.bodies import explode_ndjson, quarantine_feed_lines
from gamestream.operators.records import ENDED_TOPIC, decode_ended
from gamestream.sources.sinks import write_batch
from gamestream.streaming.runner import file_sink


def ended_ingest(messages: DataFrame, index_path: str, checkpoint: str, fmt: str = "parquet",
                 options: dict | None = None) -> DataStreamWriter:
    """Decode every all_games message with the fixed ended schema and append it to the index.

    Nothing is filtered after decoding: an undecodable message becomes a row of
    nulls keyed by its offset.  ``fmt`` and ``options`` choose another index sink.
    """
    return file_sink(decode_ended(messages.where(F.col("topic") == ENDED_TOPIC)), index_path, checkpoint,
                     fmt=fmt, options=options)


def body_ingest(bodies: DataFrame, games_path: str, quarantine_path: str, checkpoint: str) -> DataStreamWriter:
    """Split each micro-batch of response bodies into game rows (one folder per feed) and quarantined lines.

    Each batch replaces its own ``batch_id`` partition in both tables, so a
    retried batch leaves no duplicates.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(explode_ndjson(batch), games_path, batch_id, partition_by=["feed"])
            write_batch(quarantine_feed_lines(batch), quarantine_path, batch_id)
        finally:
            batch.unpersist()

    return bodies.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
