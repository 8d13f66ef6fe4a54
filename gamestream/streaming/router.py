"""Continuous routing of received record lines to the all_games and real_time topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from gamestream.operators.records import route_lines
from gamestream.streaming.runner import file_sink


def router(lines: DataFrame, topics_path: str, checkpoint: str) -> DataStreamWriter:
    """Write every line, unchanged, below ``topics_path/topic=<topic>``; the topic depends on the line alone."""
    return file_sink(route_lines(lines), topics_path, checkpoint, partition_by=["topic"])


def kafka_router(lines: DataFrame, bootstrap_servers: str, checkpoint: str) -> DataStreamWriter:
    """The same routing into Kafka topics (needs the Kafka connector): one sink, topic chosen per row."""
    routed = route_lines(lines).selectExpr("topic", "CAST(value AS BINARY) AS value")
    return (routed.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("checkpointLocation", checkpoint))
