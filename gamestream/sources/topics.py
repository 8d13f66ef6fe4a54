"""Topic logs: messages with a binary value, read from a folder of Parquet files or from Kafka."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamestream.schemas import INBOUND, MESSAGE
from gamestream.sources.files import read_files

TOPICS = ("all_games", "real_time")


def read_messages(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    topic: str | None = None,
    max_files_per_trigger: int | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Read a topic log stored as Parquet (offset, topic, partition, ts, key, value).

    A stream starts from the first stored message, like a Kafka reader with
    ``startingOffsets=earliest``.  For new messages only, give ``since`` the time of
    the first start and keep it on restarts, so that messages from a pause count as
    new.  ``topic`` keeps one topic; both filters reach the Parquet scan.
    """
    df = read_files(spark, path, MESSAGE, streaming, "parquet", max_files_per_trigger)
    if since is not None:
        df = df.where(F.col("ts") >= F.lit(since))
    return df.where(F.col("topic") == topic) if topic else df


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    streaming: bool = True,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Read a Kafka topic with the same columns as :func:`read_messages`.

    Needs the Kafka connector on the classpath.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if streaming and max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(
        F.col("offset"), F.col("topic"), F.col("partition"), F.col("timestamp").alias("ts"),
        F.col("key"), F.col("value"))


def read_inbound(spark: SparkSession, path: str, streaming: bool = False,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read JSON record lines received by the router (received_at, peer, line)."""
    return read_files(spark, path, INBOUND, streaming, "parquet", max_files_per_trigger)
