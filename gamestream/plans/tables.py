"""Typed loaders for the tables a job reads from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamestream.schemas import CHANNEL_LINEUP
from gamestream.sources.feeds import read_feed, read_feed_bodies
from gamestream.sources.files import read_files, table_path
from gamestream.sources.index import read_index
from gamestream.sources.topics import read_inbound, read_messages
from gamestream.sources.training import read_training_table


def tv_polls(spark: SparkSession, tables_dir: str, streaming: bool = False) -> DataFrame:
    return read_feed(spark, table_path(tables_dir, "tv_polls"), streaming)


def export_polls(spark: SparkSession, tables_dir: str, streaming: bool = False) -> DataFrame:
    return read_feed(spark, table_path(tables_dir, "export_polls"), streaming)


def feed_bodies(spark: SparkSession, tables_dir: str, streaming: bool = False) -> DataFrame:
    return read_feed_bodies(spark, table_path(tables_dir, "feed_bodies"), streaming)


def messages(spark: SparkSession, tables_dir: str, topic: str | None = None, streaming: bool = False) -> DataFrame:
    return read_messages(spark, table_path(tables_dir, "messages"), streaming, topic)


def inbound_events(spark: SparkSession, tables_dir: str, streaming: bool = False) -> DataFrame:
    return read_inbound(spark, table_path(tables_dir, "inbound_events"), streaming)


def index_docs(spark: SparkSession, tables_dir: str, index_name: str | None = None) -> DataFrame:
    return read_index(spark, table_path(tables_dir, "index_docs"), index_name)


def training_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_training_table(spark, table_path(tables_dir, "training_games"))


def channel_lineups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_files(spark, table_path(tables_dir, "channel_lineups"), CHANNEL_LINEUP)
