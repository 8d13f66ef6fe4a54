"""Landed tv and export feed snapshots, and stored raw response bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamestream.schemas import FEED_BODY, FEED_ROW
from gamestream.sources.files import read_files

FEEDS = ("tv", "export")


def read_feed(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read landed feed rows (tv or export) with the fixed nested game schema.

    Nothing is filtered, repaired or deduplicated: repeated landed rows and late
    rows are kept.  ``fmt="json"`` reads newline-delimited JSON landings.
    """
    return read_files(spark, path, FEED_ROW, streaming, fmt, max_files_per_trigger)


def read_feed_bodies(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read stored response bodies of either feed, one row per body."""
    return read_files(spark, path, FEED_BODY, streaming, "parquet", max_files_per_trigger)
