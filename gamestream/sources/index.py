"""Search-index tables: finished games (chess) and scored live polls (chess_real_time)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamestream.schemas import INDEX_DOC
from gamestream.sources.files import read_files

ENDED_INDEX = "chess"
LIVE_INDEX = "chess_real_time"


def read_index(spark: SparkSession, path: str, index_name: str | None = None) -> DataFrame:
    """Read index documents; ``index_name`` keeps one index (pushed to the scan)."""
    df = read_files(spark, path, INDEX_DOC)
    return df.where(F.col("index_name") == index_name) if index_name else df
