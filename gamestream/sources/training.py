"""Labelled historical games, every column read as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamestream.schemas import TRAINING_TEXT
from gamestream.sources.files import read_files


#: Quotes inside a value are doubled, values may hold line ends, and white space stays.
_CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_training_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the training CSV by the names in its header, whatever their order; every column is text, empty text is null."""
    rows = spark.read.options(**_CSV, multiLine=True, inferSchema=False).csv(path)
    return rows.select(*TRAINING_TEXT.names)


def write_training_csv(rows: DataFrame, path: str) -> None:
    """Write a new training CSV, each of its files with a header; an existing one is never replaced."""
    rows.select(*TRAINING_TEXT.names).write.options(**_CSV, emptyValue="").csv(path)


def read_training_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the training games stored as a Parquet table of text columns."""
    return read_files(spark, path, TRAINING_TEXT)
