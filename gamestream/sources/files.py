"""Shared helpers for file-based sources that serve both batch and streaming reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_GLOB_CHARS = set("*?[]{}")


def stream_pattern(path: str) -> str:
    """A glob that matches exactly ``path``.

    A streaming file source needs a folder or a pattern; a pattern whose last
    character is a one-letter class matches the same single file or folder.
    """
    path = path.rstrip("/")
    if any(ch in _GLOB_CHARS for ch in path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    streaming: bool = False,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Read ``path`` with a fixed ``schema``, as a batch DataFrame or as a stream.

    The schema is always given, never inferred, so a missing key is null and an
    unknown key is dropped, identically for batch and streaming reads.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.schema(schema).format(fmt)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(stream_pattern(path) if streaming else path)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
