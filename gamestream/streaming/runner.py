"""Starting streaming queries and running them over the data available now."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Start ``writer`` with an available-now trigger and wait until it has read everything present."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query


def file_sink(df, path: str, checkpoint: str, partition_by: list[str] | None = None,
              output_mode: str = "append", fmt: str = "parquet", options: dict | None = None) -> DataStreamWriter:
    """An exactly-once file sink with its checkpoint.

    ``fmt`` selects another sink format, such as ``"es"`` for a search index when
    its connector is on the classpath; ``options`` are passed to it.
    """
    writer = (df.writeStream.format(fmt).outputMode(output_mode)
              .option("path", path).option("checkpointLocation", checkpoint))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer
