"""Table writers for batch jobs and micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet; with ``partition_by`` one folder per value (such as one per topic)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch into its own ``batch_id`` partition of an append-only table.

    The partition is replaced as a whole, so a retried batch leaves no duplicates.
    """
    tagged = df.selectExpr(f"CAST({int(batch_id)} AS BIGINT) AS batch_id", "*")
    (tagged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id", *(partition_by or [])).parquet(path))
