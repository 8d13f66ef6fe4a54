"""Drop redelivered topic messages before ingest, remembering each value for a fixed span of broker time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gamestream.schemas import MESSAGE
from gamestream.sources.sinks import write_batch

HORIZON_SECONDS = 10 * 60
COLUMNS = ["offset", "topic", "ts", "value"]


def first_deliveries(batch: DataFrame, earlier: DataFrame, horizon_seconds: int = HORIZON_SECONDS) -> DataFrame:
    """Messages of ``batch`` without an equal one of smaller offset at most the horizon before, there or in ``earlier``.

    Equal values meet in a time bin as long as the horizon; a message also looks in the bin before its
    own.  Null values are kept.
    """
    size = horizon_seconds * 1_000_000
    bin_of = F.floor(F.unix_micros("ts") / size)
    known = batch.unionByName(earlier).where(F.col("value").isNotNull()).select(
        *[F.col(c).alias(f"old_{c}") for c in COLUMNS], bin_of.alias("old_bin"), F.xxhash64("topic", "value").alias("old_hash"))
    asked = batch.select(*COLUMNS, F.xxhash64("topic", "value").alias("hash"), F.explode(F.array(bin_of, bin_of - 1)).alias("bin"))
    age = F.unix_micros("ts") - F.unix_micros("old_ts")
    repeated = asked.join(known, (F.col("hash") == F.col("old_hash")) & (F.col("bin") == F.col("old_bin"))
                          & (F.col("topic") == F.col("old_topic")) & (F.col("value") == F.col("old_value"))
                          & (F.col("old_offset") < F.col("offset")) & age.between(0, size), "left_semi")
    return batch.join(repeated.select("offset").distinct(), "offset", "left_anti").select(*COLUMNS)


def dedupe_stream(messages: DataFrame, path: str, log_path: str, checkpoint: str,
                  horizon_seconds: int = HORIZON_SECONDS) -> DataStreamWriter:
    """Append the first deliveries of the stream to ``path``; messages must come in offset order.

    Every message also goes to the log at ``log_path``.  A batch reads the log only as far back as its own oldest
    message and the horizon ask for, however late that message is, so none is lost.
    """
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in MESSAGE if f.name in COLUMNS)}, batch_id long"

    def keep(batch: DataFrame, batch_id: int) -> None:
        spark, rows = batch.sparkSession, batch.select(*COLUMNS)
        write_batch(rows, log_path, batch_id)
        log = spark.read.schema(schema).parquet(log_path)
        rows = log.where(F.col("batch_id") == batch_id).select(*COLUMNS)
        oldest = rows.agg(F.min("ts")).first()[0]
        since = F.lit(oldest) - F.expr(f"INTERVAL {horizon_seconds} SECONDS")
        earlier = log.where((F.col("batch_id") < batch_id) & (F.col("ts") >= since)).select(*COLUMNS)
        write_batch(first_deliveries(rows, earlier, horizon_seconds), path, batch_id)

    return messages.writeStream.foreachBatch(keep).option("checkpointLocation", checkpoint)
