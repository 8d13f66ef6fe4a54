"""The table of watched games awaiting a result, kept up to date while both feeds stream in.

A streaming aggregation keeps, per game, its earliest tv sighting (with its
channel) and its latest finished export time.  A game is ended once that
finished time is at or after the first sighting; both parts only ever move one
way, so the result does not depend on arrival order.  Each micro-batch appends
the games whose values changed to a change log partitioned by batch; the
pending table is the latest change per game that is not ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gamestream.operators.flatten import flatten_feed
from gamestream.operators.lifecycle import RUNNING_STATUSES, finished
from gamestream.sources.sinks import write_batch


def game_progress(tv: DataFrame, export: DataFrame, running=RUNNING_STATUSES) -> DataFrame:
    """Per game: earliest tv sighting and its channel, latest finished export time."""
    seen = tv.select("id", F.struct("observed_at", "channel").alias("first"),
                     F.lit(None).cast("timestamp").alias("last_finished"))
    done = finished(flatten_feed(export), running).select(
        "id", F.lit(None).cast("struct<observed_at:timestamp,channel:string>").alias("first"),
        F.col("observed_at").alias("last_finished"))
    return (seen.unionByName(done).groupBy("id")
            .agg(F.min("first").alias("first"), F.max("last_finished").alias("last_finished")))


def pending_stream(tv: DataFrame, export: DataFrame, log_path: str, checkpoint: str) -> DataStreamWriter:
    """Append each batch's changed games to the change log behind the pending table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        changes = batch.select(
            "id", F.col("first.channel").alias("channel"), F.col("first.observed_at").alias("first_seen"),
            F.coalesce(F.col("last_finished") >= F.col("first.observed_at"), F.lit(False)).alias("ended"))
        write_batch(changes, log_path, batch_id)

    return (game_progress(tv, export).writeStream.outputMode("update")
            .foreachBatch(write).option("checkpointLocation", checkpoint))


def _latest_changes(changes: DataFrame) -> DataFrame:
    latest = changes.groupBy("id").agg(F.max(F.struct("batch_id", "channel", "first_seen", "ended")).alias("l"))
    return latest.select("id", F.col("l.batch_id").alias("batch_id"), F.col("l.channel").alias("channel"),
                         F.col("l.first_seen").alias("first_seen"), F.col("l.ended").alias("ended"))


def compact_pending(spark: SparkSession, log_path: str, snapshot_path: str, previous: str | None = None) -> None:
    """Write the latest change of every game (ended ones included) as a snapshot of the change log.

    ``previous`` is an older snapshot to start from; only log batches after
    its last batch are read, so compaction cost follows the new changes.
    Readers then combine the snapshot with later batches only.
    """
    log = spark.read.parquet(log_path)
    if previous:
        base = spark.read.parquet(previous)
        last = base.agg(F.max("batch_id")).scalar()
        log = base.unionByName(log.where(F.col("batch_id") > last).select(*base.columns))
    _latest_changes(log.select("id", "batch_id", "channel", "first_seen", "ended")).write.mode("overwrite").parquet(snapshot_path)


def read_pending(spark: SparkSession, log_path: str, snapshot_path: str | None = None) -> DataFrame:
    """The pending table: the latest change of every game, kept when it has a sighting and no result.

    With a snapshot from :func:`compact_pending`, only later log batches are
    read (the batch filter prunes the log's partitions).
    """
    log = spark.read.parquet(log_path).select("id", "batch_id", "channel", "first_seen", "ended")
    if snapshot_path:
        snap = spark.read.parquet(snapshot_path)
        last = snap.agg(F.max("batch_id")).scalar()
        log = snap.unionByName(log.where(F.col("batch_id") > last))
    latest = _latest_changes(log)
    return (latest.where(F.col("first_seen").isNotNull() & ~F.col("ended"))
            .select("id", "channel", "first_seen"))
