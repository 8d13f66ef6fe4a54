"""Latest known state of every game, merged from feed rows by game id.

The state of a game is its row with the largest observed_at, an export row
winning a tie with a tv row.  That choice is a maximum, so merging is
associative, commutative and idempotent: batches can be merged in any order,
late rows still win when they are newer, and rerunning a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamestream.sources.sinks import write_batch

STATE_COLUMNS = ["id", "speed", "status", "white", "black", "white_rating", "black_rating", "opening_name",
                 "winner", "channel", "feed", "last_seen"]
_VALUES = [c for c in STATE_COLUMNS if c not in ("id", "last_seen", "feed")]


def _latest(rows: DataFrame) -> DataFrame:
    rank = F.when(F.col("feed") == "export", 1).otherwise(0)
    best = F.max(F.struct(F.col("last_seen"), rank.alias("feed_rank"), *[F.col(c) for c in _VALUES], F.col("feed")))
    return rows.groupBy("id").agg(best.alias("s")).select(
        "id", *[F.col(f"s.{c}").alias(c) for c in _VALUES], F.col("s.feed").alias("feed"),
        F.col("s.last_seen").alias("last_seen")).select(*STATE_COLUMNS)


def state_rows(flat: DataFrame) -> DataFrame:
    """Flattened feed rows (with a feed column) in the shape of the state table."""
    return flat.withColumnRenamed("observed_at", "last_seen").select(*STATE_COLUMNS)


def merge_state(current: DataFrame | None, flat_batch: DataFrame) -> DataFrame:
    """The state table after merging a batch of flattened feed rows into ``current``."""
    batch = state_rows(flat_batch)
    return _latest(batch if current is None else current.select(*STATE_COLUMNS).unionByName(batch))


def merge_batch(flat_batch: DataFrame, changes_path: str, batch_id: int) -> None:
    """Merge a batch of flattened feed rows into the state table: its latest row per game is added under its own number.

    Nothing written before is read or replaced, so a merge costs its batch only, and one that was broken off is simply
    run again.  ``read_state`` brings the changes together.
    """
    write_batch(_latest(state_rows(flat_batch)), changes_path, batch_id)


def read_state(spark: SparkSession, changes_path: str, snapshot_path: str | None = None) -> DataFrame:
    """The state of every game: the snapshot, if there is one, and the changes since."""
    changes = spark.read.parquet(changes_path)
    if snapshot_path is None:
        return _latest(changes.select(*STATE_COLUMNS))
    snapshot = spark.read.parquet(snapshot_path)
    later = changes.where(F.col("batch_id") > F.coalesce(snapshot.agg(F.max("through")).scalar(), F.lit(-1)))
    return _latest(snapshot.select(*STATE_COLUMNS).unionByName(later.select(*STATE_COLUMNS)))


def write_snapshot(spark: SparkSession, changes_path: str, snapshot_path: str, previous: str | None = None) -> None:
    """Write all changes so far, on top of the ``previous`` snapshot, as one table with a row per game.

    Each snapshot needs a folder of its own.  Readers go on with the old one until the new one is complete.
    """
    through = spark.read.parquet(changes_path).agg(F.max("batch_id")).first()[0]
    read_state(spark, changes_path, previous).withColumn("through", F.lit(through)).write.parquet(snapshot_path)
