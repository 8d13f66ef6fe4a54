"""Game tracking over the tv and export feeds read as streams.

What is known of each game is kept in Spark's state store, so a micro-batch reads and writes the state of the games it
touches and no other, however many were ever shown.  Every sighting and finished row is stored with the time of
its batch.  From these times follows whether an earlier batch could already tell the game's result, so each result is
written once, in the batch that completes it, also when a game is shown again long after it ended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gamestream.operators.flatten import flatten_feed
from gamestream.operators.lifecycle import RUNNING_STATUSES, finished
from gamestream.sources.sinks import write_batch

HORIZON_SECONDS = 6 * 3600
_GAME = ["speed", "status", "white", "black", "white_rating", "black_rating", "opening_name", "winner"]
ENDED_COLUMNS = ["id", *_GAME]


def game_events(tv: DataFrame, export: DataFrame, running=RUNNING_STATUSES) -> DataFrame:
    """tv sightings (no ``row``) and finished export rows as one stream of (id, observed_at, row)."""
    ended = finished(flatten_feed(export), running).select("id", "observed_at", F.struct(*_GAME).alias("row"))
    return tv.select("id", "observed_at").unionByName(ended, allowMissingColumns=True)


def game_states(events: DataFrame) -> DataFrame:
    """Per game: ``seen`` (batch time, observed_at) and ``ended`` (the same with the row), and the time of its last batch."""
    batch_time, is_tv = F.current_timestamp().alias("batch"), F.col("row").isNull()
    return (events.select("id", "row", "observed_at", batch_time).groupBy("id").agg(
        F.collect_set(F.when(is_tv, F.struct("batch", "observed_at"))).alias("seen"),
        F.collect_set(F.when(~is_tv, F.struct("batch", "observed_at", "row"))).alias("ended"),
        F.max("batch").alias("batch")))


def known_result(batch: Column, horizon_seconds: int) -> Column:
    """The earliest finished row from the first sighting up to the horizon after it, of all that came by ``batch``; or null."""
    first = F.array_min(F.transform(F.filter("seen", lambda s: s["batch"] <= batch), lambda s: s["observed_at"]))
    age = lambda e: F.unix_micros(e["observed_at"]) - F.unix_micros(first)
    inside = F.filter("ended", lambda e: (e["batch"] <= batch) & age(e).between(0, horizon_seconds * 1_000_000))
    return F.array_min(F.transform(inside, lambda e: F.struct(e["observed_at"].alias("observed_at"), e["row"].alias("row"))))


def new_results(states: DataFrame, horizon_seconds: int = HORIZON_SECONDS) -> DataFrame:
    """Results of the games whose last batch is the first that could tell one."""
    batches = F.array_union(F.transform("seen", lambda s: s["batch"]), F.transform("ended", lambda e: e["batch"]))
    earlier = F.filter(batches, lambda t: t < F.col("batch"))
    return (states.withColumn("result", known_result(F.col("batch"), horizon_seconds))
            .where(F.col("result").isNotNull() & ~F.exists(earlier, lambda t: known_result(t, horizon_seconds).isNotNull()))
            .select("id", "result.row.*"))


def lifecycle_stream(tv: DataFrame, export: DataFrame, ended_path: str, checkpoint: str,
                     horizon_seconds: int = HORIZON_SECONDS, running=RUNNING_STATUSES) -> DataStreamWriter:
    """Write each watched game's result to ``ended_path`` once; a batch replaces its own folder, so a retry repeats nothing."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(new_results(batch, horizon_seconds), ended_path, batch_id)

    states = game_states(game_events(tv, export, running))
    return states.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
