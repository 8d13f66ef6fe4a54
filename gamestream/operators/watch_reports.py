"""Reports over the watch-list: lookup batches, list sizes per hour, waiting times, daily summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamestream.operators.ranking import ordered_positions

LOOKUP_BATCH_SIZE = 300


def micros_between(later, earlier):
    """Seconds from ``earlier`` to ``later`` as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def lookup_batches(pending: DataFrame, size: int = LOOKUP_BATCH_SIZE) -> DataFrame:
    """Comma-joined lookup requests of at most ``size`` ids per channel and UTC day of first sighting.

    Ids are numbered within (channel, day) by first sighting then id; batch k
    holds numbers k*size to (k+1)*size - 1.  Numbering is split across tasks
    (see :mod:`gamestream.operators.ranking`), and each batch collects at most
    ``size`` ids.
    """
    rows = pending.select("id", "channel", "first_seen", F.to_date("first_seen").alias("day"))
    ranked = ordered_positions(rows, ["channel", "day"], ["first_seen", "id"])
    ranked = ranked.withColumn("batch", F.floor(F.col("position") / size).cast("int"))
    ids = F.array_sort(F.collect_list(F.struct("position", "id")))
    return (ranked.groupBy("channel", "day", "batch")
            .agg(F.count(F.lit(1)).cast("int").alias("n"), ids.alias("_ids"))
            .select("channel", "day", "batch", "n",
                    F.array_join(F.transform("_ids", lambda s: s["id"]), ",").alias("ids")))


def watchlist_size_history(watch: DataFrame, ended: DataFrame, last_observed) -> DataFrame:
    """Watched games per channel at the end of every whole UTC hour.

    At hour t a game counts when its first sighting is before t and its ended
    record, if any, is not.  ``last_observed`` is a column holding the latest
    poll time of either feed; hours run from the first whole hour after the
    channel's first sighting to the first whole hour after it.  Additions and
    removals are counted per (channel, hour) first, so the running sum works on
    a table of channels times hours, not on games.
    """
    def next_hour(ts):
        return F.date_trunc("hour", ts) + F.expr("INTERVAL 1 HOUR")

    adds = watch.select("channel", next_hour(F.col("first_seen")).alias("at"), F.lit(1).alias("d"))
    ends = (ended.select("id", F.col("observed_at").alias("ended_at"))
            .join(watch.select("id", "channel"), "id")
            .select("channel", next_hour(F.col("ended_at")).alias("at"), F.lit(-1).alias("d")))
    deltas = adds.unionByName(ends).groupBy("channel", "at").agg(F.sum("d").alias("d"))

    hours = (watch.groupBy("channel").agg(F.min("first_seen").alias("start"))
             .select("channel", F.explode(F.sequence(next_hour(F.col("start")), next_hour(last_observed),
                                                     F.expr("INTERVAL 1 HOUR"))).alias("at")))
    cumulative = Window.partitionBy("channel").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Every change falls inside the channel's range: an id is added at or after its start
    # and removed no later than the hour after the last poll.
    series = (hours.join(deltas, ["channel", "at"], "left")
              .withColumn("watched", F.sum(F.coalesce(F.col("d"), F.lit(0))).over(cumulative)))
    return series.select("channel", "at", F.col("watched").cast("bigint").alias("watched"))


def game_durations(watch: DataFrame, ended: DataFrame, tv: DataFrame, export: DataFrame) -> DataFrame:
    """Per ended game: first tv sighting, ended time, wait in seconds, tv polls seen and lookups made."""
    base = (ended.select("id", F.col("observed_at").alias("ended_at"))
            .join(watch, "id")
            .select("id", "channel", "first_seen", "ended_at"))
    tv_seen = tv.groupBy("id").agg(F.countDistinct("observed_at").alias("tv_polls_seen"))
    looked = (export.select("id", "observed_at")
              .join(base.select("id", "first_seen", "ended_at"), "id")
              .where((F.col("observed_at") >= F.col("first_seen")) & (F.col("observed_at") <= F.col("ended_at")))
              .groupBy("id").agg(F.countDistinct("observed_at").alias("lookups")))
    return (base.join(tv_seen, "id", "left").join(looked, "id", "left")
            .select("id", "channel", "first_seen", "ended_at",
                    micros_between(F.col("ended_at"), F.col("first_seen")).alias("wait_seconds"),
                    F.coalesce("tv_polls_seen", F.lit(0)).cast("bigint").alias("tv_polls_seen"),
                    F.coalesce("lookups", F.lit(0)).cast("bigint").alias("lookups")))


def lower_median(df: DataFrame, group_cols: list[str], value_col: str, tie_col: str, out_col: str) -> DataFrame:
    """Exact lower median of ``value_col`` per group, without gathering a group into one task."""
    ranked = ordered_positions(df.select(*group_cols, value_col, tie_col), group_cols, [value_col, tie_col])
    sizes = ranked.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    return (ranked.join(sizes, group_cols)
            .where(F.col("position") == F.floor((F.col("_n") - 1) / 2))
            .select(*group_cols, F.col(value_col).alias(out_col)))


def daily_channel_summary(watch: DataFrame, durations: DataFrame) -> DataFrame:
    """Per UTC day of first sighting and channel: watched, ended and pending games, lower median wait."""
    keyed = watch.select("id", "channel", F.to_date("first_seen").alias("day"))
    counts = (keyed.join(durations.select("id", "wait_seconds"), "id", "left")
              .groupBy("day", "channel")
              .agg(F.count(F.lit(1)).alias("watched"), F.count("wait_seconds").alias("ended")))
    waits = keyed.join(durations.select("id", "wait_seconds"), "id")
    medians = lower_median(waits, ["day", "channel"], "wait_seconds", "id", "median_wait_seconds")
    return (counts.join(medians, ["day", "channel"], "left")
            .select("day", "channel", "watched", "ended",
                    (F.col("watched") - F.col("ended")).alias("pending"), "median_wait_seconds"))


def channel_overlap(lineups: DataFrame) -> DataFrame:
    """Games shown on both channels: id, first time on each, and the seconds between the two."""
    def first_on(channel: str) -> Column:
        return F.min(F.when(F.col("channel") == channel, F.col("polled_at"))).alias(f"{channel}_first_seen")

    shown = lineups.where(F.col("channel").isin("blitz", "rapid")).select("channel", "polled_at", F.explode("ids").alias("id"))
    gap = F.abs(F.unix_micros("blitz_first_seen") - F.unix_micros("rapid_first_seen")) / 1_000_000
    return (shown.where(F.col("id").isNotNull()).groupBy("id").agg(first_on("blitz"), first_on("rapid"))
            .where(F.col("blitz_first_seen").isNotNull() & F.col("rapid_first_seen").isNotNull()).withColumn("gap_seconds", gap))
