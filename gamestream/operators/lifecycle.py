"""Game lifecycle: watch-list of tv games, live and ended records, pending games.

A game enters the watch-list when it is first shown on a tv channel.  Its
export lookups from then on are watched; the first finished one is its ended
record and retires it, and a watched game without one is pending.  All steps
are equi-joins and aggregations keyed by game id, so they shuffle on ``id``
only (channels have two values and are never a partitioning key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamestream.operators.flatten import GAME_COLUMNS, flatten_feed

RUNNING_STATUSES = ("started",)


def watchlist(tv: DataFrame) -> DataFrame:
    """Every id ever seen on tv, whatever its status: (id, channel, first_seen).

    ``channel`` is the channel of the first sighting (smallest channel on a tie).
    """
    first = F.min(F.struct(F.col("observed_at"), F.col("channel")))
    return (tv.select("id", "channel", "observed_at")
            .groupBy("id").agg(first.alias("f"))
            .select("id", F.col("f.channel").alias("channel"), F.col("f.observed_at").alias("first_seen")))


def watched_exports(export_flat: DataFrame, watch: DataFrame) -> DataFrame:
    """Export rows of ids already on the watch-list at lookup time; repeats stay."""
    w = watch.select(F.col("id").alias("w_id"), "first_seen")
    return export_flat.join(
        w, (export_flat["id"] == w["w_id"]) & (export_flat["observed_at"] >= w["first_seen"]), "left_semi")


def live_records(tv: DataFrame, running=RUNNING_STATUSES) -> DataFrame:
    """A live record per distinct tv poll of a running game (exact repeats count once).

    The record carries an empty opening and no winner, tagged ``real_time``.
    """
    flat = flatten_feed(tv).where(F.col("status").isin(*running))
    return (flat.dropDuplicates(["id", "observed_at"])
            .select("id", "speed", "status", "white", "black", "white_rating", "black_rating",
                    F.lit("").alias("opening_name"), F.lit(None).cast("string").alias("winner"),
                    F.lit("real_time").alias("type"), "observed_at"))


def finished(flat: DataFrame, running=RUNNING_STATUSES) -> DataFrame:
    """Rows whose status is known and not a running status."""
    return flat.where(F.col("status").isNotNull() & ~F.col("status").isin(*running))


def ended_records(tv: DataFrame, export: DataFrame, running=RUNNING_STATUSES,
                  watch: DataFrame | None = None) -> DataFrame:
    """One ended record per watched game: its first finished export row at or after its first tv sighting.

    The earliest candidate is chosen with a min over a struct led by
    ``observed_at``, which aggregates partially before the shuffle instead of
    sorting each game's rows.
    """
    watch = watchlist(tv) if watch is None else watch
    cand = finished(flatten_feed(export), running)
    w = watch.select(F.col("id").alias("w_id"), "first_seen")
    joined = cand.join(w, (cand["id"] == w["w_id"]) & (cand["observed_at"] >= w["first_seen"]), "inner")
    first = F.min(F.struct("observed_at", *[c for c in GAME_COLUMNS if c != "id"])).alias("r")
    return (joined.groupBy("id").agg(first)
            .select("id", *[F.col(f"r.{c}").alias(c) for c in GAME_COLUMNS if c != "id"],
                    F.lit("ended").alias("type"), F.col("r.observed_at").alias("observed_at")))


def pending_games(watch: DataFrame, ended: DataFrame) -> DataFrame:
    """Watched games without an ended record: (id, channel, first_seen)."""
    return watch.join(ended.select("id"), "id", "left_anti")


def pending_counts(pending: DataFrame) -> DataFrame:
    """Number of pending ids per channel, as the poller prints its list sizes."""
    return pending.groupBy("channel").agg(F.count(F.lit(1)).alias("pending"))


def anonymous_side_games(tv: DataFrame, watch: DataFrame | None = None) -> DataFrame:
    """Per channel: watched ids, and those with a tv row whose black side has no account."""
    watch = watchlist(tv) if watch is None else watch
    anon = (tv.groupBy("id")
            .agg(F.max(F.col("players.black.user").isNull().cast("int")).alias("anon")))
    return (watch.join(anon, "id", "left")
            .groupBy("channel")
            .agg(F.count(F.lit(1)).alias("watched"),
                 F.sum(F.coalesce(F.col("anon"), F.lit(0))).cast("bigint").alias("anonymous")))
