"""Jobs that track games from their first tv sighting to their ended record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamestream.operators import daily_load as loading
from gamestream.operators import flatten, lifecycle, records, watch_reports
from gamestream.plans import tables
from gamestream.session import run_dir
from gamestream.sources.sinks import write_table


def _feeds(spark: SparkSession, tables_dir: str):
    return tables.tv_polls(spark, tables_dir), tables.export_polls(spark, tables_dir)


def watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every game seen on tv with its first sighting and channel."""
    return lifecycle.watchlist(tables.tv_polls(spark, tables_dir))


def watched_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows of games already watched at lookup time."""
    tv, export = _feeds(spark, tables_dir)
    return lifecycle.watched_exports(flatten.flatten_feed(export), lifecycle.watchlist(tv)) \
        .select(*flatten.GAME_COLUMNS, "channel", "observed_at")


def live_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A live record per tv poll of a running game."""
    return lifecycle.live_records(tables.tv_polls(spark, tables_dir))


def ended_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ended record per watched game."""
    tv, export = _feeds(spark, tables_dir)
    return lifecycle.ended_records(tv, export)


def pending_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watched games still awaiting a result."""
    tv, export = _feeds(spark, tables_dir)
    watch = lifecycle.watchlist(tv)
    return lifecycle.pending_games(watch, lifecycle.ended_records(tv, export, watch=watch))


def pending_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending games per channel."""
    return lifecycle.pending_counts(pending_games(spark, tables_dir))


def lookup_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending ids grouped into lookup requests of at most 300 ids."""
    return watch_reports.lookup_batches(pending_games(spark, tables_dir))


def watchlist_size_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watched games per channel at the end of every hour."""
    tv, export = _feeds(spark, tables_dir)
    watch = lifecycle.watchlist(tv)
    ended = lifecycle.ended_records(tv, export, watch=watch)
    last = (tv.select("observed_at").unionByName(export.select("observed_at"))
            .agg(F.max("observed_at")).scalar())
    return watch_reports.watchlist_size_history(watch, ended, last)


def game_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time from first tv sighting to ended record, with polls and lookups seen."""
    tv, export = _feeds(spark, tables_dir)
    watch = lifecycle.watchlist(tv)
    ended = lifecycle.ended_records(tv, export, watch=watch)
    return watch_reports.game_durations(watch, ended, tv, export)


def daily_channel_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watched, ended and pending games per day and channel with the median wait."""
    tv, export = _feeds(spark, tables_dir)
    watch = lifecycle.watchlist(tv)
    ended = lifecycle.ended_records(tv, export, watch=watch)
    return watch_reports.daily_channel_summary(watch, watch_reports.game_durations(watch, ended, tv, export))


def anonymous_side_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watched games per channel, and those whose black side has no account."""
    return lifecycle.anonymous_side_games(tables.tv_polls(spark, tables_dir))


def encode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live and ended records encoded as JSON messages."""
    tv, export = _feeds(spark, tables_dir)
    return records.encode_records(lifecycle.live_records(tv)).unionByName(
        records.encode_records(lifecycle.ended_records(tv, export)))


def track_and_route_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track both feeds into live and ended records and write each to its topic folder."""
    tv, export = _feeds(spark, tables_dir)
    routed = records.game_records(lifecycle.live_records(tv), lifecycle.ended_records(tv, export))
    out = f"{run_dir(spark, 'track-and-route')}/topics"
    write_table(routed, out, partition_by=["topic"])
    return spark.read.parquet(out).select("topic", "id", "observed_at", "value")


def channel_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games shown on both tv channels, with the time between their first sightings."""
    return watch_reports.channel_overlap(tables.channel_lineups(spark, tables_dir))


def daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load both feeds day by day; after each load, the finished games of every day whose number it changed."""
    feeds, path = _feeds(spark, tables_dir), run_dir(spark, "known-games")
    loading.create_known_games(spark, path)
    for day in loading.landing_days(*feeds):
        loading.load_day(*feeds, path, day)
    return loading.revised_counts(loading.known_games(spark, path))


# DuckDB reference SQL over the tables registered as views under their own names.
# Each statement states a job's result independently of the Spark plan above.

FLAT_FEEDS_SQL = """
tv_flat AS (
  SELECT id, speed, status, players['white']['user']['name'] AS white, players['black']['user']['name'] AS black,
         players['white']['rating'] AS white_rating, players['black']['rating'] AS black_rating,
         opening['name'] AS opening_name, winner, channel, observed_at
  FROM tv_polls),
ex_flat AS (
  SELECT id, speed, status, players['white']['user']['name'] AS white, players['black']['user']['name'] AS black,
         players['white']['rating'] AS white_rating, players['black']['rating'] AS black_rating,
         opening['name'] AS opening_name, winner, channel, observed_at
  FROM export_polls),
watch AS (
  SELECT id, arg_min(channel, (observed_at, channel)) AS channel, min(observed_at) AS first_seen
  FROM tv_polls GROUP BY id),
ended AS (
  SELECT id, speed, status, white, black, white_rating, black_rating, opening_name, winner,
         'ended' AS type, observed_at
  FROM (SELECT e.*, row_number() OVER (PARTITION BY e.id ORDER BY e.observed_at) AS rn
        FROM ex_flat e JOIN watch w ON e.id = w.id AND e.observed_at >= w.first_seen
        WHERE e.status IS NOT NULL AND e.status <> 'started') t
  WHERE rn = 1),
pending AS (
  SELECT w.* FROM watch w WHERE w.id NOT IN (SELECT id FROM ended))"""

WATCHLIST_SQL = f"WITH {FLAT_FEEDS_SQL} SELECT * FROM watch"

WATCHED_EXPORTS_SQL = f"""WITH {FLAT_FEEDS_SQL}
SELECT e.id, e.speed, e.status, e.white, e.black, e.white_rating, e.black_rating, e.opening_name, e.winner,
       e.channel, e.observed_at
FROM ex_flat e JOIN watch w ON e.id = w.id AND e.observed_at >= w.first_seen"""

LIVE_RECORDS_SQL = """
SELECT DISTINCT id, speed, status, players['white']['user']['name'] AS white, players['black']['user']['name'] AS black,
       players['white']['rating'] AS white_rating, players['black']['rating'] AS black_rating,
       '' AS opening_name, CAST(NULL AS VARCHAR) AS winner, 'real_time' AS type, observed_at
FROM tv_polls WHERE status = 'started'"""

ENDED_RECORDS_SQL = f"WITH {FLAT_FEEDS_SQL} SELECT * FROM ended"

PENDING_GAMES_SQL = f"WITH {FLAT_FEEDS_SQL} SELECT * FROM pending"

PENDING_COUNTS_SQL = f"WITH {FLAT_FEEDS_SQL} SELECT channel, count(*) AS pending FROM pending GROUP BY channel"

LOOKUP_BATCHES_SQL = f"""WITH {FLAT_FEEDS_SQL},
numbered AS (
  SELECT id, channel, CAST(timezone('UTC', first_seen) AS DATE) AS day, first_seen,
         row_number() OVER (PARTITION BY channel, CAST(timezone('UTC', first_seen) AS DATE)
                            ORDER BY first_seen, id) - 1 AS pos
  FROM pending)
SELECT channel, day, CAST(pos // 300 AS INTEGER) AS batch, CAST(count(*) AS INTEGER) AS n,
       string_agg(id, ',' ORDER BY pos) AS ids
FROM numbered GROUP BY channel, day, pos // 300"""

GAME_DURATIONS_SQL = f"""WITH {FLAT_FEEDS_SQL}
SELECT e.id, w.channel, w.first_seen, e.observed_at AS ended_at,
       (epoch_us(e.observed_at) - epoch_us(w.first_seen)) / 1e6 AS wait_seconds,
       (SELECT count(DISTINCT t.observed_at) FROM tv_polls t WHERE t.id = e.id) AS tv_polls_seen,
       (SELECT count(DISTINCT x.observed_at) FROM export_polls x
         WHERE x.id = e.id AND x.observed_at >= w.first_seen AND x.observed_at <= e.observed_at) AS lookups
FROM ended e JOIN watch w ON e.id = w.id"""

DAILY_CHANNEL_SUMMARY_SQL = f"""WITH {FLAT_FEEDS_SQL},
waits AS (
  SELECT w.id, w.channel, CAST(timezone('UTC', w.first_seen) AS DATE) AS day,
         CASE WHEN e.id IS NULL THEN NULL
              ELSE (epoch_us(e.observed_at) - epoch_us(w.first_seen)) / 1e6 END AS wait_seconds
  FROM watch w LEFT JOIN ended e ON e.id = w.id)
SELECT day, channel, count(*) AS watched, count(wait_seconds) AS ended,
       count(*) - count(wait_seconds) AS pending,
       quantile_disc(wait_seconds, 0.5) AS median_wait_seconds
FROM waits GROUP BY day, channel"""

ANONYMOUS_SIDE_GAMES_SQL = f"""WITH {FLAT_FEEDS_SQL}
SELECT w.channel, count(*) AS watched,
       count(*) FILTER (WHERE w.id IN (SELECT id FROM tv_polls WHERE players['black']['user'] IS NULL)) AS anonymous
FROM watch w GROUP BY w.channel"""

WATCHLIST_SIZE_HISTORY_SQL = f"""WITH {FLAT_FEEDS_SQL},
last_poll AS (SELECT max(observed_at) AS m FROM (SELECT observed_at FROM tv_polls UNION ALL SELECT observed_at FROM export_polls)),
hours AS (
  SELECT channel, unnest(generate_series(date_trunc('hour', min(first_seen)) + INTERVAL 1 HOUR,
                                         (SELECT date_trunc('hour', m) + INTERVAL 1 HOUR FROM last_poll),
                                         INTERVAL 1 HOUR)) AS at
  FROM watch GROUP BY channel)
SELECT h.channel, h.at,
       (SELECT count(*) FROM watch w WHERE w.channel = h.channel AND w.first_seen < h.at)
       - (SELECT count(*) FROM watch w JOIN ended e ON e.id = w.id
          WHERE w.channel = h.channel AND e.observed_at < h.at) AS watched
FROM hours h"""

CHANNEL_OVERLAP_SQL = """WITH s AS (SELECT channel, polled_at, unnest(ids) AS id FROM channel_lineups),
f AS (SELECT id, min(polled_at) FILTER (WHERE channel = 'blitz') AS blitz_first_seen,
             min(polled_at) FILTER (WHERE channel = 'rapid') AS rapid_first_seen FROM s WHERE id IS NOT NULL GROUP BY id)
SELECT *, abs(epoch_us(blitz_first_seen) - epoch_us(rapid_first_seen)) / 1e6 AS gap_seconds
FROM f WHERE blitz_first_seen IS NOT NULL AND rapid_first_seen IS NOT NULL"""

DAILY_LOAD_SQL = """WITH
tv AS (SELECT id, observed_at, CAST(timezone('UTC', landed_at) AS DATE) AS landed FROM tv_polls),
ex AS (SELECT id, observed_at, status, CAST(timezone('UTC', landed_at) AS DATE) AS landed FROM export_polls),
loads AS (SELECT landed AS load_day FROM tv UNION SELECT landed FROM ex),
watch AS (SELECT load_day, id, min(observed_at) AS first_seen FROM tv JOIN loads ON landed <= load_day GROUP BY ALL),
ended AS (
  SELECT load_day, id, CAST(timezone('UTC', min(observed_at)) AS DATE) AS day
  FROM ex JOIN watch USING (id) WHERE landed <= load_day AND observed_at >= first_seen AND status IS NOT NULL AND status <> 'started'
  GROUP BY load_day, id),
counts AS (SELECT load_day, day, count(*) AS games FROM ended GROUP BY ALL),
every AS (
  SELECT load_day, day, coalesce(games, 0) AS games
  FROM (SELECT * FROM loads, (SELECT DISTINCT day FROM counts)) LEFT JOIN counts USING (load_day, day)),
changes AS (SELECT *, games - coalesce(lag(games) OVER (PARTITION BY day ORDER BY load_day), 0) AS change FROM every)
SELECT * FROM changes WHERE change <> 0"""
