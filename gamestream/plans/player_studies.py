"""Jobs that study players over time and against each other, and results at every level of detail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamestream.operators import (daily_reach, flatten, influence, lifecycle, opening_sequences as sequences, outcomes, player_groups, players,
                                   rating_fit, rating_history)
from gamestream.plans import tables
from gamestream.plans.lifecycle import FLAT_FEEDS_SQL
from gamestream.session import run_dir


def _feeds(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.tv_polls(spark, tables_dir), tables.export_polls(spark, tables_dir)


def strength_vs_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's strength, fitted from finished results, beside their latest rating."""
    feeds = _feeds(spark, tables_dir)
    return rating_fit.strength_vs_rating(lifecycle.ended_records(*feeds), players.player_latest_rating(players.rating_sightings(*feeds)))


def player_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players ranked by whom they beat."""
    return influence.player_influence(rating_fit.won_pairs(lifecycle.ended_records(*_feeds(spark, tables_dir))))


def rating_at_game_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rating each player of a finished game was last seen with before it appeared."""
    tv, export = _feeds(spark, tables_dir)
    watch = lifecycle.watchlist(tv)
    return rating_history.rating_at_game_start(lifecycle.ended_records(tv, export, watch=watch), watch,
                                               rating_history.rating_sightings_by_game(tv, export))


def distinct_players_any_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many players appeared on tv in every span of days, from stored daily sketches."""
    path = run_dir(spark, "daily-reach")
    daily_reach.store_day_sketches(tables.tv_polls(spark, tables_dir), path)
    return daily_reach.distinct_players_any_range(spark.read.schema("sketch BINARY, day DATE").parquet(path))


def results_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results over every combination of speed, rating band and opening."""
    return outcomes.results_cube(lifecycle.ended_records(*_feeds(spark, tables_dir)))


def player_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each player's opponents also met each other."""
    return player_groups.player_triangles(flatten.flatten_games(*_feeds(spark, tables_dir)))


def similar_repertoires(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of players who play nearly the same openings."""
    return player_groups.similar_repertoires(players.player_repertoire(lifecycle.ended_records(*_feeds(spark, tables_dir))))


def opening_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Openings that many players choose in consecutive games."""
    return sequences.opening_sequences(lifecycle.ended_records(*_feeds(spark, tables_dir)))


# DuckDB reference SQL over the tables registered as views under their own names.

RESULTS_CUBE_SQL = f"""WITH {FLAT_FEEDS_SQL},
games AS (SELECT speed, CAST(floor((white_rating + black_rating) / 2.0 / 200) * 200 AS INTEGER) AS band, opening_name, winner FROM ended)
SELECT grouping(speed) = 0 AS by_speed, grouping(band) = 0 AS by_band, grouping(opening_name) = 0 AS by_opening, speed, band, opening_name,
       count(*) AS games, count(*) FILTER (winner = 'white') AS white_wins, count(*) FILTER (winner = 'black') AS black_wins,
       count(*) FILTER (winner IS NULL OR winner NOT IN ('white', 'black')) AS no_winner
FROM games GROUP BY CUBE (speed, band, opening_name)"""

RATING_AT_GAME_START_SQL = f"""WITH {FLAT_FEEDS_SQL},
seen AS (
  SELECT DISTINCT id, observed_at, unnest([players.white."user".name, players.black."user".name]) AS player,
         unnest([players.white.rating, players.black.rating]) AS rating
  FROM (SELECT id, observed_at, players FROM tv_polls UNION ALL SELECT id, observed_at, players FROM export_polls)),
asked AS (
  SELECT id, colour, player, first_seen
  FROM (SELECT id, unnest(['white', 'black']) AS colour, unnest([white, black]) AS player FROM ended) JOIN watch USING (id)
  WHERE player IS NOT NULL),
answers AS (
  SELECT a.id, a.colour, max((s.observed_at, s.rating)) AS last
  FROM asked a JOIN seen s ON s.player = a.player AND s.observed_at < a.first_seen AND s.id <> a.id
  WHERE s.rating IS NOT NULL GROUP BY a.id, a.colour)
SELECT id, colour, player, first_seen, last[2] AS rating, last[1] AS rated_at FROM asked LEFT JOIN answers USING (id, colour)"""


PLAYER_TRIANGLES_SQL = f"""WITH {FLAT_FEEDS_SQL},
met AS (
  SELECT DISTINCT unnest([white, black]) AS a, unnest([black, white]) AS b
  FROM (SELECT white, black FROM tv_flat UNION SELECT white, black FROM ex_flat) WHERE white <> black),
corners AS (SELECT x.a AS player, count(*) AS triangles FROM met x JOIN met y ON y.a = x.a AND x.b < y.b JOIN met z ON z.a = x.b AND z.b = y.b GROUP BY 1)
SELECT a AS player, count(*) AS opponents, coalesce(any_value(triangles), 0) AS triangles,
       CASE WHEN count(*) > 1 THEN coalesce(any_value(triangles), 0) / (count(*) * (count(*) - 1) / 2.0) END AS closeness
FROM met LEFT JOIN corners ON player = a GROUP BY a"""

SIMILAR_REPERTOIRES_SQL = f"""WITH {FLAT_FEEDS_SQL},
played AS (SELECT DISTINCT unnest([white, black]) AS player, opening_name FROM ended WHERE opening_name IS NOT NULL),
sizes AS (SELECT player, count(*) AS size FROM played WHERE player IS NOT NULL GROUP BY player HAVING count(*) >= 5),
pairs AS (
  SELECT x.player AS player_a, y.player AS player_b, count(*) AS shared
  FROM played x JOIN played y ON x.opening_name = y.opening_name AND x.player < y.player GROUP BY 1, 2)
SELECT player_a, player_b, shared, shared / (a.size + b.size - shared) AS similarity
FROM pairs JOIN sizes a ON a.player = player_a JOIN sizes b ON b.player = player_b WHERE 2 * shared >= a.size + b.size - shared"""
