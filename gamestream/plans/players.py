"""Jobs with per-player, per-opening and per-rating statistics of finished games."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamestream.operators import approx, flatten, graph, lifecycle, outcomes, players, windows
from gamestream.plans import tables
from gamestream.plans.lifecycle import FLAT_FEEDS_SQL


def _ended(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifecycle.ended_records(tables.tv_polls(spark, tables_dir), tables.export_polls(spark, tables_dir))


def opening_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results per opening."""
    return outcomes.opening_outcomes(_ended(spark, tables_dir))


def openings_by_rating_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three openings per 200-point band of average rating."""
    return outcomes.openings_by_rating_band(_ended(spark, tables_dir))


def rating_gap_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results by rating gap in 100-point buckets."""
    return outcomes.rating_gap_outcomes(_ended(spark, tables_dir))


def status_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished games per speed and status."""
    return outcomes.status_breakdown(_ended(spark, tables_dir))


def player_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games, wins, losses and colours per player."""
    return players.player_records(_ended(spark, tables_dir))


def top_players_by_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred players with most wins."""
    return players.top_players_by_wins(players.player_records(_ended(spark, tables_dir)))


def head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results between every pair of players who met."""
    return players.head_to_head(_ended(spark, tables_dir))


def biggest_upsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred biggest wins over higher-rated players."""
    return players.biggest_upsets(_ended(spark, tables_dir))


def player_latest_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's latest observed rating."""
    return players.player_latest_rating(players.rating_sightings(
        tables.tv_polls(spark, tables_dir), tables.export_polls(spark, tables_dir)))


def player_rating_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's rating change from first to last sighting."""
    return players.player_rating_change(players.rating_sightings(
        tables.tv_polls(spark, tables_dir), tables.export_polls(spark, tables_dir)))


def player_win_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's longest winning streak."""
    return players.player_win_streaks(_ended(spark, tables_dir))


def player_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of tv sightings per player."""
    return players.player_sessions(tables.tv_polls(spark, tables_dir))


def player_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of players who played each other."""
    flat = flatten.flatten_games(tables.tv_polls(spark, tables_dir), tables.export_polls(spark, tables_dir))
    comps = graph.connected_components(graph.player_nodes(flat), graph.player_edges(flat))
    return graph.component_sizes(comps)


def player_strength_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bradley-Terry strength per player from finished results."""
    return graph.strength_fit(_ended(spark, tables_dir))


def approx_distinct_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct players on tv per day."""
    return approx.approx_distinct_players(tables.tv_polls(spark, tables_dir))


def approx_rating_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate rating percentiles per speed in the export feed."""
    return approx.approx_rating_quantiles(tables.export_polls(spark, tables_dir))


def approx_frequent_openings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Openings in at least one percent of tv sightings."""
    return approx.frequent_openings(tables.tv_polls(spark, tables_dir))


def live_games_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running games per tv channel in ten-minute windows."""
    return windows.live_games_per_window(tables.tv_polls(spark, tables_dir))


def opening_share_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of the seven most played openings."""
    return outcomes.opening_share_trend(_ended(spark, tables_dir))


def player_repertoire(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every player's openings by colour, with results."""
    return players.player_repertoire(_ended(spark, tables_dir))


# DuckDB reference SQL over the tables registered as views under their own names.

_SIDES_SQL = """
sides AS (
  SELECT id, observed_at, winner, white AS player, 'white' AS side, winner = 'white' AS won, winner = 'black' AS lost
  FROM ended WHERE white IS NOT NULL
  UNION ALL
  SELECT id, observed_at, winner, black, 'black', winner = 'black', winner = 'white'
  FROM ended WHERE black IS NOT NULL)"""

OPENING_OUTCOMES_SQL = f"""WITH {FLAT_FEEDS_SQL}
SELECT opening_name, count(*) AS games, count(*) FILTER (WHERE winner = 'white') AS white_wins,
       count(*) FILTER (WHERE winner = 'black') AS black_wins, count(*) FILTER (WHERE winner IS NULL) AS no_winner,
       count(*) FILTER (WHERE winner = 'white') / count(*) AS white_share
FROM ended WHERE opening_name IS NOT NULL GROUP BY opening_name"""

OPENINGS_BY_RATING_BAND_SQL = f"""WITH {FLAT_FEEDS_SQL},
c AS (SELECT CAST(floor((white_rating + black_rating) / 400) * 200 AS INTEGER) AS band, opening_name, count(*) AS games
      FROM ended WHERE opening_name IS NOT NULL AND white_rating IS NOT NULL AND black_rating IS NOT NULL
      GROUP BY ALL)
SELECT band, rank, opening_name, games FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY band ORDER BY games DESC, opening_name) AS INTEGER) AS rank FROM c)
WHERE rank <= 3"""

RATING_GAP_OUTCOMES_SQL = f"""WITH {FLAT_FEEDS_SQL}
SELECT CAST(floor((white_rating - black_rating) / 100) * 100 AS INTEGER) AS bucket, count(*) AS games,
       count(*) FILTER (WHERE winner = 'white') AS white_wins, count(*) FILTER (WHERE winner = 'black') AS black_wins,
       count(*) FILTER (WHERE winner IS NULL) AS no_winner
FROM ended WHERE white_rating IS NOT NULL AND black_rating IS NOT NULL GROUP BY ALL"""

STATUS_BREAKDOWN_SQL = f"""WITH {FLAT_FEEDS_SQL}
SELECT speed, status, count(*) AS games, count(winner) AS with_winner FROM ended GROUP BY ALL"""

PLAYER_RECORDS_SQL = f"""WITH {FLAT_FEEDS_SQL}, {_SIDES_SQL}
SELECT player, count(*) AS games, count(*) FILTER (WHERE side = 'white') AS as_white,
       count(*) FILTER (WHERE side = 'black') AS as_black, count(*) FILTER (WHERE won) AS wins,
       count(*) FILTER (WHERE lost) AS losses, count(*) FILTER (WHERE winner IS NULL) AS no_winner
FROM sides GROUP BY player"""

TOP_PLAYERS_BY_WINS_SQL = f"""WITH {FLAT_FEEDS_SQL}, {_SIDES_SQL},
r AS (SELECT player, count(*) FILTER (WHERE won) AS wins, count(*) AS games FROM sides GROUP BY player)
SELECT CAST(row_number() OVER (ORDER BY wins DESC, games, player) AS INTEGER) AS rank, player, wins, games
FROM r WHERE wins >= 1 ORDER BY rank LIMIT 100"""

HEAD_TO_HEAD_SQL = f"""WITH {FLAT_FEEDS_SQL},
g AS (SELECT least(white, black) AS player_a, greatest(white, black) AS player_b,
             CASE winner WHEN 'white' THEN white WHEN 'black' THEN black END AS winner_name, winner
      FROM ended WHERE white IS NOT NULL AND black IS NOT NULL AND white <> black)
SELECT player_a, player_b, count(*) AS games, count(*) FILTER (WHERE winner_name = player_a) AS a_wins,
       count(*) FILTER (WHERE winner_name = player_b) AS b_wins, count(*) FILTER (WHERE winner IS NULL) AS no_winner
FROM g GROUP BY ALL"""

BIGGEST_UPSETS_SQL = f"""WITH {FLAT_FEEDS_SQL},
g AS (SELECT id, winner,
             CASE WHEN winner = 'white' THEN white ELSE black END AS winner_name,
             CASE WHEN winner = 'white' THEN black ELSE white END AS loser_name,
             CASE WHEN winner = 'white' THEN white_rating ELSE black_rating END AS winner_rating,
             CASE WHEN winner = 'white' THEN black_rating ELSE white_rating END AS loser_rating
      FROM ended WHERE winner IN ('white', 'black') AND white_rating IS NOT NULL AND black_rating IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY loser_rating - winner_rating DESC, id) AS INTEGER) AS rank, id, winner,
       winner_name, loser_name, winner_rating, loser_rating, loser_rating - winner_rating AS gap
FROM g WHERE loser_rating > winner_rating ORDER BY rank LIMIT 100"""

_SIGHTINGS_SQL = f"""{FLAT_FEEDS_SQL},
seen AS (
  SELECT white AS player, white_rating AS rating, observed_at FROM tv_flat
  UNION ALL SELECT black, black_rating, observed_at FROM tv_flat
  UNION ALL SELECT white, white_rating, observed_at FROM ex_flat
  UNION ALL SELECT black, black_rating, observed_at FROM ex_flat),
s AS (SELECT * FROM seen WHERE player IS NOT NULL AND rating IS NOT NULL)"""

PLAYER_LATEST_RATING_SQL = f"""WITH {_SIGHTINGS_SQL}
SELECT player, arg_max(rating, (observed_at, rating)) AS rating, max(observed_at) AS observed_at FROM s GROUP BY player"""

PLAYER_RATING_CHANGE_SQL = f"""WITH {_SIGHTINGS_SQL},
a AS (SELECT player, arg_min(rating, (observed_at, -rating)) AS first_rating,
             arg_max(rating, (observed_at, rating)) AS last_rating, count(DISTINCT observed_at) AS sightings
      FROM s GROUP BY player)
SELECT player, first_rating, last_rating, CAST(last_rating - first_rating AS INTEGER) AS change, sightings FROM a"""

PLAYER_WIN_STREAKS_SQL = f"""WITH {FLAT_FEEDS_SQL}, {_SIDES_SQL},
o AS (SELECT player, observed_at, id, won,
             sum(CASE WHEN won THEN 0 ELSE 1 END) OVER (PARTITION BY player ORDER BY observed_at, id
                                                       ROWS UNBOUNDED PRECEDING) AS run FROM sides),
runs AS (SELECT player, run, count(*) AS length, max(observed_at) AS run_end FROM o WHERE won GROUP BY ALL),
best AS (SELECT player, arg_max(length, (length, -run)) AS longest, arg_max(run_end, (length, -run)) AS streak_end
         FROM runs GROUP BY player)
SELECT g.player, g.games, CAST(coalesce(b.longest, 0) AS INTEGER) AS longest_streak, b.streak_end
FROM (SELECT player, count(*) AS games FROM sides GROUP BY player) g LEFT JOIN best b USING (player)"""

PLAYER_SESSIONS_SQL = """
WITH seen AS (
  SELECT DISTINCT players['white']['user']['name'] AS player, id, observed_at FROM tv_polls
  WHERE players['white']['user']['name'] IS NOT NULL
  UNION SELECT DISTINCT players['black']['user']['name'], id, observed_at FROM tv_polls
  WHERE players['black']['user']['name'] IS NOT NULL),
t AS (SELECT DISTINCT player, observed_at FROM seen),
g AS (SELECT player, observed_at,
             CASE WHEN lag(observed_at) OVER (PARTITION BY player ORDER BY observed_at) IS NULL
                    OR epoch_us(observed_at) - epoch_us(lag(observed_at) OVER (PARTITION BY player ORDER BY observed_at))
                       > 1800 * 1000000 THEN 1 ELSE 0 END AS starts FROM t),
n AS (SELECT player, observed_at, sum(starts) OVER (PARTITION BY player ORDER BY observed_at ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT s.player, min(s.observed_at) AS session_start, max(s.observed_at) AS session_end,
       count(DISTINCT s.observed_at) AS sightings, count(DISTINCT s.id) AS games
FROM seen s JOIN n USING (player, observed_at) GROUP BY s.player, n.session"""

LIVE_GAMES_PER_WINDOW_SQL = """
SELECT channel, time_bucket(INTERVAL '10 minutes', observed_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       time_bucket(INTERVAL '10 minutes', observed_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') + INTERVAL '10 minutes' AS window_end,
       count(DISTINCT id) AS games, count(DISTINCT (id, observed_at)) AS polls
FROM tv_polls WHERE status = 'started' GROUP BY ALL"""

OPENING_SHARE_TREND_SQL = f"""WITH {FLAT_FEEDS_SQL},
g AS (SELECT CAST(observed_at AS DATE) AS day, opening_name FROM ended WHERE opening_name IS NOT NULL),
top AS (SELECT opening_name FROM g GROUP BY opening_name ORDER BY count(*) DESC, opening_name LIMIT 7),
days AS (SELECT day, count(*) AS total FROM g GROUP BY day)
SELECT d.day, t.opening_name, count(g.day) AS games, count(g.day) / any_value(d.total) AS share
FROM days d CROSS JOIN top t LEFT JOIN g ON g.day = d.day AND g.opening_name = t.opening_name GROUP BY d.day, t.opening_name"""

PLAYER_REPERTOIRE_SQL = f"""WITH {FLAT_FEEDS_SQL},
s AS (SELECT white AS player, 'white' AS colour, opening_name, winner FROM ended
      UNION ALL SELECT black, 'black', opening_name, winner FROM ended)
SELECT player, colour, opening_name, count(*) AS games, count(*) FILTER (WHERE winner = colour) AS wins,
       count(*) FILTER (WHERE winner <> colour) AS losses, count(*) FILTER (WHERE winner IS NULL) AS no_winner,
       count(*) / sum(count(*)) OVER (PARTITION BY player, colour) AS share
FROM s WHERE player IS NOT NULL AND opening_name IS NOT NULL GROUP BY player, colour, opening_name"""
