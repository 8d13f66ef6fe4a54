"""Jobs over the landed feeds and stored response bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamestream.operators import bodies, feed_checks, flatten
from gamestream.plans import tables
from gamestream.session import run_dir
from gamestream.sources.sinks import write_table


def scan_tv_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed tv row with the fixed nested schema."""
    return tables.tv_polls(spark, tables_dir)


def scan_export_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed export row with the fixed nested schema."""
    return tables.export_polls(spark, tables_dir)


def flatten_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both feeds as flat game rows tagged by feed."""
    return flatten.flatten_games(tables.tv_polls(spark, tables_dir), tables.export_polls(spark, tables_dir))


def dedupe_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both feeds with rows landed twice removed."""
    return flatten.dedupe_feed_rows(tables.tv_polls(spark, tables_dir), tables.export_polls(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late landed rows per feed, channel and day."""
    return feed_checks.late_arrivals(flatten.flatten_games(
        tables.tv_polls(spark, tables_dir), tables.export_polls(spark, tables_dir), keep_landed=True))


def feed_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identity fields that disagree between the tv and export feeds."""
    return feed_checks.feed_mismatches(flatten.flatten_feed(tables.tv_polls(spark, tables_dir)),
                                       flatten.flatten_feed(tables.export_polls(spark, tables_dir)))


def explode_ndjson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat game rows from the stored response bodies."""
    return bodies.explode_ndjson(tables.feed_bodies(spark, tables_dir))


def quarantine_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bodies and lines that give no game row, written to a quarantine table and read back."""
    out = f"{run_dir(spark, 'feed-quarantine')}/quarantine"
    write_table(bodies.quarantine_feed_lines(tables.feed_bodies(spark, tables_dir)), out)
    return spark.read.parquet(out)


# DuckDB reference SQL over the tables registered as views under their own names.

FLATTEN_GAMES_SQL = """
SELECT 'tv' AS feed, id, speed, status, players['white']['user']['name'] AS white,
       players['black']['user']['name'] AS black, players['white']['rating'] AS white_rating,
       players['black']['rating'] AS black_rating, opening['name'] AS opening_name, winner, channel, observed_at
FROM tv_polls
UNION ALL
SELECT 'export', id, speed, status, players['white']['user']['name'], players['black']['user']['name'],
       players['white']['rating'], players['black']['rating'], opening['name'], winner, channel, observed_at
FROM export_polls"""

DEDUPE_FEED_ROWS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'tv' AS feed, id, speed, status, players['white']['user']['name'] AS white,
         players['black']['user']['name'] AS black, players['white']['rating'] AS white_rating,
         players['black']['rating'] AS black_rating, opening['name'] AS opening_name, winner, channel,
         observed_at, landed_at
  FROM tv_polls
  UNION ALL
  SELECT 'export', id, speed, status, players['white']['user']['name'], players['black']['user']['name'],
         players['white']['rating'], players['black']['rating'], opening['name'], winner, channel,
         observed_at, landed_at
  FROM export_polls)"""

LATE_ARRIVALS_SQL = """
SELECT feed, channel, CAST(timezone('UTC', observed_at) AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE (epoch_us(landed_at) - epoch_us(observed_at)) / 1e6 > 3600) AS late_rows,
       max((epoch_us(landed_at) - epoch_us(observed_at)) / 1e6) AS max_lag_seconds
FROM (SELECT 'tv' AS feed, channel, observed_at, landed_at FROM tv_polls
      UNION ALL SELECT 'export', channel, observed_at, landed_at FROM export_polls)
GROUP BY ALL"""

FEED_MISMATCHES_SQL = """
WITH f AS (
  SELECT 'tv' AS feed, id, speed, players['white']['user']['name'] AS white, players['black']['user']['name'] AS black,
         CAST(players['white']['rating'] AS VARCHAR) AS white_rating, CAST(players['black']['rating'] AS VARCHAR) AS black_rating
  FROM tv_polls
  UNION ALL
  SELECT 'export', id, speed, players['white']['user']['name'], players['black']['user']['name'],
         CAST(players['white']['rating'] AS VARCHAR), CAST(players['black']['rating'] AS VARCHAR)
  FROM export_polls),
v AS (
  SELECT DISTINCT feed, id, 'speed' AS field, speed AS value FROM f
  UNION SELECT DISTINCT feed, id, 'white', white FROM f
  UNION SELECT DISTINCT feed, id, 'black', black FROM f
  UNION SELECT DISTINCT feed, id, 'white_rating', white_rating FROM f
  UNION SELECT DISTINCT feed, id, 'black_rating', black_rating FROM f)
SELECT t.id, t.field, t.value AS tv_value, e.value AS export_value
FROM v t JOIN v e ON t.id = e.id AND t.field = e.field AND t.feed = 'tv' AND e.feed = 'export'
WHERE t.value IS DISTINCT FROM e.value"""

EXPLODE_NDJSON_SQL = """
WITH lines AS (
  SELECT body_id, feed, channel, fetched_at, CAST(generate_subscripts(string_split(body, chr(10)), 1) AS INTEGER) AS line_no,
         unnest(string_split(body, chr(10))) AS raw
  FROM feed_bodies WHERE http_status = 200),
clean AS (
  SELECT *, regexp_replace(raw, '\\r$', '') AS line FROM lines WHERE NOT regexp_matches(raw, '^\\s*$'))
SELECT body_id, line_no, feed, channel, fetched_at,
       json_extract_string(line, '$.id') AS id, json_extract_string(line, '$.speed') AS speed,
       json_extract_string(line, '$.status') AS status,
       json_extract_string(line, '$.players.white.user.name') AS white,
       json_extract_string(line, '$.players.black.user.name') AS black,
       CASE WHEN json_type(line, '$.players.white.rating') IN ('UBIGINT', 'BIGINT')
            THEN CAST(json_extract(line, '$.players.white.rating') AS INTEGER) END AS white_rating,
       CASE WHEN json_type(line, '$.players.black.rating') IN ('UBIGINT', 'BIGINT')
            THEN CAST(json_extract(line, '$.players.black.rating') AS INTEGER) END AS black_rating,
       json_extract_string(line, '$.opening.name') AS opening_name, json_extract_string(line, '$.winner') AS winner
FROM clean
WHERE json_valid(line) AND json_type(line) = 'OBJECT' AND json_extract_string(line, '$.id') IS NOT NULL"""
