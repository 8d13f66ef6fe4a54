"""Dashboard jobs over both search indices read as one view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamestream.operators import dashboard, model, predictions, records
from gamestream.plans import tables
from gamestream.plans.lifecycle import track_and_route_games
from gamestream.session import run_dir
from gamestream.sources.sinks import write_table
from gamestream.streaming.scoring import SCORED_COLUMNS
from gamestream.sources.index import ENDED_INDEX, LIVE_INDEX


def _view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.dashboard_view(tables.index_docs(spark, tables_dir))


def dashboard_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both indices as one table."""
    return _view(spark, tables_dir)


def top_openings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven most frequent openings with their share of the seven."""
    top = dashboard.top_terms(_view(spark, tables_dir), "opening_name", 7)
    return dashboard.with_share(top).select("rank", F.col("term").alias("opening_name"), "count", "share")


def winner_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count per winner, top fifteen, the rest as Other."""
    top = dashboard.top_terms(_view(spark, tables_dir), "winner", 15, other=True)
    return top.select("rank", F.col("term").alias("winner"), "is_other", "count")


def top_terms_other(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three openings with an Other bucket."""
    return dashboard.top_terms(_view(spark, tables_dir), "opening_name", 3, other=True)


def white_rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """White rating distribution with automatic bucket width."""
    return dashboard.histogram(_view(spark, tables_dir), "white_rating")


def black_rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Black rating distribution with automatic bucket width."""
    return dashboard.histogram(_view(spark, tables_dir), "black_rating")


def histogram_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """White ratings of finished rapid games in buckets of ten, empty buckets kept."""
    rapid = tables.index_docs(spark, tables_dir, ENDED_INDEX).where(F.col("speed") == "rapid")
    return dashboard.histogram(rapid, "white_rating", width=10).select("bucket_start", "count")


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four panels from one scan of both indices."""
    return dashboard.refresh_panels(_view(spark, tables_dir))


def feeds_to_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole flow once: feeds to topics, topics to both written indices, indices to the four panels."""
    messages = track_and_route_games(spark, tables_dir).withColumn("offset", F.monotonically_increasing_id())
    ended, live = [f"{run_dir(spark, 'indices')}/{name}" for name in ("chess", "chess_real_time")]
    write_table(records.decode_ended(messages), ended)
    fitted = model.train(tables.training_games(spark, tables_dir))
    scored = model.score(fitted, records.decode_live(messages).drop("status"))
    write_table(scored.select(*SCORED_COLUMNS), live)
    return dashboard.refresh_panels(dashboard.dashboard_view(spark.read.parquet(ended), spark.read.parquet(live)))


def decode_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored live prediction indices turned back into winner labels."""
    live = tables.index_docs(spark, tables_dir, LIVE_INDEX)
    return live.select("doc_id", "id", "prediction",
                       predictions.label_of(F.col("prediction")).alias("predicted_winner"))


def predicted_vs_actual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each finished game's last live prediction against its result."""
    return predictions.predicted_vs_actual(tables.index_docs(spark, tables_dir)).drop("speed")


def live_prediction_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of live predictions per game speed."""
    return predictions.live_prediction_accuracy(predictions.predicted_vs_actual(tables.index_docs(spark, tables_dir)))


# DuckDB reference SQL over the tables registered as views under their own names.

TOP_OPENINGS_SQL = """
WITH c AS (SELECT opening_name, count(*) AS count FROM index_docs WHERE opening_name IS NOT NULL GROUP BY ALL),
t AS (SELECT * FROM c ORDER BY count DESC, opening_name LIMIT 7)
SELECT CAST(row_number() OVER (ORDER BY count DESC, opening_name) AS INTEGER) AS rank, opening_name, count,
       CAST(round(CAST(count AS DECIMAL(38, 10)) * 100 / sum(count) OVER (), 2) AS DOUBLE) AS share
FROM t"""

WINNER_COUNTS_SQL = """
WITH c AS (SELECT winner, count(*) AS count FROM index_docs WHERE winner IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (ORDER BY count DESC, winner) AS rn FROM c)
SELECT CAST(rn AS INTEGER) AS rank, winner, false AS is_other, count FROM r WHERE rn <= 15
UNION ALL
SELECT 16, 'Other', true, sum(count) FROM r WHERE rn > 15 HAVING count(*) > 0"""

TOP_TERMS_OTHER_SQL = """
WITH c AS (SELECT opening_name, count(*) AS count FROM index_docs WHERE opening_name IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (ORDER BY count DESC, opening_name) AS rn FROM c)
SELECT CAST(rn AS INTEGER) AS rank, opening_name AS term, false AS is_other, count FROM r WHERE rn <= 3
UNION ALL
SELECT 4, 'Other', true, sum(count) FROM r WHERE rn > 3 HAVING count(*) > 0"""


def _histogram_sql(column: str, where: str = "TRUE", width: str | None = None) -> str:
    widths = ", ".join(str(m * 10 ** e) for e in range(10) for m in (1, 2, 5))
    width_sql = width or f"(SELECT min(w) FROM unnest([{widths}]) AS t(w) WHERE (hi - lo) / w <= 100)"
    return f"""
WITH v AS (SELECT {column} AS v FROM index_docs WHERE {column} IS NOT NULL AND {where}),
s AS (SELECT min(v) AS lo, max(v) AS hi FROM v),
w AS (SELECT lo, hi, CAST({width_sql} AS BIGINT) AS width FROM s WHERE lo IS NOT NULL),
b AS (SELECT CAST(floor(v / width) * width AS BIGINT) AS bucket_start, count(*) AS count FROM v, w GROUP BY ALL),
span AS (SELECT unnest(range(CAST(floor(lo / width) * width AS BIGINT), CAST(floor(hi / width) * width AS BIGINT) + width, width)) AS bucket_start, width FROM w)
SELECT CAST(span.bucket_start AS INTEGER) AS bucket_start, CAST(width AS INTEGER) AS width, b.count
FROM span LEFT JOIN b USING (bucket_start)"""


WHITE_RATING_HISTOGRAM_SQL = _histogram_sql("white_rating")
BLACK_RATING_HISTOGRAM_SQL = _histogram_sql("black_rating")
HISTOGRAM_GAP_FILL_SQL = _histogram_sql("white_rating", "index_name = 'chess' AND speed = 'rapid'", "10")

DECODE_PREDICTIONS_SQL = """
SELECT doc_id, id, prediction,
       CASE prediction WHEN 0 THEN 'black' WHEN 1 THEN 'draw' WHEN 2 THEN 'white' END AS predicted_winner
FROM index_docs WHERE index_name = 'chess_real_time'"""

_COMPARED_SQL = """
fin AS (SELECT id, arg_min_null(indexed_at, (indexed_at, doc_id)) AS ended_at, arg_min_null(status, (indexed_at, doc_id)) AS status,
               arg_min_null(winner, (indexed_at, doc_id)) AS winner, arg_min_null(speed, (indexed_at, doc_id)) AS speed
        FROM index_docs WHERE index_name = 'chess' AND id IS NOT NULL GROUP BY id),
f AS (SELECT * FROM fin WHERE status IS NULL OR status NOT IN ('aborted', 'noStart')),
l AS (SELECT d.id, count(*) AS live_docs, arg_max_null(d.prediction, (d.indexed_at, d.doc_id)) AS last_prediction
      FROM index_docs d JOIN f ON d.id = f.id AND d.indexed_at <= f.ended_at
      WHERE d.index_name = 'chess_real_time' GROUP BY d.id),
cmp AS (SELECT l.id, l.live_docs, l.last_prediction,
               CASE l.last_prediction WHEN 0 THEN 'black' WHEN 1 THEN 'draw' WHEN 2 THEN 'white' END AS predicted_winner,
               coalesce(f.winner, 'draw') AS actual, f.speed
        FROM l JOIN f USING (id))"""

PREDICTED_VS_ACTUAL_SQL = f"""WITH {_COMPARED_SQL}
SELECT id, live_docs, last_prediction, predicted_winner, actual, coalesce(predicted_winner = actual, false) AS correct
FROM cmp"""

LIVE_PREDICTION_ACCURACY_SQL = f"""WITH {_COMPARED_SQL}
SELECT speed, count(*) AS games, count(*) FILTER (WHERE predicted_winner = actual) AS correct,
       count(*) FILTER (WHERE predicted_winner = actual) / count(*) AS accuracy
FROM cmp GROUP BY speed"""
