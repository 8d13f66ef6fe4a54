"""Laws that tie jobs together on the real tables: panels, quarantines and lifecycle partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from gamestream.plans import dashboard, feeds, lifecycle
from gamestream.sources.files import table_path
from tests.conftest import tables_dir


def test_refresh_equals_individual_panels(spark):
    d = tables_dir("sf0.01")
    panels = dashboard.dashboard_refresh(spark, d)

    def rows(panel, cols):
        return sorted(tuple(r) for r in panels.where(F.col("panel") == panel).select(*cols).collect())

    assert rows("openings", ["rank", "label", "count", "share"]) == sorted(tuple(r) for r in dashboard.top_openings(spark, d).collect())
    assert rows("winners", ["rank", "label", "count"]) == sorted(
        tuple(r) for r in dashboard.winner_counts(spark, d).select("rank", "winner", "count").collect())
    for panel, job in (("white_rating", dashboard.white_rating_histogram), ("black_rating", dashboard.black_rating_histogram)):
        assert [r[1:] for r in rows(panel, ["rank", "bucket_start", "count"])] == sorted(
            (r["bucket_start"], r["count"]) for r in job(spark, d).collect())


def test_histogram_counts_sum_to_non_null_values(spark):
    d = tables_dir("odd")
    hist = dashboard.white_rating_histogram(spark, d)
    total = hist.agg(F.sum("count")).first()[0]
    docs = spark.read.parquet(table_path(d, "index_docs"))
    assert total == docs.where(F.col("white_rating").isNotNull()).count()


def test_feed_lines_are_exploded_or_quarantined(spark):
    d = tables_dir("odd")
    bodies = spark.read.parquet(table_path(d, "feed_bodies"))
    ok = bodies.where(F.col("http_status") == 200)
    lines = ok.select(F.explode(F.split("body", "\n", -1)).alias("l")).where(~F.col("l").rlike(r"^\s*$")).count()
    exploded = feeds.explode_ndjson(spark, d).count()
    quarantined = feeds.quarantine_feed_lines(spark, d).where(F.col("line_no") > 0).count()
    assert exploded + quarantined == lines
    assert feeds.quarantine_feed_lines(spark, d).where(F.col("line_no") == 0).count() == bodies.where(
        F.col("http_status") != 200).count()


def test_watched_ids_are_ended_or_pending(spark):
    d = tables_dir("odd")
    watched = {r["id"] for r in lifecycle.watchlist(spark, d).collect()}
    ended = [r["id"] for r in lifecycle.ended_records(spark, d).collect()]
    pending = [r["id"] for r in lifecycle.pending_games(spark, d).collect()]
    assert len(ended) == len(set(ended)) and not set(ended) & set(pending)
    assert watched == set(ended) | set(pending)
