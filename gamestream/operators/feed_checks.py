"""Data-quality reports over the landed feeds: late rows and fields that disagree between feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamestream.operators.watch_reports import micros_between

LATE_THRESHOLD_SECONDS = 3600
IDENTITY_FIELDS = ("speed", "white", "black", "white_rating", "black_rating")


def late_arrivals(flat: DataFrame, threshold_seconds: float = LATE_THRESHOLD_SECONDS) -> DataFrame:
    """Rows, late rows (lag above the threshold) and the worst lag per feed, channel and UTC day."""
    lag = micros_between(F.col("landed_at"), F.col("observed_at"))
    return (flat.select("feed", "channel", F.to_date("observed_at").alias("day"), lag.alias("lag"))
            .groupBy("feed", "channel", "day")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("lag") > threshold_seconds, True)).alias("late_rows"),
                 F.max("lag").alias("max_lag_seconds")))


def _field_values(flat: DataFrame, fields) -> DataFrame:
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields]))
    return flat.select("id", stacked.alias("fv")).select("id", "fv.field", "fv.value").distinct()


def feed_mismatches(tv_flat: DataFrame, export_flat: DataFrame, fields=IDENTITY_FIELDS) -> DataFrame:
    """Per id in both feeds and identity field: each (tv value, export value) pair that differs.

    Null is a value of its own: null against a value differs, null against null does not.
    """
    tv = _field_values(tv_flat, fields).withColumnRenamed("value", "tv_value")
    ex = _field_values(export_flat, fields).withColumnRenamed("value", "export_value")
    return (tv.join(ex, ["id", "field"])
            .where(~F.col("tv_value").eqNullSafe(F.col("export_value")))
            .select("id", "field", "tv_value", "export_value"))
