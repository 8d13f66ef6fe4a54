"""Dashboard panels over the search indices: top terms, Other buckets and fixed-width histograms.

Each panel first counts rows per distinct value with a partial aggregation, so
everything after the first shuffle runs on a table of distinct terms or
ratings rather than on documents.  Totals and ranges come from scalar
subqueries, which Spark evaluates once, instead of joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamestream.schemas import INDEX_DOC
from gamestream.session import RoundTables

VIEW_COLUMNS = ["doc_id", "index_name", "id", "speed", "status", "white", "black",
                "white_rating", "black_rating", "opening_name", "winner", "prediction"]
MAX_BARS = 100


def dashboard_view(*indices: DataFrame) -> DataFrame:
    """Read the index tables as one: duplicates kept, fields a document kind lacks stay null."""
    view = None
    for index in indices:
        view = index if view is None else view.unionByName(index, allowMissingColumns=True)
    for name in VIEW_COLUMNS:
        if name not in view.columns:
            view = view.withColumn(name, F.lit(None).cast(INDEX_DOC[name].dataType))
    return view.select(*VIEW_COLUMNS)


def term_counts(df: DataFrame, term: str) -> DataFrame:
    """Rows per non-null term, compared exactly."""
    return df.where(F.col(term).isNotNull()).groupBy(term).agg(F.count(F.lit(1)).alias("count"))


def top_terms(df: DataFrame, term: str, k: int, other: bool = False, other_label: str = "Other",
              counts: DataFrame | None = None) -> DataFrame:
    """The ``k`` most frequent non-null terms (ties by term ascending), ranked from 1.

    With ``other``, one more row labelled ``other_label`` holds the total of the
    remaining non-null rows, when there are any.  Output: rank, term, is_other, count.
    """
    counts = term_counts(df, term) if counts is None else counts
    top = counts.orderBy(F.desc("count"), F.asc(term)).limit(k)
    ranked = top.select(F.row_number().over(Window.orderBy(F.desc("count"), F.asc(term))).cast("int").alias("rank"),
                        F.col(term).alias("term"), F.lit(False).alias("is_other"), "count")
    if not other:
        return ranked
    shown = top.agg(F.sum("count")).scalar()
    shown_n = top.agg(F.count(F.lit(1))).scalar()
    rest = (counts.agg((F.sum("count") - shown).cast("bigint").alias("count"))
            .select((shown_n + 1).cast("int").alias("rank"), F.lit(other_label).alias("term"),
                    F.lit(True).alias("is_other"), "count")
            .where(F.col("count") > 0))
    return ranked.unionByName(rest)


def with_share(top: DataFrame) -> DataFrame:
    """Each shown term's percentage of the shown total, rounded half up to two decimals."""
    shown = F.sum("count").over(Window.partitionBy())
    pct = F.col("count").cast("decimal(38,0)") * F.lit(100) / shown.cast("decimal(38,0)")
    return top.withColumn("share", F.round(pct, 2).cast("double"))


def auto_width(lo, hi, max_bars: int = MAX_BARS) -> F.Column:
    """Smallest of 1, 2, 5, 10, 20, 50, ... with (hi - lo) / width <= max_bars."""
    steps = F.array(*[F.lit(m * 10 ** e) for e in range(10) for m in (1, 2, 5)])
    return F.try_element_at(F.filter(steps, lambda w: (hi - lo) / w <= max_bars), F.lit(1))


def histogram(df: DataFrame, value: str, width: int | None = None, max_bars: int = MAX_BARS) -> DataFrame:
    """Counts per fixed-width bucket from the lowest occupied bucket to the highest.

    ``bucket_start = floor(value / width) * width``; empty buckets are kept with a
    null count.  Without ``width`` the automatic rule picks it from the range.
    No non-null value gives no rows.  Output: bucket_start, width, count.
    """
    values = (df.where(F.col(value).isNotNull())
              .groupBy(F.col(value).cast("bigint").alias("v")).agg(F.count(F.lit(1)).alias("n")))
    return _histogram_from_counts(values, width, max_bars)


def _histogram_from_counts(values: DataFrame, width: int | None, max_bars: int) -> DataFrame:
    lo, hi = F.col("lo"), F.col("hi")
    stats = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    stats = stats.withColumn("width", F.lit(width).cast("bigint") if width else auto_width(lo, hi, max_bars).cast("bigint"))
    w = stats.select("width").scalar()
    buckets = values.groupBy((F.floor(F.col("v") / w) * w).alias("bucket_start")).agg(F.sum("n").alias("count"))
    # An empty input has null bounds, so the sequence is null and explodes to no rows.
    span = stats.select(F.explode(F.sequence(F.floor(lo / F.col("width")) * F.col("width"),
                                             F.floor(hi / F.col("width")) * F.col("width"),
                                             F.col("width"))).alias("bucket_start"), "width")
    return (span.join(buckets, "bucket_start", "left")
            .select(F.col("bucket_start").cast("int").alias("bucket_start"), F.col("width").cast("int").alias("width"),
                    F.col("count").cast("bigint").alias("count")))


def refresh_panels(view: DataFrame) -> DataFrame:
    """All four dashboard panels from one scan of the view.

    Each document contributes one (panel, value) pair per panel; a single
    partial aggregation counts them.  The small table of distinct values is
    written once, and every panel is computed from it.  Output: panel, rank, label, bucket_start,
    count, share.
    """
    pairs = F.explode(F.array(
        F.struct(F.lit("openings").alias("panel"), F.col("opening_name").alias("label"), F.lit(None).cast("bigint").alias("v")),
        F.struct(F.lit("winners").alias("panel"), F.col("winner").alias("label"), F.lit(None).cast("bigint").alias("v")),
        F.struct(F.lit("white_rating").alias("panel"), F.lit(None).cast("string").alias("label"), F.col("white_rating").cast("bigint").alias("v")),
        F.struct(F.lit("black_rating").alias("panel"), F.lit(None).cast("string").alias("label"), F.col("black_rating").cast("bigint").alias("v")),
    ))
    counted = (view.select(pairs.alias("p")).select("p.*")
               .where(F.col("label").isNotNull() | F.col("v").isNotNull())
               .groupBy("panel", "label", "v").agg(F.count(F.lit(1)).alias("count")))
    counted = RoundTables(view.sparkSession, "dashboard").write(counted)

    def terms(panel: str, k: int, other: bool) -> DataFrame:
        counts = counted.where(F.col("panel") == panel).select("label", "count")
        return top_terms(None, "label", k, other=other, counts=counts)

    openings = with_share(terms("openings", 7, False)).select(
        F.lit("openings").alias("panel"), "rank", F.col("term").alias("label"),
        F.lit(None).cast("int").alias("bucket_start"), "count", "share")
    winners = terms("winners", 15, True).select(
        F.lit("winners").alias("panel"), "rank", F.col("term").alias("label"),
        F.lit(None).cast("int").alias("bucket_start"), "count", F.lit(None).cast("double").alias("share"))
    panels = [openings, winners]
    for panel in ("white_rating", "black_rating"):
        values = counted.where(F.col("panel") == panel).select("v", F.col("count").alias("n"))
        hist = _histogram_from_counts(values, None, MAX_BARS)
        panels.append(hist.select(
            F.lit(panel).alias("panel"),
            F.row_number().over(Window.orderBy("bucket_start")).cast("int").alias("rank"),
            F.lit(None).cast("string").alias("label"), "bucket_start", "count",
            F.lit(None).cast("double").alias("share")))
    out = panels[0]
    for p in panels[1:]:
        out = out.unionByName(p)
    return out
