"""Keep or reject documents by quality, with cutoffs whose false-rejection rate is certified on labels.

Every text gets plain counts (words, symbols, repeated lines and passages).  A logistic model turns
them into a junk score.  A document is rejected when its score passes the cutoff of its stratum.  A
cutoff is used only if an exact binomial test on held-out good documents shows that it rejects at
most a stated share of them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gamestream.session import RoundTables

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks", "n_distinct_words"]
WINDOW = 5


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a window of ``window`` words found twice or more in the text."""
    grams = list(zip(*(words[i:] for i in range(window))))
    seen = Counter(grams) if len(set(grams)) < len(grams) else {}
    total = end = 0
    for i, gram in enumerate(grams if seen else ()):
        if seen[gram] > 1:
            total += i + window - max(i, end)
            end = i + window
    return total


def count_text(text: str | None) -> tuple[int, ...]:
    """The counts named in ``COUNTS``; a null text counts as an empty one."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(lines),
            sum(map(str.isupper, text)), text.count("!") + text.count("?"), len(set(words)))


@F.pandas_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def text_counts(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([count_text(t) for t in texts], columns=COUNTS)


def base_failed(counts: Column) -> Column:
    """Fewer than ten words, or more than a fifth of the words in repeated passages."""
    return (counts["n_words"] < 10) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])


def junk_features(counts: Column) -> list[Column]:
    """Shares between 0 and 1 that are high or unusual in junk."""
    words = F.greatest(counts["n_words"], F.lit(1)).cast("double")
    chars = F.greatest(counts["word_chars"], F.lit(1)).cast("double")
    return [F.least(counts["n_symbols"] / words, F.lit(4.0)), F.least(counts["n_marks"] / words, F.lit(4.0)),
            counts["n_upper"] / chars, counts["n_dup_lines"] / F.greatest(counts["n_lines"], F.lit(1)),
            counts["n_repeat_words"] / words, counts["n_distinct_words"] / words, F.least(chars / words, F.lit(40.0)) / 10]


@dataclass
class QualityModel:
    """Weights of the junk score and the certified cutoff of each stratum; without a cutoff nothing is rejected."""

    weights: Sequence[float]
    intercept: float
    cutoffs: dict[str, float]

    def score(self, counts: Column) -> Column:
        terms = [F.lit(float(w)) * f for w, f in zip(self.weights, junk_features(counts))]
        return sum(terms, F.lit(float(self.intercept)))

    def kept(self, counts: Column, stratum: Column) -> Column:
        """False for base failures and for scores at or above the stratum's cutoff."""
        cutoff = F.lit(math.inf)
        for name, value in self.cutoffs.items():
            cutoff = F.when(stratum == name, F.lit(float(value))).otherwise(cutoff)
        return ~base_failed(counts) & (self.score(counts) < cutoff)


def binomial_tail(errors: int, trials: int, rate: float) -> float:
    """Exact probability of at most ``errors`` in ``trials`` when each has probability ``rate``."""
    if errors >= trials:
        return 1.0
    log = [math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
           + k * math.log(rate) + (trials - k) * math.log1p(-rate) for k in range(errors + 1)]
    return min(1.0, sum(map(math.exp, log)))


def certified_cutoff(levels: list[tuple[float, int, int]], good: int, max_rate: float, error: float) -> float | None:
    """The best cutoff that provably rejects at most ``max_rate`` of good documents, or None.

    ``levels`` holds (cutoff, good rejected, junk rejected).  Cutoffs are tested from the strictest
    evidence needed to the weakest, highest first, each at level ``error``, and testing stops at the
    first failure; this fixed order keeps the chance of any false certificate at ``error``.  Of the
    certified cutoffs the one with the most junk rejected wins, each good document counting as ten.
    """
    best = None
    for cutoff, good_rejected, junk_rejected in sorted(levels, reverse=True):
        if binomial_tail(good_rejected, good, max_rate) > error:
            break
        gain = junk_rejected - 10 * good_rejected
        if gain > 0 and (best is None or gain > best[0]):
            best = (gain, cutoff)
    return best and best[1]


def fit_quality_model(counted: DataFrame, labels: DataFrame, strata: Sequence[str], id_column: str = "doc_id",
                      max_training_rows: int = 20000, max_rate: float = 0.01, error: float = 0.05) -> QualityModel:
    """Fit the junk score and certify one cutoff per stratum.

    ``counted`` has the id, ``counts``, ``stratum`` and ``text_hash``; ``labels`` has the id and ``quality``, 1 for
    good and 0 for junk.  Each distinct text counts once, since copies are no evidence of their own.  Texts are split
    by hash: one half trains the score, on at most ``max_training_rows`` texts, and the whole other half is the
    labelled holdout of the cutoffs.
    ``error`` is divided by the number of ``strata``, so that all certificates hold together.
    Documents that fail the base rules take no part.  Strata outside ``strata``, null labels, and ids
    and texts with contradicting labels are left out.  Without both classes nothing is rejected.
    """
    clear = (labels.where(F.col("quality").isin(0, 1)).groupBy(id_column)
             .agg(F.min("quality").alias("_low"), F.max("quality").alias("_high"))
             .where(F.col("_low") == F.col("_high")).select(id_column, (1.0 - F.col("_low")).alias("label")))
    rows = (counted.where(~base_failed(F.col("counts"))).join(clear, id_column).groupBy("text_hash", "stratum")
            .agg(F.first("counts").alias("counts"), F.min("label").alias("label"), F.max("label").alias("_most")).where(F.col("label") == F.col("_most"))
            .withColumn("_half", F.pmod(F.xxhash64("text_hash", F.lit(11)), F.lit(2))))
    named = [f.alias(f"f{i}") for i, f in enumerate(junk_features(F.col("counts")))]
    inputs = [f"f{i}" for i in range(len(named))]
    train = (rows.where(F.col("_half") == 0).orderBy(F.xxhash64("text_hash", F.lit(13)), "stratum")
             .limit(max_training_rows).select("label", *named))
    if train.select("label").distinct().count() < 2:
        return QualityModel([0.0] * len(named), 0.0, {})
    fitted = LogisticRegression(regParam=1e-3, maxIter=100).fit(
        VectorAssembler(inputCols=inputs, outputCol="features").transform(train))
    model = QualityModel(fitted.coefficients.toArray().tolist(), fitted.intercept, {})
    # Scores are compared on a fixed grid, so the driver receives a bounded table of counts.
    level = F.least(F.greatest(F.floor(model.score(F.col("counts")) * 2), F.lit(-20)), F.lit(20)).cast("int")
    table = (rows.where((F.col("_half") == 1) & F.col("stratum").isin(*strata))
             .groupBy("stratum", level.alias("level"))
             .agg(F.sum(1 - F.col("label")).cast("long").alias("good"), F.sum("label").cast("long").alias("junk")).collect())
    for stratum in strata:
        own = [(r.level, r.good, r.junk) for r in table if r.stratum == stratum]
        levels = [(at / 2, sum(g for x, g, _ in own if x >= at), sum(j for x, _, j in own if x >= at))
                  for at in range(-20, 21)]
        cutoff = certified_cutoff(levels, sum(g for _, g, _ in own), max_rate, error / len(strata))
        if cutoff is not None:
            model.cutoffs[stratum] = cutoff
    return model


def count_documents(docs: DataFrame, id_column: str = "doc_id", text: str = "text", stratum: str = "lang") -> DataFrame:
    """Id, ``stratum``, ``counts`` and ``text_hash`` of every document, written once since the fit reads them several times."""
    counted = docs.select(F.col(id_column), F.col(stratum).alias("stratum"), text_counts(F.col(text)).alias("counts"),
                          F.xxhash64(text).alias("text_hash"))
    return RoundTables(docs.sparkSession, "quality").write(counted)


def judge_documents(counted: DataFrame, model: QualityModel, id_column: str = "doc_id") -> DataFrame:
    """One row per row of ``counted``: id, the base counts, ``base_failed``, ``kept`` and ``junk_score``.

    A null text has no words and fails.  A null or unknown stratum is held to the base rules only.
    Repeated rows are judged alike and an empty table gives an empty result.
    """
    counts = F.col("counts")
    return counted.select(
        id_column, *[counts[c].alias(c) for c in COUNTS[:5]],
        base_failed(counts).alias("base_failed"), model.kept(counts, F.col("stratum")).alias("kept"),
        model.score(counts).alias("junk_score"))
