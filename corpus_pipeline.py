"""Prepare documents for training: drop junk, keep one of each group of near duplicates, mask personal data, pack.

Each stage takes the documents that the one before it kept.  All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamestream.llm import packing, pii, quality, simhash
from gamestream.llm.jobs import LANGUAGES
from gamestream.session import RoundTables


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; the cutoffs are certified on the labels of ``sf_dir``."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = quality.fit_quality_model(quality.count_documents(docs), labels, LANGUAGES)
    counts = quality.text_counts(F.col("text"))
    return docs.withColumn("_counts", counts).where(model.kept(F.col("_counts"), F.col("lang"))).drop("_counts")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked."""
    return simhash.keep_one_per_group(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` counted anew."""
    found = pii.with_personal_data(docs, spans="_personal_data")
    masked = found.withColumn("text", pii.mask_spans(F.col("text"), F.col("_personal_data")))
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars"))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document's pieces in training sequences."""
    return packing.pack_documents(docs)


STAGES = [("quality rules", drop_low_quality), ("near duplicates", drop_near_duplicates),
          ("personal data", mask_personal_data), ("packing", pack_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is written and read again, and deleted once the next one is."""
    tables = RoundTables(spark, "corpus", keep=1)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = tables.write(stage(spark, docs, sf_dir))
    return docs
