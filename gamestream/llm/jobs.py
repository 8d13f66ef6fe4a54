"""One job per operator: read a table from a folder, apply the operator to all of it, return the result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamestream.llm import packing, pii, quality, secrets, sentence_pieces, sharding, simhash, url_filter, vector_duplicates, whitening
from gamestream.llm.language_model import score_documents
from gamestream.llm.repeated_passages import remove_repeats

URL_RULES = [
    url_filter.Rule("allow", "org", "/"), url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"), url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]
LANGUAGES = ["en", "de", "fr", "es"]
SHARDS = 24


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def encode_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them restores the text."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = sentence_pieces.encode_documents(read(spark, tables, "documents").select("doc_id", "text"), model_file)
    restored = sentence_pieces.decode_documents(coded, model_file, text="decoded")
    return restored.select("doc_id", F.size("ids").alias("n_pieces"), "ids", F.col("decoded").eqNullSafe(F.col("text")).alias("restored"))


def judge_page_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block every page by its address."""
    pages = read(spark, tables, "pages")
    model = url_filter.fit_url_model(url_filter.sample_labelled_urls(pages))
    return url_filter.judge_urls(pages, model, URL_RULES)


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read(spark, tables, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def judge_document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict of every document, with cutoffs certified on the labelled ones."""
    counted = quality.count_documents(read(spark, tables, "documents"))
    model = quality.fit_quality_model(counted, read(spark, tables, "labels"), LANGUAGES)
    return quality.judge_documents(counted, model)


def shard_all_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Shard and slot of every document, and its shard if there were one more."""
    placed = sharding.shard_documents(read(spark, tables, "documents"), [1.0] * SHARDS, [1.0] * (SHARDS + 1))
    return placed.withColumn("law", F.lit("key"))


def pack_all_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Place of every piece of every document in sequences of at most 2048 tokens."""
    return packing.pack_documents(read(spark, tables, "documents"))


def held_out(doc_id: Column) -> Column:
    """Whether a document takes no part in training: one in seven, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def score_language(spark: SparkSession, tables: str) -> DataFrame:
    """Log-probability of every document under a model of those not held out."""
    scored = score_documents(read(spark, tables, "documents"), ~held_out(F.col("doc_id")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def digest(spans: Column) -> Column:
    """SHA-256 of ``kind:start:end`` of every span, joined with commas."""
    return F.sha2(pii.joined_spans(spans).cast("binary"), 256)


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def find_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = pii.with_personal_data(read(spark, tables, "documents").select("doc_id", "text"))
    spans = F.col("spans")
    base = F.filter(spans, lambda s: s["kind"].isin(pii.BASE_KINDS))
    return found.select("doc_id", *[count_kind(spans, k) for k in pii.BASE_KINDS], digest(base).alias("base_sha256"),
                        pii.joined_spans(spans).alias("spans"))


def find_document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    found, spans = secrets.scan_secrets(read(spark, tables, "documents")), F.col("secrets")
    base = F.filter(spans, lambda s: s["kind"] != "entropy")
    return found.select("doc_id", *[count_kind(spans, k) for k in secrets.KINDS[:3]], digest(base).alias("base_sha256"),
                        pii.joined_spans(spans).alias("spans"))


def link_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return vector_duplicates.link_vectors(read(spark, tables, "embeddings"))


def remove_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere too, as a digest."""
    cleaned = remove_repeats(read(spark, tables, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whiten_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The sixteen leading whitened components of every embedding."""
    whitened = whitening.whiten(read(spark, tables, "embeddings"))
    return whitened.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
