"""Deterministic, partitioning-independent row assignment by key hash."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_bucket(key: Column, seed: int, buckets: int = 100) -> Column:
    """First 8 hex digits of md5(key || ':' || seed) read as an unsigned integer, modulo ``buckets``."""
    digest = F.md5(F.concat(key, F.lit(f":{seed}")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(buckets))


def split_label(key: Column, train_fraction: float = 0.8, seed: int = 1001) -> Column:
    """``train`` for keys whose bucket is below the training share, else ``test``."""
    return F.when(hash_bucket(key, seed) < int(round(train_fraction * 100)), F.lit("train")).otherwise(F.lit("test"))
