"""Deterministic train/holdout split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 42
TEST_FRACTION = 0.2

_HASH_BUCKETS = 1_000_000


def is_holdout(
    keys: Sequence[str], salt: str, fraction: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Flag about ``fraction`` of the rows by hashing their keys. Each ``salt`` gives an independent sample.

    Unlike ``randomSplit``, this does not depend on row order or partitioning, and a row stays in the same split when
    more data arrives.
    """
    return (
        F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), *keys), F.lit(_HASH_BUCKETS))
        < fraction * _HASH_BUCKETS
    )


def with_train_flag(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``is_train``, which is false for about 20% of the rows."""
    return df.withColumn("is_train", ~is_holdout(keys, "test"))
