"""Join helpers for size-checked broadcasts, skewed keys and city validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.operators.frames import content_hash, create_local_df

MAX_BROADCAST_BYTES = 32 * 1024**2
# Filter size in 64-bit words. Gives a false positive rate of about 1 in 15 with ten million keys.
BLOOM_FILTER_WORDS = 1 << 20


class UnknownCityError(ValueError):
    """Raised when a city has data but is not in the city list."""


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a checkpointed table is small enough to broadcast.

    Spark has no size statistics for a checkpoint, and adaptive execution only gets them after the large side
    of the join has been shuffled. Returns False if broadcast joins are disabled for the session.
    """
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    string_sizes = [
        f"sum(octet_length(`{name}`))" for name, dtype in df.dtypes if dtype == "string"
    ]
    # An element of a nested value takes at most eight bytes per character of its JSON representation.
    nested_sizes = [
        f"sum(octet_length(to_json(`{name}`))) * 8"
        for name, dtype in df.dtypes
        if dtype.endswith(">")
    ]
    sizes = df.selectExpr(
        f"count(*) * {8 * (len(df.columns) + 1)}", *string_sizes, *nested_sizes
    ).first()
    return sum(size or 0 for size in sizes) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` passes :func:`fits_broadcast`; otherwise return it unchanged."""
    return F.broadcast(df) if fits_broadcast(df) else df


def bloom_prefilter(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str = "left_semi"
) -> DataFrame:
    """Filter ``df``, without shuffling it, to rows whose join keys may be in ``lookup``.

    Broadcasts a blocked Bloom filter of at most ``BLOOM_FILTER_WORDS`` rows, regardless of the key count.
    False positives are possible, so an exact join must follow. ``left_anti`` returns the rejected rows instead.
    """
    key_hash = F.xxhash64(*[F.col(key).cast(df.schema[key].dataType) for key in keys])
    word_index = F.pmod("_hash", F.lit(BLOOM_FILTER_WORDS))
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
    bloom = (
        lookup.select(key_hash.alias("_hash"))
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return (
        df.withColumn("_hash", key_hash)
        .join(F.broadcast(bloom), might_contain, how)
        .drop("_hash")
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join a skewed ``df`` to a checkpointed ``lookup``, using a broadcast if it fits and salting otherwise."""
    return (
        df.join(F.broadcast(lookup), keys, how)
        if fits_broadcast(lookup)
        else salted_join(df, lookup, keys, how)
    )


def sparse_left_join(df: DataFrame, lookup: DataFrame, keys: list[str]) -> DataFrame:
    """Run a left :func:`lookup_join` for a wide ``df`` with few matches, shuffling only candidate rows."""
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), keys, "left")
    joined_candidates = salted_join(
        bloom_prefilter(df, lookup, keys), lookup, keys, "left"
    )
    return joined_candidates.unionByName(
        bloom_prefilter(df, lookup, keys, "left_anti"), allowMissingColumns=True
    )


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left equi-join, salting hot keys in ``df`` to mitigate skew.

    A key is hot if it has more rows than the average shuffle partition. Its rows are split into salt buckets
    well below that size, and its ``lookup`` rows are replicated for each bucket. There are always fewer hot
    keys than shuffle partitions, which bounds the data collected and broadcast.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is inner or left, not {how}")
    spark = df.sparkSession
    key_counts = df.groupBy(*keys).count()
    count = F.col("count")
    threshold = key_counts.agg(
        F.sum(count) / int(spark.conf.get("spark.sql.shuffle.partitions"))
    ).scalar()
    salt_counts = key_counts.filter(count > threshold).select(
        *keys, F.ceil(8 * count / threshold).alias("_slices")
    )
    hot_key_rows = salt_counts.collect()
    if not hot_key_rows:
        return df.join(lookup, keys, how)

    hot_keys = F.broadcast(create_local_df(spark, hot_key_rows, salt_counts.schema))
    num_salts = F.coalesce("_slices", F.lit(1))
    # Hash the content and partition ID so salts are stable across task retries but still spread duplicate rows.
    salt = F.pmod(F.xxhash64(content_hash(df), F.spark_partition_id()), num_salts)
    salted = df.join(hot_keys, keys, "left").withColumn("_salt", salt).drop("_slices")
    replicated = lookup.join(hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated.drop("_slices"), [*keys, "_salt"], how).drop("_salt")


def require_known_cities(df: DataFrame, cities: DataFrame) -> None:
    """Raise :class:`UnknownCityError` if ``df`` contains a city missing from ``cities``."""
    unknown_cities = df.select("city").distinct().join(cities, "city", "left_anti")
    count, first_city = unknown_cities.agg(F.count("*"), F.min("city")).first()
    if count:
        raise UnknownCityError(
            f"cities without coordinates: {count}, the first being {first_city!r}"
        )


def with_coordinates(
    df: DataFrame, cities: DataFrame, strict: bool = False
) -> DataFrame:
    """Add ``latitude`` and ``longitude`` by exact city name. Unknown cities get nulls, or raise if ``strict``."""
    if strict:
        require_known_cities(df, cities)
    return df.join(cities, "city", "left").select(*df.columns, "latitude", "longitude")
