"""Salted joins for data that is skewed on the join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.runtime import (
    hint_shuffle_join,
    max_broadcast_bytes,
    num_shuffle_partitions,
)

_MIN_ROWS_PER_SALT = 64
_SALTS_PER_PARTITION = 4


def find_hot_keys(counts: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Return the keys whose ``count`` exceeds a quarter of a partition, with their salt count in ``_salts``.

    The counts sum to at most ``n_rows``, so there are at most four hot keys per partition.
    That bound makes the result safe to broadcast.
    """
    rows_per_salt = max(
        _MIN_ROWS_PER_SALT,
        n_rows / (_SALTS_PER_PARTITION * num_shuffle_partitions(counts.sparkSession)),
    )
    return counts.filter(F.col("count") > rows_per_salt).select(
        key, F.ceil(F.col("count") / rows_per_salt).cast("int").alias("_salts")
    )


def with_salt(
    df: DataFrame, hot: DataFrame, key: str, hash_columns: Sequence[str]
) -> DataFrame:
    """Add the salt count ``_salts`` and a hash-based ``_salt`` for hot keys. Other keys get 1 and 0."""
    with_salt_counts = df.join(F.broadcast(hot), key, "left").withColumn(
        "_salts", F.coalesce("_salts", F.lit(1))
    )
    return with_salt_counts.withColumn(
        "_salt", F.pmod(F.xxhash64(*hash_columns), "_salts").cast("int")
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    hash_columns: Sequence[str],
    how: str = "inner",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, which may be skewed on the first join key in ``on``, to an unskewed ``lookup`` using salting.

    If ``hot`` is not provided, finding the hot keys takes two extra scans of that column.
    """
    key, *other_keys = [on] if isinstance(on, str) else on
    if hot is None:
        hot = find_hot_keys(df.groupBy(key).count(), key, df.count())
    exploded_salts = F.explode(F.sequence(F.lit(0), F.coalesce("_salts", F.lit(1)) - 1))
    replicated_lookup = (
        lookup.join(F.broadcast(hot), key, "left")
        .withColumn("_salt", exploded_salts)
        .drop("_salts")
    )
    salted = with_salt(df, hot, key, hash_columns).drop("_salts")
    return salted.join(
        hint_shuffle_join(replicated_lookup), [key, *other_keys, "_salt"], how
    ).drop("_salt")


def broadcast_or_salted_join(
    df: DataFrame,
    lookup: DataFrame,
    lookup_bytes: int,
    key: str,
    hash_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if ``lookup_bytes`` is within the session's threshold, otherwise a salted join."""
    if lookup_bytes <= max_broadcast_bytes(df.sparkSession):
        return df.join(F.broadcast(lookup), key, how)
    return salted_join(df, lookup, key, hash_columns, how)
