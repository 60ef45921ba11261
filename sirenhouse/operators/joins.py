"""Skew-tolerant lookup joins.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. Joining rows to an
aggregate over the same key, the usual case here, does not qualify, so these operators salt the join key themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from sirenhouse.operators.sizes import which_fit_broadcast
from sirenhouse.scratch import materialize_observed

# Keys are counted in this many hash buckets, which bounds the shuffle size per task when detecting skew.
KEY_BUCKETS = 2**16
# Each salt value of a bucket covers at most this fraction of all rows, subject to the minimum row count below.
ROW_FRACTION_PER_SALT = 1 / 2**13
FEWEST_SLICE_ROWS = 1000


def hash_bucket(columns: Sequence[str], num_buckets: Column | int) -> Column:
    """Hash `columns` to a bucket in [0, num_buckets). Deterministic, so a recomputed task gets the same bucket."""
    return pmod(xxhash64(*columns), num_buckets)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join `lookup`, which has at most one row per key, to `df`. See `join_lookups`."""
    return join_lookups(df, [(lookup, keys)], spread_by, how)


def join_lookups(
    df: DataFrame,
    lookups: Sequence[tuple[DataFrame, Sequence[str]]],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join several lookup tables to `df`, each on its own join keys and with at most one row per key.

    A lookup within the broadcast limit is broadcast. For a larger one, hot keys are salted by hashing `spread_by`,
    columns that vary within a key, and only the lookup rows in skewed key buckets are replicated.
    """
    joined, large_lookups = df, []
    for (lookup, keys), can_broadcast in zip(
        lookups, which_fit_broadcast([lookup for lookup, _ in lookups])
    ):
        _require_same_types(df, lookup, keys)
        if can_broadcast:
            joined = joined.join(broadcast(lookup), list(keys), how)
        else:
            large_lookups.append((lookup, keys))

    for lookup, keys in large_lookups:
        skewed_buckets = _find_skewed_buckets(df, keys)
        if skewed_buckets is None:
            joined = joined.join(lookup.hint("merge"), list(keys), how)
        else:
            salted = _with_salt(
                joined, keys, skewed_buckets, hash_bucket(spread_by, col("_slices"))
            )
            replicated = _with_salt(
                lookup,
                keys,
                skewed_buckets,
                explode(sequence(lit(0), col("_slices") - 1)),
            )
            joined = salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop(
                "_salt"
            )
    return joined


def _require_same_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    """Raise if the join key types differ. Salting hashes the keys, and equal int and bigint values hash differently."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"key {key} is {left_types[key]} on one side and {right_types[key]} on the other"
            )


def _find_skewed_buckets(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the key buckets that need multiple salts, or None. There are fewer than 1 / ROW_FRACTION_PER_SALT."""
    counts = df.groupBy(hash_bucket(keys, KEY_BUCKETS).alias("_bucket")).count()
    rows_per_salt = greatest(
        counts.select(F.sum("count") * ROW_FRACTION_PER_SALT).scalar(),
        lit(FEWEST_SLICE_ROWS),
    )
    salt_counts = counts.select(
        "_bucket", ceil(col("count") / rows_per_salt).alias("_slices")
    )
    skewed_buckets, metrics = materialize_observed(
        salt_counts.filter(col("_slices") > 1)
    )
    return skewed_buckets if metrics["rows"] else None


def _with_salt(
    df: DataFrame, keys: Sequence[str], skewed_buckets: DataFrame, salt: Column
) -> DataFrame:
    return (
        df.withColumn("_bucket", hash_bucket(keys, KEY_BUCKETS))
        .join(broadcast(skewed_buckets), "_bucket", "left")
        .fillna({"_slices": 1})
        .withColumn("_salt", salt)
        .drop("_bucket", "_slices")
    )
