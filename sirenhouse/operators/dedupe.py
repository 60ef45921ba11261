"""Deduplicate records and exclude those that already exist in a table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    count_if,
    isnull,
    lit,
    shiftright,
    zeroifnull,
)

from sirenhouse.operators.frames import union_all
from sirenhouse.operators.ordering import top_rows
from sirenhouse.operators.sizes import broadcast_limit
from sirenhouse.operators.spans import IdRange
from sirenhouse.scratch import materialize_observed

# Size in a broadcast table of one bitmap word, which covers 64 consecutive ids.
WORD_BYTES = 32


def keep_first(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Keep the first row per key, ordered by `order_by`. Each task drops its own duplicates before the shuffle."""
    return top_rows(df, keys, order_by, 1, "_copy").drop("_copy")


def exclude_existing_keys(
    df: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df`, which has at most one per key, whose key is not in `existing`.

    A hot key in `existing` is shuffled only once per task.
    """
    existing_keys = existing.select(*keys).distinct()
    # Avoid an anti join: Spark would push it below `keep_first` and shuffle every duplicate of a hot key.
    flagged_keys = existing_keys.withColumn("_known", lit(True)).hint("merge")
    return (
        df.join(flagged_keys, list(keys), "left")
        .filter(isnull("_known"))
        .drop("_known")
    )


def apply_row_selector(
    df: DataFrame,
    span: IdRange,
    selector: Callable[[DataFrame], DataFrame],
    narrow_df: DataFrame,
) -> DataFrame:
    """Return the equivalent of `selector(df)`, for a `selector` that shuffles the rows of `span` only to filter them.

    For a bulk range, the selector runs on `narrow_df`, the same rows with only the id and the columns it needs. The
    result is broadcast as a bitmap with one bit per id, and `df` is filtered without a shuffle. Falls back to
    shuffling `df` if the ids do not uniquely identify its rows or the bitmap exceeds the broadcast limit.
    """
    if not span.is_bulk:
        return selector(df)
    word_index = shiftright(span.id_column, 6).alias("_word")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), col(span.id_column).bitwiseAND(63).cast("int")
    )
    id_bits = union_all(
        [
            narrow_df.select(word_index, bit_mask.alias("given")),
            selector(narrow_df).select(word_index, bit_mask.alias("kept")),
        ]
    )
    bitmap = id_bits.groupBy("_word").agg(
        bit_or("given").alias("given"),
        zeroifnull(bit_or("kept")).alias("_kept"),
        (~count("given").eqNullSafe(bit_count(bit_or("given")))).alias("is_ambiguous"),
    )
    sparse_bitmap, metrics = materialize_observed(
        bitmap.filter(col("is_ambiguous") | (col("given") != col("_kept"))),
        ambiguous=count_if("is_ambiguous"),
    )
    if not metrics["rows"]:
        return df
    if metrics["ambiguous"] or metrics["rows"] * WORD_BYTES > broadcast_limit(
        df.sparkSession
    ):
        return selector(df)
    joined = df.withColumn("_word", word_index).join(
        broadcast(sparse_bitmap.select("_word", "_kept")), "_word", "left"
    )
    return joined.filter(
        isnull("_kept") | (col("_kept").bitwiseAND(bit_mask) != 0)
    ).drop("_word", "_kept")
