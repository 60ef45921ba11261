"""Small helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, create_map, explode, lit, stack
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def single_row_df(spark: SparkSession, **values: Any) -> DataFrame:
    """Create a single-row DataFrame of literals. Unlike `createDataFrame`, reading it needs no Python worker."""
    return spark.range(1, numPartitions=1).select(
        *(lit(value).alias(name) for name, value in values.items())
    )


def df_from_values(
    spark: SparkSession, column: str, values: Iterable[Any]
) -> DataFrame:
    """Create a single-column DataFrame from a small collection of literal `values`, one per row."""
    return single_row_df(spark, **{column: explode(lit(list(values)))})


def explode_rows(column_names: Sequence[str], rows: Iterable[Sequence[Any]]) -> Column:
    """Build a `stack` expression that expands each input row into `rows` of columns or literals, as `column_names`."""
    rows = list(rows)
    return stack(lit(len(rows)), *map(lit, chain.from_iterable(rows))).alias(
        *column_names
    )


def translate(column: str, mapping: Mapping[Any, Any]) -> Column:
    """Look up the value of `column` in a small literal `mapping`, returning null if it is missing."""
    return create_map(*map(lit, chain.from_iterable(mapping.items())))[col(column)]


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(lambda left, right: left | right, conditions)


def count_by(key: str, **tables: DataFrame) -> DataFrame:
    """Count rows for every `key` found in any of `tables`, with one count column per table."""
    combined = union_all(
        table.select(key, lit(1).alias(name)) for name, table in tables.items()
    )
    return combined.groupBy(key).agg(*(count(name).alias(name) for name in tables))
