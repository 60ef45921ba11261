"""Builders for small test DataFrames. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score",
    "label",
    "key",
    "row",
    "ids",
    "length",
    "piece",
    "host",
    "template",
    "number",
    "lot",
    "size",
)


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(column_types))
    ).coalesce(2)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return with_conflicting_columns(
        table(spark, rows, doc_id=pa.int64(), text=pa.string())
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def random_words(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi nu pe ra si to ve za"
) -> list[str]:
    choices = syllables.split()
    return [
        "".join(rng.choices(choices, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, blank and very long text, a duplicate row, a duplicate id and a null id."""
    long_text = " ".join(random_words(random.Random(0), 60_000))
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n"),
        (-4, long_text),
        (-5, "said twice"),
        (-5, "said twice"),
        (-5, "same id, other text \N{AMBULANCE}"),
        (None, "no id at all"),
    ]
