"""Id ranges of a table, and helpers for splitting them into batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, try_element_at, when

from sirenhouse.operators.ordering import with_position
from sirenhouse.scratch import materialize

SPANS_PER_FETCH = 1000
# Above this row count, a load's cost is dominated by data movement rather than per-job overhead.
BULK_ROWS = 200_000


@dataclass(frozen=True)
class IdRange:
    """An inclusive id range and its row count. Both bounds are None if the range is empty."""

    id_column: str
    first_id: int | None
    last_id: int | None
    rows: int

    @classmethod
    def of(cls, df: DataFrame, id_column: str) -> IdRange:
        return cls(
            id_column,
            *df.select(F.min(id_column), F.max(id_column), count("*")).first(),
        )

    @classmethod
    def over(cls, id_ranges: Sequence[IdRange]) -> IdRange:
        """Merge consecutive `id_ranges` into a single range."""
        return cls(
            id_ranges[0].id_column,
            id_ranges[0].first_id,
            id_ranges[-1].last_id,
            sum(r.rows for r in id_ranges),
        )

    @property
    def is_bulk(self) -> bool:
        return self.rows > BULK_ROWS

    def cut(self, df: DataFrame) -> DataFrame:
        """Filter `df` to this range. The predicate is pushed down to use Parquet statistics."""
        return (
            df.filter(col(self.id_column).between(self.first_id, self.last_id))
            if self.rows
            else df.limit(0)
        )

    def split(self, df: DataFrame, batch_size: int) -> Iterator[IdRange]:
        """Yield consecutive subranges that each cover `batch_size` rows of `df`; the last may be smaller."""
        if self.rows <= batch_size:
            yield self
            return
        ids = with_batch_no(
            self.cut(df).select(self.id_column), self.id_column, batch_size
        )
        bounds = materialize(
            ids.groupBy("batch_no").agg(
                F.min(self.id_column), F.max(self.id_column), count("*")
            )
        )
        for first_batch in range(1, -(-self.rows // batch_size) + 1, SPANS_PER_FETCH):
            fetched = bounds.filter(
                col("batch_no").between(first_batch, first_batch + SPANS_PER_FETCH - 1)
            ).collect()
            yield from (
                IdRange(self.id_column, *batch[1:]) for batch in sorted(fetched)
            )

    def ids_after(self, last_id: int) -> Column:
        """Generate ids for another table by offsetting this range's ids to start after `last_id`.

        The new ids are unique, preserve arrival order without a sort, and are deterministic if a task is
        recomputed.
        """
        return col(self.id_column) + (last_id + 1 - (self.first_id or 0))


def with_batch_no(df: DataFrame, id_column: str, batch_size: int) -> DataFrame:
    """Add a 1-based `batch_no` for batches of `batch_size` rows in id order. Gaps in the ids do not shrink a batch."""
    batch_no = ceil(col("position") / batch_size)
    return (
        with_position(df, id_column).withColumn("batch_no", batch_no).drop("position")
    )


def with_batch_no_from_ranges(df: DataFrame, batches: Sequence[IdRange]) -> DataFrame:
    """Add `batch_no` from precomputed consecutive `batches`, using a binary search to avoid a shuffle."""
    last_ids = lit([batch.last_id for batch in batches]).cast("array<long>")
    numbered = df.withColumn("batch_no", lit(1))
    for bit in reversed(range((len(batches) - 1).bit_length())):
        exceeds_bound = col(batches[0].id_column) > try_element_at(
            last_ids, col("batch_no") + (2**bit - 1)
        )
        numbered = numbered.withColumn(
            "batch_no", col("batch_no") + when(exceeds_bound, 2**bit).otherwise(0)
        )
    return numbered
