"""Configuration options for a load."""

from __future__ import annotations

from dataclasses import dataclass


class ConflictingOptionsError(ValueError):
    """Raised when both `silver_only` and `gold_only` are set."""


@dataclass(frozen=True)
class LoadOptions:
    """Controls which steps run and how. By default, silver and then gold load incrementally."""

    silver_only: bool = False
    gold_only: bool = False
    # Rebuild the tables of the selected steps instead of loading incrementally.
    full_refresh: bool = False
    with_summary: bool = True

    # Silver splits its increment into batches in id order and commits each with its bookmark, so an interrupted load
    # resumes after the last committed batch. The default size keeps a cluster fully utilized; smaller batches are
    # computed together and then committed one by one. Several batches can also share a commit, e.g. when
    # `keep_batch_repeats` requires small batches, without changing the result.
    batch_size: int = 10_000_000
    batches_per_commit: int = 1

    # Standardize symptoms when publishing, using the stored mapping (see `models.symptoms`).
    conform_symptoms: bool = False

    # Compatibility options for a warehouse migrated from a legacy database: match dimension members ignoring
    # case and trailing spaces, and keep duplicates of a new record that arrive in the same batch.
    ignore_case: bool = False
    keep_batch_repeats: bool = False

    # Maximum attempts per step on transient failures, with exponential backoff (the wait doubles each time).
    attempts: int = 3
    first_wait_secs: float = 5.0

    def __post_init__(self) -> None:
        if self.silver_only and self.gold_only:
            raise ConflictingOptionsError(
                "silver-only and gold-only exclude each other"
            )
        if min(self.batch_size, self.batches_per_commit, self.attempts) < 1:
            raise ValueError(
                "batch size, batches per commit and attempts must be positive"
            )


DEFAULT_OPTIONS = LoadOptions()
