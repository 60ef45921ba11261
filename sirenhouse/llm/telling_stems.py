"""Select word prefixes (stems) that distinguish positive texts (label 1) from negative texts (label 0).

The stems are used to propagate a document-level label to the sentences responsible for it.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    struct,
    substring,
)

from sirenhouse.llm.arrays import (
    offsets_to_row_indices,
    row_sums,
    chunk_text_batches,
    from_list_array,
)
from sirenhouse.llm.sentences import split_sentences

STEM_LENGTHS = range(3, 11)
# Minimum ratio of a stem's relative word frequency in positive texts to that in negative texts.
MIN_LIFT = 8
# Approximate number of words per recurring stem. Used as a multiple-testing correction: a selected stem must be more
# significant than the best of those stems would be by chance.
WORDS_PER_STEM = 10
# If the sample is too small for that threshold, a stem must instead reach this fraction of the best score.
MIN_FRACTION_OF_BEST = 0.6
# Maximum number of distinct matching words that one text can contribute to a stem's score.
WORDS_PER_TEXT = 2
CHUNK_BYTES = 2**20


def distinct_words(sample_df: DataFrame) -> DataFrame:
    """Return distinct (label, family, word) rows, treating texts with the same `family` and `label` as one text."""

    def extract_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches, CHUNK_BYTES):
            vocabulary, word_ids, word_offsets, sentence_offsets = split_sentences(
                chunk["text"]
            )
            pairs = np.unique(
                offsets_to_row_indices(word_offsets[sentence_offsets]) << 32 | word_ids
            )
            text_indices = pairs >> 32
            words = vocabulary.take(pairs & 0xFFFFFFFF)
            yield chunk.select(["label", "family"]).take(text_indices).append_column(
                "word", words
            )

    return sample_df.mapInArrow(
        extract_words, "label int, family long, word string"
    ).distinct()


def word_stems(word_col: str) -> Column:
    """Return a word's distinct prefixes. A trailing ">" distinguishes a whole word from a prefix of a longer one."""
    terminated_word = concat(word_col, lit(">"))
    return array_distinct(
        array(*(substring(terminated_word, 1, length) for length in STEM_LENGTHS))
    )


def has_stem(words: pa.Array, stems: list[str]) -> np.ndarray:
    prefixes = tuple(stems)
    return np.array(
        [f"{word}>".startswith(prefixes) for word in words.to_pylist()], bool
    )


def select_discriminative_stems(words_df: DataFrame) -> list[str]:
    """Greedily select stems from the `distinct_words` of a bounded sample. Return [] if either label is missing.

    Matches weigh more in texts not yet covered by a selected stem, so rarer stems are found after the common ones.
    Every stem with sufficient lift is a candidate. Spark computes the counts, and only nonzero counts are collected.
    """
    word_counts = (
        words_df.groupBy("label", "family").count().toArrow().sort_by("family")
    )
    positives = word_counts.filter(pc.field("label") == 1)
    positive_counts = np.asarray(positives["count"])
    total_words = np.asarray(word_counts["count"]).sum()
    if not 0 < positive_counts.sum() < total_words:
        return []
    base_rate = positive_counts.sum() / total_words

    stems_df = words_df.select(
        "label", "family", explode(word_stems("word")).alias("stem")
    )
    high_lift_df = (
        stems_df.groupBy("stem")
        .agg(F.sum("label").alias("hits"), F.sum(1 - col("label")).alias("misses"))
        .filter(
            (col("hits") > 2)
            & (
                col("hits")
                >= col("misses") * float(MIN_LIFT * base_rate / (1 - base_rate))
            )
        )
    )
    family_counts_df = (
        stems_df.filter("label = 1")
        .groupBy("stem", "family")
        .agg(count("*").cast("int").alias("count"))
    )
    stem_stats = (
        family_counts_df.join(high_lift_df.hint("merge"), "stem")
        .groupBy("stem", "hits", "misses")
        .agg(collect_list(struct("family", "count")).alias("found"))
        .select(
            "stem",
            "hits",
            "misses",
            F.length("stem").alias("length"),
            "found.family",
            "found.count",
        )
        .toArrow()
    )
    if not len(stem_stats):
        return []
    sort_keys = [
        ("hits", "descending"),
        ("misses", "ascending"),
        ("length", "descending"),
        ("stem", "ascending"),
    ]
    candidates = _StemCandidates(
        stem_stats.sort_by(sort_keys), np.asarray(positives["family"])
    )
    selected = []

    while True:
        hits, capped_hits, num_families = candidates.totals
        uncovered_rate = (
            max(positive_counts[candidates.unexplained].sum(), 1) / total_words
        )
        surprisal = -candidates.fresh * np.log(uncovered_rate) - (
            capped_hits - candidates.fresh
        ) * np.log(base_rate)
        precision = np.clip(
            hits / np.maximum(hits + candidates.misses, 1), 1e-9, 1 - 1e-9
        )
        precision_penalty = np.log(precision) + (1 - precision) / precision * np.log(
            (1 - precision) / (1 - base_rate)
        )
        scores = (surprisal + capped_hits * precision_penalty) * (num_families > 1)
        best_idx = scores.argmax()
        if not selected:
            min_score = max(
                min(
                    np.log(total_words / WORDS_PER_STEM),
                    MIN_FRACTION_OF_BEST * scores[best_idx],
                ),
                1,
            )
        if scores[best_idx] < min_score:
            return selected
        selected.append(candidates.take(best_idx))


class _StemCandidates:
    """A sparse matrix of matching word counts, with one row per stem and one column per positive family."""

    def __init__(self, stem_stats: pa.Table, families: np.ndarray):
        self._names = stem_stats["stem"].to_pylist()
        self._rows = {name: row for row, name in enumerate(self._names)}
        self._alphabetical = sorted(self._names)
        stem_families, self._offsets = from_list_array(stem_stats["family"])
        self._families = np.searchsorted(families, stem_families).astype(np.int32)
        self._hits = from_list_array(stem_stats["count"])[0].copy()
        self.misses = np.asarray(stem_stats["misses"]).copy()
        self.unexplained = np.ones(len(families), bool)
        # Per stem: total hits, capped hits and family count. `fresh` holds the capped hits in uncovered families.
        self.totals = self._totals(self._hits, self._offsets)
        self.fresh = self.totals[1].copy()

    def take(self, row: int) -> str:
        """Select and return a stem, subtracting its matches from its prefixes and zeroing its extensions' hits."""
        stem, families, hits = self._names[row], *self._entries(row)
        for prefix_row in (
            self._rows[stem[:length]]
            for length in range(len(stem))
            if stem[:length] in self._rows
        ):
            prefix_families, prefix_hits = self._entries(prefix_row)
            order = np.argsort(prefix_families)
            prefix_hits[
                order[np.searchsorted(prefix_families, families, sorter=order)]
            ] -= hits
            self.misses[prefix_row] -= self.misses[row]
            self._recount(prefix_row)
        end = bisect_right(self._alphabetical, stem, key=lambda name: name[: len(stem)])
        for extension_row in map(
            self._rows.get,
            self._alphabetical[bisect_left(self._alphabetical, stem) : end],
        ):
            self._entries(extension_row)[1][:] = 0
            self._recount(extension_row)
        if self.unexplained[families].any():
            self.unexplained[families] = False
            capped_hits = np.minimum(self._hits, WORDS_PER_TEXT)
            self.fresh = row_sums(
                capped_hits * self.unexplained[self._families], self._offsets
            )
        return stem

    def _entries(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        row_slice = slice(*self._offsets[row : row + 2])
        return self._families[row_slice], self._hits[row_slice]

    def _recount(self, row: int) -> None:
        families, hits = self._entries(row)
        self.totals[:, [row]] = self._totals(hits, np.array([0, len(hits)]))
        self.fresh[row] = np.minimum(hits, WORDS_PER_TEXT) @ self.unexplained[families]

    @staticmethod
    def _totals(hits: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.array(
            [
                row_sums(values, offsets)
                for values in (hits, np.minimum(hits, WORDS_PER_TEXT), np.sign(hits))
            ]
        )
