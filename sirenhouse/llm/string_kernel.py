"""Gap-weighted subsequence kernel for words (Lodhi et al., "Text Classification using String Kernels", 2002).

Two words are similar if they share many short character subsequences. Gaps only reduce a subsequence's weight, so a
word remains similar to spelling variants with inserted or repeated letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sirenhouse.llm.arrays import (
    splitmix64,
    concat_ranges,
    row_sums,
    runs,
    slice_by_size,
)

SUBSEQUENCE_LENGTH = 4
MAX_SKIPS = 2
DECAY = 0.7
# A power of the normalised kernel is still a valid kernel, and suppresses weak similarity between unrelated words.
POWER = 2
# Number of characters compared per batch, small enough to fit in the CPU cache.
GROUP_CHARACTERS = 2**13

_PATTERNS = [
    (0, *rest)
    for rest in combinations(
        range(1, SUBSEQUENCE_LENGTH + MAX_SKIPS), SUBSEQUENCE_LENGTH - 1
    )
]
# Sort key layout, from high to low bits: word index, subsequence hash, skip count (2 bits).
_WORD_SHIFT = np.uint64(50)
_HASH_MASK = np.uint64(2**50 - 4)


class Landmarks:
    """A fixed set of reference words with an inverted subsequence index for computing kernel values."""

    def __init__(self, words: list[str]):
        self.words = words
        word_indices, hashes, weights = _subsequence_vectors(
            pa.array(words, pa.string())
        )
        order = np.argsort(hashes, kind="stable")
        self._bounds = runs(hashes[order])
        self._hashes = pa.array(hashes[order[self._bounds[:-1]]])
        self._owners = word_indices[order]
        self._weights = weights[order]

    def kernel(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield the kernel matrix of `words` by landmarks in row batches. A word's self-similarity is 1."""
        for batch_slice in slice_by_size(
            np.asarray(pc.utf8_length(words)) + 2, GROUP_CHARACTERS
        ):
            word_indices, hashes, weights = _subsequence_vectors(words[batch_slice])
            hash_indices = np.asarray(pc.index_in(hashes, self._hashes).fill_null(-1))
            matched = np.flatnonzero(hash_indices >= 0)
            starts = self._bounds[hash_indices[matched]]
            counts = self._bounds[hash_indices[matched] + 1] - starts
            postings = concat_ranges(starts, counts)
            flat_indices = (
                np.repeat(word_indices[matched] * len(self.words), counts)
                + self._owners[postings]
            )
            products = np.repeat(weights[matched], counts) * self._weights[postings]
            shape = (batch_slice.stop - batch_slice.start, len(self.words))
            yield np.bincount(flat_indices, products, shape[0] * shape[1]).reshape(
                shape
            ) ** POWER

    def matrix(self, words: pa.Array) -> np.ndarray:
        return np.concatenate([np.zeros((0, len(self.words))), *self.kernel(words)])


def _subsequence_vectors(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode `words` with boundary markers as sparse unit vectors: (word indices, subsequence hashes, weights)."""
    code_points = np.frombuffer(
        "".join(f"<{word}>" for word in words.to_pylist()).encode("utf-32-le"),
        np.uint32,
    )
    word_indices = np.repeat(
        np.arange(len(words), dtype=np.uint64) << _WORD_SHIFT,
        np.asarray(pc.utf8_length(words)) + 2,
    )
    hashes_by_position = [
        splitmix64(code_points + (pos << 24)) & _HASH_MASK
        for pos in range(SUBSEQUENCE_LENGTH)
    ]

    keys = []
    for pattern in _PATTERNS:
        count = max(len(code_points) - pattern[-1], 0)
        key = word_indices[:count] | np.uint64(pattern[-1] - SUBSEQUENCE_LENGTH + 1)
        for hashes, offset in zip(hashes_by_position, pattern):
            key ^= hashes[offset : offset + count]
        keys.append(key[word_indices[:count] == word_indices[pattern[-1] :]])
    keys = np.sort(np.concatenate(keys))

    group_offsets = runs(keys >> np.uint64(2))
    decays = (DECAY ** np.arange(4)).take((keys & np.uint64(3)).view(np.int64))
    weights = np.diff(np.append(0, np.cumsum(decays))[group_offsets])
    keys = keys[group_offsets[:-1]]
    word_indices = (keys >> _WORD_SHIFT).view(np.int64)
    offsets = np.searchsorted(word_indices, np.arange(len(words) + 1))
    return (
        word_indices,
        keys & _HASH_MASK,
        weights / np.repeat(np.sqrt(row_sums(weights**2, offsets)), np.diff(offsets)),
    )
