"""Sentence and word tokenization that rejoins words obfuscated with separators to evade content filters."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sirenhouse.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    pack_binary,
    concat_ranges,
    runs,
    slice_texts,
    unpack_binary,
)
from sirenhouse.llm.text import LETTER, SPACE, byte_classes, class_runs

# Longer sentences and words, as in text without punctuation or separators, are split at these limits.
MAX_SENTENCE_WORDS = 32
MAX_WORD_BYTES = 64
# A run of letters next to a digit or symbol is treated as a word fragment if it is at most this many bytes long.
MAX_FRAGMENT_BYTES = 3
SCAN_BYTES = 2**20


class Sentences(NamedTuple):
    """The distinct words of each sentence as indices into `vocabulary`, with offsets grouping sentences by text."""

    vocabulary: pa.Array
    words: np.ndarray
    word_offsets: np.ndarray
    sentence_offsets: np.ndarray


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts into sentences of words, where a word is a lowercased run of letters.

    Obfuscated spellings such as "i d i o t", "i.d.i.o.t", "id-iot" and "idi0ot" all normalize to the same word.
    """
    parts = [_split(texts[rows]) for rows in slice_texts(texts, SCAN_BYTES)]
    merged = pa.concat_arrays([part.vocabulary for part in parts]).dictionary_encode()
    id_maps = np.split(
        np.asarray(merged.indices),
        lengths_to_offsets([len(part.vocabulary) for part in parts])[1:-1],
    )
    return Sentences(
        merged.dictionary,
        np.concatenate(
            [id_map.take(part.words) for id_map, part in zip(id_maps, parts)]
        ),
        lengths_to_offsets(
            np.concatenate([np.diff(part.word_offsets) for part in parts])
        ),
        lengths_to_offsets(
            np.concatenate([np.diff(part.sentence_offsets) for part in parts])
        ),
    )


def _split(texts: pa.Array) -> Sentences:
    data, text_offsets = unpack_binary(pc.utf8_lower(texts))
    classes = byte_classes(data)
    starts, ends = class_runs(classes == LETTER, text_offsets)
    run_lengths = ends - starts
    gap_lengths = starts[1:] - ends[:-1]
    first_runs = np.searchsorted(starts, text_offsets)

    has_space = (classes[ends[:-1]] == SPACE) | (classes[starts[1:] - 1] == SPACE)
    both_single_letters = np.maximum(run_lengths[:-1], run_lengths[1:]) == 1
    is_fragment = ~has_space & (
        np.minimum(run_lengths[:-1], run_lengths[1:]) <= MAX_FRAGMENT_BYTES
    )
    is_word_start = np.ones(len(starts) + 1, bool)
    is_word_start[1:-1] = (gap_lengths > MAX_FRAGMENT_BYTES) | ~(
        both_single_letters | is_fragment
    )
    is_word_start[first_runs] = True
    # The run and word offsets below index into `letters`, which excludes all non-letter bytes.
    letters = data[classes == LETTER]
    run_offsets = lengths_to_offsets(run_lengths)
    word_offsets = _split_long_rows(MAX_WORD_BYTES, run_offsets[is_word_start])
    while (
        is_continuation_byte := np.append(letters[word_offsets[:-1]] >> 6 == 2, False)
    ).any():
        word_offsets -= is_continuation_byte
    words = pack_binary(letters, word_offsets).view(pa.string()).dictionary_encode()

    terminators = np.flatnonzero(
        (data == ord("."))
        | (data == ord("!"))
        | (data == ord("?"))
        | (data == ord("\n"))
    )
    next_runs = np.searchsorted(starts, terminators)
    sentence_start_runs = np.sort(
        np.concatenate([first_runs, next_runs[is_word_start[next_runs]]])
    )
    sentence_bounds = _split_long_rows(
        MAX_SENTENCE_WORDS,
        np.searchsorted(word_offsets, run_offsets[sentence_start_runs]),
    )
    first_words = np.searchsorted(word_offsets, run_offsets[first_runs])

    pairs = np.sort(
        offsets_to_row_indices(sentence_bounds) << 32 | np.asarray(words.indices)
    )
    pairs = pairs[runs(pairs)[:-1]]
    return Sentences(
        words.dictionary,
        pairs.astype(np.int32),
        runs(pairs >> 32),
        np.searchsorted(sentence_bounds, first_words),
    )


def _split_long_rows(max_length: int, offsets: np.ndarray) -> np.ndarray:
    """Return `offsets` with empty rows dropped and rows longer than `max_length` split into chunks."""
    chunk_counts = -(-np.diff(offsets) // max_length)
    return np.append(
        np.repeat(offsets[:-1], chunk_counts)
        + concat_ranges(0, chunk_counts) * max_length,
        offsets[-1],
    )
