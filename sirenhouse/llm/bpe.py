"""Byte-level BPE encoding and decoding using batched merge rounds.

Each task pre-tokenizes a chunk of texts into words and flattens the symbols of the distinct words into one array.
In each round every word merges its lowest-ranked pair; ranks come from a binary search over the sorted pair keys.
No shuffle is needed. The token ids match those produced by the tokenizers library for the same tokenizer file.
"""

from __future__ import annotations

import json
import os
import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce
from tokenizers.pre_tokenizers import ByteLevel

from sirenhouse.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    runs,
    slice_by_size,
    from_list_array,
    unpack_binary,
)
from sirenhouse.llm.text import (
    LETTER,
    NUMBER,
    OTHER,
    SPACE,
    byte_classes,
    apply_text_udf,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
CHUNK_BYTES = 4 * 2**20
# Symbols per merge batch. Small enough to stay in the CPU cache.
MERGE_BYTES = 2**17
# Contraction suffixes, each of which forms a separate word together with its leading apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

NO_MERGE = np.iinfo(np.int32).max
STALE = GONE = -1


class BytePairCodec:
    """Byte-level BPE codec loaded from a tokenizer file, by default DEFAULT_TOKENIZER in $TOKENIZER_DIR.

    The file is read once, on the driver. Its vocabulary and merge tables, about 1 MB for 50,000 ids, are
    serialized with the tasks.
    """

    def __init__(self, path: str | Path | None = None):
        path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        spec = json.loads(path.read_text(encoding="utf-8"))
        _require_plain_byte_level(spec)
        vocabulary = spec["model"]["vocab"]
        byte_to_char = _bytes_to_unicode()
        self.added = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        self.size = 1 + max(*vocabulary.values(), *self.added.values())

        char_to_byte = {char: byte for byte, char in enumerate(byte_to_char)}
        id_to_bytes = {token_id: content for content, token_id in self.added.items()}
        for token_text, token_id in vocabulary.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = bytes(map(char_to_byte.get, token_text))
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(self.size + 1)],
            pa.binary(),
        )
        self._byte_ids = np.array([vocabulary[char] for char in byte_to_char], np.int32)
        # Byte pairs that are adjacent in at least one token. No merge can span any other pair.
        byte_bigrams = {
            pair
            for token_bytes in id_to_bytes.values()
            for pair in pairwise(token_bytes)
        }
        self._may_join = np.zeros(2**16, bool)
        self._may_join[[left << 8 | right for left, right in byte_bigrams]] = True

        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        self._merged_ids = np.array(
            [vocabulary[left + right] for left, right in pairs], np.int32
        )
        keys = np.array(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in pairs]
            + [2**63 - 1]
        )
        self._key_ranks = np.argsort(keys).astype(np.int32)
        self._pair_keys = keys[self._key_ranks]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all `texts` as one flat array, along with each text's offsets into it."""
        data, text_offsets = unpack_binary(texts)
        word_offsets = _word_bounds(
            data, text_offsets, self._added_spans(texts, text_offsets)
        )
        words = pack_binary(data, word_offsets).dictionary_encode()
        distinct_words = words.dictionary
        chunks = slice_by_size(
            np.asarray(pc.binary_length(distinct_words)), MERGE_BYTES
        )
        encoded = pa.chunked_array(
            [self._encode_words(distinct_words[chunk]) for chunk in chunks], pa.binary()
        )
        ids, id_offsets = unpack_binary(
            encoded.combine_chunks().take(words.indices), np.int32
        )
        return ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each row of ids to text. Unknown ids are skipped; invalid UTF-8 becomes replacement characters."""
        data, byte_offsets = unpack_binary(
            self._spellings.take(
                np.where((ids >= 0) & (ids < self.size), ids, self.size)
            )
        )
        return pa.array(
            [
                text.decode(errors="replace")
                for text in pack_binary(data, byte_offsets[offsets]).to_pylist()
            ],
            pa.string(),
        )

    def _added_spans(self, texts: pa.Array, text_offsets: np.ndarray) -> np.ndarray:
        """Return the start and end byte offsets of each added token, such as the end-of-text token, in `texts`."""
        spans = []
        if self.added:
            pattern = re.compile(
                b"|".join(map(re.escape, sorted(self.added, key=len, reverse=True)))
            )
            for text, start in zip(texts, text_offsets):
                spans += [
                    (start + match.start(), start + match.end())
                    for match in pattern.finditer(text.as_buffer())
                ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, word_offsets = unpack_binary(words)
        # Terminate each word with an out-of-vocabulary sentinel that never merges. Sentinels also split words at byte
        # pairs that no token spans, so a very long word needs only as many merge rounds as its longest segment.
        is_segment_end = np.append(
            ~self._may_join.take(data[:-1].astype(np.uint16) << 8 | data[1:]), True
        )
        is_segment_end[word_offsets[1:] - 1] = True
        split_points = np.flatnonzero(is_segment_end) + 1
        ids = self._merge(np.insert(self._byte_ids[data], split_points, self.size))
        word_starts = word_offsets + np.searchsorted(
            split_points, word_offsets, "right"
        )
        for word_index in np.flatnonzero(
            pc.is_in(words, pa.array(list(self.added), pa.binary()))
        ):
            ids[word_starts[word_index] : word_starts[word_index + 1] - 1] = GONE
            ids[word_starts[word_index]] = self.added[words[word_index].as_py()]
        is_token = (ids != GONE) & (ids != self.size)
        return pack_binary(ids[is_token], lengths_to_offsets(is_token)[word_starts])

    def _merge(self, symbols: np.ndarray) -> np.ndarray:
        """Apply merges until none remain. Return each token id at its first byte's position, and GONE at the rest."""
        ids = symbols.copy()
        positions = np.arange(len(symbols), dtype=np.int32)
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while len(symbols):
            word_offsets = np.concatenate(
                [[0], np.flatnonzero(symbols == self.size) + 1]
            )
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_offsets[:-1]), np.diff(word_offsets)
            )
            is_active = min_ranks != NO_MERGE
            pair_starts = _drop_overlapping_pairs(
                np.flatnonzero((ranks == min_ranks) & is_active)
            )

            ids[positions[pair_starts]] = symbols[pair_starts] = self._merged_ids[
                ranks[pair_starts]
            ]
            ids[positions[pair_starts + 1]] = GONE
            ranks[pair_starts] = STALE
            is_active[pair_starts + 1] = False
            active_indices = np.flatnonzero(is_active)
            symbols = symbols.take(active_indices)
            positions = positions.take(active_indices)
            ranks = ranks.take(active_indices)

            merged_indices = np.flatnonzero(ranks == STALE)
            stale_indices = np.concatenate([merged_indices - 1, merged_indices])
            ranks[stale_indices] = self._ranks(
                symbols[stale_indices], symbols[stale_indices + 1]
            )
        return ids

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, looking up each distinct pair only once."""
        pairs = pa.array(left.astype(np.int64) << 32 | right).dictionary_encode()
        keys = np.asarray(pairs.dictionary)
        key_indices = np.searchsorted(self._pair_keys, keys)
        ranks = np.where(
            self._pair_keys[key_indices] == keys, self._key_ranks[key_indices], NO_MERGE
        )
        return ranks.take(np.asarray(pairs.indices))


def encode(
    df: DataFrame,
    codec: BytePairCodec,
    text_column: str = "text",
    output_column: str = "ids",
) -> DataFrame:
    """Add the token ids of each full text as `output_column`, replacing any existing column of that name.

    A null or empty text has no ids. No special tokens are inserted, but any that appear in the text are encoded
    to their ids. All rows and other columns are preserved.
    """
    ids = apply_text_udf(
        lambda texts: to_list_array(*codec.encode(texts)),
        "array<int>",
        text_column,
        CHUNK_BYTES,
    )
    return df.withColumn(output_column, ids)


def decode(
    df: DataFrame,
    codec: BytePairCodec,
    ids_column: str = "ids",
    output_column: str = "decoded",
) -> DataFrame:
    """Add the decoded text of each token id array as `output_column`, replacing any existing column of that name.

    Special tokens are included. A null array decodes to an empty string, and null or unknown ids are skipped.
    """

    def decode_batch(column: pa.Array) -> pa.Array:
        chunks = slice_by_size(
            np.asarray(pc.list_value_length(column)), CHUNK_BYTES // 8
        )
        return pa.concat_arrays([decode_chunk(column[chunk]) for chunk in chunks])

    def decode_chunk(column: pa.Array) -> pa.Array:
        return codec.decode(
            np.asarray(column.flatten().fill_null(GONE)), from_list_array(column)[1]
        )

    return df.withColumn(
        output_column,
        arrow_udf(decode_batch, "string")(
            coalesce(ids_column, array().cast("array<int>"))
        ),
    )


def encode_and_decode(
    df: DataFrame, codec: BytePairCodec, text_column: str = "text"
) -> DataFrame:
    """Add `ids` and `decoded` like `encode` followed by `decode`, but with one Python process per task, not two."""

    def round_trip(texts: pa.Array) -> pa.Array:
        encoded = codec.encode(texts)
        return pa.StructArray.from_arrays(
            [to_list_array(*encoded), codec.decode(*encoded)], ["ids", "decoded"]
        )

    result = apply_text_udf(
        round_trip, "struct<ids: array<int>, decoded: string>", text_column, CHUNK_BYTES
    )
    return df.withColumns({"ids": result["ids"], "decoded": result["decoded"]})


def _word_bounds(
    data: np.ndarray, text_offsets: np.ndarray, added_spans: np.ndarray
) -> np.ndarray:
    """Pre-tokenize texts into words and return their offsets. Merges never cross a word boundary.

    A word is a run of letters, of numbers or of other symbols, with an optional leading space; or whitespace;
    or a contraction; or an added token, which is a hard boundary for all other rules.
    """
    classes = byte_classes(data, _tokenizer_class)
    is_hard_boundary = np.zeros(len(data) + 1, bool)
    is_hard_boundary[text_offsets] = is_hard_boundary[added_spans] = True
    is_boundary = is_hard_boundary.copy()
    is_boundary[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word, and attach it to that word if it is an ASCII space.
    is_last_space = (
        (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_hard_boundary[1:-1]
    )
    is_boundary[1:-1] &= ~(is_last_space & (data[:-1] == ord(" ")))
    is_boundary[:-2] |= is_last_space & (data[:-1] < 0x80)
    multibyte_ends = np.flatnonzero(is_last_space & (data[:-1] >= 0x80))
    is_boundary[
        np.where(
            data[multibyte_ends - 1] >= 0xC0, multibyte_ends - 1, multibyte_ends - 2
        )
    ] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True

    is_boundary[
        concat_ranges(added_spans[:, 0] + 1, added_spans[:, 1] - added_spans[:, 0] - 1)
    ] = False
    return np.flatnonzero(is_boundary)


def _tokenizer_class(character: str) -> int:
    """Classify a character using the tokenizers library, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for probe_char, char_class in (("a", LETTER), ("1", NUMBER), ("!", OTHER)):
        if len(pre_tokenizer.pre_tokenize_str(probe_char + character)) == 1:
            return char_class
    return SPACE


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in "aaaa"), starting from the left."""
    overlap_indices = np.flatnonzero(np.diff(pair_starts) == 1) + 1
    position_in_run = concat_ranges(
        0, np.diff(runs(overlap_indices - np.arange(len(overlap_indices))))
    )
    return np.delete(pair_starts, overlap_indices[position_in_run % 2 == 0])


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else the next unused code point from U+0100."""
    invisible_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return [
        chr(256 + invisible_bytes.index(byte) if byte in invisible_bytes else byte)
        for byte in range(256)
    ]


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
