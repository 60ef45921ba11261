"""Compare BPE encoding and decoding with the tokenizers library. Edge-case texts are synthetic."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, unhex

from sirenhouse.llm.arrays import to_list_array
from sirenhouse.llm.bpe import BytePairCodec, decode, encode, encode_and_decode
from tests.building import collect_sorted
from tests.llm.building import make_documents_df, edge_case_rows, table

# Fragments that exercise the pre-tokenization rules.
FRAGMENTS = [
    *(
        "'",
        "s",
        "t",
        "re",
        "ll",
        "l",
        "d",
        "S",
        "a",
        "aaaa",
        "é",
        "中",
        "1",
        "²",
        "!",
        "\0",
        "\N{AMBULANCE}",
    ),
    *(
        " ",
        " ",
        "\n",
        "\t",
        "\x1c",
        "\x85",
        "\N{NO-BREAK SPACE}",
        "\N{EM SPACE}",
        "\N{COMBINING ACUTE ACCENT}",
    ),
    *("<|endoftext|>", "<|endof", "text|>"),
]


def assert_same_ids(codec, tokenizer, texts):
    encoded = codec.encode(pa.array(texts))
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert to_list_array(*encoded).to_pylist() == expected
    assert codec.decode(*encoded).to_pylist() == texts


def test_encodes_random_mix_of_whitespace_contractions_and_special_tokens(
    codec, tokenizer
):
    rng = random.Random(1)
    assert_same_ids(
        codec,
        tokenizer,
        ["".join(rng.choices(FRAGMENTS, k=rng.randrange(10))) for _ in range(20_000)],
    )


def test_encodes_characters_across_unicode_range(codec, tokenizer):
    characters = [
        chr(code_point) for code_point in [*range(0x3100), *range(0xE000, 0x110000, 97)]
    ]
    assert_same_ids(
        codec,
        tokenizer,
        [f"a{character}s 1{character}'s {character}!" for character in characters],
    )


def test_encodes_very_long_words(codec, tokenizer):
    random_word = "".join(
        random.Random(2).choices("abcdefghijklmnopqrstuvwxyz", k=20_000)
    )
    assert_same_ids(
        codec,
        tokenizer,
        ["a" * 300_001, " " * 5000 + "x", "-=" * 9000, random_word, ""],
    )


def test_decoding_arbitrary_ids_matches_reference_tokenizer(codec, tokenizer):
    ids = np.random.default_rng(3).choice(
        [*range(90, 260), 8582, 47249, 50256, 60_000], (2000, 5)
    )
    decoded = codec.decode(ids.ravel(), np.arange(0, ids.size + 1, 5))
    assert decoded.to_pylist() == tokenizer.decode_batch(
        ids.tolist(), skip_special_tokens=False
    )


def test_round_trip_preserves_text_and_extra_columns(spark, codec, tokenizer):
    rows = decode(
        encode(make_documents_df(spark, edge_case_rows()), codec), codec
    ).collect()
    assert len(rows) == len(edge_case_rows())
    assert (
        encode_and_decode(make_documents_df(spark, edge_case_rows()), codec).collect()
        == rows
    )
    for row in rows:
        assert (row.ids, row.decoded, row.score) == (
            tokenizer.encode(row.text or "").ids,
            row.text or "",
            "extra",
        )
    assert decode(encode(make_documents_df(spark, []), codec), codec).collect() == []


def test_skips_null_ids_and_replaces_invalid_utf8(spark, codec):
    ids_df = table(
        spark, [(None,), ([],), ([64, None, -7, 65],)], ids=pa.list_(pa.int64())
    )
    assert collect_sorted(decode(ids_df, codec), "decoded") == [("",), ("",), ("ab",)]
    invalid_utf8_df = spark.range(1).select(
        unhex(lit("61FF62")).cast("string").alias("text")
    )
    assert decode(encode(invalid_utf8_df, codec), codec).select("decoded").first() == (
        "a\N{REPLACEMENT CHARACTER}b",
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
