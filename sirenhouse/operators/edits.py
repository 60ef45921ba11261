"""Fuzzy matching within edit distance 1, without pairwise comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    left,
    length,
    lit,
    md5,
    sequence,
    shiftright,
    struct,
    substr,
    unhex,
)


def nearest_within_one_edit(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Match each distinct `text` to the highest-weighted of the `candidates` (text, weight) within edit distance 1.

    Returns (text, match, match_weight), with ties going to the candidate that sorts first. An edit inserts, deletes
    or replaces one code point. Two texts are within one edit if and only if they share a pattern: the prefix and
    suffix around a position where each has at most one character. A pattern is shared by at most one text per
    possible character, so the join has no hot key.
    """
    sort_key = struct((-col("weight")).alias("lightness"), "text")
    best_by_pattern = (
        _patterns(candidates).groupBy("pattern").agg(F.min(sort_key).alias("best"))
    )
    max_length = candidates.select(F.max(length("text"))).scalar()
    eligible = texts.select("text").filter(length("text") <= max_length + 1)
    matches = (
        _patterns(eligible)
        .join(best_by_pattern.hint("merge"), "pattern")
        .groupBy("text")
        .agg(F.min("best").alias("best"))
    )
    return matches.select(
        "text",
        col("best.text").alias("match"),
        (-col("best.lightness")).alias("match_weight"),
    )


def _patterns(texts: DataFrame) -> DataFrame:
    # Even positions fall between characters; odd positions fall on a character.
    positions = texts.withColumn("place", explode(sequence(lit(0), 2 * length("text"))))
    prefix_length = shiftright("place", 1)
    prefix = left("text", prefix_length)
    suffix = substr("text", shiftright(col("place") + 1, 1) + 1)
    return positions.withColumn(
        "pattern", unhex(md5(concat_ws(":", prefix_length, prefix, suffix)))
    ).drop("place")
