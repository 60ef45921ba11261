"""Map free-text and misspelled symptoms to a standard vocabulary of bounded size."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    count,
    explode,
    flatten,
    isnotnull,
    isnull,
    lit,
    lower,
    md5,
    min_by,
    nullif,
    overlay,
    posexplode,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    trim,
    upper,
    when,
)

from sirenhouse.operators.edits import nearest_within_one_edit
from sirenhouse.operators.frames import count_by, union_all
from sirenhouse.operators.joins import join_lookup
from sirenhouse.scratch import materialize, materialize_observed
from sirenhouse.sources.warehouse import Warehouse
from sirenhouse.tables import CLEAN, DIM_SYMPTOM, SYMPTOM_MAPPING

# Minimum fraction of all mentions for a standard symptom. This bounds the vocabulary regardless of data volume.
MIN_STANDARD_FRACTION = 0.0001
MIN_MENTIONS = 3
# Even a frequent spelling is a typo if another one within one edit has at least this many times its mentions.
TYPO_RATIO = 5
# In shorter words, a single edit is more likely to produce a different word than a typo.
MIN_TYPO_LENGTH = 5

# Location and duration qualifiers in free text, which are not part of the symptom.
QUALIFIER_PATTERN = r"\b(left|right|upper|lower) | (for|since) \d.*"
# A negated span, up to the next comma, period or "but".
NEGATION_PATTERN = (
    r"(?i)\b(no|not|denies|denied|denying|without|negative for)\b.*?([,.]|\bbut\b|$)"
)

# Match methods in descending order of confidence. PROPOSED yields a symptom that is not in the dimension yet.
MATCH_METHODS = ("SPELLING", "TYPO", "PHRASE", "PROPOSED")
OTHER = "Other"


def symptom_text_conformance(spark: SparkSession, location: str) -> DataFrame:
    """Map every symptom text in the clean table and the dimension to a standard symptom.

    Returns `primary_symptom`, its `encounters`, the `standard_symptom`, and the match `method`: STANDARD for a
    standard symptom itself, SPELLING where only case, spacing or punctuation differ, TYPO for a single edit,
    PHRASE for free text that contains a standard symptom, PROPOSED for free text whose base term is frequent
    enough to become one, and OTHER for the rest. Negated text is not matched. The mapping is stored, and a load
    with `conform_symptoms` applies it when publishing, which stops the dimension from growing.
    """
    warehouse = Warehouse.sandbox(spark, location, (CLEAN, DIM_SYMPTOM))
    store_symptom_mapping(warehouse)
    return warehouse.read(SYMPTOM_MAPPING)


def store_symptom_mapping(warehouse: Warehouse) -> None:
    """Rebuild the symptom mapping from the full clean table and dimension, overwriting any previous mapping."""
    mapping = conform_symptoms(warehouse.read(CLEAN), warehouse.read(DIM_SYMPTOM))
    warehouse.commit(warehouse.stage_replace(SYMPTOM_MAPPING, mapping))


def with_standard_symptoms(warehouse: Warehouse, clean: DataFrame) -> DataFrame:
    """Replace each symptom with its standard form. Unmapped texts are matched against the stored vocabulary."""
    if not warehouse.pieces(SYMPTOM_MAPPING):
        raise ValueError("no symptom mapping is stored yet; see store_symptom_mapping")
    mapping = warehouse.read(SYMPTOM_MAPPING)
    standards = materialize(
        mapping.filter(col("method") != "OTHER")
        .groupBy(_normalize_text("standard_symptom").alias("text"))
        .agg(
            F.sum("encounters").alias("weight"),
            F.min("standard_symptom").alias("standard"),
        )
    )
    texts = materialize(
        clean.groupBy("primary_symptom")
        .agg(count("*").alias("mentions"), md5("primary_symptom").alias("text_id"))
        .filter(col("primary_symptom") != "")
        .join(mapping, "primary_symptom", "left")
    )
    matches = _find_best_matches(
        texts.filter(isnull("standard_symptom")), standards, needed=math.inf
    )
    standard = coalesce("standard_symptom", "match.standard", lit(OTHER)).alias(
        "standard"
    )
    mapped = materialize(
        texts.join(matches, "text_id", "left").select("primary_symptom", standard)
    )
    conformed = join_lookup(clean, mapped, ["primary_symptom"], spread_by=["silver_id"])
    return conformed.withColumn("primary_symptom", col("standard")).drop("standard")


def conform_symptoms(clean: DataFrame, dimension: DataFrame) -> DataFrame:
    """Build the symptom mapping from the given clean rows and dimension. See `symptom_text_conformance`."""
    texts, metrics = materialize_observed(
        count_by("primary_symptom", encounters=clean, members=dimension)
        .filter(col("primary_symptom") != "")
        .withColumns(
            {
                "mentions": col("encounters") + col("members"),
                "text_id": md5("primary_symptom"),
            }
        ),
        mentions=F.sum("mentions"),
    )
    min_mentions = max(
        MIN_MENTIONS, math.ceil(MIN_STANDARD_FRACTION * (metrics["mentions"] or 0))
    )
    standards = materialize(_standard_symptoms(texts, min_mentions))

    best_matches = _find_best_matches(texts, standards, min_mentions)
    is_standard = col("match.standard") == col("primary_symptom")
    return texts.join(best_matches, "text_id", "left").select(
        "primary_symptom",
        "encounters",
        coalesce("match.standard", lit(OTHER)).alias("standard_symptom"),
        coalesce(when(is_standard, "STANDARD"), "match.method", lit("OTHER")).alias(
            "method"
        ),
    )


def _find_best_matches(
    texts: DataFrame, standards: DataFrame, needed: float
) -> DataFrame:
    """Return the best `match` per text_id, if any. If a text lists several complaints, use the first that matches."""
    exploded = texts.select(
        "text_id",
        "mentions",
        posexplode(split("primary_symptom", ";")).alias("place", "text"),
    )
    # Keep a fully negated clause, since it may be a standard entry itself, such as "No complaint".
    non_negated_text = nullif(
        _normalize_text(regexp_replace("text", NEGATION_PATTERN, " ")), lit("")
    )
    clauses = materialize(
        exploded.withColumn("text", coalesce(non_negated_text, _normalize_text("text")))
    )
    first_clause_mentions = F.sum(when(col("place") == 0, col("mentions")).otherwise(0))
    phrases = materialize(
        clauses.groupBy("text").agg(first_clause_mentions.alias("mentions"))
    )
    matches = materialize(_match_standard_symptoms(phrases, standards, needed))

    spelling_match = struct(
        lit(0).alias("doubt"), lit(MATCH_METHODS[0]).alias("method"), "standard"
    ).alias("match")
    full_texts = texts.select(
        "text_id",
        _normalize_text("primary_symptom").alias("text"),
        lit(-1).alias("place"),
    )
    candidates = [
        join_lookup(
            full_texts,
            standards.select("text", spelling_match),
            ["text"],
            spread_by=["text_id"],
            how="inner",
        ),
        join_lookup(clauses, matches, ["text"], spread_by=["text_id"], how="inner"),
    ]
    return (
        union_all(candidates)
        .groupBy("text_id")
        .agg(min_by("match", "place").alias("match"))
    )


def _normalize_text(text: Column | str) -> Column:
    """Lowercase the text, collapse non-alphanumeric characters to single spaces, and trim."""
    return trim(regexp_replace(lower(text), r"[^\p{L}\p{N}]+", " "))


def _standard_symptoms(texts: DataFrame, needed: int) -> DataFrame:
    """Return the dimension's frequent symptoms in their most common spelling, excluding free text and typos."""
    sort_key = when(col("members") > 0, struct(-col("mentions"), "primary_symptom"))
    normalized = (
        texts.filter(~col("primary_symptom").rlike("[0-9;]"))
        .groupBy(_normalize_text("primary_symptom").alias("text"))
        .agg(
            F.sum("mentions").alias("weight"),
            min_by("primary_symptom", sort_key).alias("standard"),
        )
    )
    frequent = materialize(
        normalized.filter(
            (col("weight") >= needed) & isnotnull("standard") & (col("text") != "")
        )
    )
    is_typo = (F.length("match") >= MIN_TYPO_LENGTH) & (
        col("match_weight") >= TYPO_RATIO * col("weight")
    )
    return (
        frequent.join(nearest_within_one_edit(frequent, frequent), "text")
        .filter(~is_typo)
        .select(*frequent.columns)
    )


def _match_standard_symptoms(
    phrases: DataFrame, standards: DataFrame, needed: float
) -> DataFrame:
    """Return the highest-confidence `match` (method and standard symptom) for each distinct phrase that has one."""
    standard_names = standards.select(col("text").alias("match"), "standard")

    def join_standards(candidates: DataFrame) -> DataFrame:
        return join_lookup(
            candidates.select("text", "match"),
            standard_names,
            ["match"],
            spread_by=["text"],
            how="inner",
        )

    non_negated = phrases.filter(~col("text").rlike(NEGATION_PATTERN))
    matches_by_method = {
        "SPELLING": join_standards(phrases.withColumn("match", col("text"))),
        "TYPO": join_standards(
            nearest_within_one_edit(
                phrases, standards.filter(F.length("text") >= MIN_TYPO_LENGTH)
            )
        ),
        "PHRASE": join_standards(_phrase_ngrams(non_negated, standards)),
        "PROPOSED": _propose_standard_symptoms(non_negated, needed),
    }
    candidates = union_all(
        matches_by_method[method].withColumns(
            {"method": lit(method), "doubt": lit(rank)}
        )
        for rank, method in enumerate(MATCH_METHODS)
    )
    # If a phrase contains several standard symptoms, prefer the longest, which is the most specific.
    best_match = min_by(
        struct("doubt", "method", "standard"),
        struct("doubt", -F.length("match"), "standard"),
    )
    return candidates.groupBy("text").agg(best_match.alias("match"))


def _phrase_ngrams(phrases: DataFrame, standards: DataFrame) -> DataFrame:
    """Explode each phrase into word n-grams in `match`, up to the word count of the longest standard symptom."""
    words = split("text", " ")
    max_words = standards.select(F.max(size(words))).first()[0] or 1

    def ngrams_at(_word: Column, index: Column) -> Column:
        return transform(
            sequence(lit(1), lit(max_words)),
            lambda length: array_join(F.slice("words", index + 1, length), " "),
        )

    ngrams = array_distinct(flatten(transform("words", ngrams_at)))
    return phrases.withColumn("words", words).withColumn("match", explode(ngrams))


def _propose_standard_symptoms(phrases: DataFrame, needed: float) -> DataFrame:
    """Return phrases whose base term (`match`) has at least `needed` mentions, enough to be a standard symptom.

    The base term is the phrase without qualifiers. For phrases with qualifiers, its last word is also a
    candidate: "elbow rash" may be rare while "rash" is frequent.
    """
    base_term = regexp_replace("text", QUALIFIER_PATTERN, "")
    last_word = when(base_term != col("text"), substring_index(base_term, " ", -1))
    match = col("match")
    terms = phrases.withColumn(
        "match", explode(array_distinct(array(base_term, last_word)))
    ).filter(match != "")
    frequent = (
        terms.groupBy("match")
        .agg(F.sum("mentions").alias("weight"))
        .filter(col("weight") >= needed)
    )
    proposed = frequent.select(
        "match", overlay(match, upper(match.substr(1, 1)), 1, 1).alias("standard")
    )
    return join_lookup(
        terms.select("text", "match"),
        materialize(proposed),
        ["match"],
        spread_by=["text"],
        how="inner",
    )
