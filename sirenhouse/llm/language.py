"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are counted over all training texts. The weights are fitted on a bounded sample with
FTRL-Proximal (McMahan et al., "Ad Click Prediction", 2013), whose elastic-net penalty leaves most of them at zero.
Shards train in parallel, and Spark averages their states after each epoch. Part of the sample is held out to fit
the temperature that calibrates the probabilities (Guo et al., "On Calibration of Modern Neural Networks", 2017).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, lit, pmod, xxhash64

from sirenhouse.llm.arrays import splitmix64, row_sums, runs, chunk_text_batches
from sirenhouse.llm.fitting import (
    CELL_SCHEMA,
    sum_sparse_cells,
    to_sparse_cells,
    sample_per_label,
)
from sirenhouse.llm.text import LETTER, apply_text_udf, unicode_class, sanitize_text
from sirenhouse.scratch import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 18
# A text's index within its chunk is packed into 32 bits with the feature index, which limits the chunk size.
CHUNK_BYTES = 2**19

EXAMPLES_PER_LANGUAGE = 3000
SHARD_EXAMPLES = 2000
NUM_EPOCHS = 3
CALIBRATION_ONE_IN = 5
TEMPERATURES = np.geomspace(0.05, 20, 121)


@dataclass(frozen=True)
class FtrlConfig:
    """Follow-the-regularised-leader (FTRL) hyperparameters: per-coordinate learning rate and L1/L2 penalties."""

    alpha: float = 0.5
    beta: float = 0.02
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, linear: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        thresholded = np.sign(linear) * np.maximum(np.abs(linear) - self.l1, 0)
        return -thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update `state` (the linear terms and sums of squared gradients) in place with one training example."""
        linear, grad_sq_sum = state[:, features]
        weights = self.weights(linear, grad_sq_sum)
        error = np.exp(_log_softmax(values @ weights))
        error[label] -= 1
        gradient = np.outer(values, error)
        new_grad_sq_sum = grad_sq_sum + gradient**2
        state[0, features] = (
            linear
            + gradient
            - (np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum)) / self.alpha * weights
        )
        state[1, features] = new_grad_sq_sum


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. `weights` has 2 ** FEATURE_BITS values (1 MB) per language, regardless of corpus size."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> pa.StructArray:
        features, values, offsets = tf_idf(texts, self.idf)
        labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = np.diff(offsets) > 0
            logits = _logits(self.weights, features, values, offsets)[has_letters]
            labels[has_letters] = logits.argmax(axis=1)
            scores[has_letters] = np.exp(
                _log_softmax(logits / self.temperature).max(axis=1)
            )
        return pa.StructArray.from_arrays(
            [pa.array([*self.languages, UNDETERMINED]).take(labels), scores],
            ["lang", "p"],
        )


def train_language_model(
    documents: DataFrame,
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
    ftrl: FtrlConfig = FtrlConfig(),
) -> LanguageModel:
    """Train on `text` and `lang`, fitting the weights on at most `examples_per_language` distinct texts per language.

    Rows with a null lang or no letters are not used as examples. If there are no examples, the model has no languages.
    """
    texts = documents.select(col("lang").alias("label"), sanitize_text().alias("text"))
    idf = _inverse_document_frequencies(texts)

    labelled = texts.filter(col("label").isNotNull() & col("text").rlike(r"\p{L}"))
    # Materialize the sample as text, which is several times smaller than its feature vectors.
    examples = materialize(sample_per_label(labelled, "text", examples_per_language))

    language_stats = (
        examples.groupBy("label")
        .agg(count("*").alias("examples"), F.min("lot").alias("first"))
        .collect()
    )
    languages = sorted(row.label for row in language_stats)
    if not languages:
        return LanguageModel([], idf, np.zeros((0, len(idf)), np.float32), 1.0)
    # Keep at least one example per language in the training split.
    is_holdout = (pmod("lot", lit(CALIBRATION_ONE_IN)) == 0) & ~col("lot").isin(
        [row.first for row in language_stats]
    )
    examples = examples.withColumn(
        "label", array_position(lit(languages), col("label")) - 1
    )
    num_shards = math.ceil(sum(row.examples for row in language_stats) / SHARD_EXAMPLES)
    weights = _fit_weights(
        examples.filter(~is_holdout), idf, len(languages), num_shards, ftrl
    )
    return LanguageModel(
        languages,
        idf,
        weights,
        _fit_temperature(examples.filter(is_holdout), idf, weights),
    )


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its calibrated probability `score`, overwriting any existing columns with those names.

    Predictions use the full `text` and no other column. Texts that are null or have no letters get "und" and 0, as do
    all texts if the model has no languages. Ties are broken by language name. All rows are kept.
    """
    prediction = apply_text_udf(
        model.predict, "struct<lang: string, p: double>", "text", CHUNK_BYTES
    )
    return documents.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["p"]}
    )


def keep_identified(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    wanted: Iterable[str] | None = None,
) -> DataFrame:
    """Return the rows classified as a `wanted` language (any by default) with at least `min_score`, unchanged.

    Texts with no letters are always dropped. If the model has no languages, all other texts are kept.
    """
    if not model.languages:
        return documents.filter(sanitize_text().rlike(r"\p{L}"))
    allowed_languages = pa.array(
        model.languages if wanted is None else wanted, pa.string()
    )

    def passes_filter(texts: pa.Array) -> pa.Array:
        predictions = model.predict(texts)
        return pc.and_(
            pc.is_in(predictions.field("lang"), allowed_languages),
            pc.greater_equal(predictions.field("p"), min_score),
        )

    return documents.filter(
        apply_text_udf(passes_filter, "boolean", "text", CHUNK_BYTES)
    )


def ngram_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct hashed n-grams, their counts and the per-text offsets.

    Texts are lowercased and normalised to words separated and surrounded by single spaces. Texts with no letters
    have no n-grams.
    """
    lowercased = pc.utf8_lower(texts)
    codepoints = np.frombuffer(
        "".join(f" {text} " for text in lowercased.to_pylist()).encode("utf-32-le"),
        np.uint32,
    )
    text_ids = np.repeat(
        np.arange(len(texts), dtype=np.uint32),
        np.asarray(pc.utf8_length(lowercased)) + 2,
    )
    alphabet = np.flatnonzero(np.bincount(codepoints))
    is_word_char, is_letter = np.zeros((2, alphabet[-1] + 1), bool)
    is_word_char[alphabet] = [
        unicode_class(chr(codepoint)) == LETTER for codepoint in alphabet
    ]
    is_letter[alphabet] = [chr(codepoint).isalpha() for codepoint in alphabet]

    word_mask = is_word_char.take(codepoints)
    keep_mask = word_mask | np.roll(word_mask, 1)
    text_offsets = runs(text_ids)
    keep_mask[text_offsets[:-1]] = True
    keep_mask &= np.repeat(
        np.logical_or.reduceat(is_letter.take(codepoints), text_offsets[:-1]),
        np.diff(text_offsets),
    )
    codepoints = np.where(word_mask, codepoints, ord(" "))[keep_mask]
    text_ids = text_ids[keep_mask] << FEATURE_BITS

    keys, counts = _count_window(codepoints, text_ids, 0)
    for start in range(CHUNK_BYTES, len(codepoints), CHUNK_BYTES):
        window_keys, window_counts = _count_window(codepoints, text_ids, start)
        keys, inverse = np.unique(
            np.concatenate([keys, window_keys]), return_inverse=True
        )
        counts = np.bincount(inverse, np.concatenate([counts, window_counts]))
    return (
        keys & 2**FEATURE_BITS - 1,
        counts,
        np.searchsorted(keys >> FEATURE_BITS, np.arange(len(texts) + 1)),
    )


def _count_window(
    codepoints: np.ndarray, text_ids: np.ndarray, start: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams that start in one window, by text and feature. Only very long texts need several windows."""
    codepoints, text_ids = (
        values[start : start + CHUNK_BYTES + MAX_NGRAM_LENGTH]
        for values in (codepoints, text_ids)
    )
    keys = []
    hashes = np.ones(len(codepoints) + 1, np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = ((hashes[:-1] ^ hashes[:-1] >> 15) + codepoints[offset:]) * np.uint32(
            0x9E3779B1
        )
        valid_mask = text_ids[: len(hashes)] == text_ids[offset:]
        valid_mask[CHUNK_BYTES:] = False
        keys.append((text_ids[offset:] | hashes >> 32 - FEATURE_BITS)[valid_mask])
    keys = np.sort(np.concatenate(keys))
    bounds = runs(keys)
    return keys[bounds[:-1]], np.diff(bounds)


def tf_idf(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse L2-normalised TF-IDF vectors with sublinear term frequencies, as (features, values, offsets)."""
    features, counts, offsets = ngram_counts(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return (
        features,
        values / np.repeat(np.sqrt(row_sums(values**2, offsets)), np.diff(offsets)),
        offsets,
    )


def _inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    """Compute smoothed IDF. Each task aggregates into a fixed-size array whose last slot holds the document count."""

    def count_document_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**FEATURE_BITS + 1, np.int64)
        for chunk in chunk_text_batches(batches, CHUNK_BYTES):
            counts += np.bincount(ngram_counts(chunk["text"])[0], minlength=len(counts))
            counts[-1] += len(chunk)
        yield to_sparse_cells(counts)

    counts = sum_sparse_cells(
        texts.select("text").mapInArrow(count_document_frequencies, CELL_SCHEMA),
        2**FEATURE_BITS + 1,
    )
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _fit_weights(
    examples: DataFrame,
    idf: np.ndarray,
    num_classes: int,
    num_shards: int,
    ftrl: FtrlConfig,
) -> np.ndarray:
    state = np.zeros((2, 2**FEATURE_BITS, num_classes), np.float32)
    for epoch in range(NUM_EPOCHS):
        state = state + _train_epoch(examples, idf, state, epoch, num_shards, ftrl)
    return np.ascontiguousarray(ftrl.weights(*state).T)


def _train_epoch(
    examples: DataFrame,
    idf: np.ndarray,
    state: np.ndarray,
    epoch: int,
    num_shards: int,
    ftrl: FtrlConfig,
) -> np.ndarray:
    """Return the `state` delta averaged over shards. Small shards run several passes to get enough updates."""

    def train_shard(shard: pa.Table) -> pa.Table:
        vectors = []
        for chunk in chunk_text_batches(shard.to_batches(), CHUNK_BYTES):
            features, values, offsets = tf_idf(chunk["text"], idf)
            vectors += zip(
                np.split(features, offsets[1:-1]), np.split(values, offsets[1:-1])
            )
        labels = np.asarray(shard["label"])
        sort_keys = splitmix64(np.asarray(shard["lot"]) ^ epoch)
        local_state = state.copy()
        for _ in range(math.ceil(SHARD_EXAMPLES / 4 / len(shard))):
            for row in np.argsort(sort_keys := splitmix64(sort_keys)):
                ftrl.learn(local_state, *vectors[row], labels[row])
        return pa.table(to_sparse_cells(local_state - state))

    sharded = examples.withColumn(
        "shard", pmod(xxhash64("lot", lit(epoch)), lit(num_shards))
    )
    deltas = sharded.groupBy("shard").applyInArrow(train_shard, CELL_SCHEMA)
    return (sum_sparse_cells(deltas, *state.shape) / num_shards).astype(np.float32)


def _fit_temperature(
    examples: DataFrame, idf: np.ndarray, weights: np.ndarray
) -> float:
    """Return the temperature that minimises cross-entropy, or 1 if there are no examples.

    Label smoothing acts as one extra misclassified example, so perfect predictions do not yield a probability of 1.
    """

    def compute_losses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_text_batches(batches, CHUNK_BYTES):
            neg_log_probs = -_log_softmax(
                _logits(weights, *tf_idf(batch["text"], idf))
                / TEMPERATURES[:, None, None]
            )
            yield pa.record_batch(
                {
                    "temperature": TEMPERATURES,
                    "examples": np.full(len(TEMPERATURES), len(batch)),
                    "of_label": neg_log_probs[
                        :, np.arange(len(batch)), np.asarray(batch["label"])
                    ].sum(axis=1),
                    "of_any": neg_log_probs.mean(axis=2).sum(axis=1),
                }
            )

    best = (
        examples.mapInArrow(
            compute_losses,
            "temperature double, examples long, of_label double, of_any double",
        )
        .groupBy("temperature")
        .agg((F.sum("of_label") + F.sum("of_any") / F.sum("examples")).alias("loss"))
        .orderBy("loss", "temperature")
        .first()
    )
    return best.temperature if best else 1.0


def _logits(
    weights: np.ndarray, features: np.ndarray, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    features = features.astype(np.intp)
    return np.column_stack(
        [row_sums(row.take(features) * values, offsets) for row in weights]
    ).astype(float)


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))
