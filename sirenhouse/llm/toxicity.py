"""Toxicity classification using a sentence-level SVM with a subsequence string kernel and Nystroem approximation.

The kernel between two sentences is the sum of the kernels between their words (`string_kernel`). It is approximated
with landmark words (Williams and Seeger, 2001), which makes the SVM linear in a few hundred features. A sentence's
margin is then a sum over its words, so scoring evaluates the kernel only once per distinct word in a batch. A text's
score is based on its highest sentence margin, calibrated by how much of the text is toxic.

Labels apply to whole texts, which may be single sentences. Every sentence of a clean text is labelled clean. In a
multi-sentence toxic text, only sentences containing a discriminative word prefix (`select_discriminative_stems`) are
labelled toxic; the rest are excluded from training. There is no built-in word list, and the stems are not used for
scoring. Each cluster of near-duplicates (`jaccard_join`) is weighted as a single text throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_max,
    arrow_udf,
    col,
    desc,
    lit,
    xxhash64,
)

from sirenhouse.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    pack_matrix,
    concat_ranges,
    row_sums,
    slice_by_size,
    chunk_text_batches,
    unpack_binary,
)
from sirenhouse.llm.fitting import (
    CELL_SCHEMA,
    sum_sparse_cells,
    to_sparse_cells,
    sample_per_label,
)
from sirenhouse.llm.jaccard_join import jaccard_join
from sirenhouse.llm.memory import release_session_memory
from sirenhouse.llm.sentences import split_sentences
from sirenhouse.llm.string_kernel import Landmarks
from sirenhouse.llm.telling_stems import (
    distinct_words,
    has_stem,
    word_stems,
    select_discriminative_stems,
)
from sirenhouse.llm.text import apply_text_udf, sanitize_text
from sirenhouse.operators.joins import join_lookup
from sirenhouse.operators.ordering import top_rows
from sirenhouse.scratch import materialize

MAX_TEXTS_PER_LABEL = 3000
CHUNK_BYTES = 32 * 2**20
TRAINING_CHUNK_BYTES = 2**17

# Raised to the number of discriminative stems if that is larger, so every stem gets a landmark.
NUM_TOXIC_LANDMARKS = 160
NUM_CLEAN_LANDMARKS = 96
SVM_COST = 4.0
TRAINING_TASKS = 8
# Stop training when the next step is predicted to reduce the loss by less than this fraction.
TOLERANCE = 0.01
MAX_NEWTON_STEPS = 100
# Default calibration weights. The fitted weights are regularised toward these.
CALIBRATION_PRIOR = np.array([4.0, 0, 0, 0])


@dataclass(frozen=True)
class SentenceClassifier:
    landmarks: Landmarks
    coefficients: np.ndarray
    bias: float

    def findings(self, texts: pa.Array) -> np.ndarray:
        """Return per-text features: max sentence margin, log1p(sum of positive margins), log1p(sentence count), 1."""
        vocabulary, word_ids, word_offsets, sentence_offsets = split_sentences(texts)
        word_scores = np.concatenate(
            [
                [],
                *(
                    block @ self.coefficients
                    for block in self.landmarks.kernel(vocabulary)
                ),
            ]
        )
        margins = (
            row_sums(word_scores.astype(np.float32)[word_ids], word_offsets) + self.bias
        )
        max_margins = np.full(len(texts), self.bias)
        sentence_counts = np.diff(sentence_offsets)
        max_margins[sentence_counts > 0] = np.maximum.reduceat(
            margins, sentence_offsets[:-1][sentence_counts > 0]
        )
        positive_sums = row_sums(np.maximum(margins, 0), sentence_offsets)
        return np.column_stack(
            [
                max_margins,
                np.log1p(positive_sums),
                np.log1p(sentence_counts),
                np.ones(len(texts)),
            ]
        )


@dataclass(frozen=True)
class ToxicityModel:
    machine: SentenceClassifier
    calibration: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        features = self.machine.findings(texts)
        return pa.array(
            np.where(features[:, 2] > 0, _logistic(features @ self.calibration), 0)
        )


def train_toxicity_model(
    labelled_df: DataFrame,
    texts_per_label: int = MAX_TEXTS_PER_LABEL,
    cost: float = SVM_COST,
) -> ToxicityModel:
    """Train on whole texts from at most `texts_per_label` near-duplicate clusters per `toxic` label (0 and 1).

    Rows with a null or any other label are ignored. If no discriminative stems are found, e.g. when one class is
    missing, the model classifies every text as clean. `cost` is the SVM's C: training error versus margin width.
    """
    texts_df = labelled_df.select(
        col("toxic").cast("int").alias("label"), sanitize_text().alias("text")
    )
    sample_df = _sample_clusters(
        texts_df.filter(col("label").isin(0, 1)), texts_per_label
    )
    words_df = materialize(distinct_words(sample_df))
    stems = select_discriminative_stems(words_df)
    if not stems:
        return ToxicityModel(
            SentenceClassifier(Landmarks([]), np.zeros(0), -1.0), CALIBRATION_PRIOR
        )

    landmarks = _choose_landmarks(words_df, stems)
    release_session_memory(labelled_df.sparkSession)
    eigenvalues, eigenvectors = np.linalg.eigh(
        landmarks.matrix(pa.array(landmarks.words))
    )
    whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
        eigenvalues[eigenvalues > 1e-6]
    )

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches, TRAINING_CHUNK_BYTES):
            yield from _build_sentence_examples(chunk, stems, landmarks, whitening)

    sentences_df = materialize(
        sample_df.mapInArrow(extract_features, "signed_features binary, share double")
    )
    weights = _fit_machine(sentences_df, whitening.shape[1] + 1, cost)
    release_session_memory(labelled_df.sparkSession)
    classifier = SentenceClassifier(
        landmarks, whitening @ weights[:-1], float(weights[-1])
    )
    return ToxicityModel(classifier, _calibrate(classifier, sample_df))


def score_toxicity(documents_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the columns `score` (0 to 1) and `predicted` (1 if the score is at least 0.5).

    The full `text` is the only input. Null texts and texts without words score 0. No rows are dropped.
    """
    scored_df = documents_df.withColumn(
        "score", apply_text_udf(model.scores, "double", "text", CHUNK_BYTES)
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_toxic(
    documents_df: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    return documents_df.filter(
        apply_text_udf(model.scores, "double", "text", CHUNK_BYTES) < threshold
    )


def _sample_clusters(texts_df: DataFrame, limit: int) -> DataFrame:
    """Sample texts from at most `limit` clusters per label, adding `family` (cluster id) and `share` (1 / its size).

    The sample is enlarged while near-duplicates dominate a label's quota, so they do not displace distinct texts.
    """
    doc_id, sample_size = xxhash64("label", "lot").alias("doc_id"), limit
    while True:
        sample_df = materialize(
            sample_per_label(texts_df, "text", sample_size).select(doc_id, "*")
        )
        components_df = jaccard_join(sample_df).select(
            "doc_id", col("component_id").alias("family")
        )
        members_df = materialize(
            sample_df.select("doc_id", "label").join(components_df, "doc_id")
        )
        clusters_df = members_df.groupBy("label", "family").count()
        sizes = clusters_df.groupBy("label").agg(F.sum("count"), F.count("*")).collect()
        low_cluster_counts = [
            clusters
            for _, count, clusters in sizes
            if count >= sample_size and 2 * clusters < limit
        ]
        if not low_cluster_counts:
            break
        sample_size = sample_size * limit // min(low_cluster_counts)

    selected_df = top_rows(
        clusters_df, ["label"], [xxhash64("family"), "family"], limit, "place"
    )
    weights_df = members_df.join(selected_df, ["label", "family"]).select(
        "doc_id", "family", (1 / col("count")).alias("share")
    )
    return join_lookup(
        sample_df, materialize(weights_df), ["doc_id"], spread_by=["lot"], how="inner"
    )


def _choose_landmarks(words_df: DataFrame, stems: list[str]) -> Landmarks:
    """Select toxic words by cluster frequency, round-robin across stems, plus similar clean words as hard negatives."""
    counts_df = words_df.groupBy("label", "word").count()
    # Assign each word to its longest matching stem; shorter stems were selected to cover other words.
    longest_stem = array_max(array_intersect(word_stems("word"), lit(stems))).alias(
        "stem"
    )
    ranked_df = top_rows(
        counts_df.filter("label = 1").select("word", "count", longest_stem).dropna(),
        ["stem"],
        [desc("count"), "word"],
        NUM_TOXIC_LANDMARKS,
        "turn",
    )
    limit = max(NUM_TOXIC_LANDMARKS, len(stems))
    toxic = Landmarks(
        [
            row.word
            for row in ranked_df.orderBy("turn", desc("count"), "word").take(limit)
        ]
    )

    def max_similarity(words: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([block.max(axis=1) for block in toxic.kernel(words)])
        )

    risk = F.round(arrow_udf(max_similarity, "double")("word") ** 2 * col("count"), 6)
    clean_df = counts_df.filter(
        (col("label") == 0) & ~col("word").isin(toxic.words)
    ).withColumn("risk", risk)
    return Landmarks(
        toxic.words
        + [
            row.word
            for row in clean_df.orderBy(desc("risk"), "word").take(NUM_CLEAN_LANDMARKS)
        ]
    )


def _build_sentence_examples(
    chunk: pa.RecordBatch, stems: list[str], landmarks: Landmarks, whitening: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield Nystroem features and an intercept term for each training sentence, all negated for clean sentences.

    Each toxic sentence is emitted twice: unchanged, and with a character inserted into its discriminative words.
    Each text also adds one empty clean sentence, so input that resembles no landmark is classified as clean.
    """
    vocabulary, word_ids, word_offsets, sentence_offsets = split_sentences(
        chunk["text"]
    )
    stem_mask = has_stem(vocabulary, stems)
    word_counts = np.append(np.diff(word_offsets), 0)
    in_toxic_text = (
        np.asarray(chunk["label"])[offsets_to_row_indices(sentence_offsets)] == 1
    )
    clean_ids = np.append(
        np.flatnonzero(~in_toxic_text), np.full(len(chunk), len(word_counts) - 1)
    )
    is_only_sentence = (
        np.diff(sentence_offsets)[offsets_to_row_indices(sentence_offsets)] == 1
    )
    toxic_ids = np.flatnonzero(
        in_toxic_text
        & (
            is_only_sentence
            | (row_sums(stem_mask[word_ids].astype(int), word_offsets) > 0)
        )
    )
    obfuscated = pa.array(
        [
            _obfuscate_word(word) if matched else word
            for word, matched in zip(vocabulary.to_pylist(), stem_mask)
        ]
    )

    text_weights = np.asarray(chunk["share"])
    sentence_weights = text_weights[offsets_to_row_indices(sentence_offsets)]
    for sign, word_forms, sentence_ids, sample_weights in (
        (
            -1,
            vocabulary,
            clean_ids,
            np.append(sentence_weights[~in_toxic_text], text_weights),
        ),
        (1, vocabulary, toxic_ids, sentence_weights[toxic_ids]),
        (1, obfuscated, toxic_ids, sentence_weights[toxic_ids]),
    ):
        for batch_slice in slice_by_size(word_counts[sentence_ids], 2**14):
            batch_sentence_ids = sentence_ids[batch_slice]
            batch_word_ids = word_ids[
                concat_ranges(
                    word_offsets[batch_sentence_ids], word_counts[batch_sentence_ids]
                )
            ]
            unique_ids, inverse = np.unique(batch_word_ids, return_inverse=True)
            kernel = landmarks.matrix(word_forms.take(unique_ids)).astype(np.float32)
            features = (
                row_sums(
                    kernel[inverse], lengths_to_offsets(word_counts[batch_sentence_ids])
                )
                @ whitening
            )
            signed = sign * np.column_stack([features, np.ones(len(features))])
            packed = pack_matrix(signed.astype(np.float16))
            yield pa.record_batch(
                {"signed_features": packed, "share": sample_weights[batch_slice]}
            )


def _obfuscate_word(word: str) -> str:
    """Insert a non-word character in the middle of `word`, where it disrupts the most subsequences."""
    return f"{word[: len(word) // 2]}?{word[len(word) // 2 :]}"


def _fit_machine(sentences: DataFrame, width: int, cost: float) -> np.ndarray:
    """Minimise |w|^2 / 2 + cost * total squared hinge loss by Newton's method (Chapelle, 2007), one scan per step."""

    def compute_moments(weights: np.ndarray) -> np.ndarray:
        """Return the sample-weighted sum of outer products of [features, 1] over sentences that violate the margin."""

        def aggregate_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros((width + 1, width + 1))
            for batch in batches:
                features = (
                    unpack_binary(batch["signed_features"], np.float16)[0]
                    .reshape(-1, width)
                    .astype(float)
                )
                violates_margin = features @ weights < 1
                support_vectors = np.pad(
                    features[violates_margin], ((0, 0), (0, 1)), constant_values=1
                )
                support_vectors *= np.sqrt(
                    np.asarray(batch["share"])[violates_margin, None]
                )
                total += support_vectors.T @ support_vectors
            yield to_sparse_cells(np.triu(total))

        upper = sum_sparse_cells(
            sentences.coalesce(TRAINING_TASKS).mapInArrow(
                aggregate_partition, CELL_SCHEMA
            ),
            width + 1,
            width + 1,
        )
        return upper + np.triu(upper, 1).T

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        moments = compute_moments(weights)
        gram = moments[:-1, :-1]
        feature_sums = moments[-1, :-1]
        total_weight = moments[-1, -1]
        loss = total_weight - 2 * feature_sums @ weights + weights @ gram @ weights
        return cost * loss, 2 * cost * (gram @ weights - feature_sums), 2 * cost * gram

    return _minimise(objective, np.zeros(width))


def _calibrate(classifier: SentenceClassifier, sample_df: DataFrame) -> np.ndarray:
    """Fit a logistic regression of the sample labels on the classifier's per-text features, as in Platt scaling."""
    packed = apply_text_udf(
        lambda texts: pack_matrix(classifier.findings(texts)),
        "binary",
        "text",
        CHUNK_BYTES,
    )
    table = (
        sample_df.select("label", "lot", "share", packed.alias("found"))
        .orderBy("label", "lot")
        .toArrow()
    )
    features = unpack_binary(table["found"], float)[0].reshape(len(table), -1)
    labels = np.asarray(table["label"])
    sample_weights = np.asarray(table["share"])

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        logits = features @ weights
        probabilities = _logistic(logits)
        loss = sample_weights @ (np.logaddexp(0, logits) - labels * logits)
        weighted = features.T * sample_weights
        return (
            loss,
            weighted @ (probabilities - labels),
            (weighted * probabilities * (1 - probabilities)) @ features,
        )

    return _minimise(objective, CALIBRATION_PRIOR)


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]],
    prior: np.ndarray,
) -> np.ndarray:
    """Minimise `objective` (value, gradient, Hessian) plus the L2 penalty |w - prior|^2 / 2 by Newton's method."""
    best, best_loss, candidate = prior, np.inf, prior
    for _ in range(MAX_NEWTON_STEPS):
        loss, gradient, hessian = objective(candidate)
        loss = loss + (candidate - prior) @ (candidate - prior) / 2
        gradient = gradient + candidate - prior
        if loss > best_loss:
            candidate = (best + candidate) / 2
            continue
        step = np.linalg.solve(hessian + np.eye(len(prior)), gradient)
        if gradient @ step / 2 <= TOLERANCE * loss:
            return candidate
        best = candidate
        best_loss = loss
        candidate = candidate - step
    raise RuntimeError(f"the fit did not converge in {MAX_NEWTON_STEPS} steps")


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
