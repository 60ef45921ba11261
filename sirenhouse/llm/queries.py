"""Entry points that run each operator with its default settings on the full tables in a directory.

The directory contains `<name>.parquet` for documents (doc_id, text, lang), labels (doc_id, quality, toxic),
pages (page_id, url, html) and embeddings (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    count,
    crc32,
    element_at,
    length,
    lit,
    sha2,
    size,
)

from sirenhouse.llm.bpe import BytePairCodec, encode_and_decode
from sirenhouse.llm.importance import fit_log_ratios, resample
from sirenhouse.llm.jaccard_join import jaccard_join
from sirenhouse.llm.language import identify_language, train_language_model
from sirenhouse.llm.multi_index import build_hash_index, search_nearest
from sirenhouse.llm.packed_output import build_packed_sequences, write_sequences
from sirenhouse.llm.pieces import split_into_chunks
from sirenhouse.llm.pivot_search import build_pivot_table, quantize, search_exact
from sirenhouse.llm.swap_packing import pack_by_swaps
from sirenhouse.llm.templates import infer_templates, extract_articles
from sirenhouse.llm.toxicity import score_toxicity, train_toxicity_model
from sirenhouse.operators.joins import join_lookup
from sirenhouse.scratch import materialize, scratch_folder

END_OF_TEXT = b"<|endoftext|>"
NUM_NEIGHBOURS = 5
# Vectors whose id is a multiple of this value are used as search queries.
QUERY_SAMPLE_INTERVAL = 50


def read_table(spark: SparkSession, location: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{table_name}.parquet")


def with_label(
    documents: DataFrame, labels: DataFrame, label_col: str, how: str = "inner"
) -> DataFrame:
    """Join documents to labels and return doc_id, text and `label_col`. Conflicting 0/1 labels resolve to 1."""
    doc_id = col("doc_id").cast("long")
    deduped_labels = (
        labels.select(doc_id, label_col)
        .dropna()
        .groupBy("doc_id")
        .agg(F.max(label_col).alias(label_col))
    )
    return join_lookup(
        documents.select(doc_id, "text"),
        materialize(deduped_labels),
        ["doc_id"],
        spread_by=["text"],
        how=how,
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for rows assigned to `fold` by the CRC32 of doc_id. A null doc_id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def exact_top_k(spark: SparkSession, location: str) -> DataFrame:
    """Return each query vector's five highest inner products across all quantized vectors."""
    vectors = quantize(read_table(spark, location, "embeddings"))
    return search_exact(
        build_pivot_table(vectors),
        vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        NUM_NEIGHBOURS,
    )


def hashed_neighbours(spark: SparkSession, location: str) -> DataFrame:
    """Return each query vector's five approximate nearest neighbours by cosine, using multi-index hashing."""
    vectors = read_table(spark, location, "embeddings")
    return search_nearest(
        build_hash_index(vectors),
        vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        NUM_NEIGHBOURS,
    )


def language_id(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's language. The 25% of documents flagged held_out are excluded from training."""
    documents = read_table(spark, location, "documents")
    held_out = in_fold(2, 4)
    model = train_language_model(documents.filter(~held_out))
    return identify_language(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def importance_resampling(spark: SparkSession, location: str) -> DataFrame:
    """Score each document's similarity to those labelled high quality, and flag whether it is sampled.

    The sampling fraction equals the fraction of labelled documents that are high quality, or 1 if none are labelled.
    """
    documents = read_table(spark, location, "documents")
    labelled = with_label(
        documents, read_table(spark, location, "labels"), "quality", "left"
    )
    labelled = labelled.withColumn("is_target", col("quality") == 1)
    num_rows, fraction = labelled.agg(
        count("*"), coalesce(avg(col("is_target").cast("int")), lit(1))
    ).first()
    return resample(documents, fit_log_ratios(labelled), round(num_rows * fraction))


def swap_packing(spark: SparkSession, location: str) -> DataFrame:
    """Return the packing plan that assigns document chunks to 2048-token sequences."""
    return packing_plan(read_table(spark, location, "documents"))


def packing_plan(documents: DataFrame) -> DataFrame:
    """Chunk `documents` and assign the chunks to sequences, replacing their token ids with a checksum."""
    chunks = split_into_chunks(documents, BytePairCodec())
    return pack_by_swaps(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def bpe_round_trip(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return encode_and_decode(
        read_table(spark, location, "documents"), BytePairCodec()
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def template_extraction(spark: SparkSession, location: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, location, "pages").select("page_id", "url", "html")
    articles = extract_articles(pages, infer_templates(pages))
    return articles.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def packed_token_output(spark: SparkSession, location: str) -> DataFrame:
    """Write all documents to scratch storage as packed matrices, read them back and summarize each sequence."""
    codec = BytePairCodec()
    sequences = build_packed_sequences(
        read_table(spark, location, "documents"), codec, codec.added[END_OF_TEXT]
    )
    return write_sequences(sequences, scratch_folder(spark, "sequences")).select(
        "sequence_id",
        element_at("cu_seqlens", -1).cast("long").alias("n_tokens"),
        "doc_ids",
        "starts",
        "cu_seqlens",
        crc32("input_ids").alias("input_ids_crc32"),
        crc32("position_ids").alias("position_ids_crc32"),
        col("_metadata.file_path").alias("file"),
    )


def jaccard_components(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and its number of matches."""
    return jaccard_join(read_table(spark, location, "documents"))


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score each document's toxicity. The 20% of documents flagged held_out are excluded from training."""
    documents = read_table(spark, location, "documents")
    held_out = in_fold(0, 5)
    model = train_toxicity_model(
        with_label(
            documents, read_table(spark, location, "labels").filter(~held_out), "toxic"
        )
    )
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )
