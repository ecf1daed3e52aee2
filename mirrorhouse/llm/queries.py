"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and processes a whole table.

When an operator outputs text or a list of ids, the query reports its length and digest so that two
runs can be compared without transferring the corpus.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorhouse.llm.chunk_table import encode_documents
from mirrorhouse.llm.corpus import read_documents, collapse_whitespace, text_or_empty
from mirrorhouse.llm.digest_index import find_exact_duplicates
from mirrorhouse.llm.encoders import BytePairEncoder, SentencePieceEncoder
from mirrorhouse.llm.jaccard import similar_documents
from mirrorhouse.llm.language import identify_languages, train_language_model
from mirrorhouse.llm.packing import explode_pieces, pack_documents
from mirrorhouse.llm.quality import evaluate_quality
from mirrorhouse.llm.suffix_arrays import remove_repeated_bytes
from mirrorhouse.llm.suffix_trees import remove_repeated_passages


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier 20-word passages and return word counts per document.

    ``kept_sha256`` is the digest of the remaining words, joined by single spaces.
    """
    deduped_df = remove_repeated_passages(read_documents(spark, data_dir), window=20)
    digest = F.sha2(F.trim(collapse_whitespace(text_or_empty())), 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and quality check results for its language and source."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = F.array_join("failed_rules", ", ").alias("failed_rules")
    quality_df = evaluate_quality(read_documents(spark, data_dir))
    return quality_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", failed_rules
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first with the same text, using a digest index built in batches."""
    duplicates_df = find_exact_duplicates(read_documents(spark, data_dir), batches=3)
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return duplicates_df.select("doc_id", "keep_id", "group_size", "kept", digest)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 2048-token training sequences."""
    sequences_df = pack_documents(
        read_documents(spark, data_dir), BytePairEncoder.load()
    )
    return explode_pieces(sequences_df).drop("ids")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count.

    Documents are linked if their five-word shingles have a Jaccard similarity of 0.8 or more.
    """
    clusters_df = similar_documents(read_documents(spark, data_dir))
    return clusters_df.select("doc_id", "class_id", "n_links", "kept")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third from training."""
    docs = read_documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions_df = identify_languages(
        docs, train_language_model(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 200-byte substrings and return each document's counts and output digest."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    docs = read_documents(spark, data_dir)
    return encode_documents(
        docs, SentencePieceEncoder.load(), with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
