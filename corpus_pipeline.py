"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Results are materialized as Parquet, so losing an executor recomputes at most part of one stage.

All stages except the last return only the columns of the documents table. See each stage's operator
for how it handles null, empty and long texts, null and duplicate ids, duplicate rows and empty
input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorhouse.llm.corpus import DOCUMENT_COLUMNS, read_documents
from mirrorhouse.llm.digest_index import drop_exact_duplicates
from mirrorhouse.llm.encoders import BytePairEncoder
from mirrorhouse.llm.jaccard import drop_near_duplicates
from mirrorhouse.llm.packing import explode_pieces, pack_documents
from mirrorhouse.llm.quality import drop_low_quality
from mirrorhouse.llm.suffix_trees import remove_repeated_passages
from mirrorhouse.session import configure_session
from mirrorhouse.workspace import stage, staged_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(_select_document_columns(spark, docs))


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping one row with the smallest id.

    Null text is treated as empty, and null ids sort last.
    """
    return drop_exact_duplicates(_select_document_columns(spark, docs))


def deduplicate_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id from each cluster of near-duplicates.

    Texts without words form a single cluster, and null ids sort last.
    """
    return drop_near_duplicates(_select_document_columns(spark, docs))


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages of 20 or more words and recompute ``n_chars``.

    Documents with all their words removed are dropped. Documents with no words removed, including
    null and empty ones, are unchanged.
    """
    cleaned_df = remove_repeated_passages(
        _select_document_columns(spark, docs), window=20
    )
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    retained_df = cleaned_df.withColumn("n_chars", n_chars).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return retained_df.select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into 2048-token sequences, returning one row per piece with its ``ids``.

    Every row is packed. A null or empty text yields only the end-of-text token.
    """
    return explode_pieces(
        pack_documents(_select_document_columns(spark, docs), BytePairEncoder.load())
    )


def _select_document_columns(spark: SparkSession, docs: DataFrame) -> DataFrame:
    configure_session(spark)
    return docs.select(*DOCUMENT_COLUMNS)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", deduplicate_exactly),
    ("jaccard_dedup", deduplicate_similar),
    ("substring_dedup", deduplicate_passages),
    ("packing", pack_sequences),
]


@staged_result
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir`` and release the intermediate results."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    for _, clean in cleaning_stages:
        docs = stage(clean(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
