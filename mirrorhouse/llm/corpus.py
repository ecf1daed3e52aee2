"""Corpus table readers, the word pattern, and keys for joining results back to documents.

Ids may be null or duplicated, so a document is keyed by its id *and* its text. ``doc`` is the id,
with nulls sorting last, and ``variant`` is a hash of the text. Rows that match on both are
duplicates of one document. Documents that share an id are ordered by ``variant``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorhouse.session import configure_session, get_parallelism

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CONVERSATION_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

KEY = ["doc", "variant"]
KEY_SCHEMA = "doc bigint, variant bigint"

WORD = r"[^\x20\x09-\x0D]+"
# Any run of whitespace other than a single space.
_IRREGULAR_SPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"

_MAX_ID = 2**63 - 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table ``{data_dir}/documents.parquet``."""
    df = (
        configure_session(spark)
        .read.schema(DOCUMENT_SCHEMA)
        .parquet(f"{data_dir}/documents.parquet")
    )
    # A single file often has just one row group; repartition to avoid processing it in one task.
    return df.repartition(get_parallelism(spark)) if len(df.inputFiles()) == 1 else df


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table ``{data_dir}/conversations.parquet``, with one row per turn."""
    reader = configure_session(spark).read.schema(CONVERSATION_SCHEMA)
    return reader.parquet(f"{data_dir}/conversations.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary").alias("text")


def valid_text_bytes() -> Column:
    """Return ``text_bytes`` with invalid UTF-8 replaced by U+FFFD, as tokenizers require."""
    return F.make_valid_utf8(text_or_empty()).cast("binary").alias("text")


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace in ``text`` with a single space."""
    return F.regexp_replace(text, _IRREGULAR_SPACE, " ")


def document_key() -> list[Column]:
    """Return the ``KEY`` column expressions for a DataFrame of documents."""
    return [
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_ID)).alias("doc"),
        F.xxhash64(text_or_empty()).alias("variant"),
    ]


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's ``KEY`` and its text as bytes.

    Row order after a shuffle is nondeterministic. Sorting within partitions ensures that a retried
    task builds the same blocks and emits the same records as the original attempt.
    """
    return docs.select(*document_key(), text_bytes()).sortWithinPartitions(KEY)


def nest_row(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``KEY`` and ``extra_cols``, nesting input columns in ``row`` to avoid name clashes."""
    return docs.select(*document_key(), *extra_cols, F.struct("*").alias("row"))


def unnest_row(df: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Flatten ``row`` and append ``extra_cols``, which replace any fields of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *(F.col("row").getField(name).alias(name) for name in names), *extra_cols
    )


def select_one_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one unchanged row of ``docs`` for every ``KEY`` in ``keys``."""
    return unnest_row(
        nest_row(docs).dropDuplicates(KEY).join(keys.select(KEY), KEY, "left_semi")
    )
