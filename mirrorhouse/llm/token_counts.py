"""Incrementally maintain token totals by source, language and tokenizer version.

Totals are additive, so signed deltas update them without a full recount. An insert adds a
document's counts, a delete subtracts them, and an update does both. Each commit aggregates one
batch of deltas into the latest totals, so its cost scales with the batch size and group count.
"""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorhouse.llm.blocks import map_blocks
from mirrorhouse.llm.corpus import valid_text_bytes
from mirrorhouse.llm.encoders import Encoder
from mirrorhouse.llm.store import CommitLog, unique_table_name

GROUP_COLUMNS = ("source", "lang", "tokenizer")
MEASURES = ("n_docs", "n_bytes", "n_tokens")
TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_docs bigint, n_bytes bigint, n_tokens bigint"

_BLOCK_BYTES = 4 << 20


def count_tokens(docs: DataFrame, encoders: Sequence[Encoder]) -> DataFrame:
    """Return ``doc_id``, ``GROUP_COLUMNS`` and ``MEASURES`` for each input row and encoder.

    Persist the result to delete or update documents later without their original texts. Null and
    empty texts count as documents with zero tokens, and long texts are not truncated. Null ids,
    sources and languages are preserved. Duplicate rows are each counted. No other columns are read.
    """

    def count_with_encoder(encoder: Encoder, block: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {name: block[name] for name in ("doc_id", "source", "lang")}
            | {
                "tokenizer": pa.repeat(encoder.version, len(block)),
                "n_docs": pa.repeat(1, len(block)),
                "n_bytes": pc.binary_length(block["text"]).cast(pa.int64()),
                "n_tokens": encoder.encode(block["text"])
                .value_lengths()
                .cast(pa.int64()),
            }
        )

    def count_block(block: pa.RecordBatch) -> pa.RecordBatch:
        return pa.concat_batches(
            [count_with_encoder(encoder, block) for encoder in encoders]
        )

    texts = docs.select(
        docs["doc_id"].cast("bigint"), "source", "lang", valid_text_bytes()
    )
    return map_blocks(
        texts, count_block, f"doc_id bigint, {TOTALS_SCHEMA}", _BLOCK_BYTES
    )


def insert_deltas(counts: DataFrame) -> DataFrame:
    """Return positive deltas that add the given document counts to the totals."""
    return counts.select(*GROUP_COLUMNS, *MEASURES)


def delete_deltas(counts: DataFrame) -> DataFrame:
    """Return negative deltas that subtract the given document counts from the totals."""
    return counts.select(
        *GROUP_COLUMNS, *((-F.col(name)).alias(name) for name in MEASURES)
    )


def update_deltas(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return deltas that replace old counts with new ones; documents may move between groups."""
    return delete_deltas(old_counts).union(insert_deltas(new_counts))


class TokenLedger:
    """Versioned token totals stored under ``folder``, with one snapshot table per commit."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._log = CommitLog(spark, folder, tables=[])

    def totals(self, as_of: str | None = None) -> DataFrame:
        """Return ``MEASURES`` by ``GROUP_COLUMNS`` after batch ``as_of`` (default: the latest)."""
        state = self._log.state()
        end = None if as_of is None else state["batches"].index(as_of) + 1
        return self._read(*state["tables"][:end][-1:])

    def rollup(self) -> DataFrame:
        """Return totals and subtotals, with ``level`` listing each row's grouping columns."""
        level = F.concat_ws(
            ", ",
            F.lit("tokenizer"),
            *(F.when(F.grouping(c) == 0, c) for c in ("source", "lang")),
        )
        grouping_sets = [
            ["tokenizer", *columns]
            for columns in ([], ["source"], ["lang"], ["source", "lang"])
        ]
        return (
            self.totals()
            .groupingSets(grouping_sets, *GROUP_COLUMNS)
            .agg(level.alias("level"), *_sum_measures())
        )

    def commit(self, batch_id: str, deltas: DataFrame) -> bool:
        """Atomically apply a union of ``insert_deltas``, ``delete_deltas`` and ``update_deltas``.

        Commits are idempotent: an already committed ``batch_id`` is skipped and returns False, so a
        job or stream can retry its last batch after a failure. A null source or language forms its
        own group, groups with no documents are dropped, and an empty batch leaves the totals
        unchanged. Raises ``ValueError`` if the batch removes counts that a group does not have.
        """
        state = self._log.state()
        if batch_id in state["batches"]:
            return False
        previous = self._read(*state["tables"][-1:])
        table_name = unique_table_name("totals")
        new_totals = (
            previous.unionByName(insert_deltas(deltas))
            .groupBy(*GROUP_COLUMNS)
            .agg(*_sum_measures())
        )
        nonzero_totals = new_totals.filter(
            " OR ".join(f"{measure} != 0" for measure in MEASURES)
        )
        nonzero_totals.write.parquet(self._log.path(table_name))
        if (
            invalid_row := self._read(table_name)
            .filter("n_docs <= 0 OR n_bytes < 0 OR n_tokens < 0")
            .first()
        ):
            raise ValueError(
                f"batch {batch_id!r} removes counts that were never added: {invalid_row}"
            )
        self._log.commit(state, batch_id, tables=[*state["tables"], table_name])
        return True

    def _read(self, *table_names: str) -> DataFrame:
        return self.spark.read.schema(TOTALS_SCHEMA).parquet(
            *map(self._log.path, table_names)
        )


def _sum_measures() -> list:
    return [F.sum(name).alias(name) for name in MEASURES]
