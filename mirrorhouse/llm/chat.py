"""Format conversations with any chat template and locate each turn in the output.

Templates are treated as black boxes with unknown delimiters and escaping. Successively longer
prefixes of a conversation are rendered, and the text appended at each step is the new turn's span.
If an output doesn't start with the previous one, the template has rewritten history, for example
by dropping the reasoning from earlier answers. This is reported because the model would be trained
on context that it never saw at inference time.
"""

import hashlib
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mirrorhouse.llm.blocks import Batches, group_bounds, map_groups, map_partitions
from mirrorhouse.llm.chat_templates import (
    Template,
    Turn,
    instruction_template,
    parse_instructions,
    unescape,
)
from mirrorhouse.llm.corpus import text_or_empty
from mirrorhouse.operators.ordering import SortedRows
from mirrorhouse.session import get_parallelism
from mirrorhouse.workspace import stage

FORMATTED_SCHEMA = (
    "conv_id bigint, part bigint, parts bigint, formatted string, rewritten_at int,"
    " spans array<struct<"
    "role: string, start: int, text_start: int, text_end: int, end: int, loss: boolean>>"
)
_AUDIT_FIELDS = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
    " formatted_chars bigint, rewrites_history boolean"
)


class TurnSpan(NamedTuple):
    """Code point offsets of a turn including its delimiters, and of the text between them."""

    start: int
    text_start: int
    text_end: int
    end: int


class RenderResult(NamedTuple):
    """Rendered output; ``rewritten_at`` is the index of the first turn to change earlier text."""

    formatted: str
    spans: list[TurnSpan]
    rewritten_at: int | None


def render_incrementally(
    template: Template, turns: Sequence[Turn], context_turns: int = 0
) -> RenderResult:
    """Render ``turns``, locating and checking each turn after the first ``context_turns``.

    A history rewrite invalidates earlier spans. In that case each text is located in the final
    output instead, excluding its delimiters, and any text the template omitted gets an empty span.
    """
    previous = template(turns[:context_turns]) if context_turns else ""
    turn_indices = range(context_turns, len(turns))
    spans = []
    for turn_index in turn_indices:
        prefix = turns[: turn_index + 1]
        current = template(prefix)
        if not current.startswith(previous):
            final = template(turns)
            text_spans = (_locate_text(template, turns, i, final) for i in turn_indices)
            return RenderResult(
                final, [TurnSpan(a, a, b, b) for a, b in text_spans], turn_index
            )
        text_span = _locate_text(template, prefix, turn_index, current)
        spans.append(TurnSpan(len(previous), *text_span, len(current)))
        previous = current
    return RenderResult(previous, spans, None)


def _locate_text(
    template: Template, turns: Sequence[Turn], index: int, output: str
) -> tuple[int, int]:
    """Find a turn's text span by substituting probe texts and diffing against ``output``."""
    probes = [
        template([*turns[:index], turns[index]._replace(text=t), *turns[index + 1 :]])
        for t in "01"
    ]
    start = min(_common_prefix_length(output, probe) for probe in probes)
    suffix_len = min(
        _common_prefix_length(output[start:][::-1], probe[start:][::-1])
        for probe in probes
    )
    return start, len(output) - suffix_len


def _common_prefix_length(first: str, second: str) -> int:
    return bisect_left(
        range(len(first)), True, key=lambda n: not second.startswith(first[: n + 1])
    )


def format_conversations(
    turns: DataFrame,
    template: Template = instruction_template,
    loss_roles: Sequence[str] = ("assistant",),
    part_turns: int = 128,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training examples.

    Returns ``FORMATTED_SCHEMA`` rows; the loss mask covers the text of spans marked ``loss``. A
    conversation longer than ``part_turns`` is split into several examples (``parts``). Each part
    includes all earlier turns as context, so the last holds the whole conversation, but ``spans``
    and ``rewritten_at`` cover only its own turns. Rendering every prefix is quadratic in the number
    of turns. Parts spread that work across tasks, but a conversation must still fit in one task.

    Null texts and roles are treated as empty, and long texts are not truncated. Rows with a null
    ``conv_id`` form one conversation. Null turns sort last, and ties are broken by role and text.
    Duplicate rows become repeated turns. Empty input gives empty output. Other columns are ignored.
    """
    rows = turns.select(
        turns["conv_id"].cast("bigint"),
        F.struct(F.isnull("turn").alias("is_null"), "turn").alias("order"),
        F.make_valid_utf8(F.coalesce("role", F.lit(""))).alias("role"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    order_by = ["order", "role", "text"]
    schema = to_arrow_schema(StructType.fromDDL(FORMATTED_SCHEMA))
    render = partial(
        _render_batch,
        template=template,
        loss_roles=loss_roles,
        part_turns=part_turns,
        schema=schema,
    )
    parts = _explode_parts(rows, order_by, part_turns)
    return map_groups(parts, ["conv_id", "part"], render, FORMATTED_SCHEMA, order_by)


def _explode_parts(rows: DataFrame, order_by: list[str], part_turns: int) -> DataFrame:
    """Emit each turn once for its own ``part`` and once for every later part.

    Only long conversations need row numbers, which are assigned by a distributed range sort.
    """
    keyed = rows.withColumn("conversation", F.struct("conv_id"))
    long_convs = stage(
        keyed.groupBy("conversation").count().where(F.col("count") > part_turns)
    )
    single_part = keyed.join(long_convs, "conversation", "left_anti").select(
        *rows.columns, F.lit(0), F.lit(1)
    )
    ordered = SortedRows(
        keyed.join(long_convs, "conversation"), order_by, ["conversation"]
    )
    multi_part = ordered.numbered("number").selectExpr(
        *rows.columns,
        f"explode(sequence((number - 1) div {part_turns}, (count - 1) div {part_turns})) AS part",
        f"(count - 1) div {part_turns} + 1 AS parts",
    )
    return multi_part.union(single_part)


def _render_batch(
    rows: pa.RecordBatch,
    template: Template,
    loss_roles: Sequence[str],
    part_turns: int,
    schema: pa.Schema,
) -> pa.RecordBatch:
    all_turns = list(map(Turn, rows["role"].to_pylist(), rows["text"].to_pylist()))
    examples = []
    for start, end in pairwise(group_bounds(rows, ["conv_id", "part"])):
        metadata = {
            name: rows[name][start].as_py() for name in ("conv_id", "part", "parts")
        }
        turns, context_turns = all_turns[start:end], metadata["part"] * part_turns
        result = render_incrementally(template, turns, context_turns)
        spans = [
            span._asdict() | {"role": turn.role, "loss": turn.role in loss_roles}
            for turn, span in zip(turns[context_turns:], result.spans)
        ]
        examples.append(metadata | result._asdict() | {"spans": spans})
    return pa.RecordBatch.from_pylist(examples, schema)


def audit_examples(examples: DataFrame) -> DataFrame:
    """Compute round-trip counts and checksums per conversation for instruction template output.

    ``turns_sha256`` covers each turn's parsed role and text, both terminated by a line feed, and
    ``loss_sha256`` covers all unescaped text under the loss mask. Single-part conversations are
    audited before the shuffle. Digests must be computed in order, so the parts of a longer
    conversation stream through a single task, which holds one batch at a time.
    """

    def audit_single_part(examples: Iterator[dict]) -> Iterator[dict]:
        for example in examples:
            if example["parts"] == 1:
                example = {
                    "conv_id": example["conv_id"],
                    "audit": _audit_conversation([example]),
                }
            yield example

    def finalize_audits(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, audit), parts in groupby(rows, itemgetter("conv_id", "audit")):
            yield {"conv_id": conv_id} | (audit or _audit_conversation(parts))

    partly_audited = _map_dicts(
        examples,
        audit_single_part,
        f"{FORMATTED_SCHEMA}, audit struct<{_AUDIT_FIELDS}>",
    )
    partitioned = partly_audited.repartition(
        get_parallelism(examples.sparkSession), "conv_id"
    )
    ordered = partitioned.sortWithinPartitions("conv_id", "part")
    return _map_dicts(ordered, finalize_audits, f"conv_id bigint, {_AUDIT_FIELDS}")


def _map_dicts(
    df: DataFrame, transform: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        results = transform(
            row.as_py() for batch in batches for row in batch.to_struct_array()
        )
        for records in batched(results, 256):
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return map_partitions(df, process_partition, schema)


def _audit_conversation(parts: Iterable[dict]) -> dict:
    loss_digest = hashlib.sha256()
    totals = {"loss_chars": 0, "rewrites_history": False}
    for part in parts:
        formatted = part["formatted"]
        masked = (
            formatted[s["text_start"] : s["text_end"]]
            for s in part["spans"]
            if s["loss"]
        )
        loss_text = "".join(map(unescape, masked))
        loss_digest.update(loss_text.encode())
        totals["loss_chars"] += len(loss_text)
        totals["rewrites_history"] |= part["rewritten_at"] is not None
    # The last part holds the whole conversation.
    turns = parse_instructions(formatted)
    turns_digest = hashlib.sha256(
        "".join(f"{role}\n{text}\n" for role, text in turns).encode()
    )
    totals |= {"n_turns": len(turns), "formatted_chars": len(formatted)}
    digests = {
        "turns_sha256": turns_digest.hexdigest(),
        "loss_sha256": loss_digest.hexdigest(),
    }
    return totals | digests
