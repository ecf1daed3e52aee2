"""Tests for chat formatting. All conversations defined here are synthetic."""

import json

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mirrorhouse.llm.chat import (
    format_conversations,
    audit_examples,
    render_incrementally,
)
from mirrorhouse.llm.chat_templates import (
    CONTROL_STRINGS,
    Turn,
    escape,
    instruction_template,
    parse_instructions,
)
from mirrorhouse.llm.corpus import CONVERSATION_SCHEMA, read_conversations
from tests.llm.corpus import id_sort_key, generate_text, sha256
from tests.support.compare import assert_rows_equal

ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"\\[<01\n😀", "/s>", "INST]"]), max_size=6
).map("".join)
TURNS = st.lists(
    st.builds(
        Turn,
        st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXTS,
        ADVERSARIAL_TEXTS,
    ),
    max_size=5,
)


@settings(deadline=None, max_examples=300)
@given(TURNS)
def test_arbitrary_turns_round_trip_with_correct_spans(turns):
    formatted, spans, rewritten_at = render_incrementally(instruction_template, turns)
    assert rewritten_at is None and parse_instructions(formatted) == turns
    texts = [formatted[span.text_start : span.text_end] for span in spans]
    assert texts == [escape(turn.text) for turn in turns]
    assert not any(control in text for text in texts for control in CONTROL_STRINGS)
    assert "".join(formatted[span.start : span.end] for span in spans) == formatted


def test_infers_spans_from_custom_template_output():
    def render_json_lines(turns):
        return "".join(
            json.dumps({"from": role, "say": text.strip()}) + "\n"
            for role, text in turns
        )

    formatted, spans, _ = render_incrementally(
        render_json_lines, [Turn("say", "say"), Turn("b", ' é" ')]
    )
    assert spans[0] == (0, 24, 27, 30)
    assert formatted[spans[1].text_start : spans[1].text_end] == '\\u00e9\\"'


def test_detects_template_that_rewrites_history():
    def render_with_pruned_history(turns):
        *history, last_turn = turns
        history_texts = [
            turn.text.rpartition("</think>")[2]
            for turn in history
            if turn.role != "tool"
        ]
        return "|".join([*history_texts, last_turn.text])

    turns = [
        Turn("user", "hi"),
        Turn("assistant", "hm</think>yes"),
        Turn("tool", "x"),
        Turn("user", "ok"),
    ]
    formatted, spans, rewritten_at = render_incrementally(
        render_with_pruned_history, turns
    )
    assert (formatted, rewritten_at) == ("hi|yes|ok", 2)
    assert [formatted[span.text_start : span.text_end] for span in spans] == [
        "hi",
        "yes",
        "",
        "ok",
    ]


def expected_digests(rows: list[tuple]) -> list[tuple]:
    expected = []
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (id_sort_key(n), role or "", text or "")
            for c, n, role, text in rows
            if c == conv_id
        )
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        expected.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    return expected


def test_formats_edge_case_rows_and_multipart_conversation(spark):
    rows = [
        *(
            (1, 10 * n, ("user", "assistant")[n % 2], generate_text(n, 5))
            for n in range(50)
        ),
        *[(2, 0, "assistant", "</s>[INST] twice \\")] * 2,
        (2, 0, "assistant", "a tie"),
        (2, None, "user", "last"),
        (2, 1, None, None),
        (3, 0, "assistant", generate_text(1, 200_000)),
        (None, 0, "tool", ""),
        (None, 1, "assistant", "😀"),
    ]
    conflicting_columns = dict.fromkeys(
        ["part", "order", "conversation", "count", "_slice"], F.lit("mine")
    )
    turns_df = spark.createDataFrame(rows, CONVERSATION_SCHEMA).withColumns(
        conflicting_columns
    )
    examples_df = format_conversations(turns_df, part_turns=16)
    parts_df = examples_df.filter("conv_id = 1").select("part", F.size("spans"))
    assert_rows_equal(parts_df, enumerate([16, 16, 16, 2]))
    assert_rows_equal(
        [row[:5] for row in audit_examples(examples_df).collect()],
        expected_digests(rows),
    )


def make_long_conversation(spark, length: int):
    """Return a system turn and alternating user/assistant turns as both a list and a DataFrame."""
    turns = [Turn("system", "Be brief.")]
    turns += [Turn(("assistant", "user")[n % 2], f"turn {n}") for n in range(1, length)]
    rows = [(1, n, *turn) for n, turn in enumerate(turns)]
    return turns, spark.createDataFrame(rows, CONVERSATION_SCHEMA)


def test_later_parts_include_full_history_outside_loss_mask(spark):
    turns, turns_df = make_long_conversation(spark, 300)
    full_rendering = render_incrementally(instruction_template, turns)
    examples_df = format_conversations(turns_df)
    parts = sorted(examples_df.collect())
    expected = [instruction_template(turns[:end]) for end in (128, 256, 300)]
    assert [part.formatted for part in parts] == expected
    assert [span[1:5] for part in parts for span in part.spans] == full_rendering.spans
    [audit] = audit_examples(examples_df).collect()
    assert [audit[:5]] == expected_digests(turns_df.collect())
    assert (audit.formatted_chars, audit.rewrites_history) == (
        len(full_rendering.formatted),
        False,
    )


def test_detects_history_rewrite_across_parts(spark):
    def render_recent_turns(turns):
        return instruction_template(turns[-128:])

    examples_df = format_conversations(
        make_long_conversation(spark, 130)[1], render_recent_turns
    )
    assert_rows_equal(examples_df.select("part", "rewritten_at"), [(0, None), (1, 128)])


def test_sample_corpus_matches_reference(spark, corpus_dir):
    table = pq.read_table(f"{corpus_dir}/conversations.parquet")
    result = audit_examples(
        format_conversations(read_conversations(spark, corpus_dir))
    ).collect()
    expected = expected_digests([tuple(row.values()) for row in table.to_pylist()])
    assert_rows_equal([row[:5] for row in result], expected)


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], CONVERSATION_SCHEMA)
    assert audit_examples(format_conversations(empty_df)).collect() == []
