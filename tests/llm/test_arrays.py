"""Tests for the array helpers shared by the operators."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from mirrorhouse.llm.blocks import group_bounds, text_blocks
from mirrorhouse.llm.words import Words
from tests.llm.corpus import split_words

TEXTS = st.lists(st.text(" \t\n\x0b\x00\x1c\xa0abé", max_size=40), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_splits_words_and_hashes_all_their_bytes(texts):
    words = Words(pa.array(["skipped", *texts]).cast(pa.binary())[1:])
    expected = [word.encode() for text in texts for word in split_words(text)]
    assert [
        words.data[start:end].tobytes() for start, end in zip(words.starts, words.ends)
    ] == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    for width in (1, 3):
        ngrams = list(zip(*(expected[i:] for i in range(width))))
        hashes = words.window_hashes(width).tolist()
        assert (
            len(set(ngrams))
            == len(set(hashes))
            == len(set(zip(ngrams, hashes, strict=True)))
        )


def test_text_blocks_are_bounded_and_preserve_all_rows():
    texts = [b"x" * size for size in (0, 500, 500, 5000, 1, 900, 900)]
    blocks = [
        b["text"].to_pylist()
        for b in text_blocks([pa.record_batch({"text": texts})], 1000)
    ]
    assert sum(blocks, []) == texts
    assert all(sum(map(len, block[:-1])) < 1000 for block in blocks)


def test_null_keys_form_a_group():
    batch = pa.record_batch({"a": [None, None, 1, 1], "b": [0, 0, 0, 1]})
    assert group_bounds(batch, ["a", "b"]).tolist() == [0, 2, 3, 4]
