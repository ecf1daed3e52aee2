"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled documents. For inference, each full text is
split into overlapping fixed-length windows. The windows of a block are scored in batches, and each
document is assigned the most likely language across its windows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorhouse.llm.arrays import byte_view, expand_counts
from mirrorhouse.llm.blocks import map_blocks
from mirrorhouse.llm.byte_cnn import PAD, ByteCnn
from mirrorhouse.llm.corpus import text_bytes, text_or_empty
from mirrorhouse.workspace import scratch_space, stage

UNDETERMINED = "und"
WINDOW_BYTES = 128

_LETTER = r"\p{L}"
_EXCERPT_BYTES = 512
_TRAINING_BATCH_SIZE = 64
_MIN_CROP_BYTES = 6
_INFERENCE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class LanguageModel:
    """A small ``network`` (a few thousand parameters) and the ``languages`` its classes map to."""

    languages: tuple[str, ...]
    network: ByteCnn


def train_language_model(
    labelled: DataFrame, max_documents: int = 6000, steps: int = 800, seed: int = 0
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns of at most ``max_documents`` rows.

    Each row contributes an excerpt of at most 512 bytes, which bounds training time and memory. Rows
    with no language or no letters are skipped, and duplicate rows count once. If no rows remain, the
    model has no languages. The result is deterministic regardless of input partitioning.
    """
    sample = _sample_training_data(labelled, max_documents)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    network = ByteCnn(max(len(languages), 1), seed=seed)
    if len(languages) > 1:
        network.fit(
            _random_crops(sample["excerpt"].combine_chunks(), labels, seed), steps
        )
    return LanguageModel(tuple(languages), network)


@scratch_space()
def _sample_training_data(labelled: DataFrame, max_documents: int) -> pa.Table:
    """Sample roughly the same number of excerpts per language, keeping all rows of rare ones."""
    language_counts = stage(labelled.groupBy("lang").count())
    text_hash = F.xxhash64("text")
    content = F.col("text").cast("binary")
    start = F.pmod(
        text_hash, F.greatest(F.length(content) - _EXCERPT_BYTES + 1, F.lit(1))
    ).cast("int")
    # The row's expected rank in a random ordering of its language's rows.
    expected_rank = (text_hash / 2.0**64 + 0.5) * F.col("count")
    return (
        labelled.select("lang", "text")
        .filter(F.col("text").rlike(_LETTER))
        .join(language_counts, "lang")
        .select(expected_rank, "lang", content.substr(start + 1, F.lit(_EXCERPT_BYTES)))
        .toDF("place", "lang", "excerpt")
        .filter(F.col("place") <= max_documents)
        .distinct()
        .orderBy("place", "lang")
        .limit(max_documents)
        .toArrow()
    )


def _random_crops(
    excerpts: pa.Array, labels: np.ndarray, seed: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield window batches indefinitely; half the windows are truncated to mimic short or final ones."""
    rng = np.random.default_rng(seed)
    data, offsets = byte_view(excerpts)
    while True:
        row_idx = rng.integers(len(labels), size=_TRAINING_BATCH_SIZE)
        lengths = rng.integers(_MIN_CROP_BYTES, WINDOW_BYTES // 2, _TRAINING_BATCH_SIZE)
        lengths[::2] = WINDOW_BYTES
        max_shift = np.maximum(offsets[row_idx + 1] - offsets[row_idx] - lengths, 0)
        starts = offsets[row_idx] + rng.integers(max_shift + 1)
        yield _build_windows(
            data, starts, np.minimum(starts + lengths, offsets[row_idx + 1])
        ), labels[row_idx]


def _build_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one padded row per slice of ``data``, with ASCII letters lowercased."""
    positions = starts[:, None] + np.arange(WINDOW_BYTES)
    symbols = data.take(positions, mode="clip")
    symbols = symbols | ((symbols >= ord("A")) & (symbols <= ord("Z"))) * np.int16(0x20)
    symbols[positions >= ends[:, None]] = PAD
    return symbols


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from ``text``, returning ``doc_id``, ``lang_pred`` and ``score``.

    The score is the predicted language's mean probability (0 to 1) over the windows, so
    mixed-language texts score lower. The result is ``und`` with score 0 if the text is null or has
    no letters, or if the model has no languages. Long texts are not truncated. Ties are broken by
    language name. Null ids and duplicate rows are preserved. Empty input returns no rows. Other
    columns are not read.
    """
    has_letter = text_or_empty().rlike(_LETTER).alias("has_letter")
    texts = docs.select(docs["doc_id"].cast("bigint"), has_letter, text_bytes())
    schema = "doc_id bigint, lang_pred string, score double"
    return map_blocks(texts, partial(_predict_block, model=model), schema)


def _predict_block(block: pa.RecordBatch, model: LanguageModel) -> pa.RecordBatch:
    data, offsets = byte_view(block["text"])
    is_scorable = block["has_letter"].to_numpy(zero_copy_only=False) & bool(
        model.languages
    )
    # Overlap windows just enough for the widest filter to cover every byte n-gram.
    stride = WINDOW_BYTES - max(model.network.widths) + 1
    doc_indices, window_indices = expand_counts(
        is_scorable * -(-np.diff(offsets) // stride)
    )

    mean_log_probs, mean_probs = np.zeros((2, len(block), max(len(model.languages), 1)))
    for batch_start in range(0, len(doc_indices), _INFERENCE_BATCH_SIZE):
        doc_idx = doc_indices[batch_start : batch_start + _INFERENCE_BATCH_SIZE]
        starts = (
            offsets[doc_idx]
            + stride * window_indices[batch_start : batch_start + _INFERENCE_BATCH_SIZE]
        )
        log_probs = model.network.log_probabilities(
            _build_windows(data, starts, offsets[doc_idx + 1])
        )
        weight = (
            np.minimum(offsets[doc_idx + 1] - starts, stride)
            / np.diff(offsets)[doc_idx]
        )
        np.add.at(mean_log_probs, doc_idx, weight[:, None] * log_probs)
        np.add.at(mean_probs, doc_idx, weight[:, None] * np.exp(log_probs))

    best_class = mean_log_probs.argmax(axis=1)
    predictions = pa.array([UNDETERMINED, *model.languages]).take(
        is_scorable * (best_class + 1)
    )
    score = mean_probs[np.arange(len(block)), best_class].clip(0, 1).round(5)
    return pa.record_batch(
        {"doc_id": block["doc_id"], "lang_pred": predictions, "score": score}
    )
