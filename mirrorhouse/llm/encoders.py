"""Encoders that load public tokenizer files and tokenize the distinct chunks of a block of texts.

Both tokenizer types have boundaries that no token can cross. Splitting a text at these boundaries
yields *chunks*, usually a word with its leading space, and the text's token ids are the
concatenated ids of its chunks. Most chunks in a block are duplicates and need tokenizing only once.

Each encoder embeds its vocabulary (1-2 MB), so executors don't need a copy of the file.
"""

import hashlib
import json
import os
from abc import ABC, abstractmethod
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from typing import ClassVar, NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

from mirrorhouse.llm.arrays import (
    binary_array,
    byte_view,
    list_array,
    counts_to_offsets,
)
from mirrorhouse.llm.words import is_space


class Chunks(NamedTuple):
    """Dictionary-encoded texts: text ``t`` is ``distinct[layout[bounds[t]:bounds[t + 1]]]``."""

    distinct: pa.Array
    layout: np.ndarray
    bounds: np.ndarray


def gather_token_ids(
    ids: pa.ListArray, layout: np.ndarray, bounds: np.ndarray
) -> pa.ListArray:
    """Assemble each text's token ids from the ``ids`` of the distinct chunks; see ``Chunks``."""
    gathered = ids.take(layout[bounds[0] : bounds[-1]])
    return list_array(gathered.values, gathered.offsets.to_numpy()[bounds - bounds[0]])


@dataclass(frozen=True)
class Encoder(ABC):
    """Base class for encoders, holding a tokenizer file's name and content."""

    name: str
    content: bytes = field(repr=False)
    default_file: ClassVar[str]

    @classmethod
    def load(cls, path: str | os.PathLike | None = None) -> Self:
        """Load the tokenizer from ``path``, defaulting to ``default_file`` in ``TOKENIZER_DIR``."""
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], cls.default_file)
        )
        return cls(file.stem, file.read_bytes())

    @property
    def version(self) -> str:
        """A version string that changes whenever the vocabulary does."""
        return f"{self.name}@{hashlib.sha256(self.content).hexdigest()[:8]}"

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode ``texts`` (UTF-8 bytes) as token ids, without adding BOS or EOS tokens."""
        chunks = self.split(texts)
        return gather_token_ids(
            self.segment(chunks.distinct), chunks.layout, chunks.bounds
        )

    @abstractmethod
    def split(self, texts: pa.Array) -> Chunks:
        """Split texts at boundaries that no token can cross."""

    @abstractmethod
    def segment(self, chunks: pa.Array) -> pa.ListArray:
        """Return the token ids of each chunk."""


def _build_chunks(
    data: np.ndarray, offsets: np.ndarray, split_before: np.ndarray
) -> Chunks:
    is_boundary = np.append(split_before, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = binary_array(data, boundaries).dictionary_encode()
    return Chunks(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


# Pre-tokenization pattern that byte-level BPE applies before merging.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


class BytePairEncoder(Encoder):
    """A byte-level BPE encoder for ``tokenizers`` files that matches that library's ids exactly.

    Most chunks use ``tiktoken``, which runs the same merges several times faster. Chunks fall back
    to ``tokenizers`` if they contain an added token or a character at or above U+0800, where the
    two libraries may follow different Unicode versions.
    """

    default_file = "byte_bpe_50k.json"

    def split(self, texts: pa.Array) -> Chunks:
        data, offsets = byte_view(texts)
        return _build_chunks(data, offsets, self._may_cut(data, offsets))

    def _may_cut(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mark safe splits: the last whitespace before a word never joins the previous token."""
        starts_word = np.append(
            _byte_pair_model(self.content).opens_word.take(data), False
        )
        starts_word[offsets] = False
        return is_space(data) & starts_word[1:]

    def segment(self, chunks: pa.Array) -> pa.ListArray:
        model = _byte_pair_model(self.content)
        data, offsets = byte_view(chunks)
        use_fallback = np.maximum.reduceat(data, offsets[:-1]) >= 0xE0
        for token in model.added_tokens:
            use_fallback |= pc.match_substring(chunks, token).to_numpy(
                zero_copy_only=False
            )

        # A chunk starting at a safe split can follow any other, so most are batched into one call.
        starts_batch = ~self._may_cut(data, offsets)[offsets[:-1]] | (
            use_fallback != np.roll(use_fallback, 1)
        )
        starts_batch[:1] = True
        id_batches = [np.empty(0, np.int32)]
        for start, end in pairwise([*np.flatnonzero(starts_batch), len(chunks)]):
            text = data[offsets[start] : offsets[end]].tobytes().decode()
            if use_fallback[start]:
                id_batches.append(
                    model.library.encode(text, add_special_tokens=False).ids
                )
            else:
                id_batches.append(
                    model.merger.encode_to_numpy(text, disallowed_special=())
                )
        ids = np.concatenate(id_batches, dtype=np.int32, casting="unsafe")
        return list_array(
            ids, np.searchsorted(counts_to_offsets(model.token_bytes[ids]), offsets)
        )


class _BytePairModel:
    def __init__(self, content: bytes):
        spec = json.loads(content)
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added = spec["added_tokens"]
        if (
            (spec["model"]["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or spec["normalizer"]
            or any(
                t["lstrip"] or t["rstrip"] or len(t["content"].split()) != 1
                for t in added
            )
        ):
            raise ValueError(
                "only plain byte-level BPE files can be encoded chunk by chunk"
            )

        # The vocabulary maps printable bytes to themselves and the rest to U+0100 onwards.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_decoder = dict(enumerate(sorted(set(range(256)) - set(printable)), 0x100))
        self.added_tokens = {token["content"].encode(): token["id"] for token in added}
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): token_id
            for token, token_id in spec["model"]["vocab"].items()
            if token.encode() not in self.added_tokens
        }
        self.library = tokenizers.Tokenizer.from_buffer(content)
        self.merger = tiktoken.Encoding(
            "byte-level",
            pat_str=_BYTE_LEVEL_SPLIT,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self.token_bytes = np.zeros(self.library.get_vocab_size(), np.int32)
        for token, token_id in (ranks | self.added_tokens).items():
            self.token_bytes[token_id] = len(token)
        self.opens_word = np.arange(256) > 0x20
        self.opens_word[
            _MULTIBYTE_SPACE_LEAD_BYTES + [token[0] for token in self.added_tokens]
        ] = False


_byte_pair_model = lru_cache(maxsize=2)(_BytePairModel)

SPACE_MARKER = "▁"


class SentencePieceEncoder(Encoder):
    """A SentencePiece encoder that matches the ``sentencepiece`` library's ids exactly.

    The model's normalizer replaces spaces with markers. If no piece has a marker after another
    character, a chunk is a *marker-prefixed word*: a run of markers and the text up to the next
    marker. Otherwise pieces may cross word boundaries, so each chunk is a whole text.
    """

    default_file = "piece_bpe_32k.model"

    @property
    def splits_into_words(self) -> bool:
        """Whether each marker-prefixed word can be tokenized independently."""
        return _sentencepiece_model(self.content).splits_into_words

    def split(self, texts: pa.Array) -> Chunks:
        if not self.splits_into_words:
            data, offsets = byte_view(texts)
            return _build_chunks(data, offsets, np.zeros(len(data), bool))
        # Store markers as spaces, which take one byte instead of three.
        marker = SPACE_MARKER.encode()
        normalized = [
            text and b" " + text.replace(marker, b" ") for text in texts.to_pylist()
        ]
        data, offsets = byte_view(pa.array(normalized, pa.binary()))
        is_marker = data == 0x20
        return _build_chunks(data, offsets, is_marker & ~np.roll(is_marker, 1))

    def segment(self, chunks: pa.Array) -> pa.ListArray:
        model = _sentencepiece_model(self.content)
        words = chunks.to_pylist()
        if self.splits_into_words:
            # SentencePiece re-adds the leading marker unless the text is empty.
            encoded = model.library.encode([word[1:] for word in words], num_threads=1)
            ids = [
                pieces or [model.library.piece_to_id(SPACE_MARKER)]
                for pieces in encoded
            ]
        else:
            ids = model.library.encode(words, num_threads=1)
        return pa.array(ids, pa.list_(pa.int32()))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, preserving nulls."""
        processor = _sentencepiece_model(self.content).library
        texts = [
            processor.decode(row.values.to_numpy().tolist()) if row.is_valid else None
            for row in ids
        ]
        return pa.array(texts, pa.string())


class _SentencePieceModel:
    # Spaces, a tab, a ligature and an uppercase letter, to detect normalizers that rewrite text.
    _PROBE = " A  ﬁ\t "

    def __init__(self, content: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = self.library.id_to_piece(list(range(self.library.vocab_size())))
        preserves_text = self.library.normalize(
            self._PROBE
        ) == f" {self._PROBE}".replace(" ", SPACE_MARKER)
        crosses_words = any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces
        )
        self.splits_into_words = (
            preserves_text and SPACE_MARKER in pieces and not crosses_words
        )


_sentencepiece_model = lru_cache(maxsize=2)(_SentencePieceModel)
