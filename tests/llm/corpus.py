"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import hashlib
import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorhouse.llm.corpus import DOCUMENT_COLUMNS, DOCUMENT_SCHEMA

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "doc variant row group digest spans n_words N_Removed kept words cut head node block a.b"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi né ru sa ti vo ße ya"
) -> str:
    """Generate random words. Texts from different seeds share no long word sequence."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Build (ID, text) rows with nulls, shared passages and duplicate texts, IDs and rows."""
    passage = generate_text(1, 60)
    body = generate_text(2, 300)
    return [
        *(
            (
                doc_id,
                f"{generate_text(doc_id, 30)} {passage}\n{generate_text(-doc_id, 5 + doc_id)}",
            )
            for doc_id in range(10, 40)
        ),
        *(
            (doc_id, apply_random_edits(body, doc_id, doc_id % 5))
            for doc_id in range(40, 60)
        ),
        (-5, generate_text(3, 40_000) + " " + passage),
        (60, None),
        (61, ""),
        (62, " \t\r\n\x0b\x0c"),
        (63, "two words"),
        (64, "two \t words"),
        (65, "ha " * 400),
        (66, "x" * 3000),
        (67, f"  {generate_text(4, 50)}\n\n{generate_text(4, 50)}\r\n"),
        (
            68,
            f"{generate_text(5, 60)} \x00\x1c\xa0\u2003日本語 😀 "
            + body.replace(" ", "\n ", 90),
        ),
        (69, generate_text(6, 70)),
        (69, generate_text(6, 70)),
        (70, generate_text(7, 70)),
        (70, generate_text(8, 70)),
        (None, generate_text(7, 70)),
        (None, generate_text(9, 70)),
        (None, None),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = False
) -> DataFrame:
    """Build a multi-partition DataFrame from rows of ID, text and optional language and source."""
    padded_rows = [(*row, None, None, None)[:5] for row in rows]
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()]
    columns = [
        pa.array([row[i] for row in padded_rows], dtype)
        for i, dtype in enumerate(types)
    ]
    df = spark.createDataFrame(
        pa.table(columns, DOCUMENT_COLUMNS), DOCUMENT_SCHEMA
    ).coalesce(3)
    return df.select(
        "*",
        *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES if clashing),
    )


def id_sort_key(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id


def expected_deduplicated_words(
    rows: list[tuple], window: int
) -> dict[tuple, list[str]]:
    """Map each distinct (ID, text) to the words left after removing previously seen windows."""
    seen, deduplicated = set(), {}
    for row in sorted({row[:2] for row in rows}, key=lambda row: id_sort_key(row[0])):
        words, removed_indices = split_words(row[1]), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed_indices.update(range(start, start + window))
            seen.add(passage)
        deduplicated[row] = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
    return deduplicated


def expected_deduplicated_bytes(
    rows: list[tuple], length: int
) -> dict[tuple, tuple[bytes, int]]:
    """Map each distinct (ID, text) to (bytes outside repeated substrings, removed span count)."""
    texts = {row[:2]: (row[1] or "").encode() for row in rows}
    counts = Counter(
        t[i : i + length] for t in texts.values() for i in range(len(t) - length + 1)
    )
    deduplicated = {}
    for row, text in texts.items():
        removed_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                removed_mask[i : i + length] = b"\1" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        deduplicated[row] = kept_bytes, len(re.findall(b"\1+", removed_mask))
    return deduplicated


def expected_similarity_clusters(rows: list[tuple]) -> list[tuple]:
    """Return (ID, cluster ID, edge count, keep flag) for each row by comparing all pairs."""
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in (split_words(row[1]) for row in rows)
    ]
    clusters = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for a, left in enumerate(shingles):
        for b, right in enumerate(shingles[:a]):
            if 5 * min(len(left), len(right)) < 4 * max(len(left), len(right)):
                continue
            if 9 * len(left & right) >= 4 * (len(left) + len(right)):
                degrees[a] += 1
                degrees[b] += 1
                for member in (merged := clusters[a] | clusters[b]):
                    clusters[member] = merged
    representatives = [
        min(members, key=lambda i: (id_sort_key(rows[i][0]), i)) for members in clusters
    ]
    return [
        (row[0], rows[representative][0], degree, representative == i)
        for i, (row, representative, degree) in enumerate(
            zip(rows, representatives, degrees)
        )
    ]
