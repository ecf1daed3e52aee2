"""Normalize text so that the same value compares equal across exports."""

from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that spreadsheets, databases and DataFrame libraries export for missing values.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Unicode whitespace (including the no-break space) and the four ASCII separator control characters.
WHITE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"

# Any whitespace run except a single space, which is too common to replace needlessly.
_IRREGULAR_SPACE = f"{WHITE_SPACE}(?:{WHITE_SPACE}++|(?<! ))"


def is_missing(text: Column, tokens: Collection[str] = MISSING_TOKENS) -> Column:
    """Check whether ``text`` is null or exactly matches one of ``tokens``."""
    # Parsing one SQL expression is much faster than building a literal for each token.
    literals = ", ".join(f"string(x'{token.encode().hex()}')" for token in tokens)
    return text.isNull() | F.array_contains(
        F.expr(f"array({literals})::array<string>"), text
    )


def blank_missing(text: Column) -> Column:
    """Replace missing values with ``''``, leaving other text unchanged."""
    return F.when(is_missing(text), "").otherwise(text)


def fold_text(text: Column) -> Column:
    """Collapse each whitespace run to a single space, then trim and lowercase the text."""
    # Most values are printable ASCII, and checking for that is much cheaper than a replacement.
    is_clean_ascii = text.rlike(r"^(?>[ -~]*)\z") & ~text.contains("  ")
    collapsed = F.when(is_clean_ascii, text).otherwise(
        F.regexp_replace(text, _IRREGULAR_SPACE, " ")
    )
    return F.lower(F.trim(collapsed))


def normalize_text(
    text: Column, clean: Callable[[Column], Column] = fold_text
) -> Column:
    """Normalize a value for comparison: return ``''`` if it is missing, else ``clean(text)``."""
    return F.when(is_missing(text), "").otherwise(clean(text))


def canonical_number(text: Column) -> Column:
    """Strip redundant zeros from a decimal (``'09.50'`` becomes ``'9.5'``). Other text yields null.

    The result remains a string, so numbers of any length compare exactly.
    """
    no_leading_zeros = F.regexp_replace(text, r"^(-?)0+(?=\d)", "$1")
    trimmed = F.regexp_replace(no_leading_zeros, r"\.0++\z|(\.\d*[1-9])0++\z", "$1")
    return F.when(
        text.rlike(r"^-?\d+(?:\.\d+)?\z"), F.regexp_replace(trimmed, r"^-0\z", "0")
    )
