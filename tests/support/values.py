"""Standard-library reference implementations of value parsing, normalization and casting."""

import re
from datetime import UTC, datetime
from html.parser import HTMLParser

from pandas._libs.parsers import STR_NA_VALUES

_TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?)?", re.ASCII
)


def is_missing(text: str | None) -> bool:
    return text is None or text in STR_NA_VALUES


def instant(text) -> datetime | None:
    if (
        not isinstance(text, str)
        or not _TIMESTAMP_PATTERN.fullmatch(text)
        or text[11:13] == "24"
    ):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def spreadsheet(moment: datetime | None) -> str | None:
    return moment and f"{moment:%m/%d}/{moment.year:04d} {moment:%H:%M:%S}"


def looks_like_html(text: str | None) -> bool:
    for fragment in (text or "").lower().split("<")[1:]:
        tag = re.match(r"([a-z]+)[ >]", fragment.lstrip())
        if tag and tag[1] in (
            "p",
            "ul",
            "li",
            "strong",
            "em",
            "span",
            "div",
            "br",
            "a",
        ):
            return True
    return False


def fold(text: str) -> str:
    return " ".join(text.split()).lower()


def html_text(text: str | None) -> str:
    text_nodes = []
    parser = HTMLParser()
    parser.handle_data = lambda data: text_nodes.append(
        "" if parser.cdata_elem else data
    )
    parser.feed(text or "")
    parser.close()
    return fold("".join(text_nodes))


def normalize(text: str | None, html: bool = False) -> str:
    if is_missing(text):
        return ""
    return html_text(text) if html else fold(text)


def normalize_rows(
    rows: list[list], html_indices: set[int] | None = None
) -> list[tuple]:
    if html_indices is None:
        sample = [cell for row in rows[:10] for cell in enumerate(row)]
        html_indices = {col_idx for col_idx, text in sample if looks_like_html(text)}
    return [
        tuple(normalize(text, i in html_indices) for i, text in enumerate(row))
        for row in rows
    ]


def is_castable(text: str, kind: str) -> bool:
    if kind == "boolean":
        return text.lower() in ("true", "false")
    if kind in ("date", "timestamp"):
        return instant(text) is not None and (kind == "timestamp" or len(text) == 10)
    if kind == "string":
        return True
    number_match = re.fullmatch(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", text)
    if number_match is None:
        return False
    if number_match[2] or number_match[3]:
        return kind == "double"
    return -(2**63) <= int(text) < 2**63


def infer_column_type(texts) -> str:
    texts = [text for text in texts if text]
    dtypes = ("boolean", "bigint", "double", "date", "timestamp") if texts else ()
    return next(
        (dtype for dtype in dtypes if all(is_castable(text, dtype) for text in texts)),
        "string",
    )


def typed(text: str | None, kind: str):
    converters = {
        "boolean": lambda value: value.lower() == "true",
        "bigint": int,
        "double": float,
        "date": lambda value: instant(value).date(),
        "timestamp": instant,
        "string": str,
    }
    return converters[kind](text) if text else None
