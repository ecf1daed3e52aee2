"""Detect HTML and convert it to plain text, entirely within the JVM."""

from collections import defaultdict
from functools import cache
from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

from mirrorhouse.functions.columns import let
from mirrorhouse.functions.text import WHITE_SPACE, fold_text

# Opening tags that identify a column as rich text.
RICH_TEXT_TAGS = ("p", "ul", "li", "strong", "em", "span", "div", "br", "a")

_RICH_TEXT = f"(?i)<{WHITE_SPACE}*+(?:{'|'.join(RICH_TEXT_TAGS)})[ >]"

# Possessive quantifiers prevent stack overflows when matching long values.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_COMMENT = r"!--.*?-->"
_SCRIPT_OR_STYLE = (
    rf"(script|style)(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1(?=[\s/>])[^>]*+>|\z)"
)
_TAG = rf"/?[a-z]{_ATTRIBUTES}>"
_DECLARATION = r"(?!!--)[/!?][^>]*+>"
# Unclosed markup is captured and restored, so no text is lost or scanned twice.
# The lookahead comes first because Java keeps a lookbehind's capture even if the match fails.
_TRUNCATED_MARKUP = r"(?=[a-z/!?])(?<=(<))(.*+)"
_MARKUP = (
    f"(?is)<(?:{_COMMENT}|{_SCRIPT_OR_STYLE}|{_TAG}|{_DECLARATION}|{_TRUNCATED_MARKUP})"
)

_LEADING_ENTITY = r"^(?:#[0-9]++|#[xX][0-9a-fA-F]++|[A-Za-z][A-Za-z0-9]*+);?"
_FREQUENT_ENTITIES = ("amp;", "nbsp;", "quot;", "lt;", "gt;")


def looks_like_html(text: Column) -> Column:
    """Check whether ``text`` has an opening tag from ``RICH_TEXT_TAGS``. Null input yields null."""
    return text.contains("<") & text.rlike(_RICH_TEXT)


def html_to_text(text: Column) -> Column:
    """Convert HTML to plain text normalized by ``fold_text``. Null input yields ``''``.

    Tags, comments, scripts and styles are stripped with no separator, then entities are decoded once.
    """
    stripped = F.when(text.contains("<"), F.regexp_replace(text, _MARKUP, "$2$3"))
    decoded = let(F.coalesce(stripped, text, F.lit("")), decode_entities)
    return let(decoded, fold_text)


def decode_entities(text: Column) -> Column:
    """Decode named and numeric HTML5 entities. Unknown entities are left unchanged."""
    segments = F.transform(
        F.split(text, "&"),
        lambda segment, i: F.when(i > 0, _decode_after_ampersand(segment)).otherwise(
            segment
        ),
    )
    return F.when(text.contains("&"), F.array_join(segments, "")).otherwise(text)


def _decode_after_ampersand(segment: Column) -> Column:
    def decode(entity: Column) -> Column:
        character = F.when(
            entity.startswith("#"), let(_parse_code_point(entity), _decode_code_point)
        ).when(
            entity != "",
            F.try_element_at(_named_entities()[F.substring(entity, 1, 1)], entity),
        )
        suffix = F.substr(segment, F.length(entity) + 1)
        return F.coalesce(F.concat(character, suffix), F.concat(F.lit("&"), segment))

    return let(F.regexp_extract(segment, _LEADING_ENTITY, 0), decode)


@cache
def _named_entities() -> Column:
    """Build an HTML5 entity map per initial. Spark map lookups are linear, so common names go first."""
    names = sorted(
        html5,
        key=lambda name: (
            name not in _FREQUENT_ENTITIES,
            name[:-1] not in name2codepoint,
        ),
    )
    entries_by_initial = defaultdict(list)
    for name in names:
        entries_by_initial[name[0]].append(f"{name}\x1f{html5[name]}")
    separators = (F.lit("\x1e"), F.lit("\x1f"))
    map_args = []
    for initial, entries in entries_by_initial.items():
        map_args += [
            F.lit(initial),
            F.str_to_map(F.lit("\x1e".join(entries)), *separators),
        ]
    return F.create_map(*map_args)


def _parse_code_point(entity: Column) -> Column:
    """Parse a numeric entity's code point. Eight digits exceed the Unicode range in either base."""
    digits = F.regexp_extract(entity, "^#[xX]?0*([0-9a-fA-F]{1,8})", 1)
    return (
        F.when(entity.rlike("^#[xX]"), F.conv(digits, 16, 10))
        .otherwise(digits)
        .cast("long")
    )


def _decode_code_point(code: Column) -> Column:
    """Decode a code point per HTML5: 128 to 159 as Windows-1252, and invalid values as U+FFFD."""
    cp1252_chars = "".join(
        bytes([n]).decode("cp1252", "ignore") or chr(n) for n in range(128, 160)
    )
    is_invalid = ~code.between(1, 0x10FFFF) | code.between(0xD800, 0xDFFF)
    utf32 = F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(code), 8, "0")))
    return (
        F.when(is_invalid, "\ufffd")
        .when(
            code.between(128, 159),
            F.substring(F.lit(cp1252_chars), (code - 127).cast("int"), 1),
        )
        .otherwise(F.decode(utf32, "UTF-32"))
    )
