"""Represent CSV records as field arrays, so files with different schemas can share a DataFrame."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Templates for format_string: %1$s is the delimiter and %2$s is the quote character.
_QUOTED_BODY = r"[^%2$s]*(?:%2$s%2$s[^%2$s]*)*+"
_DELIMITED_FIELD = rf"\%1$s((?:%2$s{_QUOTED_BODY}%2$s?)?+[^\%1$s]*)"
_OUTER_QUOTES = rf"^%2$s({_QUOTED_BODY})%2$s?"
_QUOTED_FIELD = rf"%2$s(?<![^\%1$s]%2$s){_QUOTED_BODY}%2$s?"

_STRICT_FIELD = r'(?:"(?>[^"]*)(?:""[^"]*)*+"|(?>[^",]*))'


def split_fields(
    record: Column, delimiter: Column | str = ",", quote: Column | str = '"'
) -> Column:
    """Split a record into fields and unquote them. A quote is special only at the start of a field.

    ``delimiter`` and ``quote`` must be single non-alphanumeric characters.
    """
    delimiter, quote = F.lit(delimiter), F.lit(quote)

    def unquote(field: Column) -> Column:
        stripped = F.regexp_replace(
            field, F.format_string(_OUTER_QUOTES, delimiter, quote), "$1"
        )
        unescaped = F.replace(stripped, F.repeat(quote, 2), quote)
        return F.when(field.startswith(quote), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(delimiter, record), F.format_string(_DELIMITED_FIELD, delimiter, quote)
    )
    return F.when(record.contains(quote), F.transform(raw_fields, unquote)).otherwise(
        F.split(record, F.concat(F.lit("\\"), delimiter))
    )


def count_fields(
    record: Column, delimiter: Column | str = ",", quote: Column | str = '"'
) -> Column:
    """Count the fields that ``split_fields`` would return, at a fraction of its cost."""
    delimiter, quote = F.lit(delimiter), F.lit(quote)
    stripped = F.regexp_replace(
        record, F.format_string(_QUOTED_FIELD, delimiter, quote), ""
    )
    unquoted_text = F.when(record.contains(quote), stripped).otherwise(record)
    return count_char(unquoted_text, delimiter) + 1


def is_strictly_quoted(record: Column) -> Column:
    """Check whether every comma-separated field is either fully quoted or contains no quotes."""
    return ~record.contains('"') | record.rlike(
        rf"^{_STRICT_FIELD}(?:,{_STRICT_FIELD})*+\z"
    )


def count_char(text: Column, character: Column | str) -> Column:
    """Count the occurrences of an ASCII character in ``text``."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def join_fields(fields: Column) -> Column:
    """Join an array of strings into a comma-separated record. Nulls become empty fields."""

    def quote(field: Column) -> Column:
        escaped = F.concat(
            F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(field.rlike(r'[",\r\n]'), escaped).otherwise(field)

    return F.array_join(F.transform(fields, quote), ",", "")


def empty_as_null(fields: Column) -> Column:
    """Replace empty strings in ``fields`` with null."""
    return F.transform(fields, lambda field: F.when(field != "", field))


def select_fields(fields: Column, positions: Column) -> Column:
    """Select the fields at zero-based ``positions``, with null for out-of-range positions."""
    return F.transform(positions, lambda position: F.get(fields, position))


def header_index(name: Column, header: Column) -> Column:
    """Return the zero-based index of the first ``name`` in a header, or -1 if it is absent."""
    return (F.array_position(header, name) - 1).cast("int")


def lowercase_header(header: Column) -> Column:
    """Lowercase a header to match SQL's case-insensitive column resolution."""
    return F.transform(header, lambda name: F.lower(name))
