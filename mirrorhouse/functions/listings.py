"""Parse JSON listings whose schema varies between responses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mirrorhouse.functions.columns import let

# JSON paths to a listing's items, in order of precedence.
ITEM_PATHS = ("$", "$.Items", "$.Objects")

_END_SENTINEL = "end of body"


def parse_listing_items(body: Column, item_schema: str) -> Column:
    """Parse a listing into an array of ``item_schema`` structs. Non-object items become null.

    Return an empty array for JSON without items, and null if ``body`` is null or invalid JSON.
    """
    items_type = f"array<struct<{item_schema}>>"
    # The parser stops after one value, so append a sentinel to detect trailing text.
    wrapped_body = F.try_parse_json(
        F.concat(F.lit("["), body, F.lit(f',"{_END_SENTINEL}"]'))
    )

    def extract_items(document: Column) -> Column:
        paths = [path.replace("$", "$[0]") for path in ITEM_PATHS]
        candidates = [F.try_variant_get(document, path, items_type) for path in paths]
        is_fully_parsed = F.try_variant_get(document, "$[1]", "string") == _END_SENTINEL
        return F.when(
            is_fully_parsed, F.coalesce(*candidates, F.array().cast(items_type))
        )

    return let(wrapped_body, extract_items)


def json_text(value: Column) -> Column:
    """Return a variant's text if it is a JSON string, else null. A cast would accept numbers too."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def non_empty_json_text(value: Column) -> Column:
    """Like ``json_text``, but return null for the empty string."""
    return F.when(value.cast("string") != "", json_text(value))
