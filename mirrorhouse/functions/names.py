"""Column functions for archive, table and folder names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mirrorhouse.storage import MAX_NAME_BYTES


def is_archive(file_name: Column) -> Column:
    """Check whether a file is a ``.zip`` (case-sensitive) directly inside its export folder."""
    return file_name.endswith(".zip") & ~file_name.contains("/")


def stem(file_name: Column) -> Column:
    """Strip the last extension from a file name."""
    return F.regexp_replace(file_name, r"\.[^.]*\z", "")


def table_name(file_name: Column) -> Column:
    """The table that a file loads into: ``'Users (1).zip'`` gives ``'users_1'``. May be empty."""
    return F.btrim(
        F.regexp_replace(F.lower(stem(file_name)), "[^a-z0-9]+", "_"), F.lit("_")
    )


def to_storable_name(file_name: Column) -> Column:
    """Shorten names over the length limit. Column equivalent of ``storage.storable_name``."""
    affixes = F.substring(file_name, 1, 24), F.substring(file_name, -28, 28)
    shortened = F.concat_ws("-", affixes[0], F.md5(file_name), affixes[1])
    return F.when(F.octet_length(file_name) > MAX_NAME_BYTES, shortened).otherwise(
        file_name
    )


def to_folder_name(text: Column) -> Column:
    """Encode text as a single safe path segment, leaving ordinary names unchanged.

    Uses URL encoding with ``~`` instead of ``%``, which Spark would decode in partition folders.
    Wildcards, a leading dot and the empty string are also escaped.
    """
    encoded = F.replace(F.url_encode(text), F.lit("*"), F.lit("%2A"))
    dot_escaped = F.regexp_replace(encoded, r"^\.", "%2E")
    return F.when(text == "", "~").otherwise(F.translate(dot_escaped, "%", "~"))


def from_folder_name(name: Column) -> Column:
    """Decode a name produced by ``to_folder_name``."""
    decoded = F.url_decode(F.translate(name, "~", "%"))
    return F.when(name == "~", "").otherwise(decoded)


def subfolder_path(root: str, *column_names: str) -> Column:
    """Build a path under ``root`` with one segment for the encoded value of each column."""
    return F.concat_ws(
        "/", F.lit(root), *(to_folder_name(F.col(name)) for name in column_names)
    )
