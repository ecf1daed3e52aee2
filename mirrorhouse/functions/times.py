"""Parse exported datetime strings and format dates for spreadsheets.

Timestamps are timezone-naive and represent UTC. Results never depend on the session time zone,
where daylight saving transitions would shift some wall-clock times by an hour.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONTH_AND_DAY = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_LEAP_YEAR = r"\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"
_HOUR_AND_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_DATE = rf"(?!0000)(?:\d{{4}}-(?:{_MONTH_AND_DAY})|(?:{_LEAP_YEAR})-02-29)"
_TIME = rf"{_HOUR_AND_MINUTE}:[0-5]\d(?:\.\d+)?(?:Z|[+-]{_HOUR_AND_MINUTE})?"
_ISO_PARTS = r"^(.\d++)-(\d\d)-(\d\d)( .{8}).*+"


def is_datetime_string(text: Column) -> Column:
    """Check whether ``text`` is a valid ``yyyy-MM-dd`` with an optional time, fraction and zone."""
    return text.rlike(rf"^{_DATE}(?:[T ]{_TIME})?\z")


def parse_time(text: Column) -> Column:
    """Parse a datetime string to UTC, truncated to microseconds. Invalid input yields null."""
    offset = F.substring(text, -6, 6)
    has_offset = (F.octet_length(text) > 19) & (
        offset.startswith("+") | offset.startswith("-")
    )
    local_time = F.left(text, F.length(text) - 6).cast("timestamp_ntz")
    utc_time = F.when(
        has_offset, local_time - offset.cast("interval hour to minute")
    ).otherwise(text.cast("timestamp_ntz"))
    return F.when(is_datetime_string(text), utc_time)


def format_spreadsheet_time(timestamp: Column) -> Column:
    """Format a timestamp or date as ``MM/dd/yyyy HH:mm:ss``, which spreadsheets parse as a date."""
    timestamp_ntz = timestamp.cast("timestamp_ntz")
    # date_format is much faster but uses the session time zone. Spark prunes the unused branch.
    formatted = F.date_format(timestamp_ntz, "MM/dd/yyyy HH:mm:ss")
    fallback = F.regexp_replace(timestamp_ntz.cast("string"), _ISO_PARTS, "$2/$3/$1$4")
    return F.when(F.current_timezone().isin("UTC", "Etc/UTC"), formatted).otherwise(
        fallback
    )


def run_stamp() -> str:
    """Return the local time as ``yyyyMMdd_HHmmss``, used to name all files of a run."""
    return datetime.now().strftime("%Y%m%d_%H%M%S")
