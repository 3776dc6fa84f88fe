"""Expressions for ``timestamp_ntz`` values. None of them depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
_FRACTION_PATTERN = r"(\.\d{1,9})?"


def try_timestamp(text: Column, fraction: bool) -> Column:
    """Parse a full timestamp, or return null if invalid. ``fraction`` allows fractional seconds."""
    pattern = _TIMESTAMP_PATTERN + _FRACTION_PATTERN * fraction + r"\z"
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def parse_timestamp(
    text: Column, strict: bool = False, complaint: str = "Unreadable time: "
) -> Column:
    """Parse a valid timestamp in the exact format ``yyyy-MM-dd HH:mm:ss``.

    Invalid input becomes null. With ``strict``, it instead raises an error prefixed with
    ``complaint``, and fractional seconds are allowed. Null input always returns null.
    """
    parsed = try_timestamp(text, fraction=strict)
    if not strict:
        return parsed
    parse_error = F.raise_error(F.concat(F.lit(complaint), text))
    return F.coalesce(parsed, F.when(text.isNotNull(), parse_error))


def bucket_offset(time: Column, anchor: Column, seconds: int = 3600) -> Column:
    """Return the bucket index of ``time`` relative to ``anchor``, floored: a second early is -1."""
    elapsed_seconds = (time - anchor).cast("decimal(18,6)").cast("double")
    return F.floor(elapsed_seconds / seconds).cast("int")
