"""Dates and times written as text in messages and keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickstack.functions.numbers import WHITE_SPACE

# A bar time: zone-less exchange-local text.
# Years start at 0001, as in Python's datetime; Spark's calendar would accept 0000.
BAR_TIME_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_KEY_DATE_PATTERN = r"^((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})(?:\z|[ T])"
_DAY_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strip_space(text: Column) -> Column:
    """``text`` without leading and trailing white space (see
    :data:`tickstack.functions.numbers.WHITE_SPACE`)."""
    return F.regexp_replace(text, rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def key_date(key: Column) -> Column:
    """Calendar date of a message key: the trimmed key must start with a valid
    ``yyyy-MM-dd`` followed by its end, a space or ``T``; else NULL."""
    trimmed = strip_space(key)
    day = F.regexp_extract(trimmed, _KEY_DATE_PATTERN, 1)
    return F.when(trimmed.rlike(_KEY_DATE_PATTERN), day.try_cast("date"))


def day_of_text(text: Column) -> Column:
    """Date of the first ten characters of ``text`` read as ``yyyy-MM-dd``, NULL if invalid."""
    day = F.substring(text, 1, 10)
    return F.when(day.rlike(_DAY_PATTERN), day.try_cast("date"))


def bar_time(text: Column) -> Column:
    """TIMESTAMP_NTZ of a ``yyyy-MM-dd HH:mm:ss`` bar time, NULL if not of that form."""
    return F.when(text.rlike(BAR_TIME_PATTERN), text.try_cast("timestamp_ntz"))
