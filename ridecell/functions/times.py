"""Parsing of the meters' wall-clock time strings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A usable time string, once surrounding white space is gone: a date and a time
# of day, separated by a space or the letter T.
WALLCLOCK_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# White space removed from both ends before parsing.
WHITE_SPACE = " \t\n\r\f\u000b"


def _trim(text: Column) -> Column:
    return F.trim(text, F.lit(WHITE_SPACE))


def _from_trimmed(trimmed: Column) -> Column:
    # Once the text has the exact shape, Spark's string-to-timestamp cast reads
    # it (either separator) and yields null for impossible dates and times.
    return F.when(trimmed.rlike(WALLCLOCK_PATTERN), trimmed.try_cast(T.TimestampType()))


def parse_wallclock(text: Column) -> Column:
    """Timestamp of a ``yyyy-MM-dd HH:mm:ss`` string (space or ``T`` separator).

    The string is trimmed first.  Impossible calendar dates (February 30, hour
    24), slashes, junk, empty strings and nulls give null instead of failing.
    The value is read in the session time zone, which the jobs set to UTC.
    """
    return _from_trimmed(_trim(text))


def with_parsed_times(df: DataFrame, targets: Mapping[str, str]) -> DataFrame:
    """Adds one parsed timestamp column per ``{output: raw string column}``.

    Same rule as ``parse_wallclock``; the trimmed text is materialised as its
    own projection first, so each string is trimmed once although the rule
    reads it twice.
    """
    tmp = {out: f"__trimmed_{out}" for out in targets}
    staged = df.withColumns(
        {tmp[out]: _trim(F.col(src)) for out, src in targets.items()}
    )
    parsed = staged.withColumns({out: _from_trimmed(F.col(tmp[out])) for out in targets})
    return parsed.drop(*tmp.values())


def format_wallclock(ts: Column) -> Column:
    """The ``yyyy-MM-dd HH:mm:ss`` text of a timestamp in the session time zone."""
    return F.date_format(ts, TIME_FORMAT)
