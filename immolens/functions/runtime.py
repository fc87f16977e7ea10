"""Crawl run stamps.

A run is stamped with local time as text, such as ``2018-10-28T02:30:00.000+0200``.
Text order misorders runs when the offset changes (the clock-change night), so
every job orders runs by the instant the stamp denotes, never by its text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format of the run stamp written by the crawler: local time with a numeric offset.
RUN_STAMP_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSZ"


def run_time(part: str | Column = "part") -> Column:
    """The instant of a run stamp as a timestamp; NULL when the text does not parse."""
    col = F.col(part) if isinstance(part, str) else part
    return F.try_to_timestamp(col, F.lit(RUN_STAMP_PATTERN))


def run_id(part: str | Column = "part") -> Column:
    """A path-safe, time-zone-free partition value for a run: its epoch milliseconds."""
    return F.unix_millis(run_time(part))
