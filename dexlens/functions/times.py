"""Chain times (epoch seconds) as timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The first second of year 1 and the last of year 9999, UTC.
FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799


def chain_time(created_at: str | Column = "created_at") -> Column:
    """The instant of a chain time; null outside the years 1 to 9999, which a feed can hold by mistake."""
    seconds = F.col(created_at) if isinstance(created_at, str) else created_at
    return F.when(seconds.between(FIRST_SECOND, LAST_SECOND), F.timestamp_seconds(seconds))
