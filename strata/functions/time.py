"""Time literals without a time zone.

A Python ``datetime`` passed to ``F.lit`` becomes a zoned timestamp that is
converted through the Python process's and the session's time zones; going
through text keeps a wall-clock load time exactly as it is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal holding exactly ``value``'s wall-clock time."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
