"""Wall-clock times as column values."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock(value: datetime) -> Column:
    """``value`` as a time without a zone.  Written as text, so that neither the zone of the
    machine nor that of the session moves it."""
    return F.expr(f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'")
