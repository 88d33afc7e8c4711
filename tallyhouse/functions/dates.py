"""Date and timestamp column expressions."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel end date for open periods, which have no later stock count.
OPEN_END_DATE = date(2099, 1, 1)

# CSV increment names are this prefix followed by a YYYYMMDD_HHMM timestamp.
INCREMENT_PREFIX = "visits_incr_"


def month_start(day: Column | str) -> Column:
    return F.trunc(day, "month")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a naive ``datetime`` to a TIMESTAMP_NTZ literal without time zone conversion."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def format_increment_name(timestamp: Column) -> Column:
    """Build an increment name from a TIMESTAMP_NTZ, using the suffix ``undated`` for null.

    Avoids ``date_format``, which converts through the session time zone and shifts times in a DST gap.
    """
    yyyymmdd = F.year(timestamp) * 10_000 + F.month(timestamp) * 100 + F.day(timestamp)
    hhmm = F.hour(timestamp) * 100 + F.minute(timestamp)
    suffix = F.concat(F.lpad(yyyymmdd, 8, "0"), F.lit("_"), F.lpad(hhmm, 4, "0"))
    return F.concat(F.lit(INCREMENT_PREFIX), F.coalesce(suffix, F.lit("undated")))
