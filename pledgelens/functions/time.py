"""Epoch conversion and calendar keys.

Campaign times arrive as Unix epoch seconds.  They are converted to
``TIMESTAMP_NTZ`` wall-clock values so that every later calendar function
(date, month, quarter, weekday) is independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest epoch second that still converts: 3001-01-19 07:59:59 UTC.  Negative
# epochs and anything above this bound (for example milliseconds stored by
# mistake) convert to NULL.
MAX_EPOCH_SECONDS = 32536771199


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_datetime(epoch: Column | str, tz: str = "UTC") -> Column:
    """Epoch seconds to a zone-less wall-clock datetime in ``tz``.

    NULL for NULL, negative or out-of-range input.  The arithmetic starts from
    a ``TIMESTAMP_NTZ`` literal, so the session time zone plays no part.
    """
    e = _col(epoch)
    base = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc = F.when(e.between(0, MAX_EPOCH_SECONDS), F.timestamp_add("SECOND", e, base))
    if tz.upper() == "UTC":
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def valid_epoch(epoch: Column | str) -> Column:
    """Epoch seconds that convert to a datetime; NULL for all others."""
    e = _col(epoch)
    return F.when(e.between(0, MAX_EPOCH_SECONDS), e)


def days_between(end: Column | str, start: Column | str) -> Column:
    """Calendar days between the date parts of two datetimes (time of day ignored)."""
    return F.datediff(_col(end), _col(start)).cast("bigint")


def year_month(ts: Column | str) -> Column:
    """``yyyy-MM`` label of a datetime; NULL stays NULL."""
    return F.date_format(_col(ts), "yyyy-MM")


def year_of(ts: Column | str) -> Column:
    return F.year(_col(ts)).cast("bigint")


def quarter_label(ts: Column | str) -> Column:
    """``Q1`` to ``Q4``; NULL for a NULL datetime."""
    return F.concat(F.lit("Q"), F.quarter(_col(ts)).cast("string"))


def day_of_week(ts: Column | str) -> Column:
    """1 for Sunday through 7 for Saturday."""
    return F.dayofweek(_col(ts)).cast("bigint")
