"""Calendar columns derived from UTC epoch seconds.

All of them work on the epoch number itself, so results do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(epoch_s) -> Column:
    """The UTC calendar date of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(_col(epoch_s) / SECONDS_PER_DAY).cast("int"))


def calendar_year(epoch_s) -> Column:
    """Calendar year of the UTC instant."""
    return F.year(utc_date(epoch_s))


def iso_week(epoch_s) -> Column:
    """ISO week number (1 to 53) of the UTC instant.

    Paired with :func:`calendar_year` as is, 2024-12-30 is ``(2024, 1)``.
    """
    return F.weekofyear(utc_date(epoch_s))


def year_week(epoch_s) -> list[Column]:
    """``year`` and ``week`` columns for weekly bucketing."""
    return [calendar_year(epoch_s).alias("year"), iso_week(epoch_s).alias("week")]


def iso_weekday(epoch_s) -> Column:
    """ISO day of week, 1 Monday to 7 Sunday, in UTC."""
    # 1970-01-01 was a Thursday (ISO day 4).
    days = F.floor(_col(epoch_s) / SECONDS_PER_DAY)
    return (F.pmod(days + 3, F.lit(7)) + 1).cast("int")


def utc_hour(epoch_s) -> Column:
    """Hour of day, 0 to 23, in UTC."""
    return F.floor(F.pmod(_col(epoch_s), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def hour_start(epoch_s) -> Column:
    """Timestamp of the start of the UTC hour holding the instant."""
    e = _col(epoch_s)
    return F.timestamp_seconds(e - F.pmod(e, F.lit(3600)))
