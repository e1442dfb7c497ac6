"""Time expressions that mean the same in any session time zone (all UTC)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_text(value: dt.datetime | str) -> str:
    """A time with its offset, as SQL reads it; naive values and strings are UTC wall time."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    return f"{value}+00:00"


def utc_timestamp(value: dt.datetime | str) -> Column:
    """TIMESTAMP literal; naive values and strings are UTC wall time."""
    return F.lit(utc_text(value)).cast("timestamp")


def ntz_timestamp(value: dt.datetime | str) -> Column:
    """TIMESTAMP_NTZ literal (wall time, no zone)."""
    if isinstance(value, dt.datetime):
        value = value.replace(tzinfo=None).isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def utc_floor(c: str | Column, seconds: int) -> Column:
    """Floor a TIMESTAMP to a multiple of ``seconds`` since the epoch (UTC)."""
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(_col(c)) / step) * step)


def utc_date(c: str | Column) -> Column:
    """Calendar date of a TIMESTAMP in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / 86_400_000_000).cast("int"))


def to_utc_wall(c: str | Column) -> Column:
    """TIMESTAMP -> TIMESTAMP_NTZ holding its UTC wall time."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(c).cast("timestamp_ntz"))


def ntz_as_utc(c: str | Column) -> Column:
    """TIMESTAMP_NTZ wall time read as UTC -> TIMESTAMP."""
    return F.to_timestamp(F.concat(F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss.SSSSSS"),
                                   F.lit("Z")), "yyyy-MM-dd HH:mm:ss.SSSSSSX")


def json_ts_utc(c: str | Column) -> Column:
    """JSON text 'YYYY-MM-DD HH:MM:SS.ffffff' read as UTC -> TIMESTAMP (NULL if malformed)."""
    return F.try_to_timestamp(F.concat(_col(c), F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSX"))


def json_ts_ntz(c: str | Column) -> Column:
    """JSON text 'YYYY-MM-DD HH:MM:SS.ffffff' -> TIMESTAMP_NTZ (NULL if malformed)."""
    return to_utc_wall(json_ts_utc(c))


def lag_seconds(later: str | Column, earlier: str | Column) -> Column:
    """Difference of two TIMESTAMPs in seconds, to the microsecond."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / 1_000_000.0
