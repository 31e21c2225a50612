"""Event-time conversions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MICROS = 1_000_000


def from_epoch_seconds(col: str | Column) -> Column:
    """UTC timestamp of an epoch-seconds number."""
    return F.timestamp_seconds(F.col(col) if isinstance(col, str) else col)


def from_epoch_millis(col: str | Column) -> Column:
    """UTC timestamp of an epoch-milliseconds number, keeping the milliseconds."""
    return F.timestamp_millis(F.col(col) if isinstance(col, str) else col)


def micros(col: str | Column) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(F.col(col) if isinstance(col, str) else col)


def from_micros(col: Column) -> Column:
    return F.timestamp_micros(col)


def parse_log_time(text: Column) -> Column:
    """Parse ``dd/MM/yyyy:HH:mm:ss`` or ``dd/MM/yy:HH:mm:ss`` (meaning 20yy) as UTC.

    Anything else, including impossible dates such as 31 February or hour 25,
    gives NULL.
    """
    four_digit = F.regexp_replace(text, r"^(\d{2}/\d{2}/)(\d{2}):", "$120$2:")
    shaped = text.rlike(r"^\d{2}/\d{2}/(\d{2}|\d{4}):\d{2}:\d{2}:\d{2}$")
    zoned = F.concat(four_digit, F.lit(" +0000"))
    return F.when(shaped, F.try_to_timestamp(zoned, F.lit("dd/MM/yyyy:HH:mm:ss Z")))


def utc_day(ts: str | Column) -> Column:
    """UTC date of a timestamp, whatever the session's time zone."""
    seconds = F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def utc_text(ts: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session's time zone."""
    second = F.pmod(F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts), F.lit(86400))
    clock = F.format_string("%02d:%02d:%02d", F.floor(second / 3600), F.floor(second / 60) % 60, second % 60)
    return F.concat(utc_day(ts).cast("string"), F.lit(" "), clock)
