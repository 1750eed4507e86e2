"""Parsing and formatting of UTC instants, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY-MM-DDTHH:MM:SS, optional fraction, then Z.
ISO_UTC = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z\z"
# YYYY-MM-DD, space or T, HH:MM:SS, optional fraction, optional Z.
LOOSE_UTC = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?\z"


def parse_iso_utc(col: Column) -> Column:
    """Strict ISO instant with a Z suffix; NULL for any other text or an impossible date."""
    return F.when(col.rlike(ISO_UTC), col.try_cast("timestamp"))


def parse_loose_utc(col: Column) -> Column:
    """Date, space or T, time, optional fraction and Z, always read as UTC."""
    iso = F.concat(F.regexp_replace(F.regexp_replace(col, " ", "T"), "Z$", ""), F.lit("Z"))
    return F.when(col.rlike(LOOSE_UTC), iso.try_cast("timestamp"))


def date_start_utc(col: Column) -> Column:
    """A date as the timestamp of its 00:00 UTC."""
    return F.timestamp_seconds(F.unix_date(col).cast("bigint") * 86400)


def utc_wall_clock(col: Column) -> Column:
    """The UTC wall-clock time of an instant, as timestamp_ntz."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), col.cast("timestamp_ntz"))


def utc_text(col: Column) -> Column:
    """Timestamp as 'YYYY-MM-DD HH:MM:SS' in UTC."""
    return F.date_format(utc_wall_clock(col), "yyyy-MM-dd HH:mm:ss")


def utc_date(col: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(utc_wall_clock(col))


def utc_hour_start(col: Column) -> Column:
    """The instant at the start of the instant's UTC hour."""
    seconds = F.unix_seconds(col)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))
