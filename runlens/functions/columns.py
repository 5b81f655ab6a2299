"""Column expressions used across the jobs.

All time arithmetic works on epoch microseconds, so results do not depend on
the session time zone: a minute, hour or UTC day boundary is the same on
every cluster whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from runlens.schema import AGENT_BUCKETS

_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def to_utc_datetime(value: str | dt.datetime | dt.date | None) -> dt.datetime:
    """Parse a UTC instant given as text or a datetime; naive means UTC, None means now."""
    if value is None:
        return dt.datetime.now(dt.timezone.utc)
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.strip().replace("Z", "+00:00").replace(" UTC", ""))
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def epoch_micros(value: str | dt.datetime | dt.date | None) -> int:
    """Microseconds since 1970-01-01 UTC of a UTC instant, None being now."""
    delta = to_utc_datetime(value) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def utc_literal(value: str | dt.datetime | dt.date | None, minus_hours: float = 0) -> Column:
    """A timestamp literal for a UTC instant (None: now), optionally moved back by hours.

    The value is computed here, so the optimizer sees a plain literal and can
    push comparisons against it into the Parquet scan.
    """
    micros = epoch_micros(value) - int(round(minus_hours * _MICROS_PER_HOUR))
    return F.timestamp_micros(F.lit(micros))


def floor_div(value: Column, unit: int) -> Column:
    """Exact floor division of a long by a positive constant: the dividend is
    first moved down to a multiple, so the division is exact."""
    return ((value - F.pmod(value, F.lit(unit))) / F.lit(unit)).cast("long")


def _floor_micros(ts: Column, unit: int) -> Column:
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(unit)))


def minute_floor(ts: Column) -> Column:
    """The start of the UTC minute that holds ``ts``."""
    return _floor_micros(ts, _MICROS_PER_MINUTE)


def hour_floor(ts: Column) -> Column:
    """The start of the UTC hour that holds ``ts``."""
    return _floor_micros(ts, _MICROS_PER_HOUR)


def window_floor(ts: Column, seconds: int) -> Column:
    """The start of the fixed window of ``seconds`` aligned to 1970-01-01 UTC."""
    return _floor_micros(ts, seconds * 1_000_000)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), _MICROS_PER_DAY).cast("int"))


def hour_minute_label(ts: Column) -> Column:
    """'HH:MM' of a timestamp on the UTC 24-hour clock."""
    minutes = floor_div(F.unix_micros(ts), _MICROS_PER_MINUTE)
    hour_of_day = F.pmod(floor_div(minutes, 60), F.lit(24))
    minute_of_hour = F.pmod(minutes, F.lit(60))
    return F.format_string("%02d:%02d", hour_of_day.cast("int"), minute_of_hour.cast("int"))


def truncating_div(numerator: str, denominator: str) -> Column:
    """``numerator div denominator`` on two columns named here: integer division
    truncating toward zero, null when the divisor is 0.

    The rollup store divides two longs this way before averaging, so every
    per-row mean goes through this one helper.
    """
    return F.expr(f"`{numerator}` div nullif(`{denominator}`, 0)")


def round_half_up(x: Column) -> Column:
    """Round to the nearest integer, halves up: floor(x + 0.5), as a long."""
    return F.floor(x + F.lit(0.5)).cast("long")


def one_decimal_pct(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half up to one decimal, in exact integer
    arithmetic: ((2000 * part + whole) div (2 * whole)) / 10; 0.0 when whole is 0.
    """
    num = F.lit(2000) * part.cast("long") + whole.cast("long")
    den = F.lit(2) * whole.cast("long")
    tenths = F.when(den != 0, (num - F.pmod(num, den)) / den)
    return F.coalesce(tenths / F.lit(10.0), F.lit(0.0))


def agent_bucket(agent_id: Column, buckets: int = AGENT_BUCKETS) -> Column:
    """Storage bucket of an agent id: the first 8 hex digits of the MD5 of its
    UTF-8 bytes, read as an unsigned number, modulo ``buckets``."""
    return F.pmod(F.conv(F.substring(F.md5(agent_id), 1, 8), 16, 10).cast("long"), F.lit(buckets)).cast(
        "int"
    )
