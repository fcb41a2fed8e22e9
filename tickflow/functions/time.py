"""Time conversions.

All exchange-time arithmetic is done on epoch microseconds, so results do not
depend on the session time zone and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickflow.config import (
    EXCHANGE_UTC_OFFSET_SECONDS,
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
)

_OFFSET_US = EXCHANGE_UTC_OFFSET_SECONDS * MICROS_PER_SECOND

# ISO-8601 date-time with optional seconds and fraction and a zone ('Z' or +hh:mm).
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})$"
DIGITS_PATTERN = r"^[0-9]+$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def integral_div(col: Column | str, n: int) -> Column:
    """Integer division truncating toward zero, without a round trip through double."""
    return F.call_function("div", _c(col), F.lit(n))


def floor_div(col: Column | str, n: int) -> Column:
    """Exact floor division of an integer column by a positive constant."""
    c = _c(col)
    return integral_div(c - F.pmod(c, F.lit(n)), n)


def epoch_nanos_to_timestamp(col: Column | str) -> Column:
    """Epoch nanoseconds -> timestamp, converted by whole microseconds."""
    return F.timestamp_micros(integral_div(_c(col).cast("bigint"), 1000))


def epoch_micros_to_timestamp(col: Column | str) -> Column:
    return F.timestamp_micros(_c(col).cast("bigint"))


def parse_iso_instant(col: Column | str) -> Column:
    """ISO-8601 text with a zone offset or 'Z' -> timestamp; anything else -> null."""
    c = _c(col)
    with_seconds = F.regexp_replace(c, r"^(.{16})(?=[Z+-])", "$1:00")
    return F.when(c.rlike(ISO_INSTANT_PATTERN), with_seconds.try_cast("timestamp"))


def parse_trade_time(col: Column | str) -> Column:
    """Trade time text: all digits are epoch microseconds, otherwise ISO-8601 with offset."""
    c = _c(col)
    return F.when(
        c.rlike(DIGITS_PATTERN), F.timestamp_micros(c.try_cast("bigint"))
    ).otherwise(parse_iso_instant(c))


def exchange_micros(ts: Column | str) -> Column:
    """Microseconds since the epoch on the exchange's wall clock."""
    return F.unix_micros(_c(ts)) + F.lit(_OFFSET_US)


def exchange_date(ts: Column | str) -> Column:
    """Calendar date of an instant in exchange time."""
    return F.date_from_unix_date(floor_div(exchange_micros(ts), MICROS_PER_DAY).cast("int"))


def exchange_micros_of_day(ts: Column | str) -> Column:
    """Microseconds since exchange-local midnight."""
    return F.pmod(exchange_micros(ts), F.lit(MICROS_PER_DAY))


def exchange_seconds_of_day(ts: Column | str) -> Column:
    return integral_div(exchange_micros_of_day(ts), MICROS_PER_SECOND).cast("int")


def bucket_start(ts: Column | str, minutes: int | Column) -> Column:
    """Start of the exchange-clock bucket of ``minutes`` containing ``ts``."""
    if isinstance(minutes, Column):
        width = minutes.cast("bigint") * F.lit(MICROS_PER_MINUTE)
    else:
        width = F.lit(minutes * MICROS_PER_MINUTE)
    local = exchange_micros(ts)
    return F.timestamp_micros(local - F.pmod(local, width) - F.lit(_OFFSET_US))


def date_start_instant(d: Column | str) -> Column:
    """The instant of exchange-local midnight starting date ``d``."""
    return F.timestamp_micros(
        F.unix_date(_c(d)).cast("bigint") * F.lit(MICROS_PER_DAY) - F.lit(_OFFSET_US)
    )


def week_start(d: Column | str) -> Column:
    """Monday on or before date ``d``."""
    c = _c(d)
    return F.date_sub(c, F.pmod(F.dayofweek(c) + F.lit(5), F.lit(7)).cast("int"))


def month_start(d: Column | str) -> Column:
    return F.trunc(_c(d), "month")


def is_weekday(d: Column | str) -> Column:
    """Monday to Friday (dayofweek: 1 = Sunday ... 7 = Saturday)."""
    return F.dayofweek(_c(d)).between(2, 6)


def iso_utc_text(ts: Column | str) -> Column:
    """ISO-8601 UTC text ('2024-03-04T02:01:00Z', fraction only when present), session-zone free."""
    us = F.unix_micros(_c(ts))
    day = floor_div(us, MICROS_PER_DAY).cast("int")
    sod = F.pmod(us, F.lit(MICROS_PER_DAY))
    secs = integral_div(sod, MICROS_PER_SECOND)
    frac = F.pmod(sod, F.lit(MICROS_PER_SECOND))
    base = F.format_string(
        "%sT%02d:%02d:%02d",
        F.date_from_unix_date(day).cast("string"),
        integral_div(secs, 3600),
        integral_div(F.pmod(secs, F.lit(3600)), 60),
        F.pmod(secs, F.lit(60)),
    )
    return F.concat(
        base, F.when(frac != 0, F.format_string(".%06d", frac)).otherwise(F.lit("")), F.lit("Z")
    )


def trading_date_text(ts: Column | str) -> Column:
    """The exchange date of an instant as 'yyyy-MM-dd' text (the vendor's request bound)."""
    return exchange_date(ts).cast("string")
