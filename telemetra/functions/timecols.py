"""Time helpers that never depend on the session time zone: all buckets are UTC epoch arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z, the range of
# times the stores accept.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999

# The furthest time from 1970, in milliseconds, that a timestamp column can hold.
MAX_STORED_MS = (2**63 - 1) // 1000

# ISO-8601 date-time with Z or a numeric offset; seconds and the offset's minutes may be missing.
ISO_ZONED = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def zoned_timestamp(text: Column) -> Column:
    """The instant of ISO-8601 text with a zone (see ``ISO_ZONED``); null for other text and impossible dates."""
    # Spark's cast takes a zone only after seconds.
    with_seconds = F.regexp_replace(text, "^(.{16})(?=[Z+-])", "$1:00")
    return F.when(text.rlike(ISO_ZONED), with_seconds.try_cast("timestamp"))


def ms_in_range(ms: Column) -> Column:
    return ms.between(F.lit(MIN_EPOCH_MS), F.lit(MAX_EPOCH_MS))


def floor_micros(ts: Column, step_micros: int) -> Column:
    """Start of the epoch-aligned interval of ``step_micros`` holding ``ts`` (floor, also before 1970)."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step_micros)))


def utc_hour(ts: Column) -> Column:
    return floor_micros(ts, MICROS_PER_HOUR)


def utc_date(ts: Column) -> Column:
    us = F.unix_micros(ts)
    days = (us - F.pmod(us, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def truncate_to_ms(ts: Column) -> Column:
    """Drop sub-millisecond digits toward zero."""
    return F.timestamp_millis(F.unix_millis(ts))


def seconds_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))
