"""Date and time expressions. All use epoch arithmetic, so they are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyline.domain import LOCAL_UTC_OFFSET_HOURS

MICROS_PER_SECOND = 1_000_000
MINUTE, HOUR, DAY = 60, 3_600, 86_400

# By default, Spark writes JSON timestamps with only millisecond precision.
JSON_MICROSECONDS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

# Years 1 to 9999, in epoch seconds.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def epoch_to_timestamp(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, truncating fractional seconds. Out-of-range values become null."""
    return F.when(
        epoch_seconds.between(*_EPOCH_SECONDS_RANGE),
        F.timestamp_seconds(epoch_seconds.try_cast("long")),
    )


def seconds_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def interval_start(ts: Column, interval_seconds: int) -> Column:
    """Return the start of the epoch-aligned interval containing the timestamp."""
    return F.timestamp_micros(_floor_micros(ts, interval_seconds))


def interval_end(ts: Column, interval_seconds: int) -> Column:
    """Return the exclusive end of the epoch-aligned interval containing the timestamp."""
    return F.timestamp_micros(
        _floor_micros(ts, interval_seconds) + interval_seconds * MICROS_PER_SECOND
    )


def local_date(ts: Column, utc_offset_hours: int = 0) -> Column:
    """Return the local date at the given UTC offset."""
    return F.date_from_unix_date(
        F.floor(_local_epoch_seconds(ts, utc_offset_hours) / DAY).cast("int")
    )


def local_hour(ts: Column, utc_offset_hours: int = 0) -> Column:
    """Return the local hour (0 to 23) at the given UTC offset."""
    return F.floor(F.pmod(_local_epoch_seconds(ts, utc_offset_hours), DAY) / HOUR).cast(
        "int"
    )


def format_compact_timestamp(
    ts: Column, utc_offset_hours: int = LOCAL_UTC_OFFSET_HOURS
) -> Column:
    """Format a timestamp as ``YYYYMMDD_HHMMSS`` at the given UTC offset."""
    second_of_day = F.pmod(_local_epoch_seconds(ts, utc_offset_hours), DAY)
    date_str = F.date_format(local_date(ts, utc_offset_hours), "yyyyMMdd")
    return F.format_string(
        "%s_%02d%02d%02d",
        date_str,
        F.floor(second_of_day / HOUR),
        F.floor(second_of_day % HOUR / MINUTE),
        second_of_day % MINUTE,
    )


def format_version_name(prefix: Column, ts: Column, version: Column) -> Column:
    """Format ``<prefix>_YYYYMMDD_HHMMSS_NN`` in local time.

    ``NN`` is ``version``, zero-padded to at least two digits. Returns null if ``version`` is null.
    """
    return F.when(
        version.isNotNull(),
        F.format_string("%s_%s_%02d", prefix, format_compact_timestamp(ts), version),
    )


def _floor_micros(ts: Column, interval_seconds: int) -> Column:
    micros = F.unix_micros(ts)
    return micros - F.pmod(micros, interval_seconds * MICROS_PER_SECOND)


def _local_epoch_seconds(ts: Column, utc_offset_hours: int) -> Column:
    return F.unix_seconds(ts) + utc_offset_hours * HOUR
