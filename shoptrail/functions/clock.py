"""Arithmetic on Unix seconds.

Devices with wrong clocks log any 64-bit value, so these expressions work before 1970 and do not
overflow. None depends on the session's time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_S = 3_600
DAY_S = 86_400
UTC = "UTC"

_MAX_EPOCH_S = 2**63 - 1
_EPOCH_WEEKDAY = 3


def floor_div(value: Column, width: int) -> Column:
    """Integer division towards minus infinity."""
    return F.call_function("div", value, F.lit(width)) - (value % width < 0).cast(
        "long"
    )


def add_seconds(epoch_s: Column, seconds: int) -> Column:
    """The time ``seconds`` later, or the last second there is."""
    return F.least(epoch_s, F.lit(_MAX_EPOCH_S - seconds)) + seconds


def bucket_since(epoch_s: Column, origin_s: int, width_s: int) -> Column:
    """Number of whole periods of ``width_s`` between the origin and the time."""
    origin_bucket, origin_offset = divmod(origin_s, width_s)
    short = (F.pmod(epoch_s, width_s) < origin_offset).cast("long")
    return floor_div(epoch_s, width_s) - origin_bucket - short


def day_no(epoch_s: Column) -> Column:
    """UTC days since 1970-01-01."""
    return floor_div(epoch_s, DAY_S)


def day_of_week(epoch_s: Column, zone: str = UTC) -> Column:
    """Weekday in a time zone; Monday is 0."""
    return F.pmod(day_no(_to_local_seconds(epoch_s, zone)) + _EPOCH_WEEKDAY, 7).cast(
        "int"
    )


def hour_of_day(epoch_s: Column, zone: str = UTC) -> Column:
    """Hour in a time zone, from 0 to 23."""
    return (F.pmod(_to_local_seconds(epoch_s, zone), DAY_S) / HOUR_S).cast("int")


def _to_local_seconds(epoch_s: Column, zone: str) -> Column:
    if zone == UTC:
        return epoch_s
    in_calendar = epoch_s.between(-(2**40), 2**40)
    shifted = F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(epoch_s), zone))
    return F.when(in_calendar, shifted).otherwise(epoch_s)
