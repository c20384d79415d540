"""Time-zone helpers: zone validation, local wall clock and local-hour flooring.

All instants are TimestampType values read in a UTC session; local wall-clock
times are TimestampNTZType.
"""

from __future__ import annotations

import functools
import zoneinfo

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000


@functools.lru_cache(maxsize=1)
def _python_zones() -> frozenset[str]:
    return frozenset(zoneinfo.available_timezones())


def known_zones(spark: SparkSession) -> list[str]:
    """IANA zone names the JVM can also resolve, as a sorted list.

    The list is the zone catalogue, a few hundred names, so it is safe to
    inline as a set literal.
    """
    jvm_zones = set(spark.sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds())
    return sorted(_python_zones() & jvm_zones)


def resolve_zone(tz: Column, zones: list[str]) -> Column:
    """The zone name when it is a known IANA zone (exact spelling), else 'UTC'."""
    return F.when(tz.isin(*zones), tz).otherwise(F.lit("UTC"))


def local_time(instant: Column, zone: Column) -> Column:
    """The wall-clock time of an instant in a zone, as timestamp_ntz."""
    return F.from_utc_timestamp(instant, zone).cast("timestamp_ntz")


def local_midnight(day: Column, zone: Column) -> Column:
    """The instant of local midnight at the start of a date in a zone."""
    return F.to_utc_timestamp(day.cast("timestamp"), zone)


def floor_local_hour(instant: Column, zone: Column) -> Column:
    """The instant starting the local clock hour that holds an instant.

    Subtracts the local minutes, seconds and fraction, so half-hour zones floor
    on their own clock and a repeated daylight-saving hour stays two buckets.
    """
    local_micros = F.unix_micros(F.from_utc_timestamp(instant, zone))
    into_hour = F.pmod(local_micros, F.lit(HOUR_MICROS))
    return F.timestamp_micros(F.unix_micros(instant) - into_hour)


def local_hour(instant: Column, zone: Column) -> Column:
    """The local hour of day, 0 to 23."""
    return F.hour(F.from_utc_timestamp(instant, zone))


def hour_slots(start: Column, end: Column) -> Column:
    """Hourly instants from start through end, both included, in elapsed hours."""
    return F.sequence(start, end, F.make_dt_interval(F.lit(0), F.lit(1)))
