"""Audits of the feeds and the table: validation counts, unknown keys, lag, repeats, freshness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxspark.functions import json_values as jv
from wxspark.operators import cleaning
from wxspark.schema import KNOWN_KEYS

# The fields of the validation report, with the path of the received value.
CHECKED_FIELDS = {
    **{k: v for k, v in cleaning.TEXT_FIELDS.items() if k != "condition_text"},
    "lat": "$.location.lat",
    "lon": "$.location.lon",
    "temp_c": "$.current.temp_c",
    "wind_kph": "$.current.wind_kph",
    "humidity": "$.current.humidity",
    "pressure_mb": "$.current.pressure_mb",
    "precip_mm": "$.current.precip_mm",
    "is_day": "$.current.is_day",
    "condition_text": "$.current.condition.text",
}


def cleaning_null_counts(cleaned: DataFrame, invalid_bodies: DataFrame) -> DataFrame:
    """Per field: bodies sending a non-null value, and how many of those cleaning rejected.

    ``cleaned`` has one row per arrival with ``payload`` and the cleaned columns
    before the default name; ``invalid_bodies`` has one row per malformed arrival.
    """
    def sent(path: str):
        value = jv.field(F.col("payload"), path)
        return value.isNotNull() & ~F.is_variant_null(value)

    present = {f: sent(p) for f, p in CHECKED_FIELDS.items()}
    per_field = [
        F.struct(
            F.lit(f).alias("field"),
            present[f].cast("int").alias("present"),
            (present[f] & F.col(f).isNull()).cast("int").alias("nulled"),
        )
        for f in CHECKED_FIELDS
    ]
    exploded = cleaned.select(F.explode(F.array(*per_field)).alias("x")).select("x.*")
    counts = exploded.groupBy("field").agg(F.sum("present").cast("bigint").alias("present"), F.sum("nulled").cast("bigint").alias("nulled"))
    invalid = invalid_bodies.agg(F.count(F.lit(1)).alias("invalid_bodies"))
    return counts.crossJoin(invalid).select("field", "present", "nulled", "invalid_bodies")


def unknown_payload_keys(valid: DataFrame) -> DataFrame:
    """Keys sent per section that the rules do not read, with how many bodies send them."""
    p = F.col("payload")
    sections = {
        "top": jv.section(p, "$"),
        "location": jv.section(p, "$.location"),
        "current": jv.section(p, "$.current"),
        "condition": jv.section(p, "$.current.condition"),
    }
    def tagged(name: str, section_map):
        return F.transform(
            cleaning.unknown_keys(section_map, KNOWN_KEYS[name]),
            lambda k: F.struct(F.lit(name).alias("section"), k.alias("key_name")),
        )

    keyed = [tagged(name, m) for name, m in sections.items()]
    pairs = valid.select("seq", F.explode(F.array_distinct(F.flatten(F.array(*keyed)))).alias("x")).select("seq", "x.*")
    counts = pairs.groupBy("section", "key_name").agg(F.count_distinct("seq").alias("bodies"))
    return counts.withColumn("kept", F.col("section") != "top")


def ingest_lag(readings: DataFrame, late_after: float = 3600.0) -> DataFrame:
    """Per location: readings with an event time, and min, max and mean seconds from event to fetch."""
    timed = readings.filter(F.col("observed_at").isNotNull())
    lag = (F.unix_micros("fetched_at") - F.unix_micros("observed_at")) / F.lit(1_000_000.0)
    return timed.withColumn("_lag", lag).groupBy("location_name").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("_lag").alias("min_lag"),
        F.max("_lag").alias("max_lag"),
        F.avg("_lag").alias("mean_lag"),
        F.count(F.when(F.col("_lag") > late_after, True)).alias("late"),
    )


def key_corrections(readings: DataFrame) -> DataFrame:
    """Keys sent by more than one arrival, and whether their values changed between arrivals.

    Values are compared as a NULL-safe fingerprint, so the check is one aggregation.
    """
    timed = readings.filter(F.col("observed_at").isNotNull())
    values = F.to_json(F.struct("temp_c", "wind_kph", "humidity", "pressure_mb", "precip_mm", "condition_text"), {"ignoreNullFields": "false"})
    grouped = timed.groupBy("location_name", "observed_at").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        (F.min(values) != F.max(values)).alias("changed"),
    )
    return grouped.filter(F.col("arrivals") >= 2)


def location_freshness(locations: DataFrame, table: DataFrame) -> DataFrame:
    """For every configured location: stored readings by exact name, and their latest fetch and event times."""
    per_name = table.groupBy("location_name").agg(
        F.count(F.lit(1)).alias("readings"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max("observed_at").alias("last_observed_at"),
    )
    joined = locations.select("location_id", "name").join(per_name, F.col("name") == F.col("location_name"), "left")
    return joined.select(
        "location_id", "name", F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"), "last_fetched_at", "last_observed_at"
    )


def payload_name_mismatches(named: DataFrame) -> DataFrame:
    """Per requested name: valid payloads, those whose cleaned name differs, and those given the default name.

    ``named`` has one row per arrival with ``request_name``, ``name`` (before the
    default) and ``location_name`` (after it).
    """
    differs = F.col("location_name") != F.col("request_name")
    counts = named.groupBy("request_name").agg(
        F.count(F.lit(1)).alias("payloads"),
        F.count(F.when(differs, True)).alias("mismatched"),
        F.count(F.when(F.col("name").isNull(), True)).alias("defaulted"),
    )
    return counts.filter(F.col("mismatched") > 0)


def outages(readings: DataFrame, now: dt.datetime) -> DataFrame:
    """Hours without a reading after a location's first one, as unbroken series: started_at, ended_at (NULL if it lasts), hours.

    Hours are UTC clock hours by event time. Only those that are over at ``now``
    count, and so do readings before it.
    """
    hour = F.floor(F.unix_seconds("observed_at") / 3600).alias("hour")
    seen = readings.where(F.col("observed_at") < F.lit(now)).select("location_name", hour).distinct()
    following = F.lead("hour").over(Window.partitionBy("location_name").orderBy("hour"))  # one row for each hour
    gaps = seen.withColumn("next", following)
    gaps = gaps.withColumn("hours", F.coalesce("next", F.floor(F.unix_seconds(F.lit(now)) / 3600)) - F.col("hour") - 1)
    return gaps.where("hours > 0").select(
        "location_name", F.timestamp_seconds((F.col("hour") + 1) * 3600).alias("started_at"), F.timestamp_seconds(F.col("next") * 3600).alias("ended_at"), "hours")
