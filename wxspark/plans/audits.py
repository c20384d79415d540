"""Audit, planning and estimation jobs over the feeds and the stored table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxspark.functions import json_values as jv
from wxspark.operators import audits, backfill, cleaning
from wxspark.operators import history as hist
from wxspark.operators.readings import cleaned_current
from wxspark.plans.storage import history_readings
from wxspark.schema import DEFAULT_LOCATION, READING_COLUMNS
from wxspark.session import use_utc
from wxspark.sources import payloads as pl
from wxspark.sources.tables import read_table

TODAY = dt.date(2026, 3, 31)
NOW = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat current readings, one per arrival."""
    use_utc(spark)
    return cleaned_current(read_table(spark, data_dir, "current_payloads")).dropDuplicates(["seq"])


def cleaning_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation report of the current feed: values sent and values rejected, per field."""
    use_utc(spark)
    landed = read_table(spark, data_dir, "current_payloads")
    valid = pl.valid_payloads(landed).dropDuplicates(["seq"])
    cleaned = cleaning.normalize_text(
        cleaning.null_out_of_domain(
            cleaning.null_out_of_range(cleaning.coerce_ints(cleaning.coerce_doubles(valid)))
        )
    )
    return audits.cleaning_null_counts(cleaned, pl.quarantine(landed, "current"))


def unknown_payload_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys the provider sends that the rules do not read, per section."""
    use_utc(spark)
    return audits.unknown_payload_keys(pl.valid_payloads(read_table(spark, data_dir, "current_payloads")))


def ingest_lag_by_location(spark: SparkSession, data_dir: str, late_after: float = 3600.0) -> DataFrame:
    """Per location, seconds from event time to fetch, and how many readings arrive late."""
    return audits.ingest_lag(_readings(spark, data_dir), late_after)


def key_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings sent more than once for a location and time, and whether values changed."""
    return audits.key_corrections(_readings(spark, data_dir))


def payload_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested name, payloads whose cleaned name differs from the request."""
    use_utc(spark)
    valid = pl.valid_payloads(read_table(spark, data_dir, "current_payloads")).dropDuplicates(["seq"])
    named = cleaning.fill_location(cleaning.normalize_text(valid), DEFAULT_LOCATION)
    return audits.payload_name_mismatches(named)


def location_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every configured location's stored readings and latest fetch and event times."""
    use_utc(spark)
    return audits.location_freshness(read_table(spark, data_dir, "locations"), read_table(spark, data_dir, "observations"))


def plan_backfill(spark: SparkSession, data_dir: str, today: dt.date = TODAY) -> DataFrame:
    """Each day to backfill per location, from its requested start through today."""
    use_utc(spark)
    return backfill.plan_backfill(read_table(spark, data_dir, "locations"), today)


def missing_backfill_days(spark: SparkSession, data_dir: str, today: dt.date = TODAY) -> DataFrame:
    """Planned backfill days with no landed history response."""
    use_utc(spark)
    plan = backfill.plan_backfill(read_table(spark, data_dir, "locations"), today)
    return backfill.missing_backfill_days(plan, read_table(spark, data_dir, "history_payloads"))


def history_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours sent for the first forecast day of each history response, and hours usable for loading."""
    use_utc(spark)
    landed = read_table(spark, data_dir, "history_payloads")
    valid = jv.is_json_object(F.col("body"))
    hours = F.try_variant_get(F.try_parse_json(F.col("body")), hist.FIRST_DAY_HOURS, "array<variant>")
    hours = F.when(valid, F.coalesce(hours, F.array().cast("array<variant>"))).otherwise(F.array().cast("array<variant>"))
    usable = F.aggregate(
        hours, F.lit(0), lambda acc, h: acc + jv.epoch_seconds(jv.field(h, "$.time_epoch")).isNotNull().cast("int")
    )
    return landed.select(
        "seq", "request_name", "request_day", valid.alias("valid"), F.size(hours).cast("int").alias("hours"), usable.alias("usable")
    )


def explode_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned, current-shaped reading per hour of the first forecast day."""
    use_utc(spark)
    hours = hist.history_to_current(hist.explode_history(read_table(spark, data_dir, "history_payloads")))
    return hours.select(
        "seq", F.col("pos").cast("int").alias("pos"), "time_epoch", "location_name", "region", "country", "lat", "lon",
        "temp_c", "wind_kph", "humidity", "pressure_mb", "precip_mm", "is_day", "condition_text",
    )


def drop_untimed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History hours with a usable time, stamped with it as event and fetch time."""
    use_utc(spark)
    hours = hist.drop_untimed_history(hist.history_to_current(hist.explode_history(read_table(spark, data_dir, "history_payloads"))))
    return hours.select("seq", F.col("pos").cast("int").alias("pos"), "observed_at", "fetched_at", "location_name")


def flatten_history_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat observation rows of history responses with raw documents, in arrival order."""
    use_utc(spark)
    readings = history_readings(read_table(spark, data_dir, "history_payloads"))
    return readings.select("seq", F.col("pos").cast("int").alias("pos"), "arrival", *READING_COLUMNS[1:])


def approx_daily_location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct locations per UTC day of fetch (HyperLogLog++), with exact row counts."""
    use_utc(spark)
    table = read_table(spark, data_dir, "observations")
    return table.groupBy(F.to_date("fetched_at").alias("day")).agg(
        F.approx_count_distinct("location_name", 0.01).cast("double").alias("locations"),
        F.count(F.lit(1)).alias("readings"),
    )


def approx_lag_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Estimated 50th, 90th and 99th percentile of seconds from event to fetch, per location."""
    use_utc(spark)
    table = read_table(spark, data_dir, "observations").filter(F.col("observed_at").isNotNull())
    lag = (F.unix_micros("fetched_at") - F.unix_micros("observed_at")) / F.lit(1_000_000.0)
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    out = table.groupBy("location_name").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
    return out.select("location_name", "readings", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_temperature_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Estimated 10th, 50th and 90th percentile of temperature per location and UTC event day."""
    use_utc(spark)
    table = read_table(spark, data_dir, "observations").filter(
        F.col("observed_at").isNotNull() & F.col("temp_c").isNotNull() & ~F.isnan("temp_c")
    )
    q = F.percentile_approx("temp_c", [0.1, 0.5, 0.9], accuracy)
    out = table.groupBy("location_name", F.to_date("observed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), q.alias("_q")
    )
    return out.select("location_name", "day", "readings", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p10", "p50", "p90"])])


# Check SQL (DuckDB, tables as views) stating the result of queries that SQL can state directly.
LOCATION_FRESHNESS_SQL = """
SELECT l.location_id, l.name, CAST(count(o.id) AS BIGINT) AS readings,
       max(o.fetched_at) AS last_fetched_at, max(o.observed_at) AS last_observed_at
FROM locations l LEFT JOIN observations o ON o.location_name = l.name
GROUP BY l.location_id, l.name
"""

APPROX_DAILY_LOCATION_READINGS_SQL = """
SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(DISTINCT location_name) AS DOUBLE) AS locations,
       count(*) AS readings
FROM observations
GROUP BY 1
"""


def reporting_outages(spark: SparkSession, data_dir: str, now: dt.datetime = NOW) -> DataFrame:
    """When each location stopped sending readings, and for how many hours."""
    use_utc(spark)
    return audits.outages(read_table(spark, data_dir, "observations"), now)
