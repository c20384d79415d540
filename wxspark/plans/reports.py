"""Report jobs over the stored observation table and the table of report requests.

``RequestReports`` computes the shared stages of all requests once (input
frame, windows, window rows, hourly rollup and grid); each job selects one
table from it. Whole-table jobs (latest per location, hourly rollup of all
rows, every location and day) need no requests.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxspark.functions import time as tm
from wxspark.operators import daily
from wxspark.operators import report as rp
from wxspark.operators import requests as rq
from wxspark.schema import MEASURES, REPORT_COLUMNS
from wxspark.session import use_utc
from wxspark.sources.observations import scan_observations
from wxspark.sources.staging import stage
from wxspark.sources.tables import read_table

KEYS = rq.KEYS
DEFAULT_ZONE = "Asia/Phnom_Penh"
FRAME_COLUMNS = ["request_id", "id", "fetched_at", "fetched_at_local", *REPORT_COLUMNS[2:]]


class RequestReports:
    """All report tables for a table of report requests over one observation scan."""

    def __init__(self, spark: SparkSession, scan: DataFrame, requests: DataFrame):
        use_utc(spark)
        self.spark = spark
        self.scan = scan
        self.requests = rq.prepare_requests(requests, tm.known_zones(spark))

    @cached_property
    def frame(self) -> DataFrame:
        return rq.request_frame(self.scan, self.requests)

    @cached_property
    def plan(self) -> DataFrame:
        return stage(rq.plan_requests(self.scan, self.requests), "report-windows")

    @cached_property
    def readings(self) -> DataFrame:
        return rq.merged_readings(self.scan, self.plan)

    @cached_property
    def hours(self) -> DataFrame:
        return stage(rq.local_hours(self.plan), "report-hours")

    @cached_property
    def rows(self) -> DataFrame:
        return rq.window_rows(self.readings, self.plan)

    @cached_property
    def bucketed(self) -> DataFrame:
        return rp.bucket_hours(self.rows)

    @cached_property
    def axis(self) -> DataFrame:
        return rp.hour_axis(self.plan, KEYS)

    @cached_property
    def values(self) -> DataFrame:
        return stage(rq.hourly_values(self.readings, self.hours), "report-values")

    @cached_property
    def rollup(self) -> DataFrame:
        return rq.request_rollup(self.values, self.hours)

    @cached_property
    def grid(self) -> DataFrame:
        return rp.hourly_grid(self.rollup, self.plan, KEYS)

    @cached_property
    def humidity_grid(self) -> DataFrame:
        """The grid of humidity alone, each request in one task: its bands are summed over all locations."""
        tasks = rq.tasks_for(self.values, self.hours, ["location", "hour_ts"], times=24) or 1
        humidity = self.rollup.select(*KEYS, "zone", "location_name", "hour_ts", "humidity")
        return rp.hourly_grid(humidity, self.plan, KEYS, tasks=tasks)

    def tables(self) -> dict[str, DataFrame]:
        """Every table of the daily report, keyed by name."""
        g = self.grid
        precip = rp.precip_by_hour(g, KEYS)
        latest = rp.latest_reading(self.rows, KEYS)
        return {
            "latest_metrics": rp.latest_metrics(latest, KEYS),
            "hourly_grid": g,
            "hourly_coverage": rp.hourly_coverage(self.bucketed, self.axis, KEYS),
            "temperature_range": rp.temperature_range(g, KEYS),
            "temperature_series": rp.temperature_series(g, KEYS),
            "humidity_stack": rp.humidity_stack(self.humidity_grid, KEYS),
            "precip_by_hour": precip,
            "dry_day": rp.dry_day(precip, KEYS),
            "samples_by_hour": rp.samples_by_hour(g, KEYS),
            "wind_pressure_pairs": rp.wind_pressure_pairs(g, KEYS),
            "map_points": rp.map_points(self.rows, KEYS),
            "latest_rows": rp.latest_rows(self.rows, KEYS),
        }


def _reports(spark: SparkSession, data_dir: str) -> RequestReports:
    use_utc(spark)
    scan = scan_observations(read_table(spark, data_dir, "observations"))
    return RequestReports(spark, scan, read_table(spark, data_dir, "report_requests"))


def report_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's input rows: location filter, optional cap, repeats merged, local fetch time."""
    return _reports(spark, data_dir).frame.select(*FRAME_COLUMNS)


def available_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local days with readings per request, with the first and the default (last) day."""
    r = _reports(spark, data_dir)
    return rq.available_days(r.scan, r.requests)


def available_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location names on offer per request, in code-point order."""
    r = _reports(spark, data_dir)
    return rq.available_locations(r.scan, r.requests)


def filter_selected_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's frame after its choice of locations."""
    r = _reports(spark, data_dir)
    return rq.filter_selected(r.frame, rq.request_facts(r.scan, r.requests)).select("request_id", "id", "location_name", "fetched_at")


def day_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's day and window bounds as instants."""
    return rq.day_windows(_reports(spark, data_dir).plan)


def filter_day_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's rows fetched inside its window: the input of every later table."""
    return _reports(spark, data_dir).rows.select(*FRAME_COLUMNS)


def bucket_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window rows assigned to their local clock hour."""
    return _reports(spark, data_dir).bucketed.select("request_id", "id", "hour_ts", "hour_of_day")


def hour_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly slots of each request's window, both ends included."""
    return _reports(spark, data_dir).axis.select("request_id", "hour_ts", "hour_of_day")


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly means and last condition per request, location and local hour."""
    return _reports(spark, data_dir).rollup.select("request_id", "location_name", "hour_ts", *MEASURES, "condition_text")


def hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every location with data crossed with every slot, gaps left NULL."""
    return _reports(spark, data_dir).grid.select(
        "request_id", "location_name", "hour_ts", *MEASURES, "condition_text", "hour_of_day"
    )


def _table(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return _reports(spark, data_dir).tables()[name]

    job.__name__ = name
    job.__doc__ = f"The {name.replace('_', ' ')} table of each report request."
    return job


hourly_coverage = _table("hourly_coverage")
temperature_range = _table("temperature_range")
temperature_series = _table("temperature_series")
humidity_stack = _table("humidity_stack")
precip_by_hour = _table("precip_by_hour")
dry_day = _table("dry_day")
samples_by_hour = _table("samples_by_hour")
wind_pressure_pairs = _table("wind_pressure_pairs")
latest_metrics = _table("latest_metrics")
map_points = _table("map_points")
latest_rows = _table("latest_rows")


def latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single newest window row of each request."""
    return rp.latest_reading(_reports(spark, data_dir).rows, KEYS)


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report table for every request, as (request_id, table, row as JSON).

    What all requests share is staged: the merged readings and their hourly
    values. Rows per request can be far more than the table holds, so they are
    made from these where they are needed, and never kept.
    """
    r = _reports(spark, data_dir)
    r.readings = stage(r.readings, "report-readings")
    parts = []
    for name, df in r.tables().items():
        cols = [c for c in df.columns if c != "request_id"]
        parts.append(
            df.select("request_id", F.lit(name).alias("table"), F.to_json(F.struct(*cols)).alias("row"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _scan(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return scan_observations(read_table(spark, data_dir, "observations"))


def recent_observations(spark: SparkSession, data_dir: str, limit: int = 500) -> DataFrame:
    """The newest stored rows by fetch time across all locations, ranked from 1."""
    top = _scan(spark, data_dir).orderBy(*rp.latest_first()).limit(limit)
    w = Window.orderBy(*rp.latest_first())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *REPORT_COLUMNS)


def add_local_time(spark: SparkSession, data_dir: str, tz: str = DEFAULT_ZONE) -> DataFrame:
    """Each stored reading's fetch time on the wall clock of a zone (UTC for an unknown one)."""
    use_utc(spark)
    zone = tm.resolve_zone(F.lit(tz), tm.known_zones(spark))
    local = tm.local_time(F.col("fetched_at"), zone)
    return read_table(spark, data_dir, "observations").select(
        "id", local.alias("fetched_at_local"), F.to_date(local).alias("local_date")
    )


def dedupe_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows with repeated (location, event time, fetch time) merged, keeping the largest id."""
    return rp.dedupe_fetches(_scan(spark, data_dir)).select(*REPORT_COLUMNS)


def filter_location(spark: SparkSession, data_dir: str, location: str = "Marrow Quay") -> DataFrame:
    """Stored rows of one location by exact name, or all rows for the empty name."""
    scan = _scan(spark, data_dir)
    return scan if location == "" else scan.filter(F.col("location_name") == F.lit(location))


def latest_day_conditions(
    spark: SparkSession,
    data_dir: str,
    tz: str = DEFAULT_ZONE,
    now: dt.datetime = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc),
    limit: int | None = None,
) -> DataFrame:
    """Hourly conditions at each location on the latest day with data, gaps shown."""
    use_utc(spark)
    request = spark.range(1).select(
        F.lit(0).cast("bigint").alias("request_id"),
        F.lit("").alias("location"),
        F.array().cast("array<string>").alias("selected"),
        F.lit(tz).alias("tz"),
        F.lit(None).cast("date").alias("day"),
        F.lit(now).cast("timestamp").alias("now"),
        F.lit(limit).cast("int").alias("row_limit"),
    )
    r = RequestReports(spark, _scan(spark, data_dir), request)
    return r.grid.select("location_name", "hour_ts", *MEASURES, "condition_text", "hour_of_day")


def latest_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest stored row of every location: the current conditions board."""
    cols = ["id", "fetched_at", "observed_at", "temp_c", "humidity", "wind_kph", "pressure_mb", "precip_mm", "condition_text", "lat", "lon"]
    best = _scan(spark, data_dir).groupBy("location_name").agg(
        F.max_by(F.struct(*cols), F.struct("fetched_at", "id")).alias("_r")
    )
    return best.select("location_name", *[F.col(f"_r.{c}").alias(c) for c in cols])


def hourly_rollup_all(spark: SparkSession, data_dir: str, tz: str = DEFAULT_ZONE) -> DataFrame:
    """The whole table rolled up to local hours per location, repeats merged first."""
    scan = _scan(spark, data_dir)
    zone = tm.resolve_zone(F.lit(tz), tm.known_zones(spark))
    rows = rp.bucket_hours(rp.dedupe_fetches(scan).withColumn("zone", zone))
    return rp.hourly_rollup(rows, []).select(
        "location_name", "hour_ts", "readings", *MEASURES, "condition_text"
    )


def _zone(spark: SparkSession, tz: str) -> str:
    return tz if tz in tm.known_zones(spark) else "UTC"


def daily_coverage(spark: SparkSession, data_dir: str, tz: str = DEFAULT_ZONE) -> DataFrame:
    """Hourly coverage of every location's report for every local day."""
    return daily.daily_coverage(_scan(spark, data_dir), _zone(spark, tz))


def daily_temperature_ranges(spark: SparkSession, data_dir: str, tz: str = DEFAULT_ZONE) -> DataFrame:
    """Temperature range over hourly means of every location's report for every local day."""
    return daily.daily_temperature_ranges(_scan(spark, data_dir), _zone(spark, tz))


def daily_precip_profiles(spark: SparkSession, data_dir: str, tz: str = DEFAULT_ZONE) -> DataFrame:
    """Precipitation by hour of day of every location's report for every local day."""
    return daily.daily_precip_profiles(_scan(spark, data_dir), _zone(spark, tz))


def dry_days(spark: SparkSession, data_dir: str, tz: str = DEFAULT_ZONE) -> DataFrame:
    """Whether every location's report window saw no positive precipitation, per local day."""
    return daily.dry_days(_scan(spark, data_dir), _zone(spark, tz))


def monthly_climate(spark: SparkSession, data_dir: str, tz: str = DEFAULT_ZONE) -> DataFrame:
    """Temperatures, dry days and dry spells of every location's months."""
    return daily.monthly_climate(_scan(spark, data_dir), _zone(spark, tz))


# Check SQL (DuckDB, tables as views) stating the result of queries that SQL can state directly.
RECENT_OBSERVATIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY fetched_at DESC, id DESC) AS INTEGER) AS rank,
       id, fetched_at, observed_at, location_name, region, country,
       CASE WHEN isnan(lat) THEN NULL ELSE lat END AS lat,
       CASE WHEN isnan(lon) THEN NULL ELSE lon END AS lon,
       CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END AS temp_c,
       CASE WHEN isnan(wind_kph) THEN NULL ELSE wind_kph END AS wind_kph,
       humidity,
       CASE WHEN isnan(pressure_mb) THEN NULL ELSE pressure_mb END AS pressure_mb,
       CASE WHEN isnan(precip_mm) THEN NULL ELSE precip_mm END AS precip_mm,
       condition_text
FROM observations
ORDER BY fetched_at DESC, id DESC
LIMIT 500
"""

LATEST_PER_LOCATION_SQL = """
SELECT location_name, id, fetched_at, observed_at,
       CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END AS temp_c, humidity,
       CASE WHEN isnan(wind_kph) THEN NULL ELSE wind_kph END AS wind_kph,
       CASE WHEN isnan(pressure_mb) THEN NULL ELSE pressure_mb END AS pressure_mb,
       CASE WHEN isnan(precip_mm) THEN NULL ELSE precip_mm END AS precip_mm,
       condition_text,
       CASE WHEN isnan(lat) THEN NULL ELSE lat END AS lat,
       CASE WHEN isnan(lon) THEN NULL ELSE lon END AS lon
FROM (
  SELECT *, row_number() OVER (PARTITION BY location_name ORDER BY fetched_at DESC, id DESC) AS rn
  FROM observations
) WHERE rn = 1
"""

FILTER_LOCATION_SQL = """
SELECT id, fetched_at, observed_at, location_name, region, country,
       CASE WHEN isnan(lat) THEN NULL ELSE lat END AS lat,
       CASE WHEN isnan(lon) THEN NULL ELSE lon END AS lon,
       CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END AS temp_c,
       CASE WHEN isnan(wind_kph) THEN NULL ELSE wind_kph END AS wind_kph,
       humidity,
       CASE WHEN isnan(pressure_mb) THEN NULL ELSE pressure_mb END AS pressure_mb,
       CASE WHEN isnan(precip_mm) THEN NULL ELSE precip_mm END AS precip_mm,
       condition_text
FROM observations
WHERE location_name = 'Marrow Quay'
"""
