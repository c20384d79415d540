"""The daily report: input frame, day window, hourly rollup and gap-filled grid, and summaries.

Every operator works on many reports at once. A report is identified by its
key columns (``keys``): a request id for report requests, or a location and
day for the every-location-every-day reports. Per-report values the window
needs (zone, bounds) travel as ordinary columns, so all reports are computed
by the same joins and aggregations instead of a loop.

The report runs on fetch time, never event time. Its window skips the first
local hour of the day: [local 01:00, local midnight + 24 elapsed hours), cut at
the clock when the day is today.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxspark.functions import json_values as jv
from wxspark.functions import time as tm
from wxspark.schema import MEASURES, REPORT_COLUMNS


def hours(n: int) -> Column:
    """An elapsed-time interval of ``n`` hours."""
    return F.make_dt_interval(F.lit(0), F.lit(n))


def not_blank(name: Column) -> Column:
    """True for a name that is not NULL and not empty after stripping white space."""
    return F.coalesce(jv.strip_text(name) != F.lit(""), F.lit(False))


def latest_first(*extra: str) -> list[Column]:
    """Newest first by fetch time, the larger id later on ties."""
    return [*[F.col(c) for c in extra], F.col("fetched_at").desc(), F.col("id").desc()]


def dedupe_fetches(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per (keys, location_name, observed_at, fetched_at), NULLs equal; the largest id is kept."""
    part = [*(keys or []), "location_name", "observed_at", "fetched_at"]
    w = Window.partitionBy(*part).orderBy(F.col("id").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def newest(rows: DataFrame, keys: list[str], limit: int, rank: str = "_rn") -> DataFrame:
    """The ``limit`` newest rows of each report, numbered from 1 for the newest.

    A literal limit on ``row_number`` lets Spark keep only the top rows of each
    report in every partition before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*latest_first())
    return rows.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= F.lit(limit))


def oldest_first_rank(top: DataFrame, keys: list[str], rank: str = "rank") -> DataFrame:
    """Renumber kept newest rows so the oldest is 1 (``top`` comes from ``newest``)."""
    w = Window.partitionBy(*keys)
    return top.withColumn(rank, (F.count(F.lit(1)).over(w) - F.col("_rn") + 1).cast("int")).drop("_rn")


def day_window(day: Column, zone: Column, now: Column) -> dict[str, Column]:
    """The window of a report day: local midnight, 24 elapsed hours, from 01:00, cut at ``now`` today."""
    day_start = tm.local_midnight(day, zone)
    day_end = day_start + hours(24)
    window_start = day_start + hours(1)
    today = F.to_date(tm.local_time(now, zone))
    end = F.when(day == today, F.least(now, day_end)).otherwise(day_end)
    window_end = F.when(end <= window_start, F.least(day_end, window_start + hours(1))).otherwise(end)
    return {"day_start": day_start, "day_end": day_end, "window_start": window_start, "window_end": window_end}


def bucket_hours(rows: DataFrame, zone: str = "zone") -> DataFrame:
    """Add ``hour_ts``, the start of the local clock hour holding fetched_at, and ``hour_of_day``."""
    z = F.col(zone)
    return rows.withColumn("hour_ts", tm.floor_local_hour(F.col("fetched_at"), z)).withColumn(
        "hour_of_day", tm.local_hour(F.col("fetched_at"), z)
    )


def hour_axis(windows: DataFrame, keys: list[str], zone: str = "zone") -> DataFrame:
    """The hourly slots of each window, from its floored start through its floored end, both included."""
    z = F.col(zone)
    a = tm.floor_local_hour(F.col("window_start"), z)
    b = tm.floor_local_hour(F.col("window_end"), z)
    slots = windows.select(*keys, zone, F.explode(tm.hour_slots(a, b)).alias("hour_ts"))
    return slots.withColumn("hour_of_day", tm.local_hour(F.col("hour_ts"), z))


def hourly_rollup(bucketed: DataFrame, keys: list[str], zone: str = "zone") -> DataFrame:
    """Means of the five measures per report, location and local hour, and the last known condition.

    Means skip NULLs (precipitation is averaged, not summed). The condition is
    the non-NULL condition of the latest row by fetch time, larger id on ties.
    """
    cond = F.col("condition_text")
    order = F.when(cond.isNotNull(), F.struct("fetched_at", "id"))
    return bucketed.groupBy(*keys, zone, "location_name", "hour_ts").agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.avg(F.col(m).cast("double")).alias(m) for m in MEASURES],
        F.max_by(cond, order).alias("condition_text"),
    )


def hourly_grid(rollup: DataFrame, windows: DataFrame, keys: list[str], zone: str = "zone", tasks: int | None = None) -> DataFrame:
    """Every non-blank location of a report crossed with the hourly slots of its window, gaps left NULL.

    Rollup hours that are not slots drop out. A report whose names are all blank
    keeps its rollup rows unchanged. The few hours of a location are gathered and
    filled up in place, so the grid itself is never shuffled. Measures that the
    rollup lacks are left out. With ``tasks``, each report is brought together in
    one of so many tasks, which moves one row per location, before gaps are filled.
    """
    values = [v for v in [*MEASURES, "condition_text"] if v in rollup.columns]
    named = not_blank(F.col("location_name"))
    first, last = [tm.floor_local_hour(F.col(c), F.col(zone)) for c in ("window_start", "window_end")]
    ends = windows.select(*keys, first.alias("first"), last.alias("last"))
    hour = F.struct("hour_ts", *values)
    found = rollup.filter(named).groupBy(*keys, zone, "location_name").agg(F.collect_list(hour).alias("found"))
    blank = rollup.filter(~named)
    also_named = rollup.filter(named).join(F.broadcast(blank.select(*keys).distinct()), keys, "left_semi").select(*keys).distinct()
    unchanged = blank.join(F.broadcast(also_named), keys, "left_anti").select(*keys, zone, "location_name", F.array(hour).alias("found"))
    located = found.join(F.broadcast(ends), keys).unionByName(unchanged, allowMissingColumns=True)
    if tasks:
        located = located.repartition(tasks, *keys)
    located = located.withColumn("slots", tm.hour_slots(F.col("first"), F.col("last")))
    empty = [F.lit(None).cast(rollup.schema[v].dataType).alias(v) for v in values]
    gaps = F.transform(F.array_except("slots", F.col("found.hour_ts")), lambda at: F.struct(at.alias("hour_ts"), *empty))
    kept = F.filter("found", lambda h: F.array_contains("slots", h["hour_ts"]))
    filled = F.when(F.col("slots").isNull(), F.col("found")).otherwise(F.concat(kept, gaps))
    return located.select(*keys, zone, "location_name", F.explode(filled).alias("_h")).select(
        *keys, "location_name", "_h.*", tm.local_hour(F.col("_h.hour_ts"), F.col(zone)).alias("hour_of_day")
    )


def hourly_coverage(bucketed: DataFrame, axis: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct hours with any reading, across locations, against the number of slots."""
    with_data = bucketed.groupBy(*keys).agg(F.count_distinct("hour_ts").alias("hours_with_data"))
    slots = axis.groupBy(*keys).agg(F.count(F.lit(1)).alias("slots"))
    return with_data.join(slots, keys).select(*keys, "hours_with_data", "slots")


def temperature_range(grid: DataFrame, keys: list[str]) -> DataFrame:
    """Span of hourly mean temperatures, a flat flag, and chart bounds padded by max(0.5, 20%) or 1.0 when flat."""
    agg = grid.groupBy(*keys).agg(F.min("temp_c").alias("min_temp"), F.max("temp_c").alias("max_temp"))
    stable = F.col("min_temp") == F.col("max_temp")
    pad = F.when(stable, F.lit(1.0)).otherwise(F.greatest(F.lit(0.5), (F.col("max_temp") - F.col("min_temp")) * 0.2))
    return agg.select(
        *keys,
        "min_temp",
        "max_temp",
        stable.alias("stable"),
        (F.col("min_temp") - pad).alias("lower"),
        (F.col("max_temp") + pad).alias("upper"),
    )


def temperature_series(grid: DataFrame, keys: list[str]) -> DataFrame:
    return grid.select(*keys, "hour_ts", "location_name", "temp_c", "condition_text")


def humidity_stack(grid: DataFrame, keys: list[str]) -> DataFrame:
    """Stacked humidity bands per slot, locations stacked in descending code-point order, NULL as 0."""
    w = Window.partitionBy(*keys, "hour_ts").orderBy(F.col("location_name").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    h = F.coalesce(F.col("humidity"), F.lit(0.0))
    upper = F.sum(h).over(w)
    return grid.select(*keys, "hour_ts", "location_name", "humidity", (upper - h).alias("lower"), upper.alias("upper"))


def precip_by_hour(grid: DataFrame, keys: list[str]) -> DataFrame:
    """Unweighted mean of hourly mean precipitation per hour of day; empty hours stay NULL."""
    return grid.groupBy(*keys, "hour_of_day").agg(F.avg("precip_mm").alias("precip_mm"))


def dry_day(precip: DataFrame, keys: list[str]) -> DataFrame:
    """True when no hour of day had positive precipitation."""
    return precip.groupBy(*keys).agg((~F.coalesce(F.max(F.col("precip_mm") > 0), F.lit(False))).alias("dry"))


def samples_by_hour(grid: DataFrame, keys: list[str]) -> DataFrame:
    """Location-hours with at least one measure, per hour of day; hours with none are omitted."""
    any_measure = F.greatest(*[F.col(m).isNotNull() for m in MEASURES])
    return grid.filter(any_measure).groupBy(*keys, "hour_of_day").agg(F.count(F.lit(1)).alias("samples"))


def wind_pressure_pairs(grid: DataFrame, keys: list[str]) -> DataFrame:
    """Location-hours having both mean wind and mean pressure, with their condition."""
    both = grid.filter(F.col("wind_kph").isNotNull() & F.col("pressure_mb").isNotNull())
    return both.select(*keys, "hour_ts", "location_name", "wind_kph", "pressure_mb", "condition_text")


def latest_reading(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The single newest row of each report, NULL measures kept."""
    cols = ["id", "fetched_at", "location_name", "temp_c", "humidity", "wind_kph", "pressure_mb", "precip_mm", "condition_text"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.struct("fetched_at", "id")).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


def fixed_decimals(value: Column, decimals: int) -> Column:
    """Plain fixed-point text rounded half-even from the exact binary value; NULL gives 'N/A'."""
    pattern = "0." + "0" * decimals if decimals else "0"
    return F.coalesce(F.call_function("format_number", value, F.lit(pattern)), F.lit("N/A"))


def latest_metrics(latest: DataFrame, keys: list[str]) -> DataFrame:
    """Headline values of the newest reading as text."""
    return latest.select(
        *keys,
        fixed_decimals(F.col("temp_c"), 1).alias("temp"),
        fixed_decimals(F.col("humidity"), 0).alias("humidity"),
        fixed_decimals(F.col("wind_kph"), 1).alias("wind"),
        fixed_decimals(F.col("pressure_mb"), 1).alias("pressure"),
    )


def map_points(rows: DataFrame, keys: list[str], limit: int = 100) -> DataFrame:
    """The newest rows having both coordinates, oldest ranked 1; filtering comes before the limit."""
    located = rows.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    top = oldest_first_rank(newest(located, keys, limit), keys)
    return top.select(*keys, "rank", "lat", "lon", "fetched_at")


def latest_rows(rows: DataFrame, keys: list[str], limit: int = 50) -> DataFrame:
    """The newest rows of each report, oldest ranked 1, with local fetch time, without id."""
    top = oldest_first_rank(newest(rows, keys, limit), keys)
    cols = [c for c in REPORT_COLUMNS if c != "id"]
    cols.insert(1, "fetched_at_local")
    return top.select(*keys, "rank", *cols)
