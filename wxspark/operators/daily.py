"""Reports for every location and local day of the whole table, in one pass.

Each row is assigned to the one day whose window holds it. The hours of a
location's day are then gathered into one small map, from which its slots are
filled, so the table is read once and nothing is joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxspark.functions import time as tm
from wxspark.operators import report as rp
from wxspark.schema import MEASURES

KEYS = ["location_name", "day"]
VALUES = [*MEASURES, "condition_text"]


def location_days(scan: DataFrame, zone: str) -> DataFrame:
    """One row per location and day with readings: the values of its hours (``found``) and its hourly ``slots``.

    A window runs from local 01:00 to 24 elapsed hours after local midnight, so
    after a short daylight-saving day it can reach into the next date; a day
    only has a report when the location has a row on that local date.
    """
    z = F.lit(zone)
    date = F.col("_date")

    def inside(day: Column) -> Column:
        start = tm.local_midnight(day, z)
        return (F.col("fetched_at") >= start + rp.hours(1)) & (F.col("fetched_at") < start + rp.hours(24))

    def part(day: Column, counts: bool) -> Column:
        return F.struct(day.alias("day"), F.lit(counts).alias("counts"), (day == date).alias("dated"))

    # A row outside the window of its own date still shows that the date has a row.
    before = F.date_sub(date, 1)
    outside = F.array_compact(F.array(part(date, False), F.when(inside(before), part(before, True))))
    rows = rp.dedupe_fetches(scan).withColumn("zone", z).withColumn("_date", F.to_date(tm.local_time(F.col("fetched_at"), z)))
    rows = rows.withColumn("_part", F.explode(F.when(inside(date), F.array(part(date, True))).otherwise(outside))).select("*", "_part.*")
    rows = rp.bucket_hours(rows).withColumn("hour_ts", F.when(F.col("counts"), F.col("hour_ts")))

    hour = F.when(F.col("hour_ts").isNotNull(), F.struct("hour_ts", F.struct(*VALUES)))
    days = rp.hourly_rollup(rows, ["day", "dated"]).groupBy(*KEYS).agg(
        F.map_from_entries(F.collect_list(hour)).alias("found"), F.max("dated").alias("dated")
    )
    bounds = rp.day_window(F.col("day"), z, F.lit(None).cast("timestamp"))
    slots = tm.hour_slots(tm.floor_local_hour(bounds["window_start"], z), tm.floor_local_hour(bounds["window_end"], z))
    return days.filter(F.col("dated") & (F.size("found") > 0)).select(*KEYS, "found", slots.alias("slots"))


def daily_grid(scan: DataFrame, zone: str, *more: Column) -> DataFrame:
    """The hourly slots of every location's day, gaps left NULL; blank names keep just the hours they have.

    ``more`` are further columns made from a day's ``found`` and ``slots``.
    """
    hours = F.when(rp.not_blank(F.col("location_name")), F.col("slots")).otherwise(F.map_keys("found"))
    grid = location_days(scan, zone).select(*KEYS, *more, "found", F.explode(hours).alias("hour_ts"))
    value = F.try_element_at("found", F.col("hour_ts"))
    return grid.select(*grid.columns[:-2], "hour_ts", *[value[c].alias(c) for c in VALUES], tm.local_hour(F.col("hour_ts"), F.lit(zone)).alias("hour_of_day"))


def daily_coverage(scan: DataFrame, zone: str) -> DataFrame:
    count = [F.size("found").cast("bigint").alias("hours_with_data"), F.size("slots").cast("bigint").alias("slots")]
    return location_days(scan, zone).select(*KEYS, *count)


def daily_temperature_ranges(scan: DataFrame, zone: str) -> DataFrame:
    return rp.temperature_range(daily_grid(scan, zone), KEYS)


def daily_precip_profiles(scan: DataFrame, zone: str) -> DataFrame:
    return rp.precip_by_hour(daily_grid(scan, zone), KEYS)


def dry_days(scan: DataFrame, zone: str) -> DataFrame:
    return rp.dry_day(rp.precip_by_hour(daily_grid(scan, zone), KEYS), KEYS)


def _longest_run(days: Column) -> Column:
    """The largest number of successive whole numbers in a sorted array, 0 if it is empty."""
    start = F.struct(F.lit(-1).alias("last"), F.lit(0).alias("run"), F.lit(0).alias("best"))

    def add(state: Column, day: Column) -> Column:
        run = F.when(day == state["last"] + 1, state["run"] + 1).otherwise(1)
        return F.struct(day.alias("last"), run.alias("run"), F.greatest(state["best"], run).alias("best"))

    return F.aggregate(days, start, add, lambda state: state["best"])


def monthly_climate(scan: DataFrame, zone: str) -> DataFrame:
    """Per location and month: days with data and their hours, usual and extreme temperatures, dry days and the longest dry spell.

    Days, their temperatures and whether they were dry are those of the daily
    reports; all come from one pass over the table. A day without data ends a dry spell.
    """
    grid = daily_grid(scan, zone, F.size("found").alias("hours"))
    by_hour = grid.groupBy(*KEYS, "hour_of_day").agg(
        F.avg("precip_mm").alias("precip_mm"), F.min("temp_c").alias("low"), F.max("temp_c").alias("high"), F.first("hours").alias("hours"))
    days = by_hour.groupBy(*KEYS).agg(
        F.min("low").alias("low"), F.max("high").alias("high"), F.first("hours").alias("hours"),
        (~F.coalesce(F.max(F.col("precip_mm") > 0), F.lit(False))).alias("dry"))
    dry_dates = F.sort_array(F.collect_list(F.when(F.col("dry"), F.dayofmonth("day"))))
    return days.groupBy("location_name", F.trunc("day", "month").alias("month")).agg(
        F.count("*").alias("days"), F.sum("hours").alias("hours_with_data"), F.avg("low").alias("mean_low"), F.avg("high").alias("mean_high"),
        F.min("low").alias("lowest"), F.max("high").alias("highest"), F.count_if("dry").alias("dry_days"), _longest_run(dry_dates).cast("long").alias("longest_dry_spell"))
