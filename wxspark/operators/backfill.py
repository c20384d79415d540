"""Backfill planning: which (location, day) history responses to fetch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def start_day(value: Column, today: Column) -> Column:
    """A requested first day read strictly as yyyy-MM-dd; unusable or future starts become today."""
    strict = F.when(F.regexp_like(value, F.lit("^[0-9]{4}-[0-9]{2}-[0-9]{2}$")), F.try_to_date(value, "yyyy-MM-dd"))
    return F.least(F.coalesce(strict, today), today)


def plan_backfill(locations: DataFrame, today: dt.date) -> DataFrame:
    """One row per location and each day from its start through today, both included."""
    t = F.lit(today)
    days = F.sequence(start_day(F.col("backfill_from"), t), t)
    return locations.select("location_id", "name", F.explode(days).alias("day"))


def missing_backfill_days(plan: DataFrame, history: DataFrame) -> DataFrame:
    """Planned days with no landed history response for the same name and day."""
    landed = history.select(F.col("request_name").alias("name"), F.col("request_day").alias("_day")).distinct()
    keyed = plan.withColumn("_day", F.date_format("day", "yyyy-MM-dd"))
    return keyed.join(landed, ["name", "_day"], "left_anti").select("location_id", "name", "day")
