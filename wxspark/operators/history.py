"""History responses: one current-shaped reading per hour of the first forecast day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxspark.functions import json_values as jv
from wxspark.operators import cleaning
from wxspark.schema import DEFAULT_LOCATION, HISTORY_HOUR_KEYS
from wxspark.sources.payloads import valid_payloads

FIRST_DAY_HOURS = "$.forecast.forecastday[0].hour"


def explode_history(payloads: DataFrame) -> DataFrame:
    """One row per hour entry of the first forecast day, with ``pos`` its array position.

    Later forecast days are ignored; a missing, null or empty day list gives no
    row. ``reading`` is the hour reshaped as a current payload: the body's
    location section, and a current section holding the hour's measures and
    condition with ``time_epoch`` as ``last_updated_epoch``.
    """
    body = valid_payloads(payloads)
    hours = F.try_variant_get(F.col("payload"), FIRST_DAY_HOURS, "array<variant>")
    exploded = body.select("*", F.posexplode(hours).alias("pos", "hour"))
    hour = F.col("hour")
    current = F.create_map(
        F.lit("last_updated_epoch"),
        jv.field(hour, "$.time_epoch"),
        *[item for k in HISTORY_HOUR_KEYS for item in (F.lit(k), jv.field(hour, f"$.{k}"))],
    )
    reading = F.to_variant_object(
        F.struct(jv.field(F.col("payload"), "$.location").alias("location"), current.alias("current"))
    )
    return exploded.withColumn("time_epoch", jv.as_json_text(jv.field(hour, "$.time_epoch"))).withColumn(
        "reading", reading
    )


def history_to_current(hours: DataFrame, default_location: str = DEFAULT_LOCATION) -> DataFrame:
    """Clean the current-shaped reading of each hour with the current feed's rules."""
    out = cleaning.clean_payloads(hours, default_location, payload="reading")
    return out.withColumn("location_name", F.col("name"))


def drop_untimed_history(hours: DataFrame) -> DataFrame:
    """Keep hours with a usable ``time_epoch``; it becomes both event and fetch time.

    There is no fallback to the location's local-time epoch.
    """
    observed = jv.epoch_to_timestamp(jv.field(F.col("hour"), "$.time_epoch"))
    out = hours.withColumn("observed_at", observed).filter(F.col("observed_at").isNotNull())
    return out.withColumn("fetched_at", F.col("observed_at"))


def archive_history(hours: DataFrame) -> DataFrame:
    """Add ``raw``: the cleaned location section and the eight-key current section."""
    return cleaning.archive_payloads(hours, payload="reading")
