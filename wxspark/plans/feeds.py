"""Jobs over the landed current-conditions feed: validation, cleaning and flattening.

Each job reads the tables of a data folder and returns one DataFrame with one
row per arrival (``seq``); a payload landed twice counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxspark.operators import cleaning
from wxspark.operators.readings import cleaned_current
from wxspark.schema import DEFAULT_LOCATION
from wxspark.session import use_utc
from wxspark.sources import payloads as pl
from wxspark.sources.tables import read_table


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return pl.valid_payloads(read_table(spark, data_dir, "current_payloads"))


def quarantine_malformed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bodies of either feed that are not a single valid JSON object."""
    use_utc(spark)
    return pl.quarantine_malformed_payloads(
        read_table(spark, data_dir, "current_payloads"), read_table(spark, data_dir, "history_payloads")
    )


def coerce_doubles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six decimal fields of each payload as doubles, before any range check."""
    out = cleaning.coerce_doubles(_current(spark, data_dir))
    return out.select("seq", *cleaning.DOUBLE_FIELDS).dropDuplicates(["seq"])


def coerce_ints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Humidity and the day flag as whole numbers, before any range or domain check."""
    out = cleaning.coerce_ints(_current(spark, data_dir))
    return out.select("seq", *cleaning.INT_FIELDS).dropDuplicates(["seq"])


def null_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and coordinates with out-of-range values blanked, and how many were blanked."""
    out = cleaning.coerce_ints(cleaning.coerce_doubles(_current(spark, data_dir)))
    out = cleaning.null_out_of_range(out, count_column="nulled")
    return out.select(
        "seq", "lat", "lon", "temp_c", "wind_kph", F.col("humidity").cast("int").alias("humidity"),
        "pressure_mb", "precip_mm", "nulled",
    ).dropDuplicates(["seq"])


def null_out_of_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day-or-night flag kept only when it is 0 or 1."""
    out = cleaning.null_out_of_domain(cleaning.coerce_ints(_current(spark, data_dir)))
    return out.select("seq", F.col("is_day").cast("int").alias("is_day")).dropDuplicates(["seq"])


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, region, country and condition as stripped text, blanks as NULL."""
    out = cleaning.normalize_text(_current(spark, data_dir))
    return out.select("seq", *cleaning.TEXT_FIELDS).dropDuplicates(["seq"])


def fill_location(spark: SparkSession, data_dir: str, default_location: str = DEFAULT_LOCATION) -> DataFrame:
    """Every reading's location name, the default where the payload names none."""
    out = cleaning.fill_location(cleaning.normalize_text(_current(spark, data_dir)), default_location)
    return out.select("seq", "location_name").dropDuplicates(["seq"])


def resolve_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's event time from its update epoch, else the local-time epoch."""
    out = cleaning.resolve_event_time(_current(spark, data_dir))
    return out.select("seq", "observed_at").dropDuplicates(["seq"])


def clean_current_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve known fields of each payload, validated, with the received epochs."""
    out = cleaning.clean_payloads(_current(spark, data_dir))
    return out.select("seq", *cleaning.CLEAN_COLUMNS).dropDuplicates(["seq"])


def flatten_current_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat observation row per payload, stamped with its landing time."""
    use_utc(spark)
    out = cleaned_current(read_table(spark, data_dir, "current_payloads"))
    return out.select("seq", *cleaning.FLAT_COLUMNS).dropDuplicates(["seq"])


def archive_raw_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned payload of each reading as a JSON document."""
    use_utc(spark)
    out = cleaned_current(read_table(spark, data_dir, "current_payloads"))
    return out.select("seq", "raw").dropDuplicates(["seq"])
