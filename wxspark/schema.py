"""Table schemas and the default cleaning rules of the observation feed."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the stored observation table, in table order.
OBSERVATION_COLUMNS = [
    "id",
    "fetched_at",
    "observed_at",
    "location_name",
    "region",
    "country",
    "lat",
    "lon",
    "temp_c",
    "wind_kph",
    "humidity",
    "pressure_mb",
    "precip_mm",
    "condition_text",
    "is_day",
    "raw",
]

OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("fetched_at", T.TimestampType(), False),
        T.StructField("observed_at", T.TimestampType(), True),
        T.StructField("location_name", T.StringType(), False),
        T.StructField("region", T.StringType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("lat", T.DoubleType(), True),
        T.StructField("lon", T.DoubleType(), True),
        T.StructField("temp_c", T.DoubleType(), True),
        T.StructField("wind_kph", T.DoubleType(), True),
        T.StructField("humidity", T.IntegerType(), True),
        T.StructField("pressure_mb", T.DoubleType(), True),
        T.StructField("precip_mm", T.DoubleType(), True),
        T.StructField("condition_text", T.StringType(), True),
        T.StructField("is_day", T.IntegerType(), True),
        T.StructField("raw", T.StringType(), True),
    ]
)

# A flattened reading: the table row without id, plus its arrival order.
READING_COLUMNS = ["seq"] + OBSERVATION_COLUMNS[1:]

# The columns a report reads: the table without is_day and raw.
REPORT_COLUMNS = [
    "id",
    "fetched_at",
    "observed_at",
    "location_name",
    "region",
    "country",
    "lat",
    "lon",
    "temp_c",
    "wind_kph",
    "humidity",
    "pressure_mb",
    "precip_mm",
    "condition_text",
]

# The five measures of the hourly rollup.
MEASURES = ["temp_c", "humidity", "wind_kph", "pressure_mb", "precip_mm"]

# Inclusive valid ranges; a value outside its range is blanked, the reading is kept.
RANGES = {
    "lat": (-90.0, 90.0),
    "lon": (-180.0, 180.0),
    "temp_c": (-90.0, 65.0),
    "wind_kph": (0.0, 400.0),
    "humidity": (0, 100),
    "pressure_mb": (800.0, 1200.0),
    "precip_mm": (0.0, 500.0),
}

# Values allowed for the day-or-night flag.
IS_DAY_DOMAIN = (0, 1)

# Name given to readings whose payload names no location.
DEFAULT_LOCATION = "Unknown"

# Keys of each payload section that the cleaning rules read.
KNOWN_KEYS = {
    "top": ["location", "current"],
    "location": ["name", "region", "country", "lat", "lon", "localtime_epoch"],
    "current": [
        "last_updated_epoch",
        "temp_c",
        "wind_kph",
        "humidity",
        "pressure_mb",
        "precip_mm",
        "is_day",
        "condition",
    ],
    "condition": ["text"],
}

# Keys of a history hour copied into a current-shaped reading.
HISTORY_HOUR_KEYS = ["temp_c", "wind_kph", "humidity", "pressure_mb", "precip_mm", "is_day", "condition"]
