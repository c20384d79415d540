"""Cleaning of landed weather payloads: typed extraction, validation and flattening.

Each operator takes a DataFrame carrying a ``payload`` variant column (see
``wxspark.sources.payloads.valid_payloads``) and adds typed columns. No row is
ever dropped for a bad value: a value that fails its rule becomes NULL. All
expressions are built-in Spark functions, so a whole cleaning chain compiles
into one code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxspark.functions import json_values as jv
from wxspark.schema import DEFAULT_LOCATION, IS_DAY_DOMAIN, RANGES

# JSON paths of the fields read from a current payload.
DOUBLE_FIELDS = {
    "lat": "$.location.lat",
    "lon": "$.location.lon",
    "temp_c": "$.current.temp_c",
    "wind_kph": "$.current.wind_kph",
    "pressure_mb": "$.current.pressure_mb",
    "precip_mm": "$.current.precip_mm",
}
INT_FIELDS = {"humidity": "$.current.humidity", "is_day": "$.current.is_day"}
TEXT_FIELDS = {
    "name": "$.location.name",
    "region": "$.location.region",
    "country": "$.location.country",
    "condition_text": "$.current.condition.text",
}
EPOCH_FIELDS = {
    "last_updated_epoch": "$.current.last_updated_epoch",
    "localtime_epoch": "$.location.localtime_epoch",
}

CLEAN_COLUMNS = [
    "name",
    "region",
    "country",
    "lat",
    "lon",
    "localtime_epoch",
    "last_updated_epoch",
    "temp_c",
    "wind_kph",
    "humidity",
    "pressure_mb",
    "precip_mm",
    "is_day",
    "condition_text",
]

FLAT_COLUMNS = [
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
]


def _payload_field(path: str, payload: str = "payload") -> Column:
    return jv.field(F.col(payload), path)


def coerce_doubles(df: DataFrame, fields: dict[str, str] = DOUBLE_FIELDS, payload: str = "payload") -> DataFrame:
    """Read decimal fields as doubles; unparsable values become NULL, no range applied."""
    return df.withColumns({name: jv.as_double(_payload_field(path, payload)) for name, path in fields.items()})


def coerce_ints(df: DataFrame, fields: dict[str, str] = INT_FIELDS, payload: str = "payload") -> DataFrame:
    """Read integer fields as bigint: numbers truncate, decimal strings are rejected."""
    return df.withColumns({name: jv.as_long(_payload_field(path, payload)) for name, path in fields.items()})


def in_range(value: Column, low: float, high: float) -> Column:
    """The value when it lies within [low, high], else NULL."""
    return F.when(value.between(low, high), value)


def null_out_of_range(df: DataFrame, rules: dict[str, tuple] = RANGES, count_column: str | None = None) -> DataFrame:
    """Blank values outside their inclusive range, keeping every row.

    With ``count_column``, also counts per row how many values were non-NULL
    before and NULL after.
    """
    present = [c for c in rules if c in df.columns]
    columns = {c: in_range(F.col(c), *rules[c]) for c in present}
    if count_column:
        lost = [(F.col(c).isNotNull() & ~F.col(c).between(*rules[c])).cast("int") for c in present]
        columns[count_column] = sum(lost, F.lit(0))
    return df.withColumns(columns)


def null_out_of_domain(df: DataFrame, column: str = "is_day", domain: tuple = IS_DAY_DOMAIN) -> DataFrame:
    """Keep a coded value only when it is one of the allowed codes."""
    return df.withColumn(column, F.when(F.col(column).isin(*domain), F.col(column)))


def normalize_text(df: DataFrame, fields: dict[str, str] = TEXT_FIELDS, payload: str = "payload") -> DataFrame:
    """Read text fields as stripped text, blanks as NULL."""
    return df.withColumns({name: jv.as_text(_payload_field(path, payload)) for name, path in fields.items()})


def fill_location(
    df: DataFrame, default_location: str = DEFAULT_LOCATION, column: str = "name", out: str = "location_name"
) -> DataFrame:
    """Name every reading: the stripped name, else the default location."""
    return df.withColumn(out, F.coalesce(F.col(column), F.lit(default_location)))


def resolve_event_time(
    df: DataFrame,
    primary: str = EPOCH_FIELDS["last_updated_epoch"],
    fallback: str | None = EPOCH_FIELDS["localtime_epoch"],
    payload: str = "payload",
    out: str = "observed_at",
) -> DataFrame:
    """Set the event time from the update epoch, else from the fallback epoch, else NULL."""
    first = jv.epoch_to_timestamp(_payload_field(primary, payload))
    if fallback is None:
        return df.withColumn(out, first)
    second = jv.epoch_to_timestamp(_payload_field(fallback, payload))
    return df.withColumn(out, F.coalesce(first, second))


def stamp_fetch_time(df: DataFrame, fetched_at: Column | None = None, out: str = "fetched_at") -> DataFrame:
    """Set the fetch time from a supplied instant, else the current time."""
    stamp = F.current_timestamp() if fetched_at is None else F.coalesce(fetched_at, F.current_timestamp())
    return df.withColumn(out, stamp)


def clean_payloads(df: DataFrame, default_location: str = DEFAULT_LOCATION, payload: str = "payload") -> DataFrame:
    """Validate the twelve known fields of each payload; epochs are kept as received JSON text."""
    out = coerce_doubles(df, payload=payload)
    out = coerce_ints(out, payload=payload)
    out = null_out_of_range(out)
    out = out.withColumn("humidity", F.col("humidity").cast("int"))
    out = null_out_of_domain(out.withColumn("is_day", F.col("is_day").cast("int")))
    out = normalize_text(out, payload=payload)
    out = out.withColumn("name", F.coalesce(F.col("name"), F.lit(default_location)))
    return out.withColumns(
        {name: jv.as_json_text(_payload_field(path, payload)) for name, path in EPOCH_FIELDS.items()}
    )


def _variant(value: Column) -> Column:
    return value.cast("variant")


def _replace_keys(section: Column, replacements: dict[str, Column]) -> Column:
    """A map<string,variant> section with some keys replaced (or added) by new values."""
    keys = list(replacements)
    kept = F.map_filter(section, lambda k, _: ~k.isin(*keys))
    new = F.create_map(*[item for k, v in replacements.items() for item in (F.lit(k), v)])
    return F.map_concat(kept, new)


def archive_document(location: Column, current: Column, condition: Column) -> Column:
    """The cleaned payload as JSON text: location and current sections with cleaned values.

    ``location``, ``current`` and ``condition`` are the received sections as
    map<string,variant>; unknown keys in them are kept, the cleaned keys are
    always present, and other top-level keys are dropped.
    """
    cleaned_condition = _replace_keys(condition, {"text": _variant(F.col("condition_text"))})
    loc = _replace_keys(
        location,
        {
            "name": _variant(F.col("name")),
            "region": _variant(F.col("region")),
            "country": _variant(F.col("country")),
            "lat": _variant(F.col("lat")),
            "lon": _variant(F.col("lon")),
        },
    )
    cur = _replace_keys(
        current,
        {
            "temp_c": _variant(F.col("temp_c")),
            "wind_kph": _variant(F.col("wind_kph")),
            "humidity": _variant(F.col("humidity")),
            "pressure_mb": _variant(F.col("pressure_mb")),
            "precip_mm": _variant(F.col("precip_mm")),
            "is_day": _variant(F.col("is_day")),
            "condition": F.to_variant_object(cleaned_condition),
        },
    )
    return F.to_json(F.struct(loc.alias("location"), cur.alias("current")))


def archive_payloads(df: DataFrame, payload: str = "payload", out: str = "raw") -> DataFrame:
    """Add the cleaned payload as a JSON document, unknown nested keys included."""
    p = F.col(payload)
    return df.withColumn(
        out,
        archive_document(
            jv.section(p, "$.location"), jv.section(p, "$.current"), jv.section(p, "$.current.condition")
        ),
    )


def flatten_observations(df: DataFrame, fetched_at: Column, payload: str = "payload") -> DataFrame:
    """One flat observation row per cleaned payload, stamped with its fetch time.

    Expects the columns of ``clean_payloads``; adds ``observed_at`` from the
    update epoch with the local-time epoch as fallback.
    """
    out = resolve_event_time(df, payload=payload)
    out = out.withColumn("fetched_at", fetched_at).withColumn("location_name", F.col("name"))
    return out


def unknown_keys(section_map: Column, known: list[str]) -> Column:
    """Keys of a map<string,variant> section that the cleaning rules do not read."""
    return F.filter(F.map_keys(section_map), lambda k: ~k.isin(*known))
