"""From landed current payloads to flat, cleaned readings ready to load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxspark.operators import cleaning
from wxspark.schema import DEFAULT_LOCATION, READING_COLUMNS
from wxspark.sources.payloads import valid_payloads


def cleaned_current(payloads: DataFrame, default_location: str = DEFAULT_LOCATION) -> DataFrame:
    """Valid current payloads with the cleaned fields, event time, fetch time and raw document.

    ``fetched_at`` is the landing time. Rows landed twice keep both copies here;
    callers that need one row per arrival drop repeats of ``seq``.
    """
    out = valid_payloads(payloads)
    out = cleaning.clean_payloads(out, default_location)
    out = cleaning.flatten_observations(out, F.col("landed_at"))
    return cleaning.archive_payloads(out)


def current_readings(payloads: DataFrame, default_location: str = DEFAULT_LOCATION) -> DataFrame:
    """Flat readings (``seq`` plus the table columns but ``id``) of landed current payloads."""
    return cleaned_current(payloads, default_location).select(*READING_COLUMNS)
