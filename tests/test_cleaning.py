"""Cleaning rules on hand-made payloads, including odd values."""

import json

import pytest
from pyspark.sql import functions as F

from wxspark.operators import cleaning
from wxspark.operators.readings import cleaned_current
from wxspark.sources.payloads import quarantine, valid_payloads


def _payloads(spark, bodies):
    rows = [(i, f"2026-01-01 00:00:{i:02d}", "Alpha", b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "seq long, landed_at string, request_name string, body string")
    return df.withColumn("landed_at", F.col("landed_at").cast("timestamp"))


def _current(field, value):
    return json.dumps({"location": {"name": "A"}, "current": {field: value}})


@pytest.mark.parametrize(
    "value, expected",
    [(65, 65.0), (-90, -90.0), (65.1, None), (" 28.5 ", 28.5), (True, 1.0), ("abc", None), ("", None),
     ([1], None), ("inf", None), (None, None), ("nan", None)],
)
def test_temperature_coercion_and_range(spark, value, expected):
    out = cleaning.clean_payloads(valid_payloads(_payloads(spark, [_current("temp_c", value)])))
    assert out.select("temp_c").first()[0] == expected


@pytest.mark.parametrize(
    "value, expected",
    [(55.9, 55), ("55", 55), ("55.9", None), (100.9, 100), (-0.9, 0), (101, None), (False, 0)],
)
def test_humidity_truncates_numbers_but_rejects_decimal_strings(spark, value, expected):
    out = cleaning.clean_payloads(valid_payloads(_payloads(spark, [_current("humidity", value)])))
    assert out.select("humidity").first()[0] == expected


@pytest.mark.parametrize("value, expected", [(0, 0), ("1", 1), (True, 1), (1.7, 1), (2, None), (-1, None)])
def test_day_flag_domain(spark, value, expected):
    out = cleaning.clean_payloads(valid_payloads(_payloads(spark, [_current("is_day", value)])))
    assert out.select("is_day").first()[0] == expected


def test_names_strip_unicode_space_and_default(spark):
    bodies = [
        json.dumps({"location": {"name": "\t A  b  \n"}}),
        json.dumps({"location": {"name": 123}}),
        json.dumps({"location": {"name": "   "}}),
        json.dumps({"location": "not an object"}),
    ]
    out = cleaning.clean_payloads(valid_payloads(_payloads(spark, bodies)))
    assert [r.name for r in out.orderBy("seq").collect()] == ["A  b", "123", "Unknown", "Unknown"]


@pytest.mark.parametrize(
    "primary, fallback, expected",
    [(1704067200, 1704070800, "2024-01-01 00:00:00"), ("x", 1704070800, "2024-01-01 01:00:00"),
     (0, 1704070800, "1970-01-01 00:00:00"), (None, None, None), (1704067200000, None, None)],
)
def test_event_time_fallback(spark, primary, fallback, expected):
    body = json.dumps({"location": {"name": "A", "localtime_epoch": fallback}, "current": {"last_updated_epoch": primary}})
    out = cleaning.resolve_event_time(valid_payloads(_payloads(spark, [body])))
    got = out.select(F.date_format("observed_at", "yyyy-MM-dd HH:mm:ss")).first()[0]
    assert got == expected


def test_malformed_bodies_are_quarantined_once(spark):
    bodies = ['{"a": 1, "a": 2}', "[1]", "42", '{"location": ', '{"location": {}}']
    df = _payloads(spark, bodies)
    doubled = df.unionByName(df.filter("seq = 0"))
    bad = quarantine(doubled, "current")
    assert sorted(r.seq for r in bad.collect()) == [0, 1, 2, 3]


def test_archive_keeps_unknown_nested_keys_and_cleaned_values(spark):
    body = {
        "location": {"name": " Alpha ", "region": "", "country": "Testland", "lat": 11.5, "lon": "104.9",
                     "localtime_epoch": 1704070800, "extra": "kept"},
        "current": {"last_updated_epoch": 1704067200, "temp_c": 28.5, "wind_kph": 401, "humidity": 55.9,
                    "pressure_mb": 1013.25, "precip_mm": 0, "is_day": 1, "condition": {"text": "Mist\n", "code": 7}},
        "other": "dropped",
    }
    row = cleaned_current(_payloads(spark, [json.dumps(body)])).first()
    raw = json.loads(row.raw)
    assert set(raw) == {"location", "current"}
    assert raw["location"]["extra"] == "kept" and raw["location"]["name"] == "Alpha"
    assert raw["location"]["region"] is None and raw["location"]["lon"] == 104.9
    assert raw["current"]["wind_kph"] is None and raw["current"]["humidity"] == 55
    assert raw["current"]["condition"] == {"text": "Mist", "code": 7}
    assert raw["current"]["last_updated_epoch"] == 1704067200
    assert row.location_name == "Alpha" and row.region is None and row.condition_text == "Mist"
    assert str(row.observed_at) == "2024-01-01 00:00:00"


def test_cleaning_is_idempotent_on_archived_documents(spark):
    body = json.dumps({"location": {"name": " B ", "lat": "95"}, "current": {"temp_c": "12.5", "humidity": 55.9}})
    first = cleaned_current(_payloads(spark, [body])).first()
    again = cleaned_current(_payloads(spark, [first.raw])).first()
    assert json.loads(again.raw) == json.loads(first.raw)
