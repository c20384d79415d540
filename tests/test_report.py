"""Report semantics on a hand-made day, and day windows in unusual zones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wxspark.operators import report as rp
from wxspark.operators.requests import prepare_requests
from wxspark.functions import time as tm
from wxspark.plans.reports import RequestReports

UTC = dt.timezone.utc


def _scan(spark, rows):
    schema = (
        "id long, fetched_at timestamp, observed_at timestamp, location_name string, region string, country string, "
        "lat double, lon double, temp_c double, wind_kph double, humidity int, pressure_mb double, precip_mm double, "
        "condition_text string"
    )
    return spark.createDataFrame(rows, schema)


def _request(spark, day, tz="UTC", now=dt.datetime(2026, 2, 1), location="", selected=None, row_limit=None):
    return spark.createDataFrame(
        [(1, location, selected or [], tz, day, now, row_limit)],
        "request_id long, location string, selected array<string>, tz string, day date, now timestamp, row_limit int",
    )


def _row(i, name, hh, mm, temp=None, precip=None, cond=None):
    t = dt.datetime(2026, 1, 10, hh, mm)
    return (i, t, t, name, None, None, None, None, temp, None, None, None, precip, cond)


@pytest.fixture
def day_report(spark):
    rows = [
        _row(1, "A", 0, 30, 20.0, 9.0, "Clear"),
        _row(2, "A", 1, 10, 24.0, 1.0, "Mist"),
        _row(3, "B", 1, 20, 30.0, 0.0, "Sunny"),
        _row(4, "A", 1, 40, 26.0, 3.0, None),
        _row(5, "A", 3, 5),
    ]
    return RequestReports(spark, _scan(spark, rows), _request(spark, dt.date(2026, 1, 10)))


def test_rollup_keeps_last_known_condition_and_averages_precip(day_report):
    got = {(r.location_name, r.hour_ts.hour): (r.temp_c, r.precip_mm, r.condition_text) for r in day_report.rollup.collect()}
    assert got == {("A", 1): (25.0, 2.0, "Mist"), ("B", 1): (30.0, 0.0, "Sunny"), ("A", 3): (None, None, None)}


def test_grid_coverage_and_summaries(day_report):
    tables = day_report.tables()
    assert day_report.grid.count() == 48
    cov = tables["hourly_coverage"].first()
    assert (cov.hours_with_data, cov.slots) == (2, 24)
    rng = tables["temperature_range"].first()
    assert (rng.min_temp, rng.max_temp, rng.stable, rng.lower, rng.upper) == (25.0, 30.0, False, 24.0, 31.0)
    precip = {r.hour_of_day: r.precip_mm for r in tables["precip_by_hour"].collect()}
    assert len(precip) == 24 and precip[1] == 1.0 and all(v is None for h, v in precip.items() if h != 1)
    assert tables["dry_day"].first().dry is False
    assert [(r.hour_of_day, r.samples) for r in tables["samples_by_hour"].collect()] == [(1, 2)]
    m = tables["latest_metrics"].first()
    assert (m.temp, m.humidity, m.wind, m.pressure) == ("N/A", "N/A", "N/A", "N/A")
    assert tables["wind_pressure_pairs"].count() == 0 and tables["map_points"].count() == 0


def test_stacked_humidity_uses_descending_names(spark):
    rows = [_row(1, "A", 2, 0), _row(2, "B", 2, 10)]
    rows = [r[:10] + (h,) + r[11:] for r, h in zip(rows, [40, 60])]
    rep = RequestReports(spark, _scan(spark, rows), _request(spark, dt.date(2026, 1, 10)))
    stack = {r.location_name: (r.lower, r.upper) for r in rp.humidity_stack(rep.grid, ["request_id"]).filter("hour(hour_ts) = 2").collect()}
    assert stack == {"B": (0.0, 60.0), "A": (60.0, 100.0)}


@pytest.mark.parametrize(
    "day, tz, now, start, end, slots",
    [
        (dt.date(2026, 1, 10), "UTC", dt.datetime(2026, 1, 10, 14, 35), "2026-01-10 01:00", "2026-01-10 14:35", 14),
        (dt.date(2026, 1, 10), "UTC", dt.datetime(2026, 1, 10, 1, 30), "2026-01-10 01:00", "2026-01-10 01:30", 1),
        (dt.date(2026, 1, 10), "UTC", dt.datetime(2026, 1, 10, 0, 20), "2026-01-10 01:00", "2026-01-10 02:00", 2),
        (dt.date(2024, 3, 10), "America/New_York", dt.datetime(2024, 4, 1), "2024-03-10 06:00", "2024-03-11 05:00", 24),
        (dt.date(2024, 11, 3), "America/New_York", dt.datetime(2024, 12, 1), "2024-11-03 05:00", "2024-11-04 04:00", 24),
    ],
)
def test_day_windows(spark, day, tz, now, start, end, slots):
    req = prepare_requests(_request(spark, day, tz, now), tm.known_zones(spark))
    w = req.select("request_id", "zone", *[c.alias(n) for n, c in rp.day_window(F.col("day"), F.col("zone"), F.col("now")).items()])
    got = w.select(F.date_format("window_start", "yyyy-MM-dd HH:mm"), F.date_format("window_end", "yyyy-MM-dd HH:mm")).first()
    assert tuple(got) == (start, end)
    assert rp.hour_axis(w, ["request_id"]).count() == slots


def test_half_hour_zone_floors_on_local_clock(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 45),)], "fetched_at timestamp").withColumn("zone", F.lit("Asia/Kolkata"))
    row = rp.bucket_hours(df).first()
    assert row.hour_ts == dt.datetime(2024, 1, 1, 0, 30) and row.hour_of_day == 6


def test_unknown_or_lower_case_zone_falls_back_to_utc(spark):
    zones = tm.known_zones(spark)
    df = spark.createDataFrame([("asia/bangkok",), ("Mars/Olympus",), ("",), ("Asia/Bangkok",)], "tz string")
    assert [r[0] for r in df.select(tm.resolve_zone(F.col("tz"), zones)).collect()] == ["UTC", "UTC", "UTC", "Asia/Bangkok"]


def test_fixed_decimal_formatting_rounds_half_even_on_binary_value(spark):
    df = spark.createDataFrame([(1013.25,), (0.35,), (28.45,), (-3.0,), (None,)], "x double")
    got = [r[0] for r in df.select(rp.fixed_decimals(F.col("x"), 1)).collect()]
    assert got == ["1013.2", "0.3", "28.4", "-3.0", "N/A"]
