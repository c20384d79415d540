"""Backfill planning and history explosion on hand-made inputs."""

import datetime as dt
import json

from pyspark.sql import functions as F

from wxspark.operators import backfill
from wxspark.plans.storage import history_readings


def test_start_days_are_strict_and_never_after_today(spark):
    starts = ["2026-03-01", "2026-03-03", "2026-04-01", "2026-3-1", "2026-02-30", "", None, "2026", " 2026-03-01"]
    locs = spark.createDataFrame([(i, f"L{i}", s) for i, s in enumerate(starts)], "location_id long, name string, backfill_from string")
    plan = backfill.plan_backfill(locs, dt.date(2026, 3, 3))
    counts = {r.location_id: r["count"] for r in plan.groupBy("location_id").count().collect()}
    assert counts == {0: 3, **{i: 1 for i in range(1, len(starts))}}


def test_history_uses_first_day_and_drops_untimed_hours(spark):
    body = {
        "location": {"name": "Alpha", "localtime_epoch": 1704153600},
        "forecast": {"forecastday": [
            {"hour": [{"time_epoch": 1704067200, "temp_c": 24.0, "uv": 3}, {"time_epoch": "x", "temp_c": 25.0}]},
            {"hour": [{"time_epoch": 1704153600, "temp_c": 26.0}]},
        ]},
    }
    empty = {"location": {"name": "Beta"}, "forecast": {"forecastday": []}}
    rows = [(0, dt.datetime(2024, 1, 3), "Alpha", "2024-01-01", json.dumps(body)), (1, dt.datetime(2024, 1, 3), "Beta", "2024-01-01", json.dumps(empty))]
    df = spark.createDataFrame(rows, "seq long, landed_at timestamp, request_name string, request_day string, body string")
    out = history_readings(df).collect()
    assert len(out) == 1
    r = out[0]
    assert r.observed_at == r.fetched_at == dt.datetime(2024, 1, 1) and r.arrival == 1 and r.temp_c == 24.0
    raw = json.loads(r.raw)
    assert "uv" not in raw["current"] and raw["current"]["last_updated_epoch"] == 1704067200
