"""Many report requests over one table: the work is dealt to tasks, and rows are not shuffled once per request."""

import re
from datetime import datetime, timedelta, timezone

import pytest

from wxspark.operators import requests as rq
from wxspark.plans import reports
from wxspark.schema import OBSERVATION_SCHEMA

START = datetime(2026, 1, 5, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    """60 made-up readings of a day and 20 requests, each for all of them."""
    folder = str(tmp_path_factory.mktemp("requests"))
    names = OBSERVATION_SCHEMA.fieldNames()
    times = [START + timedelta(minutes=20 * i + 60) for i in range(60)]
    rows = [tuple({"id": i, "location_name": f"L{i % 7}", "fetched_at": t, "observed_at": t, "temp_c": 1.0 * i}.get(k) for k in names) for i, t in enumerate(times)]
    spark.createDataFrame(rows, OBSERVATION_SCHEMA).write.parquet(f"{folder}/observations.parquet")
    asked = [(i, "", [], "UTC", START.date(), START + timedelta(days=9), None) for i in range(20)]
    spark.createDataFrame(asked, "request_id long, location string, selected array<string>, tz string, day date, now timestamp, row_limit int").write.parquet(f"{folder}/report_requests.parquet")
    return folder


@pytest.mark.parametrize("query", ["report_frame", "filter_selected_locations"])
def test_no_task_makes_the_rows_of_all_requests(spark, data, monkeypatch, query):
    monkeypatch.setattr(rq, "ROWS_A_TASK", 100, raising=False)
    made = [len(part) for part in getattr(reports, query)(spark, data).select("request_id").rdd.glom().collect()]
    assert sum(made) == 60 * 20 and max(made) <= 400


@pytest.mark.parametrize("query", ["hourly_grid", "wind_pressure_pairs", "samples_by_hour", "temperature_series", "dry_day", "precip_by_hour", "humidity_stack"])
def test_hours_are_not_shuffled_once_per_request(spark, data, monkeypatch, query):
    monkeypatch.setattr(rq, "ROWS_A_TASK", 100, raising=False)
    plan = getattr(reports, query)(spark, data)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(request_id#\d+L?, (zone|location_name|hour_ts)#", plan)


def test_the_daily_report_stacks_humidity_without_shuffling_the_grid(spark, data):
    plan = reports.daily_report(spark, data)._jdf.queryExecution().executedPlan().toString()
    stacks = re.findall(r"Sort \[[^\n]*location_name#\d+ DESC[^\n]*\n([^\n]*)", plan)
    assert stacks and not any("Exchange" in below for below in stacks)


def test_a_request_finds_its_rows_in_few_tasks(spark, monkeypatch):
    """Made up: 20 days of 48 readings, and a request for each of them."""
    monkeypatch.setattr(rq, "ROWS_A_TASK", 40)
    scan = spark.range(20 * 48).selectExpr("id", "concat('L', id % 7) location_name", "timestamp_seconds(1767571200 + id * 1800) fetched_at", "timestamp_seconds(id) observed_at")
    asked = [(i, "", [], "UTC", (START + timedelta(days=i)).date(), START + timedelta(days=99), None) for i in range(20)]
    requests = spark.createDataFrame(asked, "request_id long, location string, selected array<string>, tz string, day date, now timestamp, row_limit int")
    made = reports.RequestReports(spark, scan, requests).rows.select("request_id").rdd.glom().collect()
    tasks = [sum(any(r.request_id == i for r in part) for part in made) for i in range(20)]
    assert len(made) >= 20 and sum(map(len, made)) == 20 * 46 and max(tasks) <= 4


def test_tasks_are_counted_without_shuffling_the_rows(spark):
    rows = spark.range(100).selectExpr("id", "concat('L', id % 7) location_name")
    requests = spark.createDataFrame([(1, ""), (2, ""), (3, "L1")], "request_id long, location string")
    met = rq.times_asked(rows, requests, ["location"])
    assert met.agg({"_times": "sum"}).first()[0] == 2 * 100 + 15
    assert "hashpartitioning(location_name" not in met._jdf.queryExecution().executedPlan().toString()
