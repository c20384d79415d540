"""Fetches with retries, and the scheduled jobs, on made-up replies of the service."""

import datetime as dt
import json

import pytest

from wxspark.operators import fetching
from wxspark.plans import fetching as jobs
from wxspark.session import scratch_path
from wxspark.sources import observations as obs

RUN = dt.datetime(2026, 1, 2, 12, tzinfo=dt.timezone.utc)
NOW = dt.datetime(2026, 1, 2, 12, 7, tzinfo=dt.timezone.utc)
EVENT = int(dt.datetime(2026, 1, 2, 11, 45, tzinfo=dt.timezone.utc).timestamp())


def _body(name, temp, at=EVENT):
    return json.dumps({"location": {"name": name}, "current": {"last_updated_epoch": at, "temp_c": temp}})


@pytest.fixture(scope="module")
def locations(spark):
    rows = [(1, "Alpha", None), (2, "Alpha", None), (3, "Gamma", None), (4, "Delta", None), (5, "Epsilon", None), (6, "Zeta", None)]
    return spark.createDataFrame(rows, "location_id long, name string, backfill_from string")


@pytest.fixture(scope="module")
def replies(spark):
    """1 answers after a retry, 2 at once and again, 3 too late, 4 with errors, 5 with cut-off text, 6 at last and without an event time."""
    asks = [
        (1, 0, None, None), (1, 2, 200, _body("Alpha", 1.0)), (1, 4, 200, _body("Alpha", 9.0)),
        (2, 0, 200, _body("Alpha", 2.0)), (2, 2, 200, _body("Alpha", 8.0)),
        (3, 0, 200, "{"), (3, 6, 200, _body("Gamma", 3.0)),
        (4, 0, None, None), (4, 4, 503, _body("Delta", 4.0)),
        (5, 0, 500, None), (5, 4, 200, '{"location": {'),
        (6, 0, 404, None), (6, 2, 200, "[1]"), (6, 4, 200, _body("Zeta", 6.0, None)),
        (7, 0, 200, _body("unknown", 7.0)),
    ]
    rows = [(i, loc, RUN + dt.timedelta(minutes=m), status, body) for i, (loc, m, status, body) in enumerate(asks)]
    return spark.createDataFrame(rows, "reply_id long, location_id long, asked_at timestamp, status int, body string")


def test_the_first_usable_reply_lands_and_others_are_reported(spark, locations, replies):
    result = jobs.fetch_current_conditions(spark, locations, replies, scratch_path(spark, "landing"), RUN)
    landed = {r["location_id"]: (r["landed_at"].minute, json.loads(r["body"])["current"]["temp_c"]) for r in result.landed.collect()}
    assert landed == {1: (2, 1.0), 2: (0, 2.0), 6: (4, 6.0)}
    assert {r["location_id"]: r["failure"] for r in result.lost.collect()} == {3: "no_reply", 4: "refused", 5: "unreadable"}


def test_log_of_runs(locations, replies):
    rows = [tuple(r)[1:] for r in fetching.fetch_log(locations, replies).collect()]
    assert rows == [(6, 1, 2, 1, 1, 1)]
    assert fetching.fetch_log(locations, replies.limit(0)).collect() == []


def test_hourly_job_and_its_rerun(spark, locations, replies):
    landing, table = scratch_path(spark, "landing"), scratch_path(spark, "table")
    tables = []
    for _ in range(2):
        result = jobs.load_current_run(spark, locations, replies, landing, table, RUN, NOW)
        assert result.processed == 3 and result.lost.count() == 3
        tables.append(sorted((r["location_name"], r["temp_c"], r["observed_at"] is None, r["fetched_at"]) for r in obs.read_table(spark, table).collect()))
    # Both places named Alpha report the same event; the one that landed later stays.
    clock = NOW.replace(tzinfo=None)
    assert tables[0] == tables[1] == [("Alpha", 1.0, False, clock), ("Zeta", 6.0, True, clock)]


def test_backfill_asks_only_for_days_that_have_not_landed(spark):
    def day(name, temps):
        hours = [{"time_epoch": EVENT + 3600 * i, "temp_c": t} for i, t in enumerate(temps)]
        return json.dumps({"location": {"name": name}, "forecast": {"forecastday": [{"hour": hours}]}})

    places = spark.createDataFrame([(1, "Alpha", "2026-01-01"), (2, "Beta", None)], "location_id long, name string, backfill_from string")
    later = RUN + dt.timedelta(hours=5)
    rows = [(0, 1, "2026-01-01", RUN, 200, day("Alpha", [1.0, 2.0])), (1, 1, "2026-01-02", RUN, 200, day("Alpha", [5.0])),
            (2, 2, "2026-01-02", RUN, 500, None), (3, 2, "2026-01-02", RUN + dt.timedelta(minutes=2), None, None),
            (4, 2, "2026-01-02", later, 200, day("Beta", [])), (5, 1, "2026-01-01", later, 200, day("Alpha", [99.0]))]
    replies = spark.createDataFrame(rows, "reply_id long, location_id long, request_day string, asked_at timestamp, status int, body string")
    landing, table = scratch_path(spark, "landing"), scratch_path(spark, "table")
    found = []
    for run_at in (RUN, RUN, later):
        result = jobs.load_history_run(spark, places, replies, landing, table, run_at)
        stored = sorted((r["location_name"], r["temp_c"]) for r in obs.read_table(spark, table).collect())
        found.append((result.processed, [(r["location_id"], r["request_day"], r["failure"]) for r in result.lost.collect()], stored))
    lost, stored = [(2, "2026-01-02", "no_reply")], [("Alpha", 2.0), ("Alpha", 5.0)]
    assert found == [(3, lost, stored), (3, lost, stored), (0, [], stored)]
