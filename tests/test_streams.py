"""Streamed loads of readings without an event time, over several micro-batches and checkpoints."""

import datetime as dt

from wxspark.session import scratch_path
from wxspark.sources import observations as obs
from wxspark.streaming import rollups
from wxspark.streaming.ingest import CURRENT_LANDING_SCHEMA, ingest_current_stream, land_payloads


def _land(spark, path, seq, name):
    # Made up for the test: a reading that does not say when it was taken.
    body = f'{{"location": {{"name": "{name}"}}, "current": {{"temp_c": 20.5}}}}'
    rows = [(seq, dt.datetime(2026, 1, 1, 10), name, body)]
    land_payloads(spark.createDataFrame(rows, CURRENT_LANDING_SCHEMA), path)


def _names(spark, table):
    return sorted(r.location_name for r in obs.read_table(spark, table).collect())


def test_untimed_readings_count_once_and_survive_a_new_checkpoint(spark):
    landing, other, table, first, second = (scratch_path(spark, n) for n in ("landing", "landing", "table", "stream", "stream"))
    _land(spark, landing, 1, "A")
    ingest_current_stream(spark, landing, table, first).awaitTermination()
    _land(spark, landing, 1, "A")
    _land(spark, landing, 2, "B")
    ingest_current_stream(spark, landing, table, first).awaitTermination()
    assert _names(spark, table) == ["A", "B"]
    _land(spark, other, 3, "Z")
    ingest_current_stream(spark, other, table, second).awaitTermination()
    assert _names(spark, table) == ["A", "B", "Z"]


def test_hourly_means_count_each_arrival_once(spark):
    def arrivals(*rows):
        # Made-up readings: seq, minute after ten, temperature, condition.
        bodies = [(seq, dt.datetime(2026, 1, 1, 10, minute), "A", f'{{"location": {{"name": "A"}}, "current": {{"temp_c": {temp}, "condition": {{"text": "{text}"}}}}}}') for seq, minute, temp, text in rows]
        return spark.createDataFrame(bodies, CURRENT_LANDING_SCHEMA)

    result, seen = scratch_path(spark, "hours"), scratch_path(spark, "seen")

    def means():
        return [(r.hour_ts.hour, r.readings, r.temp_c, r.humidity, r.condition_text) for r in rollups.hourly_means(spark, result).collect()]

    rollups.add_hours(arrivals((1, 5, 10, "Rain"), (3, 50, 20, "Sunny"), (3, 50, 20, "Sunny")), 0, result, seen)
    assert means() == [(10, 2, 15.0, None, "Sunny")]
    late = arrivals((2, 20, 60, "Fog"), (4, 55, "null", " "), (1, 5, 10, "Rain"))
    for _ in range(2):  # the second time as after a crash
        rollups.add_hours(late, 1, result, seen)
        assert means() == [(10, 4, 30.0, None, "Sunny")]
