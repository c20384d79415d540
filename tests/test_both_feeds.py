"""Jobs on both feeds: made-up readings, and totals that must agree with the loads."""

import datetime as dt
import os

from pyspark.sql import functions as F

from wxspark.operators import feeds
from wxspark.plans import both_feeds, storage
from wxspark.schema import MEASURES


def _t(hour, minute=0):
    return dt.datetime(2026, 1, 1, hour, minute)


def test_readings_meet_the_latest_history_hour_less_than_an_hour_older(spark):
    def table(rows):
        df = spark.createDataFrame(rows, "arrival long, location_name string, observed_at timestamp, temp_c double")
        return df.withColumns({m: F.lit(None).cast("double") for m in MEASURES if m != "temp_c"})

    current = table([(1, "A", _t(10, 20), 99.0), (2, "A", _t(10, 20), 20.0), (3, "A", _t(11, 10), 30.0), (4, "A", _t(13, 30), 1.0), (5, "a", _t(10), 1.0), (6, "A", None, 1.0)])
    history = table([(1, "A", _t(10), 18.0), (2, "A", _t(10, 30), 33.0), (3, "A", _t(12, 30), 7.0), (4, "B", _t(10), 1.0)])
    found = [tuple(r) for r in feeds.agreement(current, history).collect()]
    assert found == [("A", "temp_c", 2, 25.0, 25.5, 2.5)]


def test_log_adds_up_to_the_loaded_table(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    log = both_feeds.load_run_log(spark, data).collect()
    assert all(r.landed == r.rejected + r.processed and r.processed == r.inserted + r.updated for r in log)
    assert len({r.hour for r in log}) == len(log) and sum(r.rejected for r in log) and sum(r.updated for r in log)
    stored = spark.read.parquet(f"{data}/observations.parquet").count()
    assert stored + sum(r.inserted for r in log) == storage.ingest_current(spark, data).count()


def test_rebuilt_table_keeps_the_last_arrival_of_either_feed(spark):
    # Made-up responses: the history one lands between two current ones for the same event time.
    at = int(_t(10).replace(tzinfo=dt.timezone.utc).timestamp())
    body = '{{"location": {{"name": "{}"}}, "current": {{"last_updated_epoch": {}, "temp_c": {}}}}}'
    rows = [(1, _t(11), body.format("A", at, 1)), (2, _t(13), body.format("B", at, 2)), (2, _t(13), body.format("B", at, 2)),
            (3, _t(12), body.format("C", "null", 3)), (4, _t(12), "{")]
    current = spark.createDataFrame(rows, "seq long, landed_at timestamp, body string")
    day = '{{"location": {{"name": "{}"}}, "forecast": {{"forecastday": [{{"hour": [{{"time_epoch": {}, "temp_c": 9}}]}}]}}}}'
    history = spark.createDataFrame([(1, _t(12), day.format("A", at)), (2, _t(12), day.format("B", at))], "seq long, landed_at timestamp, body string")
    table = feeds.table_of(feeds.arrivals_of_both(current, history)).collect()
    assert sorted((r.location_name, r.temp_c) for r in table) == [("A", 9.0), ("B", 2.0), ("C", 3.0)]
    assert len({r.id for r in table}) == 3
