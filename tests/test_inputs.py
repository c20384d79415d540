"""Malformed bodies, and partition dates under any session time zone."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from wxspark.functions.json_values import is_json_object
from wxspark.sources.observations import utc_date


def test_only_a_single_object_is_valid(spark):
    # Made-up bodies; the last six are not one JSON object.
    bodies = ['{"a":1}', ' {"a":{"b":[1]}} \n', '{"a":1} junk', '{"a":1}{"b":2}', '{"a":1}]', '{"a":1},{"b":2}', "[1]", None]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    assert {r.i for r in rows.where(is_json_object(F.col("body"))).collect()} == {0, 1}


def test_partition_date_does_not_depend_on_the_session(spark):
    rows = spark.createDataFrame([(datetime(2026, 1, 5, 2, tzinfo=timezone.utc),)], "t timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert rows.select(utc_date(F.col("t"))).first()[0] == "2026-01-05"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
