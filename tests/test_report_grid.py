"""The hourly grid of a report request against rows worked out by hand."""

from datetime import datetime, timezone

from wxspark.plans import reports
from wxspark.schema import OBSERVATION_SCHEMA


def at(hour, minute=0):
    return datetime(2026, 1, 5, hour, minute, tzinfo=timezone.utc)


def test_grid_shows_means_and_gaps_of_the_window(spark, tmp_path):
    readings = [("A", at(0, 30), 99.0), ("A", at(1, 10), 10.0), ("A", at(1, 50), 20.0), ("A", at(3, 5), None), ("B", at(4, 29), 7.0), ("B", at(4, 30), 99.0), (" ", at(2), 1.0)]
    names = OBSERVATION_SCHEMA.fieldNames()
    rows = [tuple({"id": i, "location_name": n, "fetched_at": t, "observed_at": t, "temp_c": c, "condition_text": "Sun"}.get(k) for k in names) for i, (n, t, c) in enumerate(readings)]
    spark.createDataFrame(rows, OBSERVATION_SCHEMA).write.parquet(f"{tmp_path}/observations.parquet")
    request = [(1, "", [], "UTC", at(0).date(), at(4, 30), None)]  # the clock stands at 04:30 of the day
    spark.createDataFrame(request, "request_id long, location string, selected array<string>, tz string, day date, now timestamp, row_limit int").write.parquet(f"{tmp_path}/report_requests.parquet")
    grid = reports.hourly_grid(spark, str(tmp_path)).collect()
    found = {(r.location_name, r.hour_of_day): (r.temp_c, r.condition_text) for r in grid}
    gap = (None, None)
    assert len(grid) == 8 and found == {
        ("A", 1): (15.0, "Sun"), ("A", 2): gap, ("A", 3): (None, "Sun"), ("A", 4): gap,
        ("B", 1): gap, ("B", 2): gap, ("B", 3): gap, ("B", 4): (7.0, "Sun")}
