"""Report and table queries against rows worked out by hand, over tables written by the test."""

import datetime as dt

import pytest

from wxspark.plans import reports, storage
from wxspark.schema import OBSERVATION_SCHEMA

REQUESTS = "request_id long, location string, selected array<string>, tz string, day date, now timestamp, row_limit int"
LATER = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
NAN = float("nan")


def at(day, hour, minute=0):
    return dt.datetime(2026, 1, day, hour, minute, tzinfo=dt.timezone.utc)


# id, location, fetched, observed, then measures. Made up: 3 repeats the fetch of 2, and 6 has no name.
READINGS = [
    (1, "B", at(4, 20), at(4, 20), dict(temp_c=5.0)),
    (2, "A", at(5, 2, 10), at(5, 2), dict(temp_c=10.0, wind_kph=8.0, pressure_mb=1000.0, condition_text="Mist")),
    (3, "A", at(5, 2, 10), at(5, 2), dict(temp_c=12.0, wind_kph=6.0, pressure_mb=1010.0, lat=1.0, lon=2.0, condition_text="Rain")),
    (4, "B", at(5, 2, 40), at(5, 2), dict(temp_c=20.0, wind_kph=4.0, lat=3.0, lon=4.0)),
    (5, "A", at(5, 9), None, dict(temp_c=NAN, humidity=50, lat=5.0)),
    (6, " ", at(5, 9), at(5, 9), dict(lat=6.0, lon=7.0)),
]


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("reports"))
    names = OBSERVATION_SCHEMA.fieldNames()
    rows = [dict(id=i, location_name=n, fetched_at=f, observed_at=o, **m) for i, n, f, o, m in READINGS]
    spark.createDataFrame([tuple(r.get(k) for k in names) for r in rows], OBSERVATION_SCHEMA).write.parquet(f"{folder}/observations.parquet")
    requests = [
        (1, "", [], "UTC", None, LATER, None),  # everything, on the latest day
        (2, "", ["B", ""], "UTC", None, LATER, None),  # one chosen name
        (3, "A", None, "Asia/Phnom_Penh", None, LATER, 2),  # the two newest of a location, seven hours ahead
        (4, "", [], "UTC", None, LATER, 3),  # the three newest of all
        (5, "nowhere", [], "UTC", None, LATER, None),
    ]
    spark.createDataFrame(requests, REQUESTS).write.parquet(f"{folder}/report_requests.parquet")
    batch = [(s, *(dict(location_name="A", fetched_at=at(6, s), observed_at=at(6, 0), temp_c=float(s)).get(k) for k in names[1:])) for s in (0, 1)]
    spark.createDataFrame(batch, "seq long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in OBSERVATION_SCHEMA if f.name != "id")).write.parquet(f"{folder}/reading_batches.parquet")
    return folder


def found(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_frames_merge_repeats_after_the_cap(spark, data):
    frame = reports.report_frame(spark, data)
    ids = {}
    for request, i in found(frame, "request_id", "id"):
        ids.setdefault(request, set()).add(i)
    # Request 3 caps to readings 5 and 3; request 4 to 6, 5 and 4.
    assert ids == {1: {1, 3, 4, 5, 6}, 2: {1, 3, 4, 5, 6}, 3: {3, 5}, 4: {4, 5, 6}}
    local = {r.id: r.fetched_at_local for r in frame.where("request_id = 3").collect()}
    assert local == {3: dt.datetime(2026, 1, 5, 9, 10), 5: dt.datetime(2026, 1, 5, 16)}


def test_a_cap_counts_repeats_and_splits_a_minute(spark, data):
    scan = reports.scan_observations(spark.read.parquet(f"{data}/observations.parquet"))
    for cap, kept in ((1, {5}), (2, {5, 3}), (3, {5, 3, 2}), (9, {5, 3, 2})):
        request = spark.createDataFrame([(1, "A", [], "UTC", None, LATER, cap)], REQUESTS)
        assert {r.id for r in reports.rq.capped_rows(scan, request).collect()} == kept


def test_days_and_names_on_offer(spark, data):
    fourth, fifth = dt.date(2026, 1, 4), dt.date(2026, 1, 5)
    both = [(n, d, fourth, fifth) for n in (1, 2) for d in (fourth, fifth)]
    days = found(reports.available_days(spark, data), "request_id", "local_date", "first_day", "last_day")
    assert days == [*both, (3, fifth, fifth, fifth), (4, fifth, fifth, fifth)]
    names = found(reports.available_locations(spark, data), "request_id", "location_name", "position")
    assert names == [(1, "A", 1), (1, "B", 2), (2, "A", 1), (2, "B", 2), (3, "A", 1), (4, "A", 1), (4, "B", 2)]


def test_choice_of_locations(spark, data):
    chosen = found(reports.filter_selected_locations(spark, data).where("request_id = 2"), "id", "location_name")
    assert chosen == [(1, "B"), (4, "B")]


def test_pairs_and_series_use_hourly_means_of_merged_rows(spark, data):
    pairs = reports.wind_pressure_pairs(spark, data).where("request_id = 1")
    assert found(pairs, "location_name", "wind_kph", "pressure_mb", "condition_text") == [("A", 6.0, 1010.0, "Rain")]
    series = reports.temperature_series(spark, data).where("request_id = 1")
    assert series.count() == 2 * 24
    assert found(series.where("temp_c IS NOT NULL"), "location_name", "temp_c", "condition_text") == [("A", 12.0, "Rain"), ("B", 20.0, None)]


def test_latest_reading_points_and_rows(spark, data):
    latest = found(reports.latest_reading(spark, data), "request_id", "id", "temp_c", "humidity")
    assert latest == [(1, 6, None, None), (2, 4, 20.0, None), (3, 5, None, 50), (4, 6, None, None)]
    points = reports.map_points(spark, data).where("request_id = 1")
    assert found(points, "rank", "lat", "lon") == [(1, 1.0, 2.0), (2, 3.0, 4.0), (3, 6.0, 7.0)]
    rows = reports.latest_rows(spark, data).where("request_id = 1")
    assert "id" not in rows.columns
    assert found(rows, "rank", "location_name", "fetched_at_local") == [
        (1, "A", dt.datetime(2026, 1, 5, 2, 10)), (2, "B", dt.datetime(2026, 1, 5, 2, 40)),
        (3, "A", dt.datetime(2026, 1, 5, 9)), (4, " ", dt.datetime(2026, 1, 5, 9))]


def test_daily_report_holds_the_rows_of_each_table(spark, data):
    report = reports.daily_report(spark, data).where("request_id = 1").groupBy("table").count()
    assert {r["table"]: r["count"] for r in report.collect()} == {
        "latest_metrics": 1, "hourly_grid": 48, "hourly_coverage": 1, "temperature_range": 1, "temperature_series": 48, "humidity_stack": 48,
        "precip_by_hour": 24, "dry_day": 1, "samples_by_hour": 2, "wind_pressure_pairs": 1, "map_points": 3, "latest_rows": 4}
    metrics = reports.daily_report(spark, data).where("request_id = 3 AND table = 'latest_metrics'").first()["row"]
    assert metrics == '{"temp":"N/A","humidity":"50","wind":"N/A","pressure":"N/A"}'


def test_stored_rows_as_reports_read_them(spark, data):
    assert found(storage.scan_observations(spark, data).where("id = 5"), "temp_c", "humidity") == [(None, 50)]
    assert found(reports.dedupe_fetches(spark, data), "id") == [(1,), (3,), (4,), (5,), (6,)]
    local = found(reports.add_local_time(spark, data).where("id = 1"), "fetched_at_local", "local_date")
    assert local == [(dt.datetime(2026, 1, 5, 3), dt.date(2026, 1, 5))]  # the next day in Phnom Penh


def test_a_load_counts_every_reading_and_the_last_one_stays(spark, data):
    assert storage.load_observations(spark, data).first().processed == 2
    merged = storage.merge_observations(spark, data)
    assert merged.count() == 7 and found(merged.where("id > 6"), "location_name", "temp_c") == [("A", 1.0)]
