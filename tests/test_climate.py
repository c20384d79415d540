"""Months and outages of locations against plain versions of their definitions."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from wxspark.operators import audits
from wxspark.plans import reports


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_months_sum_up_the_daily_reports(spark, data_root, tables):
    data = os.path.join(data_root, tables)
    days = {}
    for job in (reports.daily_coverage, reports.daily_temperature_ranges, reports.dry_days):
        for r in job(spark, data, "Asia/Kolkata").collect():
            days.setdefault((r["location_name"], r["day"]), {}).update(r.asDict())
    months = defaultdict(list)
    for (name, day), r in sorted(days.items(), key=lambda x: (x[0][0] or "", x[0][1])):
        months[name, day.replace(day=1)].append(r)
    expected = {}
    for key, rows in months.items():
        low, high = ([r[c] for r in rows if r[c] is not None] for c in ("min_temp", "max_temp"))
        spell = best = 0
        last = None
        for r in rows:
            spell = 0 if not r["dry"] else spell + 1 if last == r["day"] - dt.timedelta(1) else 1
            best, last = max(best, spell), r["day"]
        mean = lambda x: pytest.approx(sum(x) / len(x)) if x else None
        expected[key] = (len(rows), sum(r["hours_with_data"] for r in rows), mean(low), mean(high), min(low, default=None), max(high, default=None), sum(r["dry"] for r in rows), best)
    found = {tuple(r)[:2]: tuple(r)[2:] for r in reports.monthly_climate(spark, data, "Asia/Kolkata").collect()}
    assert found == expected and len(found) > 40


def test_outages_are_the_hours_without_a_reading(spark):
    def at(day, hour, minute=0):
        return dt.datetime(2026, 1, day, hour, minute)

    seen = [("A", at(1, 1)), ("A", at(1, 1, 59)), ("A", at(1, 2)), ("A", at(1, 5, 30)), ("A", at(2, 5)), ("A", at(3, 12)), ("A", None),
            ("a", at(2, 10)), ("B", at(2, 11, 59)), ("C", at(2, 12, 10)), ("D", at(3, 1))]
    rows = spark.createDataFrame(seen, "location_name string, observed_at timestamp")
    found = {tuple(r) for r in audits.outages(rows, at(2, 12, 30).replace(tzinfo=dt.timezone.utc)).collect()}
    assert found == {("A", at(1, 3), at(1, 5), 2), ("A", at(1, 6), at(2, 5), 23), ("A", at(2, 6), None, 6), ("a", at(2, 11), None, 1)}
