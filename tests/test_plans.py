"""Plan checks: no Python evaluation, and report windows reach the Parquet scan."""

import os

import pytest

from wxspark.plans import audits, feeds, reports, storage


@pytest.mark.parametrize(
    "job",
    [feeds.clean_current_payloads, feeds.archive_raw_payloads, reports.hourly_grid, reports.daily_coverage,
     audits.explode_history, storage.classify_incoming_rows],
)
def test_no_python_evaluation(spark, data_root, job):
    plan = job(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_window_range_is_pushed_to_the_scan(spark, data_root):
    df = reports.filter_day_window(spark, os.path.join(data_root, "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(fetched_at" in plan and "LessThan(fetched_at" in plan
