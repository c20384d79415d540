"""The scheduled jobs from end to end: ask the weather service, land its responses, and load them.

Responses are kept in a landing folder, in a folder for each run. A rerun asks
only for what has not landed yet, and loads all that its run has landed, so a run
that failed at any point is completed by running it again. Nothing landed is ever replaced.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxspark.operators import cleaning, fetching
from wxspark.operators.backfill import plan_backfill
from wxspark.operators.ranking import add_rank
from wxspark.operators.readings import cleaned_current
from wxspark.plans.storage import history_hours, table_copy
from wxspark.schema import DEFAULT_LOCATION, READING_COLUMNS
from wxspark.session import scratch_path, use_utc
from wxspark.sources import observations as obs
from wxspark.sources.staging import stage
from wxspark.sources.table_state import exists
from wxspark.sources.tables import read_table

HOURLY_RUN = dt.datetime(2026, 3, 31, 12, tzinfo=dt.timezone.utc)
HOURLY_CLOCK = HOURLY_RUN + dt.timedelta(minutes=5)
BACKFILL_RUN = dt.datetime(2026, 1, 31, 12, tzinfo=dt.timezone.utc)
#: What is kept of each request; body is NULL where no usable reply came, and failure says why.
LANDED = "location_id long, request_name string, request_day string, landed_at timestamp, body string, failure string"


@dataclass
class RunResult:
    """A run's landed responses, the requests left without one (with their failure), and the number of readings loaded."""

    landed: DataFrame
    lost: DataFrame
    processed: int = 0


def _landed(spark: SparkSession, path: str) -> DataFrame:
    """Responses under a landing folder, none if it does not exist."""
    if not exists(spark, path):
        return spark.createDataFrame([], LANDED)
    return spark.read.schema(LANDED).option("recursiveFileLookup", True).parquet(path).where("body is not null")


def _fetch(spark: SparkSession, requests: DataFrame, replies: DataFrame, keys: list[str], run_at: dt.datetime, retries: fetching.Retries, landing: str, known: str) -> RunResult:
    """Ask for what has not landed in folder ``known`` yet, and land the responses in the run's folder."""
    run = _run_folder(landing, run_at)
    asked = requests.join(_landed(spark, known).select(*keys), keys, "left_anti")
    attempt = f"{run}/attempt={uuid.uuid4().hex}"
    answered = fetching.answer(asked, replies, keys, run_at, retries).withColumns({"request_day": F.col("request_day") if "request_day" in keys else F.lit(None).cast("string")})
    answered.select("location_id", "request_name", "request_day", "landed_at", "body", "failure").write.parquet(attempt)
    lost = spark.read.schema(LANDED).parquet(attempt).where("body is null").select(*keys, "request_name", "failure")
    return RunResult(_landed(spark, run), lost)


def _run_folder(landing: str, run_at: dt.datetime) -> str:
    return f"{landing}/run={run_at.astimezone(dt.timezone.utc):%Y%m%dT%H%M%S}"


def fetch_current_conditions(spark: SparkSession, locations: DataFrame, replies: DataFrame, landing: str, run_at: dt.datetime) -> RunResult:
    """Ask for the current conditions of every location at ``run_at``, twice more where no usable reply comes."""
    requests = locations.select("location_id", F.col("name").alias("request_name"))
    return _fetch(spark, requests, replies, ["location_id"], run_at, fetching.CURRENT_RETRIES, landing, _run_folder(landing, run_at))


def fetch_history_days(spark: SparkSession, locations: DataFrame, replies: DataFrame, landing: str, run_at: dt.datetime) -> RunResult:
    """Ask for every planned day of every location that no run has landed yet, once more where no usable reply comes."""
    plan = plan_backfill(locations, run_at.astimezone(dt.timezone.utc).date())
    requests = plan.select("location_id", F.col("name").alias("request_name"), F.date_format("day", "yyyy-MM-dd").alias("request_day"))
    return _fetch(spark, requests, replies, ["location_id", "request_day"], run_at, fetching.HISTORY_RETRIES, landing, landing)


def load_current_run(
    spark: SparkSession, locations: DataFrame, replies: DataFrame, landing: str, table_path: str, run_at: dt.datetime, now: dt.datetime | None = None,
    default_location: str = DEFAULT_LOCATION,
) -> RunResult:
    """One run of the hourly job: fetch, clean and upsert the current conditions of every location.

    All readings carry the same fetch time: ``now``, or the current time. They are
    applied in order of landing, then of location_id. A rerun replaces the
    readings without an event time that the run has stored before.
    """
    use_utc(spark)
    result = fetch_current_conditions(spark, locations, replies, landing, run_at)
    clock = F.lit(now or dt.datetime.now(dt.timezone.utc))
    readings = cleaning.stamp_fetch_time(cleaned_current(result.landed, default_location), clock)
    readings = stage(readings.select("landed_at", "location_id", *READING_COLUMNS[1:]), "fetched-readings")
    ranked = add_rank(readings, "landed_at", "location_id", out="seq")
    result.processed = obs.upsert(spark, table_path, ranked, f"hourly-{run_at.timestamp():.0f}").processed
    return result


def load_history_run(
    spark: SparkSession, locations: DataFrame, replies: DataFrame, landing: str, table_path: str, run_at: dt.datetime, default_location: str = DEFAULT_LOCATION,
) -> RunResult:
    """One run of the backfill: fetch, clean and upsert the hours of every planned day that has not landed.

    Hours are applied in order of day, location_id and place in the response. Days left without a response do not keep the others from loading.
    """
    use_utc(spark)
    result = fetch_history_days(spark, locations, replies, landing, run_at)
    order = ["request_day", "location_id"]
    hours = stage(history_hours(result.landed, order, default_location), "fetched-hours")
    ranked = add_rank(hours, *order, "pos", out="seq")
    result.processed = obs.upsert(spark, table_path, ranked, f"backfill-{run_at.timestamp():.0f}").processed
    return result


def fetch_current(spark: SparkSession, data_dir: str, run_at: dt.datetime = HOURLY_RUN) -> DataFrame:
    """The landed current conditions of one run, numbered in order of arrival."""
    use_utc(spark)
    locations, replies = read_table(spark, data_dir, "locations"), read_table(spark, data_dir, "current_replies")
    landed = fetch_current_conditions(spark, locations, replies, scratch_path(spark, "landing"), run_at).landed
    return add_rank(landed, "landed_at", "location_id", out="seq").select("seq", "landed_at", "location_id", "request_name", "body")


def fetch_history(spark: SparkSession, data_dir: str, run_at: dt.datetime = BACKFILL_RUN) -> DataFrame:
    """The landed history responses of one run, numbered in order of arrival."""
    use_utc(spark)
    locations, replies = read_table(spark, data_dir, "locations"), read_table(spark, data_dir, "history_replies")
    landed = fetch_history_days(spark, locations, replies, scratch_path(spark, "landing"), run_at).landed
    ranked = add_rank(landed, "landed_at", "request_day", "location_id", out="seq")
    return ranked.select("seq", "landed_at", "location_id", "request_name", "request_day", "body")


def run_hourly_load(spark: SparkSession, data_dir: str, run_at: dt.datetime = HOURLY_RUN, now: dt.datetime | None = HOURLY_CLOCK) -> DataFrame:
    """The observation table after one run of the hourly job."""
    path = table_copy(spark, data_dir, "observations")
    load_current_run(spark, read_table(spark, data_dir, "locations"), read_table(spark, data_dir, "current_replies"), scratch_path(spark, "landing"), path, run_at, now)
    return obs.read_table(spark, path)


def run_history_backfill(spark: SparkSession, data_dir: str, run_at: dt.datetime = BACKFILL_RUN) -> DataFrame:
    """The observation table after one run of the history backfill."""
    path = table_copy(spark, data_dir, "observations")
    load_history_run(spark, read_table(spark, data_dir, "locations"), read_table(spark, data_dir, "history_replies"), scratch_path(spark, "landing"), path, run_at)
    return obs.read_table(spark, path)


def fetch_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many locations each hourly run reached at once, after a retry, or not at all."""
    use_utc(spark)
    return fetching.fetch_log(read_table(spark, data_dir, "locations"), read_table(spark, data_dir, "current_replies"))
