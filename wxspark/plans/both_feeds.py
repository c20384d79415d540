"""Jobs on the landed responses of both feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxspark.operators import feeds
from wxspark.operators.readings import cleaned_current
from wxspark.operators.upsert import KEY
from wxspark.plans.storage import IngestResult
from wxspark.session import scratch_path, use_utc
from wxspark.sources import observations as obs
from wxspark.sources.payloads import quarantine_malformed_payloads
from wxspark.sources.staging import stage
from wxspark.sources.tables import read_table


def load_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each hourly load of current conditions received, rejected, inserted and updated."""
    use_utc(spark)
    return feeds.load_log(read_table(spark, data_dir, "current_payloads"), read_table(spark, data_dir, "observations").select(*KEY))


def feed_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far current readings agree with the history response for the same hour."""
    use_utc(spark)
    current = cleaned_current(read_table(spark, data_dir, "current_payloads")).withColumn("arrival", F.col("seq"))
    history = feeds.timed_history(read_table(spark, data_dir, "history_payloads")).withColumn("arrival", F.struct("seq", "pos"))
    return feeds.agreement(current, history)


def rebuild_table(spark: SparkSession, current: DataFrame, history: DataFrame, table_path: str, quarantine_path: str) -> IngestResult:
    """Write a new observation table at ``table_path`` from all landed payloads, malformed bodies set aside."""
    use_utc(spark)
    quarantine_malformed_payloads(current, history).write.parquet(quarantine_path)
    readings = stage(feeds.arrivals_of_both(current, history), "all-readings")
    obs.import_table(spark, stage(feeds.table_of(readings), "rebuilt-rows"), table_path)
    processed = readings.select("arrival").distinct().count()
    return IngestResult(table_path, processed, spark.read.parquet(quarantine_path).count())


def rebuild_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observation table rebuilt from nothing but the landed responses."""
    path = scratch_path(spark, "rebuilt")
    current, history = (read_table(spark, data_dir, f"{feed}_payloads") for feed in ("current", "history"))
    rebuild_table(spark, current, history, path, scratch_path(spark, "quarantine"))
    return obs.read_table(spark, path)
