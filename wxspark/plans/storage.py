"""Loading readings into the observation table, and jobs that inspect the load.

Loads stage their flattened readings once in the shared checkpoint folder,
then upsert them into a partitioned Parquet table (see
``wxspark.sources.observations``), rewriting only the event dates they touch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wxspark.operators import history as hist
from wxspark.operators import upsert as up
from wxspark.operators.ranking import add_rank
from wxspark.operators.readings import current_readings
from wxspark.schema import DEFAULT_LOCATION, READING_COLUMNS
from wxspark.session import scratch_path, use_utc
from wxspark.sources import observations as obs
from wxspark.sources.payloads import quarantine
from wxspark.sources.staging import stage
from wxspark.sources.tables import read_table


@dataclass
class IngestResult:
    table_path: str
    processed: int
    quarantined: int


def history_readings(payloads: DataFrame, default_location: str = DEFAULT_LOCATION) -> DataFrame:
    """Flat readings of history responses, with ``seq``, ``pos`` and their ``arrival`` rank."""
    return add_rank(stage(history_hours(payloads, ["seq"], default_location), "history-hours"), "seq", "pos", out="arrival")


def history_hours(payloads: DataFrame, keep: list[str], default_location: str = DEFAULT_LOCATION) -> DataFrame:
    """Flat readings of history responses: columns ``keep`` of the response, ``pos`` in its hours, and the table columns but ``id``."""
    hours = hist.explode_history(payloads)
    hours = hist.drop_untimed_history(hist.history_to_current(hours, default_location))
    return hist.archive_history(hours).select(*keep, "pos", *READING_COLUMNS[1:])


def ingest_current_payloads(
    spark: SparkSession,
    payloads: DataFrame,
    table_path: str,
    load_id: str,
    quarantine_path: str | None = None,
    default_location: str = DEFAULT_LOCATION,
) -> IngestResult:
    """Clean, flatten and upsert landed current payloads into the table at ``table_path``.

    Malformed bodies are written to ``quarantine_path`` when given and skip the load.
    """
    use_utc(spark)
    quarantined = 0
    if quarantine_path:
        written = Observation()
        bad = quarantine(payloads, "current").observe(written, F.count(F.lit(1)).alias("bodies"))
        bad.write.mode("append").parquet(quarantine_path)
        quarantined = written.get["bodies"]
    staged = stage(current_readings(payloads, default_location), "current-readings")
    result = obs.upsert(spark, table_path, staged, load_id)
    return IngestResult(table_path, result.processed, quarantined)


def backfill_history_payloads(
    spark: SparkSession, payloads: DataFrame, table_path: str, load_id: str, default_location: str = DEFAULT_LOCATION
) -> IngestResult:
    """Explode, clean and upsert history responses; arrival order is seq, then hour position."""
    use_utc(spark)
    readings = history_readings(payloads, default_location)
    staged = stage(readings.drop("seq", "pos").withColumnRenamed("arrival", "seq"), "history-readings")
    result = obs.upsert(spark, table_path, staged, load_id)
    return IngestResult(table_path, result.processed, 0)


def table_copy(spark: SparkSession, data_dir: str, name: str) -> str:
    """A fresh table under the checkpoint folder holding the stored observations."""
    use_utc(spark)
    path = scratch_path(spark, name)
    obs.import_table(spark, read_table(spark, data_dir, "observations"), path)
    return path


def ingest_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed current payload into the stored table and return the table."""
    use_utc(spark)
    path = table_copy(spark, data_dir, "observations")
    ingest_current_payloads(
        spark, read_table(spark, data_dir, "current_payloads"), path, "current", scratch_path(spark, "quarantine")
    )
    return obs.read_table(spark, path)


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed history responses into the stored table and return the table."""
    use_utc(spark)
    path = table_copy(spark, data_dir, "observations")
    backfill_history_payloads(spark, read_table(spark, data_dir, "history_payloads"), path, "history")
    return obs.read_table(spark, path)


def replay_hourly_loads(spark: SparkSession, table_path: str, payloads: DataFrame, load_id: str) -> int:
    """Apply landed current payloads as the hourly schedule does: one upsert per landing hour, in order.

    Consecutive upserts in arrival order leave the same rows as one upsert of
    all of them, because the last arrival of a key wins either way. So the
    hours are applied in one pass, and only the ids are worked out run by run
    (see ``upsert.run_ids``), exactly as the hourly runs would number them.
    Rerunning an hour upserts the same rows again and changes nothing.
    """
    use_utc(spark)
    readings = current_readings(payloads).withColumn("_hour", F.date_trunc("hour", F.col("fetched_at")))
    staged = stage(readings, "hourly-readings")
    obs.ensure_table(spark, table_path)
    last = obs.recover(spark, table_path)
    processed, touched = obs.batch_size(staged)
    if processed == 0:
        return 0
    stored = obs.stored_rows(spark, table_path, touched)
    key_ids, seq_ids = up.run_ids(stored.select(*up.KEY), staged, "_hour", last)
    merged = up.merge_rows(stored, staged.drop("_hour"), F.lit(last + 1), key_ids, seq_ids)
    obs.replace_rows(spark, table_path, merged, load_id, last)
    return processed


def ingest_hourly_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table after replaying the hourly load over every landing hour of current payloads."""
    use_utc(spark)
    path = table_copy(spark, data_dir, "observations")
    replay_hourly_loads(spark, path, read_table(spark, data_dir, "current_payloads"), "hourly")
    return obs.read_table(spark, path)


def merge_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming reading batch into the stored table and return the table."""
    use_utc(spark)
    path = table_copy(spark, data_dir, "observations")
    obs.upsert(spark, path, read_table(spark, data_dir, "reading_batches"), "batch")
    return obs.read_table(spark, path)


def load_readings(spark: SparkSession, table_path: str, readings: DataFrame, load_id: str) -> int:
    """Persist a batch by upsert and return how many readings were processed.

    Every reading must name its fetch time and location; otherwise nothing is
    written. An empty batch returns 0 and creates nothing.
    """
    missing = readings.filter(F.col("fetched_at").isNull() | F.col("location_name").isNull()).limit(1).count()
    if missing:
        raise ValueError("readings without fetched_at or location_name cannot be loaded")
    if readings.limit(1).count() == 0:
        return 0
    return obs.upsert(spark, table_path, readings, load_id).processed


def load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incoming reading batch and report how many readings were processed."""
    use_utc(spark)
    path = table_copy(spark, data_dir, "observations")
    processed = load_readings(spark, path, read_table(spark, data_dir, "reading_batches"), "batch")
    return spark.createDataFrame([(processed,)], "processed bigint")


def _next_id(observations: DataFrame) -> int:
    value = observations.agg(F.max("id")).first()[0]
    return (int(value) if value is not None else 0) + 1


def assign_observation_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The id of the stored row each incoming reading lands in."""
    use_utc(spark)
    stored = read_table(spark, data_dir, "observations")
    return up.assign_ids(stored, read_table(spark, data_dir, "reading_batches"), F.lit(_next_id(stored)))


def classify_incoming_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each incoming reading inserts, updates, or is overwritten later in its batch."""
    use_utc(spark)
    stored = read_table(spark, data_dir, "observations")
    return up.classify_rows(stored.select(*up.KEY), read_table(spark, data_dir, "reading_batches"))


def scan_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table as reports read it."""
    use_utc(spark)
    return obs.scan_observations(read_table(spark, data_dir, "observations"))


def check_observation_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows that break the table's declared constraints, one row per broken rule."""
    use_utc(spark)
    return constraint_violations(read_table(spark, data_dir, "observations"))


def constraint_violations(table: DataFrame) -> DataFrame:
    """Rows breaking: id not null, id unique, fetched_at not null, location not null, key unique."""
    from pyspark.sql import Window

    # Rows without an id or an event time break no uniqueness; they are spread instead of gathered as one group.
    ids = Window.partitionBy("id", F.when(F.col("id").isNull(), F.xxhash64("location_name", "fetched_at")))
    keys = Window.partitionBy(*up.KEY, F.when(F.col("observed_at").isNull(), F.col("id")))
    marked = table.select(
        "id",
        F.when(F.col("id").isNotNull(), F.count(F.lit(1)).over(ids)).alias("_ids"),
        F.when(F.col("observed_at").isNotNull() & F.col("location_name").isNotNull(), F.count(F.lit(1)).over(keys)).alias(
            "_keys"
        ),
        F.col("fetched_at").isNull().alias("_no_fetch"),
        F.col("location_name").isNull().alias("_no_loc"),
    )
    rules = F.array(
        F.when(F.col("id").isNull(), F.lit("id_null")),
        F.when(F.col("_ids") > 1, F.lit("id_repeated")),
        F.when(F.col("_no_fetch"), F.lit("fetched_at_null")),
        F.when(F.col("_no_loc"), F.lit("location_null")),
        F.when(F.col("_keys") > 1, F.lit("key_repeated")),
    )
    return marked.select("id", F.explode(F.array_compact(rules)).alias("rule"))
