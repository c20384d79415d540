"""Streaming loads: keep the observation table current as payload files land.

Landed payloads arrive as Parquet files in a landing folder, in arrival order.
Each micro-batch is cleaned and flattened exactly like a batch load, staged,
and upserted with ``foreachBatch``. There is no watermark: a reading of any age
updates its key. A micro-batch replayed after a failure upserts the same keyed
rows again, which changes nothing, and replaces (rather than repeats) its own
untimed rows, because those are stored under the ids of the checkpoint and the
micro-batch. A current payload landed twice counts once, whichever micro-batches
hold the copies; for that the stream keeps the ranges of ``seq`` it has loaded
(``wxspark.streaming.seen``) beside its progress.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wxspark.operators.readings import current_readings
from wxspark.schema import DEFAULT_LOCATION
from wxspark.sources import observations as obs
from wxspark.sources.payloads import quarantine
from wxspark.sources.staging import stage
from wxspark.streaming.seen import drop_seen, note_seen, seen_ranges

CURRENT_LANDING_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("request_name", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)
HISTORY_LANDING_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("request_name", T.StringType()),
        T.StructField("request_day", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)


def land_payloads(payloads: DataFrame, landing_path: str) -> None:
    """Append a set of landed payloads to a landing folder as new files."""
    payloads.write.mode("append").parquet(landing_path)


def read_landing(spark: SparkSession, landing_path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """The landing folder as a stream, oldest files first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_path)


def _load_id(checkpoint_path: str, batch_id: int) -> str:
    """Names a micro-batch apart from those of streams with another checkpoint, which count from 0 too."""
    return f"stream-{hashlib.sha256(checkpoint_path.encode()).hexdigest()[:16]}-{batch_id}"


def _run(stream: DataFrame, handler, checkpoint_path: str, available_now: bool, interval: str) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def ingest_current_stream(
    spark: SparkSession,
    landing_path: str,
    table_path: str,
    checkpoint_path: str,
    quarantine_path: str | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
    interval: str = "1 hour",
    default_location: str = DEFAULT_LOCATION,
) -> StreamingQuery:
    """Start the stream that upserts landed current payloads into the table.

    With ``available_now`` the query processes what has landed and stops; run
    it again later to resume from the checkpoint. Otherwise it triggers on
    ``interval``, like the hourly schedule.
    """
    obs.ensure_table(spark, table_path)
    seen_path = f"{checkpoint_path.rstrip('/')}-seen"

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = seen_ranges(batch.sparkSession, seen_path, batch_id)
        batch = stage(drop_seen(batch, seen), f"stream-arrivals-{batch_id}")
        if quarantine_path:
            bad = quarantine(batch, "current")
            bad.write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        staged = stage(current_readings(batch, default_location), f"stream-readings-{batch_id}")
        obs.upsert(batch.sparkSession, table_path, staged, _load_id(checkpoint_path, batch_id))
        note_seen(batch, seen, seen_path, batch_id)

    stream = read_landing(spark, landing_path, CURRENT_LANDING_SCHEMA, files_per_batch)
    return _run(stream, handle, checkpoint_path, available_now, interval)


def backfill_history_stream(
    spark: SparkSession,
    landing_path: str,
    table_path: str,
    checkpoint_path: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    interval: str = "1 hour",
    default_location: str = DEFAULT_LOCATION,
) -> StreamingQuery:
    """Start the stream that upserts landed history responses into the table, as the batch backfill does."""
    from wxspark.plans.storage import history_readings

    obs.ensure_table(spark, table_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        readings = history_readings(batch, default_location)
        staged = stage(readings.drop("seq", "pos").withColumnRenamed("arrival", "seq"), f"stream-history-{batch_id}")
        obs.upsert(batch.sparkSession, table_path, staged, _load_id(checkpoint_path, batch_id))

    stream = read_landing(spark, landing_path, HISTORY_LANDING_SCHEMA, files_per_batch)
    return _run(stream, handle, checkpoint_path, available_now, interval)
