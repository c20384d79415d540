"""Streaming rollups of landed current payloads, kept in small result tables.

There is no watermark, as a payload may arrive in a file days after it landed and
still counts. For the hourly means, each micro-batch writes the sums of its own
readings to a folder of its own, and the means are taken over all of them: no
earlier result is rewritten, and a micro-batch that runs again replaces only what it
wrote. A row that lands twice is told by the ranges of ``seq`` seen before. The
latest readings are a stateful aggregation with one row of state for each location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wxspark.operators.readings import cleaned_current
from wxspark.schema import MEASURES
from wxspark.sources.staging import stage
from wxspark.sources.table_state import exists
from wxspark.streaming.ingest import CURRENT_LANDING_SCHEMA, read_landing
from wxspark.streaming.seen import drop_seen, note_seen, seen_ranges

# Partitions of the latest-reading table, so a batch rewrites only the buckets it changed.
RESULT_BUCKETS = 16


def _merge_into(result_path: str, keys: list[str], partition: str):
    """A foreachBatch handler that replaces the changed groups of a keyed, partitioned result table.

    Only the partitions holding changed groups are read and rewritten.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = stage(batch, f"rollup-batch-{batch_id}")
        out = batch
        if exists(spark, result_path):
            touched = [r[0] for r in batch.select(partition).distinct().collect()]
            current = spark.read.parquet(result_path).filter(F.col(partition).isin(*touched))
            out = current.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition)
            .parquet(result_path)
        )

    return handle


def add_hours(batch: DataFrame, batch_id: int, result_path: str, seen_path: str) -> None:
    """Write the sums of one micro-batch's readings per location and UTC fetch hour. Doing it again changes nothing."""
    seen = seen_ranges(batch.sparkSession, seen_path, batch_id)
    batch = stage(drop_seen(batch, seen), f"rollup-arrivals-{batch_id}")
    # A current reading's fetch time is its landing time.
    hours = cleaned_current(batch).groupBy("location_name", F.window("landed_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.sum(F.col(m).cast("double")).alias(f"{m}_sum") for m in MEASURES],
        *[F.count(m).alias(f"{m}_count") for m in MEASURES],
        F.max(F.when(F.col("condition_text").isNotNull(), F.struct("seq", "condition_text"))).alias("latest"),
    )
    hours.withColumn("hour_ts", F.col("w.start")).drop("w").write.mode("overwrite").parquet(f"{result_path}/batch={batch_id}")
    note_seen(batch, seen, seen_path, batch_id)


def hourly_means(spark: SparkSession, result_path: str) -> DataFrame:
    """Hourly means per location and UTC fetch hour, with the condition of the latest arrival that has one, from all sums written so far."""
    total = spark.read.parquet(result_path).groupBy("location_name", "hour_ts").agg(
        F.sum("readings").alias("readings"),
        *[F.try_divide(F.sum(f"{m}_sum"), F.sum(f"{m}_count")).alias(m) for m in MEASURES],
        F.max("latest")["condition_text"].alias("condition_text"),
    )
    return total.select("location_name", "hour_ts", "readings", *MEASURES, "condition_text")


def stream_hourly_rollup(
    spark: SparkSession, landing_path: str, result_path: str, checkpoint_path: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Keep the sums behind ``hourly_means`` up to date as payloads land."""
    seen_path = f"{checkpoint_path.rstrip('/')}-seen"
    return (
        read_landing(spark, landing_path, CURRENT_LANDING_SCHEMA, files_per_batch)
        .writeStream.foreachBatch(lambda batch, batch_id: add_hours(batch, batch_id, result_path, seen_path))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def stream_latest_per_location(
    spark: SparkSession, landing_path: str, result_path: str, checkpoint_path: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """The most recently arrived reading of every location."""
    readings = cleaned_current(read_landing(spark, landing_path, CURRENT_LANDING_SCHEMA, files_per_batch))
    cols = ["seq", "fetched_at", "observed_at", "temp_c", "humidity", "wind_kph", "pressure_mb", "precip_mm", "condition_text"]
    latest = readings.groupBy("location_name").agg(F.max_by(F.struct(*cols), F.col("seq")).alias("r"))
    bucket = F.pmod(F.xxhash64("location_name"), F.lit(RESULT_BUCKETS)).cast("string").alias("bucket")
    rows = latest.select("location_name", *[F.col(f"r.{c}").alias(c) for c in cols], bucket)
    return (
        rows.writeStream.outputMode("update")
        .foreachBatch(_merge_into(result_path, ["location_name"], "bucket"))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
