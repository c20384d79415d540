"""The stored observation table: layout, creation, reads and the upsert write.

Layout: Parquet partitioned by ``part``, the UTC date of ``observed_at``
(``yyyy-MM-dd``), so a key never moves between partitions and an upsert
rewrites only the dates its batch touches (dynamic partition overwrite).
Readings without an event time never conflict; they go to a partition named
for the load that wrote them (``untimed-<load>``), so replaying the same load
replaces its own rows instead of adding them twice. One writer at a time.

Replacing a partition deletes its files before the new ones are in place. So a
load first writes its merged rows elsewhere and notes that in the table's state;
if it is cut off, the next load, or ``recover``, replaces the partitions again. The
state also holds the highest id given out, so a load reads only the dates it touches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxspark.operators.upsert import merge_rows
from wxspark.schema import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA, READING_COLUMNS, REPORT_COLUMNS
from wxspark.session import scratch_path
from wxspark.sources.table_state import delete, exists, read_state, save_state

PART = "part"
UNTIMED_PREFIX = "untimed-"


def utc_date(instant: Column) -> Column:
    """The UTC date of an instant as yyyy-MM-dd, whatever the session's time zone."""
    days = F.floor(F.unix_seconds(instant) / 86400).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days).cast("string")


def partition_of(observed_at: Column, load_id: Column) -> Column:
    """The partition value of a row: its UTC event date, or its load for untimed rows."""
    return F.coalesce(utc_date(observed_at), F.concat(F.lit(UNTIMED_PREFIX), load_id))


def ensure_table(spark: SparkSession, path: str) -> None:
    """Create the empty, partitioned observation table when absent; safe to repeat."""
    if exists(spark, path):
        return
    empty = empty_rows(spark).withColumn(PART, F.lit(None).cast("string"))
    empty.write.partitionBy(PART).parquet(path)


def empty_rows(spark: SparkSession) -> DataFrame:
    """An empty DataFrame with the table's columns and types."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in OBSERVATION_SCHEMA.fields])


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows, in table columns."""
    return read_with_partition(spark, path).select(*OBSERVATION_COLUMNS)


def read_with_partition(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType([*OBSERVATION_SCHEMA.fields, T.StructField(PART, T.StringType(), True)])
    return spark.read.schema(schema).parquet(path)


def write_rows(rows: DataFrame, path: str, load_id: str, mode: str = "overwrite") -> None:
    """Write table rows into their partitions, replacing only the partitions present in ``rows``."""
    out = rows.select(*OBSERVATION_COLUMNS).withColumn(PART, partition_of(F.col("observed_at"), F.lit(load_id)))
    # Range partitioning keeps each date in few, similarly sized files sorted by
    # location and newest fetch, and splits a hot location across tasks.
    order = [F.col(PART), F.col("location_name"), F.col("fetched_at").desc()]
    out = out.repartitionByRange(*order).sortWithinPartitions(*order)
    (
        out.write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PART)
        .parquet(path)
    )


def import_table(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Store an existing observation table (for example a database export) in this layout."""
    ensure_table(spark, path)
    write_rows(rows, path, "import")
    save_state(spark, path, {"highest_id": _highest(rows)})


def _highest(rows: DataFrame) -> int:
    return int(rows.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0])


def recover(spark: SparkSession, path: str) -> int:
    """Finish a load that was cut off while it replaced partitions, if there is one. Returns the highest id given out."""
    state = read_state(spark, path)
    if "highest_id" not in state:
        state["highest_id"] = _highest(read_with_partition(spark, path))
    if "pending" in state:
        write_rows(spark.read.parquet(state.pop("pending")), path, state.pop("load"))
        save_state(spark, path, state)
    return state["highest_id"]


def replace_rows(spark: SparkSession, path: str, merged: DataFrame, load_id: str, highest_id: int) -> None:
    """Replace the partitions of ``merged``, which holds all their rows, so that a crash at any time loses none."""
    pending = scratch_path(spark, "merged")
    merged.write.parquet(pending)
    merged = spark.read.schema(OBSERVATION_SCHEMA).parquet(pending)
    state = {"highest_id": max(highest_id, _highest(merged))}
    save_state(spark, path, state | {"pending": pending, "load": load_id})
    write_rows(merged, path, load_id)
    save_state(spark, path, state)
    delete(spark, pending)


@dataclass
class LoadResult:
    processed: int
    touched: list[str]
    next_id: int


def upsert(spark: SparkSession, path: str, readings: DataFrame, load_id: str) -> LoadResult:
    """Upsert a batch of readings into the table at ``path``.

    ``readings`` has ``seq`` and the table columns but ``id``; it should be
    materialized (a staged Parquet copy), since it is read more than once.
    Only the event dates the batch touches are read and rewritten.
    """
    ensure_table(spark, path)
    next_id = recover(spark, path) + 1
    readings = readings.select(*READING_COLUMNS)
    processed, touched = batch_size(readings)
    if processed == 0:
        return LoadResult(0, [], next_id)
    merged = merge_rows(stored_rows(spark, path, touched), readings, F.lit(next_id))
    replace_rows(spark, path, merged, load_id, next_id - 1)
    return LoadResult(processed, touched, next_id)


def batch_size(readings: DataFrame) -> tuple[int, list[str]]:
    """How many arrivals a batch has, and the event dates it touches: a short list of partition names."""
    row = readings.agg(F.count_distinct("seq"), F.sort_array(F.collect_set(utc_date(F.col("observed_at"))))).first()
    return row[0], row[1]


def stored_rows(spark: SparkSession, path: str, dates: list[str]) -> DataFrame:
    """The stored rows of some event dates, in table columns."""
    if not dates:
        return empty_rows(spark)
    return read_with_partition(spark, path).filter(F.col(PART).isin(*dates)).select(*OBSERVATION_COLUMNS)


def scan_observations(table: DataFrame) -> DataFrame:
    """The report's view of the table: all columns but is_day and raw, NaN read as NULL."""
    doubles = ["lat", "lon", "temp_c", "wind_kph", "pressure_mb", "precip_mm"]
    return table.select(
        *[F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) if c in doubles else F.col(c) for c in REPORT_COLUMNS]
    )
