"""Set-based upsert of flat readings into the observation table.

The table is unique on (location_name, observed_at) where observed_at is set.
A batch of readings carries ``seq``, its arrival order (non-negative, unique
per arrival). For each key the last arrival wins, whole-row and unconditionally:
NULL measures overwrite values and an older fetch time still wins. Readings
without an event time never match and always insert. Stored ids never change;
a new row gets ``next_id + seq`` with the seq of its winning arrival, which is
unique, above every stored id, and needs no global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxspark.schema import OBSERVATION_COLUMNS

KEY = ["location_name", "observed_at"]
VALUE_COLUMNS = [c for c in OBSERVATION_COLUMNS if c not in ("id", *KEY)]


def keyed(readings: DataFrame) -> DataFrame:
    """Readings that carry an event time and so take part in key matching."""
    return readings.filter(F.col("observed_at").isNotNull())


def untimed(readings: DataFrame) -> DataFrame:
    """Readings without an event time, one per arrival."""
    return readings.filter(F.col("observed_at").isNull()).dropDuplicates(["seq"])


def last_arrivals(readings: DataFrame) -> DataFrame:
    """The winning reading of each key: the highest ``seq``.

    ``row_number() == 1`` lets Spark trim each key to one row before the shuffle.
    """
    w = Window.partitionBy(*KEY).orderBy(F.col("seq").desc())
    return keyed(readings).withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def merge_rows(
    existing: DataFrame,
    readings: DataFrame,
    next_id: Column,
    key_ids: DataFrame | None = None,
    seq_ids: DataFrame | None = None,
) -> DataFrame:
    """The stored rows after applying a batch of readings.

    ``existing`` holds the stored rows that the batch can touch (the whole table
    or its touched partitions); ``next_id`` is one more than the largest id ever
    stored. ``key_ids`` (key, ``new_id``) and ``seq_ids`` (seq, ``new_id``) may
    fix the ids of inserted keyed and untimed rows instead. Returns one row per
    resulting stored row, in table columns.
    """
    winners = last_arrivals(readings).select(
        *KEY, F.col("seq").alias("_seq"), *[F.col(c).alias(f"_new_{c}") for c in VALUE_COLUMNS]
    )
    if key_ids is not None:
        winners = winners.join(key_ids, KEY, "left")
    else:
        winners = winners.withColumn("new_id", next_id + F.col("_seq"))
    joined = existing.select(*OBSERVATION_COLUMNS).join(winners, KEY, "full_outer")
    has_new = F.col("_seq").isNotNull()
    merged = joined.select(
        F.coalesce(F.col("id"), F.col("new_id")).alias("id"),
        *[
            F.when(has_new, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c not in KEY else F.col(c)
            for c in OBSERVATION_COLUMNS[1:]
        ],
    )
    fresh = untimed(readings)
    if seq_ids is not None:
        inserted = fresh.join(seq_ids, "seq").select(F.col("new_id").alias("id"), *OBSERVATION_COLUMNS[1:])
    else:
        inserted = fresh.select((next_id + F.col("seq")).alias("id"), *OBSERVATION_COLUMNS[1:])
    return merged.unionByName(inserted)


def run_ids(existing_keys: DataFrame, readings: DataFrame, run: str, last_id: int) -> tuple[DataFrame, DataFrame]:
    """Ids that applying the batch as consecutive runs (ordered by ``run``) would give to inserted rows.

    Run by run, each upsert numbers its inserts from the largest id so far:
    a key first inserted in run h gets ``M(h) + 1 + s`` with s its last seq in
    that run, an untimed reading ``M(h) + 1 + seq``, and ``M(h+1) = M(h) + 1 +``
    the largest such s of run h. ``M`` is a running sum over the runs, one row
    per run. Returns (key, new_id) and (seq, new_id).
    """
    from pyspark.sql import Window

    stored = existing_keys.filter(F.col("observed_at").isNotNull()).select(*KEY).distinct()
    new = keyed(readings).join(stored, KEY, "left_anti")
    first = new.groupBy(*KEY).agg(F.min(run).alias("_h"))
    at_first = new.join(first, KEY).filter(F.col(run) == F.col("_h"))
    key_seq = at_first.groupBy(*KEY, "_h").agg(F.max("seq").alias("_s"))
    lone = untimed(readings).select(F.col("seq"), F.col(run).alias("_h"), F.col("seq").alias("_s"))
    inserts = key_seq.select("_h", "_s").unionByName(lone.select("_h", "_s"))
    per_run = inserts.groupBy("_h").agg(F.max("_s").alias("_m"))
    before = Window.orderBy("_h").rowsBetween(Window.unboundedPreceding, -1)
    base = per_run.select("_h", (F.lit(last_id) + F.coalesce(F.sum(F.col("_m") + 1).over(before), F.lit(0))).alias("_base"))
    key_ids = key_seq.join(base, "_h").select(*KEY, (F.col("_base") + 1 + F.col("_s")).alias("new_id"))
    seq_ids = lone.join(base, "_h").select("seq", (F.col("_base") + 1 + F.col("_s")).alias("new_id"))
    return key_ids, seq_ids


def classify_rows(existing_keys: DataFrame, readings: DataFrame) -> DataFrame:
    """For each reading: will it insert or update, and does a later reading of its key supersede it?

    ``existing_keys`` holds the stored (location_name, observed_at) keys.
    """
    timed = keyed(readings).select("seq", *KEY)
    w = Window.partitionBy(*KEY)
    by_key = timed.withColumn("_first", F.min("seq").over(w)).withColumn("_last", F.max("seq").over(w))
    stored = existing_keys.filter(F.col("observed_at").isNotNull()).select(*KEY).distinct().withColumn(
        "_stored", F.lit(True)
    )
    marked = by_key.join(stored, KEY, "left")
    timed_out = marked.select(
        "seq",
        F.when(F.col("_stored") | (F.col("seq") > F.col("_first")), F.lit("update")).otherwise(F.lit("insert")).alias(
            "action"
        ),
        (F.col("seq") < F.col("_last")).alias("superseded"),
    )
    untimed_out = readings.filter(F.col("observed_at").isNull()).select(
        "seq", F.lit("insert").alias("action"), F.lit(False).alias("superseded")
    )
    return timed_out.unionByName(untimed_out)


def assign_ids(existing: DataFrame, readings: DataFrame, next_id: Column) -> DataFrame:
    """The id of the stored row each reading lands in, and whether its key was stored.

    Ids of stored keys are kept; a new key gets ``next_id`` plus the highest seq
    of that key, shared by all its readings; each untimed reading gets its own.
    """
    timed = keyed(readings).select("seq", *KEY)
    winner = timed.withColumn("_last", F.max("seq").over(Window.partitionBy(*KEY)))
    stored = existing.filter(F.col("observed_at").isNotNull()).groupBy(*KEY).agg(F.max("id").alias("_id"))
    marked = winner.join(stored, KEY, "left")
    timed_out = marked.select(
        "seq",
        F.col("_id").isNotNull().alias("existed"),
        F.coalesce(F.col("_id"), next_id + F.col("_last")).alias("id"),
    )
    untimed_out = readings.filter(F.col("observed_at").isNull()).select(
        "seq", F.lit(False).alias("existed"), (next_id + F.col("seq")).alias("id")
    )
    return timed_out.unionByName(untimed_out)
