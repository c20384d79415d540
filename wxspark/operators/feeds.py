"""Both feeds taken together: the log of hourly loads, agreement of the feeds, and the table that all arrivals leave."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxspark.operators import history as hist
from wxspark.operators.readings import cleaned_current
from wxspark.operators.upsert import KEY, classify_rows
from wxspark.schema import DEFAULT_LOCATION, MEASURES, OBSERVATION_COLUMNS

HOUR = 3600


def timed_history(payloads: DataFrame, default_location: str = DEFAULT_LOCATION) -> DataFrame:
    """Cleaned history hours that have a time, with ``seq`` and ``pos``."""
    return hist.drop_untimed_history(hist.history_to_current(hist.explode_history(payloads), default_location))


def load_log(landed: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Per UTC landing hour: responses landed, rejected and processed, and readings inserted and updated.

    A response landed twice counts once. A reading updates if its key is in
    ``stored_keys`` or came with a lower ``seq``. Expects a session in UTC.
    """
    arrivals = landed.select("seq", F.date_trunc("hour", "landed_at").alias("hour")).dropDuplicates(["seq"])
    readings = cleaned_current(landed).select("seq", *KEY).dropDuplicates(["seq"])
    actions = classify_rows(stored_keys, readings).select("seq", "action")
    return arrivals.join(actions, "seq", "left").groupBy("hour").agg(
        F.count(F.lit(1)).alias("landed"),
        F.count_if(F.col("action").isNull()).alias("rejected"),
        F.count("action").alias("processed"),
        F.count_if(F.coalesce(F.col("action") == "insert", F.lit(False))).alias("inserted"),
        F.count_if(F.coalesce(F.col("action") == "update", F.lit(False))).alias("updated"),
    )


def agreement(current: DataFrame, history: DataFrame) -> DataFrame:
    """Per location and measure, how far current readings are from the history hour they fall in.

    Both inputs have the key, the measures and ``arrival``, which orders them;
    the last arrival of a key counts. A reading is paired with the latest
    history reading of its location that is less than an hour older. That one
    lies in the same clock hour or the one before, so the feeds are joined by hour.
    """

    def last(readings: DataFrame, name: str) -> DataFrame:
        values = F.struct(*[F.col(m).cast("double").alias(m) for m in MEASURES])
        return readings.where("observed_at is not null").groupBy(*KEY).agg(F.max_by(values, "arrival").alias(name))

    hour = F.floor(F.unix_seconds("observed_at") / HOUR)
    now = last(current, "now").withColumn("hour", F.explode(F.array(hour, hour - 1)))
    then = last(history, "then").select("location_name", hour.alias("hour"), F.col("observed_at").alias("at"), "then")
    age = F.unix_micros("observed_at") - F.unix_micros("at")
    pairs = now.join(then, ["location_name", "hour"]).where((age >= 0) & (age < HOUR * 1_000_000))
    pairs = pairs.groupBy(*KEY).agg(F.first("now").alias("now"), F.max_by("then", "at").alias("then"))
    each = F.array(*[F.struct(F.lit(m).alias("measure"), F.col("now")[m].alias("a"), F.col("then")[m].alias("b")) for m in MEASURES])
    return pairs.select("location_name", F.inline(each)).where("a is not null and b is not null").groupBy("location_name", "measure").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("a").alias("current_mean"), F.avg("b").alias("history_mean"), F.avg(F.abs(F.col("a") - F.col("b"))).alias("mean_gap"))


def arrivals_of_both(current: DataFrame, history: DataFrame) -> DataFrame:
    """Flat readings of both feeds' payloads; ``arrival`` orders them by landing time, then current before history."""
    a = cleaned_current(current).withColumn("pos", F.lit(0))
    b = hist.archive_history(timed_history(history))
    order = [F.struct("landed_at", F.lit(feed).alias("feed"), "seq", F.col("pos").cast("int").alias("pos")).alias("arrival") for feed in (0, 1)]
    return a.select(order[0], *OBSERVATION_COLUMNS[1:]).unionByName(b.select(order[1], *OBSERVATION_COLUMNS[1:]))


def table_of(readings: DataFrame) -> DataFrame:
    """The table rows that ``readings`` leave when loaded into an empty table in order of ``arrival``."""
    values = [c for c in OBSERVATION_COLUMNS[1:] if c not in KEY]
    timed = readings.where("observed_at is not null").groupBy(*KEY).agg(F.max_by(F.struct(*values), "arrival").alias("last"))
    timed = timed.select(*[F.col(c) if c in KEY else F.col("last")[c].alias(c) for c in OBSERVATION_COLUMNS[1:]])
    untimed = readings.where("observed_at is null").dropDuplicates(["arrival"]).select(*OBSERVATION_COLUMNS[1:])
    return timed.unionByName(untimed).select((F.monotonically_increasing_id() + 1).alias("id"), *OBSERVATION_COLUMNS[1:])
