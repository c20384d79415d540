"""Requests to the weather service and its replies: what each request lands, after retries.

A run asks for every place at the same time, and asks again a little later where
no usable reply came. The first usable reply is landed. Replies are recorded in a
table with the keys of the request, asked_at, status and body, so whole runs can
be matched with their replies at once, and be repeated.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxspark.functions import json_values as jv


@dataclass(frozen=True)
class Retries:
    """How often a request is repeated, and after how long."""

    times: int
    wait: dt.timedelta = dt.timedelta(minutes=2)


CURRENT_RETRIES = Retries(2)
HISTORY_RETRIES = Retries(1)
#: Why a reply is of no use.
NO_REPLY, REFUSED, UNREADABLE = "no_reply", "refused", "unreadable"


def failure(status: Column, body: Column) -> Column:
    """Why a reply is of no use, NULL for a usable one: no status, a status from 400 on, or a body that is no JSON object."""
    return F.when(status.isNull(), NO_REPLY).when(status >= 400, REFUSED).when(~jv.is_json_object(body), UNREADABLE)


def outcomes(replies: DataFrame, keys: list[str], retries: Retries) -> DataFrame:
    """What every run got: ``keys``, run_at, landed_at and body of the first usable reply, or else failure.

    A reply serves each run that asked at its time: at run_at, or one or more
    waits later. ``failure`` is that of the last request, NULL if that one has no reply.
    Of replies to the same request, the one with the lowest reply_id counts.
    """
    judged = replies.withColumn("failure", failure(F.col("status"), F.col("body")))
    attempts = F.explode(F.array(*[F.struct(F.lit(k).alias("attempt"), (F.col("asked_at") - F.lit(k * retries.wait)).alias("run_at")) for k in range(retries.times + 1)]))
    judged = judged.select(*keys, "reply_id", "asked_at", "body", "failure", attempts.alias("x")).select("*", "x.*")
    usable = F.when(F.col("failure").isNull(), F.struct("attempt", "reply_id"))
    last = F.when(F.col("attempt") == retries.times, F.col("reply_id"))
    found = judged.groupBy(*keys, "run_at").agg(
        F.min_by("asked_at", usable).alias("landed_at"), F.min_by("body", usable).alias("body"), F.min_by("failure", last).alias("failure"))
    return found.withColumn("failure", F.when(F.col("landed_at").isNull(), F.col("failure")))


def answer(requests: DataFrame, replies: DataFrame, keys: list[str], run_at: dt.datetime, retries: Retries) -> DataFrame:
    """The requests of one run with landed_at and body, both NULL where no usable reply came, and then its failure."""
    times = [run_at + k * retries.wait for k in range(retries.times + 1)]
    found = outcomes(replies.where(F.col("asked_at").isin(times)), keys, retries).where(F.col("run_at") == F.lit(run_at)).drop("run_at")
    lost = F.when(F.col("landed_at").isNull(), F.coalesce("failure", F.lit(NO_REPLY)))
    return requests.join(found, keys, "left").withColumn("failure", lost)


def fetch_log(locations: DataFrame, replies: DataFrame, retries: Retries = CURRENT_RETRIES) -> DataFrame:
    """Per hourly run: locations asked, answered at once, answered after a retry, and lost by kind of failure.

    There is a run at the start of every UTC hour in which a request was made.
    """
    start = F.timestamp_seconds(F.floor(F.unix_seconds("asked_at") / 3600) * 3600)
    runs = replies.select(start.alias("run_at")).distinct()
    known = locations.select("location_id").distinct()
    found = outcomes(replies.join(known, "location_id", "left_semi"), ["location_id"], retries)
    counts = found.groupBy("run_at").agg(
        F.count_if(F.col("landed_at") == F.col("run_at")).alias("at_once"), F.count_if(F.col("landed_at") > F.col("run_at")).alias("retried"),
        *[F.count_if(F.col("failure") == kind).alias(kind) for kind in (REFUSED, UNREADABLE)])
    asked = known.agg(F.count("*").alias("asked"))
    rows = runs.join(counts, "run_at", "left").fillna(0).join(F.broadcast(asked))  # a single row
    rest = F.col("asked") - F.col("at_once") - F.col("retried") - F.col(REFUSED) - F.col(UNREADABLE)
    return rows.select("run_at", "asked", "at_once", "retried", rest.alias(NO_REPLY), REFUSED, UNREADABLE)
