"""Landed provider responses: decoding, validity and quarantine.

Bodies are parsed into Spark's variant type, which keeps every JSON type
distinct (number, numeric string, boolean, array, object) so the cleaning
rules can treat each one as the feed requires. A body that is not a single
JSON object, or repeats a key at one level, is invalid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxspark.functions import json_values as jv


def spread(df: DataFrame) -> DataFrame:
    """Spread an input read from few files over every core before CPU-heavy JSON parsing.

    Large landings already arrive in many partitions and are left as they are.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def valid_payloads(df: DataFrame, body: str = "body", out: str = "payload") -> DataFrame:
    """Only the rows whose body is a valid JSON object, with the parsed ``payload``."""
    df = spread(df)
    return df.filter(jv.is_json_object(F.col(body))).withColumn(out, F.try_parse_json(F.col(body)))


def quarantine(df: DataFrame, source: str, body: str = "body") -> DataFrame:
    """Rows whose body is not a valid JSON object, tagged with their source.

    A row landed twice (same ``seq``) is listed once.
    """
    bad = df.filter(~jv.is_json_object(F.col(body)))
    return bad.select(F.lit(source).alias("source"), "seq", "landed_at", F.col(body).alias("body")).dropDuplicates(
        ["seq"]
    )


def quarantine_malformed_payloads(current: DataFrame, history: DataFrame) -> DataFrame:
    """Set aside malformed bodies of both feeds so loads can proceed without them."""
    return quarantine(current, "current").unionByName(quarantine(history, "history"))
