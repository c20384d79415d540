"""Which numbered arrivals a stream has handled, kept as ranges of numbers.

Arrivals are numbered one after the other, so what a stream has seen is a few long
ranges. Ranges are cut at the borders of blocks of numbers: each block is merged on
its own, and a stream without gaps keeps one row for each block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxspark.sources.table_state import exists, read_state, save_state

BLOCK = 1_000_000
RANGES = "block long, first long, last long"


def _block(seq: Column) -> Column:
    return F.floor(seq / BLOCK).cast("long")


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges (block, first, last) with those that overlap or touch made one."""
    order = Window.partitionBy("block").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce((F.col("first") > reached + 1).cast("int"), F.lit(0))
    marked = ranges.withColumn("_apart", apart)
    grouped = marked.withColumn("_range", F.sum("_apart").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return grouped.groupBy("block", "_range").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_range")


def seen_ranges(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """The ranges seen before micro-batch ``batch_id``, as noted in the folder ``path``."""
    noted = read_state(spark, path).get("batches", []) if exists(spark, path) else []
    before = [b for b in noted if b < batch_id]
    return spark.read.schema(RANGES).parquet(f"{path}/batch={max(before)}") if before else spark.createDataFrame([], RANGES)


def drop_seen(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """Rows whose ``seq`` is in none of the ranges, one for each ``seq``. Rows without a ``seq`` count as one per batch."""
    within = (_block(batch["seq"]) == seen["block"]) & batch["seq"].between(seen["first"], seen["last"])
    return batch.dropDuplicates(["seq"]).join(seen, within, "left_anti")


def note_seen(rows: DataFrame, seen: DataFrame, path: str, batch_id: int) -> None:
    """Note that the ``seq`` numbers of ``rows`` are seen too. Noting a micro-batch again changes nothing."""
    spark = rows.sparkSession
    own = rows.where("seq IS NOT NULL").select(_block(F.col("seq")).alias("block"), F.col("seq").alias("first"), F.col("seq").alias("last"))
    merge_ranges(seen.unionByName(own)).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    # The last two are enough: a micro-batch can only be repeated before the next one starts.
    noted = [b for b in read_state(spark, path).get("batches", []) if b < batch_id]
    save_state(spark, path, {"batches": [*noted[-1:], batch_id]})
