"""Places of rows in the order of a whole table, found without gathering the table in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxspark.sources.staging import settle

#: monotonically_increasing_id keeps a row's place within its partition in this many low bits.
PLACE_BITS = 33


def add_rank(rows: DataFrame, *order: Column | str, out: str = "rank") -> DataFrame:
    """``rows`` with their place (from 1) in the given order, as a long column ``out``.

    Rows are sorted into ranges of the order, the ranges counted, and each range
    starts where the ones before it end. Rows that are equal in ``order`` lie in
    one range and are ranked in any order, so end with a unique column. ``rows``
    are read twice, once to find the ranges; settle them first if they are costly.
    """
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = settle(placed.withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", PLACE_BITS)
    sizes = placed.groupBy(part.alias("_part")).count()  # one row for each range
    before = F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_start"))
    place = F.col("_at").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)) + 1
    ranked = placed.withColumn("_part", part).join(F.broadcast(starts), "_part")
    return ranked.select(*rows.columns, (F.col("_start") + place).alias(out))
