"""Places in the order of a whole table."""

from pyspark.sql import functions as F

from wxspark.operators.ranking import add_rank


def test_ranks_follow_the_order_across_partitions(spark):
    rows = spark.range(5000).select(F.col("id"), (F.col("id") % 7).alias("score")).repartition(6)
    ranked = add_rank(rows, F.col("score").desc(), "id", out="place").collect()
    expected = {i: n for n, i in enumerate(sorted(range(5000), key=lambda i: (-(i % 7), i)), 1)}
    assert {r["id"]: r["place"] for r in ranked} == expected


def test_an_empty_table_has_no_ranks(spark):
    assert add_rank(spark.range(0), "id").collect() == []
