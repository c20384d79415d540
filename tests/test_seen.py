"""Ranges of arrival numbers a stream has seen."""

from wxspark.session import scratch_path
from wxspark.streaming.seen import BLOCK, drop_seen, note_seen, seen_ranges


def _arrivals(spark, *numbers):
    return spark.createDataFrame([(n,) for n in numbers], "seq long")


def _load(spark, path, batch_id, *numbers):
    seen = seen_ranges(spark, path, batch_id)
    fresh = drop_seen(_arrivals(spark, *numbers), seen)
    found = sorted(r.seq for r in fresh.collect())
    note_seen(fresh, seen, path, batch_id)
    return found


def test_copies_count_once_and_ranges_grow_together(spark):
    path = scratch_path(spark, "seen")
    assert _load(spark, path, 0, 1, 2, 2, 4, BLOCK - 1, BLOCK) == [1, 2, 4, BLOCK - 1, BLOCK]
    assert _load(spark, path, 1, 2, 3, 5, 7) == [3, 5, 7]
    # The same micro-batch again, as after a crash, finds the same rows.
    assert _load(spark, path, 1, 2, 3, 5, 7) == [3, 5, 7]
    assert _load(spark, path, 2, 6, 7, BLOCK, -1) == [-1, 6]
    kept = {tuple(r) for r in seen_ranges(spark, path, 3).select("block", "first", "last").collect()}
    assert kept == {(-1, -1, -1), (0, 1, 7), (0, BLOCK - 1, BLOCK - 1), (1, BLOCK, BLOCK)}


def test_a_long_run_without_gaps_keeps_one_range(spark):
    path = scratch_path(spark, "seen")
    for i in range(3):
        rows = spark.range(i * 50_000, (i + 1) * 50_000).withColumnRenamed("id", "seq")
        note_seen(rows, seen_ranges(spark, path, i), path, i)
    assert [tuple(r) for r in seen_ranges(spark, path, 3).collect()] == [(0, 0, 149_999)]
