"""Upsert semantics on a hand-made table and batch."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wxspark.operators import upsert
from wxspark.schema import OBSERVATION_SCHEMA, READING_COLUMNS
from wxspark.session import scratch_path
from wxspark.sources import observations as obs


def _ts(h, m=0):
    return dt.datetime(2026, 1, 1, h, m)


def _table(spark):
    row = (1, _ts(10, 5), _ts(10), "A", None, None, None, None, 20.0, None, None, None, None, None, None, None)
    return spark.createDataFrame([row], OBSERVATION_SCHEMA)


def _batch(spark):
    rows = [
        (0, _ts(10, 30), _ts(10), "A", 21.0),
        (1, _ts(10, 0), _ts(10), "A", None),
        (2, _ts(10, 5), _ts(10), "a", 22.0),
        (3, _ts(10, 40), None, "A", 23.0),
        (4, _ts(10, 40), None, "A", 23.0),
    ]
    df = spark.createDataFrame(rows, "seq long, fetched_at timestamp, observed_at timestamp, location_name string, temp_c double")
    cols = {c: F.lit(None).cast(OBSERVATION_SCHEMA[c].dataType) for c in READING_COLUMNS if c not in df.columns}
    return df.withColumns(cols).select(*READING_COLUMNS)


def test_last_arrival_wins_and_untimed_rows_always_insert(spark):
    path = scratch_path(spark, "test-table")
    obs.import_table(spark, _table(spark), path)
    result = obs.upsert(spark, path, _batch(spark), "t1")
    rows = obs.read_table(spark, path).orderBy("id").collect()
    assert result.processed == 5
    assert len(rows) == 4
    kept = [r for r in rows if r.id == 1][0]
    assert kept.temp_c is None and kept.fetched_at == _ts(10)
    assert sorted(r.location_name for r in rows) == ["A", "A", "A", "a"]
    assert len({r.id for r in rows}) == 4


def test_replaying_a_keyed_batch_changes_nothing(spark):
    path = scratch_path(spark, "test-table")
    obs.import_table(spark, _table(spark), path)
    keyed = _batch(spark).filter("observed_at is not null")
    obs.upsert(spark, path, keyed, "t1")
    first = sorted(tuple(r) for r in obs.read_table(spark, path).collect())
    obs.upsert(spark, path, keyed, "t2")
    assert sorted(tuple(r) for r in obs.read_table(spark, path).collect()) == first


def test_replaying_the_same_load_does_not_repeat_untimed_rows(spark):
    path = scratch_path(spark, "test-table")
    obs.import_table(spark, _table(spark), path)
    obs.upsert(spark, path, _batch(spark), "same-load")
    obs.upsert(spark, path, _batch(spark), "same-load")
    assert obs.read_table(spark, path).count() == 4


def test_a_load_that_is_cut_off_loses_nothing(spark, monkeypatch):
    paths = [scratch_path(spark, "test-table") for _ in range(2)]
    for path in paths:
        obs.import_table(spark, _table(spark), path)
    obs.upsert(spark, paths[0], _batch(spark), "t1")
    whole = obs.write_rows

    def stop_halfway(rows, path, load_id):
        # As a crash between deleting the old files of a partition and moving the new ones in.
        whole(rows.limit(0).unionByName(rows.where("observed_at is not null").limit(1)), path, load_id)
        raise RuntimeError("stopped")

    monkeypatch.setattr(obs, "write_rows", stop_halfway)
    with pytest.raises(RuntimeError):
        obs.upsert(spark, paths[1], _batch(spark), "t1")
    assert obs.read_table(spark, paths[1]).count() < 4
    monkeypatch.setattr(obs, "write_rows", whole)
    assert obs.recover(spark, paths[1]) == obs.recover(spark, paths[0])
    first, second = ([tuple(r) for r in obs.read_table(spark, p).orderBy("id").collect()] for p in paths)
    assert first == second and len(first) == 4


def test_new_ids_follow_the_highest_one_even_if_its_date_is_not_read(spark):
    path = scratch_path(spark, "test-table")
    late = _table(spark).withColumn("id", F.lit(900).cast("long")).withColumn("observed_at", F.lit(dt.datetime(2026, 2, 2)))
    obs.import_table(spark, _table(spark).unionByName(late), path)
    obs.upsert(spark, path, _batch(spark), "t1")
    ids = [r.id for r in obs.read_table(spark, path).collect()]
    assert len(set(ids)) == len(ids) == 5 and min(i for i in ids if i not in (1, 900)) > 900


def test_classify_and_ids(spark):
    table = _table(spark)
    batch = _batch(spark)
    actions = {r.seq: (r.action, r.superseded) for r in upsert.classify_rows(table, batch).collect()}
    assert actions == {0: ("update", True), 1: ("update", False), 2: ("insert", False), 3: ("insert", False), 4: ("insert", False)}
    ids = {r.seq: (r.existed, r.id) for r in upsert.assign_ids(table, batch, F.lit(2)).collect()}
    assert ids[0] == (True, 1) and ids[1] == (True, 1)
    assert not ids[2][0] and len({ids[2][1], ids[3][1], ids[4][1]}) == 3
    assert min(ids[2][1], ids[3][1], ids[4][1]) > 1
