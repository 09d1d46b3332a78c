"""Generic operators: numbering, ranking, merges, history and checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.rows import raw, ts
from verdure.operators.history import merge_snapshots
from verdure.operators.incremental import after_mark, high_water_mark, table_difference, upsert
from verdure.operators.sequence import number_within_groups, rank_descending
from verdure.sources.store import SchemaMismatch


def _skewed(spark):
    # one group holds most rows, as a hot session would; ids are made up
    return spark.range(0, 3000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise(F.concat(F.lit("g"), (F.col("id") % 37).cast("string"))).alias("g"),
        ((F.col("id") * 7919) % 1000).alias("t"),
        F.col("id").cast("string").alias("k"),
    )


def test_numbering_matches_row_number_on_skewed_groups(spark):
    df = _skewed(spark)
    ours = number_within_groups(df, ["g"], ["t", "k"], "n", F.floor(F.col("t") / 50))
    plain = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("t", "k")))
    assert sorted(ours.select("k", "n").collect()) == sorted(plain.select("k", "n").collect())


def test_rank_matches_sql_rank(spark):
    df = spark.range(0, 500).select(F.col("id").cast("string").alias("u"), (F.col("id") % 23).alias("v"))
    ours = rank_descending(df, "v", "r").select("u", "r")
    plain = df.withColumn("r", F.rank().over(Window.orderBy(F.desc("v")))).select("u", "r")
    assert sorted(ours.collect()) == sorted(plain.collect())


def _users(spark, rows):
    return raw(spark, "users", [
        dict(user_id=u, updated_at=ts(upd), first_name=name, last_name="X", address_id="a", created_at=ts("2021-01-01 00:00:00"),
             _fivetran_synced=ts(synced))
        for u, upd, name, synced in rows
    ])


HISTORY_ROWS = [
    ("u1", "2021-01-01 00:00:00", "A", "2021-01-01 10:00:00"),
    ("u1", "2021-01-02 00:00:00", "B", "2021-01-02 10:00:00"),   # later update: new version
    ("u1", "2021-01-02 00:00:00", "C", "2021-01-03 10:00:00"),   # same update time, new values: ignored
    ("u1", "2021-01-01 12:00:00", "D", "2021-01-04 10:00:00"),   # earlier update time: ignored
    ("u2", "2021-01-01 00:00:00", "E", "2021-01-01 11:00:00"),   # never changes again: stays open
    ("u1", "2021-01-05 00:00:00", "F", "2021-01-05 09:00:00"),
    ("u1", "2021-01-06 00:00:00", "G", "2021-01-05 10:00:00"),   # same day: only the day's latest row is seen
]


def test_history_versions_follow_daily_snapshot_rules(spark):
    hist = merge_snapshots(None, _users(spark, HISTORY_ROWS), "user_id", "updated_at").collect()
    u1 = sorted((r["first_name"], r["valid_to"]) for r in hist if r["user_id"] == "u1")
    assert [n for n, _ in u1] == ["A", "B", "G"]
    assert [r for r in hist if r["user_id"] == "u2"][0]["valid_to"] is None


def test_history_merged_in_two_steps_equals_one_step_and_replay_is_noop(spark):
    df = _users(spark, HISTORY_ROWS)
    once = merge_snapshots(None, df, "user_id", "updated_at")
    first = merge_snapshots(None, df.where(F.col("_fivetran_synced") < ts("2021-01-03 00:00:00")), "user_id", "updated_at")
    later = df.where(F.col("_fivetran_synced") >= ts("2021-01-03 00:00:00"))
    twice = merge_snapshots(first, later, "user_id", "updated_at")
    again = merge_snapshots(twice, later, "user_id", "updated_at")
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted(again.collect())
    per_key = once.groupBy("user_id").agg(F.count_if(F.col("valid_to").isNull()).alias("open")).collect()
    assert all(r["open"] == 1 for r in per_key)


def test_mark_skips_rows_at_the_mark_and_empty_target_loads_all(spark):
    src = spark.createDataFrame([(ts("2021-01-01 00:00:00"),), (ts("2021-01-02 00:00:00"),)], "_fivetran_synced timestamp")
    target = spark.createDataFrame([(dt.datetime(2021, 1, 1),)], "date_load_utc timestamp_ntz")
    assert after_mark(src, "_fivetran_synced", high_water_mark(target, "date_load_utc")).count() == 1
    empty = target.limit(0)
    assert after_mark(src, "_fivetran_synced", high_water_mark(empty, "date_load_utc")).count() == 2


def test_upsert_rejects_a_batch_with_other_columns(spark):
    target = spark.createDataFrame([("k", 1)], "id string, v int")
    batch = spark.createDataFrame([("k", 1, 2)], "id string, v int, extra int")
    with pytest.raises(SchemaMismatch):
        upsert(target, batch, ["id"])


def test_upsert_replaces_and_adds(spark):
    target = spark.createDataFrame([("a", 1), ("b", 1)], "id string, v int")
    batch = spark.createDataFrame([("b", 2), ("c", 2)], "id string, v int")
    assert sorted(upsert(target, batch, ["id"]).collect()) == [("a", 1), ("b", 2), ("c", 2)]


def test_table_difference_keeps_multiplicity_and_ignores_order(spark):
    left = spark.createDataFrame([("a", None), ("a", None), ("b", 1)], "k string, v int")
    right = spark.createDataFrame([("b", 1), ("a", None)], "k string, v int")
    assert table_difference(left, right).collect() == [("a", None)]
    assert table_difference(left, left.orderBy(F.desc("k"))).count() == 0


@pytest.mark.parametrize("fn,following", [("max", False), ("min", True), ("max", True)])
def test_running_values_match_window_frames_on_skewed_groups(spark, fn, following):
    from verdure.operators.sequence import running_within_groups

    df = _skewed(spark).withColumn("v", F.when(F.col("t") % 11 == 0, None).otherwise(F.col("t") * 3 % 97))
    ours = running_within_groups(df, ["g"], ["t", "k"], "v", fn, "r", F.floor(F.col("t") / 50), following=following)
    w = Window.partitionBy("g").orderBy("t", "k")
    w = w.rowsBetween(1, Window.unboundedFollowing) if following else w.rowsBetween(Window.unboundedPreceding, -1)
    plain = df.withColumn("r", getattr(F, fn)("v").over(w))
    assert sorted(ours.select("k", "r").collect()) == sorted(plain.select("k", "r").collect())


def _many_rows(spark, n=2_000_000):
    # a third of all rows in one group, in time order over many hours; made up for the test
    return spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 9973).cast("string")).alias("g"),
        F.timestamp_seconds(1_600_000_000 + F.pmod(F.xxhash64("id"), F.lit(30_000_000))).alias("t"),
        F.col("id").alias("k"),
        F.repeat(F.lit("x"), F.lit(20)).alias("other"),
    )


def test_numbering_keeps_every_row_of_a_large_table(spark, scratch):
    df = _many_rows(spark)
    number_within_groups(df, ["g"], ["t", "k"], "n", F.date_trunc("hour", "t")).write.parquet(f"{scratch}/ours")
    ours = spark.read.parquet(f"{scratch}/ours")
    plain = df.select("k", F.row_number().over(Window.partitionBy("g").orderBy("t", "k")).alias("m"))
    assert ours.count() == df.count()
    assert ours.join(plain, "k").where("n <> m").count() == 0


def test_history_of_many_keys_keeps_every_version(spark, scratch):
    rows = spark.range(800_000).select(
        (F.col("id") % 200_000).cast("string").alias("k"),
        F.timestamp_seconds(1_600_000_000 + F.floor(F.col("id") / 200_000) * 40 * 86_400).alias("_fivetran_synced"),
        F.col("id").alias("v"),
    )
    merge_snapshots(None, rows, "k", "_fivetran_synced").write.parquet(f"{scratch}/history")
    history = spark.read.parquet(f"{scratch}/history")
    assert history.count() == 800_000
    assert history.where("valid_to IS NULL").count() == 200_000


def test_snapshots_within_a_day_equal_one_at_its_end(spark, scratch):
    from verdure.plans.refresh import snapshot_run
    from verdure.sources.store import VersionedTable

    landed = _users(spark, [
        ("u1", "2021-03-01 01:00:00", "Ann", "2021-03-01 02:00:00"),
        ("u1", "2021-03-01 09:00:00", "Anna", "2021-03-01 10:00:00"),
        ("u2", "2021-03-01 09:30:00", "Bo", "2021-03-01 10:00:00"),
        ("u1", "2021-03-02 09:00:00", "Anne", "2021-03-02 10:00:00"),
    ])
    table = VersionedTable(spark, f"{scratch}/history")
    for hour in ("2021-03-01 03:00:00", "2021-03-01 11:00:00", "2021-03-02 11:00:00", "2021-03-02 12:00:00"):
        snapshot_run(table, landed.where(F.col("_fivetran_synced") < F.lit(ts(hour))), "user_id", "updated_at")
    columns = ["user_id", "first_name", "valid_from", "valid_to"]
    once = merge_snapshots(None, landed, "user_id", "updated_at").select(*columns).collect()
    assert sorted(table.current().select(*columns).collect(), key=str) == sorted(once, key=str)
    assert {r["first_name"] for r in once} == {"Anna", "Bo", "Anne"}


def test_a_second_writer_cannot_destroy_a_version(spark, scratch):
    from verdure.sources.store import ConcurrentCommit, VersionedTable

    one, two = VersionedTable(spark, f"{scratch}/t"), VersionedTable(spark, f"{scratch}/t")
    one.commit(spark.range(1))
    two.commit(spark.range(2))
    with pytest.raises(ConcurrentCommit):
        one.commit(spark.range(3))
    one.refresh()
    assert one.current().count() == 2
