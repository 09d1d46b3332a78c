"""CSV round trips, exactly-once landing and versioned tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from verdure.operators.incremental import upsert
from verdure.sources import csv, store
from verdure.sources.store import VersionedTable
from verdure.sources.tables import split_rows

SCHEMA = "k string, e string, n string, t string, d double, ts timestamp, ntz timestamp_ntz"


def _rows(spark):
    # made-up text with a comma, quotes, a line break, padding and non-ASCII
    return spark.createDataFrame(
        [
            ("a", "", None, 'x,"y"\nz', 1.1e-7, dt.datetime(2021, 3, 1, 10, 0, 0, 123456, tzinfo=dt.timezone.utc), dt.datetime(2021, 3, 1, 2, 0)),
            ("b", None, "", " é ", 3.0, None, None),
            ("b", None, "", " é ", 3.0, None, None),
        ],
        SCHEMA,
    )


def test_csv_round_trip_keeps_empty_null_copies_and_instants(spark, scratch):
    df = _rows(spark)
    path = os.path.join(scratch, "out")
    csv.export_csv(df, path)
    back = csv.read_csv(spark, path, SCHEMA, csv.TIMESTAMP_FORMAT)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_landing_loads_each_file_once(spark, scratch):
    schema = "id string, v string"
    landing, target, ckpt = (os.path.join(scratch, p) for p in ("landing", "target", "ckpt"))
    csv.export_csv(spark.createDataFrame([("1", "a"), ("1", "a")], schema).coalesce(1), f"{landing}/f1", upper_case_header=True)
    assert csv.land_files(spark, f"{landing}/*", target, schema, ckpt).count() == 2
    assert csv.land_files(spark, f"{landing}/*", target, schema, ckpt).count() == 2  # rerun: nothing new
    csv.export_csv(spark.createDataFrame([("2", "")], schema).coalesce(1), f"{landing}/f2", upper_case_header=True)
    got = csv.land_files(spark, f"{landing}/*", target, schema, ckpt)
    assert sorted(got.collect()) == [("1", "a"), ("1", "a"), ("2", "")]


def test_versioned_table_switches_only_after_a_full_write(spark, scratch):
    t = VersionedTable(spark, os.path.join(scratch, "t"))
    assert t.current() is None
    t.commit(spark.range(3))
    t.commit(spark.range(5), mark=dt.datetime(2021, 1, 1))
    assert t.version() == 2 and t.current().count() == 5
    assert t.mark() == dt.datetime(2021, 1, 1)
    assert t.current().agg(F.max("id")).first()[0] == 4


def test_an_update_writes_only_the_parts_of_its_keys(spark, scratch):
    t = VersionedTable(spark, os.path.join(scratch, "parts"), ["id"], parts=40)
    t.commit(spark.range(4000).select("id", F.lit(0).alias("v")))
    before = t.parts()
    batch = spark.range(3995, 4005).select("id", F.lit(1).alias("v"))
    now = t.update(batch, lambda stored: upsert(stored, batch, ["id"]))
    assert 1 <= sum(before.get(p) != folder for p, folder in t.parts().items()) <= 10
    assert now.count() == 4005 and {r["id"] for r in now.where("v = 1").collect()} == set(range(3995, 4005))
    assert t.at(1).where("v = 1").isEmpty() and t.version() == 2
    t.update(batch.limit(0), lambda stored: stored)
    assert t.version() == 2
    everything = spark.range(5000)
    assert t.update(everything, lambda stored: stored.limit(0)).count() == 0
    assert VersionedTable(spark, t.root, ["id"]).current().columns == ["id", "v"]


def test_split_rows_gives_each_value_its_rows_in_order(spark, scratch):
    rows = spark.createDataFrame([("a", 2), ("b", 1), (None, 2), ("c", None)], "k string, n int")
    parts = split_rows(rows, F.col("n"), f"{scratch}/parts")
    assert [(value, sorted(map(tuple, part.collect()), key=str)) for value, part in parts] == [("1", [("b", 1)]), ("2", [("a", 2), (None, 2)])]


def test_rows_dealt_by_key_are_written_without_another_shuffle(spark, scratch):
    rows = spark.range(0, 400).select(F.col("id").cast("string").alias("k"), F.lit(1).alias("v"))
    table = store.VersionedTable(spark, f"{scratch}/dealt", ["k"], parts=4, gather=False)
    # each of the 8 tasks has rows of one part
    assert len(table.commit(rows.repartition(8, "k")).inputFiles()) == 8
    changed = rows.where("k < 10").withColumn("v", F.lit(2))
    merged = table.update(changed, lambda stored: upsert(stored, changed, ["k"]))
    assert merged.count() == 400 and merged.where("v = 2").count() == 10


def test_tables_split_by_an_earlier_hash_keep_it(spark, scratch, monkeypatch):
    rows = spark.range(0, 100).select(F.col("id").cast("string").alias("k"), F.lit(1).alias("v"))
    monkeypatch.setattr(store, "HASH", None)
    store.VersionedTable(spark, f"{scratch}/old", ["k"]).commit(rows)
    monkeypatch.undo()
    changed = rows.where("k = '7'").withColumn("v", F.lit(2))
    merged = store.VersionedTable(spark, f"{scratch}/old", ["k"]).update(changed, lambda stored: upsert(stored, changed, ["k"]))
    assert merged.count() == 100 and merged.where("k = '7'").collect() == [("7", 2)]
