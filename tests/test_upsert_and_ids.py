"""Type-1 upserts and surrogate ids on small tables built in the test (made-up rows)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from atelier.operators.keys import assign_ids
from atelier.operators.upsert import pick_winners, upsert
from atelier.session import utc_micros

OLD = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
T = "2027-01-01 00:00:00"
TARGET_SCHEMA = "pid long, name string, email string, address string, load_dttm timestamp"
BATCH_SCHEMA = "name string, email string, address string"


def _target(spark):
    return spark.createDataFrame(
        [
            (1, "Ann", "ann@x.test", "Old Road 1", OLD),
            (2, "Ben", "ben@x.test", "Same Street 2", OLD),
            (3, "Cat", None, "Null Mail 3", OLD),
            (7, "Dan", "dan@x.test", "Untouched 7", OLD),
        ],
        TARGET_SCHEMA,
    )


def _run(spark, batch_rows, touch="always"):
    batch = spark.createDataFrame(batch_rows, BATCH_SCHEMA)
    out = upsert(_target(spark), batch, ["name", "email"], ["address"], "pid", utc_micros(T), touch=touch)
    return {(r["name"], r["email"]): r for r in out.collect()}


def test_matched_rows_take_batch_values_and_keep_ids(spark):
    rows = _run(spark, [("Ann", "ann@x.test", "New Road 9"), ("Ben", "ben@x.test", None)])
    assert rows[("Ann", "ann@x.test")]["pid"] == 1
    assert rows[("Ann", "ann@x.test")]["address"] == "New Road 9"
    assert rows[("Ben", "ben@x.test")]["address"] is None
    assert rows[("Dan", "dan@x.test")]["address"] == "Untouched 7"
    assert rows[("Dan", "dan@x.test")]["load_dttm"].replace(tzinfo=None) == OLD.replace(tzinfo=None)
    assert rows[("Cat", None)]["pid"] == 3


def test_new_keys_get_ids_above_the_highest_in_key_order(spark):
    rows = _run(spark, [("Zed", "z@x.test", "A"), ("Eve", "e@x.test", "B"), ("Ann", "ANN@x.test", "C")])
    assert rows[("Ann", "ANN@x.test")]["pid"] == 8
    assert rows[("Eve", "e@x.test")]["pid"] == 9
    assert rows[("Zed", "z@x.test")]["pid"] == 10
    assert len(rows) == 7


def test_null_key_parts_never_match_and_are_not_inserted(spark):
    batch = spark.createDataFrame([("Cat", None, "Batch NULL mail")], BATCH_SCHEMA)
    out = upsert(_target(spark), batch, ["name", "email"], ["address"], "pid", utc_micros(T)).collect()
    assert len(out) == 4
    cat = [r for r in out if r["name"] == "Cat"]
    assert len(cat) == 1 and cat[0]["address"] == "Null Mail 3" and cat[0]["pid"] == 3


def test_conflicting_batch_tuples_pick_the_greatest_null_lowest(spark):
    batch = spark.createDataFrame(
        [("Ann", "a", None), ("Ann", "a", "B street"), ("Ann", "a", "A street"), ("Bob", "b", None)], BATCH_SCHEMA
    )
    won = {r["name"]: r["address"] for r in pick_winners(batch, ["name", "email"], ["address"]).collect()}
    assert won == {"Ann": "B street", "Bob": None}


def test_touch_changed_restamps_only_real_changes(spark):
    rows = _run(spark, [("Ann", "ann@x.test", "Old Road 1"), ("Ben", "ben@x.test", "Moved 5")], touch="changed")
    assert rows[("Ann", "ann@x.test")]["load_dttm"].replace(tzinfo=None) == OLD.replace(tzinfo=None)
    assert rows[("Ben", "ben@x.test")]["load_dttm"] > rows[("Ann", "ann@x.test")]["load_dttm"]


def test_keep_greater_since_resolves_like_one_batch(spark):
    since = utc_micros("2026-12-31 00:00:00")
    target = spark.createDataFrame(
        [(1, "Ann", "a", "M street", dt.datetime(2026, 12, 31, 12, tzinfo=dt.timezone.utc)),
         (2, "Ben", "b", "M street", OLD)],
        TARGET_SCHEMA,
    )
    batch = spark.createDataFrame([("Ann", "a", "B street"), ("Ben", "b", "B street")], BATCH_SCHEMA)
    out = upsert(target, batch, ["name", "email"], ["address"], "pid", utc_micros(T), keep_greater_since=since)
    got = {r["name"]: r["address"] for r in out.collect()}
    assert got == {"Ann": "M street", "Ben": "B street"}


def test_ids_do_not_depend_on_partitioning(spark):
    keys = spark.range(0, 500).select(
        F.concat(F.lit("k"), F.lpad((F.col("id") * 7919 % 500).cast("string"), 4, "0")).alias("key")
    )
    results = []
    for parts in (1, 3, 8):
        out = assign_ids(keys.repartition(parts), ["key"], "sid", base=100, num_partitions=parts,
                         single_task_limit=0)
        results.append(sorted((r["key"], r["sid"]) for r in out.collect()))
    small = assign_ids(keys.repartition(5), ["key"], "sid", base=100)
    results.append(sorted((r["key"], r["sid"]) for r in small.collect()))
    assert results[0] == results[1] == results[2] == results[3]
    ordered = [sid for _, sid in results[0]]
    assert ordered == list(range(101, 601))


def test_ids_of_an_empty_frame(spark):
    empty = spark.createDataFrame([], "key string")
    assert assign_ids(empty, ["key"], "sid").count() == 0
