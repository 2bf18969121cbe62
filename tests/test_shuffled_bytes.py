"""Large joins move narrow rows, and give the same rows as the small ones.

The tables are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier import schemas
from atelier.operators import consolidate as cons
from atelier.operators import incremental as inc
from atelier.operators import keys
from atelier.operators import reconcile as rec
from atelier.operators import report as rep
from atelier.operators import upsert as up
from atelier.plans import load as ld
from atelier.plans import reporting
from atelier.session import stage, utc_micros
from atelier.sources.feeds import source_normalized
from atelier.sources.tables import Warehouse, empty_feeds, read_report, write_table

D = dt.date(2026, 5, 1)
STAMP = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_automatic_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _dimensions(spark):
    def frame(table, rows):
        return spark.createDataFrame(rows, schemas.WAREHOUSE_SCHEMAS[table])

    craftsman = frame("d_craftsman", [(k, f"Ada {k}", "1 Lane", D, "ada@x.test", STAMP) for k in (1, 2)]
                      + [(3, "Ada 1", "1 Lane", D, None, STAMP)])
    customer = frame("d_customer", [(c, f"Cy {c}", "3 St", D, "cy@x.test", STAMP) for c in (1, 2, 3)])
    product = frame("d_product", [(p, "Horse", f"Rocking horse {p}", "toys", Decimal("5.00"), STAMP) for p in (1, 2)])
    return craftsman, customer, product


def _batch(spark):
    rows = [(n, D, None, "created", 1, f"Ada {1 + n % 2}", "1 Lane", D, "ada@x.test", 1, "Horse",
             f"Rocking horse {1 + n % 2}", "toys", Decimal("5.00"), 1, f"Cy {1 + n % 3}", "3 St", D, "cy@x.test")
            for n in range(6)]
    return spark.createDataFrame(rows, schemas.CANONICAL)


def test_orders_are_keyed_by_hashes_and_by_names_where_hashes_collide(spark, no_automatic_broadcast, monkeypatch):
    monkeypatch.setattr(ld, "broadcast_if_small", lambda df, materialize=True: (df, False))
    keyed = ld.resolve_surrogate_keys(_batch(spark), *_dimensions(spark))
    assert "hashpartitioning(product_name" not in _plan(keyed) and "hashpartitioning(_product_id_key" in _plan(keyed)
    expected = sorted((1 + n % 2, 1 + n % 2, 1 + n % 3, D, None, "created") for n in range(6))
    assert sorted(tuple(r) for r in keyed.collect()) == expected
    monkeypatch.setattr(ld, "_key_hash", lambda keys: F.lit(7).cast("long"))
    collided = ld.resolve_surrogate_keys(_batch(spark), *_dimensions(spark))
    assert sorted(tuple(r) for r in collided.collect()) == expected


def test_star_join_does_not_shuffle_the_attributes_of_few_craftsmen(spark, no_automatic_broadcast):
    fact = spark.createDataFrame([(n, 1 + n % 2, 1 + n % 2, 1 + n % 3, D, None, "done", STAMP) for n in range(6)],
                                 schemas.WAREHOUSE_SCHEMAS["f_order"])
    star = rep.star_join(fact, *_dimensions(spark))
    assert "hashpartitioning(craftsman_id" not in _plan(star)
    assert sorted(r["order_id"] for r in star.collect()) == list(range(6))


@pytest.mark.parametrize("words", [1, cons.BITMAP_WORDS])
def test_distinct_records_keep_one_of_each(spark, words, monkeypatch):
    monkeypatch.setattr(cons, "BITMAP_WORDS", words)
    rows = [(n % 40 if n % 7 else None, "a" if n % 2 else None) for n in range(100)] + [(1000 + n, "b") for n in range(50)]
    records = spark.createDataFrame(rows, "order_id long, order_status string")
    found = [tuple(r) for r in cons.distinct_records(records).collect()]
    assert len(found) == len(set(found)) and set(found) == set(rows)


@pytest.mark.parametrize("touch", ["always", "changed"])
def test_large_batches_are_merged_in_one_shuffle_with_the_same_rows(spark, touch, monkeypatch, no_automatic_broadcast):
    target = spark.createDataFrame(
        [(1, "a", "x", 1, STAMP), (2, "b", None, 2, STAMP), (3, None, "x", 3, STAMP), (4, "d", "x", 4, STAMP)],
        "id long, name string, mail string, size long, load_dttm timestamp")
    batch = spark.createDataFrame([("a", "x", 1), ("d", "x", None), ("e", "x", None), ("f", "y", 6), (None, "x", 7)],
                                  "name string, mail string, size long")

    def merged():
        return up.upsert(target, batch, ["name", "mail"], ["size"], "id", 5_000_000, touch=touch)

    small = sorted((tuple(r) for r in merged().collect()), key=repr)
    monkeypatch.setattr(up, "broadcast_if_small", lambda df: (stage(df), False))
    large = merged()
    assert "hashpartitioning(name" not in _plan(large)
    assert len(small) == 6 and sorted((tuple(r) for r in large.collect()), key=repr) == small


def test_order_rows_are_accounted_for_by_hashes(spark, no_automatic_broadcast, monkeypatch):
    records = _batch(spark)
    nameless = records.where("order_id = 0").withColumn("craftsman_name", F.lit(None).cast("string"))
    mailless = records.where("order_id = 0").withColumn("craftsman_email", F.lit(None).cast("string"))
    done = records.where("order_id = 1").withColumn("order_status", F.lit("done"))
    wide = reduce(DataFrame.unionByName, [records, records, nameless, mailless, done])
    feeds = empty_feeds(spark).replace(craft_market_wide=wide.select(*schemas.FEED_SCHEMAS["craft_market_wide"].names))
    plans = []
    monkeypatch.setattr(rec, "stage", lambda df, name: plans.append(_plan(df)) or stage(df, name))
    found = {tuple(r) for r in rec.feed_reconciliation(feeds).collect()}
    assert found == {("source1", "loaded", 11, 6), ("source1", "superseded", 2, 1), ("source1", "rejected", 2, 0)}
    assert not any(f"hashpartitioning({c}#" in plan for plan in plans for c in ("craftsman_name", "order_id"))


def test_orders_are_not_shuffled_for_few_craftsmen(spark, no_automatic_broadcast):
    feeds = empty_feeds(spark)
    plan = _plan(source_normalized(feeds.craft_market_orders, feeds.craft_market_craftsmans, feeds.craft_market_customers))
    assert "hashpartitioning(customer_id" in plan and "hashpartitioning(craftsman_id" not in plan


def test_winners_of_a_batch_known_to_be_large_are_shuffled_once(spark, no_automatic_broadcast, monkeypatch):
    target = spark.createDataFrame([(1, "a", 1, STAMP), (2, "b", 2, STAMP), (3, None, 3, STAMP)],
                                   "id long, name string, size long, load_dttm timestamp")
    batch = spark.createDataFrame([("a", 5), ("a", 4), ("c", None), (None, 7)], "name string, size long")
    small = sorted((tuple(r) for r in up.upsert(target, batch, ["name"], ["size"], "id", 5_000_000).collect()), key=repr)
    plans = []
    monkeypatch.setattr(up, "stage", lambda df, name: plans.append(_plan(df)) or stage(df, name))
    large = up.upsert(target, batch, ["name"], ["size"], "id", 5_000_000, batch_rows=up.BROADCAST_ROW_LIMIT + 1)
    assert len(small) == 4 and sorted((tuple(r) for r in large.collect()), key=repr) == small
    assert [plan.count("Exchange hashpartitioning(name") for plan in plans] == [2]


def test_a_large_delta_finds_the_same_customers_without_moving_orders(spark, monkeypatch):
    craftsman, customer, product = _dimensions(spark)
    later = STAMP + dt.timedelta(days=9)
    customer = customer.withColumn("load_dttm", F.when(F.col("customer_id") == 2, F.lit(later)).otherwise(F.col("load_dttm")))
    # Customer 3 has a new order of a product that does not exist, and customer 1 a new one besides old ones.
    rows = [(1, 1, 1, 1, STAMP), (2, 1, 2, 1, later - dt.timedelta(days=1)), (3, 2, 1, 2, STAMP), (4, 9, 1, 3, later), (5, 1, 1, 3, STAMP)]
    fact = spark.createDataFrame([(o, p, k, c, D, None, "done", at) for o, p, k, c, at in rows], schemas.WAREHOUSE_SCHEMAS["f_order"])

    def changed():
        found = inc.changed_customers(fact, craftsman, customer, product, utc_micros(STAMP))
        return sorted(tuple(r) for r in found.select("customer_id", F.unix_micros("newest")).collect())

    small = changed()
    assert [c for c, _ in small] == [1, 2]
    monkeypatch.setattr(inc, "BROADCAST_ROW_LIMIT", 0)
    monkeypatch.setattr(inc, "star_join", None)
    assert changed() == small


@pytest.mark.parametrize("limit", [0, inc.BROADCAST_ROW_LIMIT])
def test_replaced_owners_keep_the_ids_of_their_months(spark, limit, monkeypatch):
    monkeypatch.setattr(inc, "BROADCAST_ROW_LIMIT", limit)
    months = [dt.date(2026, m, 1) for m in (1, 2, 3)]
    report = spark.createDataFrame(
        [(1, 7, months[0], "old"), (2, 7, months[1], "old"), (3, 8, months[0], "old"), (4, None, months[0], "old")],
        "id long, owner long, report_period date, value string")
    rows = spark.createDataFrame([(7, months[1], "new"), (7, months[2], "new")], "owner long, report_period date, value string")
    replaced = inc.replace_owners(report, rows, spark.createDataFrame([(7,)], "owner long"), "owner")
    assert sorted(tuple(r) for r in replaced.select("id", "report_period", "value").collect()) == [
        (2, months[1], "new"), (3, months[0], "old"), (4, months[0], "old"), (5, months[2], "new")]


def test_report_rows_are_numbered_without_being_sorted(spark, scratch, monkeypatch):
    craftsman, customer, product = _dimensions(spark)
    # Customer 2 has two rows, and customer 3 no birthday, so no report rows.
    customer = customer.union(customer.where("customer_id = 2")).withColumn(
        "customer_birthday", F.when(F.col("customer_id") != 3, F.col("customer_birthday")))
    rows = [(n, 1, 1, 1 + n % 3, dt.date(2026, 1 + n % 4, 1), None, "done", STAMP) for n in range(12)]
    tables = {"d_craftsman": craftsman, "d_customer": customer, "d_product": product,
              "f_order": spark.createDataFrame(rows, schemas.WAREHOUSE_SCHEMAS["f_order"])}
    for name, table in tables.items():
        write_table(table, f"{scratch}/{name}")
    staged = []
    monkeypatch.setattr(keys, "stage", lambda df, name: staged.append(df.columns) or stage(df, name))
    built = reporting.build_customer_report(spark, Warehouse.in_folder(scratch), f"{scratch}/out").report
    found = sorted((r["id"], r["customer_id"], r["report_period"]) for r in read_report(spark, built).collect())
    assert [i for i, _, _ in found] == list(range(1, 13))
    assert [c for _, c, _ in found] == [1] * 4 + [2] * 8 and [f[1:] for f in found] == sorted(f[1:] for f in found)
    assert staged and not any("customer_name" in columns for columns in staged)


def test_reports_are_compared_by_customer(spark, no_automatic_broadcast):
    def report(rows):
        frame = spark.createDataFrame(rows, "customer_id long, report_period date, customer_name string")
        others = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.REPORT if f.name not in frame.columns]
        return frame.select("*", *others)

    months = [dt.date(2026, m, 1) for m in (1, 2, 3)]
    left = report([(1, months[0], "Cy"), (1, months[1], "Cy"), (2, months[0], None), (3, None, "Di")])
    right = report([(1, months[0], "Cy"), (1, months[2], "Cy"), (2, months[0], "Bo"), (3, None, "Di")])
    found = inc.report_differences(left, right)
    assert "hashpartitioning(customer_id" in _plan(found) and not re.search(r"hashpartitioning\([^)]*report_period", _plan(found))
    rows = found.collect()
    assert {(r["customer_id"], r["report_period"], r["side"]) for r in rows} == {
        (1, months[1], "left_only"), (1, months[2], "right_only"), (2, months[0], "different"),
        (3, None, "left_only"), (3, None, "right_only")}
    assert len(rows) == 5 and [r["changed_columns"] for r in rows if r["side"] == "different"] == [["customer_name"]]
