"""Warehouse loads: feed edge cases on built feeds, and replay and restart on real data.

The feed rows in the first tests are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from atelier import schemas
from atelier.plans import load as ld
from atelier.plans import queries
from atelier.session import max_micros, utc_micros
from atelier.sources.schema_check import FeedSchemaError, require_declared_schemas
from atelier.sources.tables import Warehouse, create_empty_warehouse, empty_feeds

D = dt.date
T = utc_micros("2027-01-01 00:00:00")


def wide_row(order_id, *, customer_email="cy@x.test", customer_id=1, price="10.00", address="3 High St",
             status="done", completed=D(2026, 5, 3), craftsman_id=10):
    return (
        order_id, D(2026, 5, 1), completed, status,
        craftsman_id, "Ada", "1 Mill Lane", D(1970, 1, 1), "ada@x.test",
        100, "Horse", "Rocking horse", "toys", Decimal(price),
        customer_id, "Cy", address, D(1990, 3, 3), customer_email,
    )


def _load(spark, folder, feeds):
    empty = create_empty_warehouse(spark, f"{folder}/empty")
    return ld.load_warehouse(spark, feeds, empty, f"{folder}/out", T)


def _feeds(spark, wide_rows, **others):
    feeds = empty_feeds(spark).replace(craft_market_wide=spark.createDataFrame(wide_rows, schemas.CANONICAL))
    return feeds.replace(**{k: spark.createDataFrame(v, schemas.FEED_SCHEMAS[k]) for k, v in others.items()})


def test_repeats_collapse_and_people_match_by_natural_key(spark, scratch):
    rows = [wide_row(1), wide_row(1), wide_row(2, customer_id=99)]
    wh = _load(spark, scratch, _feeds(spark, rows))
    t = wh.tables(spark)
    assert t.d_customer.count() == 1
    assert t.d_craftsman.count() == 1
    assert t.f_order.count() == 1


def test_new_price_is_new_product_and_new_email_is_new_customer(spark, scratch):
    rows = [wide_row(1), wide_row(2, price="12.00", customer_email="CY@x.test")]
    wh = _load(spark, scratch, _feeds(spark, rows))
    t = wh.tables(spark)
    assert t.d_product.count() == 2
    assert t.d_customer.count() == 2
    assert t.f_order.count() == 2


def test_null_key_part_is_rejected_everywhere(spark, scratch):
    rows = [wide_row(1, customer_email=None), wide_row(2)]
    wh = _load(spark, scratch, _feeds(spark, rows))
    t = wh.tables(spark)
    assert t.d_customer.where(F.col("customer_email").isNull()).count() == 0
    assert t.f_order.count() == 1
    rejects = spark.read.parquet(f"{scratch}/out/canonical_rejects").collect()
    assert [r["reason"] for r in rejects] == ["customer_email"]


def test_feed_two_order_with_wrong_craftsman_is_dropped(spark, scratch):
    listing = [(10, "Ada", "1 Mill Lane", D(1970, 1, 1), "ada@x.test", 100, "Horse", "Rocking horse", "toys",
                Decimal("10.00"))]
    orders = [
        (5, D(2026, 5, 1), None, "created", 10, 100, 1, "Cy", "3 High St", D(1990, 3, 3), "cy@x.test"),
        (6, D(2026, 5, 2), None, "created", 11, 100, 1, "Cy", "3 High St", D(1990, 3, 3), "cy@x.test"),
    ]
    feeds = _feeds(spark, [], craft_market_masters_products=listing, craft_market_orders_customers=orders)
    wh = _load(spark, scratch, feeds)
    assert wh.read(spark, "f_order").count() == 1


def test_later_batch_updates_in_place_and_keeps_missing_rows(spark, scratch):
    first = _load(spark, f"{scratch}/a", _feeds(spark, [wide_row(1, status="delivery", completed=None),
                                                        wide_row(2, price="11.00")]))
    second = ld.load_warehouse(
        spark, _feeds(spark, [wide_row(1, status="done", address="9 New St")]), first, f"{scratch}/b",
        utc_micros("2027-01-02 00:00:00"),
    )
    t1, t2 = first.tables(spark), second.tables(spark)
    assert t2.f_order.count() == 2
    assert t2.d_customer.count() == 1
    assert t2.d_customer.first()["customer_address"] == "9 New St"
    assert t2.d_customer.first()["customer_id"] == t1.d_customer.first()["customer_id"]
    statuses = {r["order_id"]: r["order_status"] for r in t2.f_order.collect()}
    assert sorted(statuses.values()) == ["done", "done"]


def test_completion_date_back_to_null_is_stored(spark, scratch):
    first = _load(spark, f"{scratch}/a", _feeds(spark, [wide_row(1)]))
    second = ld.load_warehouse(spark, _feeds(spark, [wide_row(1, completed=None)]), first, f"{scratch}/b",
                               utc_micros("2027-01-02 00:00:00"))
    assert second.read(spark, "f_order").first()["order_completion_date"] is None


@pytest.mark.parametrize("change", ["another type", "missing in one file"])
def test_schema_drift_stops_the_load(spark, scratch, sf001, change):
    folder, altered = f"{scratch}/feeds", "craft_market_craftsmans"
    os.mkdir(folder)
    for table in schemas.FEED_TABLES:
        if table != altered:
            shutil.copyfile(f"{sf001}/{table}.parquet", f"{folder}/{table}.parquet")
    good = spark.read.parquet(f"{sf001}/{altered}.parquet")
    target = f"{folder}/{altered}.parquet"
    if change == "another type":
        good.withColumn("craftsman_birthday", F.col("craftsman_birthday").cast("string")).write.parquet(target)
    else:
        good.coalesce(1).write.parquet(target)
        require_declared_schemas(spark, folder)
        good.drop("craftsman_email").coalesce(1).write.mode("append").parquet(target)
    with pytest.raises(FeedSchemaError):
        require_declared_schemas(spark, folder)


def _view_rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_replay_changes_only_stamps(spark, sf001):
    once = queries.load_warehouse(spark, sf001)
    twice = queries.replay_load(spark, sf001)
    assert once.count() == twice.count()
    assert _view_rows(once, drop=("load_dttm",)) == _view_rows(twice, drop=("load_dttm",))


def test_restart_after_dimensions_equals_one_load(spark, sf001):
    once = queries.load_warehouse(spark, sf001)
    restarted = queries.restart_load_after_stop(spark, sf001)
    assert _view_rows(once) == _view_rows(restarted)


def test_load_keeps_every_fact_row_and_adds_batch_keys(spark, sf001):
    given = Warehouse.in_folder(sf001).read(spark, "f_order")
    loaded = queries.load_warehouse(spark, sf001)
    assert loaded.count() >= given.count()
    assert loaded.select("order_id").distinct().count() == loaded.count()
    assert loaded.join(given.select("order_id"), "order_id", "left_semi").count() == given.count()


def test_a_load_is_stamped_with_the_current_time(spark, scratch, sf001):
    before = time.time_ns() // 1000
    feeds = ld.read_checked_feeds(spark, sf001)
    loaded = ld.load_warehouse(spark, feeds, Warehouse.in_folder(sf001), f"{scratch}/now")
    assert before <= max_micros(loaded.read(spark, "f_order"), "load_dttm") <= time.time_ns() // 1000
