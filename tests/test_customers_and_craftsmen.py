"""Similar craftsmen, next month's buyers, merged customers and feed outcomes on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from atelier import schemas
from atelier.operators.affinity import similar_craftsmen
from atelier.operators.audience import customer_retention, next_month_buyers
from atelier.operators.identity import merge_customers, surviving_customers
from atelier.operators.reconcile import feed_reconciliation
from atelier.plans import load as ld
from atelier.plans import queries as q
from atelier.plans import reporting
from atelier.session import ts_lit, utc_micros
from atelier.sources.tables import (
    Warehouse,
    append_load_log,
    empty_feeds,
    read_feeds,
    read_log,
    reset_report_tables,
)
from tests.helpers import spark_rows

D = dt.date


@pytest.mark.parametrize("many", [200, 4, 0])
def test_similar_craftsmen_equal_all_pairs_compared(spark, many):
    """Also with customers who ordered from everybody, and craftsmen with the same customers."""
    rng = random.Random(3)
    bought = {(a, c) for a in range(60) for c in rng.sample(range(40), rng.randint(1, 6))}
    bought |= {(a, c) for a in range(60) for c in (100, 101) if a % 3 != c % 3} | {(a, 100) for a in range(60, 90)}
    bought |= {(500, 900)}  # shares no customer
    sets: dict[int, set] = {}
    for a, c in bought:
        sets.setdefault(a, set()).add(c)
    expected = {}
    for a, mine in sets.items():
        shares = [(-Fraction(len(mine & s), len(mine | s)), b, len(mine & s)) for b, s in sets.items() if b != a]
        for place, (share, b, n) in enumerate(sorted(x for x in shares if x[2])[:10], 1):
            expected[a, place] = (b, n, float(-share))
    rows = spark.createDataFrame(sorted(bought) * 2, "craftsman_id long, customer_id long")
    got = {(r[0], r[1]): tuple(r)[2:] for r in similar_craftsmen(rows, many=many).collect()}
    assert got == expected
    assert (500, 1) not in got


def test_similar_craftsmen_are_found_without_listing_pairs(spark):
    """Joining craftsmen through their customers would write a row for every pair and customer."""
    rows = spark.createDataFrame([(a, c) for a in range(30) for c in range(a % 4 + 1)], "craftsman_id long, customer_id long")
    found = similar_craftsmen(rows, many=4)
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 300


def test_retention_has_a_row_for_months_without_orders(spark):
    rows = [(1, D(2026, 1, 1), Decimal(10)), (1, D(2026, 4, 1), Decimal(5)), (2, D(2026, 1, 1), None),
            (2, D(2026, 1, 1), Decimal(1)), (3, D(2026, 3, 1), None)]
    orders = spark.createDataFrame(rows, "customer_id long, report_period date, product_price decimal(15,2)")
    got = sorted(tuple(r) for r in customer_retention(orders).collect())
    money = Decimal
    assert got == [
        (D(2026, 1, 1), 0, 2, 2, money("11.00"), money("5.50")),
        (D(2026, 1, 1), 1, 2, 0, money("0.00"), money("5.50")),
        (D(2026, 1, 1), 2, 2, 0, money("0.00"), money("5.50")),
        (D(2026, 1, 1), 3, 2, 1, money("5.00"), money("8.00")),
        (D(2026, 3, 1), 0, 1, 1, money("0.00"), money("0.00")),
        (D(2026, 3, 1), 1, 1, 0, money("0.00"), money("0.00")),
    ]


def test_buyers_score_above_others_and_later_orders_change_nothing(spark, sf01):
    target = D(2026, 11, 1)
    orders = q.order_detail(spark, sf01).select("customer_id", "report_period")
    scores = {r["customer_id"]: r["score"] for r in next_month_buyers(orders, [target]).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    bought = {r[0] for r in orders.where(F.col("report_period") == target).distinct().collect()}
    yes = [s for c, s in scores.items() if c in bought]
    no = [s for c, s in scores.items() if c not in bought]
    right = sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))
    assert right >= 0.70

    later = orders.where(F.col("report_period") >= target)
    fewer = orders.where(F.col("report_period") < target)
    more = orders.unionByName(later.withColumn("customer_id", F.col("customer_id") + 1)).repartition(5)
    for changed in (fewer, more):
        assert {r["customer_id"]: r["score"] for r in next_month_buyers(changed, [target]).collect()} == scores


OLD = dt.datetime(2026, 1, 1)


def _customers(spark, rows):
    return spark.createDataFrame([(i, n, "High St", D(1990, 1, 1), e, OLD) for i, n, e in rows],
                                 schemas.WAREHOUSE_SCHEMAS["d_customer"])


def test_one_person_under_several_emails_survives_once_with_all_orders(spark):
    customers = _customers(spark, [
        (1, "Ann", "Ann@x.test"), (2, "Annie", "ann@x.test"), (3, "Anna", " ann@x.test"), (4, "Bo", None), (5, "Cy", None),
        (6, "Di", " "), (7, "Ed", ""), (8, "Flo", "flo@x.test"), (9, "Gus", "gus@x.test"), (10, "Gus", "gus@x.test"),
        (11, None, "gus@x.test"),
    ])
    fact = spark.createDataFrame(
        [(i, 4, 9, c, D(2026, 5, 1), None, "created", OLD) for i, c in enumerate((1, 2, 3, 4, 8, 10, 11, 10))],
        schemas.WAREHOUSE_SCHEMAS["f_order"],
    )
    survivors = surviving_customers(customers)
    assert {tuple(r) for r in survivors.collect()} == {(1, 2, 3), (2, 2, 3), (3, 2, 3), (9, 9, 3), (10, 9, 3), (11, 9, 3)}
    kept, orders = merge_customers(customers, fact, survivors, ts_lit("2027-01-01 00:00:00"))
    assert sorted(r["customer_id"] for r in kept.collect()) == [2, 4, 5, 6, 7, 8, 9]
    moved = {r["order_id"]: (r["customer_id"], r["load_dttm"] > OLD) for r in orders.collect()}
    assert moved == {0: (2, True), 1: (2, False), 2: (2, True), 3: (4, False), 4: (8, False), 5: (9, True),
                     6: (9, True), 7: (9, True)}
    assert surviving_customers(kept).count() == 0


def test_merged_report_counts_every_order_once(spark, sf001):
    merged = q.merge_duplicate_customers(spark, sf001)
    assert merged.where("merged_records > 1").count() > 0
    loaded = q.load_warehouse(spark, sf001)
    orders = merged.agg(F.sum("count_month_orders")).first()[0]
    assert loaded.where("order_created_date is not null").count() >= orders > 0.9 * loaded.count()


def test_each_order_row_has_one_outcome(spark):
    def wide(order_id, completed, email="cy@x.test"):
        return (order_id, D(2026, 5, 1), completed, "done", 10, "Ada", "1 Mill Lane", None, "ada@x.test",
                100, "Horse", "Rocking horse", "toys", Decimal(10), 1, "Cy", None, None, email)

    early, late = D(2026, 5, 3), D(2026, 5, 9)
    rows = [wide(1, early), wide(2, late), wide(2, late), wide(3, late, email=None)]
    external = [(7, D(2026, 5, 1), late, "done", 3, "Ada", None, None, "ada@x.test", 5, "Horse", "Rocking horse",
                 "toys", Decimal(10), customer) for customer in (1, 2)]
    feeds = empty_feeds(spark).replace(
        craft_market_wide=spark.createDataFrame(rows, schemas.CANONICAL),
        craft_products_orders=spark.createDataFrame(external, schemas.FEED_SCHEMAS["craft_products_orders"]),
        external_customers=spark.createDataFrame(
            [(1, "Cy", a, None, "cy@x.test") for a in ("old", "new")], schemas.FEED_SCHEMAS["external_customers"]),
    )
    assert {tuple(r) for r in feed_reconciliation(feeds).collect()} == {
        ("source1", "superseded", 1, 1), ("source1", "loaded", 2, 1), ("source1", "rejected", 1, 0),
        ("source4", "loaded", 1, 1), ("source4", "orphan", 1, 0)}


def test_refreshed_craftsman_report_equals_a_rebuild_and_keeps_ids(spark, sf001, scratch):
    given = Warehouse.in_folder(sf001)
    before = reporting.build_craftsman_report(spark, given, f"{scratch}/r0")
    reset_report_tables(spark, f"{scratch}/unused", f"{scratch}/log")
    append_load_log(spark, f"{scratch}/log", utc_micros("2026-12-01 12:00:00"))
    feeds = read_feeds(spark, sf001)
    few = feeds.with_orders(F.col("order_created_date") == F.lit("2026-12-20").cast("date"))
    loaded = ld.load_warehouse(spark, few, given, f"{scratch}/loaded", utc_micros("2027-01-01 00:00:00"))
    after = reporting.refresh_craftsman_report(spark, loaded, f"{scratch}/r0", f"{scratch}/log", f"{scratch}/r1")
    rebuilt = reporting.build_craftsman_report(spark, loaded, f"{scratch}/full")
    assert spark_rows(after.drop("id")) == spark_rows(rebuilt.drop("id"))
    ids = {(r["craftsman_id"], r["report_period"]): r["id"] for r in after.collect()}
    old = {(r["craftsman_id"], r["report_period"]): r["id"] for r in before.collect()}
    assert {k: ids[k] for k in old} == old and len(set(ids.values())) == len(ids)
    assert read_log(spark, f"{scratch}/log").count() == 2
