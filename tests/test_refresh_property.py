"""Property test: an incremental refresh equals a full rebuild on random warehouses.

Warehouses are made up for the test: a few customers, craftsmen and products, and
orders with random dates, statuses and prices.  Some rows (orders and dimension
rows) are stamped after the watermark; the prior report is built from the rows
stamped before it, then refreshed against everything.
"""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from atelier import schemas
from atelier.operators import incremental as inc
from atelier.plans import reporting
from atelier.session import checkpoint_root
from atelier.sources.tables import Warehouse, append_load_log, read_report, reset_report_tables

UTC = dt.timezone.utc
EARLY = dt.datetime(2026, 1, 1, tzinfo=UTC)
LATE = dt.datetime(2026, 3, 1, tzinfo=UTC)
WATERMARK_MICROS = int(dt.datetime(2026, 2, 1, tzinfo=UTC).timestamp()) * 1_000_000
STATUSES = ["created", "in progress", "delivery", "done", "cancelled", None]
TYPES = ["toys", "decor", None]

order = st.tuples(
    st.integers(1, 4),                       # customer
    st.integers(1, 3),                       # craftsman
    st.integers(1, 4),                       # product
    st.integers(0, 120),                     # created, days after 2025-10-01
    st.one_of(st.none(), st.integers(-3, 30)),  # completion offset in days
    st.sampled_from(STATUSES),
    st.booleans(),                           # stamped after the watermark
)
warehouse = st.tuples(
    st.lists(order, min_size=1, max_size=30),
    st.lists(st.booleans(), min_size=4, max_size=4),  # customer rows restamped late
    st.lists(st.booleans(), min_size=4, max_size=4),  # product rows restamped late
    st.lists(st.sampled_from(TYPES), min_size=4, max_size=4),
    st.lists(st.integers(100, 99_999), min_size=4, max_size=4),
)


def _write(spark, folder, orders, late_customers, late_products, types, cents, late_only_fact):
    base = dt.date(2025, 10, 1)

    # In the earlier state the rows restamped later still hold their old values.
    def address(i):
        return "Old Street" if late_only_fact and late_customers[i - 1] else f"{i} Street"

    def kind(i):
        return "old type" if late_only_fact and late_products[i - 1] else types[i - 1]

    customers = [
        (i, f"Customer {i}", address(i), dt.date(1990, 1, i), f"c{i}@x.test", LATE if late_customers[i - 1] else EARLY)
        for i in range(1, 5)
    ]
    craftsmen = [(i, f"Maker {i}", f"{i} Lane", dt.date(1980, 1, i), f"m{i}@x.test", EARLY) for i in range(1, 4)]
    products = [
        (i, f"Item {i}", f"Item #{i}", kind(i), Decimal(cents[i - 1]) / 100, LATE if late_products[i - 1] else EARLY)
        for i in range(1, 5)
    ]
    facts = []
    for n, (c, k, p, created, done, status, late) in enumerate(orders, start=1):
        if late_only_fact and late:
            continue
        created_day = base + dt.timedelta(days=created)
        done_day = None if done is None else created_day + dt.timedelta(days=done)
        facts.append((n, p, k, c, created_day, done_day, status, LATE if late else EARLY))
    for table, rows in (("d_customer", customers), ("d_craftsman", craftsmen), ("d_product", products),
                        ("f_order", facts)):
        spark.createDataFrame(rows, schemas.WAREHOUSE_SCHEMAS[table]).write.parquet(f"{folder}/{table}")
    return Warehouse(**{t: f"{folder}/{t}" for t in schemas.WAREHOUSE_TABLES})


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(case=warehouse)
def test_refresh_equals_rebuild(spark, case):
    orders, late_customers, late_products, types, cents = case
    folder = f"{checkpoint_root(spark).rstrip('/')}/refresh-property-{uuid.uuid4().hex[:8]}"
    # The earlier state: late fact rows not yet loaded, late dimension rows with old values.
    before = _write(spark, f"{folder}/before", orders, late_customers, late_products, types, cents, True)
    now = _write(spark, f"{folder}/now", orders, late_customers, late_products, types, cents, False)
    prior = reporting.build_customer_report(spark, before, f"{folder}/prior").report
    reset_report_tables(spark, f"{folder}/unused", f"{folder}/log")
    append_load_log(spark, f"{folder}/log", WATERMARK_MICROS)
    done = reporting.refresh_customer_report(spark, now, prior, f"{folder}/log", f"{folder}/refreshed")
    refreshed = read_report(spark, done.report)
    rebuilt = read_report(spark, reporting.build_customer_report(spark, now, f"{folder}/rebuilt").report)
    assert inc.report_differences(refreshed, rebuilt).count() == 0
    assert refreshed.select("id").distinct().count() == refreshed.count()
    old = read_report(spark, prior).select("customer_id", "report_period", F.col("id").alias("old_id"))
    assert refreshed.join(old, ["customer_id", "report_period"]).where(F.col("id") != F.col("old_id")).count() == 0
