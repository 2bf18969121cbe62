"""A nine-order, two-batch warehouse with hand-computed report rows.

The warehouse rows are made up for the test.  They cover half-cent rounding of
income and average, a median of 2.5 rounding to 2, category and craftsman ties,
same-day and inverted completion dates, NULL and unknown statuses, an updated
order, an existing customer's new month and a new customer.  Batch 2 is applied
by the incremental refresh, which must equal a full rebuild.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from atelier import schemas
from atelier.plans import reporting
from atelier.sources.tables import Warehouse, read_log, read_report, reset_report_tables

D = dt.date
UTC = dt.timezone.utc
T1 = dt.datetime(2024, 3, 1, 10, 0, tzinfo=UTC)
T2 = dt.datetime(2024, 3, 2, 10, 0, tzinfo=UTC)

CRAFTSMEN = [
    (10, "Ada Woodhouse", "1 Mill Lane", D(1970, 1, 1), "ada@example.test"),
    (20, "Bo Potter", "2 Kiln Road", D(1980, 2, 2), "bo@example.test"),
]
CUSTOMERS = [
    (1, "Cy Buyer", "3 High Street", D(1990, 3, 3), "cy@example.test"),
    (2, "Di Shopper", "4 Low Street", D(1991, 4, 4), "di@example.test"),
    (3, "Ed Client", "5 Mid Street", D(1992, 5, 5), "ed@example.test"),
]
PRODUCTS = [
    (100, "Wooden horse", "Rocking horse #100", "toys", Decimal("10.00")),
    (101, "Glass vase", "Blown vase #101", "decor", Decimal("20.05")),
    (102, "Cloth doll", "Rag doll #102", "toys", Decimal("5.00")),
]
# order, customer, craftsman, product, created, completed, status
BATCH1 = [
    (1, 1, 10, 100, D(2024, 1, 5), D(2024, 1, 7), "done"),
    (2, 1, 20, 101, D(2024, 1, 10), D(2024, 1, 13), "done"),
    (3, 1, 20, 102, D(2024, 2, 1), D(2024, 2, 1), "done"),
    (4, 1, 20, 100, D(2024, 2, 10), None, "in progress"),
    (5, 1, 10, 101, D(2024, 2, 20), None, "delivery"),
    (6, 2, 20, 100, D(2024, 1, 15), D(2024, 1, 14), None),
    (7, 2, 10, 102, D(2024, 1, 31), None, "cancelled"),
]
BATCH2 = [
    (4, 1, 20, 100, D(2024, 2, 10), D(2024, 2, 14), "done"),
    (8, 1, 10, 102, D(2024, 3, 1), None, "created"),
    (9, 3, 20, 101, D(2024, 3, 1), None, "created"),
]

# customer, month, ltv, income, orders, avg, median, category, craftsman, created, in progress, delivery,
# done, not done
AFTER_BATCH1 = [
    (1, D(2024, 1, 1), "65.10", "3.01", 2, "15.03", 2, "decor", 20, 0, 0, 0, 2, 0),
    (1, D(2024, 2, 1), "65.10", "3.51", 3, "11.68", None, "toys", 20, 0, 1, 1, 1, 2),
    (2, D(2024, 1, 1), "15.00", "1.50", 2, "7.50", None, "toys", 10, 0, 0, 0, 0, 1),
]
AFTER_BATCH2 = [
    (1, D(2024, 1, 1), "70.10", "3.01", 2, "15.03", 2, "decor", 10, 0, 0, 0, 2, 0),
    (1, D(2024, 2, 1), "70.10", "3.51", 3, "11.68", 4, "toys", 10, 0, 0, 1, 2, 1),
    (1, D(2024, 3, 1), "70.10", "0.50", 1, "5.00", None, "toys", 10, 1, 0, 0, 0, 1),
    (2, D(2024, 1, 1), "15.00", "1.50", 2, "7.50", None, "toys", 10, 0, 0, 0, 0, 1),
    (3, D(2024, 3, 1), "20.05", "2.01", 1, "20.05", None, "decor", 20, 1, 0, 0, 0, 1),
]
CHECKED = [
    "customer_id", "report_period", "customer_ltv", "platform_income_month", "count_month_orders",
    "avg_month_price_order", "median_month_order_lead_time_days", "top_month_product_category",
    "top_craftsman_id", "count_month_order_created", "count_month_order_in_progress",
    "count_month_order_delivery", "count_month_order_done", "count_month_order_not_done",
]


def _write(spark, rows, table, path, stamp):
    schema = schemas.WAREHOUSE_SCHEMAS[table]
    frame = spark.createDataFrame([(*r, stamp) for r in rows], schema)
    frame.write.parquet(path)
    return path


def _fact_rows(orders, stamp):
    return [(o, p, k, c, created, done, status, stamp) for (o, c, k, p, created, done, status) in orders]


def _warehouse(spark, folder, orders):
    paths = {
        "d_craftsman": _write(spark, CRAFTSMEN, "d_craftsman", f"{folder}/d_craftsman", T1),
        "d_product": _write(spark, PRODUCTS, "d_product", f"{folder}/d_product", T1),
        "d_customer": _write(spark, CUSTOMERS, "d_customer", f"{folder}/d_customer", T1),
    }
    fact = spark.createDataFrame(orders, schemas.WAREHOUSE_SCHEMAS["f_order"])
    fact.write.parquet(f"{folder}/f_order")
    return Warehouse(f_order=f"{folder}/f_order", **paths)


def _report_values(df):
    out = []
    for r in df.orderBy("customer_id", "report_period").collect():
        out.append(
            tuple(
                str(r[c]) if isinstance(r[c], Decimal) else r[c]
                for c in CHECKED
            )
        )
    return out


def _batch2_fact():
    updated = {o[0]: o for o in BATCH2}
    rows = []
    for order in BATCH1:
        if order[0] in updated:
            rows.extend(_fact_rows([updated[order[0]]], T2))
        else:
            rows.extend(_fact_rows([order], T1))
    rows.extend(_fact_rows([o for o in BATCH2 if o[0] not in {b[0] for b in BATCH1}], T2))
    return rows


def test_first_run_builds_batch_one(spark, scratch):
    wh = _warehouse(spark, f"{scratch}/b1", _fact_rows(BATCH1, T1))
    reset_report_tables(spark, f"{scratch}/r_empty", f"{scratch}/log")
    reporting.refresh_customer_report(spark, wh, f"{scratch}/r_empty", f"{scratch}/log", f"{scratch}/r1")
    report = read_report(spark, f"{scratch}/r1")
    assert _report_values(report) == AFTER_BATCH1
    log = read_log(spark, f"{scratch}/log").collect()
    assert len(log) == 1 and log[0]["id"] == 1


def test_refresh_applies_batch_two_like_a_rebuild(spark, scratch):
    wh1 = _warehouse(spark, f"{scratch}/b1", _fact_rows(BATCH1, T1))
    reset_report_tables(spark, f"{scratch}/r_empty", f"{scratch}/log")
    reporting.refresh_customer_report(spark, wh1, f"{scratch}/r_empty", f"{scratch}/log", f"{scratch}/r1")
    r1 = read_report(spark, f"{scratch}/r1")
    ids_before = {(r["customer_id"], r["report_period"]): r["id"] for r in r1.collect()}

    fact2 = spark.createDataFrame(_batch2_fact(), schemas.WAREHOUSE_SCHEMAS["f_order"])
    fact2.write.parquet(f"{scratch}/b2_fact")
    wh2 = wh1.replace(f_order=f"{scratch}/b2_fact")
    done = reporting.refresh_customer_report(spark, wh2, f"{scratch}/r1", f"{scratch}/log", f"{scratch}/r2")
    r2 = read_report(spark, f"{scratch}/r2")
    assert _report_values(r2) == AFTER_BATCH2

    after = {(r["customer_id"], r["report_period"]): r["id"] for r in r2.collect()}
    for pair, old_id in ids_before.items():
        assert after[pair] == old_id
    assert len(set(after.values())) == len(after)
    assert min(v for k, v in after.items() if k not in ids_before) > max(ids_before.values())

    rebuilt = read_report(spark, reporting.build_customer_report(spark, wh2, f"{scratch}/rebuild").report)
    assert _report_values(rebuilt) == AFTER_BATCH2
    assert done.next_watermark > done.watermark
    assert read_log(spark, f"{scratch}/log").count() == 2


def test_refresh_without_changes_keeps_report_and_watermark(spark, scratch):
    wh = _warehouse(spark, f"{scratch}/b1", _fact_rows(BATCH1, T1))
    reset_report_tables(spark, f"{scratch}/r_empty", f"{scratch}/log")
    first = reporting.refresh_customer_report(spark, wh, f"{scratch}/r_empty", f"{scratch}/log", f"{scratch}/r1")
    second = reporting.refresh_customer_report(spark, wh, f"{scratch}/r1", f"{scratch}/log", f"{scratch}/r2")
    assert second.next_watermark == first.next_watermark == second.watermark
    before = read_report(spark, f"{scratch}/r1")
    after = read_report(spark, f"{scratch}/r2")
    assert sorted(map(tuple, before.collect())) == sorted(map(tuple, after.collect()))
    stamps = read_log(spark, f"{scratch}/log").select(F.unix_micros("load_dttm")).collect()
    assert len(stamps) == 2 and stamps[0][0] == stamps[1][0]
