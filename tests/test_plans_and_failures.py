"""Plan shape checks, and the failures the report's column contract demands."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from atelier import schemas
from atelier.operators import incremental as inc
from atelier.operators import quality as qa
from atelier.operators import report as rep
from atelier.plans import queries
from atelier.session import utc_micros
from atelier.sources.tables import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_has_no_cartesian_product_or_python(spark, sf01):
    t = Warehouse.in_folder(sf01).tables(spark)
    plan = _plan(rep.report_rows(t.f_order, t.d_craftsman, t.d_customer, t.d_product))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_report_releases_its_cached_orders(spark, sf01):
    cache = spark._jsparkSession.sharedState().cacheManager()
    assert cache.isEmpty()
    t = Warehouse.in_folder(sf01).tables(spark)
    assert rep.report_rows(t.f_order, t.d_craftsman, t.d_customer, t.d_product).count() > 0
    assert cache.isEmpty()


def test_delta_filters_reach_the_parquet_scan(spark, sf01):
    customers = Warehouse.in_folder(sf01).read(spark, "d_customer")
    plan = _plan(inc.changed_ids(customers, "customer_id", utc_micros("2026-11-15 00:00:00")))
    assert "PushedFilters: [IsNotNull(load_dttm), GreaterThan(load_dttm" in plan
    assert "ReadSchema: struct<customer_id:bigint,load_dttm:timestamp>" in plan


def test_projection_is_pruned_at_the_scan(spark, sf01):
    plan = _plan(queries.lead_time_days(spark, sf01))
    assert "ReadSchema: struct<order_id:bigint,order_created_date:date,order_completion_date:date>" in plan


def test_metrics_shuffle_the_orders_once(spark):
    orders = spark.createDataFrame(
        [(1, "2026-01", 1, "toys", Decimal("5.00"), "done", 3)],
        "customer_id long, report_period string, craftsman_id long, product_type string, "
        "product_price decimal(15,2), order_status string, lead_time_days int",
    )
    for counted in (rep.monthly_metrics, rep.category_frequency, rep.craftsman_frequency):
        assert _plan(counted(orders)).count("Exchange ") == 1


def test_large_and_small_deltas_give_the_same_rows(spark, sf001, monkeypatch):
    small = sorted(queries.changed_orders(spark, sf001).collect())
    monkeypatch.setattr(inc, "BROADCAST_ROW_LIMIT", 0)
    monkeypatch.setattr(inc, "broadcast_if_small", lambda df, materialize=True: (df, False))
    assert small and sorted(queries.changed_orders(spark, sf001).collect()) == small


def test_integrity_report_names_planted_orphans(spark, scratch):
    wh = _tiny_warehouse(spark, scratch, "10.00", None)
    stamp = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up orders, each with one id that its dimension lacks.
    orphans = [(2, 1, 9, 1), (3, 9, 1, 1), (4, 1, 1, 9)]
    rows = [(*ids, dt.date(2026, 1, 1), None, "created", stamp) for ids in orphans]
    spark.createDataFrame(rows, schemas.WAREHOUSE_SCHEMAS["f_order"]).write.mode("append").parquet(wh.f_order)
    found = sorted(tuple(r) for r in qa.warehouse_integrity(wh.tables(spark)).collect())
    assert found == [(2, "craftsman", 9), (3, "product", 9), (4, "customer", 9)]


def _tiny_warehouse(spark, folder, price, completed):
    stamp = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up warehouse rows with extreme values.
    rows = {
        "d_craftsman": [(1, "Ada", "1 Lane", dt.date(1970, 1, 1), "ada@x.test", stamp)],
        "d_product": [(1, "Gold horse", "Solid #1", "toys", Decimal(price), stamp)],
        "d_customer": [(1, "Cy", "3 St", dt.date(1990, 1, 1), "cy@x.test", stamp)],
        "f_order": [(1, 1, 1, 1, dt.date(1900, 1, 1), completed, "done", stamp)],
    }
    for table, data in rows.items():
        spark.createDataFrame(data, schemas.WAREHOUSE_SCHEMAS[table]).write.parquet(f"{folder}/{table}")
    return Warehouse(**{t: f"{folder}/{t}" for t in rows})


@pytest.mark.parametrize(
    "price, completed",
    [("100000000.00", None), ("10.00", dt.date(2000, 1, 1))],
    ids=["average overflow", "median overflow"],
)
def test_overflow_fails_the_report(spark, scratch, price, completed):
    wh = _tiny_warehouse(spark, scratch, price, completed)
    t = wh.tables(spark)
    with pytest.raises((PySparkException, Py4JJavaError)):
        rep.report_rows(t.f_order, t.d_craftsman, t.d_customer, t.d_product).collect()
    rules = [r["rule"] for r in rep.column_contract_violations(t.f_order, t.d_craftsman, t.d_customer,
                                                               t.d_product).collect()]
    assert rules == (["average overflow"] if completed is None else ["median overflow"])
