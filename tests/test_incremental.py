"""Change detection and the incremental refresh on real data."""

from __future__ import annotations

from pyspark.sql import functions as F

from atelier.operators import incremental as inc
from atelier.operators import report as rep
from atelier.plans import load as ld
from atelier.plans import queries, reporting
from atelier.session import fresh_dir, max_micros, ts_lit, utc_micros
from atelier.sources.tables import Warehouse, append_load_log, read_log, read_report, reset_report_tables


def test_stamp_equal_to_watermark_is_not_newer(spark, sf001):
    t = Warehouse.in_folder(sf001).tables(spark)
    newest = max_micros(t.f_order, "load_dttm")
    delta = inc.changed_orders(t.f_order, t.d_craftsman, t.d_customer, t.d_product, newest)
    assert delta.where(F.col("order_newer")).count() == 0


def test_empty_delta_keeps_the_watermark(spark, sf001):
    t = Warehouse.in_folder(sf001).tables(spark)
    far = utc_micros("2100-01-01 00:00:00")
    delta = inc.changed_orders(t.f_order, t.d_craftsman, t.d_customer, t.d_product, far)
    assert delta.count() == 0
    assert inc.next_watermark(delta, far) == far


def test_changed_dimension_selects_all_its_orders(spark, sf001):
    t = Warehouse.in_folder(sf001).tables(spark)
    wm = utc_micros("2026-11-15 00:00:00")
    delta = inc.changed_orders(t.f_order, t.d_craftsman, t.d_customer, t.d_product, wm)
    star = rep.star_join(t.f_order, t.d_craftsman, t.d_customer, t.d_product)
    w = ts_lit(wm)
    brute = star.where(
        (F.col("order_load_dttm") > w) | (F.col("craftsman_load_dttm") > w) | (F.col("customer_load_dttm") > w)
        | (F.col("product_load_dttm") > w)
    )
    assert sorted(r[0] for r in delta.select("order_id").collect()) == sorted(
        r[0] for r in brute.select("order_id").collect()
    )


def test_history_is_a_semi_join_without_fan_out(spark, sf001):
    history = queries.customer_history(spark, sf001)
    assert history.count() == history.select("order_id").distinct().count()


def test_refresh_after_a_load_equals_a_rebuild(spark, sf001):
    out = fresh_dir(spark, "test_refresh")
    given = Warehouse.in_folder(sf001)
    r0 = reporting.build_customer_report(spark, given, f"{out}/r0").report
    reset_report_tables(spark, f"{out}/unused_report", f"{out}/log")
    newest = max(max_micros(given.read(spark, t), "load_dttm") for t in ("f_order", "d_customer", "d_product",
                                                                         "d_craftsman"))
    append_load_log(spark, f"{out}/log", newest)
    loaded = ld.load_warehouse(spark, ld.read_checked_feeds(spark, sf001), given, f"{out}/loaded",
                               utc_micros("2027-01-01 00:00:00"))
    done = reporting.refresh_customer_report(spark, loaded, r0, f"{out}/log", f"{out}/r1")
    refreshed = read_report(spark, done.report)
    rebuilt = read_report(spark, reporting.build_customer_report(spark, loaded, f"{out}/rebuild").report)
    assert inc.report_differences(refreshed, rebuilt).count() == 0

    before = read_report(spark, r0)
    changed = inc.change_set(
        inc.changed_orders(*[loaded.read(spark, t) for t in ("f_order", "d_craftsman", "d_customer", "d_product")],
                           newest)
    )
    untouched = before.join(changed, "customer_id", "left_anti")
    assert untouched.join(refreshed, list(before.columns), "left_anti").count() == 0
    pairs = refreshed.groupBy("customer_id", "report_period").count().where("count > 1")
    assert pairs.count() == 0
    assert refreshed.select("id").distinct().count() == refreshed.count()
    assert read_log(spark, f"{out}/log").count() == 2


def test_watermark_reads_floor_from_an_empty_log(spark):
    out = fresh_dir(spark, "test_floor")
    reset_report_tables(spark, f"{out}/r", f"{out}/log")
    assert inc.read_watermark(read_log(spark, f"{out}/log")) == utc_micros("1900-01-01 00:00:00")
