"""Named queries: each runs one job over a data folder and returns its result.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the eight raw
feeds and the four warehouse tables.  Jobs that write tables write them under a
fresh folder in the session's shared checkpoint location and return what they
wrote, read back.  Parameters such as the batch time or the watermark have
defaults and can be passed as keywords.
"""

from __future__ import annotations

import datetime
import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier import schemas
from atelier.operators import affinity, audience, history, income, reconcile, workload
from atelier.operators import consolidate as cons
from atelier.operators import identity as ident
from atelier.operators import incremental as inc
from atelier.operators import learn
from atelier.operators import quality as qa
from atelier.operators import report as rep
from atelier.operators import sketches as sk
from atelier.operators.upsert import new_key_ids, pick_winners
from atelier.plans import load as ld
from atelier.plans import reporting
from atelier.session import fresh_dir, max_micros, stage, ts_lit, utc_micros
from atelier.sources import feeds as fd
from atelier.sources import schema_check
from atelier.sources.tables import (
    Warehouse,
    create_empty_warehouse,
    read_feeds,
    read_log,
    read_report,
    reset_report_tables,
    write_table,
)

BATCH_TIME = ld.BATCH_TIME
REPLAY_TIME = "2027-01-02 00:00:00"
DEFAULT_WATERMARK = "2026-11-15 00:00:00"


def _frames(spark: SparkSession, data_dir: str):
    return Warehouse.in_folder(data_dir).tables(spark)


def _report_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _frames(spark, data_dir)
    return rep.reportable_orders(t.f_order, t.d_craftsman, t.d_customer, t.d_product, complete_only=True)


def _loadable_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return cons.loadable(cons.union_sources(read_feeds(spark, data_dir)))


# ---------------------------------------------------------------- star schema views


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact with every attribute and load stamp of its three dimensions."""
    t = _frames(spark, data_dir)
    return rep.star_join(t.f_order, t.d_craftsman, t.d_customer, t.d_product)


def order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reportable row per order with the attributes the report needs."""
    t = _frames(spark, data_dir)
    return rep.order_detail(t.f_order, t.d_craftsman, t.d_customer, t.d_product)


def lead_time_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's lead time in whole days, NULL unless completed strictly after creation."""
    fact = _frames(spark, data_dir).f_order
    return fact.select("order_id", rep.C.lead_time_days("order_created_date", "order_completion_date")
                       .alias("lead_time_days"))


# ---------------------------------------------------------------- the report


def customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly customer report built from the star schema (written, then read back)."""
    out = reporting.build_customer_report(spark, Warehouse.in_folder(data_dir), fresh_dir(spark, "customer_report"))
    return read_report(spark, out.report)


def report_column_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows that break the column contract, one row per broken rule (written)."""
    out = fresh_dir(spark, "report_column_contract")
    candidates = reporting.report_candidates_all(_frames(spark, data_dir))
    return write_table(rep.contract_rules(candidates), f"{out}/report_quarantine")


def _monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.monthly_metrics(_report_orders(spark, data_dir))


def customer_month_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and month: income, orders, average price, median lead time, status counts."""
    t = _frames(spark, data_dir)
    monthly = rep.with_customer_attributes(_monthly(spark, data_dir), rep.complete_customers(t.d_customer))
    median = F.bround("median_raw", 0)
    return monthly.select(
        "customer_id", *rep.CUSTOMER_ATTRS,
        rep.C.platform_income("month_spend").cast("decimal(15,2)").alias("platform_income_month"),
        "count_month_orders",
        rep.C.exact_average("month_spend", "count_month_orders").cast("decimal(10,2)").alias("avg_month_price_order"),
        rep.C.fail_when(median > rep.C.SMALLINT_MAX, "median lead time does not fit smallint", median)
        .cast("smallint").alias("median_month_order_lead_time_days"),
        *rep.STATUS_COUNT_COLUMNS,
        "report_period",
    )


def customer_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime value per customer: the price sum of all orders, every month and status."""
    return _report_orders(spark, data_dir).groupBy("customer_id").agg(
        F.sum("product_price").cast("decimal(15,2)").alias("customer_ltv"), F.count(F.lit(1)).alias("order_count")
    )


def platform_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """The platform's ten percent of each customer's monthly spend, rounded once to cents."""
    return _monthly(spark, data_dir).select(
        "customer_id", "report_period",
        F.col("month_spend").cast("decimal(15,2)").alias("month_spend"),
        rep.C.platform_income("month_spend").cast("decimal(15,2)").alias("platform_income_month"),
    )


def avg_order_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean order price per customer and month, rounded half up from the exact quotient."""
    return _monthly(spark, data_dir).select(
        "customer_id", "report_period",
        rep.C.exact_average("month_spend", "count_month_orders").cast("decimal(10,2)").alias("avg_month_price_order"),
    )


def median_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median lead time per customer and month, rounded half to even."""
    return _monthly(spark, data_dir).select(
        "customer_id", "report_period",
        rep.C.fail_when(F.bround("median_raw", 0) > rep.C.SMALLINT_MAX, "median lead time does not fit smallint",
                        F.bround("median_raw", 0)).cast("smallint").alias("median_month_order_lead_time_days"),
        "lead_time_orders",
    )


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per customer and month by exact current status, plus those not done."""
    return _monthly(spark, data_dir).select("customer_id", "report_period", *rep.STATUS_COUNT_COLUMNS)


def category_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per customer, month and product type (NULL type is a group)."""
    return rep.category_frequency(_report_orders(spark, data_dir))


def craftsman_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per customer and craftsman over all time."""
    return rep.craftsman_frequency(_report_orders(spark, data_dir))


def top_category_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's most ordered category per month; ties to the smallest, NULL last."""
    return rep.top_category(rep.category_frequency(_report_orders(spark, data_dir)))


def top_craftsman_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's most used craftsman over all time; ties to the smallest id."""
    return rep.top_craftsman(rep.craftsman_frequency(_report_orders(spark, data_dir)))


def craftsman_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per craftsman and month: earnings split, orders, customers, lead time, favourite category."""
    t = _frames(spark, data_dir)
    return rep.craftsman_report(t.f_order, t.d_craftsman, t.d_customer, t.d_product)


# ---------------------------------------------------------------- change detection


def _delta(spark: SparkSession, data_dir: str, watermark: str) -> DataFrame:
    t = _frames(spark, data_dir)
    return inc.changed_orders(t.f_order, t.d_craftsman, t.d_customer, t.d_product, utc_micros(watermark))


def changed_orders(spark: SparkSession, data_dir: str, watermark: str = DEFAULT_WATERMARK) -> DataFrame:
    """Orders whose fact row or any dimension row was written after the watermark."""
    return _delta(spark, data_dir, watermark).select(
        "order_id", "customer_id", "order_newer", "craftsman_newer", "customer_newer", "product_newer"
    )


def change_set(spark: SparkSession, data_dir: str, watermark: str = DEFAULT_WATERMARK) -> DataFrame:
    """Customers to recompute after the watermark, with their count of changed orders."""
    return inc.change_set(_delta(spark, data_dir, watermark))


def customer_history(spark: SparkSession, data_dir: str, watermark: str = DEFAULT_WATERMARK) -> DataFrame:
    """The full order history of every change-set customer."""
    detail = order_detail(spark, data_dir)
    return inc.customer_history(detail, change_set(spark, data_dir, watermark)).select(
        "order_id", "customer_id", "report_period"
    )


def recompute_changed_customers(spark: SparkSession, data_dir: str,
                                watermark: str = DEFAULT_WATERMARK) -> DataFrame:
    """Report rows of the change-set customers only, recomputed from their full history."""
    t = _frames(spark, data_dir)
    changed = change_set(spark, data_dir, watermark).select("customer_id")
    history = t.f_order.join(changed, "customer_id", "left_semi")
    return rep.report_rows(history, t.d_craftsman, t.d_customer, t.d_product)


def advance_watermark(spark: SparkSession, data_dir: str, watermark: str = DEFAULT_WATERMARK) -> DataFrame:
    """The next watermark: the newest of the delta's four stamps, or the old one if empty."""
    newest = F.max(F.greatest(*[F.col(s) for s in inc.STAMPS]))
    return _delta(spark, data_dir, watermark).agg(
        F.greatest(F.coalesce(newest, ts_lit(watermark)), ts_lit(watermark)).alias("next_watermark")
    )


def late_order_months(spark: SparkSession, data_dir: str, watermark: str = DEFAULT_WATERMARK) -> DataFrame:
    """Where late-arriving orders land: stamped after the watermark, created in earlier months."""
    return qa.late_order_months(_frames(spark, data_dir).f_order, utc_micros(watermark))


def first_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset the report and log, refresh once (building everything) and return the log."""
    out = fresh_dir(spark, "first_report_run")
    reset_report_tables(spark, f"{out}/report_empty", f"{out}/load_log")
    reporting.refresh_customer_report(
        spark, Warehouse.in_folder(data_dir), f"{out}/report_empty", f"{out}/load_log", f"{out}/customer_report"
    )
    return read_log(spark, f"{out}/load_log")


# ---------------------------------------------------------------- feeds and consolidation


def source_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed 1 as canonical order records."""
    return fd.source_wide(read_feeds(spark, data_dir).craft_market_wide)


def source_catalog_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed 2: orders joined to craftsman-product listings."""
    f = read_feeds(spark, data_dir)
    return fd.source_catalog_orders(f.craft_market_orders_customers, f.craft_market_masters_products)


def source_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed 3: orders joined to their craftsman and customer lookups."""
    f = read_feeds(spark, data_dir)
    return fd.source_normalized(f.craft_market_orders, f.craft_market_craftsmans, f.craft_market_customers)


def source_external(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed 4: external orders joined to the external customer list."""
    f = read_feeds(spark, data_dir)
    return fd.source_external(f.craft_products_orders, f.external_customers)


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four feeds consolidated, exact repeats removed."""
    return cons.union_sources(read_feeds(spark, data_dir))


def canonical_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidated records missing a natural-key part, with the reason (written to quarantine)."""
    out = fresh_dir(spark, "canonical_rejects")
    return write_table(cons.canonical_rejects(union_sources(spark, data_dir)), f"{out}/canonical_rejects")


def feed_join_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed order rows lost for a missing partner row (written to quarantine)."""
    out = fresh_dir(spark, "feed_join_orphans")
    return write_table(cons.feed_join_orphans(read_feeds(spark, data_dir)), f"{out}/feed_join_orphans")


def cross_feed_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many records the consolidation removes as repeats, by combination of feeds."""
    return cons.cross_feed_duplicates(read_feeds(spark, data_dir))


def distinct_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct attribute tuples of each dimension in the loadable batch."""
    return cons.distinct_dimension_rows(stage(_loadable_batch(spark, data_dir), "loadable_batch"))


def match_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural keys arriving with conflicting attribute values in one batch."""
    return cons.match_key_conflicts(stage(_loadable_batch(spark, data_dir), "loadable_batch"))


def feed_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared against found columns and types of each feed, with NULL counts."""
    return schema_check.feed_schema_check(spark, data_dir)


# ---------------------------------------------------------------- upserts and the load


def _merge_dimension_job(spark: SparkSession, data_dir: str, table: str, batch_time: str) -> DataFrame:
    target = Warehouse.in_folder(data_dir).read(spark, table)
    merged = ld.merge_dimension(target, _loadable_batch(spark, data_dir), table, utc_micros(batch_time))
    return write_table(merged, f"{fresh_dir(spark, 'merge_' + table)}/{table}")


def merge_craftsman(spark: SparkSession, data_dir: str, batch_time: str = BATCH_TIME) -> DataFrame:
    """The craftsman dimension after a type-1 upsert of the batch (written)."""
    return _merge_dimension_job(spark, data_dir, "d_craftsman", batch_time)


def merge_product(spark: SparkSession, data_dir: str, batch_time: str = BATCH_TIME) -> DataFrame:
    """The product dimension after a type-1 upsert of the batch (written)."""
    return _merge_dimension_job(spark, data_dir, "d_product", batch_time)


def merge_customer(spark: SparkSession, data_dir: str, batch_time: str = BATCH_TIME) -> DataFrame:
    """The customer dimension after a type-1 upsert of the batch (written)."""
    return _merge_dimension_job(spark, data_dir, "d_customer", batch_time)


def _merged_dimensions(spark: SparkSession, data_dir: str, batch_time: str):
    out = fresh_dir(spark, "dimensions")
    batch = write_table(_loadable_batch(spark, data_dir), f"{out}/_staging_loadable")
    wh = Warehouse.in_folder(data_dir)
    dims = {}
    for table in ("d_craftsman", "d_product", "d_customer"):
        merged = ld.merge_dimension(wh.read(spark, table), batch, table, utc_micros(batch_time))
        dims[table] = write_table(merged, f"{out}/{table}")
    return batch, dims


def resolve_surrogate_keys(spark: SparkSession, data_dir: str, batch_time: str = BATCH_TIME) -> DataFrame:
    """Batch orders keyed by warehouse ids from the upserted dimensions."""
    batch, dims = _merged_dimensions(spark, data_dir, batch_time)
    return ld.resolve_surrogate_keys(batch, dims["d_craftsman"], dims["d_customer"], dims["d_product"])


def merge_order_fact(spark: SparkSession, data_dir: str, batch_time: str = BATCH_TIME) -> DataFrame:
    """The order fact after upserting the keyed batch (written)."""
    batch, dims = _merged_dimensions(spark, data_dir, batch_time)
    keyed = ld.resolve_surrogate_keys(batch, dims["d_craftsman"], dims["d_customer"], dims["d_product"])
    fact = Warehouse.in_folder(data_dir).read(spark, "f_order")
    merged = ld.merge_order_fact(fact, keyed, utc_micros(batch_time))
    return write_table(merged, f"{fresh_dir(spark, 'merge_order_fact')}/f_order")


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable new ids for the batch's customer keys that the warehouse does not hold."""
    target = Warehouse.in_folder(data_dir).read(spark, "d_customer")
    keys = schemas.DIMENSIONS["d_customer"]["keys"]
    return new_key_ids(target, _loadable_batch(spark, data_dir), keys, "customer_id").select(*keys, "customer_id")


def load_stamp_changed_only(spark: SparkSession, data_dir: str, batch_time: str = BATCH_TIME) -> DataFrame:
    """Customer upsert that restamps a matched row only when its values really change."""
    target = Warehouse.in_folder(data_dir).read(spark, "d_customer")
    merged = ld.merge_dimension(target, _loadable_batch(spark, data_dir), "d_customer", utc_micros(batch_time),
                                touch="changed")
    out = write_table(merged, f"{fresh_dir(spark, 'load_stamp_changed_only')}/d_customer")
    return out.withColumn("restamped", F.col("load_dttm") == ts_lit(batch_time))


def customer_changes_in_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse customers whose address or birthday the batch changes, old beside new."""
    spec = schemas.DIMENSIONS["d_customer"]
    target = Warehouse.in_folder(data_dir).read(spark, "d_customer")
    winners = pick_winners(cons.dimension_rows(_loadable_batch(spark, data_dir), "d_customer"), spec["keys"],
                           spec["updates"])
    return qa.attribute_changes(
        target, winners, spec["keys"], "customer_id", spec["updates"],
        [("old_address", "new_address"), ("old_birthday", "new_birthday")],
    )


def product_repricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products sold at several prices, from the product dimension after its upsert."""
    return qa.product_repricing(merge_product(spark, data_dir))


def _load(spark: SparkSession, data_dir: str, batch_time: str, name: str) -> Warehouse:
    feeds = ld.read_checked_feeds(spark, data_dir)
    return ld.load_warehouse(spark, feeds, Warehouse.in_folder(data_dir), fresh_dir(spark, name),
                             utc_micros(batch_time))


def load_warehouse(spark: SparkSession, data_dir: str, batch_time: str = BATCH_TIME) -> DataFrame:
    """Load the four feeds into the star schema; every fact row with its natural attributes."""
    return ld.read_warehouse_view(spark, _load(spark, data_dir, batch_time, "load_warehouse"))


def replay_load(spark: SparkSession, data_dir: str, first: str = BATCH_TIME, second: str = REPLAY_TIME) -> DataFrame:
    """Load the same feeds twice; the second load changes nothing but load stamps."""
    feeds = ld.read_checked_feeds(spark, data_dir)
    once = ld.load_warehouse(spark, feeds, Warehouse.in_folder(data_dir), fresh_dir(spark, "replay_first"),
                             utc_micros(first))
    twice = ld.load_warehouse(spark, feeds, once, fresh_dir(spark, "replay_second"), utc_micros(second))
    return ld.read_warehouse_view(spark, twice)


def restart_load_after_stop(spark: SparkSession, data_dir: str, batch_time: str = BATCH_TIME) -> DataFrame:
    """A load stopped after its dimensions, rerun from the start on the partly written warehouse."""
    feeds = ld.read_checked_feeds(spark, data_dir)
    try:
        ld.load_warehouse(spark, feeds, Warehouse.in_folder(data_dir), fresh_dir(spark, "restart_first"),
                          utc_micros(batch_time), stop_after="dimensions")
        raise AssertionError("the first attempt was meant to stop")
    except ld.LoadStopped as stopped:
        partial = stopped.warehouse
    rerun = ld.load_warehouse(spark, feeds, partial, fresh_dir(spark, "restart_second"), utc_micros(batch_time))
    return ld.read_warehouse_view(spark, rerun)


def order_status_transitions(spark: SparkSession, data_dir: str, batch_time: str = BATCH_TIME) -> DataFrame:
    """Status and completion-date changes the load makes to existing fact rows."""
    before = Warehouse.in_folder(data_dir).read(spark, "f_order")
    after = ld.fact_of(spark, _load(spark, data_dir, batch_time, "order_status_transitions"))
    return qa.order_status_transitions(before, after)


def source_id_crosswalk(spark: SparkSession, data_dir: str, batch_time: str = BATCH_TIME) -> DataFrame:
    """Source-system ids of each entity mapped to the warehouse id of their natural key."""
    loaded = _load(spark, data_dir, batch_time, "source_id_crosswalk")
    tagged = stage(cons.loadable(fd.tagged_feeds(read_feeds(spark, data_dir))), "tagged_batch")
    return qa.source_id_crosswalk(tagged, loaded.tables(spark))


def rebuild_from_feeds(spark: SparkSession, data_dir: str, batch_time: str = BATCH_TIME) -> DataFrame:
    """Load the feeds into an empty warehouse, then build the report, keyed by natural key."""
    out = fresh_dir(spark, "rebuild_from_feeds")
    empty = create_empty_warehouse(spark, f"{out}/empty")
    feeds = ld.read_checked_feeds(spark, data_dir)
    loaded = ld.load_warehouse(spark, feeds, empty, f"{out}/loaded", utc_micros(batch_time))
    built = reporting.build_customer_report(spark, loaded, f"{out}/report")
    return read_report(spark, built.report).drop("id", "customer_id")


# ---------------------------------------------------------------- warehouse checks


def warehouse_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids and natural keys held by more than one warehouse row."""
    return qa.warehouse_key_uniqueness(_frames(spark, data_dir))


def warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows pointing at a dimension row that does not exist."""
    return qa.warehouse_integrity(_frames(spark, data_dir))


def null_key_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension rows with a NULL natural-key part, and whether the fact uses them."""
    return qa.null_key_dimension_rows(_frames(spark, data_dir))


def customers_per_craftsman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each craftsman's distinct customers, orders and share of all orders."""
    return qa.customers_per_craftsman(order_detail(spark, data_dir))


# ---------------------------------------------------------------- sketches and learned estimates


def approx_median_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, a lead time within 1% rank error of the median of all customers' orders."""
    return sk.approx_median_lead_time(_report_orders(spark, data_dir))


def approx_distinct_customers_per_craftsman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per craftsman, exact orders and an estimate of distinct customers."""
    return sk.approx_distinct_customers_per_craftsman(order_detail(spark, data_dir))


def approx_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the product types with at least five percent of the month's orders."""
    return sk.heavy_categories(_report_orders(spark, data_dir))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer records of all feeds and the warehouse grouped into persons by shared email."""
    feeds = read_feeds(spark, data_dir)
    rows = ident.customer_nodes(
        {
            "craft_market_wide": feeds.craft_market_wide,
            "craft_market_orders_customers": feeds.craft_market_orders_customers,
            "craft_market_customers": feeds.craft_market_customers,
            "external_customers": feeds.external_customers,
            "d_customer": Warehouse.in_folder(data_dir).read(spark, "d_customer"),
        }
    )
    return ident.connected_customers(rows)


def product_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """A category for every product from its name and description, scored on held-out rows."""
    return learn.product_type_classifier(Warehouse.in_folder(data_dir).read(spark, "d_product"))


def lead_time_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast days to completion of orders open at the last load, from product, craftsman and month."""
    newest_load = max_micros(_frames(spark, data_dir).f_order, "load_dttm")
    return learn.lead_time_forecast(order_detail(spark, data_dir), ts_lit(newest_load or 0).cast("date"))


# ---------------------------------------------------------------- tables under fixed names


# ---------------------------------------------------------------- customers and craftsmen


def similar_craftsmen(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each craftsman the ten others whose customers overlap most."""
    return affinity.similar_craftsmen(order_detail(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by their first month: how many order in each later month, and their spending by then."""
    return audience.customer_retention(order_detail(spark, data_dir))


def next_month_buyers(spark: SparkSession, data_dir: str,
                      target_months: tuple[str, ...] = ("2026-11-01", "2026-12-01")) -> DataFrame:
    """Each customer's chance to order in the target months, from the orders before them."""
    months = [datetime.date.fromisoformat(m) for m in target_months]
    return audience.next_month_buyers(order_detail(spark, data_dir), months)


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every order row of the feeds: loaded, superseded, rejected or orphaned."""
    return reconcile.feed_reconciliation(read_feeds(spark, data_dir))


def merge_duplicate_customers(spark: SparkSession, data_dir: str, batch_time: str = BATCH_TIME) -> DataFrame:
    """The customer report after a load and the merge of customers who are one person."""
    out = fresh_dir(spark, "merge_duplicate_customers")
    loaded = ld.load_warehouse(spark, ld.read_checked_feeds(spark, data_dir), Warehouse.in_folder(data_dir),
                               f"{out}/loaded", utc_micros(batch_time))
    merged = reporting.merge_duplicate_customers(spark, loaded, f"{out}/merged", utc_micros(batch_time))
    report = read_report(spark, reporting.build_customer_report(spark, merged.warehouse, f"{out}/report").report)
    records = spark.read.parquet(merged.id_map).where("customer_id = survivor_id").select("customer_id", "records")
    return report.drop("id").join(records, "customer_id", "left").select(
        *schemas.REPORT_VALUE_COLUMNS, F.coalesce("records", F.lit(1)).cast("long").alias("merged_records")
    )


def craftsman_workload(spark: SparkSession, data_dir: str, as_of: str = "2026-12-01") -> DataFrame:
    """How many orders each craftsman had on hand at once, month by month."""
    return workload.craftsman_workload(order_detail(spark, data_dir), datetime.date.fromisoformat(as_of))


def dimension_history(spark: SparkSession, data_dir: str, first: str = BATCH_TIME, second: str = REPLAY_TIME) -> DataFrame:
    """Every version of the three dimensions after a load of the external feed and one of all feeds (written)."""
    out = fresh_dir(spark, "dimension_history")
    external = stage(cons.loadable(source_external(spark, data_dir)), "external_batch")
    everything = stage(_loadable_batch(spark, data_dir), "loadable_batch")
    parts = []
    for table in schemas.DIMENSIONS:
        current = Warehouse.in_folder(data_dir).read(spark, table)
        for name, batch, batch_time in (("first", external, first), ("second", everything, second)):
            current, ended = history.load_versions(current, batch, table, utc_micros(batch_time), f"{out}/{name}")
            parts.append(history.version_rows(ended, table))
        parts.append(history.version_rows(current, table))
    return reduce(DataFrame.unionByName, parts)


def income_forecast(spark: SparkSession, data_dir: str, year: int = 2026, open_month: str = "2026-12-01") -> DataFrame:
    """The platform's expected income per category for three months from each month of a year, beside what came."""
    cutoffs = [datetime.date(year, month, 1) for month in range(1, 13)]
    return income.income_forecast(order_detail(spark, data_dir), cutoffs, datetime.date.fromisoformat(open_month))
