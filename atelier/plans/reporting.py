"""Building and refreshing the customer report.

``build_customer_report`` computes the whole report from the star schema.
``refresh_customer_report`` recomputes only the customers touched since the last
logged load, replaces their rows (keeping the id of every customer-month that
already had one), writes the report and only then appends the load log.  Because
recomputing a customer is idempotent, a refresh that stops between the two writes
can simply be run again: it reads the same watermark, finds the same customers and
gives the same report, and the log gains exactly one row.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier import schemas
from atelier.operators import incremental as inc
from atelier.operators import report as rep
from atelier.operators.identity import merge_customers, surviving_customers
from atelier.operators.keys import assign_ids_by_owner
from atelier.session import broadcast_if_small, max_micros, scratch_scope, stage, ts_lit
from atelier.sources.tables import (
    Warehouse,
    WarehouseFrames,
    append_load_log,
    read_log,
    read_report,
    refuse_same_location,
    write_table,
)


class RefreshStopped(RuntimeError):
    """Raised when a refresh is told to stop after writing the report (to rehearse restarts)."""


@dataclasses.dataclass(frozen=True)
class ReportOutput:
    report: str
    quarantine: str


def report_candidates_all(frames: WarehouseFrames) -> DataFrame:
    """Candidate report rows of every customer with orders, NULL attributes included."""
    orders = rep.reportable_orders(frames.f_order, frames.d_craftsman, None, frames.d_product)
    return rep.with_customer_attributes(rep.report_candidates(orders), frames.d_customer)


def build_customer_report(spark: SparkSession, warehouse: Warehouse, out_dir: str) -> ReportOutput:
    """Write the full report and its quarantine (rows breaking the column contract)."""
    with scratch_scope():
        return _build_customer_report(spark, warehouse, out_dir)


def _build_customer_report(spark: SparkSession, warehouse: Warehouse, out_dir: str) -> ReportOutput:
    frames = warehouse.tables(spark)
    # The candidates are staged once for both outputs (report-sized, far below the fact).
    candidates = report_candidates_all(frames)
    quarantine = f"{out_dir}/report_quarantine"
    write_table(rep.contract_rules(candidates), quarantine)
    complete = candidates.where(rep.C.all_not_null(rep.CUSTOMER_ATTRS))
    rows = rep.conform_report(complete).select(*schemas.REPORT_VALUE_COLUMNS)
    report = assign_ids_by_owner(rows, *schemas.REPORT_KEY, "id").select(*schemas.REPORT_COLUMNS)
    path = f"{out_dir}/customer_report"
    write_table(report, path)
    return ReportOutput(path, quarantine)


@dataclasses.dataclass(frozen=True)
class RefreshOutput:
    report: str
    log: str
    watermark: int
    next_watermark: int


def changed_customer_rows(frames: WarehouseFrames, watermark: int) -> tuple[DataFrame, DataFrame, int]:
    """Customers touched since the watermark, their report rows anew, and the next watermark."""
    delta = stage(
        inc.changed_customers(frames.f_order, frames.d_craftsman, frames.d_customer, frames.d_product, watermark),
        "refresh_delta",
    )
    newest = max_micros(delta, "newest")
    following = watermark if newest is None else max(newest, watermark)
    changed, _ = broadcast_if_small(delta.select("customer_id"))
    history = frames.f_order.join(changed, "customer_id", "left_semi")
    rows = rep.report_rows(history, frames.d_craftsman, frames.d_customer, frames.d_product)
    return changed, rows, following


def refresh_customer_report(
    spark: SparkSession,
    warehouse: Warehouse,
    report_path: str,
    log_path: str,
    out_report_path: str,
    stop_before_log: bool = False,
    append_log: bool = True,
) -> RefreshOutput:
    """Recompute the customers changed since the logged watermark and upsert their rows.

    With ``append_log=False`` the caller appends the returned next watermark itself,
    after recording whatever else must be committed with the report.
    """
    with scratch_scope():
        return _refresh(spark, warehouse, report_path, log_path, out_report_path, stop_before_log, append_log)


def _refresh(spark, warehouse, report_path, log_path, out_report_path, stop_before_log, append_log):
    refuse_same_location([report_path, log_path], [out_report_path])
    watermark = inc.read_watermark(read_log(spark, log_path))
    changed, rows, following = changed_customer_rows(warehouse.tables(spark), watermark)
    refreshed = inc.replace_customers(read_report(spark, report_path), rows, changed)
    write_table(refreshed, out_report_path)
    if stop_before_log:
        raise RefreshStopped("refresh stopped after writing the report")
    if append_log:
        append_load_log(spark, log_path, following)
    return RefreshOutput(out_report_path, log_path, watermark, following)


def build_craftsman_report(spark: SparkSession, warehouse: Warehouse, out_path: str) -> DataFrame:
    """Write the whole craftsman report, numbered by craftsman and month."""
    t = warehouse.tables(spark)
    with scratch_scope():
        rows = rep.craftsman_report(t.f_order, t.d_craftsman, t.d_customer, t.d_product)
        numbered = assign_ids_by_owner(rows, "craftsman_id", "report_period", "id")
        return write_table(numbered.select("id", *rows.columns), out_path)


def refresh_craftsman_report(spark: SparkSession, warehouse: Warehouse, report_path: str, log_path: str,
                             out_report_path: str) -> DataFrame:
    """Recompute the craftsmen with an order changed since the logged watermark, then log the refresh.

    Their rows are computed from their full history and replace the old ones; every
    craftsman and month that had a row keeps its id.
    """
    refuse_same_location([report_path, log_path], [out_report_path])
    with scratch_scope():
        t = warehouse.tables(spark)
        watermark = inc.read_watermark(read_log(spark, log_path))
        delta = inc.changed_orders(t.f_order, t.d_craftsman, t.d_customer, t.d_product, watermark)
        delta = stage(delta.select("craftsman_id", F.greatest(*inc.STAMPS).alias("newest")), "craftsman_delta")
        newest = max_micros(delta, "newest")
        changed, _ = broadcast_if_small(delta.select("craftsman_id").distinct())
        history = t.f_order.join(changed, "craftsman_id", "left_semi")
        rows = rep.craftsman_report(history, t.d_craftsman, t.d_customer, t.d_product)
        report = spark.read.parquet(report_path)
        refreshed = write_table(inc.replace_owners(report, rows, changed, "craftsman_id"), out_report_path)
        append_load_log(spark, log_path, watermark if newest is None else max(newest, watermark))
        return refreshed


@dataclasses.dataclass(frozen=True)
class MergedCustomers:
    warehouse: Warehouse
    id_map: str


def merge_duplicate_customers(spark: SparkSession, warehouse: Warehouse, out_dir: str,
                              batch_micros: int) -> MergedCustomers:
    """Write the warehouse with customers who are one person merged into one row.

    The id map holds a row for every ``customer_id`` that was merged away or survived a merge.
    """
    t = warehouse.tables(spark)
    survivors = write_table(surviving_customers(t.d_customer), f"{out_dir}/customer_id_map")
    customers, orders = merge_customers(t.d_customer, t.f_order, survivors, ts_lit(batch_micros))
    write_table(customers, f"{out_dir}/d_customer")
    write_table(orders, f"{out_dir}/f_order")
    merged = warehouse.replace(d_customer=f"{out_dir}/d_customer", f_order=f"{out_dir}/f_order")
    return MergedCustomers(merged, f"{out_dir}/customer_id_map")
