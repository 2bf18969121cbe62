"""Data-quality and audit views over the feeds and the warehouse."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier import schemas
from atelier.functions import columns as C
from atelier.session import scalar, stage, ts_lit
from atelier.sources.tables import WarehouseFrames

NATURAL_KEYS = {
    "d_craftsman": schemas.DIMENSIONS["d_craftsman"]["keys"],
    "d_product": schemas.DIMENSIONS["d_product"]["keys"],
    "d_customer": schemas.DIMENSIONS["d_customer"]["keys"],
    "f_order": schemas.FACT_KEYS,
}
ID_COLUMNS = {"d_craftsman": "craftsman_id", "d_product": "product_id", "d_customer": "customer_id",
              "f_order": "order_id"}


def warehouse_key_uniqueness(frames: WarehouseFrames) -> DataFrame:
    """Ids and natural keys held by two or more rows; keys with a NULL part are skipped."""
    parts = []
    for table, id_col in ID_COLUMNS.items():
        df = getattr(frames, table)
        for kind, cols in (("id", [id_col]), ("natural", NATURAL_KEYS[table])):
            dup = (
                df.where(C.all_not_null(cols))
                .groupBy(*cols)
                .agg(F.count(F.lit(1)).alias("rows"))
                .where(F.col("rows") >= 2)
            )
            parts.append(
                dup.select(
                    F.lit(table).alias("table_name"), F.lit(kind).alias("kind"),
                    C.key_parts(cols).alias("key_parts"), "rows",
                )
            )
    return reduce(DataFrame.unionByName, parts)


def warehouse_integrity(frames: WarehouseFrames) -> DataFrame:
    """Fact rows whose dimension id has no dimension row (one row per fact row and dimension)."""
    parts = []
    for name, table, id_col in (
        ("craftsman", "d_craftsman", "craftsman_id"),
        ("customer", "d_customer", "customer_id"),
        ("product", "d_product", "product_id"),
    ):
        ids = getattr(frames, table).select(id_col)
        missing = frames.f_order.join(ids, id_col, "left_anti")
        parts.append(missing.select("order_id", F.lit(name).alias("dimension"), F.col(id_col).alias("missing_id")))
    return reduce(DataFrame.unionByName, parts)


def null_key_dimension_rows(frames: WarehouseFrames) -> DataFrame:
    """Dimension rows with a NULL natural-key part, and whether any fact row uses them."""
    parts = []
    for table in ("d_craftsman", "d_customer", "d_product"):
        id_col = ID_COLUMNS[table]
        rows = getattr(frames, table).where(C.any_null(NATURAL_KEYS[table])).select(id_col)
        used = frames.f_order.select(id_col).join(rows, id_col, "left_semi").distinct().withColumn("_used", F.lit(True))
        parts.append(
            rows.join(used, id_col, "left").select(
                F.lit(table).alias("table_name"),
                F.col(id_col).alias("row_id"),
                F.col("_used").isNotNull().alias("referenced"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def customers_per_craftsman(detail: DataFrame) -> DataFrame:
    """Distinct customers and orders per craftsman, and the craftsman's share of all orders.

    The distinct count is planned as a two-level aggregation on (craftsman, customer),
    so the hot craftsman's customers are spread over many tasks.  The counts are staged,
    and the total is taken from them.
    """
    counts = stage(
        detail.groupBy("craftsman_id").agg(
            F.countDistinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("orders")
        ),
        "craftsman_counts",
    )
    total = scalar(counts.agg(F.sum("orders")))
    return counts.withColumn("share_of_orders", F.col("orders") / F.lit(float(total or 1)))


def late_order_months(fact: DataFrame, watermark: int) -> DataFrame:
    """Orders stamped after the watermark but created before its month, per creation month.

    The watermark's month is taken in UTC, whatever the session time zone.
    """
    day = (_dt.datetime(1970, 1, 1) + _dt.timedelta(microseconds=watermark)).date()
    month_start = F.lit(day.replace(day=1))
    late = fact.where((F.col("load_dttm") > ts_lit(watermark)) & (F.col("order_created_date") < month_start))
    return late.groupBy(C.report_period("order_created_date").alias("report_period")).agg(
        F.count(F.lit(1)).alias("late_orders"), F.countDistinct("customer_id").alias("customers")
    )


def product_repricing(product: DataFrame) -> DataFrame:
    """Products (name and description) that exist at two or more prices."""
    return (
        product.groupBy("product_name", "product_description")
        .agg(F.array_sort(F.collect_set("product_price")).alias("prices"), F.count(F.lit(1)).alias("products"))
        .where(F.size("prices") >= 2)
    )


def attribute_changes(target: DataFrame, winners: DataFrame, keys: list[str], id_col: str,
                      values: list[str], names: list[tuple[str, str]]) -> DataFrame:
    """Target rows whose attributes the batch winners change, old and new side by side."""
    new = winners.select(*keys, *[F.col(v).alias(f"_new_{v}") for v in values])
    joined = target.join(new, keys)
    changed = C.any_differs([(v, f"_new_{v}") for v in values])
    cols = [id_col]
    for v, (old_name, new_name) in zip(values, names):
        cols += [F.col(v).alias(old_name), F.col(f"_new_{v}").alias(new_name)]
    return joined.where(changed).select(*cols)


def order_status_transitions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Fact rows whose status or completion date a load changed (NULL equal to NULL)."""
    b = before.select(
        "order_id", F.col("order_status").alias("old_status"),
        F.col("order_completion_date").alias("old_completion_date"),
    )
    a = after.select(
        "order_id", F.col("order_status").alias("new_status"),
        F.col("order_completion_date").alias("new_completion_date"),
    )
    return (
        b.join(a, "order_id")
        .where(C.any_differs([("old_status", "new_status"), ("old_completion_date", "new_completion_date")]))
        .select("order_id", "old_status", "new_status", "old_completion_date", "new_completion_date")
    )


ENTITY_KEYS = {
    "craftsman": ("craftsman_id", ["craftsman_name", "craftsman_email"], "d_craftsman"),
    "customer": ("customer_id", ["customer_name", "customer_email"], "d_customer"),
    "product": ("product_id", ["product_name", "product_description", "product_price"], "d_product"),
}


def source_id_crosswalk(tagged_loadable: DataFrame, frames: WarehouseFrames) -> DataFrame:
    """Each source id of an entity, per feed, mapped to the warehouse id of its natural key."""
    feed_name = F.concat(F.lit("source"), F.col("feed").cast("string"))
    parts = []
    for entity, (id_col, keys, table) in ENTITY_KEYS.items():
        ids = tagged_loadable.select(feed_name.alias("feed"), F.col(id_col).alias("source_id"), *keys).distinct()
        dim = getattr(frames, table).select(F.col(id_col).alias("warehouse_id"), *keys)
        parts.append(
            ids.join(dim, keys).select(
                "feed", F.lit(entity).alias("entity"), "source_id", C.key_parts(keys).alias("key_parts"),
                "warehouse_id",
            )
        )
    return reduce(DataFrame.unionByName, parts)
