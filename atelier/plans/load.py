"""Loading the feeds into the star schema.

Steps: consolidate the four feeds (staged once, since four upserts read it),
quarantine records with a missing natural-key part, upsert the three dimensions,
write them so their ids are fixed, look the batch's natural keys up in the written
dimensions, upsert the fact and write it.

Each table is written to a new location.  A load that stops after the dimensions
leaves a warehouse whose dimensions are new and whose fact is old; rerunning the
load on that state upserts the same batch again, which matches every key it
inserted before, so no key gains a second dimension row and the end state equals
one uninterrupted load.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier import schemas
from atelier.functions import columns as C
from atelier.session import broadcast_if_small, scratch_scope, stage
from atelier.operators.consolidate import canonical_rejects, dimension_rows, loadable, union_sources
from atelier.operators.report import join_dimensions
from atelier.operators.upsert import upsert
from atelier.sources.schema_check import require_declared_schemas
from atelier.sources.tables import (
    Feeds,
    Warehouse,
    WarehouseFrames,
    read_feeds,
    read_table,
    refuse_same_location,
    write_table,
)

BATCH_TIME = "2027-01-01 00:00:00"

LOAD_VIEW_COLUMNS = [
    "order_id",
    "customer_name",
    "customer_email",
    "craftsman_name",
    "craftsman_email",
    "product_name",
    "product_description",
    "product_price",
    "product_type",
    "order_created_date",
    "order_completion_date",
    "order_status",
    "load_dttm",
]


class LoadStopped(RuntimeError):
    """Raised when a load is told to stop after a step (used to rehearse restarts)."""

    def __init__(self, warehouse: Warehouse):
        super().__init__("load stopped after the dimensions were written")
        self.warehouse = warehouse


def read_checked_feeds(spark: SparkSession, folder: str) -> Feeds:
    """The eight feeds of a folder, after checking their columns and types."""
    require_declared_schemas(spark, folder)
    return read_feeds(spark, folder)


def _key_hash(keys: list[str]) -> Column:
    return F.xxhash64(*keys)


def _ids_by_key(dimension: DataFrame, table: str) -> tuple[DataFrame, list[str]]:
    """A dimension's ids with what finds them: the hash of the natural key, if no two keys share one, else the key."""
    id_col, keys = schemas.DIMENSIONS[table]["id"], schemas.DIMENSIONS[table]["keys"]
    named = dimension.where(C.all_not_null(keys)).select(id_col, *keys, _key_hash(keys).alias(f"_{id_col}_key"))
    key = F.struct(*keys)
    shared = named.groupBy(f"_{id_col}_key").agg(F.min(key).alias("least"), F.max(key).alias("greatest"))
    if not shared.where("least <> greatest").isEmpty():
        return named.select(id_col, *keys), keys
    return broadcast_if_small(named.select(id_col, f"_{id_col}_key"), materialize=False)[0], [f"_{id_col}_key"]


def resolve_surrogate_keys(
    batch: DataFrame, craftsman: DataFrame, customer: DataFrame, product: DataFrame
) -> DataFrame:
    """Batch orders keyed by warehouse ids, looked up by natural key in the upserted dimensions.

    The dimensions must hold every natural key of the batch, as they do after their upserts.
    Then equal hashes mean equal keys wherever no two keys of a dimension share a hash, and the
    orders carry hashes through the joins instead of names and long descriptions.
    """
    lookups = [_ids_by_key(d, t) for d, t in ((craftsman, "d_craftsman"), (customer, "d_customer"), (product, "d_product"))]
    hashes = [_key_hash(spec["keys"]).alias(f"_{spec['id']}_key") for spec in schemas.DIMENSIONS.values()]
    orders = batch.select("*", *hashes).select(
        "order_created_date", "order_completion_date", "order_status", *[c for _, found_by in lookups for c in found_by]
    )
    for ids, found_by in lookups:
        orders = orders.join(ids, found_by)
    return orders.select(*schemas.FACT_KEYS, *schemas.FACT_UPDATES)


def merge_dimension(target: DataFrame, batch: DataFrame, table: str, batch_micros: int, touch: str = "always",
                    keep_greater_since: int | None = None) -> DataFrame:
    spec = schemas.DIMENSIONS[table]
    return upsert(
        target,
        dimension_rows(batch, table),
        spec["keys"],
        spec["updates"],
        spec["id"],
        batch_micros,
        touch=touch,
        keep_greater_since=keep_greater_since,
    )


def merge_order_fact(target: DataFrame, keyed: DataFrame, batch_micros: int, touch: str = "always",
                     keep_greater_since: int | None = None, highest_id: int | None = None,
                     batch_rows: int | None = None) -> DataFrame:
    return upsert(
        target,
        keyed,
        schemas.FACT_KEYS,
        schemas.FACT_UPDATES,
        "order_id",
        batch_micros,
        touch=touch,
        keep_greater_since=keep_greater_since,
        highest_id=highest_id,
        batch_rows=batch_rows,
    )


def load_batch(
    spark: SparkSession,
    batch: DataFrame,
    source: Warehouse,
    out_dir: str,
    batch_micros: int,
    stop_after: str | None = None,
    touch: str = "always",
    keep_greater_since: int | None = None,
) -> Warehouse:
    """Upsert loadable canonical records into the warehouse; returns the new table locations."""
    targets = {t: f"{out_dir}/{t}" for t in schemas.WAREHOUSE_TABLES}
    refuse_same_location([source.path(t) for t in schemas.WAREHOUSE_TABLES], list(targets.values()))
    frames = source.tables(spark)
    written = {}
    for table in ("d_craftsman", "d_product", "d_customer"):
        merged = merge_dimension(getattr(frames, table), batch, table, batch_micros, touch, keep_greater_since)
        written[table] = write_table(merged, targets[table])
    partial = source.replace(**{t: targets[t] for t in written})
    if stop_after == "dimensions":
        raise LoadStopped(partial)
    keyed = resolve_surrogate_keys(batch, written["d_craftsman"], written["d_customer"], written["d_product"])
    fact = merge_order_fact(frames.f_order, keyed, batch_micros, touch, keep_greater_since, batch_rows=batch.count())
    write_table(fact, targets["f_order"])
    return partial.replace(f_order=targets["f_order"])


def stage_batch(spark: SparkSession, feeds: Feeds, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Consolidate the feeds once into a staging table; returns (loadable, rejects)."""
    staged = union_sources(feeds)
    rejects = write_table(canonical_rejects(staged), f"{out_dir}/canonical_rejects")
    return loadable(staged), rejects


def load_warehouse(
    spark: SparkSession,
    feeds: Feeds,
    source: Warehouse,
    out_dir: str,
    batch_micros: int | None = None,
    stop_after: str | None = None,
    touch: str = "always",
) -> Warehouse:
    """Consolidate the feeds and upsert them into the warehouse at ``source``.

    Written rows are stamped with ``batch_micros``, by default the current time.
    """
    if batch_micros is None:
        batch_micros = time.time_ns() // 1000
    with scratch_scope():
        batch, _ = stage_batch(spark, feeds, out_dir)
        return load_batch(spark, batch, source, out_dir, batch_micros, stop_after=stop_after, touch=touch)


def warehouse_view(frames: WarehouseFrames) -> DataFrame:
    """Every fact row with the natural attributes of its dimensions."""
    return join_dimensions(
        frames.f_order,
        frames.d_craftsman.select("craftsman_id", "craftsman_name", "craftsman_email"),
        frames.d_customer.select("customer_id", "customer_name", "customer_email"),
        frames.d_product.select("product_id", "product_name", "product_description", "product_price", "product_type"),
        "left",
    ).select(*LOAD_VIEW_COLUMNS)


def read_warehouse_view(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    return warehouse_view(warehouse.tables(spark))


def fact_of(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    return read_table(spark, warehouse.f_order, schemas.WAREHOUSE_SCHEMAS["f_order"])

