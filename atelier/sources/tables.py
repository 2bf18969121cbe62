"""Table locations and table I/O.

A warehouse is four table locations; a feed set is eight.  Given data folders
store one Parquet file per table (``<folder>/<table>.parquet``); tables written by
the jobs are Parquet folders (``<folder>/<table>``).  Jobs always write to a new
location and never over the location they read, because Spark cannot overwrite a
Parquet path that the same plan is still reading.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier import schemas
from atelier.session import path_exists


def table_path(folder: str, table: str) -> str:
    """Location of a table in a data folder: ``<table>.parquet`` if present, else ``<table>``."""
    single = f"{folder.rstrip('/')}/{table}.parquet"
    return single if path_exists(single) else f"{folder.rstrip('/')}/{table}"


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with its declared schema (no inference)."""
    return spark.read.schema(schema).parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Write a DataFrame as a Parquet table and return the table read back."""
    df.write.mode(mode).option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


@dataclasses.dataclass(frozen=True)
class Warehouse:
    """Locations of the three dimensions and the order fact."""

    d_craftsman: str
    d_product: str
    d_customer: str
    f_order: str

    @classmethod
    def in_folder(cls, folder: str) -> "Warehouse":
        return cls(**{t: table_path(folder, t) for t in schemas.WAREHOUSE_TABLES})

    def path(self, table: str) -> str:
        return getattr(self, table)

    def replace(self, **paths: str) -> "Warehouse":
        return dataclasses.replace(self, **paths)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return read_table(spark, self.path(table), schemas.WAREHOUSE_SCHEMAS[table])

    def tables(self, spark: SparkSession) -> "WarehouseFrames":
        return WarehouseFrames(*(self.read(spark, t) for t in schemas.WAREHOUSE_TABLES))


@dataclasses.dataclass(frozen=True)
class WarehouseFrames:
    d_craftsman: DataFrame
    d_product: DataFrame
    d_customer: DataFrame
    f_order: DataFrame


def create_empty_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Write four empty warehouse tables, the starting point of a rebuild from feeds."""
    for table, schema in schemas.WAREHOUSE_SCHEMAS.items():
        empty(spark, schema).write.mode("error").parquet(f"{folder}/{table}")
    return Warehouse(**{t: f"{folder}/{t}" for t in schemas.WAREHOUSE_TABLES})


@dataclasses.dataclass(frozen=True)
class Feeds:
    """The eight raw feed tables of one batch, as DataFrames."""

    craft_market_wide: DataFrame
    craft_market_masters_products: DataFrame
    craft_market_orders_customers: DataFrame
    craft_market_orders: DataFrame
    craft_market_craftsmans: DataFrame
    craft_market_customers: DataFrame
    craft_products_orders: DataFrame
    external_customers: DataFrame

    def get(self, table: str) -> DataFrame:
        return getattr(self, table)

    def replace(self, **frames: DataFrame) -> "Feeds":
        return dataclasses.replace(self, **frames)

    def with_orders(self, predicate) -> "Feeds":
        """The same feeds with every order table filtered; lookup tables stay whole."""
        return self.replace(
            craft_market_wide=self.craft_market_wide.where(predicate),
            craft_market_orders_customers=self.craft_market_orders_customers.where(predicate),
            craft_market_orders=self.craft_market_orders.where(predicate),
            craft_products_orders=self.craft_products_orders.where(predicate),
        )


def read_feeds(spark: SparkSession, folder: str) -> Feeds:
    """Read the eight feeds of a data folder, each with its declared schema."""
    return Feeds(
        **{t: read_table(spark, table_path(folder, t), schemas.FEED_SCHEMAS[t]) for t in schemas.FEED_TABLES}
    )


def empty_feeds(spark: SparkSession) -> Feeds:
    return Feeds(**{t: empty(spark, s) for t, s in schemas.FEED_SCHEMAS.items()})


def read_log(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.LOAD_LOG)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.REPORT)


def reset_report_tables(spark: SparkSession, report_path: str, log_path: str) -> None:
    """Create an empty report and an empty load log together.

    Resetting only the report would leave a watermark that hides old orders, so the
    two are always reset as a pair.
    """
    empty(spark, schemas.REPORT).write.mode("error").parquet(report_path)
    empty(spark, schemas.LOAD_LOG).write.mode("error").parquet(log_path)


def append_load_log(spark: SparkSession, log_path: str, load_micros: int) -> DataFrame:
    """Append one row to the load log, with an id above every id already logged."""
    log = read_log(spark, log_path)
    next_id = (log.agg(F.max("id")).first()[0] or 0) + 1
    row = spark.range(1).select(
        F.lit(next_id).cast("long").alias("id"),
        F.timestamp_micros(F.lit(load_micros)).alias("load_dttm"),
    )
    row.write.mode("append").parquet(log_path)
    return read_log(spark, log_path)


def refuse_same_location(reads: list[str], writes: list[str]) -> None:
    clash = {p.rstrip("/") for p in reads} & {p.rstrip("/") for p in writes}
    if clash:
        raise ValueError(f"a job may not overwrite a table it reads: {sorted(clash)}")
