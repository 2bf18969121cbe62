"""The four order feeds, each turned into canonical order records.

Every feed ends in the 19 canonical columns, in canonical order and with their
declared types.  Joins within a feed are plain inner equi-joins, so NULL ids never
match and orders without their partner rows drop out (``feed_join_orphans`` lists
them).  Values pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier import schemas
from atelier.session import broadcast_if_small
from atelier.sources.tables import Feeds

ORDER_COLS = [f.name for f in schemas.ORDER_GROUP]
CRAFTSMAN_COLS = [f.name for f in schemas.CRAFTSMAN_GROUP]
PRODUCT_COLS = [f.name for f in schemas.PRODUCT_GROUP]
CUSTOMER_COLS = [f.name for f in schemas.CUSTOMER_GROUP]


def canonical(df: DataFrame) -> DataFrame:
    """Project and cast to the canonical record layout."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.CANONICAL.fields])


def source_wide(wide: DataFrame) -> DataFrame:
    """Feed 1: the denormalised extract already holds every column."""
    return canonical(wide)


def source_catalog_orders(orders: DataFrame, listings: DataFrame) -> DataFrame:
    """Feed 2: orders with embedded customers, joined to craftsman-product listings."""
    o, m = orders.alias("o"), listings.alias("m")
    joined = o.join(
        m,
        (F.col("o.product_id") == F.col("m.product_id")) & (F.col("o.craftsman_id") == F.col("m.craftsman_id")),
        "inner",
    )
    return canonical(
        joined.select(
            *[F.col(f"o.{c}") for c in ORDER_COLS],
            *[F.col(f"m.{c}") for c in CRAFTSMAN_COLS + PRODUCT_COLS],
            *[F.col(f"o.{c}") for c in CUSTOMER_COLS],
        )
    )


def source_normalized(orders: DataFrame, craftsmen: DataFrame, customers: DataFrame) -> DataFrame:
    """Feed 3: orders with embedded products, joined to craftsman and customer lookups."""
    # Craftsmen are few: joined last, by broadcast, they spare the orders, wide by then, a second shuffle.
    few, _ = broadcast_if_small(craftsmen)
    o, k, c = orders.alias("o"), few.alias("k"), customers.alias("c")
    joined = o.join(c, F.col("o.customer_id") == F.col("c.customer_id"), "inner").join(
        k, F.col("o.craftsman_id") == F.col("k.craftsman_id"), "inner"
    )
    return canonical(
        joined.select(
            *[F.col(f"o.{x}") for x in ORDER_COLS],
            *[F.col(f"k.{x}") for x in CRAFTSMAN_COLS],
            *[F.col(f"o.{x}") for x in PRODUCT_COLS],
            *[F.col(f"c.{x}") for x in CUSTOMER_COLS],
        )
    )


def source_external(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Feed 4: external orders with embedded craftsman and product, joined to customers."""
    p, c = orders.alias("p"), customers.alias("c")
    joined = p.join(c, F.col("p.customer_id") == F.col("c.customer_id"), "inner")
    return canonical(
        joined.select(
            *[F.col(f"p.{x}") for x in ORDER_COLS + CRAFTSMAN_COLS + PRODUCT_COLS],
            *[F.col(f"c.{x}") for x in CUSTOMER_COLS],
        )
    )


def feed_outputs(feeds: Feeds) -> dict[int, DataFrame]:
    """The canonical records of each feed, by feed number 1-4, repeats kept."""
    return {
        1: source_wide(feeds.craft_market_wide),
        2: source_catalog_orders(feeds.craft_market_orders_customers, feeds.craft_market_masters_products),
        3: source_normalized(feeds.craft_market_orders, feeds.craft_market_craftsmans, feeds.craft_market_customers),
        4: source_external(feeds.craft_products_orders, feeds.external_customers),
    }


def tagged_feeds(feeds: Feeds) -> DataFrame:
    """All canonical records with the number of the feed they came from, repeats kept."""
    parts = [df.withColumn("feed", F.lit(n)) for n, df in feed_outputs(feeds).items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
