"""Consolidating the four feeds into one batch of canonical order records.

``union_sources`` is a set union: rows equal on all 19 columns (source ids included,
NULL equal to NULL, text by exact code points) collapse to one.  Few rows repeat, and
the records are wide, so only a hash of each is shuffled to find the rows that may
have an equal; ``distinct`` compares those in full, and all others stay where they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier import schemas
from atelier.functions import columns as C
from atelier.session import stage
from atelier.sources.feeds import feed_outputs
from atelier.sources.tables import Feeds

# Natural-key parts a loadable record must have, checked in this order.
REQUIRED_PARTS = [
    "craftsman_name",
    "craftsman_email",
    "customer_name",
    "customer_email",
    "product_name",
    "product_description",
    "product_price",
    "order_created_date",
]

_HASH = "_record_hash"
BITMAP_WORDS = 1 << 20


def union_sources(feeds: Feeds) -> DataFrame:
    """All canonical records of the four feeds, exact repeats removed."""
    records = reduce(DataFrame.unionByName, feed_outputs(feeds).values())
    return distinct_records(records)


def distinct_records(records: DataFrame) -> DataFrame:
    """``records.distinct()`` for wide rows of which few repeat; the rows are staged.

    The hashes that occur twice are marked in a bitmap of ``BITMAP_WORDS`` words, which is
    small enough to broadcast however many there are.  A row marked by chance is compared in vain.
    """
    columns = records.columns
    stored = stage(records.withColumn(_HASH, F.xxhash64(*columns)), "feed_records")
    word = F.pmod(F.col(_HASH), F.lit(BITMAP_WORDS)).alias("_word")
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned({_HASH}, 58) AS int))")
    twice = stored.groupBy(_HASH).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    bitmap = stage(twice.groupBy(word).agg(F.bit_or(bit).alias("_bits")), "repeated_hashes")
    marked = stored.withColumn("_word", word).join(F.broadcast(bitmap), "_word", "left")
    may_repeat = F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))
    one_each = stage(marked.where(may_repeat).select(*columns).distinct(), "repeated_records")
    return marked.where(~may_repeat).select(*columns).unionByName(one_each)


def canonical_rejects(consolidated: DataFrame) -> DataFrame:
    """Records that cannot be loaded, with the first missing natural-key part as reason."""
    return consolidated.withColumn("reason", C.first_null(REQUIRED_PARTS)).where(F.col("reason").isNotNull())


def loadable(consolidated: DataFrame) -> DataFrame:
    """Records whose natural keys are complete; only these reach the warehouse."""
    return consolidated.where(C.all_not_null(REQUIRED_PARTS))


def feed_join_orphans(feeds: Feeds) -> DataFrame:
    """Feed order rows lost because their partner row in the same source is missing."""
    listings = feeds.craft_market_masters_products.select("product_id", "craftsman_id").distinct()
    source2 = feeds.craft_market_orders_customers.join(listings, ["product_id", "craftsman_id"], "left_anti").select(
        F.lit("source2").alias("feed"), "order_id", F.lit("listing").alias("missing")
    )

    craftsmen = feeds.craft_market_craftsmans.select("craftsman_id").distinct().withColumn("_has_k", F.lit(True))
    customers3 = feeds.craft_market_customers.select("customer_id").distinct().withColumn("_has_c", F.lit(True))
    flagged = feeds.craft_market_orders.join(craftsmen, "craftsman_id", "left").join(customers3, "customer_id", "left")
    no_k, no_c = F.col("_has_k").isNull(), F.col("_has_c").isNull()
    source3 = flagged.where(no_k | no_c).select(
        F.lit("source3").alias("feed"),
        "order_id",
        F.when(no_k & no_c, "both").when(no_k, "craftsman").otherwise("customer").alias("missing"),
    )

    customers4 = feeds.external_customers.select("customer_id").distinct()
    source4 = feeds.craft_products_orders.join(customers4, "customer_id", "left_anti").select(
        F.lit("source4").alias("feed"), "order_id", F.lit("customer").alias("missing")
    )
    return source2.unionByName(source3).unionByName(source4)


def cross_feed_duplicates(feeds: Feeds) -> DataFrame:
    """Rows the consolidation removes as exact repeats, by the set of feeds they occur in.

    Feed membership is a 4-bit mask combined with ``bit_or``, which keeps the
    aggregation hash-based and its state fixed-size however many copies a row has.
    """
    tagged = reduce(
        DataFrame.unionByName,
        [df.withColumn("_feed_bit", F.lit(1 << (n - 1))) for n, df in feed_outputs(feeds).items()],
    )
    groups = tagged.groupBy(*schemas.CANONICAL_COLUMNS).agg(
        F.count(F.lit(1)).alias("_rows"), F.bit_or("_feed_bit").alias("_mask")
    )
    names = F.concat_ws(
        ",", *[F.when(F.col("_mask").bitwiseAND(1 << (n - 1)) != 0, F.lit(str(n))) for n in range(1, 5)]
    )
    return (
        groups.where(F.col("_rows") >= 2)
        .groupBy(names.alias("feeds"))
        .agg(
            F.count(F.lit(1)).alias("distinct_rows"),
            (F.sum("_rows") - F.count(F.lit(1))).alias("copies_removed"),
        )
    )


DIMENSION_TUPLES = {
    "craftsman": ["craftsman_name", "craftsman_address", "craftsman_birthday", "craftsman_email"],
    "product": ["product_name", "product_description", "product_type", "product_price"],
    "customer": ["customer_name", "customer_address", "customer_birthday", "customer_email"],
}


def dimension_rows(batch: DataFrame, table: str) -> DataFrame:
    """Distinct attribute tuples of one dimension (the input of its upsert)."""
    spec = schemas.DIMENSIONS[table]
    return batch.select(*spec["keys"], *spec["updates"]).distinct()


def distinct_dimension_rows(batch: DataFrame) -> DataFrame:
    """Distinct attribute tuples of every dimension, as text arrays."""
    parts = [
        batch.select(*cols).distinct().select(F.lit(entity).alias("entity"), C.key_parts(cols).alias("attributes"))
        for entity, cols in DIMENSION_TUPLES.items()
    ]
    return reduce(DataFrame.unionByName, parts)


CONFLICT_SPECS = {
    "craftsman": (["craftsman_name", "craftsman_email"], ["craftsman_address", "craftsman_birthday"]),
    "customer": (["customer_name", "customer_email"], ["customer_address", "customer_birthday"]),
    "product": (["product_name", "product_description", "product_price"], ["product_type"]),
    "order": (
        [
            "craftsman_name",
            "craftsman_email",
            "customer_name",
            "customer_email",
            "product_name",
            "product_description",
            "product_price",
            "order_created_date",
        ],
        ["order_completion_date", "order_status"],
    ),
}


def match_key_conflicts(batch: DataFrame) -> DataFrame:
    """Natural keys that arrive with two or more distinct attribute tuples in one batch."""
    parts = []
    for entity, (keys, values) in CONFLICT_SPECS.items():
        versions = batch.select(*keys, *values).distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("versions"))
        parts.append(
            versions.where(F.col("versions") >= 2).select(
                F.lit(entity).alias("entity"), C.key_parts(keys).alias("key_parts"), "versions"
            )
        )
    return reduce(DataFrame.unionByName, parts)
