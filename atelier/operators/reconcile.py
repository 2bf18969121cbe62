"""What became of every order row of the feeds.

A feed's canonical records keep all columns of its order row, so the rows and the
records made from them meet in one grouping by these columns; no row is joined back
by an id, which other feeds use for other orders.  Rows, records and match keys are wide,
so 128-bit hashes stand for them in every grouping.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atelier import schemas
from atelier.functions import columns as C
from atelier.operators.consolidate import CONFLICT_SPECS, REQUIRED_PARTS
from atelier.session import stage
from atelier.sources.feeds import feed_outputs
from atelier.sources.tables import Feeds

ORDER_TABLES = {1: "craft_market_wide", 2: "craft_market_orders_customers", 3: "craft_market_orders",
                4: "craft_products_orders"}
MATCH_KEY, ORDER_VALUES = CONFLICT_SPECS["order"]


def feed_reconciliation(feeds: Feeds) -> DataFrame:
    """Order rows and match keys per feed and outcome.

    ``orphan``: the row finds no partner row in its source.  ``rejected``: none of its
    records can be loaded.  ``loaded``: one of them holds the completion date and status
    that the load keeps for their match key.  ``superseded``: another record's are kept.
    """
    rows = stage(row_outcomes(feeds), "row_outcomes")
    counts = rows.groupBy("feed", "outcome").agg(F.sum("copies").alias("order_rows"))
    keys = rows.select("feed", "outcome", F.explode_outer("match_keys").alias("match_key"))
    distinct = keys.groupBy("feed", "outcome").agg(F.countDistinct("match_key").alias("match_keys"))
    return counts.join(distinct, ["feed", "outcome"]).select(
        F.concat(F.lit("source"), "feed").alias("feed"), "outcome", "order_rows", "match_keys"
    )


def _identity(columns: list[str]) -> Column:
    """Two 64-bit hashes of the columns in their canonical types, which tell NULLs apart by place."""
    values = [F.col(c).cast(schemas.CANONICAL[c].dataType) for c in columns]
    missing = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return F.struct(F.xxhash64(missing, *values).alias("high"), F.xxhash64(*values, missing).alias("low"))


def _judged_records(feeds: Feeds) -> DataFrame:
    """The order row (feed, row) of each record, its match key if it can be loaded, and whether it wins that key."""
    records = reduce(DataFrame.unionByName, [
        df.select(F.lit(n).alias("feed"), _identity(feeds.get(ORDER_TABLES[n]).columns).alias("row"),
                  F.when(C.all_not_null(REQUIRED_PARTS), _identity(MATCH_KEY)).alias("match_key"), *ORDER_VALUES)
        for n, df in feed_outputs(feeds).items()
    ])
    # Records without a match key are spread by their rows; repeats are dropped before keys are compared.
    records = records.withColumn("group", F.coalesce("match_key", "row")).repartition("group").distinct()
    values = F.struct(*ORDER_VALUES)
    winner = F.max(values).over(Window.partitionBy("group"))
    return records.select("feed", "row", "match_key",
                          (F.col("match_key").isNotNull() & values.eqNullSafe(winner)).alias("wins"))


def row_outcomes(feeds: Feeds) -> DataFrame:
    """Each different order row of the feeds with its copies, outcome and match keys.

    The set of keys is as small as the number of partner rows that differ.
    """
    made = _judged_records(feeds).withColumn("copies", F.lit(0))
    given = reduce(DataFrame.unionByName, [
        feeds.get(t).select(F.lit(n).alias("feed"), _identity(feeds.get(t).columns).alias("row"), F.lit(1).alias("copies"))
        for n, t in ORDER_TABLES.items()
    ])
    grouped = given.unionByName(made, allowMissingColumns=True).groupBy("feed", "row").agg(
        F.sum("copies").alias("copies"), F.collect_set("match_key").alias("match_keys"), F.max("wins").alias("wins")
    )
    outcome = (
        F.when(F.col("wins").isNull(), "orphan").when(F.col("wins"), "loaded")
        .when(F.size("match_keys") > 0, "superseded").otherwise("rejected")
    )
    return grouped.select("feed", outcome.alias("outcome"), "copies", "match_keys")
