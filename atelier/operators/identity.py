"""Grouping customer records from all sources into persons.

A node is one customer id in one source table; all of its rows belong to it.  Two
nodes link when any of their rows share an email key (trimmed, lower-cased).
Persons are the connected components of the graph that joins every node to its email
keys; email keys order before nodes in it, so a component is named by its smallest one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.operators.components import connected_components


def email_key(email) -> F.Column:
    """Email with surrounding white space removed and lower-cased; NULL stays NULL."""
    return F.lower(F.regexp_replace(email, r"(?U)^\s+|\s+$", ""))


def customer_nodes(tables: dict[str, DataFrame]) -> DataFrame:
    """(source_table, customer_id, email_key) rows of every customer table."""
    parts = [
        df.select(F.lit(name).alias("source_table"), "customer_id", email_key(F.col("customer_email")).alias("key"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def _node_key() -> F.Column:
    """One non-NULL join key per node, so a NULL customer id is still one node."""
    return F.concat_ws(
        "\u0000", F.col("source_table"), F.coalesce(F.col("customer_id").cast("string"), F.lit("\u0001"))
    )


def connected_customers(rows: DataFrame) -> DataFrame:
    """One row per node with its component's smallest email key and the component size."""
    keyed = rows.withColumn("node", _node_key())
    nodes = keyed.select("node", "source_table", "customer_id").distinct()
    links = keyed.where(F.col("key").isNotNull()).select(
        F.concat(F.lit("a"), "key").alias("a"), F.concat(F.lit("b"), "node").alias("b")
    )
    labels = (
        connected_components(links)
        .where(F.col("node").startswith("b"))
        .select(F.expr("substring(node, 2)").alias("node"), F.expr("substring(component, 2)").alias("label"))
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    labelled = labels.join(sizes, "label").select("node", F.col("label").alias("cluster_key"), "cluster_size")
    return nodes.join(labelled, "node", "left").select(
        "source_table",
        "customer_id",
        "cluster_key",
        F.coalesce(F.col("cluster_size"), F.lit(1)).cast("long").alias("cluster_size"),
    )


def surviving_customers(customer: DataFrame) -> DataFrame:
    """One row per person held by several customer rows, for each of these rows: its survivor.

    Rows are one person when their emails are equal but for surrounding white space and
    letter case.  The row with the greatest email and then name (by code point, NULL
    lowest) survives, and of equal ones that with the smallest id.  Returns
    ``customer_id``, ``survivor_id`` and ``records`` (rows of the person).
    """
    keyed = customer.select("customer_id", "customer_email", "customer_name",
                            email_key(F.col("customer_email")).alias("key")).where(F.col("key") != "")
    best = F.max(F.struct("customer_email", "customer_name", (-F.col("customer_id")).alias("id")))
    persons = keyed.groupBy("key").agg((-best["id"]).alias("survivor_id"), F.count(F.lit(1)).alias("records"))
    return keyed.join(persons.where(F.col("records") > 1), "key").select("customer_id", "survivor_id", "records")


def merge_customers(customer: DataFrame, fact: DataFrame, survivors: DataFrame, stamp) -> tuple[DataFrame, DataFrame]:
    """The customers without merged rows, and the fact with its orders moved to the survivors.

    Moved orders get the load stamp ``stamp``, so that a later refresh recomputes the
    survivors.  No order is dropped, even when two now have the same match key.
    """
    moved = survivors.where(F.col("customer_id") != F.col("survivor_id")).select("customer_id", "survivor_id")
    kept = customer.join(moved, "customer_id", "left_anti")
    is_moved = F.col("survivor_id").isNotNull()
    orders = (
        fact.join(moved, "customer_id", "left")
        .withColumn("customer_id", F.coalesce("survivor_id", "customer_id"))
        .withColumn("load_dttm", F.when(is_moved, stamp).otherwise(F.col("load_dttm")))
    )
    return kept.select(*customer.columns), orders.select(*fact.columns)
