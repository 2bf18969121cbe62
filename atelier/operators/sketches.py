"""Approximate aggregates: quantile and distinct-count sketches, and heavy categories.

The sketches are Spark's mergeable built-ins: ``percentile_approx`` (a Greenwald-
Khanna summary) and ``approx_count_distinct`` (HyperLogLog++).  Both keep a
bounded buffer per group and merge partial buffers across tasks, so a month or a
craftsman holding a third of all orders costs no more memory than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Relative rank error of the quantile sketch is 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
HEAVY_SHARE = 0.05


def approx_median_lead_time(orders: DataFrame) -> DataFrame:
    """Per month: a lead time within 1% rank error of the median, and the exact count."""
    timed = orders.where(F.col("lead_time_days").isNotNull())
    return timed.groupBy("report_period").agg(
        F.percentile_approx("lead_time_days", 0.5, QUANTILE_ACCURACY).cast("int").alias("approx_median"),
        F.count(F.lit(1)).alias("n"),
    )


def approx_distinct_customers_per_craftsman(detail: DataFrame) -> DataFrame:
    """Per craftsman: exact orders and an estimate of distinct customers."""
    return detail.groupBy("craftsman_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("approx_customers"),
    )


def heavy_categories(orders: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Per month, the product types holding at least ``share`` of the month's orders.

    The (month, type) groups are few -- four years of months times a fixed set of
    types -- so the counts are exact after partial aggregation, which is cheaper
    than any sketch and meets every error bound.  The month total is a window over
    that month's handful of type rows.
    """
    counts = orders.groupBy("report_period", "product_type").agg(F.count(F.lit(1)).alias("approx_orders"))
    month_total = F.sum("approx_orders").over(Window.partitionBy("report_period"))
    return (
        counts.withColumn("_total", month_total)
        .where(F.col("approx_orders") >= F.lit(share) * F.col("_total"))
        .select("report_period", "product_type", "approx_orders")
    )
