"""How long customers stay, and who is likely to order next month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atelier.session import stage


def customer_retention(orders: DataFrame) -> DataFrame:
    """Cohorts of customers by their first month, followed month by month.

    Orders are first summed per customer and month; from there on all tables are as
    small as the number of months squared.  Every cohort gets a row for each month from
    its own to the latest month with any order, also for months in which it bought
    nothing.  Spending to date is divided by all customers of the cohort.
    """
    monthly = stage(
        orders.groupBy("customer_id", "report_period").agg(F.sum("product_price").alias("spend")), "customer_months"
    )
    first = monthly.groupBy("customer_id").agg(F.min("report_period").alias("cohort_month"))
    cells = monthly.join(first, "customer_id").groupBy("cohort_month", "report_period").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("spend").alias("spend")
    )
    cells = stage(cells, "cohort_months")
    last = cells.agg(F.max("report_period").alias("last_month"))
    grid = (
        cells.where(F.col("cohort_month") == F.col("report_period"))
        .select("cohort_month", F.col("active_customers").alias("cohort_customers"))
        .join(F.broadcast(last))  # one row
        .withColumn("report_period", F.explode(F.expr("sequence(cohort_month, last_month, interval 1 month)")))
    )
    to_date = Window.partitionBy("cohort_month").orderBy("report_period")
    spend = F.coalesce("spend", F.lit(0)).cast("decimal(25,2)")
    return (
        grid.join(cells, ["cohort_month", "report_period"], "left")
        .withColumn("spend_month", spend)
        .withColumn("_to_date", F.sum("spend_month").over(to_date).cast("decimal(25,2)"))
        .select(
            "cohort_month",
            F.months_between("report_period", "cohort_month").cast("int").alias("months_since"),
            "cohort_customers",
            F.coalesce("active_customers", F.lit(0)).cast("long").alias("active_customers"),
            "spend_month",
            F.round(F.col("_to_date") / F.col("cohort_customers").cast("decimal(12,0)"), 2)
            .cast("decimal(25,2)").alias("avg_spend_to_date"),
        )
    )


LEARN_MONTHS = 6
PRIOR_CUSTOMERS = 50


def _steps(count: Column, per_doubling: int) -> Column:
    return F.floor(F.log2(count + 1) * per_doubling).cast("int")


def next_month_buyers(orders: DataFrame, target_months: list[dt.date], learn_months: int = LEARN_MONTHS,
                      prior: int = PRIOR_CUSTOMERS) -> DataFrame:
    """The chance that each customer orders in a month, from their orders before it.

    Customers are grouped by the orders they had made so far, those of the last twelve
    months, and the months since the last one.  The score is the share of customers in
    the same group who ordered, over the ``learn_months`` months before the target month;
    small groups lean on the wider group (by ``prior`` customers).  Everything about a target
    month comes from orders created before it, and shares are quotients of whole numbers, so
    later orders and the way the data is split never change a score.
    """
    spark = orders.sparkSession
    months = [(t, _months_before(t, back), back) for t in target_months for back in range(learn_months + 1)]
    snapshots = spark.createDataFrame(months, "target_month date, snapshot date, back int")
    monthly = orders.groupBy("customer_id", "report_period").agg(F.count(F.lit(1)).alias("orders"))
    wanted = sorted({s for _, s, _ in months})
    as_of = monthly.withColumn("snapshot", F.explode(F.array(*[F.lit(s) for s in wanted])))
    before = F.col("report_period") < F.col("snapshot")
    recent = before & (F.col("report_period") >= F.add_months("snapshot", -12))
    customers = stage(
        as_of.where(F.col("report_period") <= F.col("snapshot"))
        .groupBy("snapshot", "customer_id")
        .agg(
            _steps(F.sum(F.when(before, F.col("orders")).otherwise(0)), 3).alias("so_far"),
            _steps(F.sum(F.when(recent, F.col("orders")).otherwise(0)), 2).alias("last_year"),
            F.max(F.when(before, F.col("report_period"))).alias("last_month"),
            F.max(~before).cast("long").alias("ordered"),
        )
        .where(F.col("last_month").isNotNull())
        .withColumn("pause", F.least(F.months_between("snapshot", "last_month"), F.lit(13)).cast("int")),
        "customers_before_month",
    )
    groups = ["so_far", "last_year", "pause"]
    counts = (
        customers.groupBy("snapshot", *groups)
        .agg(F.count(F.lit(1)).alias("n"), F.sum("ordered").alias("k"))
        .join(F.broadcast(snapshots.where("back > 0")), "snapshot")
        .groupBy("target_month", *groups)
        .agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    )
    rate = F.lit(0.5)
    for depth in range(len(groups) + 1):
        same = Window.partitionBy("target_month", *groups[:depth])
        rate = (F.sum("k").over(same) + prior * rate) / (F.sum("n").over(same) + prior)
        counts = counts.withColumn(f"rate_{depth}", rate)
        rate = F.col(f"rate_{depth}")
    # Groups are steps of logarithms: some thousands at most, however many customers there are.
    counts = stage(counts, "order_rates")
    scored = customers.join(F.broadcast(snapshots.where("back = 0")), "snapshot").drop("snapshot")
    fallback = F.lit(0.0)
    for depth in range(len(groups) + 1):
        keys = ["target_month", *groups[:depth]]
        rates = counts.groupBy(*keys).agg(F.first(f"rate_{depth}").alias(f"known_{depth}"))
        scored = scored.join(F.broadcast(rates), keys, "left")
        fallback = F.coalesce(f"known_{depth}", fallback)
    return scored.select("target_month", "customer_id", fallback.alias("score"))


def _months_before(day: dt.date, months: int) -> dt.date:
    number = day.year * 12 + day.month - 1 - months
    return dt.date(number // 12, number % 12 + 1, 1)
