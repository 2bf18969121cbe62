"""Forecasts of the platform's income per product category, and how earlier ones would have done."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.functions import columns as C


def income_forecast(
    orders: DataFrame, cutoffs: list[datetime.date], open_month: datetime.date, horizon: int = 3, decay: float = 0.8
) -> DataFrame:
    """Expected income of each category in the ``horizon`` months from each cutoff, beside what came.

    ``orders`` are order_detail rows; cutoffs are first days of months.  The forecast is the mean
    income of the months from the category's first order to the cutoff, each month weighing
    ``decay`` times the next one.  Large single orders make any one month a poor guide, while older
    months say less about the present.  Months without orders count as zero.  Actual income is NULL
    from ``open_month`` on, as those months are not over.  Categories are few, and each adds a row
    per month, so everything after the first aggregation is small.
    """
    monthly = orders.groupBy("product_type", F.trunc("order_created_date", "month").alias("month")).agg(
        C.platform_income(F.coalesce(F.sum("product_price"), F.lit(0))).alias("income")
    )
    cutoff = F.explode(F.array(*[F.lit(c) for c in cutoffs]))
    age = F.months_between("cutoff", "month").cast("int")
    # The weights of n months add up to (1 - decay^n) / (1 - decay).
    expected = F.sum(F.col("income").cast("double") * F.pow(F.lit(decay), F.col("age") - 1)) * (1 - decay)
    forecast = (
        monthly.select("product_type", "month", "income", cutoff.alias("cutoff"))
        .where("month < cutoff")
        .withColumn("age", age)
        .groupBy("cutoff", "product_type")
        .agg((expected / (1 - F.pow(F.lit(decay), F.max("age")))).alias("expected"))
        .select(
            "cutoff",
            F.explode(F.transform(F.sequence(F.lit(0), F.lit(horizon - 1)), lambda n: F.add_months("cutoff", n))).alias("target_month"),
            "product_type",
            F.round("expected", 2).alias("forecast_income"),
        )
    )
    came = monthly.select(F.col("product_type").alias("type"), "month", "income")
    same = F.col("product_type").eqNullSafe(F.col("type")) & (F.col("target_month") == F.col("month"))
    actual = F.when(F.col("target_month") < F.lit(open_month), F.coalesce("income", F.lit(0)))
    return forecast.join(came, same, "left").select(
        "cutoff", "target_month", "product_type", "forecast_income", actual.cast("decimal(25,2)").alias("actual_income")
    )
