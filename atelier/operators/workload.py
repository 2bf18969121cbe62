"""How many orders craftsmen have on hand at once.

Each order is two events, a start and an end, so its cost does not depend on how long it
lasts.  Events are summed by craftsman and day before the running total, which leaves at
most one row per day for a craftsman with very many orders.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atelier.functions import columns as C

OPEN_STATUSES = ("created", "in progress", "delivery")


def craftsman_workload(orders: DataFrame, as_of: datetime.date) -> DataFrame:
    """Per craftsman and month with an order on hand: the peak, its first day and the daily average.

    ``orders`` are order_detail rows; those created after ``as_of`` are left out.  An order is on
    hand from its creation to the day before its completion.  One not completed by ``as_of`` is on
    hand through that day if its status is an open one; otherwise its end is unknown and it counts
    on no day.  The average is over the days of the month up to ``as_of``.
    """
    today = F.lit(as_of)
    status = F.translate(F.regexp_replace(F.lower("order_status"), r"^\s+|\s+$", ""), "_", " ")
    end = F.when(F.col("order_completion_date") <= today, F.col("order_completion_date")).when(
        status.isin(*OPEN_STATUSES), F.date_add(today, 1)
    )
    held = orders.select("craftsman_id", F.col("order_created_date").alias("start"), end.alias("end")).where(
        (F.col("start") <= today) & (F.col("start") < F.col("end"))
    )
    events = F.explode(
        F.array(F.struct(F.col("start").alias("day"), F.lit(1).alias("change")),
                F.struct(F.col("end").alias("day"), F.lit(-1).alias("change")))
    )
    changes = (
        held.select("craftsman_id", events.alias("e"))
        .groupBy("craftsman_id", F.col("e.day").alias("day"))
        .agg(F.sum("e.change").alias("change"))
    )
    by_day = Window.partitionBy("craftsman_id").orderBy("day")
    levels = changes.select(
        "craftsman_id",
        "day",
        F.date_sub(F.lead("day").over(by_day), 1).alias("last_day"),
        F.sum("change").over(by_day).alias("on_hand"),
    ).where("on_hand > 0")
    months = F.explode(F.sequence(F.trunc("day", "month"), F.trunc("last_day", "month"), F.expr("interval 1 month")))
    spans = levels.withColumn("month", months).select(
        "craftsman_id",
        "month",
        "on_hand",
        F.greatest("day", "month").alias("day"),
        F.least("last_day", F.last_day("month")).alias("last_day"),
    )
    highest = F.max(F.struct("on_hand", (-F.unix_date("day")).alias("earliest")))
    days = F.datediff(F.least(F.last_day("month"), today), F.col("month")) + 1
    return (
        spans.groupBy("craftsman_id", "month")
        .agg(highest.alias("peak"), F.sum(F.col("on_hand") * (F.datediff("last_day", "day") + 1)).alias("order_days"))
        .select(
            "craftsman_id",
            "month",
            F.col("peak.on_hand").alias("peak_orders"),
            F.date_from_unix_date(-F.col("peak.earliest")).alias("peak_day"),
            C.exact_average("order_days", days).cast("decimal(15,2)").alias("avg_orders"),
        )
    )
