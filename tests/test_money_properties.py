"""Property test: report money and median columns equal exact decimal arithmetic.

Prices and lead times are drawn at random (made up for the test); each example is
aggregated by the report's own grain and monthly metrics.
"""

from __future__ import annotations

import statistics
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from atelier.functions import columns as C
from atelier.operators import report as rep

CENT = Decimal("0.01")
orders = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=3),
        st.integers(min_value=0, max_value=99_999_999),
        st.one_of(st.none(), st.integers(min_value=1, max_value=400)),
    ),
    min_size=1,
    max_size=25,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=orders)
def test_income_average_and_median_are_exact(spark, rows):
    frame = spark.createDataFrame(
        [(customer, Decimal(cents) / 100, lead) for customer, cents, lead in rows],
        "customer_id long, product_price decimal(15,2), lead_time_days int",
    ).select(
        "customer_id",
        F.lit("2024-01-01").cast("date").alias("report_period"),
        F.lit(1).cast("long").alias("craftsman_id"),
        F.lit("toys").alias("product_type"),
        F.lit("done").alias("order_status"),
        "lead_time_days",
        "product_price",
    )
    monthly = rep.monthly_metrics(frame).select(
        "customer_id",
        C.platform_income("month_spend").cast("decimal(15,2)").alias("income"),
        C.exact_average("month_spend", "count_month_orders").cast("decimal(10,2)").alias("avg"),
        F.bround("median_raw", 0).cast("int").alias("median"),
    )
    got = {r["customer_id"]: (r["income"], r["avg"], r["median"]) for r in monthly.collect()}
    for customer in {c for c, _, _ in rows}:
        prices = [Decimal(cents) / 100 for c, cents, _ in rows if c == customer]
        leads = [lead for c, _, lead in rows if c == customer and lead is not None]
        total = sum(prices)
        income = (total * Decimal("0.10")).quantize(CENT, rounding=ROUND_HALF_UP)
        average = (total / len(prices)).quantize(CENT, rounding=ROUND_HALF_UP)
        median = None
        if leads:
            median = int(Decimal(str(statistics.median(leads))).quantize(Decimal(1), rounding=ROUND_HALF_EVEN))
        assert got[customer] == (income, average, median)
