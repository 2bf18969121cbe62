"""The monthly customer report and its building blocks.

One report row per customer and month of order creation, for months with orders:
lifetime value, platform income, order count, average price, median lead time,
favourite category (per month) and favourite craftsman (all time), and order
counts by status.

Plan shape.  The reportable orders, cut to seven columns, are persisted for the three
consumers -- monthly metrics, category ranking and craftsman ranking -- so the fact is
scanned and star-joined once.  Rankings are ``min(struct(-count, tie-break))`` aggregates rather than windows, so they get
partial aggregation and a customer with a third of all orders never lands whole in
one task.  Lifetime value is a window sum over the customer's (at most a few dozen)
monthly rows.  The exact median is Spark's ``percentile``; its buffer holds distinct
lead times, which are bounded by the time span.
"""

from __future__ import annotations


from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atelier import schemas
from atelier.functions import columns as C
from atelier.session import broadcast_if_small, stage

CUSTOMER_ATTRS = ["customer_name", "customer_address", "customer_birthday", "customer_email"]

STAR_COLUMNS = [
    "order_id", "order_created_date", "order_completion_date", "order_status", "order_load_dttm",
    "craftsman_id", "craftsman_name", "craftsman_address", "craftsman_birthday", "craftsman_email",
    "craftsman_load_dttm",
    "customer_id", "customer_name", "customer_address", "customer_birthday", "customer_email",
    "customer_load_dttm",
    "product_id", "product_name", "product_description", "product_type", "product_price", "product_load_dttm",
]

DETAIL_COLUMNS = [
    "order_id", "customer_id", *CUSTOMER_ATTRS, "craftsman_id", "product_id", "product_price", "product_type",
    "order_created_date", "order_completion_date", "order_status", "lead_time_days", "report_period",
]

STATUS_COUNT_COLUMNS = [
    "count_month_order_created",
    "count_month_order_in_progress",
    "count_month_order_delivery",
    "count_month_order_done",
    "count_month_order_not_done",
]


def join_dimensions(fact: DataFrame, craftsman: DataFrame, customer: DataFrame, product: DataFrame,
                    how: str = "inner") -> DataFrame:
    """The fact with the columns of its three dimensions, moving as few of their attributes as possible.

    A join carries along what earlier ones attached.  So products, with their long descriptions,
    come last of the dimensions that may need a shuffle; craftsmen, the smallest, follow by
    broadcast if they are small enough and else come first.
    """
    craftsmen, small = broadcast_if_small(craftsman)
    first, last = (fact, craftsmen) if small else (fact.join(craftsmen, "craftsman_id", how), None)
    joined = first.join(customer, "customer_id", how).join(product, "product_id", how)
    return joined if last is None else joined.join(last, "craftsman_id", how)


def star_join(fact: DataFrame, craftsman: DataFrame, customer: DataFrame, product: DataFrame) -> DataFrame:
    """The fact with every attribute and load stamp of its three dimensions (inner joins)."""
    f = fact.withColumnRenamed("load_dttm", "order_load_dttm")
    k = craftsman.withColumnRenamed("load_dttm", "craftsman_load_dttm")
    c = customer.withColumnRenamed("load_dttm", "customer_load_dttm")
    p = product.withColumnRenamed("load_dttm", "product_load_dttm")
    return join_dimensions(f, k, c, p).select(*STAR_COLUMNS)


def order_detail(fact: DataFrame, craftsman: DataFrame, customer: DataFrame, product: DataFrame) -> DataFrame:
    """One reportable row per fact row: all three dimensions exist and the created date is set."""
    return (
        fact.where(F.col("order_created_date").isNotNull())
        .join(craftsman.select("craftsman_id"), "craftsman_id", "left_semi")
        .join(product.select("product_id", "product_price", "product_type"), "product_id")
        .join(customer.select("customer_id", *CUSTOMER_ATTRS), "customer_id")
        .withColumn("lead_time_days", C.lead_time_days("order_created_date", "order_completion_date"))
        .withColumn("report_period", C.report_period("order_created_date"))
        .select(*DETAIL_COLUMNS)
    )


def complete_customers(customer: DataFrame) -> DataFrame:
    """Customers whose report attributes are all present (the report's NOT NULL columns)."""
    return customer.where(C.all_not_null(CUSTOMER_ATTRS))


def reportable_orders(
    fact: DataFrame,
    craftsman: DataFrame,
    customer: DataFrame | None,
    product: DataFrame,
    complete_only: bool = True,
) -> DataFrame:
    """The narrow order rows the report aggregates, keyed by ids only.

    Without ``customer`` the orders of all customers are returned, for callers that join the
    customers to what they aggregate per customer.
    """
    orders = fact.where(F.col("order_created_date").isNotNull())
    if customer is not None:
        customers = complete_customers(customer) if complete_only else customer
        orders = orders.join(customers.select("customer_id"), "customer_id", "left_semi")
    return (
        orders.join(craftsman.select("craftsman_id"), "craftsman_id", "left_semi")
        .join(product.select("product_id", "product_price", "product_type"), "product_id")
        .select(
            "order_id",
            "customer_id",
            "craftsman_id",
            "product_id",
            "product_price",
            "product_type",
            "order_status",
            C.lead_time_days("order_created_date", "order_completion_date").alias("lead_time_days"),
            C.report_period("order_created_date").alias("report_period"),
        )
    )


def monthly_metrics(orders: DataFrame) -> DataFrame:
    """Per customer and month: spend, orders, raw median, lead-time count, status counts."""
    status = F.col("order_status")
    return orders.groupBy("customer_id", "report_period").agg(
        F.sum("product_price").alias("month_spend"),
        F.count(F.lit(1)).alias("count_month_orders"),
        F.percentile("lead_time_days", F.lit(0.5)).alias("median_raw"),
        F.count("lead_time_days").alias("lead_time_orders"),
        F.count_if(status == "created").alias("count_month_order_created"),
        F.count_if(status == "in progress").alias("count_month_order_in_progress"),
        F.count_if(status == "delivery").alias("count_month_order_delivery"),
        F.count_if(status == "done").alias("count_month_order_done"),
        F.count_if(status != "done").alias("count_month_order_not_done"),
    )


def category_frequency(orders: DataFrame) -> DataFrame:
    """Orders per customer, month and product type; a NULL type is its own group."""
    return orders.groupBy("customer_id", "report_period", "product_type").agg(F.count(F.lit(1)).alias("orders"))


def craftsman_frequency(orders: DataFrame) -> DataFrame:
    """Orders per customer and craftsman over all months and statuses."""
    return orders.groupBy("customer_id", "craftsman_id").agg(F.count(F.lit(1)).alias("orders"))


def top_category(category_counts: DataFrame) -> DataFrame:
    """Most ordered type per customer and month; ties to the smallest, NULL ranked last."""
    pick = F.min(
        F.struct(
            (-F.col("orders")).alias("neg"),
            F.col("product_type").isNull().alias("is_null"),
            F.col("product_type").alias("product_type"),
        )
    ).alias("w")
    return category_counts.groupBy("customer_id", "report_period").agg(pick).select(
        "customer_id",
        "report_period",
        F.col("w.product_type").alias("top_month_product_category"),
        (-F.col("w.neg")).alias("orders"),
    )


def top_craftsman(craftsman_counts: DataFrame) -> DataFrame:
    """Most used craftsman per customer over all time; ties to the smallest id."""
    pick = F.min(F.struct((-F.col("orders")).alias("neg"), F.col("craftsman_id").alias("craftsman_id"))).alias("w")
    return craftsman_counts.groupBy("customer_id").agg(pick).select(
        "customer_id",
        F.col("w.craftsman_id").alias("top_craftsman_id"),
        (-F.col("w.neg")).alias("orders"),
    )


def report_candidates(orders: DataFrame) -> DataFrame:
    """Unconformed report values per customer and month, staged, before type narrowing.

    The joined orders are persisted, cut to the columns used, so that three aggregations
    share one scan and one star join; each aggregates before it shuffles.  The result is
    staged in the shared checkpoint folder and the orders are released.  Persisted blocks
    lost with an executor are recomputed from the lineage.
    """
    orders = orders.select(
        "customer_id", "report_period", "craftsman_id", "product_type", "product_price", "order_status", "lead_time_days"
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        monthly = monthly_metrics(orders)
        categories = top_category(category_frequency(orders)).drop("orders")
        craftsmen = top_craftsman(craftsman_frequency(orders)).drop("orders")
        by_customer = Window.partitionBy("customer_id")
        candidates = (
            monthly.join(categories, ["customer_id", "report_period"])
            .withColumn("ltv_raw", F.sum("month_spend").over(by_customer))
            .join(craftsmen, "customer_id")
            .withColumn("income_raw", C.platform_income("month_spend"))
            .withColumn("avg_raw", C.exact_average("month_spend", "count_month_orders"))
            .withColumn("median_rounded", F.bround(F.col("median_raw"), 0))
        )
        return stage(candidates, "report_candidates")
    finally:
        orders.unpersist()


def contract_rules(candidates: DataFrame) -> DataFrame:
    """One row per candidate row and broken column rule."""
    checks = [
        *[(F.col(a).isNull(), f"null {a}") for a in CUSTOMER_ATTRS],
        (F.col("median_rounded") > C.SMALLINT_MAX, "median overflow"),
        (F.col("avg_raw") >= F.lit(C.AVG_LIMIT), "average overflow"),
        (
            (F.abs(F.col("income_raw")) >= F.lit(C.MONEY_LIMIT)) | (F.abs(F.col("ltv_raw")) >= F.lit(C.MONEY_LIMIT)),
            "income overflow",
        ),
    ]
    rules = F.filter(F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]), lambda x: x.isNotNull())
    return candidates.select("customer_id", "report_period", F.explode(rules).alias("rule"))


def conform_report(candidates: DataFrame) -> DataFrame:
    """Narrow candidate values to the report's column types, failing on overflow."""
    def money(c: str, msg: str):
        return C.fail_when(F.abs(F.col(c)) >= F.lit(C.MONEY_LIMIT), msg, F.col(c)).cast("decimal(15,2)")

    return candidates.select(
        "customer_id",
        *CUSTOMER_ATTRS,
        money("ltv_raw", "customer_ltv does not fit decimal(15,2)").alias("customer_ltv"),
        money("income_raw", "platform_income_month does not fit decimal(15,2)").alias("platform_income_month"),
        "count_month_orders",
        C.fail_when(
            F.col("avg_raw") >= F.lit(C.AVG_LIMIT), "avg_month_price_order does not fit decimal(10,2)", F.col("avg_raw")
        )
        .cast("decimal(10,2)")
        .alias("avg_month_price_order"),
        C.fail_when(
            F.col("median_rounded") > C.SMALLINT_MAX,
            "median_month_order_lead_time_days does not fit smallint",
            F.col("median_rounded"),
        )
        .cast("smallint")
        .alias("median_month_order_lead_time_days"),
        "top_month_product_category",
        "top_craftsman_id",
        *STATUS_COUNT_COLUMNS,
        "report_period",
    )


def with_customer_attributes(df: DataFrame, customer: DataFrame) -> DataFrame:
    return df.join(customer.select("customer_id", *CUSTOMER_ATTRS), "customer_id")


def report_rows(fact: DataFrame, craftsman: DataFrame, customer: DataFrame, product: DataFrame) -> DataFrame:
    """Report rows without ids: complete customers only, conformed to the report types."""
    orders = reportable_orders(fact, craftsman, None, product)
    candidates = with_customer_attributes(report_candidates(orders), complete_customers(customer))
    return conform_report(candidates).select(*schemas.REPORT_VALUE_COLUMNS)


def column_contract_violations(
    fact: DataFrame, craftsman: DataFrame, customer: DataFrame, product: DataFrame
) -> DataFrame:
    """Candidate rows of every customer, NULL attributes included, with each broken rule."""
    orders = reportable_orders(fact, craftsman, None, product)
    candidates = with_customer_attributes(report_candidates(orders), customer)
    return contract_rules(candidates)


CRAFTSMAN_ATTRS = ["craftsman_name", "craftsman_address", "craftsman_birthday", "craftsman_email"]


def craftsman_report(fact: DataFrame, craftsman: DataFrame, customer: DataFrame, product: DataFrame) -> DataFrame:
    """One row per craftsman and month of order creation, the seller-side twin of the report.

    Orders are those of ``order_detail``.  The platform takes 10% of the month's
    spend, rounded to cents, and the craftsman the rest; orders without a price enter
    neither sums nor the average, which are 0 if no price is known.  The average price, the
    median lead time, the favourite category (ties to the smallest, NULL last) and
    the status counts follow the customer report's rules.  Distinct customers are a
    two-level aggregation on (craftsman, month, customer), so the hot craftsman's
    customers spread over many tasks.  Both aggregations read the same persisted orders.
    """
    orders = order_detail(fact, craftsman, customer, product).select(
        "craftsman_id", "report_period", "customer_id", "product_type", "product_price", "order_status", "lead_time_days"
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return stage(_craftsman_rows(orders, craftsman), "craftsman_report")
    finally:
        orders.unpersist()


def _craftsman_rows(orders: DataFrame, craftsman: DataFrame) -> DataFrame:
    status = F.col("order_status")
    monthly = orders.groupBy("craftsman_id", "report_period").agg(
        F.coalesce(F.sum("product_price"), F.lit(0)).cast("decimal(25,2)").alias("month_spend"),
        F.count("product_price").alias("priced_orders"),
        F.count(F.lit(1)).alias("count_month_orders"),
        F.countDistinct("customer_id").alias("count_month_customers"),
        F.percentile("lead_time_days", F.lit(0.5)).alias("median_raw"),
        F.count_if(status == "created").alias("count_month_order_created"),
        F.count_if(status == "in progress").alias("count_month_order_in_progress"),
        F.count_if(status == "delivery").alias("count_month_order_delivery"),
        F.count_if(status == "done").alias("count_month_order_done"),
        F.count_if(status != "done").alias("count_month_order_not_done"),
    )
    types = orders.groupBy("craftsman_id", "report_period", "product_type").agg(F.count(F.lit(1)).alias("orders"))
    pick = F.min(
        F.struct(
            (-F.col("orders")).alias("neg"),
            F.col("product_type").isNull().alias("is_null"),
            F.col("product_type").alias("product_type"),
        )
    ).alias("w")
    top = types.groupBy("craftsman_id", "report_period").agg(pick).select(
        "craftsman_id", "report_period", F.col("w.product_type").alias("top_month_product_category")
    )
    median = F.bround(F.col("median_raw"), 0)
    return (
        monthly.join(top, ["craftsman_id", "report_period"])
        .join(craftsman.select("craftsman_id", *CRAFTSMAN_ATTRS), "craftsman_id")
        .select(
            "craftsman_id",
            *CRAFTSMAN_ATTRS,
            (F.col("month_spend") - C.platform_income("month_spend")).cast("decimal(15,2)")
            .alias("craftsman_income_month"),
            C.platform_income("month_spend").cast("decimal(15,2)").alias("platform_income_month"),
            "count_month_orders",
            "count_month_customers",
            C.exact_average("month_spend", F.greatest("priced_orders", F.lit(1))).cast("decimal(10,2)")
            .alias("avg_month_price_order"),
            C.fail_when(median > C.SMALLINT_MAX, "median lead time does not fit smallint", median)
            .cast("smallint")
            .alias("median_month_order_lead_time_days"),
            "top_month_product_category",
            *STATUS_COUNT_COLUMNS,
            "report_period",
        )
    )
