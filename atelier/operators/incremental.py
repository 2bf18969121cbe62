"""Change detection and row replacement for the incremental report refresh.

The load log holds the high-water mark of the last refresh.  An order is in the
delta when its fact row or any of its three dimension rows was written after it;
a changed craftsman or product therefore selects all of its orders, old ones too.
The unit of recomputation is the customer, because lifetime value and the
favourite craftsman span all of a customer's months and the median cannot be
maintained from stored totals.

Plan shape of the delta: each table is filtered on its own stamp (pushed down to
the Parquet scan), the sets of changed dimension ids are counted and broadcast to
the fact scan when under a fixed row bound (a shuffled join beyond it), and only
the surviving fact rows are star-joined -- against dimensions first cut down to
the delta's ids when the delta is small.  Filtering the full star join instead would shuffle
the whole fact to evaluate an OR across four tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier import schemas
from atelier.operators.keys import assign_ids
from atelier.operators.report import star_join
from atelier.session import BROADCAST_ROW_LIMIT, broadcast_if_small, max_long, max_micros, stage, ts_lit, utc_micros

WATERMARK_FLOOR = "1900-01-01 00:00:00"
STAMPS = ["order_load_dttm", "craftsman_load_dttm", "customer_load_dttm", "product_load_dttm"]


def read_watermark(log: DataFrame) -> int:
    """The newest logged load (epoch microseconds), or the 1900-01-01 floor for an empty log."""
    newest = max_micros(log, "load_dttm")
    return utc_micros(WATERMARK_FLOOR) if newest is None else newest


def changed_ids(dim: DataFrame, id_col: str, watermark: int) -> DataFrame:
    """Ids of dimension rows written after the watermark (the filter reaches the scan)."""
    return dim.where(F.col("load_dttm") > ts_lit(watermark)).select(id_col).distinct()


def changed_orders(
    fact: DataFrame, craftsman: DataFrame, customer: DataFrame, product: DataFrame, watermark: int
) -> DataFrame:
    """Star-join rows with any stamp strictly newer than the watermark, with one flag per stamp."""
    w = ts_lit(watermark)
    candidates = _candidates(fact, craftsman, customer, product, watermark)
    # The count reads only ids and stamps; a delta as large as the fact is never written out.
    if candidates.count() > BROADCAST_ROW_LIMIT:
        return _flagged(star_join(candidates, craftsman, customer, product), w)
    return _small_star(stage(candidates, "changed_orders"), craftsman, customer, product, w)


def changed_customers(
    fact: DataFrame, craftsman: DataFrame, customer: DataFrame, product: DataFrame, watermark: int
) -> DataFrame:
    """The customers of ``changed_orders``, each with the newest stamp of its changed orders (``newest``).

    An order is changed if its newest stamp is, so for a large delta the newest stamp of all of a
    customer's orders tells the same, and no order is moved with its attributes.
    """
    w = ts_lit(watermark)
    candidates = _candidates(fact, craftsman, customer, product, watermark)
    if candidates.count() <= BROADCAST_ROW_LIMIT:
        delta = _small_star(stage(candidates, "changed_orders"), craftsman, customer, product, w)
        return delta.groupBy("customer_id").agg(F.max(F.greatest(*STAMPS)).alias("newest"))

    def stamps(dim: DataFrame, id_col: str, name: str) -> DataFrame:
        return dim.select(id_col, F.col("load_dttm").alias(name))

    orders = fact.select("customer_id", "product_id", "craftsman_id", "load_dttm")
    for dim, id_col, name in ((product, "product_id", "_p"), (craftsman, "craftsman_id", "_k")):
        orders = orders.join(broadcast_if_small(stamps(dim, id_col, name), materialize=False)[0], id_col)
    newest = orders.groupBy("customer_id").agg(F.max(F.greatest("load_dttm", "_p", "_k")).alias("newest"))
    joined = newest.join(stamps(customer, "customer_id", "_c"), "customer_id")
    return joined.select("customer_id", F.greatest("newest", "_c").alias("newest")).where(F.col("newest") > w)


def _candidates(
    fact: DataFrame, craftsman: DataFrame, customer: DataFrame, product: DataFrame, watermark: int
) -> DataFrame:
    """Fact rows newer than the watermark, or with a dimension row that is."""
    w = ts_lit(watermark)

    def flagged_ids(dim: DataFrame, id_col: str, flag: str) -> DataFrame:
        ids = changed_ids(dim, id_col, watermark).withColumn(flag, F.lit(True))
        return broadcast_if_small(ids, materialize=False)[0]

    return (
        fact.join(flagged_ids(craftsman, "craftsman_id", "_k"), "craftsman_id", "left")
        .join(flagged_ids(customer, "customer_id", "_c"), "customer_id", "left")
        .join(flagged_ids(product, "product_id", "_p"), "product_id", "left")
        .where(
            (F.col("load_dttm") > w) | F.col("_k").isNotNull() | F.col("_c").isNotNull() | F.col("_p").isNotNull()
        )
        .drop("_k", "_c", "_p")
    )


def _small_star(candidates: DataFrame, craftsman: DataFrame, customer: DataFrame, product: DataFrame, w):
    """Star join of a small delta: each dimension is first cut down to the delta's ids.

    Only the id sets are broadcast (narrow, and no larger than the checked delta),
    so every dimension streams past them without a shuffle; the joins that remain
    are between small sets.
    """

    def used(dim: DataFrame, id_col: str) -> DataFrame:
        return dim.join(F.broadcast(candidates.select(id_col).distinct()), id_col, "left_semi")

    return _flagged(
        star_join(candidates, used(craftsman, "craftsman_id"), used(customer, "customer_id"),
                  used(product, "product_id")),
        w,
    )


def _flagged(star: DataFrame, w) -> DataFrame:
    return star.select(
        "*",
        (F.col("order_load_dttm") > w).alias("order_newer"),
        (F.col("craftsman_load_dttm") > w).alias("craftsman_newer"),
        (F.col("customer_load_dttm") > w).alias("customer_newer"),
        (F.col("product_load_dttm") > w).alias("product_newer"),
    )


def change_set(delta: DataFrame) -> DataFrame:
    """Customers to recompute, with how many of their orders are in the delta."""
    return delta.groupBy("customer_id").agg(F.count(F.lit(1)).alias("changed_orders"))


def next_watermark(delta: DataFrame, previous: int) -> int:
    """Newest of the delta's four stamps, or the previous watermark for an empty delta."""
    newest = max_micros(delta.select(F.greatest(*[F.col(s) for s in STAMPS]).alias("s")), "s")
    return previous if newest is None else max(newest, previous)


def split_new_existing(changed_customers: DataFrame, report: DataFrame) -> DataFrame:
    """Each change-set customer once, flagged new when the report holds no row of it."""
    reported = report.select("customer_id").distinct().withColumn("_reported", F.lit(True))
    return changed_customers.select("customer_id").join(reported, "customer_id", "left").select(
        "customer_id", F.col("_reported").isNull().alias("is_new")
    )


def customer_history(detail: DataFrame, changed_customers: DataFrame) -> DataFrame:
    """Every order, in every month, of the change-set customers (a semi-join: no fan-out)."""
    return detail.join(changed_customers.select("customer_id"), "customer_id", "left_semi")


def _with_existing_ids(report: DataFrame, rows: DataFrame, owners: DataFrame, owner: str = "customer_id",
                       highest_id: int | None = None) -> DataFrame:
    """Rows with the report's id for pairs it already holds and new ids for the rest.

    Only the ids of the given owners are looked up: the semi-join against that
    (usually small) set runs before the lookup join, so the whole report's keys are
    never shuffled for it.  An owner's months come as one list: rows that already lie by owner stay there.
    """
    key = [owner, "report_period"]
    held = report.join(owners.select(owner), owner, "left_semi").groupBy(owner).agg(
        F.collect_list(F.struct(F.col("report_period").alias("period"), "id")).alias("_held")
    )
    same_month = F.filter("_held", lambda month: month["period"] == F.col("report_period"))
    matched = stage(
        rows.join(held, owner, "left").select(*rows.columns, F.explode_outer(same_month["id"]).alias("id")), "report_rows"
    )
    kept_ids = matched.where(F.col("id").isNotNull())
    base = max_long(report, "id") if highest_id is None else highest_id
    fresh = assign_ids(matched.where(F.col("id").isNull()).drop("id"), key, "id", base=base)
    return kept_ids.select(*report.columns).unionByName(fresh.select(*report.columns))


def replace_owners(report: DataFrame, rows: DataFrame, owners: DataFrame, owner: str,
                   highest_id: int | None = None) -> DataFrame:
    """The report with every row of ``owners`` replaced by ``rows``, keeping the ids of owner and month.

    ``owner`` is the id column the report is kept by.  ``highest_id`` is the highest id
    already given, for a report that is only a part of the whole.
    """
    kept = _without_owners(report, owners, owner)
    return kept.select(*report.columns).unionByName(_with_existing_ids(report, rows, owners, owner, highest_id))


def _without_owners(report: DataFrame, owners: DataFrame, owner: str) -> DataFrame:
    """The report without the rows of ``owners``; where these are many, the others may be few enough to broadcast."""
    if owners.count() <= BROADCAST_ROW_LIMIT:
        return report.join(owners.select(owner), owner, "left_anti")
    others = report.select(owner).distinct().join(owners.select(owner), owner, "left_anti")
    others, small = broadcast_if_small(others.withColumnRenamed(owner, "_other"))
    if not small:
        return report.join(owners.select(owner), owner, "left_anti")
    return report.join(others, F.col(owner).eqNullSafe(F.col("_other")), "left_semi")


def replace_customers(report: DataFrame, rows: DataFrame, customers: DataFrame,
                      highest_id: int | None = None) -> DataFrame:
    """``replace_owners`` for the customer report."""
    return replace_owners(report.select(*schemas.REPORT_COLUMNS), rows, customers, "customer_id", highest_id)


def upsert_pairs(report: DataFrame, rows: DataFrame) -> DataFrame:
    """The report with each (customer, month) of ``rows`` replaced or added, keeping ids."""
    kept = report.join(rows.select(*schemas.REPORT_KEY), schemas.REPORT_KEY, "left_anti")
    customers = rows.select("customer_id").distinct()
    return kept.select(*report.columns).unionByName(_with_existing_ids(report, rows, customers))


def append_rows(report_path: str, rows: DataFrame) -> DataFrame:
    """Append ``rows`` (pairs the stored report does not hold) with new unique ids; the report afterwards.

    The files already there stay as they are.
    """
    report = rows.sparkSession.read.schema(schemas.REPORT).parquet(report_path)
    fresh = assign_ids(rows, schemas.REPORT_KEY, "id", base=max_long(report, "id"))
    fresh.select(*schemas.REPORT_COLUMNS).write.mode("append").parquet(report_path)
    return rows.sparkSession.read.schema(schemas.REPORT).parquet(report_path)


def report_differences(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs in only one report or differing in any value column (NULL equal to NULL).

    ``side`` is 'left_only', 'right_only' or 'different'; ``changed_columns`` lists the
    differing value columns in report column order.  Rows meet by customer, not by customer and
    month: the months of a customer lie together in a report, and so their repeated attributes
    take little room on the way.
    """
    values = [c for c in schemas.REPORT_VALUE_COLUMNS if c not in schemas.REPORT_KEY]
    l = left.select(*schemas.REPORT_KEY, *[F.col(c).alias(f"l_{c}") for c in values]).withColumn("_l", F.lit(True))
    r = right.select(*schemas.REPORT_KEY, *[F.col(c).alias(f"r_{c}") for c in values]).withColumn("_r", F.lit(True))
    owner, period = schemas.REPORT_KEY
    same_month = F.datediff(F.col(f"l.{period}"), F.col(f"r.{period}")) == 0
    joined = l.alias("l").join(r.alias("r"), (F.col(f"l.{owner}") == F.col(f"r.{owner}")) & same_month, "full_outer")
    keys = [F.coalesce(f"l.{c}", f"r.{c}").alias(c) for c in schemas.REPORT_KEY]
    changed = F.filter(
        F.array(*[F.when(~F.col(f"l_{c}").eqNullSafe(F.col(f"r_{c}")), F.lit(c)) for c in values]),
        lambda x: x.isNotNull(),
    )
    side = (
        F.when(F.col("_r").isNull(), "left_only")
        .when(F.col("_l").isNull(), "right_only")
        .when(F.size(changed) > 0, "different")
    )
    return joined.select(*keys, side.alias("side"), changed.alias("changed_columns")).where(
        F.col("side").isNotNull()
    )
