"""Sketch error bounds, identity clusters against union-find, and learned estimates."""

from __future__ import annotations

from pyspark.sql import functions as F

from atelier.operators import identity, learn
from atelier.operators.components import connected_components
from atelier.plans import queries
from atelier.sources.tables import Warehouse, read_feeds


def test_approx_median_is_within_one_percent_rank(spark, sf01):
    approx = {r["report_period"]: (r["approx_median"], r["n"]) for r in queries.approx_median_lead_time(spark, sf01).collect()}
    orders = queries.order_detail(spark, sf01).where(
        F.col("customer_name").isNotNull() & F.col("customer_address").isNotNull()
        & F.col("customer_birthday").isNotNull() & F.col("customer_email").isNotNull()
        & F.col("lead_time_days").isNotNull()
    )
    values = {}
    for r in orders.select("report_period", "lead_time_days").collect():
        values.setdefault(r[0], []).append(r[1])
    assert set(values) == set(approx)
    for month, vals in values.items():
        v, n = approx[month]
        assert n == len(vals)
        below = sum(1 for x in vals if x < v)
        above = sum(1 for x in vals if x > v)
        assert below <= n / 2 + 0.01 * n and above <= n / 2 + 0.01 * n


def test_approx_distinct_customers_within_five_percent(spark, sf01):
    approx = queries.approx_distinct_customers_per_craftsman(spark, sf01)
    exact = queries.customers_per_craftsman(spark, sf01)
    for r in approx.join(exact.select("craftsman_id", "customers"), "craftsman_id").collect():
        assert abs(r["approx_customers"] - r["customers"]) <= max(1, 0.05 * r["customers"])


def test_heavy_categories_cover_five_percent(spark, sf01):
    got = {(r[0], r[1]): r[2] for r in queries.approx_top_categories(spark, sf01).collect()}
    counts = queries.category_frequency(spark, sf01).groupBy("report_period", "product_type").agg(
        F.sum("orders").alias("n")
    )
    totals = {r[0]: r[1] for r in counts.groupBy("report_period").agg(F.sum("n")).collect()}
    for r in counts.collect():
        share = r["n"] / totals[r["report_period"]]
        key = (r["report_period"], r["product_type"])
        if share >= 0.05:
            assert key in got and abs(got[key] - r["n"]) <= 0.01 * totals[r["report_period"]]
        if share < 0.04:
            assert key not in got


def _union_find(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for table, cid, key in rows:
        node = (table, cid)
        find(node)
        if key is not None:
            if key in by_key:
                parent[find(node)] = find(by_key[key])
            else:
                by_key[key] = node
    comps = {}
    for table, cid, key in rows:
        root = find((table, cid))
        comp = comps.setdefault(root, {"nodes": set(), "keys": set()})
        comp["nodes"].add((table, cid))
        if key is not None:
            comp["keys"].add(key)
    out = {}
    for comp in comps.values():
        label = min(comp["keys"]) if comp["keys"] else None
        for node in comp["nodes"]:
            out[node] = (label, len(comp["nodes"]) if label is not None else 1)
    return out


def test_identity_clusters_match_union_find_on_built_rows(spark):
    # Made-up customer records: a chain a-b-c linked through two emails, spacing and case variants.
    rows = [
        ("t1", 1, " A@x.test"), ("t2", 7, "a@x.test"), ("t2", 7, "b@x.test"), ("t3", 1, "B@X.TEST "),
        ("t3", 2, "c@x.test"), ("t1", 9, None), ("t4", 5, None), ("t4", 5, "c@x.test"),
    ]
    frame = spark.createDataFrame(rows, "source_table string, customer_id long, customer_email string")
    got = identity.connected_customers(
        frame.select("source_table", "customer_id", identity.email_key(F.col("customer_email")).alias("key"))
    )
    result = {(r[0], r[1]): (r[2], r[3]) for r in got.collect()}
    expected = _union_find([(t, c, None if e is None else e.strip().lower()) for t, c, e in rows])
    assert result == expected


def test_identity_clusters_match_union_find_on_real_data(spark, sf001):
    got = queries.customer_identity_clusters(spark, sf001)
    feeds = read_feeds(spark, sf001)
    tables = {
        "craft_market_wide": feeds.craft_market_wide,
        "craft_market_orders_customers": feeds.craft_market_orders_customers,
        "craft_market_customers": feeds.craft_market_customers,
        "external_customers": feeds.external_customers,
        "d_customer": Warehouse.in_folder(sf001).read(spark, "d_customer"),
    }
    rows = [tuple(r) for r in identity.customer_nodes(tables).distinct().collect()]
    expected = _union_find(rows)
    assert {(r[0], r[1]): (r[2], r[3]) for r in got.collect()} == expected


def test_classifier_reaches_ninety_percent_on_held_out_rows(spark, sf01):
    predictions = queries.product_type_classifier(spark, sf01)
    truth = spark.read.parquet(f"{sf01}/d_product.parquet").select("product_id", "product_type")
    scored = predictions.join(truth, "product_id")
    assert scored.count() == truth.count()
    held = scored.where("held_out")
    accuracy = held.where(F.col("predicted_type") == F.col("product_type")).count() / held.count()
    assert accuracy >= 0.9
    seen = {r[0] for r in truth.where(F.col("product_type").isNotNull()).select("product_type").distinct().collect()}
    assert {r[0] for r in predictions.select("predicted_type").distinct().collect()} <= seen


def test_forecast_covers_open_orders_with_positive_days(spark, sf01):
    forecast = queries.lead_time_forecast(spark, sf01)
    assert forecast.count() > 0
    assert forecast.where(F.col("forecast_lead_time_days") <= 0).count() == 0
    assert forecast.select("order_id").distinct().count() == forecast.count()


def test_forecast_exceeds_the_time_already_passed(spark, sf01):
    newest = Warehouse.in_folder(sf01).read(spark, "f_order").agg(F.to_date(F.max("load_dttm"))).first()[0]
    age = F.datediff(F.lit(newest), "order_created_date")
    forecast = queries.lead_time_forecast(spark, sf01)
    assert forecast.where(F.col("forecast_lead_time_days") < age).count() == 0


def test_forecast_of_held_out_orders_beats_the_overall_mean(spark, sf01):
    detail = queries.order_detail(spark, sf01)
    held_out = (F.col("order_id") % 5 == 0) & F.col("lead_time_days").isNotNull()
    known = detail.where(~F.coalesce(held_out, F.lit(False)) & F.col("lead_time_days").isNotNull())
    truth = detail.where(held_out).select("order_id", F.col("lead_time_days").alias("truth"))
    # Completed orders as they stood halfway.
    halfway = F.expr("date_add(order_created_date, CAST(lead_time_days / 2 AS INT))")
    reopened = detail.where(held_out).select(
        *[
            {
                "order_status": F.lit("created").alias("order_status"),
                "order_completion_date": F.lit(None).cast("date").alias("order_completion_date"),
                "lead_time_days": F.lit(None).cast("int").alias("lead_time_days"),
            }.get(c, F.col(c))
            for c in detail.columns
        ],
        halfway.alias("halfway"),
    )
    both = known.withColumn("halfway", F.lit(None).cast("date")).unionByName(reopened)
    forecast = learn.lead_time_forecast(both, F.col("halfway"))
    mean = known.agg(F.avg("lead_time_days")).first()[0]
    n, error, plain = (
        forecast.join(truth, "order_id")
        .agg(
            F.count(F.lit(1)),
            F.avg(F.abs(F.col("forecast_lead_time_days") - F.col("truth"))),
            F.avg(F.abs(F.col("truth") - mean)),
        )
        .first()
    )
    assert n == truth.count() and error < 0.9 * plain


def test_long_chains_join_in_few_rounds(spark):
    rounds = []
    chain = spark.range(1000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    got = connected_components(chain, rounds=rounds).groupBy("component").count().collect()
    assert [tuple(r) for r in got] == [(0, 1001)]
    assert rounds[0] <= 12
