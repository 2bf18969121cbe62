"""Orders on hand, versions of dimension rows and income forecasts on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from atelier import schemas
from atelier.operators.history import load_versions, version_rows
from atelier.operators.income import income_forecast
from atelier.operators.workload import craftsman_workload
from atelier.plans import queries as q
from atelier.session import utc_micros
from atelier.sources.tables import Warehouse
from tests.helpers import spark_rows

D = dt.date
ORDERS = "craftsman_id long, order_created_date date, order_completion_date date, order_status string"


def test_orders_on_hand(spark):
    rows = [
        (1, D(2026, 9, 29), D(2026, 10, 3), "done"),  # on hand from 29 September to 2 October
        (1, D(2026, 10, 2), D(2026, 10, 4), None),
        (1, D(2026, 10, 8), D(2026, 10, 8), "done"),  # completed on its first day
        (1, D(2026, 10, 9), None, "done"),  # its end is unknown
        (1, D(2026, 12, 2), None, "created"),  # after the last day
        (2, D(2026, 11, 30), D(2026, 12, 5), "\tIn_Progress "),  # not completed yet
        (2, D(2026, 11, 30), D(2026, 12, 5), None),
        (2, D(2026, 12, 1), None, "delivery"),
    ]
    got = craftsman_workload(spark.createDataFrame(rows, ORDERS), D(2026, 12, 1)).collect()
    assert sorted(tuple(r) for r in got) == [
        (1, D(2026, 9, 1), 1, D(2026, 9, 29), Decimal("0.07")),
        (1, D(2026, 10, 1), 2, D(2026, 10, 2), Decimal("0.13")),
        (2, D(2026, 11, 1), 1, D(2026, 11, 30), Decimal("0.03")),
        (2, D(2026, 12, 1), 2, D(2026, 12, 1), Decimal("2.00")),
    ]


def test_versions_of_customers(spark, scratch):
    first, second, third = (utc_micros(f"2027-01-0{day} 00:00:00") for day in (1, 2, 3))

    def batch(*rows):
        return spark.createDataFrame(rows, "customer_name string, customer_email string, customer_address string, customer_birthday date")

    born, start = D(1990, 1, 2), dt.datetime(2026, 5, 1)
    given = [(1, "An", "Old street", born, "an@x", start), (2, "Bo", None, None, "bo@x", start), (3, None, "Hill", None, "c@x", start)]
    current = spark.createDataFrame(given, schemas.WAREHOUSE_SCHEMAS["d_customer"])
    loads = [
        (first, batch(("An", "an@x", "New street", born), ("Bo", "bo@x", None, None))),
        (second, batch(("An", "an@x", "Old street", born), ("Di", "di@x", "Quay", None))),
        (second, batch(("An", "an@x", "Old street", born), ("Di", "di@x", "Quay", None))),
        (third, batch(("Di", "di@x", "Quay", None))),
    ]
    ended = []
    for n, (at, rows) in enumerate(loads):
        current, old = load_versions(current, rows, "d_customer", at, f"{scratch}/{n}")
        ended += version_rows(old, "d_customer").collect()
    got = {(r.id, r.attributes[0], r.attributes[1], r.valid_from.day, r.valid_to and r.valid_to.day)
           for r in ended + version_rows(current, "d_customer").collect()}
    assert got == {
        (1, "Old street", "1990-01-02", 1, 1),
        (1, "New street", "1990-01-02", 1, 2),
        (1, "Old street", "1990-01-02", 2, None),
        (2, None, None, 1, None),
        (3, "Hill", None, 1, None),
        (4, "Quay", None, 2, None),
    }
    assert len(ended) == 2


def test_current_versions_equal_the_merged_dimensions(spark, odd):
    versions = q.dimension_history(spark, odd).cache()
    for table, spec in schemas.DIMENSIONS.items():
        entity = versions.where(F.col("entity") == table.removeprefix("d_"))
        external = q.cons.loadable(q.source_external(spark, odd))
        merged = q.ld.merge_dimension(Warehouse.in_folder(odd).read(spark, table), external, table, 1)
        merged = q.ld.merge_dimension(merged, q.cons.loadable(q.union_sources(spark, odd)), table, 2)
        wanted = version_rows(merged, table).select("id", "key_parts", "attributes")
        assert spark_rows(entity.where("valid_to IS NULL").select("id", "key_parts", "attributes")) == spark_rows(wanted)
        # Each version but the first begins when the one before it ends.
        ends = spark_rows(entity.where("valid_to IS NOT NULL").select("id", F.col("valid_to").alias("at")))
        begins = set(spark_rows(entity.select("id", F.col("valid_from").alias("at"))))
        assert set(ends) <= begins and len(set(ends)) == len(ends)


def test_income_forecast_of_rows_worked_out_by_hand(spark):
    rows = [("toys", D(2026, 1, 5), Decimal(100)), ("toys", D(2026, 3, 5), Decimal(200)), (None, D(2026, 3, 9), None),
            ("toys", D(2026, 4, 30), Decimal("50.05"))]
    orders = spark.createDataFrame(rows, "product_type string, order_created_date date, product_price decimal(15,2)")
    got = income_forecast(orders, [D(2026, 3, 1), D(2026, 4, 1)], D(2026, 5, 1), horizon=2, decay=0.5).collect()
    toys = {(r.cutoff.month, r.target_month.month): (r.forecast_income, r.actual_income) for r in got if r.product_type}
    # 10 in January weighs half of the empty February; 20 in March weighs four times January.
    assert toys == {(3, 3): (3.33, Decimal("20.00")), (3, 4): (3.33, Decimal("5.01")),
                    (4, 4): (12.86, Decimal("5.01")), (4, 5): (12.86, None)}
    assert [tuple(r)[1:] for r in sorted(got, key=lambda r: r.target_month) if r.product_type is None] == [
        (D(2026, 4, 1), None, 0.0, Decimal(0)), (D(2026, 5, 1), None, 0.0, None)]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_income_forecasts_beat_repeating_the_last_month(spark, data_root, folder):
    rows = q.income_forecast(spark, f"{data_root}/{folder}").where("actual_income IS NOT NULL").collect()
    came = {(r.product_type, r.target_month): float(r.actual_income) for r in rows}
    error = naive = 0.0
    for r in rows:
        last = (r.cutoff.replace(day=1) - dt.timedelta(days=1)).replace(day=1)
        if (r.product_type, last) in came:
            error += abs(r.forecast_income - float(r.actual_income))
            naive += abs(came[r.product_type, last] - float(r.actual_income))
    assert error < 0.9 * naive
