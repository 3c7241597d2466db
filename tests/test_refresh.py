"""The stored sales fact under batches of changed orders, and the live result of a stream."""

from __future__ import annotations

import datetime as dt

import pytest

from shoplens.operators import enrich, star
from shoplens.plans.refresh import refresh_sales, sales_table
from shoplens.session import shared_folder
from shoplens.streaming import live_sales

ORDERS = "order_id long, order_date date, customer_id long, zip int, order_status string"


def orders_of(spark, *rows):
    return spark.createDataFrame([(i, day and dt.date.fromisoformat(day), 1, 2, status) for i, day, status in rows], ORDERS)


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(i, p, 1, 10.0 * i, 0.0) for i in range(1, 9) for p in (1, 2)],
                                 "order_id long, product_id long, quantity int, unit_price double, discount_amount double")


@pytest.fixture(scope="module")
def products(spark):
    return spark.createDataFrame([(1, 2.0), (2, None)], "product_id long, cogs double")


def fact(items, orders, products):
    return sorted(map(tuple, star.fact_sales(enrich.order_lines(items, orders, products)).collect()))


def test_refresh_equals_a_rebuild_and_touches_only_its_months(spark, items, products):
    before = orders_of(spark, (1, "2024-01-05", "delivered"), (2, "2024-02-05", "delivered"), (3, "2024-02-06", "shipped"),
                       (4, "2024-03-01", "delivered"), (5, None, "delivered"))
    # Order 2 is returned, 3 arrives, 4 moves to another month, 6 is new and undated.
    batch = orders_of(spark, (2, "2024-02-05", "returned"), (3, "2024-02-06", "delivered"), (4, "2024-04-01", "delivered"), (6, None, "delivered"))
    after = orders_of(spark, (1, "2024-01-05", "delivered"), (5, None, "delivered")).unionAll(batch)
    table = sales_table(spark, shared_folder(spark, "test-sales"))
    table.create(star.fact_sales(enrich.order_lines(items, before, products)))
    old = table.folders()
    assert refresh_sales(table, batch, items, products) == ["202402", "202403", "202404", "undated"]
    new = table.folders()
    assert new["202401"] == old["202401"] and new["202402"] != old["202402"] and "202403" not in new
    assert sorted(map(tuple, table.rows().collect())) == fact(items, after, products)
    # The same batch again, in two parts and another order, changes nothing.
    for part in ("order_id > 3", "order_id <= 3"):
        refresh_sales(table, batch.where(part), items, products)
    assert sorted(map(tuple, table.rows().collect())) == fact(items, after, products)
    assert refresh_sales(table, batch.limit(0), items, products) == []


def test_failed_refresh_leaves_the_table(spark, items, products, monkeypatch):
    orders = orders_of(spark, (1, "2024-01-05", "delivered"))
    table = sales_table(spark, shared_folder(spark, "test-sales"))
    table.create(star.fact_sales(enrich.order_lines(items, orders, products)))
    monkeypatch.setattr(table, "_publish", lambda *args: (_ for _ in ()).throw(OSError("lost")))
    with pytest.raises(OSError):
        refresh_sales(table, orders_of(spark, (1, "2024-01-05", "returned")), items, products)
    assert sorted(map(tuple, table.rows().collect())) == fact(items, orders, products)


def test_live_sales_do_not_depend_on_arrival_or_restarts(spark):
    schema = "order_id long, product_id long, quantity int, unit_price double, discount_amount double, promo_id string, promo_id_2 string"
    lines = [(1, 1, 2, 10.0, 1.0), (1, 1, 2, 10.0, 1.0), (2, 1, None, 5.0, None), (3, 2, 1, 4.0, None), (4, 1, 1, 1.0, 0.0), (1, 9, 1, 1.0, 0.0)]
    orders = orders_of(spark, (1, "2024-01-05", " Delivered "), (2, "2024-01-05", "RETURNED"), (3, None, "delivered"), (4, "2024-01-05", "paid"))
    products = spark.createDataFrame([(1, " Casual"), (2, None)], "product_id long, category string")
    wanted = {(dt.date(2024, 1, 5), "casual", 3, 4, 38.0), (None, None, 1, 1, 4.0)}
    for parts in (lines,), (lines[3:], lines[1:3], [], lines[:1]):
        work = shared_folder(spark, "test-stream")
        for part in parts:
            spark.createDataFrame([(*line, None, None) for line in part], schema).coalesce(1).write.mode("append").parquet(f"{work}/landing")
            live_sales.update_sales(spark, f"{work}/landing", orders.unionAll(orders), products, f"{work}/result", f"{work}/progress")
        assert {tuple(r) for r in live_sales.current_sales(spark, f"{work}/result").collect()} == wanted
