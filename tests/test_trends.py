"""Monthly baseline, cohorts, baskets, product mart and forecast on small made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

import pytest

from shoplens.operators import trends

SALES = "order_key string, date_key int, product_key long, customer_key long, geography_key int, quantity long, net_sales double, gross_profit double"


def test_performance_baseline(spark):
    sales = spark.createDataFrame([
        ("a", 20230110, 1, 7, 100, 2, 40.0, 10.0), ("a", 20230110, 2, 7, 100, 1, 10.0, None), ("b", 20230120, 1, None, None, None, 50.0, 5.0),
        ("c", 20240131, 2, 7, 100, 3, 150.0, 50.0), ("d", None, 9, 8, 100, 1, 1.0, 1.0)], SALES)
    orders = spark.createDataFrame([("a", "direct", 2), ("b", None, 4), ("c", "direct", None), ("d", "direct", 1)],
                                   "order_key string, order_source string, delivery_days int")
    products = spark.createDataFrame([(1, "casual"), (2, "outdoor")], "product_key long, category string")
    places = spark.createDataFrame([(100, "B", "x", "east"), (100, "A", "x", "west")], "zip int, city string, district string, region string")
    found = {(r.month_year, r.dimension, r.value): tuple(r)[3:] for r in
             trends.performance_baseline(sales, orders, products, places).collect()}
    assert found["2023-01", "total", "all"] == (2, 1, 3, 100.0, 15.0, 50.0, 3.0, None)
    assert found["2024-01", "total", "all"] == (1, 1, 3, 150.0, 50.0, 150.0, None, 50.0)
    assert found["2023-01", "region", "west"] == (1, 1, 3, 50.0, 10.0, 50.0, 2.0, None)
    assert found["2024-01", "region", "west"][-1] == 200.0
    assert found["2023-01", "region", None] == (1, 0, 0, 50.0, 5.0, 50.0, 4.0, None)
    assert found["2023-01", "category", "casual"] == (2, 1, 2, 90.0, 15.0, 45.0, 3.0, None)
    assert found["2024-01", "category", "outdoor"][-1] == pytest.approx(1400.0)
    assert found[None, "category", None] == (1, 1, 1, 1.0, 1.0, 1.0, 1.0, None)
    assert len(found) == 3 + 4 + 4 + 4


def test_cohort_retention(spark):
    day = dt.date
    orders = spark.createDataFrame([
        (1, 10, day(2023, 11, 5), 10.0), (1, 11, day(2023, 11, 9), None), (1, 12, day(2024, 1, 1), 5.0), (2, 13, day(2023, 11, 30), 20.0),
        (3, 14, day(2024, 2, 1), 7.0), (None, 15, day(2024, 3, 1), 9.0), (4, 16, None, 9.0)],
        "customer_id long, order_id long, order_date date, revenue double")
    found = sorted(tuple(r) for r in trends.cohort_retention(orders).collect())
    assert found == [
        ("2023-11", 0, 2, 2, 1.0, 30.0, 15.0), ("2023-11", 1, 2, 0, 0.0, 0.0, 15.0), ("2023-11", 2, 2, 1, 0.5, 5.0, 17.5),
        ("2023-11", 3, 2, 0, 0.0, 0.0, 17.5), ("2024-02", 0, 1, 1, 1.0, 7.0, 7.0)]


@pytest.mark.parametrize("part", [1_000, 3])
def test_products_bought_together_against_counting_pairs(spark, monkeypatch, part):
    """Small parts cut the baskets into several tasks."""
    monkeypatch.setattr(trends, "BASKET_PART", part)
    rng = random.Random(2)
    baskets = {i: set(rng.choices(range(12), k=rng.randint(1, 10))) for i in range(40)}
    lines = [(order, product) for order, basket in baskets.items() for product in basket]
    found = {(r.product_a, r.product_b): r for r in
             trends.products_bought_together(spark.createDataFrame(lines + lines[:9], "order_id long, product_id long")).collect()}
    pairs = Counter(pair for basket in baskets.values() for pair in itertools.combinations(sorted(basket), 2))
    sold = Counter(product for _, product in lines)
    assert {pair: r.pair_orders for pair, r in found.items()} == pairs
    for (a, b), r in found.items():
        assert (r.orders_a, r.orders_b, r.support) == (sold[a], sold[b], pairs[a, b] / 40)
        assert (r.confidence_a_to_b, r.confidence_b_to_a) == (pairs[a, b] / sold[a], pairs[a, b] / sold[b])
        assert r.lift == pytest.approx(pairs[a, b] * 40 / (sold[a] * sold[b]))


def test_mart_product(spark):
    day = dt.date
    products = spark.createDataFrame([(1, "Vest", "casual"), (2, "Cap", None)], "product_id long, product_name string, category string")
    lines = spark.createDataFrame([(1, 10, day(2024, 1, 2), 3, 30.0, 6.0), (1, 11, None, 1, None, 1.0), (9, 10, None, 1, 1.0, 1.0)],
                                  "product_id long, order_id long, order_date date, quantity long, net_sales double, gross_profit double")
    returns = spark.createDataFrame([(1, 1, 9.5), (2, 2, None)], "product_key long, return_quantity int, refund_amount double")
    reviews = spark.createDataFrame([("a", 1, 5), ("a", 1, 5), ("b", 1, 2), ("c", 1, 0), ("d", 2, None)], "review_id string, product_id long, rating int")
    stock = spark.createDataFrame([(1, 20240131, 4), (1, 20231231, 90)], "product_key long, snapshot_date_key int, stock_on_hand int")
    found = {r.product_id: tuple(r)[1:] for r in trends.mart_product(products, lines, returns, reviews, stock).collect()}
    assert found == {1: ("Vest", "casual", day(2024, 1, 2), day(2024, 1, 2), 2, 4, 30.0, 7.0, 1, 9.5, 0.25, 2, 3.5, 4),
                     2: ("Cap", None, None, None, 0, 0, 0.0, 0.0, 2, 0.0, None, 0, None, None)}


def daily(spark, value, days=1000, changed=None):
    start = dt.date(2021, 1, 1)
    rows = [(int((start + dt.timedelta(i)).strftime("%Y%m%d")), float(changed if changed and i >= days - 90 else value(i)), 1.0)
            for i in range(days) if i % 50 or i in (0, days - 1)]
    return spark.createDataFrame(rows, "date_key int, net_sales double, cogs_amount double")


def test_forecast_follows_weeks_and_never_looks_ahead(spark):
    def sale(i: int) -> int:
        return 300 if i % 7 == 2 else 100

    found = trends.sales_forecast(daily(spark, sale)).collect()
    test, future = ([r for r in found if r.is_test == flag] for flag in (True, False))
    assert len(test) == len(future) == 90 and min(r.date for r in future) - max(r.date for r in test) == dt.timedelta(1)
    assert all(r.actual_revenue is None for r in future) and all(r.actual_revenue is not None for r in test)
    error = sum(abs(r.actual_revenue - r.forecast_revenue) for r in test)
    assert error < 0.5 * sum(abs(r.actual_revenue - 128) for r in test)
    changed = {r.date: r.forecast_revenue for r in trends.sales_forecast(daily(spark, sale, changed=9e6)).where("is_test").collect()}
    assert changed == {r.date: pytest.approx(r.forecast_revenue) for r in test}


def test_forecast_of_short_series(spark):
    short = trends.sales_forecast(daily(spark, lambda i: 5, days=20)).collect()
    assert sum(not r.is_test for r in short) == 90 and all(r.forecast_revenue >= 0 for r in short)
    assert trends.sales_forecast(daily(spark, lambda i: 5).limit(0)).count() == 0
