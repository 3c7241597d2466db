"""A small hand-worked shop, with expected values worked out by hand."""

import datetime as d

import pytest

from shoplens.operators import yearly
from shoplens.sources.tables import RAW_SCHEMAS, RawTables
from shoplens.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def wh(spark):
    def frame(name, rows):
        return spark.createDataFrame(rows, RAW_SCHEMAS[name])

    customers = [(i, 10000 + i, "city", d.date(2019, 1, 1), "female", "25-34", "direct") for i in range(1, 6)]
    products = [(10, "Tee", "casual", "basic", "M", "red", 10.0, 6.0),
                (20, "Coat", "outdoor", "premium", "L", "blue", 20.0, 15.0)]
    orders = [(100, d.date(2020, 1, 1), 1, 10001, " Delivered ", None, None, None),
              (101, d.date(2020, 3, 1), 1, 10001, "returned", None, None, None),
              (102, d.date(2022, 12, 1), 1, 10001, "delivered", None, None, None),
              (103, d.date(2022, 10, 2), 2, 10002, "delivered", None, None, None),
              (104, d.date(2022, 10, 1), 3, 10003, "delivered", None, None, None),
              (105, d.date(2022, 12, 31), 4, 10004, "cancelled", None, None, None),
              (106, d.date(2021, 6, 1), 2, 10002, "delivered", None, None, None)]
    items = [(100, 10, 2, 10.0, 2.0, "P1", "P2"), (100, 10, 1, 13.0, 0.0, "P2", None),
             (101, 20, 1, 20.0, 0.0, "P1", None), (102, 20, 2, 20.0, 5.0, "P1", None),
             (103, 10, 1, 10.0, 0.0, " ", None), (104, 10, 3, 10.0, 0.0, None, None),
             (105, 20, 1, 20.0, 0.0, "P1", None)]
    locations = [(10000 + i, "city", "east", "d") for i in range(1, 6)]
    raw = RawTables.from_frames(spark, {
        "customers": frame("customers", customers), "products": frame("products", products),
        "shop_orders": frame("shop_orders", orders), "order_items": frame("order_items", items),
        "locations": frame("locations", locations),
        **{n: spark.createDataFrame([], RAW_SCHEMAS[n]) for n in
           ("payments", "shipments", "order_returns", "reviews", "inventory", "web_traffic", "promotions")}})
    return Warehouse(raw)


def test_order_lines(wh):
    lines = {(r["order_id"], r["product_id"]): r for r in wh.order_lines.collect()}
    assert len(lines) == 6
    r = lines[(100, 10)]
    assert (r["quantity"], r["gross_sales"], r["average_unit_price"], r["net_sales"], r["cogs_amount"],
            r["gross_profit"]) == (3, 33.0, 11.0, 31.0, 18.0, 13.0)


def test_customer_metrics(wh):
    m = {r["customer_id"]: r for r in wh.customer_metrics.collect()}
    assert m[1]["total_order_count"] == 3 and m[1]["completed_order_count"] == 2
    assert m[1]["lifetime_net_sales"] == 66.0 and m[1]["average_order_value"] == 33.0
    assert m[2]["completed_order_count"] == 2 and m[2]["lifetime_net_sales"] == 10.0
    assert m[2]["average_order_value"] == 10.0 and m[2]["is_repeat_customer"]
    assert m[4]["cancellation_rate"] == 1.0 and m[4]["days_since_latest_order"] == 0
    assert m[5]["total_order_count"] == 0 and m[5]["days_since_latest_order"] is None


def test_fact_sales_and_bridge(wh):
    fact = wh.fact_sales.collect()
    assert len(fact) == 4 and sum(r["net_sales"] for r in fact) == 106.0
    key = [r["sales_key"] for r in fact if r["order_id"] == 100][0]
    assert key == "771ec6e5b4bf270490295a64b6086135"
    bridge = wh.bridge_sales_promotion.collect()
    assert len(bridge) == 3 and all(r["promotion_sequence"] == 1 for r in bridge)


def test_mart_customer(wh):
    m = {r["customer_id"]: r for r in wh.mart_customer.collect()}
    assert m[1]["customer_status"] == "active" and m[1]["days_since_last_purchase"] == 30
    assert m[1]["total_orders"] == 3 and m[1]["total_revenue"] == 86.0
    assert m[2]["customer_status"] == "at_risk" and m[2]["total_orders"] == 1 and not m[2]["is_repeat_customer"]
    assert m[3]["customer_status"] == "churned" and m[3]["days_since_last_purchase"] == 91
    assert m[4]["customer_status"] == "prospect" and m[5]["customer_status"] == "prospect"


def test_yearly_panel(wh):
    years = [r["year"] for r in yearly.snapshot_years(wh.fulfilled_orders).orderBy("year").collect()]
    assert years == [2020, 2021]
    snaps = yearly.rfm_snapshots(wh.fulfilled_orders).orderBy("customer_id", "year").collect()
    assert [(r["customer_id"], r["year"], r["frequency"], r["monetary"], r["recency"]) for r in snaps] == [
        (1, 2020, 2, 51.0, 305), (1, 2021, 2, 51.0, 670)]
    gaps = (yearly.purchase_gaps(wh.fulfilled_orders).where("customer_id = 1").orderBy("order_date")
            .select("days_between_purchases").collect())
    assert [r[0] for r in gaps] == [None, 60, 1005]
    behavior = {r["year"]: r for r in yearly.annual_behavior(yearly.purchase_gaps(wh.fulfilled_orders))
                .where("customer_id = 1").collect()}
    assert behavior[2020]["orders_in_year"] == 2 and behavior[2020]["median_days_between_purchases"] == 60.0
