"""Every check must be seen to fire on made-up dirty rows, and to pass clean ones."""

import datetime as d

import pytest

from shoplens.operators import quality
from shoplens.sources.tables import RAW_SCHEMAS
from shoplens.operators import staging


def test_range_check_bounds_are_inclusive(spark):
    df = spark.createDataFrame([(v,) for v in (-0.1, 1.1, 0.0, 1.0, None)], "fill_rate double")
    out = quality.range_counts({"t": df}, {"t": {"fill_rate": (0, 1)}}).first()
    assert out["failing_rows"] == 2


def test_money_tolerance(spark):
    schema = ("order_id long, product_id long, quantity long, average_unit_price double, gross_sales double, "
              "discount_amount double, net_sales double, cogs_amount double, gross_profit double")
    lines = spark.createDataFrame([(1, 1, 1, 10.0, 10.005, 0.0, 10.005, 5.0, 5.005),
                                   (2, 1, 1, 10.0, 10.02, 0.0, 10.02, 5.0, 5.02)], schema)
    fact = spark.createDataFrame([], schema.replace("average_unit_price", "unit_price")
                                 .replace("product_id", "product_key"))
    bad = quality.sales_identity_violations(lines, fact).collect()
    assert [r["order_id"] for r in bad] == [2]


def test_orphans_and_unique_and_allowed_values(spark):
    orders = staging.stage_orders(spark.createDataFrame(
        [(1, d.date(2020, 1, 1), 7, 1, "DELIVERED", None, None, None),
         (1, d.date(2020, 1, 1), 7, 1, "DELIVERED", None, None, None),
         (2, None, None, None, "on_hold", None, None, None)], RAW_SCHEMAS["shop_orders"]))
    customers = staging.stage_customers(spark.createDataFrame(
        [(8, 1, "a", None, "x", None, None)], RAW_SCHEMAS["customers"]))
    tables = {"stage_orders": orders, "stage_customers": customers}
    orph = quality.orphan_keys(tables, [("stage_orders", "customer_id", "stage_customers", "customer_id")]).collect()
    assert [(r["key_value"], r["row_count"]) for r in orph] == [("7", 2)]
    uniq = quality.unique_violations(tables, {"stage_orders": ("order_id",)}).collect()
    assert [(r["key_value"], r["row_count"]) for r in uniq] == [("1", 2)]
    acc = quality.accepted_value_violations(tables, {("stage_orders", "order_status"): ("delivered",)}).collect()
    assert [(r["value"], r["row_count"]) for r in acc] == [("on_hold", 1)]


def test_reconcile_orders_is_null_safe(spark):
    schema = "order_id long, order_status string, payment_value double, shipping_fee double, " \
             "installments int, delivery_days int"
    left = spark.createDataFrame([(1, "paid", 1.0, None, 1, 2), (2, "paid", 1.0, 1.0, 1, 2)], schema)
    right = spark.createDataFrame([(1, "paid", 1.0, None, 1, 2), (2, "paid", 1.0, None, 1, 2),
                                   (3, "paid", 1.0, 1.0, 1, 2)], schema)
    out = {r["order_id"]: r["difference"] for r in quality.reconcile_orders(left, right).collect()}
    assert out == {2: "shipping_fee", 3: "missing"}


def test_validation_stops_at_first_failure(spark):
    df = spark.createDataFrame([(1, None), (1, None)], "order_id long, order_date date")
    report = quality.validation_report(df, ["order_id", "order_date"], ["order_id", "order_date"], ["order_id"])
    assert [(r["check"], r["column_name"], r["failing_count"]) for r in report.collect()] == [
        ("nulls", "order_date", 2)]
    with pytest.raises(quality.ValidationError):
        quality.validate(df, ["order_id"], ["order_date"], [])
    ok = quality.validation_report(df.limit(1).fillna({"order_date": "2020-01-01"}), ["order_id"], [], ["order_id"])
    assert ok.first()["check"] == "ok"


def test_calendar_gap_is_reported(spark):
    df = spark.createDataFrame([(d.date(2020, 1, 1),), (d.date(2020, 1, 3),)], "full_date date")
    assert quality.calendar_gaps(df).first()["day_count"] == 2
