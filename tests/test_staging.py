"""Cleaning rules of the staged tables."""

from pyspark.sql import functions as F

from shoplens.functions.text import title_case
from shoplens.operators import staging
from shoplens.sources.tables import RAW_SCHEMAS


def test_title_case_after_any_non_alphanumeric(spark):
    rows = [("tan-làm",), ("hoà-xuàn",), ("  QUẬN 3rd street ",), (None,), ("",), ("o'neil",)]
    df = spark.createDataFrame(rows, "c string").select(title_case(F.trim("c")).alias("t"))
    assert [r["t"] for r in df.collect()] == ["Tan-Làm", "Hoà-Xuàn", "Quận 3rd Street", None, "", "O'Neil"]


def test_flags_and_blank_promotions(spark):
    inv = spark.createDataFrame(
        [tuple([None] * 8 + [f, f, f] + [None] * 6) for f in (1, 2, 0, None)], RAW_SCHEMAS["inventory"])
    assert [r["is_stockout"] for r in staging.stage_inventory(inv).collect()] == [True, False, False, None]
    items = spark.createDataFrame([(1, 2, 1, 1.0, 0.0, " ", ""), (1, 2, 1, 1.0, 0.0, " P1 ", None)],
                                  RAW_SCHEMAS["order_items"])
    out = staging.stage_order_items(items).collect()
    assert (out[0]["promo_id"], out[0]["secondary_promo_id"]) == (None, None)
    assert out[1]["promo_id"] == "P1"


def test_statuses_are_normalized_not_dropped(spark):
    orders = spark.createDataFrame([(1, None, None, None, s, None, None, None)
                                    for s in (" Delivered ", "DELIVERED", "on_hold", None)], RAW_SCHEMAS["shop_orders"])
    assert [r["order_status"] for r in staging.stage_orders(orders).collect()] == [
        "delivered", "delivered", "on_hold", None]
