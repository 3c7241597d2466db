"""Data-quality checks over the staged tables, the enriched tables and the facts.

Column rules over one table are evaluated in a single aggregation (one
``count_if`` per rule) and unpivoted, so a table is scanned once however many
rules it has.  A predicate that evaluates to NULL is never a violation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from shoplens.functions.keys import date_key

# Allowed values of the categorical columns after staging.
CHANNELS = ("direct", "email_campaign", "organic_search", "paid_search", "referral", "social_media")
ALLOWED_VALUES = {
    ("stage_customers", "gender"): ("female", "male", "non-binary"),
    ("stage_customers", "acquisition_channel"): CHANNELS,
    ("stage_locations", "region"): ("central", "east", "west"),
    ("stage_products", "category"): ("casual", "genz", "outdoor", "streetwear"),
    ("stage_products", "size"): ("S", "M", "L", "XL"),
    ("stage_orders", "order_status"): ("cancelled", "created", "delivered", "paid", "returned", "shipped"),
    ("stage_orders", "payment_method"): ("apple_pay", "bank_transfer", "cod", "credit_card", "paypal"),
    ("stage_orders", "device_type"): ("desktop", "mobile", "tablet"),
    ("stage_orders", "order_source"): CHANNELS,
    ("stage_payments", "payment_method"): ("apple_pay", "bank_transfer", "cod", "credit_card", "paypal"),
    ("stage_returns", "return_reason"): ("changed_mind", "defective", "late_delivery", "not_as_described",
                                         "wrong_size"),
    ("stage_web_traffic", "traffic_source"): CHANNELS,
    ("stage_promotions", "promo_type"): ("fixed", "percentage"),
    ("stage_promotions", "promo_channel"): ("all_channels", "email", "in_store", "online", "social_media"),
}

NON_NEGATIVE = {
    "stage_products": ("price", "cogs"),
    "stage_promotions": ("discount_value", "min_order_value"),
    "stage_order_items": ("quantity", "unit_price", "discount_amount"),
    "stage_payments": ("payment_value", "installments"),
    "stage_shipments": ("shipping_fee",),
    "stage_returns": ("return_quantity", "refund_amount"),
    "stage_inventory": ("stock_on_hand", "units_received", "units_sold", "stockout_days", "days_of_supply"),
    "stage_web_traffic": ("sessions", "unique_visitors", "page_views"),
}

RANGES = {
    "stage_reviews": {"rating": (1, 5)},
    "stage_inventory": {"month": (1, 12), "fill_rate": (0, 1), "sell_through_rate": (0, 1)},
    "stage_web_traffic": {"bounce_rate": (0, 1)},
}

REQUIRED = {
    "stage_customers": ("customer_id",),
    "stage_orders": ("order_id", "order_date", "customer_id", "order_status"),
    "stage_order_items": ("order_id", "product_id", "quantity", "unit_price"),
    "stage_payments": ("order_id", "payment_value"),
    "stage_shipments": ("order_id", "ship_date"),
    "stage_returns": ("return_id", "order_id", "product_id"),
    "stage_reviews": ("review_id", "rating"),
    "stage_inventory": ("snapshot_date", "product_id"),
    "stage_products": ("product_id", "price", "cogs"),
    "stage_promotions": ("promo_id",),
}

UNIQUE_KEYS = {
    "stage_customers": ("customer_id",), "stage_locations": ("zip",), "stage_products": ("product_id",),
    "stage_promotions": ("promo_id",), "stage_orders": ("order_id",), "stage_payments": ("order_id",),
    "stage_shipments": ("order_id",), "stage_returns": ("return_id",), "stage_reviews": ("review_id",),
    "stage_inventory": ("snapshot_date", "product_id"),
}

# (child table, child column, parent table, parent column)
RELATIONS = (
    ("stage_customers", "zip", "stage_locations", "zip"),
    ("stage_orders", "zip", "stage_locations", "zip"),
    ("stage_orders", "customer_id", "stage_customers", "customer_id"),
    ("stage_reviews", "customer_id", "stage_customers", "customer_id"),
    ("stage_order_items", "order_id", "stage_orders", "order_id"),
    ("stage_payments", "order_id", "stage_orders", "order_id"),
    ("stage_shipments", "order_id", "stage_orders", "order_id"),
    ("stage_returns", "order_id", "stage_orders", "order_id"),
    ("stage_reviews", "order_id", "stage_orders", "order_id"),
    ("stage_order_items", "product_id", "stage_products", "product_id"),
    ("stage_returns", "product_id", "stage_products", "product_id"),
    ("stage_reviews", "product_id", "stage_products", "product_id"),
    ("stage_inventory", "product_id", "stage_products", "product_id"),
    ("stage_order_items", "promo_id", "stage_promotions", "promo_id"),
    ("stage_order_items", "secondary_promo_id", "stage_promotions", "promo_id"),
)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _counts(df: DataFrame, table: str, checks: dict[str, Column]) -> DataFrame:
    """One scan: failing rows per named check, as (table_name, column_name, failing_rows)."""
    agg = df.agg(*[F.count_if(cond).alias(name) for name, cond in checks.items()])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("column_name"),
                 F.col(name).cast("bigint").alias("failing_rows")) for name in checks])))


def not_null_counts(tables: dict[str, DataFrame], required=REQUIRED) -> DataFrame:
    return _union([_counts(tables[t], t, {c: F.col(c).isNull() for c in cols}) for t, cols in required.items()])


def negative_counts(tables: dict[str, DataFrame], checked=NON_NEGATIVE) -> DataFrame:
    return _union([_counts(tables[t], t, {c: F.col(c) < 0 for c in cols}) for t, cols in checked.items()])


def range_counts(tables: dict[str, DataFrame], ranges=RANGES) -> DataFrame:
    """Values below the minimum or above the maximum (inclusive bounds; NULL passes)."""
    return _union([_counts(tables[t], t, {c: (F.col(c) < lo) | (F.col(c) > hi) for c, (lo, hi) in cols.items()})
                   for t, cols in ranges.items()])


def key_text(*cols: str) -> Column:
    """Key parts as text joined by '|': dates as yyyy-MM-dd, NULL parts empty."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def repeated_keys(df: DataFrame, keys: tuple, skip_null: bool = True) -> DataFrame:
    """Key values on more than one row, with counts."""
    rows = df.select(*keys)
    if skip_null:
        rows = rows.dropna(subset=list(keys))
    return (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1)
            .select(key_text(*keys).alias("key_value"), F.col("row_count").cast("bigint")))


def unique_violations(tables: dict[str, DataFrame], keys=UNIQUE_KEYS) -> DataFrame:
    return _union([repeated_keys(tables[t], k).select(F.lit(t).alias("table_name"), "*") for t, k in keys.items()])


def grain_violations(models: dict[str, tuple[DataFrame, tuple]]) -> DataFrame:
    """Repeated grain keys per model; NULL parts group together and print as empty."""
    return _union([repeated_keys(df, keys, skip_null=False).select(F.lit(name).alias("model"), "*")
                   for name, (df, keys) in models.items()])


def accepted_value_violations(tables: dict[str, DataFrame], allowed=ALLOWED_VALUES) -> DataFrame:
    parts = []
    for (t, c), values in allowed.items():
        v = F.col(c)
        parts.append(tables[t].where(v.isNotNull() & ~v.isin(*values)).groupBy(c)
                     .agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                             v.cast("string").alias("value"), F.col("row_count").cast("bigint")))
    return _union(parts)


def orphan_keys(tables: dict[str, DataFrame], relations=RELATIONS) -> DataFrame:
    """Non-NULL foreign keys with no parent row, with the number of child rows."""
    parts = []
    for child, col, parent, field in relations:
        keys = tables[parent].select(F.col(field).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        values = (tables[child].select(F.col(col).alias("_k")).where(F.col("_k").isNotNull())
                  .groupBy("_k").agg(F.count(F.lit(1)).alias("row_count")))
        parts.append(values.join(keys, "_k", "left_anti").select(
            F.lit(child.removeprefix("stage_")).alias("child_table"), F.lit(col).alias("child_column"),
            F.col("_k").cast("string").alias("key_value"), F.col("row_count").cast("bigint")))
    return _union(parts)


def exact_duplicates(items: DataFrame) -> DataFrame:
    return (items.groupBy(*items.columns).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1))


def excess_discounts(items: DataFrame) -> DataFrame:
    return items.where(F.col("discount_amount") > F.col("unit_price") * F.col("quantity"))


def date_order_violations(returns: DataFrame, shipments: DataFrame, orders: DataFrame) -> DataFrame:
    order_dates = orders.distinct().select("order_id", F.col("order_date").alias("compared_date"))
    r = (returns.join(order_dates, "order_id").where(F.col("return_date") < F.col("compared_date"))
         .select(F.lit("return_before_order").alias("rule"), "order_id", "return_id",
                 F.col("return_date").alias("event_date"), "compared_date"))
    s = (shipments.join(order_dates, "order_id").where(F.col("ship_date") < F.col("compared_date"))
         .select(F.lit("ship_before_order").alias("rule"), "order_id", F.lit(None).cast("string").alias("return_id"),
                 F.col("ship_date").alias("event_date"), "compared_date"))
    d = (shipments.where(F.col("delivery_date") < F.col("ship_date"))
         .select(F.lit("delivery_before_ship").alias("rule"), "order_id",
                 F.lit(None).cast("string").alias("return_id"), F.col("delivery_date").alias("event_date"),
                 F.col("ship_date").alias("compared_date")))
    return _union([r, s, d])


def traffic_violations(staged: DataFrame, fact: DataFrame) -> DataFrame:
    bad = (F.col("unique_visitors") > F.col("sessions")) | (F.col("sessions") > F.col("page_views"))
    s = staged.where(bad).select(F.lit("staging").alias("layer"), date_key("traffic_date").alias("date_key"),
                                 "traffic_source", "sessions", "unique_visitors", "page_views")
    f = fact.where(bad).select(F.lit("fact").alias("layer"), "date_key",
                               F.lit(None).cast("string").alias("traffic_source"), "sessions", "unique_visitors",
                               "page_views")
    return s.unionByName(f)


def sales_identity_violations(lines: DataFrame, fact: DataFrame, tol: float = 0.01) -> DataFrame:
    def bad(price: str) -> Column:
        return ((F.abs(F.col("gross_sales") - F.col(price) * F.col("quantity")) > tol)
                | (F.abs(F.col("net_sales") - (F.col("gross_sales") - F.col("discount_amount"))) > tol)
                | (F.abs(F.col("gross_profit") - (F.col("net_sales") - F.col("cogs_amount"))) > tol)
                | (F.col("discount_amount") > F.col("gross_sales")))
    out = ["net_sales", "gross_sales", "discount_amount"]
    a = lines.where(bad("average_unit_price")).select(F.lit("lines").alias("layer"), "order_id", "product_id", *out)
    b = fact.where(bad("unit_price")).select(F.lit("fact").alias("layer"), "order_id",
                                            F.col("product_key").alias("product_id"), *out)
    return a.unionByName(b)


def status_flag_violations(enriched: DataFrame) -> DataFrame:
    s = F.col("order_status")
    bad = ((F.col("is_completed_order") != (s == "delivered")) | (F.col("is_returned_order") != (s == "returned"))
           | (F.col("is_fulfilled_order") != s.isin("delivered", "returned")))
    return enriched.where(bad).select("order_id", "order_status", "is_completed_order", "is_returned_order",
                                      "is_fulfilled_order")


def customer_metric_violations(metrics: DataFrame) -> DataFrame:
    total = F.col("total_order_count")
    rules = [
        ("status_count_above_total", (F.col("completed_order_count") > total)
         | (F.col("returned_order_count") > total) | (F.col("cancelled_order_count") > total)),
        ("repeat_flag", F.col("is_repeat_customer") != (F.col("completed_order_count") > 1)),
        ("recency", F.col("days_since_latest_order") != F.datediff("reference_date", "latest_order_date")),
        ("cancellation_rate", F.abs(F.col("cancellation_rate")
                                    - F.try_divide(F.col("cancelled_order_count").cast("double"),
                                                   F.when(total != 0, total))) > 1e-6),
        ("cancellation_without_orders", (F.col("cancellation_rate") != 0) & (total == 0)),
    ]
    rule = None
    for name, cond in rules:
        rule = F.when(F.coalesce(cond, F.lit(False)), name) if rule is None else \
            rule.when(F.coalesce(cond, F.lit(False)), name)
    return metrics.select("customer_id", rule.alias("rule")).where(F.col("rule").isNotNull())


def _reconcile(check: str, left: DataFrame, right: DataFrame, keys: list[str], exact: list[str],
               approx: list[str], tol: float) -> DataFrame:
    l = left.select(*[F.col(k).alias(f"lk_{k}") for k in keys],
                    *[F.col(c).alias(f"l_{c}") for c in exact + approx], F.lit(True).alias("_l"))
    r = right.select(*[F.col(k).alias(f"rk_{k}") for k in keys],
                     *[F.col(c).alias(f"r_{c}") for c in exact + approx], F.lit(True).alias("_r"))
    cond = reduce(lambda a, b: a & b, [F.col(f"lk_{k}") == F.col(f"rk_{k}") for k in keys])
    j = l.join(r, cond, "full_outer")
    reason = F.when(F.col("_l").isNull(), "missing_left").when(F.col("_r").isNull(), "missing_right")
    q = reduce(lambda a, b: a | b, [F.col(f"l_{c}") != F.col(f"r_{c}") for c in exact])
    m = reduce(lambda a, b: a | b, [F.abs(F.col(f"l_{c}") - F.col(f"r_{c}")) > tol for c in approx])
    reason = reason.when(F.coalesce(q, F.lit(False)), "quantity").when(F.coalesce(m, F.lit(False)), "money")
    return j.select(F.lit(check).alias("check"),
                    *[F.coalesce(f"lk_{k}", f"rk_{k}").alias(k) for k in keys], reason.alias("reason")).where(
        F.col("reason").isNotNull())


def reconcile_order_lines(items: DataFrame, lines: DataFrame, fact: DataFrame, tol: float = 0.01) -> DataFrame:
    expected = items.groupBy("order_id", "product_id").agg(
        F.sum("quantity").alias("quantity"), F.sum(F.col("unit_price") * F.col("quantity")).alias("gross_sales"),
        F.sum("discount_amount").alias("discount_amount"))
    a = _reconcile("items_to_lines", expected, lines, ["order_id", "product_id"], ["quantity"],
                   ["gross_sales", "discount_amount"], tol)
    delivered = lines.where(F.col("is_completed_order"))
    fact_rows = fact.withColumnRenamed("product_key", "product_id")
    b = _reconcile("lines_to_fact", delivered, fact_rows, ["order_id", "product_id"], ["quantity"],
                   ["gross_sales", "discount_amount", "net_sales"], tol)
    return a.unionByName(b)


def reconcile_orders(enriched: DataFrame, fact: DataFrame) -> DataFrame:
    cols = ["order_status", "payment_value", "shipping_fee", "installments", "delivery_days"]
    l = enriched.select("order_id", *[F.col(c).alias(f"l_{c}") for c in cols], F.lit(True).alias("_l"))
    r = fact.select("order_id", *[F.col(c).alias(f"r_{c}") for c in cols], F.lit(True).alias("_r"))
    j = l.join(r, "order_id", "full_outer")
    diff = F.when(F.col("_l").isNull() | F.col("_r").isNull(), "missing")
    for c in cols:
        diff = diff.when(~F.col(f"l_{c}").eqNullSafe(F.col(f"r_{c}")), c)
    return j.select("order_id", diff.alias("difference")).where(F.col("difference").isNotNull())


def reconcile_customer_revenue(metrics: DataFrame, lines: DataFrame, tol: float = 0.01) -> DataFrame:
    fresh = (lines.where(F.col("is_completed_order")).groupBy("customer_id")
             .agg(F.sum("quantity").alias("q"), F.sum("gross_sales").alias("g"), F.sum("net_sales").alias("n"),
                  F.sum("gross_profit").alias("p")))
    j = metrics.join(fresh, "customer_id", "left")
    pairs = [("lifetime_order_quantity", "q", None), ("lifetime_gross_sales", "g", tol),
             ("lifetime_net_sales", "n", tol), ("lifetime_gross_profit", "p", tol)]
    measure = value = line = None
    for m, c, t in pairs:
        lv = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        mv = F.col(m).cast("double")
        bad = F.coalesce(mv != lv if t is None else F.abs(mv - lv) > t, F.lit(False))
        measure = F.when(bad, m) if measure is None else measure.when(bad, m)
        value = F.when(bad, mv) if value is None else value.when(bad, mv)
        line = F.when(bad, lv) if line is None else line.when(bad, lv)
    return j.select("customer_id", measure.alias("measure"), value.alias("metric_value"),
                    line.alias("line_value")).where(F.col("measure").isNotNull())


def calendar_gaps(dim_date: DataFrame) -> DataFrame:
    agg = dim_date.agg(F.min("full_date").alias("first_date"), F.max("full_date").alias("last_date"),
                       F.count(F.lit(1)).alias("day_count"))
    return agg.where(F.col("first_date").isNotNull()
                     & (F.col("day_count") != F.datediff("last_date", "first_date") + 1)).select(
        "first_date", "last_date", F.col("day_count").cast("bigint"))


def _entry(measure: str, item: str | None, value: Column) -> Column:
    return F.struct(F.lit(measure).alias("measure"), F.lit(item).cast("string").alias("item"),
                    value.cast("bigint").alias("value"))


def key_audit(df: DataFrame, key: str, group: str) -> DataFrame:
    """Rows, columns, distinct keys, rows under repeated keys, NULLs and rows per group."""
    spark = df.sparkSession
    schema = "measure string, item string, value bigint"
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
    key_stats = counts.agg(F.count(F.col(key)).alias("distinct_keys"),
                           F.sum(F.when(F.col("c") > 1, F.col("c")).otherwise(0)).alias("dup"))
    base = df.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in df.columns])
    head = base.crossJoin(key_stats).select(F.inline(F.array(
        F.struct(F.lit("rows").alias("measure"), F.lit(None).cast("string").alias("item"),
                 F.col("rows").cast("bigint").alias("value")),
        _entry("columns", None, F.lit(len(df.columns))),
        _entry("distinct_keys", None, F.col("distinct_keys")),
        _entry("duplicated_key_rows", None, F.coalesce("dup", F.lit(0))),
        *[_entry("nulls", c, F.col(f"n_{c}")) for c in df.columns])))
    groups = df.groupBy(group).agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("group_rows").alias("measure"), F.col(group).cast("string").alias("item"),
        F.col("value").cast("bigint"))
    return spark.createDataFrame([], schema).union(head).union(groups)


def validation_report(df: DataFrame, required: list[str], non_null: list[str], unique: list[str]) -> DataFrame:
    """First failing check of: empty, missing columns, NULLs, duplicate keys; or ('ok', NULL, 0)."""
    spark = df.sparkSession
    schema = "check string, column_name string, failing_count bigint"
    if df.isEmpty():
        return spark.createDataFrame([("empty", None, 0)], schema)
    missing = sorted(c for c in required if c not in df.columns)
    if missing:
        return spark.createDataFrame([("missing", c, 1) for c in missing], schema)
    keys = [F.struct(*unique)] if unique else []
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in non_null],
                 F.count(F.lit(1)).alias("_rows"),
                 *([F.count_distinct(F.struct(*[F.coalesce(F.col(c).cast("string"), F.lit("\u0000null"))
                                                for c in unique])).alias("_keys")] if keys else [])).first()
    nulls = [(c, row[c]) for c in non_null if row[c]]
    if nulls:
        return spark.createDataFrame([("nulls", c, n) for c, n in nulls], schema)
    if unique and row["_rows"] - row["_keys"] > 0:
        return spark.createDataFrame([("duplicates", None, row["_rows"] - row["_keys"])], schema)
    return spark.createDataFrame([("ok", None, 0)], schema)


class ValidationError(ValueError):
    pass


def validate(df: DataFrame, required: list[str], non_null: list[str], unique: list[str]) -> DataFrame:
    """Raise ``ValidationError`` naming the first failing check; return the report when all pass."""
    report = validation_report(df, required, non_null, unique)
    first = report.first()
    if first["check"] != "ok":
        raise ValidationError(f"validation failed: {first['check']} "
                              f"({', '.join(str(r['column_name']) for r in report.collect())})")
    return report
