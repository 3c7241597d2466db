"""Key relations and value rules of the warehouse tables, declared as data.

However many relations or rules a table has, it is read once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from shoplens.operators.marts import STATUSES
from shoplens.operators.quality import ALLOWED_VALUES
from shoplens.operators.yearly import SEGMENT_NAMES


@dataclass(frozen=True)
class Relation:
    """Every non-NULL value of the child column should be the key of one parent row."""

    child: str
    column: str
    parent: str
    key: str


STAR_RELATIONS = tuple(Relation(*x) for x in (
    ("fact_sales", "date_key", "dim_date", "date_key"),
    ("fact_order", "order_date_key", "dim_date", "date_key"),
    ("fact_order", "ship_date_key", "dim_date", "date_key"),
    ("fact_order", "delivery_date_key", "dim_date", "date_key"),
    ("fact_return", "return_date_key", "dim_date", "date_key"),
    ("fact_inventory_snapshot", "snapshot_date_key", "dim_date", "date_key"),
    ("fact_web_traffic", "date_key", "dim_date", "date_key"),
    ("fact_sales", "product_key", "dim_product", "product_key"),
    ("fact_return", "product_key", "dim_product", "product_key"),
    ("fact_inventory_snapshot", "product_key", "dim_product", "product_key"),
    ("fact_sales", "customer_key", "dim_customer", "customer_key"),
    ("fact_order", "customer_key", "dim_customer", "customer_key"),
    ("fact_return", "customer_key", "dim_customer", "customer_key"),
    ("mart_customer", "customer_key", "dim_customer", "customer_key"),
    ("fact_sales", "geography_key", "dim_geography", "geography_key"),
    ("fact_order", "geography_key", "dim_geography", "geography_key"),
    ("fact_return", "geography_key", "dim_geography", "geography_key"),
    ("fact_sales", "order_key", "fact_order", "order_key"),
    ("fact_return", "order_key", "fact_order", "order_key"),
    ("fact_web_traffic", "traffic_source_key", "dim_traffic_source", "traffic_source_key"),
    ("bridge_sales_promotion", "sales_key", "fact_sales", "sales_key"),
    ("bridge_sales_promotion", "promotion_key", "dim_promotion", "promotion_key"),
))


def tables_of(relations: tuple[Relation, ...]) -> list[str]:
    return sorted({r.child for r in relations} | {r.parent for r in relations})


def check_relations(tables: dict[str, DataFrame], relations: tuple[Relation, ...]) -> DataFrame:
    """Missing and repeated parents of each relation, found in one pass over all keys.

    Every table gives its keys, tagged with the parent they belong to and with their relation.  One
    aggregation by (parent, key) then counts parent rows and child rows side by side, combined
    before the shuffle, so a key that most rows share stays one row per task.  Returns a row per
    relation: child_rows, null_keys, orphan_rows and orphan_keys (non-NULL keys without a parent)
    and repeated_parent_keys.
    """
    parents = sorted({(r.parent, r.key) for r in relations})
    slots: dict[Relation, int] = {}
    for r in relations:
        slots[r] = sum((other.parent, other.key) == (r.parent, r.key) for other in slots)
    width = max(slots.values()) + 1

    def tagged(parent: str, key: str, slot: int, column: str) -> Column:
        return F.struct(F.lit(parents.index((parent, key))).alias("parent"), F.lit(slot).alias("slot"),
                        F.col(column).cast("string").alias("key"))

    parts = []
    for name in tables_of(relations):
        keys = [tagged(parent, key, -1, key) for parent, key in parents if parent == name]
        keys += [tagged(r.parent, r.key, slots[r], r.column) for r in relations if r.child == name]
        parts.append(tables[name].select(F.inline(F.array(*keys))))
    keys = reduce(DataFrame.unionAll, parts).groupBy("parent", "key").agg(
        F.count_if(F.col("slot") == -1).alias("parents"), *[F.count_if(F.col("slot") == i).alias(f"n{i}") for i in range(width)])

    orphan = F.col("key").isNotNull() & (F.col("parents") == 0)
    totals = keys.groupBy("parent").agg(
        F.count_if(F.col("key").isNotNull() & (F.col("parents") > 1)).alias("repeated"),
        *[F.struct(F.sum(f"n{i}").alias("rows"), F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col(f"n{i}"))), F.lit(0)).alias("nulls"),
                   F.coalesce(F.sum(F.when(orphan, F.col(f"n{i}"))), F.lit(0)).alias("orphans"),
                   F.count_if(orphan & (F.col(f"n{i}") > 0)).alias("orphan_keys")).alias(f"s{i}") for i in range(width)])
    names = keys.sparkSession.createDataFrame(
        [(parents.index((r.parent, r.key)), slot, r.child, r.column, r.parent) for r, slot in slots.items()],
        "parent int, slot int, child_table string, child_column string, parent_table string")
    # A relation between two empty tables has no keys at all, but still a row.
    found = F.get(F.array(*[f"s{i}" for i in range(width)]), F.col("slot"))
    return F.broadcast(names).join(totals, "parent", "left").select(
        "child_table", "child_column", "parent_table",
        *[F.coalesce(found[field], F.lit(0)).cast("bigint").alias(name) for field, name in (
            ("rows", "child_rows"), ("nulls", "null_keys"), ("orphans", "orphan_rows"), ("orphan_keys", "orphan_keys"))],
        F.coalesce("repeated", F.lit(0)).cast("bigint").alias("repeated_parent_keys"))


@dataclass(frozen=True)
class ValueRule:
    """Columns (``a…b`` means all from a to b in the table's order) and what their values must keep."""

    rule: str
    columns: tuple[str, ...]
    low: float | None = None
    high: float | None = None
    allowed: tuple = ()

    def broken(self, column: str) -> Column:
        value = F.col(column)
        if self.rule == "not_null":
            return value.isNull()
        if self.allowed:
            return ~value.isin(*self.allowed)
        bounds = [value < self.low] if self.low is not None else []
        return reduce(Column.__or__, bounds + ([value > self.high] if self.high is not None else []))


def required(*columns: str) -> ValueRule:
    return ValueRule("not_null", columns)


def not_below_zero(*columns: str) -> ValueRule:
    return ValueRule("non_negative", columns, low=0)


def zero_to_one(*columns: str) -> ValueRule:
    return ValueRule("zero_to_one", columns, low=0, high=1)


def one_of(column: str, values: tuple) -> ValueRule:
    return ValueRule("allowed_values", (column,), allowed=values)


_STATUS = one_of("order_status", ALLOWED_VALUES["stage_orders", "order_status"])
_DAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

VALUE_RULES: dict[str, tuple[ValueRule, ...]] = {
    "order_lines": (not_below_zero("quantity…cogs_amount"), _STATUS),
    "orders_enriched": (not_below_zero("payment_value", "shipping_fee", "installments", "delivery_days"), _STATUS),
    "customer_metrics": (
        not_below_zero("total_order_count…cancelled_order_count", "days_since_latest_order", "customer_tenure_days",
                       "lifetime_order_quantity…lifetime_net_sales", "average_order_value"),
        zero_to_one("cancellation_rate")),
    "dim_date": (ValueRule("calendar", ("day",), 1, 31), ValueRule("calendar", ("month",), 1, 12),
                 ValueRule("calendar", ("quarter",), 1, 4), one_of("day_of_week", _DAYS)),
    "dim_product": (not_below_zero("list_price", "cogs"),),
    "dim_promotion": (not_below_zero("discount_value", "min_order_value"),
                      one_of("promo_type", ALLOWED_VALUES["stage_promotions", "promo_type"])),
    "fact_sales": (not_below_zero("quantity…cogs_amount"),),
    "fact_order": (not_below_zero("payment_value", "shipping_fee", "installments", "delivery_days"), _STATUS),
    "fact_return": (not_below_zero("return_quantity", "refund_amount"),),
    "fact_inventory_snapshot": (not_below_zero("stock_on_hand…days_of_supply"), zero_to_one("fill_rate", "sell_through_rate")),
    "fact_web_traffic": (not_below_zero("sessions", "unique_visitors", "page_views", "avg_session_duration_seconds"),
                         zero_to_one("bounce_rate")),
    "bridge_sales_promotion": (one_of("promotion_sequence", (1, 2)),),
    "mart_customer": (not_below_zero("days_since_last_purchase", "total_orders…average_order_value"),
                      one_of("customer_status", STATUSES), one_of("rfm_segment", SEGMENT_NAMES)),
    "mart_customer_yearly": (not_below_zero("recency…median_days_between_purchases"), one_of("segment", SEGMENT_NAMES),
                             one_of("movement", ("Upgrade", "Downgrade", "Stay"))),
    "score_customer_segments": (one_of("cluster_id", (0, 1, 2)), one_of("segment_name", SEGMENT_NAMES)),
}


# Columns that must have a value, for every table above staging.
REQUIRED_VALUES: dict[str, ValueRule] = {
    "order_lines": required("order_id…gross_profit"),
    "orders_enriched": required("order_id", "order_date", "customer_id…order_status", "payment_method", "payment_value",
                                "installments", "is_completed_order…is_fulfilled_order"),
    "customer_metrics": required("customer_id", "reference_date…cancelled_order_count", "customer_tenure_days…is_repeat_customer"),
    "dim_date": required("date_key", "full_date", "month_year", "year…is_weekend"),
    "dim_customer": required("customer_key…acquisition_channel"),
    "dim_product": required("product_key…cogs"),
    "dim_geography": required("geography_key…region"),
    "dim_promotion": required("promotion_key…end_date", "promo_channel…min_order_value"),
    "dim_traffic_source": required("traffic_source_key", "traffic_source"),
    "fact_sales": required("sales_key…gross_profit"),
    "fact_order": required("order_key…order_date_key", "customer_key…order_status", "payment_method", "payment_value", "installments"),
    "fact_return": required("return_key…return_reason"),
    "fact_inventory_snapshot": required("inventory_snapshot_key…reorder_flag"),
    "fact_web_traffic": required("web_traffic_key…avg_session_duration_seconds"),
    "bridge_sales_promotion": required("sales_promotion_key…promotion_sequence"),
    "mart_customer": required("customer_key", "customer_status"),
    "mart_customer_yearly": required("customer_id", "year", "segment", "segment_rank", "recency…monetary",
                                     "orders_in_year…units_in_year"),
    "score_customer_segments": required("customer_id…scored_at"),
}


def _columns(df: DataFrame, rule: ValueRule) -> list[str]:
    names = []
    for part in rule.columns:
        first, _, last = part.partition("…")
        names += df.columns[df.columns.index(first):df.columns.index(last or first) + 1]
    return names


def check_values(tables: dict[str, DataFrame], rules: dict[str, tuple[ValueRule, ...]]) -> DataFrame:
    """Rows that break each rule, all rules of a table in one aggregation.  A NULL value breaks none."""
    parts = []
    for name, declared in rules.items():
        checks = [(column, rule) for rule in declared for column in _columns(tables[name], rule)]
        counts = tables[name].agg(*[F.count_if(rule.broken(column)).alias(f"c{i}") for i, (column, rule) in enumerate(checks)])
        parts.append(counts.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), F.lit(rule.rule).alias("rule"),
                     F.col(f"c{i}").alias("failing_rows")) for i, (column, rule) in enumerate(checks)]))))
    return reduce(DataFrame.unionAll, parts)
