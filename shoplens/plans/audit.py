"""The declared quality checks of every warehouse layer, run as one audit.

Each check reduces to a failure count.  All column rules of a table share one scan, and all key
relations of a layer share one pass over the keys.  The result is one row per (layer, table, column,
rule); a column that refers to several tables or rules has one row for each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from shoplens.operators import integrity, quality
from shoplens.operators.integrity import Relation, ValueRule, not_below_zero, one_of, required
from shoplens.operators.staging import STAGES
from shoplens.plans.warehouse import Warehouse

# Joined and aggregated layers that many checks read, stored once before the checks run.
SHARED_LAYERS = ("order_lines", "orders_enriched", "customer_metrics", "fulfilled_orders", "dim_date")

# Columns of the staged tables that must have a value.
STAGED_VALUES: dict[str, ValueRule] = {
    "stage_customers": required("customer_id", "zip", "signup_date", "gender", "acquisition_channel"),
    "stage_locations": required("zip", "city", "district", "region"),
    "stage_products": required("product_id…cogs"),
    "stage_orders": required("order_id…order_source"),
    "stage_order_items": required("order_id…discount_amount"),
    "stage_payments": required("order_id…installments"),
    "stage_shipments": required("order_id…shipping_fee"),
    "stage_returns": required("return_id…refund_amount"),
    "stage_reviews": required("review_id…review_title"),
    "stage_inventory": required("snapshot_date…month"),
    "stage_web_traffic": required("traffic_date…traffic_source"),
    "stage_promotions": required("promo_id…end_date", "promo_channel…min_order_value"),
}

# Tables above staging and the columns that name one row.
GRAINS = {
    "order_lines": ("order_id", "product_id"), "orders_enriched": ("order_id",), "customer_metrics": ("customer_id",),
    "dim_date": ("full_date",), "fact_return": ("return_key",), "fact_inventory_snapshot": ("inventory_snapshot_key",),
    "fact_web_traffic": ("web_traffic_key",), "bridge_sales_promotion": ("sales_promotion_key",),
    "mart_customer": ("customer_key",), "mart_customer_yearly": ("customer_id", "year"), "score_customer_segments": ("customer_id",),
}


def staged_rules(table: str) -> tuple[ValueRule, ...]:
    rules = [STAGED_VALUES[table], not_below_zero(*quality.NON_NEGATIVE.get(table, ()))]
    rules += [ValueRule("accepted_range", (column,), *bounds) for column, bounds in quality.RANGES.get(table, {}).items()]
    return *rules, *(one_of(column, values) for (name, column), values in quality.ALLOWED_VALUES.items() if name == table)


def _values(tables: dict[str, DataFrame], rules: dict[str, tuple[ValueRule, ...]], layer: str) -> DataFrame:
    return integrity.check_values(tables, rules).select(
        F.lit(layer).alias("layer"), "table_name", "column_name", "rule", F.col("failing_rows").alias("failure_count"))


def _relations(tables: dict[str, DataFrame], relations: tuple[Relation, ...], layer: str) -> DataFrame:
    """Two checks per relation: rows without their parent, and keys on several parent rows."""
    found = integrity.check_relations(tables, relations)
    return found.select(F.lit(layer).alias("layer"), F.col("child_table").alias("table_name"), F.col("child_column").alias("column_name"),
                        F.inline(F.array(*[F.struct(F.concat(F.lit(rule), "parent_table").alias("rule"), F.col(count).alias("failure_count"))
                                           for rule, count in (("exists_in_", "orphan_rows"), ("unique_in_", "repeated_parent_keys"))])))


def _repeats(tables: dict[str, DataFrame], keys: dict[str, tuple[str, ...]], layer: str) -> DataFrame:
    """Rows beyond the first of each key."""
    return reduce(DataFrame.unionAll, [
        tables[name].groupBy(*key).count().agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("failure_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.lit("|".join(key)).alias("column_name"),
            F.lit("unique").alias("rule"), "failure_count") for name, key in keys.items()])


def _rows(df: DataFrame, layer: str, table: str, column: str | None, rule: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failure_count")).select(
        F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), F.lit(column).cast("string").alias("column_name"),
        F.lit(rule).alias("rule"), "failure_count")


def quality_audit(wh: Warehouse, models: dict[str, DataFrame]) -> DataFrame:
    """Check the staged tables of ``wh`` and ``models``, all tables above them that have value rules."""
    staged = {name: wh.stage(name) for name in STAGES}
    models = models | {name: getattr(wh, name) for name in {*integrity.tables_of(integrity.STAR_RELATIONS)} - {*models}}
    model_rules = {name: (rule, *integrity.VALUE_RULES.get(name, ())) for name, rule in integrity.REQUIRED_VALUES.items()}
    return reduce(DataFrame.unionAll, [
        _values(staged, {name: staged_rules(name) for name in STAGES}, "staging"),
        _values(models, model_rules, "model"),
        _relations(staged, tuple(Relation(*relation) for relation in quality.RELATIONS), "staging"),
        _relations(models, integrity.STAR_RELATIONS, "model"),
        _repeats(staged, quality.UNIQUE_KEYS, "staging"),
        _repeats(models, GRAINS, "model"),
        _rows(quality.exact_duplicates(wh.order_items), "staging", "stage_order_items", None, "exact_duplicates"),
        _rows(quality.excess_discounts(wh.order_items), "staging", "stage_order_items", "discount_amount", "discount_within_gross"),
        _rows(quality.date_order_violations(wh.returns, wh.shipments, wh.orders), "staging", "stage_shipments", None, "dates_in_order"),
        _rows(quality.traffic_violations(wh.web_traffic, wh.fact_web_traffic), "staging", "stage_web_traffic", None,
              "visitors_sessions_page_views"),
        _rows(quality.sales_identity_violations(wh.order_lines, wh.fact_sales), "model", "order_lines", None, "sales_identities"),
        _rows(quality.status_flag_violations(wh.orders_enriched), "model", "orders_enriched", None, "status_flags"),
        _rows(quality.customer_metric_violations(wh.customer_metrics), "model", "customer_metrics", None, "metric_consistency"),
        _rows(quality.reconcile_order_lines(wh.order_items, wh.order_lines, wh.fact_sales), "model", "fact_sales", None,
              "reconciles_with_lines"),
        _rows(quality.reconcile_orders(wh.orders_enriched, wh.fact_order), "model", "fact_order", None, "reconciles_with_orders"),
        _rows(quality.reconcile_customer_revenue(wh.customer_metrics, wh.order_lines), "model", "customer_metrics", None,
              "revenue_reconciles"),
        _rows(quality.calendar_gaps(wh.dim_date), "model", "dim_date", "full_date", "contiguous"),
    ])
