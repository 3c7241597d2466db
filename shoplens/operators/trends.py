"""Reports over time and over products: the monthly baseline, cohorts, baskets, the product mart
and the sales forecast."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from shoplens.operators.enrich import copies_once
from shoplens.operators.marts import location_by_zip
from shoplens.operators.reports import _day

BASKET_PART = 1_000  # products of a basket that one task pairs with the others


def _total(column: str, kind: str = "double") -> Column:
    """A sum that skips missing values and is 0 if none is left."""
    return F.coalesce(F.sum(column), F.lit(0)).cast(kind).alias(column)


def performance_baseline(sales: DataFrame, orders: DataFrame, products: DataFrame, locations: DataFrame) -> DataFrame:
    """Sales, profit, customers and delivery time per month: in total, by category, region and channel.

    Lines are first added up per order and category, so that orders are counted without a distinct
    count.  The change on the year before looks back twelve months within a slice.
    """
    lines = sales.join(products.select("product_key", "category"), "product_key", "left")
    parts = lines.groupBy("order_key", "date_key", "customer_key", "geography_key", "category").agg(
        F.sum("quantity").alias("units"), F.sum("net_sales").alias("net_sales"), F.sum("gross_profit").alias("gross_profit"))
    places = location_by_zip(locations).select(F.col("zip").alias("geography_key"), "region")
    measures = ("units", "net_sales", "gross_profit")
    parts = (parts.join(orders.select("order_key", "order_source", "delivery_days"), "order_key", "left")
             .join(places, "geography_key", "left"))
    whole = parts.groupBy("order_key", "date_key", "customer_key", "order_source", "delivery_days", "region").agg(
        *[F.sum(m).alias(m) for m in measures])

    def slices(df: DataFrame, *pairs: tuple[str, Column]) -> DataFrame:
        each = F.inline(F.array(*[F.struct(F.lit(name).alias("dimension"), value.alias("value")) for name, value in pairs]))
        return df.select("date_key", "customer_key", "delivery_days", *measures, each)

    rows = slices(whole, ("total", F.lit("all")), ("region", F.col("region")), ("order_source", F.col("order_source"))).unionByName(
        slices(parts, ("category", F.col("category"))))
    monthly = rows.groupBy(F.date_format(_day("date_key"), "yyyy-MM").alias("month_year"), "dimension", "value").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_key").alias("customers"), _total("units", "bigint"),
        _total("net_sales"), _total("gross_profit"), F.avg("delivery_days").alias("average_delivery_days"))
    month = F.substring("month_year", 1, 4).cast("int") * 12 + F.substring("month_year", 6, 2).cast("int")
    year_before = F.first("net_sales").over(Window.partitionBy("dimension", "value").orderBy(month).rangeBetween(-12, -12))
    return monthly.withColumn("_before", year_before).select(
        "month_year", "dimension", "value", "orders", "customers", "units", "net_sales", "gross_profit",
        (F.col("net_sales") / F.col("orders")).alias("average_order_value"), "average_delivery_days",
        F.when(F.col("month_year").isNotNull() & (F.col("_before") > 0), 100 * (F.col("net_sales") / F.col("_before") - 1))
        .alias("net_sales_change_pct"))


def cohort_retention(fulfilled: DataFrame) -> DataFrame:
    """Who buys again in each month after the month of the first purchase, and revenue up to then.

    ``fulfilled`` has one row per order; those without a customer or date are left out.  Orders are
    added up per customer and month first, so no customer's history grows beyond its months.
    """
    months = fulfilled.where("customer_id is not null and order_date is not null").groupBy(
        "customer_id", (F.year("order_date") * 12 + F.month("order_date") - 1).alias("month")).agg(_total("revenue"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    active = months.withColumn("cohort", first).groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since_first")).agg(
        F.count(F.lit(1)).alias("active_customers"), _total("revenue"))
    # The grid has one row per pair of months, whatever the number of customers.
    cohorts = active.where("months_since_first = 0").select("cohort", F.col("active_customers").alias("cohort_size"))
    last = active.agg(F.max(F.col("cohort") + F.col("months_since_first")).alias("last"))
    grid = cohorts.crossJoin(F.broadcast(last)).select(
        "cohort", "cohort_size", F.explode(F.expr("sequence(0, last - cohort)")).alias("months_since_first"))
    so_far = Window.partitionBy("cohort").orderBy("months_since_first").rowsBetween(Window.unboundedPreceding, 0)
    rows = grid.join(active, ["cohort", "months_since_first"], "left").fillna(0, ["active_customers", "revenue"])
    return rows.select(
        F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1).alias("cohort_month"),
        F.col("months_since_first").cast("int").alias("months_since_first"), "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention_rate"), "revenue",
        (F.sum("revenue").over(so_far) / F.col("cohort_size")).alias("revenue_per_customer_to_date"))


def products_bought_together(lines: DataFrame) -> DataFrame:
    """How often two products share an order, against what chance would give.

    ``lines`` has one row per (order, product), of fulfilled orders only.  A large basket is cut into
    parts of its products, and each part meets the whole basket in a task of its own.
    """
    items = lines.select("order_id", "product_id").distinct()
    parts = items.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / BASKET_PART).cast("int").alias("parts")).where("parts > 0")
    items = items.join(parts, "order_id")
    one = items.select("order_id", F.pmod(F.xxhash64("product_id"), "parts").cast("int").alias("part"), F.col("product_id").alias("product_a"))
    other = items.select("order_id", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"), F.col("product_id").alias("product_b"))
    pairs = one.join(other, ["order_id", "part"]).where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("pair_orders"))
    sold = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    baskets = F.broadcast(parts.agg(F.count(F.lit(1)).alias("baskets")))
    joined = pairs.join(sold.toDF("product_a", "orders_a"), "product_a").join(sold.toDF("product_b", "orders_b"), "product_b").crossJoin(baskets)
    both, a, b, every = (F.col(c).cast("double") for c in ("pair_orders", "orders_a", "orders_b", "baskets"))
    return joined.select("product_a", "product_b", "pair_orders", "orders_a", "orders_b", (both / every).alias("support"),
                         (both / a).alias("confidence_a_to_b"), (both / b).alias("confidence_b_to_a"), (both * every / (a * b)).alias("lift"))


def mart_product(products: DataFrame, lines: DataFrame, returns: DataFrame, reviews: DataFrame, inventory: DataFrame) -> DataFrame:
    """Sales, returns, ratings and latest stock of every product.

    The five tables are brought to rows of one shape and merged by one aggregation per product.
    ``lines`` are those of fulfilled orders, one row per (order, product).
    """
    rating = F.when(F.col("rating").between(1, 5), F.col("rating"))
    facts = [
        products.select("product_id", "product_name", "category", F.lit(1).alias("listed")),
        lines.select("product_id", "order_id", "order_date", "quantity", "net_sales", "gross_profit"),
        returns.select(F.col("product_key").alias("product_id"), "return_quantity", "refund_amount"),
        copies_once(reviews, ["review_id"]).select("product_id", rating.alias("rating")),
        inventory.select(F.col("product_key").alias("product_id"), "snapshot_date_key", "stock_on_hand"),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), facts)
    merged = rows.groupBy("product_id").agg(
        F.max("listed").alias("listed"), F.max("product_name").alias("product_name"), F.max("category").alias("category"),
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"), F.count("order_id").alias("order_count"),
        _total("quantity", "bigint"), _total("net_sales"), _total("gross_profit"), _total("return_quantity", "bigint"),
        _total("refund_amount"), F.count("rating").alias("review_count"), F.avg("rating").alias("average_rating"),
        F.max_by("stock_on_hand", "snapshot_date_key").alias("stock_on_hand"))
    units, returned = F.col("quantity"), F.col("return_quantity")
    return merged.where("listed = 1").select(
        "product_id", "product_name", "category", "first_order_date", "last_order_date", "order_count", units.alias("units_sold"),
        "net_sales", "gross_profit", returned.alias("returned_units"), "refund_amount",
        F.when(units > 0, returned / units).alias("return_rate"), "review_count", "average_rating", "stock_on_hand")


SPAN = 90  # days in a forecast
TRIALS = 4  # earlier spans on which the ways to forecast are compared


def daily_sales(sales: DataFrame) -> DataFrame:
    """Revenue and cost of goods of every day from the first to the last sale, 0 on days without."""
    days = sales.where("date_key is not null").groupBy(_day("date_key").alias("date")).agg(
        _total("net_sales").alias("revenue"), _total("cogs_amount").alias("cogs"))
    every = days.agg(F.min("date").alias("a"), F.max("date").alias("b")).where("a is not null").select(
        F.explode(F.expr("sequence(a, b)")).alias("date"))
    return every.join(days, "date", "left").fillna(0.0, ["revenue", "cogs"])


def _guesses(series: DataFrame, starts: DataFrame) -> DataFrame:
    """Forecasts of the SPAN days from each start on, in four ways, from earlier days only.

    ``series`` is (measure, date, value) and ``starts`` (span, start).  The ways are the mean of the SPAN
    days before, that mean with the usual course of a week, last year's same weeks scaled by the change
    since then, and the mean of the last two.
    """
    past = series.join(F.broadcast(starts), F.col("date") < F.col("start")).withColumn("back", F.datediff("start", "date"))
    level = past.groupBy("span", "start", "measure").agg(
        F.avg(F.when(F.col("back") <= SPAN, F.col("value"))).alias("mean"),
        F.avg(F.when(F.col("back").between(365, 364 + SPAN), F.col("value"))).alias("mean_before"),
        F.avg(F.when(F.col("back") <= 364, F.col("value"))).alias("year_mean"))
    week = past.where("back <= 364").groupBy("span", "measure", F.weekday("date").alias("weekday")).agg(F.avg("value").alias("day_mean"))
    wanted = level.select("*", F.explode(F.expr(f"sequence(start, date_add(start, {SPAN - 1}))")).alias("date"))
    # Last year's value of a day is the mean of the seven days around the same weekday.
    before = past.select("span", "measure", "value", F.explode(F.expr("transform(sequence(-3, 3), i -> date_add(date, 364 + i))")).alias("date"))
    before = before.groupBy("span", "measure", "date").agg(F.avg("value").alias("last_year"))
    rows = wanted.withColumn("weekday", F.weekday("date")).join(week, ["span", "measure", "weekday"], "left").join(
        before, ["span", "measure", "date"], "left")
    shape = F.coalesce(F.when(F.col("year_mean") > 0, F.col("day_mean") / F.col("year_mean")), F.lit(1.0))
    constant, weekly = F.col("mean"), F.col("mean") * shape
    yearly = F.coalesce(F.when(F.col("mean_before") > 0, F.col("last_year") * shape * F.col("mean") / F.col("mean_before")), weekly)
    ways = [constant, weekly, yearly, (weekly + yearly) / 2]
    return rows.select("span", "measure", "date", F.posexplode(F.array(*[F.greatest(way, F.lit(0.0)) for way in ways])).alias("way", "forecast"))


def sales_forecast(sales: DataFrame) -> DataFrame:
    """Forecast revenue and cost of goods for the SPAN days after the last sale and for the last SPAN days.

    For each of both spans the way to forecast is the one with the least error over TRIALS earlier
    spans, so a forecast never depends on its own days or later ones.  The series has one row per day, however
    many sales there are.
    """
    days = daily_sales(sales)
    series = days.unpivot(["date"], ["revenue", "cogs"], "measure", "value")
    end = days.agg(F.max("date").alias("end")).where("end is not null")
    starts = end.select(F.explode(F.expr(f"transform(sequence(-1, {TRIALS}), i -> struct(i as span, date_add(end, 1 - {SPAN} * (i + 1)) as start))"))
                        .alias("s")).select("s.*")
    # Span -1 lies after the series, span 0 is the test, later numbers lie further back.
    guesses = _guesses(series, starts)
    errors = guesses.join(series, ["measure", "date"]).groupBy("span", "measure", "way").agg(
        F.sum(F.abs(F.col("value") - F.col("forecast"))).alias("error"))
    trials = errors.withColumn("for", F.explode(F.array(F.lit(-1), F.lit(0)))).where("span > for and span <= for + " + str(TRIALS))
    best = trials.groupBy(F.col("for").alias("span"), "measure", "way").agg(F.sum("error").alias("error")).groupBy("span", "measure").agg(
        F.min_by("way", F.struct("error", "way")).alias("best"))
    chosen = guesses.where("span <= 0").join(best, ["span", "measure"], "left").where("way = coalesce(best, 0)")
    wide = chosen.groupBy("date", (F.col("span") == 0).alias("is_test")).pivot("measure", ["revenue", "cogs"]).agg(F.first("forecast"))
    return wide.toDF("date", "is_test", "forecast_revenue", "forecast_cogs").join(days, "date", "left").select(
        "date", "is_test", F.col("revenue").alias("actual_revenue"), F.coalesce("forecast_revenue", F.lit(0.0)).alias("forecast_revenue"),
        F.col("cogs").alias("actual_cogs"), F.coalesce("forecast_cogs", F.lit(0.0)).alias("forecast_cogs"))
