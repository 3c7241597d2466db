"""Yearly segments refitted per snapshot year, and how customers move between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from shoplens.operators.kmeans import BatchKMeans, best_of_starts
from shoplens.operators.segmentation import standardize, value_order
from shoplens.operators.yearly import HIGH, LOW, MID, SEGMENT_NAMES

CANDIDATE_TYPES = ("High-Value Downgrade", "Mid-Value to Low-Value", "Multi-Year Mid-Value Potential",
                   "Successful Low-Value Upgrade")
RFM_KEEP = ["recency", "frequency", "monetary", "average_order_value", "units_purchased"]


def _rank0(c: str):
    col = F.col(c)
    return F.when(col == LOW, 0).when(col == MID, 1).when(col == HIGH, 2)


def refit_yearly_segments(snapshots: DataFrame, seed: int = 42, n_init: int = 20) -> DataFrame:
    """Scale and cluster each snapshot year on its own and name its segments.

    All years are fitted together: the K-Means engine keeps one set of fits per
    year and every iteration is a single pass over all snapshots.
    """
    features = snapshots.select("customer_id", "year", F.col("recency").cast("double").alias("recency"),
                                "log_frequency", "log_monetary")
    scaled = standardize(features, {"recency": "zr", "log_frequency": "zf", "log_monetary": "zm"},
                         ["customer_id", "year"], by=["year"])
    engine = BatchKMeans(scaled, "customer_id", ["zr", "zf", "zm"], group_col="year")
    years = sorted(r["_g"] for r in engine.points.select("_g").distinct().collect())
    fits = best_of_starts(engine, [3], [seed], n_init=n_init, groups=years)
    centres = {g: f.last_used for (k, s, g), f in fits.items()}
    labels = engine.grouped_labels(centres)
    names = [(int(g), int(cid), name) for g, cent in centres.items()
             for cid, name in zip(value_order(cent), SEGMENT_NAMES)]
    name_df = snapshots.sparkSession.createDataFrame(names, "year int, cluster_id int, segment string")
    named = labels.join(F.broadcast(name_df), ["year", "cluster_id"])
    return named.join(snapshots, ["customer_id", "year"]).select(
        "customer_id", F.col("year").cast("int"), "segment", *RFM_KEEP)


def annual_segment_share(panel: DataFrame) -> DataFrame:
    spark = panel.sparkSession
    names = spark.createDataFrame([(s,) for s in SEGMENT_NAMES], "segment string")
    counts = panel.groupBy("year", "segment").agg(F.count_distinct("customer_id").alias("c"))
    years = panel.select("year").distinct()
    totals = counts.groupBy("year").agg(F.sum("c").alias("n"))
    grid = years.crossJoin(F.broadcast(names))
    return (grid.join(counts, ["year", "segment"], "left").join(totals, "year")
            .select("year", "segment", F.coalesce("c", F.lit(0)).cast("bigint").alias("customer_count"),
                    (100.0 * F.coalesce("c", F.lit(0)) / F.col("n")).alias("share_pct")))


def segment_transitions(panel: DataFrame) -> DataFrame:
    """Customers present in year - 1 and year, with both segments and the movement."""
    prev = panel.select("customer_id", (F.col("year") + 1).alias("year"),
                        F.col("year").alias("previous_year"), F.col("segment").alias("previous_segment"))
    joined = panel.join(prev, ["customer_id", "year"])
    rank, prev_rank = _rank0("segment"), _rank0("previous_segment")
    movement = F.when(rank > prev_rank, "Upgrade").when(rank < prev_rank, "Downgrade").otherwise("Stay")
    return joined.select("customer_id", F.col("previous_year").cast("int"), F.col("year").cast("int"),
                         "previous_segment", "segment", prev_rank.alias("previous_rank"), rank.alias("rank"),
                         movement.alias("movement"), *RFM_KEEP)


def migration_matrix(transitions: DataFrame) -> DataFrame:
    spark = transitions.sparkSession
    names = spark.createDataFrame([(s,) for s in SEGMENT_NAMES], "segment string")
    pairs = transitions.select("previous_year", "year").distinct()
    grid = (pairs.crossJoin(F.broadcast(names.withColumnRenamed("segment", "previous_segment")))
            .crossJoin(F.broadcast(names)))
    counts = transitions.groupBy("previous_year", "year", "previous_segment", "segment").agg(
        F.count(F.lit(1)).alias("c"))
    full = grid.join(counts, ["previous_year", "year", "previous_segment", "segment"], "left").select(
        "previous_year", "year", "previous_segment", "segment",
        F.coalesce("c", F.lit(0)).cast("bigint").alias("customer_count"))
    row = Window.partitionBy("previous_year", "year", "previous_segment")
    total = F.sum("customer_count").over(row)
    return full.select("*", F.try_divide(100.0 * F.col("customer_count"), F.when(total != 0, total))
                       .alias("row_pct"))


def _rates(df: DataFrame, keys: list[str]) -> DataFrame:
    m = F.col("movement")
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("observed_customers"),
                                F.count_if(m == "Stay").alias("stay"),
                                F.count_if(m == "Upgrade").alias("upgrade"),
                                F.count_if(m == "Downgrade").alias("downgrade"))
    pct = lambda c: 100.0 * F.col(c) / F.col("observed_customers")
    return agg.select(*keys, F.col("observed_customers").cast("bigint"), F.col("stay").cast("bigint"),
                      pct("stay").alias("stay_rate_pct"), F.col("upgrade").cast("bigint"),
                      pct("upgrade").alias("upgrade_rate_pct"), F.col("downgrade").cast("bigint"),
                      pct("downgrade").alias("downgrade_rate_pct"))


def migration_rates(transitions: DataFrame) -> DataFrame:
    return _rates(transitions, ["previous_year", "year"])


def segment_migration_rates(transitions: DataFrame, min_n: int = 100) -> DataFrame:
    return _rates(transitions, ["previous_year", "year", "previous_segment"]).where(
        F.col("observed_customers") >= min_n)


def mid_value_benchmarks(panel: DataFrame, segment: str = MID) -> DataFrame:
    """Yearly medians of one segment and which snapshot rows show upgrade potential."""
    from shoplens.functions.stats import exact_quantiles

    mid = panel.where(F.col("segment") == segment).select(
        "year", F.col("recency").cast("double").alias("recency"),
        F.col("frequency").cast("double").alias("frequency"), "monetary"
    ).unpivot(["year"], ["recency", "frequency", "monetary"], "variable", "value")
    med = (exact_quantiles(mid, ["year", "variable"], "value", {"m": 0.5})
           .groupBy("year").pivot("variable", ["recency", "frequency", "monetary"]).agg(F.first("m")))
    med = med.select("year", F.col("recency").alias("mid_median_recency"),
                     F.col("frequency").alias("mid_median_frequency"),
                     F.col("monetary").alias("mid_median_monetary"))
    joined = panel.join(F.broadcast(med), "year", "left")
    potential = ((F.col("recency") <= F.col("mid_median_recency"))
                 & ((F.col("frequency") > F.col("mid_median_frequency"))
                    | (F.col("monetary") > F.col("mid_median_monetary"))))
    return joined.select("customer_id", "year", "segment", "mid_median_recency", "mid_median_frequency",
                         "mid_median_monetary", F.coalesce(potential, F.lit(False)).alias("has_potential"))


def migration_candidates(transitions: DataFrame, benchmarks: DataFrame) -> DataFrame:
    mid_stays = transitions.groupBy("customer_id").agg(
        F.count_if((F.col("previous_segment") == MID) & (F.col("segment") == MID)).alias("mid_stays"))
    bench = benchmarks.select("customer_id", "year", "has_potential")
    t = transitions.join(mid_stays, "customer_id").join(bench, ["customer_id", "year"], "left")
    prev, seg, mv = F.col("previous_segment"), F.col("segment"), F.col("movement")
    kind = (F.when((prev == HIGH) & (mv == "Downgrade"), CANDIDATE_TYPES[0])
            .when((prev == MID) & (seg == LOW), CANDIDATE_TYPES[1])
            .when((prev == MID) & (seg == MID) & (F.col("mid_stays") >= 2)
                  & F.coalesce("has_potential", F.lit(False)), CANDIDATE_TYPES[2])
            .when((prev == LOW) & (mv == "Upgrade"), CANDIDATE_TYPES[3]))
    return (t.select(kind.alias("candidate_type"), "customer_id", "previous_segment", "segment", "year",
                     "recency", "frequency", "monetary")
            .where(F.col("candidate_type").isNotNull()))


def candidate_counts(candidates: DataFrame, transitions: DataFrame) -> DataFrame:
    spark = candidates.sparkSession
    types = spark.createDataFrame([(t,) for t in CANDIDATE_TYPES], "candidate_type string")
    years = transitions.select("year").distinct()
    counts = candidates.groupBy("candidate_type", "year").agg(F.count_distinct("customer_id").alias("c"))
    return (F.broadcast(types).crossJoin(years).join(counts, ["candidate_type", "year"], "left")
            .select("candidate_type", "year", F.coalesce("c", F.lit(0)).cast("bigint").alias("customer_count")))
