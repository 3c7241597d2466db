"""Upgrade propensity: which Mid customers look like next year's High ones.

The model is fitted with MLlib's logistic regression.  Its objective is
mean log-loss + regParam / 2 * |w|^2 without penalizing the intercept, so
regParam = 1 / n_train gives the unit-penalty fit ½|w|^2 + Σ log-loss on
features standardized beforehand (standardization=False).  Only the imputer,
scaler and coefficients (a few numbers each) come back to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window, functions as F

from shoplens.functions.stats import exact_quantiles
from shoplens.functions.windows import global_rank, running_totals
from shoplens.operators.drivers import GROUP_A, GROUP_B

# The seven predictors of the upgrade model.
PREDICTORS = ("recency", "orders_in_year", "aov_in_year", "units_per_order", "median_days_between_purchases",
              "discounted_order_rate", "category_concentration")


def with_target(fp: DataFrame) -> DataFrame:
    return fp.select("customer_id", "year", "group", (F.col("group") == GROUP_B).cast("int").alias("target"),
                     *[F.col(c).cast("double").alias(c) for c in PREDICTORS])


def column_medians(df: DataFrame, cols=PREDICTORS) -> dict[str, float | None]:
    long = df.select(*cols).unpivot([], list(cols), "feature", "value")
    rows = exact_quantiles(long, ["feature"], "value", {"median": 0.5}).collect()
    found = {r["feature"]: r["median"] for r in rows}
    return {c: found.get(c) for c in cols}


def impute(df: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    return df.select(*[F.coalesce(F.col(c), F.lit(medians[c]).cast("double")).alias(c)
                       if c in medians else F.col(c) for c in df.columns])


def impute_median(fp: DataFrame) -> DataFrame:
    """Missing predictors filled with whole-panel medians."""
    base = with_target(fp)
    return impute(base, column_medians(base))


def variance_inflation(imputed: DataFrame, cols=PREDICTORS) -> DataFrame:
    """VIF of each predictor from the covariance matrix: R² of each column regressed
    (with intercept) on the others, VIF = 1 / (1 − R²)."""
    aggs = [F.covar_pop(cols[i], cols[j]).alias(f"c{i}_{j}") for i in range(len(cols)) for j in range(i, len(cols))]
    row = imputed.agg(*aggs).first()
    p = len(cols)
    cov = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] or 0.0
    out = []
    for j, name in enumerate(cols):
        others = [i for i in range(p) if i != j]
        if cov[j, j] <= 0:
            out.append((name, None, None))
            continue
        beta = np.linalg.lstsq(cov[np.ix_(others, others)], cov[others, j], rcond=None)[0]
        r2 = float(cov[j, others] @ beta / cov[j, j])
        r2 = min(max(r2, 0.0), 1.0)
        vif = float("inf") if r2 >= 1 - 1e-12 else 1.0 / (1.0 - r2)
        out.append((name, r2, vif))
    df = imputed.sparkSession.createDataFrame(out, "feature string, r_squared double, vif double")
    return df.select("*", F.row_number().over(Window.orderBy(F.col("vif").desc_nulls_last(), "feature"))
                     .alias("rank"))


def temporal_split(fp: DataFrame) -> DataFrame:
    test_year = fp.agg(F.max("year").alias("test_year"))
    return (fp.crossJoin(F.broadcast(test_year))
            .select("customer_id", "year", "group", (F.col("group") == GROUP_B).cast("int").alias("target"),
                    F.when(F.col("year") == F.col("test_year"), "test").otherwise("train").alias("split")))


@dataclass
class UpgradeModel:
    medians: dict
    means: dict
    stds: dict
    coefficients: list
    intercept: float
    train_rows: int
    test_year: int


def _scale(df: DataFrame, m: UpgradeModel) -> DataFrame:
    cols = []
    for c in PREDICTORS:
        std = m.stds[c]
        v = F.coalesce(F.col(c), F.lit(m.medians[c]).cast("double"))
        cols.append((F.lit(0.0) if not std else (v - F.lit(m.means[c])) / F.lit(std)).alias(f"s_{c}"))
    return df.select("*", *cols)


def fit_upgrade_model(fp: DataFrame, max_iter: int = 1000) -> tuple[UpgradeModel, DataFrame, DataFrame]:
    """Fit on training years; return the model, the scored test rows and the split."""
    base = with_target(fp)
    split = temporal_split(fp).select("customer_id", "year", "split")
    data = base.join(split, ["customer_id", "year"])
    train = data.where(F.col("split") == "train")
    test_year = fp.agg(F.max("year")).first()[0]
    medians = column_medians(train)
    filled = impute(train, medians)
    stats = filled.agg(*[F.avg(c).alias(f"m_{c}") for c in PREDICTORS],
                       *[F.stddev_pop(c).alias(f"s_{c}") for c in PREDICTORS], F.count(F.lit(1)).alias("n")).first()
    model = UpgradeModel(medians, {c: stats[f"m_{c}"] for c in PREDICTORS},
                         {c: stats[f"s_{c}"] for c in PREDICTORS}, [], 0.0, int(stats["n"]), int(test_year))
    scaled_cols = [f"s_{c}" for c in PREDICTORS]
    assembler = VectorAssembler(inputCols=scaled_cols, outputCol="features")
    train_vec = assembler.transform(_scale(train, model)).select("features", F.col("target").cast("double").alias("label"))
    lr = LogisticRegression(regParam=1.0 / max(model.train_rows, 1), elasticNetParam=0.0, standardization=False,
                            fitIntercept=True, maxIter=max_iter, tol=1e-12)
    fitted = lr.fit(train_vec)
    model.coefficients = [float(x) for x in fitted.coefficients]
    model.intercept = float(fitted.intercept)
    test = _scale(data.where(F.col("split") == "test"), model)
    logit = F.lit(model.intercept) + sum(F.col(f"s_{c}") * F.lit(w) for c, w in zip(PREDICTORS, model.coefficients))
    scores = test.select("customer_id", "year", "group", "target",
                         (1.0 / (1.0 + F.exp(-logit))).alias("upgrade_probability"))
    return model, scores, split


def classifier_report(model: UpgradeModel, scores: DataFrame) -> DataFrame:
    """Sizes, upgrade rate, exact ROC AUC (ties count one half) and average precision."""
    counts = scores.groupBy("upgrade_probability").agg(F.sum("target").alias("pos"),
                                                       F.sum(1 - F.col("target")).alias("neg"))
    ranked = running_totals(counts, "upgrade_probability", ["pos", "neg"], descending=True)
    n_neg = counts.agg(F.sum("neg").alias("_all_neg"))
    scored = ranked.crossJoin(F.broadcast(n_neg)).select(
        "pos", "neg", F.col("cum_pos").alias("tp"), F.col("cum_neg").alias("fp"),
        (F.col("_all_neg") - F.col("cum_neg")).alias("neg_below"))
    totals = scored.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"),
                        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("wins"),
                        F.sum(F.col("pos") * F.col("tp") / (F.col("tp") + F.col("fp"))).alias("ap_num"))
    both = (F.col("P") > 0) & (F.col("N") > 0)
    return totals.select(
        F.lit(model.test_year - 1).cast("int").alias("train_through_year"),
        F.lit(model.test_year).cast("int").alias("test_year"),
        F.lit(model.train_rows).cast("bigint").alias("train_rows"),
        (F.col("P") + F.col("N")).cast("bigint").alias("test_rows"),
        F.try_divide(100.0 * F.col("P"), (F.col("P") + F.col("N")).cast("double")).alias("test_upgrade_rate_pct"),
        F.when(both, F.col("wins") / (F.col("P") * F.col("N"))).alias("roc_auc"),
        F.when(F.col("P") > 0, F.col("ap_num") / F.col("P")).alias("average_precision"))


def coefficient_report(spark, model: UpgradeModel) -> DataFrame:
    rows = [(c, w, float(np.exp(w))) for c, w in zip(PREDICTORS, model.coefficients)]
    df = spark.createDataFrame(rows, "feature string, standardized_coefficient double, odds_ratio double")
    order = Window.orderBy(F.abs("standardized_coefficient").desc(), "feature")
    return df.select("*", F.row_number().over(order).alias("rank"))


def intervention_candidates(scores: DataFrame, fp: DataFrame, q: float = 0.75) -> tuple[DataFrame, DataFrame]:
    """Test-year Group A rows at or above the group's q-quantile of upgrade probability,
    with the predictors as observed; and a one-row summary."""
    eligible = scores.where(F.col("group") == GROUP_A)
    thr = exact_quantiles(eligible.withColumn("_all", F.lit(1)), ["_all"], "upgrade_probability",
                          {"threshold": q}).select("threshold", F.col("n").alias("eligible"))
    year = eligible.agg(F.max("year").cast("int").alias("year"))
    raw = fp.select("customer_id", "year", *[F.col(c).cast("double").alias(c) for c in PREDICTORS])
    picked = (eligible.crossJoin(F.broadcast(thr)).where(F.col("upgrade_probability") >= F.col("threshold"))
              .join(raw, ["customer_id", "year"]))
    ranked = global_rank(picked, [F.col("upgrade_probability").desc(), F.col("customer_id")])
    out = ranked.select("customer_id", "year", F.lit("Mid-Value Customers").alias("current_segment"), *PREDICTORS,
                        "upgrade_probability", "threshold", (F.col("rank") + 1).cast("int").alias("rank"))
    summary = picked.groupBy().agg(F.count(F.lit(1)).alias("selected")).crossJoin(thr).crossJoin(year).select(
        "year", F.col("eligible").cast("bigint"), F.lit(q).alias("quantile"),
        "threshold", F.col("selected").cast("bigint"))
    return out, summary
