"""The groups compared before an upgrade and their tests, on hand-worked rows."""

from __future__ import annotations

import pytest

from shoplens.operators import drivers
from shoplens.operators.drivers import GROUP_A, GROUP_B
from shoplens.operators.yearly import HIGH, LOW, MID


@pytest.fixture(scope="module")
def panel(spark):
    return spark.createDataFrame(
        [(1, 2020, GROUP_A), (1, 2021, GROUP_B), (2, 2020, GROUP_A), (3, 2020, GROUP_B), (4, 2020, GROUP_A)],
        "customer_id bigint, year int, group string")


def test_panel_takes_risers_and_those_who_stay_with_potential(spark):
    moves = [(1, MID, HIGH, None), (2, MID, MID, True), (3, MID, MID, False), (4, MID, LOW, True), (5, HIGH, HIGH, None), (6, MID, MID, None)]
    transitions = spark.createDataFrame([(i, 2020, 2021, a, b) for i, a, b, _ in moves],
                                        "customer_id bigint, previous_year int, year int, previous_segment string, segment string")
    benchmarks = spark.createDataFrame([(i, 2020, p) for i, _, _, p in moves if p is not None] + [(3, 2021, True)],
                                       "customer_id bigint, year int, has_potential boolean")
    rfm = spark.createDataFrame([(i, y, i, i, float(y), 1.0, 1) for i in range(1, 7) for y in (2020, 2021)],
                                "customer_id bigint, year int, recency int, frequency int, monetary double, "
                                "average_order_value double, units_purchased int")
    found = drivers.comparison_panel(transitions, benchmarks, rfm)
    # The features are those of the year before the move.
    assert sorted((r.customer_id, r["group"], r.year, r.outcome_year, r.monetary) for r in found.collect()) == [
        (1, GROUP_B, 2020, 2021, 2020.0), (2, GROUP_A, 2020, 2021, 2020.0)]


def test_audit_counts_customers_of_several_years_and_repeats(spark, panel):
    found = {(r.measure, r.group_name, r.year): r.value for r in drivers.panel_audit(panel.union(panel.limit(0)).union(
        spark.createDataFrame([(2, 2020, GROUP_A)], panel.schema))).collect()}
    assert found["rows", GROUP_A, None] == 4 and found["customers", GROUP_A, None] == 3
    assert found["customers_in_several_years", None, None] == 1 and found["duplicate_customer_years", None, None] == 1
    assert found["customers_per_year", GROUP_A, 2021] == 0 and found["customers_per_year", GROUP_B, 2021] == 1


def test_descriptives_and_choice_of_test(spark):
    """Recency is even in both groups, so its means are compared; one far value in monetary calls for ranks."""
    even = [(GROUP_A, "recency", float(x)) for x in (1, 2, 3, 4, 5)] + [(GROUP_B, "recency", float(x)) for x in (3, 4, 5, 6, 7)]
    far = [(g, "monetary", x) for g, xs in ((GROUP_A, (1.0, 2.0, 3.0, 4.0, 100.0)), (GROUP_B, (5.0, 6.0, 7.0, 8.0, 9.0))) for x in xs]
    long = spark.createDataFrame(even + far, "group string, feature string, value double")
    described = drivers.group_descriptives(long)
    row = described.where("feature = 'monetary'").where(f"group = '{GROUP_A}'").first()
    assert (row["count"], row.median, row.p25, row.p75, row.iqr_outlier_pct) == (5, 3.0, 2.0, 4.0, 20.0)
    found = {r.feature: r for r in drivers.compare_features(described, drivers.welch_tests(long), drivers.mann_whitney(long), top=1).collect()}
    recency, monetary = found["recency"], found["monetary"]
    assert (recency.test_name, recency.effect_type, recency.absolute_difference) == ("Welch t-test", "cohens_d", 2.0)
    assert abs(recency.effect_size) == pytest.approx(2 / 2.5 ** 0.5)
    assert (monetary.test_name, monetary.effect_type) == ("Mann-Whitney U", "rank_biserial")
    assert abs(monetary.effect_size) == pytest.approx(0.6)  # 20 of 25 pairs rise, 5 fall
    assert recency.is_top and not monetary.is_top


def test_cadence_counts_gaps_of_panel_years_only(spark, panel):
    gaps = spark.createDataFrame([(1, "2020-03-01", 10), (1, "2020-04-01", 30), (1, "2021-02-01", 7), (1, "2019-02-01", 99), (2, "2020-05-05", None),
                                  (9, "2020-05-05", 5)], "customer_id bigint, order_date string, days_between_purchases int")
    found = {r["group"]: r for r in drivers.purchase_cadence(panel, gaps.selectExpr(
        "customer_id", "date(order_date) order_date", "days_between_purchases")).collect()}
    assert (found[GROUP_A].gap_count, found[GROUP_A]["mean"], found[GROUP_A].median) == (2, 20.0, 20.0)
    assert (found[GROUP_B].gap_count, found[GROUP_B]["max"], found[GROUP_B].pooled_p99) == (1, 7.0, pytest.approx(29.6))


def test_categories_bought_per_group(spark, panel):
    lines = spark.createDataFrame(
        [(1, 2020, GROUP_A, "casual", 5.0), (1, 2020, GROUP_A, "casual", 6.0), (2, 2020, GROUP_A, "outdoor", 20.0), (3, 2020, GROUP_B, "casual", 1.0),
         (1, 2021, GROUP_B, "casual", 1.0), (4, 2020, GROUP_A, None, 99.0)],
        "customer_id bigint, year int, group string, category string, net_sales double")
    assert [tuple(r) for r in drivers.top_categories(lines, 1).orderBy("group").collect()] == [
        (GROUP_A, "outdoor", 1, 20.0), (GROUP_B, "casual", 1, 2.0)]
    found = {r.category: r for r in drivers.category_penetration(panel, lines).collect()}
    casual = found["casual"]
    assert (casual.buyers_a, casual.size_a, casual.buyers_b, casual.size_b, casual["rank"]) == (1, 3, 2, 2, 1)
    assert casual.difference_pp == pytest.approx(200 / 3) and found["outdoor"].buyers_b == 0


def test_chi_square_of_categories_and_of_customer_traits(spark):
    """Of 40 and 40 customers 10 and 20 buy: each expected count is 15 or 25, each distance 5 less one half."""
    bought = spark.createDataFrame([("casual", 10, 40, 20, 40, 25.0), ("rare", 1, 40, 0, 40, -2.5)],
                                   "category string, buyers_a bigint, size_a bigint, buyers_b bigint, size_b bigint, difference_pp double")
    found = {r.category: r for r in drivers.category_tests(bought).collect()}
    chi = 4.5 ** 2 * (2 / 15 + 2 / 25)
    assert found["casual"].chi_square == pytest.approx(chi) and found["casual"].signed_phi == pytest.approx((chi / 80) ** 0.5)
    assert 0.03 < found["casual"].p_value < 0.05
    assert not found["rare"].is_valid and found["rare"].p_value is None

    people = [(g, "east" if i < n else "west", None) for g, n in ((GROUP_A, 10), (GROUP_B, 20)) for i in range(40)]
    traits = spark.createDataFrame(people, "group string, region string, acquisition_channel string")
    rows = drivers.categorical_association(traits).collect()
    assert {(r["group"], r.level): (r["count"], r.row_pct) for r in rows} == {
        (GROUP_A, "east"): (10, 25.0), (GROUP_A, "west"): (30, 75.0), (GROUP_B, "east"): (20, 50.0), (GROUP_B, "west"): (20, 50.0)}
    assert all(r.chi_square == pytest.approx(chi) and r.cramers_v == pytest.approx((chi / 80) ** 0.5) for r in rows)


def test_consistency_counts_years_with_the_pooled_sign(spark):
    yearly = spark.createDataFrame([(2019, "recency", 0.2), (2020, "recency", -0.1), (2021, "recency", 0.4), (2022, "recency", None), (2019, "frequency", 0.9)],
                                   "year int, feature string, rank_biserial double")
    compared = spark.createDataFrame([("recency", 0.3, True), ("monetary", 0.2, True), ("frequency", 0.1, False)],
                                     "feature string, effect_size double, is_top boolean")
    found = {r.feature: r for r in drivers.effect_consistency(yearly, compared).collect()}
    assert set(found) == {"recency", "monetary"} and found["monetary"].years_observed == 0
    assert (found["recency"].years_observed, found["recency"].median_effect, found["recency"].min_effect) == (3, 0.2, -0.1)
    assert found["recency"].sign_consistency_pct == pytest.approx(200 / 3)
