"""Movement between segments from year to year, on a small hand-worked panel."""

import pytest

from shoplens.operators import migration, yearly
from shoplens.operators.migration import CANDIDATE_TYPES, HIGH, LOW, MID


@pytest.fixture(scope="module")
def panel(spark):
    """Customer 1 rises, 2 stays Mid for three years, 3 falls, 4 skips a year, 5 is seen once."""
    rows = [(1, 2020, LOW, 50, 1, 10.0), (1, 2021, MID, 20, 2, 30.0), (1, 2022, HIGH, 5, 9, 900.0),
            (2, 2020, MID, 30, 3, 40.0), (2, 2021, MID, 10, 5, 60.0), (2, 2022, MID, 10, 6, 80.0),
            (3, 2020, HIGH, 9, 8, 700.0), (3, 2021, MID, 90, 2, 20.0), (3, 2022, LOW, 300, 1, 5.0),
            (4, 2020, LOW, 80, 1, 9.0), (4, 2022, MID, 40, 2, 50.0),
            (5, 2022, LOW, 70, 1, 8.0)]
    return spark.createDataFrame(
        rows, "customer_id long, year int, segment string, recency int, frequency long, monetary double").selectExpr(
            "*", "1.5 as average_order_value", "4L as units_purchased")


@pytest.fixture(scope="module")
def transitions(panel):
    return migration.segment_transitions(panel).persist()


def test_transitions_join_following_years_only(transitions):
    found = {(r.customer_id, r.year): (r.previous_segment, r.segment, r.movement) for r in transitions.collect()}
    assert found == {
        (1, 2021): (LOW, MID, "Upgrade"), (1, 2022): (MID, HIGH, "Upgrade"),
        (2, 2021): (MID, MID, "Stay"), (2, 2022): (MID, MID, "Stay"),
        (3, 2021): (HIGH, MID, "Downgrade"), (3, 2022): (MID, LOW, "Downgrade")}


def test_movement_names_the_last_snapshot_but_moves_only_between_following_years(panel):
    found = {(r.customer_id, r.year): (r.previous_year, r.previous_segment, r.movement)
             for r in yearly.segment_movement(panel).collect()}
    assert len(found) == 12
    assert found[1, 2020] == (None, None, None) and found[5, 2022] == (None, None, None)
    assert found[1, 2022] == (2021, MID, "Upgrade") and found[3, 2021] == (2020, HIGH, "Downgrade")
    assert found[4, 2022] == (2020, LOW, None)


def test_shares_list_every_segment_of_every_year(panel):
    found = {(r.year, r.segment): (r.customer_count, r.share_pct) for r in migration.annual_segment_share(panel).collect()}
    assert len(found) == 9
    assert found[2020, LOW] == (2, 50.0) and found[2021, MID] == (3, 100.0) and found[2021, HIGH] == (0, 0.0)
    assert found[2022, HIGH] == (1, 20.0)


def test_matrix_has_all_cells_and_row_shares(transitions):
    found = {(r.year, r.previous_segment, r.segment): (r.customer_count, r.row_pct)
             for r in migration.migration_matrix(transitions).collect()}
    assert len(found) == 18
    assert found[2021, HIGH, MID] == (1, 100.0) and found[2021, HIGH, LOW] == (0, 0.0)
    assert found[2022, LOW, LOW] == (0, None)
    assert [found[2022, MID, s][0] for s in (LOW, MID, HIGH)] == [1, 1, 1]


def test_rates_count_each_movement(transitions):
    for r in migration.migration_rates(transitions).collect():
        assert (r.observed_customers, r.stay, r.upgrade, r.downgrade) == (3, 1, 1, 1)
        assert r.upgrade_rate_pct == pytest.approx(100 / 3)
    large = migration.segment_migration_rates(transitions, min_n=2).collect()
    assert [(r.year, r.previous_segment, r.observed_customers) for r in large] == [(2022, MID, 3)]


def test_benchmarks_and_candidates(panel, transitions):
    benchmarks = migration.mid_value_benchmarks(panel)
    medians = {r.year: (r.mid_median_recency, r.mid_median_frequency, r.mid_median_monetary) for r in benchmarks.collect()}
    assert medians == {2020: (30.0, 3.0, 40.0), 2021: (20.0, 2.0, 30.0), 2022: (25.0, 4.0, 65.0)}
    candidates = migration.migration_candidates(transitions, benchmarks)
    assert {(r.candidate_type, r.customer_id, r.year) for r in candidates.collect()} == {
        (CANDIDATE_TYPES[0], 3, 2021), (CANDIDATE_TYPES[1], 3, 2022), (CANDIDATE_TYPES[2], 2, 2021),
        (CANDIDATE_TYPES[2], 2, 2022), (CANDIDATE_TYPES[3], 1, 2021)}
    counts = {(r.candidate_type, r.year): r.customer_count for r in migration.candidate_counts(candidates, transitions).collect()}
    assert len(counts) == 8 and sum(counts.values()) == 5 and counts[CANDIDATE_TYPES[0], 2022] == 0


def test_yearly_mart_fills_years_without_orders(spark, panel):
    behavior = spark.createDataFrame([(1, 2021, 2, 20.0, 3, 10.0, 7.0)], "customer_id long, year int, orders_in_year long, "
                                     "revenue_in_year double, units_in_year long, aov_in_year double, "
                                     "median_days_between_purchases double")
    mart = yearly.mart_customer_yearly(panel.drop("segment"), yearly.segment_movement(panel), behavior)
    found = {(r.customer_id, r.year): r for r in mart.collect()}
    assert len(found) == 12 and len(mart.columns) == 18
    assert found[1, 2021].orders_in_year == 2 and found[1, 2021].median_days_between_purchases == 7.0
    assert (found[2, 2021].orders_in_year, found[2, 2021].revenue_in_year, found[2, 2021].aov_in_year) == (0, 0.0, None)
