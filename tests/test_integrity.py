"""Key relations and value rules on hand-worked rows, each kind of fault at least once."""

from __future__ import annotations

from shoplens.operators import integrity
from shoplens.operators.integrity import Relation, ValueRule, not_below_zero, one_of, required, zero_to_one


def test_relations_count_orphans_missing_and_repeated_keys(spark):
    tables = {
        "days": spark.createDataFrame([(1,), (2,), (2,), (None,), (None,)], "day int"),
        "sales": spark.createDataFrame([(1, 2, "a"), (1, 9, "b"), (9, 9, "b"), (None, 8, "c"), (2, None, "d")], "sold int, sent int, sale string"),
        "labels": spark.createDataFrame([("a",), ("b",), ("z",), (None,)], "sale string"),
        "empty": spark.createDataFrame([], "day int"),
    }
    relations = tuple(Relation(*x) for x in (("sales", "sold", "days", "day"), ("sales", "sent", "days", "day"),
                                             ("labels", "sale", "sales", "sale"), ("empty", "day", "days", "day"),
                                             ("empty", "day", "empty", "day")))
    found = {(r[0], r[1], r[2]): tuple(r)[3:] for r in integrity.check_relations(tables, relations).collect()}
    assert found == {
        ("sales", "sold", "days"): (5, 1, 1, 1, 1),
        ("sales", "sent", "days"): (5, 1, 3, 2, 1),
        ("labels", "sale", "sales"): (4, 1, 1, 1, 1),
        ("empty", "day", "days"): (0, 0, 0, 0, 1),
        ("empty", "day", "empty"): (0, 0, 0, 0, 0),
    }


def test_every_kind_of_value_rule_fires(spark):
    rows = spark.createDataFrame([(-1, 5, 1.5, "x", 0), (2, -3, -0.1, "y", 13), (0, None, 1.0, None, 12), (None, None, None, "x", 1)],
                                 "a int, b int, share double, kind string, month int")
    rules = {"t": (not_below_zero("a…b"), zero_to_one("share"), one_of("kind", ("x", "z")), ValueRule("calendar", ("month",), 1, 12),
                   required("a", "share…kind"))}
    found = [tuple(r)[1:] for r in integrity.check_values({"t": rows}, rules).collect()]
    assert found == [("a", "non_negative", 1), ("b", "non_negative", 1), ("share", "zero_to_one", 2), ("kind", "allowed_values", 1),
                     ("month", "calendar", 2), ("a", "not_null", 1), ("share", "not_null", 1), ("kind", "not_null", 1)]
    assert {r.failing_rows for r in integrity.check_values({"t": rows.limit(0)}, rules).collect()} == {0}


def test_declared_rules_are_complete():
    assert len(integrity.STAR_RELATIONS) == 22
    assert set(integrity.VALUE_RULES) <= set(integrity.REQUIRED_VALUES)
