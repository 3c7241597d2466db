"""Histograms and box plots per group, and typed reading of CSV files, on hand-worked rows."""

from __future__ import annotations

import datetime as dt

import pytest

from shoplens.operators import drivers
from shoplens.session import shared_folder
from shoplens.sources import csv_files


def test_gap_histogram_puts_the_longest_gaps_apart(spark):
    rows = [("A", float(i)) for i in range(1, 100)] + [("A", 500.0), ("B", 7.0), ("B", 7.0)]
    taken = spark.createDataFrame(rows, "group string, gap double")
    found = {(r["group"], r.bin): tuple(r)[2:] for r in drivers.purchase_gap_histogram(taken, bins=7).collect()}
    # 102 gaps: the 99th percentile lies at place 99.99 from 0, so it is 98.99 of 98 and 99.
    assert found["A", 8] == (pytest.approx(98.99), 500.0, 2)
    assert found["A", 1] == (1.0, pytest.approx(1 + 97 / 7), 14)
    assert sum(count for (group, _), (_, _, count) in found.items() if group == "A") == 100
    assert {key: value for key, value in found.items() if key[0] == "B"} == {
        ("B", 1): (7.0, 7.0, 2), ("B", 8): (pytest.approx(98.99), None, 0)}


def test_feature_boxes_keep_features_without_values(spark):
    features = drivers.FEATURES
    rows = [("A", *[x] * (len(features) - 1), None) for x in (1.0, 2.0, 3.0, 4.0, 50.0)] + [("B", *[1.0] * len(features))]
    panel = spark.createDataFrame(rows, ", ".join(["group string", *(f"{name} double" for name in features)]))
    found = {(r.feature, r["group"]): tuple(r)[2:] for r in drivers.feature_box_summary(panel).collect()}
    assert len(found) == 2 * len(features)
    assert found[features[0], "A"] == (2.0, 3.0, 4.0, 1.0, 4.0, 1)
    assert found[features[-1], "A"] == (None, None, None, None, None, 0)
    assert found[features[-1], "B"] == (1.0, 1.0, 1.0, 1.0, 1.0, 0)


def test_csv_types_follow_from_all_values(spark):
    folder = shared_folder(spark, "test-csv")
    jvm = spark.sparkContext._jvm

    def write(name: str, text: str) -> None:
        path = jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
        out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
        out.write(bytearray(text.encode()))
        out.close()

    write("a.csv", "id,big,price,yes,day,word,none\n1,99999999999999999999,1.5,true,2024-01-31,x,\n-2,1,NA,FALSE,2024-02-29,2024-01-01,\n")
    write("b.csv", "id,day\n")
    write("c.csv", "id,day\n1,2024-02-30\n2,2024-01-01\nthree,2024-01-02\n")
    tables, report = csv_files.read_csv_tables(spark, folder)
    found = {(r.table_name, r.column_name): tuple(r)[2:] for r in report.collect()}
    assert found == {
        ("a", "id"): (1, "bigint", 2, -1.0), ("a", "big"): (2, "double", 2, 1e20 + 1), ("a", "price"): (3, "double", 1, 1.5),
        ("a", "yes"): (4, "boolean", 2, None), ("a", "day"): (5, "date", 2, None), ("a", "word"): (6, "string", 2, None),
        ("a", "none"): (7, "string", 0, None), ("b", "id"): (1, "string", 0, None), ("b", "day"): (2, "string", 0, None),
        ("c", "id"): (1, "string", 3, None), ("c", "day"): (2, "string", 3, None)}
    assert tuple(tables["a"].orderBy("id").collect()[1]) == (1, 1e20, 1.5, True, dt.date(2024, 1, 31), "x", None)
    assert tables["b"].count() == 0
    with pytest.raises(FileNotFoundError):
        csv_files.read_csv_tables(spark, f"{folder}/missing")
