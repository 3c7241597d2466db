"""Reading and profiling CSV exports."""

from __future__ import annotations

import pytest

from shoplens.sources import csv_files


def test_tasks_share_a_file_whose_lines_are_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,name\n" + "".join(f'{i},"x, ""{i}"""\n' for i in range(20_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        rows = csv_files.read_csv_strings(spark, str(tmp_path / "a.csv"))
        assert rows.rdd.getNumPartitions() > 1
        assert {tuple(r) for r in rows.collect()} == {(str(i), f'x, "{i}"') for i in range(20_000)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize(("text", "wanted"), [
    ('a,b\n1,"x\ny"\n2,z\n', [("1", "x\ny"), ("2", "z")]),
    ('a,b\n"p","x ""q"",\n\ny"\n2,z\n', [("p", 'x "q",\n\ny'), ("2", "z")]),
    ('a,b\r\n1,x\r\n2,"z"\r\n', [("1", "x"), ("2", "z")]),
    ('a,b\n5" pipe,x\n\n2,z', [('5" pipe', "x"), ("2", "z")]),
    ("a\n \nx\n", [(" ",), ("x",)]),
    ("a,b\n", []),
])
def test_records_with_line_breaks_and_quotes(spark, tmp_path, text, wanted):
    (tmp_path / "a.csv").write_bytes(text.encode())
    assert [tuple(r) for r in csv_files.read_csv_strings(spark, str(tmp_path / "a.csv")).collect()] == wanted


def test_profile_counts_typed_values(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n,x,d,s\n1,1.0,2020-01-01,a\n01,1,2020-01-02, a\n2,-0.0,NA,A\n,0,2020-01-01,\n")
    (tmp_path / "b.csv").write_text("only\n")
    found = {(r.file_name, r.column_name): tuple(r)[2:] for r in csv_files.csv_column_profile(spark, str(tmp_path)).collect()}
    assert found == {
        ("a.csv", "n"): ("int", 4, 3, 1, 25.0, 2, 1), ("a.csv", "x"): ("double", 4, 4, 0, 0.0, 2, 2),
        ("a.csv", "d"): ("date", 4, 3, 1, 25.0, 2, 1), ("a.csv", "s"): ("string", 4, 3, 1, 25.0, 3, 0),
        ("b.csv", "only"): ("string", 0, 0, 0, 0.0, 0, 0)}


def test_column_types_follow_from_all_values(spark, tmp_path):
    """Made-up columns at the edges of each type; a line break after digits makes a text of them."""
    columns = {"whole": ("7", "-9223372036854775808", "+5"), "large": ("7", "9223372036854775808", "1"), "number": ("1", ".5", "2.e3"),
               "flag": ("true", "FALSE", ""), "day": ("2020-02-29", "2021-01-01", "NA"), "no_day": ("2020-02-29", "2021-02-29", ""),
               "mixed": ("1", "true", ""), "suffix": ("1", "2d", ""), "broken": ("1", '"2\n"', ""), "missing": ("", "NA", "null")}
    (tmp_path / "a.csv").write_text("\n".join(",".join(row) for row in [columns, *zip(*columns.values())]) + "\n")
    report = csv_files.infer_columns(csv_files.read_csv_texts(spark, str(tmp_path)))
    found = {r.column_name: (r.data_type, r.value_count, r.value_sum) for r in report.collect()}
    assert found == {
        "whole": ("bigint", 3, -9223372036854775796.0), "large": ("double", 3, 9223372036854775816.0), "number": ("double", 3, 2001.5),
        "flag": ("boolean", 2, None), "day": ("date", 2, None), "no_day": ("string", 2, None), "mixed": ("string", 2, None),
        "suffix": ("string", 2, None), "broken": ("string", 2, None), "missing": ("string", 0, None)}
