"""Worked examples of the column functions and the cleaning steps."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from holdwise.functions import (
    change_probability,
    extract_year,
    flag_differs,
    flag_equals,
    number_text,
    parse_nonnegative,
    parse_number,
    scale_fixed,
    transition_hold_probability,
)
from holdwise.functions.text import is_na_text
from holdwise.operators.stats import column_mode
from holdwise.plans.cleaning import fit_age_repair, repaired_age


def col_values(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_flag_equals(spark):
    assert col_values(spark, ["S", "N", None, "X", " S", "s"], lambda c: flag_equals(c, "S")) == [1, 0, 0, 0, 0, 0]


def test_flag_differs(spark):
    assert col_values(spark, ["S", "N", None, "X"], lambda c: flag_differs(c, "N")) == [1, 0, 0, 1]


def test_scale_fixed_is_not_clipped(spark):
    got = col_values(spark, [0.0, 750000.0, 3000000.0, None, -1500000.0], lambda c: scale_fixed(c, 0, 1_500_000), "double")
    assert got == [0.0, 0.5, 2.0, None, -1.0]


def test_parse_number(spark):
    values = [" 35", "1.0", "1", "P", "NA", "         NA", "", "NaN", "1d", "62170.380000", "-2.5e3", None, "Infinity"]
    assert col_values(spark, values, parse_number) == [35.0, 1.0, 1.0, None, None, None, None, None, None,
                                                        62170.38, -2500.0, None, None]


def test_na_text(spark):
    assert col_values(spark, ["NA", "     NA", "N A", None, "na"], is_na_text) == [True, True, False, None, False]


def test_extract_year(spark):
    got = col_values(spark, ["2010-05-01", "2011-01-01", None, "2010/5/1", "201", "20a0-01-01"], extract_year)
    assert got == [2010, 2011, None, 2010, None, None]


def test_tenure(spark):
    got = col_values(spark, ["  6", " NA", "-999999", None, "     0", "abc", "     35"], parse_nonnegative)
    assert got == [6, 0, 0, 0, 0, 0, 35]


def test_number_text(spark):
    assert col_values(spark, [1.0, 99.0, -1.0, 2.5], number_text, "double") == ["1", "99", "-1", "2.5"]


def test_age_repair_worked_example(spark):
    # Ages made up for the test.
    ages = ["10", "20", "25", "30", "61", "110", " NA"]
    df = spark.createDataFrame([(i, a) for i, a in enumerate(ages)], "i int, age string")
    rep = fit_age_repair(df, parse_number("age"))
    got = [r[0] for r in df.orderBy("i").select(repaired_age(parse_number("age"), rep)).collect()]
    assert got == [25, 20, 25, 30, 61, 45, 34]


def test_age_repair_empty_young_band_leaves_mean(spark):
    df = spark.createDataFrame([(0, "10"), (1, "50"), (2, "70")], "i int, age string")
    rep = fit_age_repair(df, parse_number("age"))
    assert rep.young is None
    got = [r[0] for r in df.orderBy("i").select(repaired_age(parse_number("age"), rep)).collect()]
    assert got == [60, 50, 70]


def test_mode_tie_takes_smallest(spark):
    df = spark.createDataFrame([(v,) for v in ["3", "3", "1", "1.0", "P", None]], "v string")
    assert column_mode(df, parse_number("v")).collect()[0][0] == 1.0
    df2 = spark.createDataFrame([(v,) for v in ["B", "A", "B", "A", "C"]], "v string")
    assert column_mode(df2, F.col("v")).collect()[0][0] == "A"


@pytest.mark.parametrize("last,counts,expected", [
    (1, (0, 0, 0, 0), 0.5),
    (1, (3, 1, 3, 5), 6 / 8),
    (0, (3, 1, 3, 5), 4 / 8),
    (0, (None, None, None, None), 0.5),
])
def test_fixed_scorer(spark, last, counts, expected):
    df = spark.createDataFrame([(last, *counts)], "l int, a int, b int, c int, d int")
    p = df.select(transition_hold_probability("l", "a", "b", "c", "d")).collect()[0][0]
    assert p == pytest.approx(expected)
    assert df.select(change_probability(F.lit(p), F.col("l"))).collect()[0][0] == pytest.approx(abs(expected - last))
