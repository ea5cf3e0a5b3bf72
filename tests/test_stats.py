"""Exact medians, income imputation, approximate statistics and AUC against brute force."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F
from holdwise.operators.stats import approx_median, exact_median, overall_median
from holdwise.plans.cleaning import CleaningModel, province_income, scoring_province_medians


def test_exact_median_matches_brute_force_with_a_hot_group(spark):
    rng = random.Random(7)
    rows = []
    for g in range(5):
        n = 3000 if g == 0 else rng.randint(1, 40)
        for _ in range(n):
            v = rng.choice([None, round(rng.lognormvariate(10, 1.5), 2), float(rng.randint(-5, 5))])
            rows.append((g, v))
    rows += [(9, None), (9, None)]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r["g"]: r["median"] for r in exact_median(df, ["g"], "v").collect()}
    for g in range(5):
        vals = [v for gg, v in rows if gg == g and v is not None]
        if vals:
            assert got[g] == pytest.approx(statistics.median(vals))
    assert got[9] is None
    allv = [v for _, v in rows if v is not None]
    assert overall_median(df, "v").collect()[0][0] == pytest.approx(statistics.median(allv))


def test_exact_median_even_count_and_ties(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (2.0,), (2.0,)], "v double")
    assert overall_median(df, "v").collect()[0][0] == 2.0
    df2 = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    assert overall_median(df2, "v").collect()[0][0] == 2.5


def test_income_imputation_worked_example(spark):
    # Provinces and incomes made up for the test.
    donor = spark.createDataFrame([(1.0, "100"), (1.0, "300"), (2.0, None), (None, "900")], "cod_prov double, renta string")
    target = spark.createDataFrame(
        [(0, 1.0, None), (1, 1.0, "50"), (2, 2.0, None), (3, 3.0, "1000"), (4, None, None), (5, 3.0, "400")],
        "i int, cod_prov double, renta string")
    m = CleaningModel(province_medians=scoring_province_medians(donor))
    m.income_fallback = overall_median(province_income(target, m.province_medians), "income").collect()[0][0]
    got = [r.income for r in m.fill_income(target).orderBy("i").collect()]
    assert got == [200.0, 50.0, 300.0, 1000.0, 300.0, 400.0]


def assert_near_the_middle(median, values):
    assert median in values
    assert sum(v < median for v in values) <= 0.51 * len(values) and sum(v <= median for v in values) >= 0.49 * len(values)


def test_approx_median_rank_error(spark):
    rng = random.Random(3)
    vals = [rng.random() * 1000 for _ in range(20000)]
    tied = [1.0] * 20 + [5.0] * 70 + [9.0] * 10
    for values in (vals, tied, [v // 50 for v in vals], [3.0]):
        df = spark.createDataFrame([(0, v) for v in values] + [(0, None), (1, None)], "g int, v double")
        found = {r.g: (r.n, r.m) for r in approx_median(df, ["g"], "v", out="m").collect()}
        assert found[1] == (0, None) and found[0][0] == len(values)
        assert_near_the_middle(found[0][1], values)
