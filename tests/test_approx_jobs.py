"""The approximate jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from holdwise.functions.text import parse_number
from holdwise.operators.stats import rolling_median
from holdwise.plans.common import load_history
from holdwise.plans.reports import approx_distinct_customers_by_month, approx_province_income_median, rolling_province_income
from holdwise.sources.tables import read_panel


def test_distinct_customers_within_two_percent(spark, small_dir):
    exact = {r[0]: (r[1], r[2]) for r in read_panel(spark, small_dir).groupBy("fecha_dato")
             .agg(F.count("*"), F.countDistinct("ncodpers")).collect()}
    got = approx_distinct_customers_by_month(spark, small_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        rows, distinct = exact[r.fecha_dato]
        assert r.rows == rows
        assert abs(r.customers_approx - distinct) <= 0.02 * distinct


def test_province_median_rank_error(spark, small_dir):
    h = load_history(spark, small_dir, ["cod_prov", "renta"]).where(F.col("cod_prov").isNotNull())
    values: dict = {}
    for p, v in h.select("cod_prov", parse_number("renta")).collect():
        values.setdefault(p, [])
        if v is not None:
            values[p].append(v)
    got = approx_province_income_median(spark, small_dir).collect()
    assert {r.cod_prov for r in got} == set(values)
    for r in got:
        vals = values[r.cod_prov]
        assert r.income_rows == len(vals)
        if not vals:
            assert r.renta_median_approx is None
            continue
        assert r.renta_median_approx in vals
        assert sum(v < r.renta_median_approx for v in vals) <= 0.51 * len(vals)
        assert sum(v <= r.renta_median_approx for v in vals) >= 0.49 * len(vals)


def test_rolling_income_rank_error(spark, small_dir):
    h = load_history(spark, small_dir, ["cod_prov", "renta"]).where(F.col("cod_prov").isNotNull())
    rows = [(d.year * 12 + d.month, p, v) for d, p, v in h.select("fecha_dato", "cod_prov", parse_number("renta")).collect()]
    got = {(r.fecha_dato.year * 12 + r.fecha_dato.month, r.cod_prov): r for r in rolling_province_income(spark, small_dir).collect()}
    assert set(got) == {(m, p) for m, p, _ in rows}
    values: dict = {key: [] for key in got}
    for month, province, income in rows:
        for later in range(12):
            if income is not None and (month + later, province) in values:
                values[month + later, province].append(income)
    for key, vals in values.items():
        found = got[key].renta_median_approx
        assert got[key].income_rows == len(vals)
        assert found in vals if vals else found is None
        assert sum(v < found for v in vals) <= 0.51 * len(vals)
        assert sum(v <= found for v in vals) >= 0.49 * len(vals)


def test_rolling_median_of_gaps_and_missing_numbers(spark):
    def day(month):
        return dt.date(2015, month, 28)

    rows = [(day(1), "a", 1.0), (day(1), "a", 3.0), (day(1), "a", 5.0), (day(2), "a", None), (day(4), "a", 9.0), (day(2), "b", None)]
    df = spark.createDataFrame(rows, "month date, g string, v double")
    found = {(r.month.month, r.g): (r.n, r.m) for r in rolling_median(df, "month", ["g"], "v", 3, out="m").collect()}
    assert found == {(1, "a"): (3, 3.0), (2, "a"): (3, 3.0), (4, "a"): (1, 9.0), (2, "b"): (0, None)}
    assert rolling_median(df.limit(0), "month", ["g"], "v", 3).collect() == []
