"""Latest-version reduction of delivered rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from holdwise.operators import history
from holdwise.operators.history import distinct_rows_by_key, latest_versions

M1 = dt.date(2015, 1, 28)
M2 = dt.date(2015, 2, 28)
T = dt.datetime


def panel_rows(spark, rows):
    # Panel-like rows made up for the test.
    return spark.createDataFrame(rows, "fecha_dato date, ncodpers long, renta string, flag int, loaded_at timestamp_ntz")


def test_latest_version_wins_and_repeats_count_once(spark):
    rows = [
        (M1, 1, "100", 0, T(2015, 1, 30)),
        (M1, 1, "100", 0, T(2015, 1, 30)),          # exact repeat
        (M1, 1, "150", 1, T(2015, 3, 5)),           # restated later
        (M1, 2, None, None, T(2015, 1, 31)),
        (M2, 1, "150", 1, T(2015, 3, 1)),
        (M2, 1, "150", 1, T(2015, 3, 1)),
    ]
    got = sorted(latest_versions(panel_rows(spark, rows)).collect())
    assert [(r.fecha_dato, r.ncodpers, r.renta, r.flag) for r in got] == [
        (M1, 1, "150", 1), (M1, 2, None, None), (M2, 1, "150", 1)]
    shuffled = list(reversed(rows)) + rows
    assert sorted(latest_versions(panel_rows(spark, shuffled)).collect()) == got


def test_different_rows_tied_at_latest_load_fail(spark):
    rows = [
        (M1, 1, "100", 0, T(2015, 1, 30)),
        (M1, 1, "100", 1, T(2015, 1, 30)),
    ]
    with pytest.raises((PySparkException, Py4JJavaError)):
        latest_versions(panel_rows(spark, rows)).collect()


def test_null_moved_between_columns_is_a_different_row(spark):
    rows = [
        (M1, 1, None, 1, T(2015, 1, 30)),
        (M1, 1, "1", None, T(2015, 1, 30)),
    ]
    with pytest.raises((PySparkException, Py4JJavaError)):
        latest_versions(panel_rows(spark, rows)).collect()


def test_scoring_copies(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "ncodpers long, x string")
    assert sorted(distinct_rows_by_key(df).collect()) == [(1, "a"), (2, None)]
    bad = spark.createDataFrame([(1, "a"), (1, "b")], "ncodpers long, x string")
    with pytest.raises((PySparkException, Py4JJavaError)):
        distinct_rows_by_key(bad).collect()


def test_more_rows_are_sorted_by_more_tasks(spark, monkeypatch):
    """One task's share of the rows must not grow with the table."""
    rows = panel_rows(spark, [(M1, i, "100", 0, T(2015, 1, 30)) for i in range(400)])
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    monkeypatch.setattr(history, "TASK_ROWS", 10)
    found = latest_versions(rows)
    assert found.rdd.getNumPartitions() == 40 > usual
    assert found.count() == 400
