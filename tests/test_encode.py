"""Encoding by joins: vocabularies of any size, unseen values and nulls."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from holdwise.operators.encode import encode_column, fit_vocabulary


def test_vocabulary_of_more_than_a_hundred_thousand_values(spark):
    rows = spark.range(120_000).select(F.format_string("v%06d", "id").alias("c"), "id")
    coded = encode_column(rows, "c", fit_vocabulary(rows, {"c": F.col("c")}), "test")
    assert coded.where(F.col("c") == F.col("id")).count() == 120_000


def test_unseen_values_and_nulls(spark):
    codes = spark.createDataFrame([("a", 0), ("b", 1)], "value string, code int")
    rows = spark.createDataFrame([("a",), ("x",), (None,)], "c string")
    assert sorted(r.c for r in encode_column(rows, "c", codes, "test", null_code=6, unseen_code=2).collect()) == [0, 2, 6]
    with pytest.raises(Exception, match="no code for value 'x'"):
        encode_column(rows, "c", codes, "test").collect()


def test_values_are_numbered_across_ranges(spark):
    rows = spark.range(5_000).select((F.col("id") * 7 % 5_000 - 2_000).alias("number"), F.format_string("%x", "id").alias("text"))
    rows = rows.unionByName(spark.createDataFrame([(None, None), (1, "1")], "number long, text string"))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")  # otherwise so few values share one range
    try:
        found = fit_vocabulary(rows, {"number": F.col("number"), "text": F.col("text")}, numeric=["number"]).collect()
    finally:
        spark.conf.unset(setting)
    codes = {name: {r.value: r.code for r in found if r.source_column == name} for name in ("number", "text")}
    assert len(found) == 10_000
    assert codes["number"] == {str(n): i for i, n in enumerate(range(-2_000, 3_000))}
    assert codes["text"] == {t: i for i, t in enumerate(sorted(f"{n:x}" for n in range(5_000)))}


def test_vocabulary_of_no_rows(spark):
    rows = spark.createDataFrame([], "c string")
    assert fit_vocabulary(rows, {"c": F.col("c")}).collect() == []
