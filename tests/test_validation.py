"""Validation jobs report what strict encoding would reject, and strict encoding fails on it."""

from __future__ import annotations

import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from holdwise.plans.cleaning import (
    channel_country_encoding,
    dictionary_misses,
    label_encoded_attributes,
    vocabulary_unseen_values,
)
from holdwise.sources.tables import read_channel_codes, read_country_codes, read_panel, read_scoring


def test_missing_dictionary_entry_is_listed_and_stops_encoding(spark, small_dir, tmp_path):
    data = str(tmp_path / "tables")
    panel, scoring = read_panel(spark, small_dir), read_scoring(spark, small_dir)
    used = scoring.where(F.col("canal_entrada").isNotNull()).groupBy("canal_entrada").count().orderBy(F.desc("count")).first()[0]
    panel.write.parquet(os.path.join(data, "panel.parquet"))
    scoring.write.parquet(os.path.join(data, "scoring.parquet"))
    read_country_codes(spark, small_dir).write.parquet(os.path.join(data, "country_codes.parquet"))
    # A channel dictionary with one value in use removed.
    read_channel_codes(spark, small_dir).where(F.col("canal_entrada") != used).write.parquet(
        os.path.join(data, "channel_codes.parquet"))
    got = {(r.source_table, r.source_column, r.value): r.rows for r in dictionary_misses(spark, data).collect()}
    assert set(got) == {("panel", "canal_entrada", used), ("scoring", "canal_entrada", used)}
    assert got[("panel", "canal_entrada", used)] == panel.where(F.col("canal_entrada") == used).count()
    assert got[("scoring", "canal_entrada", used)] == scoring.where(F.col("canal_entrada") == used).count()
    with pytest.raises((PySparkException, Py4JJavaError)):
        channel_country_encoding(spark, data).collect()


def test_unseen_category_is_listed_and_stops_strict_encoding(spark, data_root):
    mid = os.path.join(data_root, "sf0.01")
    unseen = vocabulary_unseen_values(spark, mid).collect()
    if not unseen:
        pytest.skip("every scoring category is in the history vocabulary here")
    assert all(r.customers > 0 for r in unseen)
    with pytest.raises((PySparkException, Py4JJavaError)):
        label_encoded_attributes(spark, mid).collect()
