"""Shared inputs of the jobs: the current history and the scoring customers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from holdwise.operators.history import distinct_rows_by_key, latest_versions
from holdwise.schema import KEY, PERIOD, PRODUCTS
from holdwise.sources.tables import read_panel, read_scoring


def load_history(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The panel reduced to its latest version per (month, customer).

    ``columns`` picks the returned columns (the key is always included);
    whole rows are still compared to detect conflicting versions.
    """
    panel = read_panel(spark, data_dir)
    if columns is not None:
        columns = [PERIOD, KEY] + [c for c in columns if c not in (PERIOD, KEY)]
    return latest_versions(panel, columns=columns)


def load_flag_history(spark: SparkSession, data_dir: str, products: Sequence[str] = PRODUCTS) -> DataFrame:
    """The history's key and product flags only."""
    return load_history(spark, data_dir, columns=list(products))


def load_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring customers, identical repeated rows collapsed (differing copies fail)."""
    return distinct_rows_by_key(read_scoring(spark, data_dir))
