"""Categorical encoding: fitted vocabularies and fixed dictionaries.

A fitted vocabulary numbers the sorted distinct values of a column from 0,
sorting each column in its own type (numbers numerically, so -1 < 2 < 10).
Vocabularies and dictionaries are tables of any size, joined to the rows they
encode; Spark broadcasts the small ones.  Values are numbered range by range, so
no task holds a whole vocabulary.  A value without a code fails the job
with ``raise_error`` instead of becoming null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdwise.functions.text import number_text
from holdwise.sources.tables import materialize


def encode_column(df: DataFrame, column: str, codes: DataFrame, what: str, null_code: int | None = None,
                  unseen_code: int | None = None) -> DataFrame:
    """Replace the text in ``column`` by its code in ``codes`` (``value``, ``code``; no value twice).

    Null becomes ``null_code``.  A value without a code becomes
    ``unseen_code``, or fails the job if that is not given.
    """
    value, code = f"_{column}_value", f"_{column}_code"
    failed = F.raise_error(F.concat(F.lit(f"{what}: no code for value '"), F.col(column), F.lit("'"))).cast("int")
    other = failed if unseen_code is None else F.lit(unseen_code)
    coded = F.when(F.col(column).isNull(), F.lit(null_code).cast("int")).otherwise(F.coalesce(F.col(code), other))
    lookup = codes.select(F.col("value").alias(value), F.col("code").cast("int").alias(code))
    return df.join(lookup, F.col(column) == F.col(value), "left").withColumn(column, coded).drop(value, code)


def fit_vocabulary(df: DataFrame, columns: Mapping[str, Column], numeric: Sequence[str] = ()) -> DataFrame:
    """Vocabulary ``(source_column, value, code)`` of already-filled columns.

    ``columns`` maps each output name to the (filled) expression to fit.
    Columns named in ``numeric`` are sorted as numbers and their values are
    written in shortest decimal form; the rest sort as text by character codes.
    """
    parts = []
    for name, expr in columns.items():
        is_num = name in numeric
        vals = df.select(expr.alias("_raw")).where(F.col("_raw").isNotNull()).distinct()
        parts.append(vals.select(
            F.lit(name).alias("source_column"),
            (number_text(F.col("_raw")) if is_num else F.col("_raw").cast("string")).alias("value"),
            (F.col("_raw").cast("double") if is_num else F.lit(None).cast("double")).alias("_num"),
            (F.lit(None).cast("string") if is_num else F.col("_raw").cast("string")).alias("_txt"),
        ))
    allv = parts[0]
    for p in parts[1:]:
        allv = allv.unionByName(p)
    return _numbered(allv).select("source_column", "value", "code")


def _numbered(values: DataFrame) -> DataFrame:
    """Add ``code``, each value's place from 0 within its ``source_column``.

    The values are sorted into ranges, one for each task.  A value's place is its
    place within the range plus the sizes of the column's earlier ranges.  Ranges
    are stored before they are counted: computed twice, they might differ.
    """
    order = [F.col("_num").asc_nulls_last(), F.col("_txt").asc_nulls_last()]
    ranges = materialize(values.repartitionByRange("source_column", *order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.partitionBy("source_column").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.groupBy("source_column", "_range").agg(F.count("*").alias("_size"))
              .select("source_column", "_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start")))
    place = F.row_number().over(Window.partitionBy("source_column", "_range").orderBy(*order)) - 1
    return (ranges.withColumn("_place", place).join(starts, ["source_column", "_range"])
            .withColumn("code", (F.col("_start") + F.col("_place")).cast("int")))
