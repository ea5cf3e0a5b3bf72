"""Exact and approximate statistics that stay distributed under skew.

Exact medians
-------------
Spark's built-in ``median`` merges every distinct value of a group into one
task, so a province holding a third of all rows would land on one executor.
:func:`exact_median` never does that:

1. values are pre-aggregated to ``(group, value, count)`` (map-side combine);
2. each value gets a *value bucket* from a fixed monotone function of the
   value (about 1% wide on a log scale), so buckets split every group by
   value and need no join to assign;
3. bucket totals form a small table; a running sum over it locates the one
   or two buckets holding the middle rank(s) of each group;
4. only those buckets' rows are ranked, each bucket in its own task.

The result equals the textbook median: the middle value, or the mean of the
two middle values for an even count.

Modes
-----
:func:`column_mode` counts values (pre-aggregated) and keeps the most
frequent with one more aggregate; ties go to the smallest value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdwise.schema import month_index
from holdwise.sources.tables import materialize

STEPS_PER_OCTAVE = 64


def value_bucket(v: Column) -> Column:
    """A monotone, data-independent bucket of a number: about 1.1% of the value wide."""
    mag = F.floor(F.log2(F.abs(v) + F.lit(1.0)) * F.lit(STEPS_PER_OCTAVE)).cast("long")
    return F.signum(v).cast("long") * mag


def exact_median(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column | str,
    out: str = "median",
    count_col: str | None = None,
    rows_col: str | None = None,
) -> DataFrame:
    """Exact median of ``value`` per group, nulls ignored; null for a group with no value.

    ``count_col`` also returns the number of non-null values and ``rows_col``
    the number of rows, both from the same pre-aggregated table, so a caller
    needs no second pass over ``df`` for them.

    The pre-aggregated ``(group, value, count)`` table feeds three branches
    (totals, bucket offsets, the ranked buckets); it is checkpointed once
    here so ``df`` is computed a single time.
    """
    g = list(group_cols)
    v = F.col(value) if isinstance(value, str) else value
    counted = materialize(df.select(*[F.col(c) for c in g], v.cast("double").alias("_v"))
                            .groupBy(*g, "_v").agg(F.count("*").alias("_n")))
    totals = counted.groupBy(*g).agg(F.sum("_n").alias("_rows"),
                                     F.coalesce(F.sum(F.when(F.col("_v").isNotNull(), F.col("_n"))), F.lit(0)).alias("_total"))
    vals = counted.where(F.col("_v").isNotNull()).withColumn("_b", value_bucket(F.col("_v")))
    buckets = vals.groupBy(*g, "_b").agg(F.sum("_n").alias("_bn"))
    w = Window.partitionBy(*g).orderBy("_b") if g else Window.orderBy("_b")
    wall = Window.partitionBy(*g) if g else Window.partitionBy()
    located = (buckets
               .withColumn("_end", F.sum("_bn").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
               .withColumn("_all", F.sum("_bn").over(wall))
               .withColumn("_start", F.col("_end") - F.col("_bn")))
    targets = (located
               .withColumn("_k", F.explode(F.array(
                   F.floor((F.col("_all") + 1) / 2).cast("long"),
                   (F.floor(F.col("_all") / 2) + 1).cast("long"))))
               .where((F.col("_k") > F.col("_start")) & (F.col("_k") <= F.col("_end")))
               .select(*g, "_b", (F.col("_k") - F.col("_start")).alias("_kin"), "_k")
               .dropDuplicates([*g, "_k"]))
    cand = vals.join(targets, on=[*g, "_b"], how="inner")
    wb = Window.partitionBy(*g, "_b", "_k").orderBy("_v")
    picked = (cand
              .withColumn("_run", F.sum("_n").over(wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .where((F.col("_run") >= F.col("_kin")) & (F.col("_run") - F.col("_n") < F.col("_kin"))))
    med = picked.groupBy(*g).agg(F.avg("_v").alias(out))
    if g:
        res = totals.join(med, g, "left")
    else:
        res = totals.join(med, F.lit(True), "left")
    cols = [*[F.col(c) for c in g], F.col(out)]
    if count_col:
        cols.append(F.col("_total").cast("long").alias(count_col))
    if rows_col:
        cols.append(F.col("_rows").cast("long").alias(rows_col))
    return res.select(*cols)


def overall_median(df: DataFrame, value: Column | str) -> DataFrame:
    """One-row exact median of a whole column."""
    return exact_median(df, [], value)


def column_mode(df: DataFrame, value: Column | str, out: str = "mode", weight: str | None = None) -> DataFrame:
    """One-row most frequent non-null value, rows counting ``weight`` times; on a tie the smallest value wins."""
    v = F.col(value) if isinstance(value, str) else value
    rows = df.select(v.alias("_v"), (F.col(weight) if weight else F.lit(1)).alias("_n")).where(F.col("_v").isNotNull())
    counts = rows.groupBy("_v").agg(F.sum("_n").alias("count"))
    best = counts.agg(F.min(F.struct((-F.col("count")).alias("_neg"), F.col("_v"))).alias("_m"))
    return best.select(F.col("_m._v").alias(out))


def approx_median(df: DataFrame, group_cols: Sequence[str], value: Column | str, rank_error: float = 0.001,
                  out: str = "median_approx", count_col: str = "n") -> DataFrame:
    """One of each group's values whose ranks reach the middle one, within ``rank_error`` of the group's size.

    One pass with a sketch of bounded size per group.  A value that repeats
    stands for all the ranks it spans.
    """
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    return df.groupBy(*group_cols).agg(F.count(v).alias(count_col), F.percentile_approx(v, 0.5, round(1 / rank_error)).alias(out))


def rolling_median(df: DataFrame, period: str, group_cols: Sequence[str], value: Column | str, months: int, size: int = 1000,
                   out: str = "median_approx", count_col: str = "n") -> DataFrame:
    """Per month and group: an approximate median over that month and the ``months`` - 1 calendar months before it.

    ``df`` is read once, into one quantile sketch per month and group; the
    sketches, not the rows, are then merged for each month that they serve.  A
    group has a row for each month in which it has rows.  ``size`` bounds a
    sketch: with 1000, ranks are off by about 0.3 % of the numbers, and by 1 %
    hardly ever.  The sketches choose at random what they keep, so reruns may
    differ within that error.  Null where there are no numbers.
    """
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    monthly = df.groupBy(period, *group_cols).agg(F.count(v).alias("_n"), F.kll_sketch_agg_double(v, size).alias("_sketch"))
    served = monthly.select("*", F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("_later"))
    merged = served.groupBy((month_index(period) + F.col("_later")).alias("_month"), *group_cols).agg(
        F.max(F.when(F.col("_later") == 0, F.col(period))).alias(period),
        F.sum("_n").alias(count_col),
        F.kll_merge_agg_double("_sketch", size).alias("_sketch"))
    median = F.when(F.col(count_col) > 0, F.kll_sketch_get_quantile_double("_sketch", F.lit(0.5)))
    return merged.where(F.col(period).isNotNull()).select(period, *group_cols, count_col, median.alias(out))
