"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the expected number of its copies in the mix.
Among all rates that give each source its target number of words, the ones
closest to 1 in relative entropy are an exponential tilt,
``rate = min(cap, exp(tilt * length))``, with one tilt per source.  ``length``
is the document's length class, an eighth of an octave wide, in units of the
source's longest class, so that one number of words per source and class is
all that the tilts depend on.  They solve the convex dual by Newton steps,
each a Spark aggregation over those numbers.  Rates are then rounded into
whole copies, so that each source's total stays within a few words of the
smallest documents' rounding.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdwise.llm.store import documents, saved

CLASSES_PER_OCTAVE = 8
CELL_ROWS = 1000


def word_count(text: Column) -> Column:
    """Runs of characters other than space and U+0009 to U+000D; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long")


def share_targets(sources: DataFrame, pattern: list[float], total_share: float, cap: float) -> DataFrame:
    """Add ``target`` to ``sources (source, source_size)``.

    Sources in code-point order, null last, weigh ``pattern``, repeating.  They
    share ``total_share`` of all words by weight; none gets more than ``cap``
    times its own size, and what it leaves goes to the others by weight.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(float(w)) for w in pattern])
    weighed = sources.withColumn("weight", F.element_at(weights, (F.row_number().over(ordered) - 1) % len(pattern) + 1))
    # The common level is the highest that any number of sources at their cap would leave to the rest.
    everyone = Window.partitionBy()
    before = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    full = F.coalesce(F.sum("source_size").over(before), F.lit(0)) * cap
    rest = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = F.try_divide(F.sum("source_size").over(everyone) * total_share - full, rest)
    return (weighed.withColumn("level", level).withColumn("level", F.max("level").over(everyone))
            .withColumn("target", F.least(F.col("weight") * F.col("level"), F.col("source_size") * cap).cast("double"))
            .select("source", "source_size", "target"))


def solve_tilts(classes: DataFrame, targets: DataFrame, cap: float, tolerance: float = 1e-6, max_steps: int = 60) -> DataFrame:
    """The tilt of each source: ``source``, ``tilt``, ``longest``.

    ``classes`` has ``source, class, n, words``.  A Newton step that leaves
    the bracket around a source's solution is replaced by halving it.
    """
    longest = classes.groupBy("source").agg(F.max("class").alias("longest"), F.min("class").alias("shortest"))
    goal = F.col("target") / F.col("source_size")
    nearest = F.col("shortest") / F.col("longest")
    state = saved(targets.where("source_size > 0 and target > 0").join(longest, targets.source.eqNullSafe(longest.source)).select(
        targets.source, "target", "longest",
        F.when(goal >= cap, math.log(cap) / nearest).otherwise(F.log(goal)).alias("tilt"),
        (F.least(F.log(goal), F.lit(0.0)) / nearest - 1e-9).alias("low"),
        (F.lit(math.log(cap)) / nearest).alias("high"), F.lit(False).alias("done")), "tilts")
    for _ in range(max_steps):
        length = F.col("class") / F.col("longest")
        rate = F.exp(F.col("tilt") * length)
        sums = (classes.withColumnRenamed("source", "of").join(state, F.col("of").eqNullSafe(F.col("source")))
                .groupBy("source", "target", "longest", "tilt", "low", "high")
                .agg(F.sum(F.col("words") * F.least(rate, F.lit(cap))).alias("mixed"),
                     F.sum(F.when(rate < cap, F.col("words") * rate * length).otherwise(0.0)).alias("slope")))
        low = F.when(F.col("mixed") < F.col("target"), F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("mixed") > F.col("target"), F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") + F.try_divide(F.col("mixed") * F.log(F.col("target") / F.col("mixed")), F.col("slope"))
        done = F.abs(F.col("mixed") / F.col("target") - 1) < tolerance
        step = F.when(done, F.col("tilt")).when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        state = saved(sums.select("source", "target", "longest", step.alias("tilt"), low.alias("low"), high.alias("high"), done.alias("done")), "tilts")
        if state.where("not done").isEmpty():
            break
    return state.select("source", "tilt", "longest")


def _whole_copies(classes: pd.DataFrame) -> pd.DataFrame:
    """Copies of each length class of one source, longest first; what rounding leaves goes on to the next class."""
    owed, rows = 0.0, []
    for c in classes.sort_values("class", ascending=False).itertuples():
        mean = c.words / c.n
        owed += c.rate * c.words
        copies = min(max(round(owed / mean), 0), int(c.cap) * c.n)
        owed -= copies * mean
        rows.append((c.source, c[2], c.n, copies))
    return pd.DataFrame(rows, columns=["source", "class", "n", "copies"])


def mix_sources(docs: DataFrame, pattern: list[float], total_share: float, cap: int = 2,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document: ``id, source, size, source_size, target, copies``.

    ``cap`` is the most copies of one document.  A null source is a source of
    its own; documents without words get no copies.  Documents are picked by a
    hash of their id, so that reruns agree; rows that repeat an id count on
    their own.
    """
    size = word_count(F.col(text_col))
    sized = saved(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"))
                  .withColumn("class", F.round(F.log2(F.col("size") + 1.0) * CLASSES_PER_OCTAVE).cast("int")), "sizes")
    every = saved(sized.groupBy("source", "class").agg(F.count("*").alias("n"), F.sum("size").alias("words")), "classes")
    targets = saved(share_targets(every.groupBy("source").agg(F.sum("words").alias("source_size")), pattern, total_share, cap), "targets")
    classes = every.where("words > 0")
    tilts = solve_tilts(classes, targets, cap).withColumnRenamed("source", "of")
    rates = classes.join(tilts, F.col("source").eqNullSafe(F.col("of"))).select(
        "source", "class", "n", F.col("words").cast("double"), F.lit(cap).alias("cap"),
        F.least(F.exp(F.col("tilt") * F.col("class") / F.col("longest")), F.lit(float(cap))).alias("rate"))
    copies = saved(rates.groupBy("source").applyInPandas(_whole_copies, "source string, class int, n long, copies long"), "copies")

    # Spread the copies of a class evenly over cells of about CELL_ROWS documents, then rank within each cell.
    key = ["source", "class"]
    def of_class(left: DataFrame, right: DataFrame) -> DataFrame:
        right = right.withColumnsRenamed({"source": "of", "class": "of_class"})
        return left.join(right, F.col("source").eqNullSafe(F.col("of")) & (F.col("class") == F.col("of_class")), "left").drop("of", "of_class")
    placed = (of_class(sized, copies.select(*key, "n", "copies"))
              .withColumn("pick", F.xxhash64("id")).withColumn("cell", F.pmod("pick", F.ceil(F.col("n") / CELL_ROWS))))
    cells = placed.groupBy(*key, "cell").agg(F.count("*").alias("in_cell"), F.first("n").alias("n"), F.first("copies").alias("copies"))
    upto = F.sum("in_cell").over(Window.partitionBy(*key).orderBy("cell"))
    due = lambda count: F.floor(F.col("copies") * count / F.col("n"))
    cells = saved(cells.withColumn("quota", due(upto) - due(upto - F.col("in_cell")))
                  .select(F.col("source").alias("of"), F.col("class").alias("of_class"), F.col("cell").alias("of_cell"), "in_cell", "quota"), "cells")
    ranked = placed.drop("n", "copies").withColumn("rank", F.row_number().over(Window.partitionBy(*key, "cell").orderBy("pick", "id")))
    filled = ranked.join(cells, F.col("source").eqNullSafe(F.col("of")) & (F.col("class") == F.col("of_class")) & F.col("cell").eqNullSafe(F.col("of_cell")), "left")
    taken = F.floor(F.col("quota") / F.col("in_cell")) + (F.col("rank") <= F.col("quota") % F.col("in_cell")).cast("long")
    targets = targets.withColumnRenamed("source", "for")
    return filled.withColumn("copies", F.coalesce(taken, F.lit(0))).join(
        targets, F.col("source").eqNullSafe(F.col("for"))).select("id", "source", "size", "source_size", "target", "copies")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all ``documents``: one and a half times their words, sources weighing 3, 1 and 2 in turn."""
    mix = mix_sources(documents(spark, data_dir), [3, 1, 2], 1.5)
    return mix.select(F.col("id").alias("doc_id"), "source", "size", "source_size", "target", "copies",
                      (F.col("size") * F.col("copies")).alias("taken"))
