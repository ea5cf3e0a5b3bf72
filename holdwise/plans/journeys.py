"""How customers move between products: how long added ones are kept, and what follows them.

A customer adds a product in a month if they hold it there and did not one
calendar month earlier; both months need a complete row.  Each product's months
are one bitmask per customer, so that adds and what follows them are found
within the row, and only counts are shuffled.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdwise.operators.features import holding_masks
from holdwise.plans.common import load_flag_history
from holdwise.plans.sql_common import COMPLETE_CONDITION, HISTORY_CTE, flag_of, products_values
from holdwise.schema import HISTORY_END, HISTORY_START, KEY, PRODUCTS, month_number, month_range

#: Months whose adds are followed for three months, all within the history.
FIRST_CASES, LAST_CASES = date(2015, 2, 28), date(2016, 1, 28)


def _added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: the months present and an array of each product's months ``held`` and ``added``."""
    masks = holding_masks(load_flag_history(spark, data_dir), HISTORY_START, HISTORY_END).withColumnRenamed("_present", "present")
    product = lambda p: F.struct(F.lit(p).alias("product"), F.col(p).alias("held"), F.expr(f"{p} & ~shiftleft({p}, 1) & shiftleft(present, 1)").alias("added"))
    return masks.select(KEY, "present", F.filter(F.array(*map(product, PRODUCTS)), lambda x: x["added"] != 0).alias("products"))


def product_retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of added products still held after 1, 2, ... months (Kaplan-Meier estimate).

    A customer without a complete row in the next month leaves the count there
    and is not taken for one who dropped the product.
    """
    months = len(month_range(HISTORY_START, HISTORY_END))
    adds = _added(spark, data_dir).select("present", F.inline("products")).withColumn(
        "start", F.explode(F.expr(f"filter(sequence(0, {months - 1}), i -> getbit(added, i) = 1)")))
    # The lowest month not held after the add ends it.
    ended = adds.withColumn("rest", F.expr("~shiftright(held, start)")).withColumn("kept", F.expr("CAST(bit_count((rest & -rest) - 1) AS INT)"))
    runs = ended.groupBy("product", "kept").agg(F.count("*").alias("adds"), F.sum(F.expr("CAST(getbit(present, start + kept) AS BIGINT)")).alias("dropped"))
    curve = (runs.withColumn("months_held", F.explode(F.sequence(F.lit(1), "kept"))).groupBy("product", "months_held")
             .agg(F.sum(F.when(F.col("months_held") < F.col("kept"), F.col("adds")).otherwise(F.col("dropped"))).alias("at_risk"),
                  F.sum(F.when(F.col("months_held") == F.col("kept"), F.col("dropped")).otherwise(0)).alias("drops")).where("at_risk > 0"))
    upto = Window.partitionBy("product").orderBy("months_held")
    return curve.select("*", F.product(1 - F.col("drops") / F.col("at_risk")).over(upto).alias("retention"))


_MONTHS = f"""
WITH {HISTORY_CTE},
products(i, product) AS (VALUES {products_values()}),
held AS (
  SELECT h.ncodpers, p.product, year(h.fecha_dato) * 12 + month(h.fecha_dato) AS m, {flag_of(alias='h')} AS flag
  FROM history h CROSS JOIN products p WHERE {COMPLETE_CONDITION}
),
adds AS (SELECT a.ncodpers, a.product, a.m FROM held a JOIN held b ON b.ncodpers = a.ncodpers AND b.product = a.product AND b.m = a.m - 1 WHERE a.flag = 1 AND b.flag = 0)"""

PRODUCT_RETENTION_CURVE_SQL = f"""{_MONTHS},
followed AS (
  SELECT a.product, h.m - a.m AS months_held, h.flag,
    count(*) OVER kept = h.m - a.m AND coalesce(min(h.flag) OVER before, 1) = 1 AS at_risk
  FROM adds a JOIN held h ON h.ncodpers = a.ncodpers AND h.product = a.product AND h.m > a.m
  WINDOW kept AS (PARTITION BY a.ncodpers, a.product, a.m ORDER BY h.m),
    before AS (PARTITION BY a.ncodpers, a.product, a.m ORDER BY h.m ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
curve AS (
  SELECT product, CAST(months_held AS INTEGER) AS months_held, count(*) AS at_risk, count(*) FILTER (flag = 0) AS drops
  FROM followed WHERE at_risk GROUP BY product, months_held
)
SELECT *, product(1 - drops / at_risk) OVER (PARTITION BY product ORDER BY months_held) AS retention FROM curve"""


def _months_between(first: date, last: date) -> Column:
    bits = [month_number(m) - month_number(HISTORY_START) for m in month_range(first, last)]
    return F.lit(sum(1 << b for b in bits)).cast("long")


def follow_up_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more often than usual customers add a product within three months of adding another one."""
    cases = _added(spark, data_dir).withColumn("cases", F.expr("present & shiftleft(present, 1)").bitwiseAND(_months_between(FIRST_CASES, LAST_CASES)))
    follows = "(shiftright(added, 1) | shiftright(added, 2) | shiftright(added, 3))"
    # A row without a second product counts adds, one without a first product what is usual, one without either all cases.
    count = lambda first, following, months: f"struct({first} AS first_product, {following} AS next_product, CAST(bit_count({months}) AS BIGINT) AS n)"
    second = follows.replace("added", "y.added")
    counts = cases.select(F.inline(F.expr(f"""concat(
        array({count("CAST(NULL AS STRING)", "CAST(NULL AS STRING)", "cases")}),
        transform(products, x -> {count("x.product", "CAST(NULL AS STRING)", "cases & x.added")}),
        transform(products, y -> {count("CAST(NULL AS STRING)", "y.product", f"cases & {second}")}),
        flatten(transform(products, x -> transform(filter(products, y -> y.product != x.product), y -> {count("x.product", "y.product", f"cases & x.added & {second}")}))))""")))
    pairs = counts.where("n > 0").groupBy("first_product", "next_product").agg(F.sum("n").alias("n"))
    alone = lambda column: F.when(F.col(column).isNull(), F.col("n"))
    rates = pairs.select(
        "first_product", "next_product", F.max(alone("next_product")).over(Window.partitionBy("first_product")).alias("adds"), F.col("n").alias("followed"),
        F.max(alone("first_product")).over(Window.partitionBy("next_product")).alias("usual"),
        F.max(F.when(F.col("first_product").isNull() & F.col("next_product").isNull(), F.col("n"))).over(Window.partitionBy(F.lit(0))).alias("cases"))
    follow, usual = F.col("followed") / F.col("adds"), F.col("usual") / F.col("cases")
    return rates.where("first_product is not null and next_product is not null").select(
        "first_product", "next_product", "adds", "followed", follow.alias("follow_rate"), usual.alias("usual_rate"), (follow / usual).alias("lift"))


FOLLOW_UP_PRODUCTS_SQL = f"""{_MONTHS},
months AS (SELECT DISTINCT ncodpers, m FROM held),
cases AS (
  SELECT a.ncodpers, a.m FROM months a JOIN months b ON b.ncodpers = a.ncodpers AND b.m = a.m - 1
  WHERE a.m BETWEEN {FIRST_CASES.year * 12 + FIRST_CASES.month} AND {LAST_CASES.year * 12 + LAST_CASES.month}
),
follows AS (SELECT DISTINCT c.ncodpers, c.m, a.product FROM cases c JOIN adds a ON a.ncodpers = c.ncodpers AND a.m BETWEEN c.m + 1 AND c.m + 3),
usual AS (SELECT product, count(*) / (SELECT count(*) FROM cases) AS usual_rate FROM follows GROUP BY product),
first_adds AS (SELECT a.* FROM adds a JOIN cases USING (ncodpers, m)),
totals AS (SELECT product, count(*) AS adds FROM first_adds GROUP BY product),
pairs AS (
  SELECT a.product AS first_product, f.product AS next_product, count(*) AS followed
  FROM first_adds a JOIN follows f ON f.ncodpers = a.ncodpers AND f.m = a.m AND f.product != a.product GROUP BY ALL
)
SELECT first_product, next_product, adds, followed, followed / adds AS follow_rate, usual_rate, followed / adds / usual_rate AS lift
FROM pairs JOIN totals t ON t.product = first_product JOIN usual u ON u.product = next_product"""
