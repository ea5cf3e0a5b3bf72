"""Monthly reports and data audits over the history and the raw panel.

Each job is a short chain of aggregations.  Per-product figures are
computed by unpivoting the 24 flags inside each row (``inline`` of a
24-element array) and grouping once, so one shuffle of already
pre-aggregated rows serves all products.  Per-customer figures group by
the customer key, which the history is already partitioned on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdwise.functions.text import number_text, parse_number
from holdwise.operators.features import holding_masks
from holdwise.operators.history import clustered, complete_flags, row_fingerprint
from holdwise.operators.stats import approx_median, exact_median, rolling_median
from holdwise.plans.common import load_flag_history, load_history, load_scoring
from holdwise.plans.sql_common import (
    COMPLETE_CONDITION,
    HISTORY_CTE,
    SCORING_CTE,
    flag_of,
    number_sql,
    products_values,
)
from holdwise.schema import (
    EARLY_ANCHOR,
    HISTORY_END,
    HISTORY_START,
    KEY,
    LOADED_AT,
    PERIOD,
    PRODUCTS,
    RECENT_ANCHOR,
    SCORING_MONTH,
    add_months,
    month_index,
    month_range,
)
from holdwise.sources.tables import read_panel, read_scoring

LATEST_MONTH = HISTORY_END


def product_flags(products=PRODUCTS) -> Column:
    """``array(struct(product, flag))`` of one row's flags, for ``inline``."""
    return F.array(*[F.struct(F.lit(p).alias("product"), F.col(p).alias("flag")) for p in products])


def month_of_index(idx: Column) -> Column:
    """Snapshot date (the 28th) of a whole-month index."""
    return F.make_date((idx / 12).cast("int"), (idx % 12 + 1).cast("int"), F.lit(28))


def _month_grid(spark: SparkSession, first, last, products=None) -> DataFrame:
    """The calendar of snapshot months, optionally with one row per product in each."""
    months = month_range(first, last)
    if products is None:
        return spark.createDataFrame([(m,) for m in months], f"{PERIOD} date")
    return spark.createDataFrame([(m, p) for m in months for p in products], f"{PERIOD} date, product string")


# ---------------------------------------------------------------- holdings

def monthly_product_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and product: rows with a known flag, holders and their share."""
    h = load_flag_history(spark, data_dir)
    return penetration(h)


def penetration(h: DataFrame, extra_keys=()) -> DataFrame:
    """Holder counts per (month, ``extra_keys``..., product) of a history with flags."""
    longf = h.select(PERIOD, *extra_keys, F.inline(product_flags()))
    return (longf.groupBy(PERIOD, *extra_keys, "product")
                 .agg(F.count("flag").alias("rows_known"),
                      F.coalesce(F.sum(F.when(F.col("flag") == 1, 1)), F.lit(0)).cast("long").alias("holders"))
                 .withColumn("share", F.when(F.col("rows_known") > 0, F.col("holders") / F.col("rows_known"))))


PENETRATION_SQL_BODY = f"""
products(i, product) AS (VALUES {products_values()}),
l AS (SELECT h.fecha_dato, p.product, {flag_of(alias='h')} AS flag FROM history h CROSS JOIN products p)
SELECT fecha_dato, product, CAST(count(flag) AS BIGINT) AS rows_known,
  CAST(count(CASE WHEN flag = 1 THEN 1 END) AS BIGINT) AS holders,
  CASE WHEN count(flag) > 0 THEN count(CASE WHEN flag = 1 THEN 1 END) / count(flag) END AS share
FROM l GROUP BY fecha_dato, product"""

MONTHLY_PRODUCT_PENETRATION_SQL = f"WITH {HISTORY_CTE}, {PENETRATION_SQL_BODY}"


def monthly_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and product: adds, drops, kept and never-held since the previous calendar month."""
    h = load_flag_history(spark, data_dir).withColumn("_m", month_index(PERIOD))
    w = Window.partitionBy(KEY).orderBy("_m").rangeBetween(-1, -1)
    prev = h.select(PERIOD, KEY, *[F.col(p) for p in PRODUCTS], *[F.max(p).over(w).alias(f"_prev_{p}") for p in PRODUCTS])
    pairs = prev.select(PERIOD, F.inline(F.array(*[
        F.struct(F.lit(p).alias("product"), F.col(f"_prev_{p}").alias("before"), F.col(p).alias("after"))
        for p in PRODUCTS
    ]))).where(F.col("before").isNotNull() & F.col("after").isNotNull())

    def n(b, a):
        return F.count(F.when((F.col("before") == b) & (F.col("after") == a), 1))

    counts = pairs.groupBy(PERIOD, "product").agg(
        n(0, 1).alias("adds"), n(1, 0).alias("drops"), n(1, 1).alias("kept"), n(0, 0).alias("never"))
    grid = _month_grid(spark, add_months(HISTORY_START, 1), HISTORY_END, PRODUCTS)
    return grid.join(counts, [PERIOD, "product"], "left").select(
        PERIOD, "product", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("adds", "drops", "kept", "never")])


MONTHLY_TRANSITIONS_SQL = f"""
WITH {HISTORY_CTE},
products(i, product) AS (VALUES {products_values()}),
l AS (SELECT h.fecha_dato, h.ncodpers, p.product, {flag_of(alias='h')} AS flag FROM history h CROSS JOIN products p),
months AS (SELECT CAST(d AS DATE) AS fecha_dato FROM range(DATE '{add_months(HISTORY_START, 1)}', DATE '{HISTORY_END}' + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(d)),
pairs AS (
  SELECT a.fecha_dato, a.product, b.flag AS before, a.flag AS after
  FROM l a JOIN l b ON b.ncodpers = a.ncodpers AND b.product = a.product AND b.fecha_dato = a.fecha_dato - INTERVAL 1 MONTH
  WHERE a.flag IS NOT NULL AND b.flag IS NOT NULL
)
SELECT m.fecha_dato, p.product,
  CAST(count(CASE WHEN before = 0 AND after = 1 THEN 1 END) AS BIGINT) AS adds,
  CAST(count(CASE WHEN before = 1 AND after = 0 THEN 1 END) AS BIGINT) AS drops,
  CAST(count(CASE WHEN before = 1 AND after = 1 THEN 1 END) AS BIGINT) AS kept,
  CAST(count(CASE WHEN before = 0 AND after = 0 THEN 1 END) AS BIGINT) AS never
FROM months m CROSS JOIN products p
LEFT JOIN pairs x ON x.fecha_dato = m.fecha_dato AND x.product = p.product
GROUP BY m.fecha_dato, p.product
"""


def product_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products held together in the latest month's complete rows, with each product's holders.

    Each row emits its held pairs (a < b) and one diagonal entry (a, a) per
    held product; one aggregation counts both, and the holders of each side
    are read off the diagonal with windows over the small result.
    """
    h = load_flag_history(spark, data_dir).where((F.col(PERIOD) == F.lit(LATEST_MONTH)) & complete_flags())
    held = h.select(F.filter(F.transform(product_flags(), lambda x: F.when(x["flag"] == 1, x["product"])),
                             lambda v: v.isNotNull()).alias("held"))
    pairs = held.select(F.explode(F.flatten(F.transform(
        "held", lambda a: F.transform(F.filter("held", lambda b: b >= a),
                                      lambda b: F.struct(a.alias("product_a"), b.alias("product_b")))))).alias("_p"))
    counts = pairs.groupBy(F.col("_p.product_a").alias("product_a"), F.col("_p.product_b").alias("product_b")).agg(
        F.count("*").alias("both"))
    diag = F.max(F.when(F.col("product_a") == F.col("product_b"), F.col("both")))
    out = counts.select(
        "product_a", "product_b", "both",
        diag.over(Window.partitionBy("product_a")).alias("holders_a"),
        diag.over(Window.partitionBy("product_b")).alias("holders_b"),
    )
    return out.where(F.col("product_a") < F.col("product_b"))


PRODUCT_COOCCURRENCE_SQL = f"""
WITH {HISTORY_CTE},
products(i, product) AS (VALUES {products_values()}),
l AS (SELECT h.ncodpers, p.product FROM history h CROSS JOIN products p
      WHERE h.fecha_dato = DATE '{LATEST_MONTH}' AND {COMPLETE_CONDITION.replace('ind_', 'h.ind_')} AND {flag_of(alias='h')} = 1),
holders AS (SELECT product, count(*) AS n FROM l GROUP BY product)
SELECT a.product AS product_a, b.product AS product_b, CAST(count(*) AS BIGINT) AS both,
  CAST(any_value(ha.n) AS BIGINT) AS holders_a, CAST(any_value(hb.n) AS BIGINT) AS holders_b
FROM l a JOIN l b ON a.ncodpers = b.ncodpers AND a.product < b.product
JOIN holders ha ON ha.product = a.product JOIN holders hb ON hb.product = b.product
GROUP BY a.product, b.product
"""


def products_per_customer_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: how many complete rows hold exactly 0, 1, 2, ... of the products."""
    h = load_flag_history(spark, data_dir).where(complete_flags())
    held = sum((F.col(p) == 1).cast("int") for p in PRODUCTS)
    return h.select(PERIOD, held.cast("int").alias("products_held")).groupBy(PERIOD, "products_held").agg(
        F.count("*").alias("customers"))


PRODUCTS_PER_CUSTOMER_DISTRIBUTION_SQL = f"""
WITH {HISTORY_CTE}
SELECT fecha_dato, CAST({" + ".join(f"(CASE WHEN {p} = 1 THEN 1 ELSE 0 END)" for p in PRODUCTS)} AS INTEGER) AS products_held,
  CAST(count(*) AS BIGINT) AS customers
FROM history WHERE {COMPLETE_CONDITION} GROUP BY ALL
"""


def holdings_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holding rates per segment (as stored; null is a group) and product in the latest month."""
    h = load_history(spark, data_dir, ["segmento", *PRODUCTS]).where(
        (F.col(PERIOD) == F.lit(LATEST_MONTH)) & complete_flags())
    longf = h.select("segmento", F.inline(product_flags()))
    return (longf.groupBy("segmento", "product")
                 .agg(F.count("*").alias("customers"), F.count(F.when(F.col("flag") == 1, 1)).alias("holders"))
                 .withColumn("share", F.col("holders") / F.col("customers")))


HOLDINGS_BY_SEGMENT_SQL = f"""
WITH {HISTORY_CTE},
products(i, product) AS (VALUES {products_values()}),
c AS (SELECT * FROM history WHERE fecha_dato = DATE '{LATEST_MONTH}' AND {COMPLETE_CONDITION})
SELECT c.segmento, p.product, CAST(count(*) AS BIGINT) AS customers,
  CAST(count(CASE WHEN {flag_of(alias='c')} = 1 THEN 1 END) AS BIGINT) AS holders,
  count(CASE WHEN {flag_of(alias='c')} = 1 THEN 1 END) / count(*) AS share
FROM c CROSS JOIN products p GROUP BY c.segmento, p.product
"""


def single_class_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: positive and negative training labels in the latest month; single-class if one is 0."""
    h = load_flag_history(spark, data_dir).where((F.col(PERIOD) == F.lit(RECENT_ANCHOR)) & complete_flags())
    longf = h.select(F.inline(product_flags()))
    counts = longf.groupBy("product").agg(
        F.count(F.when(F.col("flag") == 1, 1)).alias("positives"),
        F.count(F.when(F.col("flag") == 0, 1)).alias("negatives"))
    grid = spark.createDataFrame([(p,) for p in PRODUCTS], "product string")
    out = grid.join(counts, "product", "left").select(
        "product", F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"))
    return out.withColumn("single_class", (F.col("positives") == 0) | (F.col("negatives") == 0))


SINGLE_CLASS_PRODUCTS_SQL = f"""
WITH {HISTORY_CTE},
products(i, product) AS (VALUES {products_values()}),
c AS (SELECT * FROM history WHERE fecha_dato = DATE '{RECENT_ANCHOR}' AND {COMPLETE_CONDITION}),
x AS (SELECT p.product, CAST(count(CASE WHEN {flag_of(alias='c')} = 1 THEN 1 END) AS BIGINT) AS positives,
        CAST(count(CASE WHEN {flag_of(alias='c')} = 0 THEN 1 END) AS BIGINT) AS negatives
      FROM products p LEFT JOIN c ON true GROUP BY p.product)
SELECT product, positives, negatives, positives = 0 OR negatives = 0 AS single_class FROM x
"""


def snapshot_at_month(spark: SparkSession, data_dir: str, month=RECENT_ANCHOR) -> DataFrame:
    """Each customer's 24 product flags in one history month, as stored."""
    return load_flag_history(spark, data_dir).where(F.col(PERIOD) == F.lit(month)).select(KEY, *PRODUCTS)


SNAPSHOT_AT_MONTH_SQL = f"""
WITH {HISTORY_CTE}
SELECT ncodpers, {", ".join(PRODUCTS)} FROM history WHERE fecha_dato = DATE '{RECENT_ANCHOR}'
"""


def complete_rows_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: history rows, rows with every flag known, and the rest."""
    h = load_flag_history(spark, data_dir)
    return (h.groupBy(PERIOD)
             .agg(F.count("*").alias("rows"), F.count(F.when(complete_flags(), 1)).alias("complete_rows"))
             .withColumn("dropped", F.col("rows") - F.col("complete_rows")))


COMPLETE_ROWS_BY_MONTH_SQL = f"""
WITH {HISTORY_CTE}
SELECT fecha_dato, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(CASE WHEN {COMPLETE_CONDITION} THEN 1 END) AS BIGINT) AS complete_rows,
  CAST(count(*) - count(CASE WHEN {COMPLETE_CONDITION} THEN 1 END) AS BIGINT) AS dropped
FROM history GROUP BY fecha_dato
"""


# ---------------------------------------------------------------- customers

def _presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: months present (any row), as whole-month indices."""
    h = load_history(spark, data_dir, [])
    return h.groupBy(KEY).agg(
        F.min(PERIOD).alias("first_month"), F.max(PERIOD).alias("last_month"),
        F.count("*").cast("int").alias("months"),
        F.collect_set(month_index(PERIOD)).alias("_idx"))


def customer_month_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: first and last month, months present, months missing between, and whether scored."""
    p = _presence(spark, data_dir)
    scored = load_scoring(spark, data_dir).select(KEY, F.lit(True).alias("_s"))
    span = month_index("last_month") - month_index("first_month") + 1
    return p.join(scored, KEY, "left").select(
        KEY, "first_month", "last_month", "months", (span - F.col("months")).cast("int").alias("missing"),
        F.coalesce("_s", F.lit(False)).alias("in_scoring"))


CUSTOMER_MONTH_SPAN_SQL = f"""
WITH {HISTORY_CTE}, {SCORING_CTE},
p AS (SELECT ncodpers, min(fecha_dato) AS first_month, max(fecha_dato) AS last_month, count(*) AS months
      FROM history GROUP BY ncodpers)
SELECT p.ncodpers, first_month, last_month, CAST(months AS INTEGER) AS months,
  CAST(date_diff('month', first_month, last_month) + 1 - months AS INTEGER) AS missing,
  p.ncodpers IN (SELECT ncodpers FROM scoring_customers) AS in_scoring
FROM p
"""


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month a customer is missing between their first and last history row."""
    p = _presence(spark, data_dir)
    gaps = F.array_except(F.sequence(month_index("first_month"), month_index("last_month")), F.col("_idx"))
    return p.select(KEY, F.explode(gaps).alias("_g")).select(KEY, month_of_index(F.col("_g")).alias("missing_month"))


HISTORY_GAPS_SQL = f"""
WITH {HISTORY_CTE},
p AS (SELECT ncodpers, min(fecha_dato) AS f, max(fecha_dato) AS l FROM history GROUP BY ncodpers),
m AS (SELECT p.ncodpers, p.f, CAST(d AS DATE) AS missing_month FROM p, range(p.f, p.l, INTERVAL 1 MONTH) t(d))
SELECT m.ncodpers, m.missing_month FROM m
WHERE m.missing_month > m.f
  AND NOT EXISTS (SELECT 1 FROM history h WHERE h.ncodpers = m.ncodpers AND h.fecha_dato = m.missing_month)
"""


def customer_flow_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: customers present, first-time joiners and leavers for good; the scoring month last.

    One pass: the history is folded per customer (first month, last month,
    months present) on its existing customer partitioning, joined with the
    scoring customers, and each customer emits one event per month present
    (plus one for the scoring month if scored); a single aggregation by
    month counts them.
    """
    h = load_history(spark, data_dir, [])
    per = h.groupBy(KEY).agg(F.min(PERIOD).alias("_f"), F.max(PERIOD).alias("_l"), F.collect_set(PERIOD).alias("_ms"))
    scored = load_scoring(spark, data_dir).select(KEY, F.lit(True).alias("_s"))
    j = per.join(scored, KEY, "full")
    is_scored = F.col("_s").isNotNull()
    hist_events = F.transform(F.coalesce(F.col("_ms"), F.array().cast("array<date>")), lambda m: F.struct(
        m.alias("m"), (m == F.col("_f")).alias("joiner"), ((m == F.col("_l")) & ~is_scored).alias("leaver")))
    score_event = F.when(is_scored, F.array(F.struct(
        F.lit(SCORING_MONTH).alias("m"), F.col("_ms").isNull().alias("joiner"), F.lit(False).alias("leaver")))
    ).otherwise(F.array().cast("array<struct<m:date,joiner:boolean,leaver:boolean>>"))
    events = j.select(F.explode(F.concat(hist_events, score_event)).alias("_e"))
    counts = events.groupBy(F.col("_e.m").alias(PERIOD)).agg(
        F.count("*").alias("active"),
        F.count(F.when(F.col("_e.joiner"), 1)).alias("joiners"),
        F.count(F.when(F.col("_e.leaver"), 1)).alias("leavers"))
    grid = _month_grid(spark, HISTORY_START, SCORING_MONTH)
    return grid.join(counts, PERIOD, "left").select(
        PERIOD, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("active", "joiners", "leavers")])


CUSTOMER_FLOW_BY_MONTH_SQL = f"""
WITH {HISTORY_CTE}, {SCORING_CTE},
s AS (SELECT DISTINCT ncodpers FROM scoring_customers),
p AS (SELECT ncodpers, min(fecha_dato) AS f, max(fecha_dato) AS l FROM history GROUP BY ncodpers),
months AS (SELECT CAST(d AS DATE) AS fecha_dato FROM range(DATE '{HISTORY_START}', DATE '{HISTORY_END}' + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(d))
SELECT m.fecha_dato,
  CAST((SELECT count(*) FROM history h WHERE h.fecha_dato = m.fecha_dato) AS BIGINT) AS active,
  CAST((SELECT count(*) FROM p WHERE p.f = m.fecha_dato) AS BIGINT) AS joiners,
  CAST((SELECT count(*) FROM p WHERE p.l = m.fecha_dato AND p.ncodpers NOT IN (SELECT ncodpers FROM s)) AS BIGINT) AS leavers
FROM months m
UNION ALL
SELECT DATE '{SCORING_MONTH}', CAST(count(*) AS BIGINT),
  CAST(count(CASE WHEN ncodpers NOT IN (SELECT ncodpers FROM p) THEN 1 END) AS BIGINT), CAST(0 AS BIGINT)
FROM s
"""


def scoring_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scoring customer: complete history months, April and August rows, and a coverage status."""
    h = load_flag_history(spark, data_dir).withColumn("_c", complete_flags())
    per = h.groupBy(KEY).agg(
        F.count(F.when(F.col("_c"), 1)).cast("int").alias("_months"),
        F.max(F.when(F.col("_c") & (F.col(PERIOD) == F.lit(RECENT_ANCHOR)), True)).alias("_apr"),
        F.max(F.when(F.col("_c") & (F.col(PERIOD) == F.lit(EARLY_ANCHOR)), True)).alias("_aug"),
        F.lit(True).alias("_any"))
    s = load_scoring(spark, data_dir).select(KEY).join(per, KEY, "left")
    has_apr = F.coalesce("_apr", F.lit(False))
    has_aug = F.coalesce("_aug", F.lit(False))
    status = (F.when(F.col("_any").isNull(), "no_history").when(~has_apr, "no_april")
               .when(~has_aug, "no_august").otherwise("full"))
    return s.select(KEY, F.coalesce("_months", F.lit(0)).alias("history_months"), has_apr.alias("has_april"),
                    has_aug.alias("has_august"), status.alias("status"))


SCORING_COVERAGE_SQL = f"""
WITH {HISTORY_CTE}, {SCORING_CTE},
p AS (SELECT ncodpers,
        count(CASE WHEN {COMPLETE_CONDITION} THEN 1 END) AS months,
        bool_or({COMPLETE_CONDITION} AND fecha_dato = DATE '{RECENT_ANCHOR}') AS apr,
        bool_or({COMPLETE_CONDITION} AND fecha_dato = DATE '{EARLY_ANCHOR}') AS aug
      FROM history GROUP BY ncodpers)
SELECT s.ncodpers, CAST(coalesce(p.months, 0) AS INTEGER) AS history_months,
  coalesce(p.apr, false) AS has_april, coalesce(p.aug, false) AS has_august,
  CASE WHEN p.ncodpers IS NULL THEN 'no_history' WHEN NOT coalesce(p.apr, false) THEN 'no_april'
       WHEN NOT coalesce(p.aug, false) THEN 'no_august' ELSE 'full' END AS status
FROM (SELECT DISTINCT ncodpers FROM scoring_customers) s LEFT JOIN p ON p.ncodpers = s.ncodpers
"""


# ---------------------------------------------------------------- income

def province_income_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and province: rows, rows with a numeric income, and the exact median income."""
    h = load_history(spark, data_dir, ["cod_prov", "renta"]).where(F.col("cod_prov").isNotNull())
    h = h.select(PERIOD, "cod_prov", parse_number("renta").alias("_r"))
    med = exact_median(h, [PERIOD, "cod_prov"], "_r", out="renta_median", count_col="income_rows", rows_col="customers")
    return med.select(PERIOD, "cod_prov", "customers", "income_rows", "renta_median")


PROVINCE_INCOME_BY_MONTH_SQL = f"""
WITH {HISTORY_CTE}
SELECT fecha_dato, cod_prov, CAST(count(*) AS BIGINT) AS customers,
  CAST(count({number_sql('renta')}) AS BIGINT) AS income_rows,
  median({number_sql('renta')}) AS renta_median
FROM history WHERE cod_prov IS NOT NULL GROUP BY fecha_dato, cod_prov
"""


def approx_province_income_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per history province: exact count of numeric incomes and a sketch-based median, off by 0.1 % of the ranks at most."""
    h = load_history(spark, data_dir, ["cod_prov", "renta"]).where(F.col("cod_prov").isNotNull())
    return approx_median(h, ["cod_prov"], parse_number("renta"), out="renta_median_approx", count_col="income_rows")


def rolling_province_income(spark: SparkSession, data_dir: str, months: int = 12) -> DataFrame:
    """Per month and province: numeric incomes of the last ``months`` months and their median, within about 1 % of the ranks.

    It shows how a province's typical income moves without the jumps of single months.
    """
    h = load_history(spark, data_dir, ["cod_prov", "renta"]).where(F.col("cod_prov").isNotNull())
    return rolling_median(h, PERIOD, ["cod_prov"], parse_number("renta"), months, out="renta_median_approx", count_col="income_rows")


# ---------------------------------------------------------------- raw panel audits

def panel_key_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated panel keys: copies, distinct versions, first and last load, and whether the latest is ambiguous.

    Versions are told apart by a 64-bit fingerprint of the whole row.  Rows
    are shuffled once by customer; versions are counted per (key,
    fingerprint), each key's last load comes from a window over its few
    versions, and one more aggregation per key finishes, all with
    fixed-width buffers.
    """
    p = read_panel(spark, data_dir)
    fp = row_fingerprint(p, [c for c in p.columns if c not in (PERIOD, KEY)])
    keyed = clustered(p.select(PERIOD, KEY, LOADED_AT, fp.alias("_fp")), p, KEY)
    versions = keyed.groupBy(PERIOD, KEY, "_fp", LOADED_AT).agg(F.count("*").alias("_c"))
    last = F.max(LOADED_AT).over(Window.partitionBy(PERIOD, KEY))
    agg = versions.withColumn("_last", last).groupBy(PERIOD, KEY).agg(
        F.sum("_c").alias("copies"),
        F.count("*").alias("versions"),
        F.min(LOADED_AT).alias("first_loaded"),
        F.max(LOADED_AT).alias("last_loaded"),
        (F.count(F.when(F.col(LOADED_AT) == F.col("_last"), 1)) > 1).alias("conflict"),
    ).where(F.col("copies") > 1)
    return agg.select(PERIOD, KEY, F.col("copies").cast("long"), "versions", "first_loaded", "last_loaded", "conflict")


PANEL_KEY_VERSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM panel),
v AS (SELECT fecha_dato, ncodpers, count(*) AS versions, max(loaded_at) AS last_loaded FROM d GROUP BY ALL),
t AS (SELECT d.fecha_dato, d.ncodpers, count(*) AS at_last FROM d JOIN v USING (fecha_dato, ncodpers)
      WHERE d.loaded_at = v.last_loaded GROUP BY ALL),
c AS (SELECT fecha_dato, ncodpers, count(*) AS copies, min(loaded_at) AS first_loaded FROM panel GROUP BY ALL)
SELECT c.fecha_dato, c.ncodpers, CAST(c.copies AS BIGINT) AS copies, CAST(v.versions AS BIGINT) AS versions,
  c.first_loaded, v.last_loaded, t.at_last > 1 AS conflict
FROM c JOIN v USING (fecha_dato, ncodpers) JOIN t USING (fecha_dato, ncodpers)
WHERE c.copies > 1
"""


def scoring_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring customers occurring more than once, with how many distinct versions their copies hold."""
    s = read_scoring(spark, data_dir)
    fp = row_fingerprint(s, [c for c in s.columns if c != KEY])
    keyed = s.select(KEY, fp.alias("_fp")).repartition(KEY)
    versions = keyed.groupBy(KEY, "_fp").agg(F.count("*").alias("_c"))
    return (versions.groupBy(KEY)
                    .agg(F.sum("_c").cast("long").alias("copies"), F.count("*").alias("versions"))
                    .where(F.col("copies") > 1))


SCORING_DUPLICATE_KEYS_SQL = """
SELECT ncodpers, CAST(count(*) AS BIGINT) AS copies,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM scoring s2 WHERE s2.ncodpers = s.ncodpers)) AS BIGINT) AS versions
FROM scoring s GROUP BY ncodpers HAVING count(*) > 1
"""


def late_rows_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot month: raw rows, rows loaded on or after the next snapshot date, and the longest delay in days."""
    p = read_panel(spark, data_dir)
    nxt = F.add_months(F.col(PERIOD), 1).cast("timestamp_ntz")
    delay_us = F.expr(f"timestampdiff(MICROSECOND, CAST({PERIOD} AS TIMESTAMP_NTZ), {LOADED_AT})")
    return p.groupBy(PERIOD).agg(
        F.count("*").alias("rows"),
        F.count(F.when(F.col(LOADED_AT) >= nxt, 1)).alias("late_rows"),
        (F.max(delay_us) / F.lit(86_400_000_000.0)).alias("max_delay_days"),
    )


LATE_ROWS_BY_MONTH_SQL = """
SELECT fecha_dato, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(CASE WHEN loaded_at >= CAST(fecha_dato + INTERVAL 1 MONTH AS TIMESTAMP) THEN 1 END) AS BIGINT) AS late_rows,
  max(epoch_us(loaded_at) - epoch_us(CAST(fecha_dato AS TIMESTAMP))) / 86400000000.0 AS max_delay_days
FROM panel GROUP BY fecha_dato
"""


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """Per snapshot month: exact raw rows and a HyperLogLog estimate of distinct customers."""
    p = read_panel(spark, data_dir)
    return p.groupBy(PERIOD).agg(F.count("*").alias("rows"),
                                 F.approx_count_distinct(KEY, rsd).cast("double").alias("customers_approx"))


# ---------------------------------------------------------------- spells and drift

def product_holding_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unbroken run of months in which a customer held a product.

    A month without a complete row counts as not held.  Each product's months
    are one bitmask per customer, so the runs are found within the row.
    """
    masks = holding_masks(load_flag_history(spark, data_dir), HISTORY_START, HISTORY_END)
    months = len(month_range(HISTORY_START, HISTORY_END))
    by_product = masks.select(KEY, F.inline(F.array(*[F.struct(F.lit(p).alias("product"), F.col(p).alias("mask")) for p in PRODUCTS]))).where("mask != 0")
    # A run starts at a set bit after a clear one; the lowest clear bit from there on ends it.
    starts = by_product.select(KEY, "product", "mask", F.explode(F.expr(
        f"filter(sequence(0, {months - 1}), i -> getbit(mask, i) = 1 AND (i = 0 OR getbit(mask, greatest(i - 1, 0)) = 0))")).alias("start"))
    spells = starts.withColumn("rest", F.expr("~shiftright(mask, start)")).withColumn("months", F.expr("CAST(bit_count((rest & -rest) - 1) AS INT)"))
    first = F.add_months(F.lit(HISTORY_START), F.col("start"))
    last = F.add_months(F.lit(HISTORY_START), F.col("start") + F.col("months") - 1)
    return spells.select(KEY, "product", first.alias("first_month"), last.alias("last_month"), "months",
                         (first == F.lit(HISTORY_START)).alias("from_start"), (last == F.lit(HISTORY_END)).alias("still_held"))


PRODUCT_HOLDING_SPELLS_SQL = f"""
WITH {HISTORY_CTE},
products(i, product) AS (VALUES {products_values()}),
held AS (
  SELECT h.ncodpers, p.product, h.fecha_dato, year(h.fecha_dato) * 12 + month(h.fecha_dato) AS m
  FROM history h CROSS JOIN products p WHERE {COMPLETE_CONDITION} AND {flag_of(alias='h')} = 1
),
runs AS (SELECT *, m - row_number() OVER (PARTITION BY ncodpers, product ORDER BY m) AS run FROM held)
SELECT ncodpers, product, min(fecha_dato) AS first_month, max(fecha_dato) AS last_month, CAST(count(*) AS INTEGER) AS months,
  min(fecha_dato) = DATE '{HISTORY_START}' AS from_start, max(fecha_dato) = DATE '{HISTORY_END}' AS still_held
FROM runs GROUP BY ncodpers, product, run"""

DRIFT_COLUMNS = ["ind_empleado", "pais_residencia", "sexo", "ind_nuevo", "indrel", "tiprel_1mes", "indresi", "indext", "conyuemp",
                 "canal_entrada", "indfall", "cod_prov", "ind_actividad_cliente", "segmento"]
NUMERIC_DRIFT_COLUMNS = ["ind_nuevo", "indrel", "cod_prov", "ind_actividad_cliente"]


def scoring_attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each categorical value occurs among training and among scoring customers, nulls included."""
    history = load_history(spark, data_dir, [*DRIFT_COLUMNS, *PRODUCTS])
    training = history.where((F.col(PERIOD) == F.lit(RECENT_ANCHOR)) & complete_flags())
    groups = (training.select(F.lit(1).alias("training"), F.lit(0).alias("scoring"), *DRIFT_COLUMNS)
              .unionByName(load_scoring(spark, data_dir).select(F.lit(0).alias("training"), F.lit(1).alias("scoring"), *DRIFT_COLUMNS)))
    values = groups.select("training", "scoring", F.inline(F.array(*[
        F.struct(F.lit(c).alias("source_column"), (number_text(c) if c in NUMERIC_DRIFT_COLUMNS else F.col(c)).alias("value")) for c in DRIFT_COLUMNS])))
    counts = values.groupBy("source_column", "value").agg(F.sum("training").alias("training_customers"), F.sum("scoring").alias("scoring_customers"))
    column = Window.partitionBy("source_column")
    return counts.select("*", *[F.try_divide(F.col(f"{g}_customers"), F.sum(f"{g}_customers").over(column)).alias(f"{g}_share") for g in ("training", "scoring")])


_DRIFT_VALUES = " UNION ALL ".join(
    f"SELECT training, scoring, '{c}' AS source_column, "
    + (f"regexp_replace(CAST({c} AS VARCHAR), '\\.0$', '')" if c in NUMERIC_DRIFT_COLUMNS else c) + " AS value FROM customers"
    for c in DRIFT_COLUMNS)

SCORING_ATTRIBUTE_DRIFT_SQL = f"""
WITH {HISTORY_CTE}, {SCORING_CTE},
customers AS (
  SELECT 1 AS training, 0 AS scoring, {", ".join(DRIFT_COLUMNS)} FROM history WHERE fecha_dato = DATE '{RECENT_ANCHOR}' AND {COMPLETE_CONDITION}
  UNION ALL SELECT 0, 1, {", ".join(DRIFT_COLUMNS)} FROM scoring_customers
),
attribute_values AS ({_DRIFT_VALUES})
SELECT source_column, value, CAST(sum(training) AS BIGINT) AS training_customers, CAST(sum(scoring) AS BIGINT) AS scoring_customers,
  sum(training) / (SELECT sum(training) FROM customers) AS training_share, sum(scoring) / (SELECT sum(scoring) FROM customers) AS scoring_share
FROM attribute_values GROUP BY source_column, value"""
