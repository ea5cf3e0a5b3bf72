"""Cleaning recipe for the history and the scoring set.

The recipe, column by column:

* ``indresi`` 1 if exactly ``S``; ``indfall`` and ``indext`` 0 if null or ``N``.
* ``renta`` read as a number.  History: a missing income takes the scoring
  set's median for the row's province, then the median of that partly
  filled column; both tables are then divided by 1,500,000 (not clipped).
  The scoring set is not filled here.
* ``age`` read as a number; under 18 takes the mean of ages 18-30, over 100
  the mean of (repaired) ages 30-100, nulls the overall mean; truncated.
  Each table uses its own statistics.
* ``indrel_1mes`` read as a number, nulls take the table's own mode.
* ``fecha_alta`` becomes the join year; nulls take the table's own median
  year rounded half to even.
* ``antiguedad`` trimmed, ``NA``/null/junk/<=0 give 0.
* ``conyuemp`` -> ``N``; ``segmento``, ``sexo``, ``tiprel_1mes`` ->
  ``Unknown``; ``ind_actividad_cliente`` -> -1; ``indrel`` -> 1;
  ``ind_empleado``, ``ind_nuevo`` -> the history's mode; these eight are
  then label-encoded with a vocabulary fitted on the history.
* ``canal_entrada`` and ``pais_residencia`` (null -> ``ES``) are encoded
  with the caller's dictionaries; a null channel gets code 6.
* ``cod_prov`` null -> -1, integer.  ``nomprov``, ``ult_fec_cli_1t`` and
  ``tipodom`` are dropped.
* History rows with any null product flag are dropped after all
  statistics have been taken from every row.

Fitting is a handful of aggregations whose small results (medians, means,
modes) are collected, the way a Spark ML estimator returns a model.
Vocabularies and dictionaries stay tables, joined to the rows they encode.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.functions.scoring import scale_fixed
from holdwise.functions.text import (
    extract_year,
    flag_differs,
    flag_equals,
    is_na_text,
    number_text,
    parse_nonnegative,
    parse_number,
)
from holdwise.operators.encode import encode_column, fit_vocabulary
from holdwise.operators.history import complete_flags, distinct_rows_by_key, latest_versions
from holdwise.operators.stats import column_mode, exact_median, overall_median
from holdwise.plans.common import load_history, load_scoring
from holdwise.plans.sql_common import HISTORY_CTE, SCORING_CTE, number_sql
from holdwise.schema import KEY, PERIOD, PRODUCTS
from holdwise.sources.tables import (
    materialize,
    read_channel_codes,
    read_country_codes,
    read_panel,
    read_scoring,
    written,
)

INCOME_RANGE = (0.0, 1_500_000.0)
YOUNG_BAND = (18.0, 30.0)
ADULT_BAND = (30.0, 100.0)
AGE_LIMITS = (18.0, 100.0)
CHANNEL_NULL_CODE = 6
DEFAULT_COUNTRY = "ES"

# Constants that fill the categorical columns' nulls before encoding.
FILL_DEFAULTS = {
    "conyuemp": "N",
    "segmento": "Unknown",
    "sexo": "Unknown",
    "tiprel_1mes": "Unknown",
    "ind_actividad_cliente": -1.0,
    "indrel": 1.0,
    "pais_residencia": DEFAULT_COUNTRY,
    "cod_prov": -1.0,
}

# The eight label-encoded columns; the numeric ones sort numerically.
VOCAB_COLUMNS = ["conyuemp", "segmento", "ind_actividad_cliente", "ind_empleado", "ind_nuevo", "sexo", "indrel", "tiprel_1mes"]
NUMERIC_VOCAB = ["ind_actividad_cliente", "ind_nuevo", "indrel"]
# What has few values: these and the customer type.
CATEGORIES = [*VOCAB_COLUMNS, "indrel_1mes"]
MODE_COLUMNS = ["ind_empleado", "ind_nuevo"]

CLEAN_ATTRIBUTES = [
    "ind_empleado", "pais_residencia", "sexo", "age", "fecha_alta", "ind_nuevo", "antiguedad",
    "indrel", "indrel_1mes", "tiprel_1mes", "indresi", "indext", "conyuemp", "canal_entrada",
    "indfall", "cod_prov", "ind_actividad_cliente", "renta", "segmento",
]


# ---------------------------------------------------------------- age repair

@dataclass
class AgeRepair:
    """Donor means of the age repair: under-18, over-100 and null replacements."""

    young: float | None
    adult: float | None
    fill: float | None


def age_band_sums(df: DataFrame, age: Column) -> DataFrame:
    """One pass of band sums and counts from which :func:`age_repair_from_sums` derives every step."""
    a = age.cast("double")
    lo, hi = AGE_LIMITS
    parts = {
        "young": a.between(*YOUNG_BAND),
        "adult": a.between(*ADULT_BAND),
        "mid": a.between(lo, hi),
        "low": a < lo,
        "high": a > hi,
    }
    aggs = []
    for name, cond in parts.items():
        aggs += [F.sum(F.when(cond, a)).alias(f"{name}_sum"), F.count(F.when(cond, a)).alias(f"{name}_n")]
    return df.agg(*aggs)


def age_repair_from_sums(r) -> AgeRepair:
    """Step means of the sequential repair, derived from one row of band sums.

    Step 1 replaces ages under 18 by the young-band mean; step 2 replaces ages
    over 100 by the adult-band mean *of the step-1 values* (a young mean of
    exactly 30 joins that band); step 3 fills nulls with the mean of all
    step-2 values.
    """
    young = r["young_sum"] / r["young_n"] if r["young_n"] else None
    extra = r["low_n"] if (young is not None and ADULT_BAND[0] <= young <= ADULT_BAND[1]) else 0
    adult_n = r["adult_n"] + extra
    adult = ((r["adult_sum"] or 0.0) + extra * (young or 0.0)) / adult_n if adult_n else None
    total = r["mid_sum"] or 0.0
    n = r["mid_n"]
    if young is not None:
        total += r["low_n"] * young
        n += r["low_n"]
    if adult is not None:
        total += r["high_n"] * adult
        n += r["high_n"]
    return AgeRepair(young, adult, total / n if n else None)


def repaired_age(age: Column, rep: AgeRepair) -> Column:
    """Apply the three repair steps and truncate toward zero."""
    a = age.cast("double")
    lo, hi = AGE_LIMITS
    young = F.lit(rep.young).cast("double")
    adult = F.lit(rep.adult).cast("double")
    step1 = F.when(a < lo, young).otherwise(a)
    step2 = F.when(step1 > hi, adult).otherwise(step1)
    step3 = F.coalesce(step2, F.lit(rep.fill).cast("double"))
    return step3.cast("int")


def fit_age_repair(df: DataFrame, age: Column) -> AgeRepair:
    return age_repair_from_sums(age_band_sums(df, age).collect()[0])


# ---------------------------------------------------------------- fitted model

@dataclass
class CleaningModel:
    """Statistics fitted on the history and the scoring set, applied to each table in one pass."""

    province_medians: DataFrame | None = None
    income_fallback: float | None = None
    history_age: AgeRepair | None = None
    scoring_age: AgeRepair | None = None
    history_customer_type: float | None = None
    scoring_customer_type: float | None = None
    history_join_year: float | None = None
    scoring_join_year: float | None = None
    modes: dict = field(default_factory=dict)
    vocabulary: DataFrame | None = None
    unseen_codes: dict = field(default_factory=dict)
    channels: DataFrame | None = None
    countries: DataFrame | None = None

    # ------------------------------------------------------------ pieces
    def fill_income(self, history: DataFrame) -> DataFrame:
        """``history`` with column ``income``: its own, its province's median or the median of all, as far as known."""
        rows = province_income(history, self.province_medians)
        return rows.withColumn("income", F.coalesce("income", F.lit(self.income_fallback).cast("double")))

    def _common(self, which: str) -> dict[str, Column]:
        age = self.history_age if which == "history" else self.scoring_age
        ctype = self.history_customer_type if which == "history" else self.scoring_customer_type
        year = self.history_join_year if which == "history" else self.scoring_join_year
        enc = category_texts(self.modes)
        return {
            "ind_empleado": enc["ind_empleado"],
            "pais_residencia": F.coalesce(F.col("pais_residencia"), F.lit(DEFAULT_COUNTRY)),
            "sexo": enc["sexo"],
            "age": repaired_age(F.col("_age"), age),
            "fecha_alta": F.coalesce(extract_year("fecha_alta").cast("double"), F.lit(year).cast("double")),
            "ind_nuevo": enc["ind_nuevo"],
            "antiguedad": parse_nonnegative("antiguedad"),
            "indrel": enc["indrel"],
            "indrel_1mes": F.coalesce(parse_number("indrel_1mes"), F.lit(ctype).cast("double")),
            "tiprel_1mes": enc["tiprel_1mes"],
            "indresi": flag_equals("indresi", "S"),
            "indext": flag_differs("indext", "N").cast("double"),
            "conyuemp": enc["conyuemp"],
            "canal_entrada": F.col("canal_entrada"),
            "indfall": flag_differs("indfall", "N"),
            "cod_prov": F.coalesce(F.col("cod_prov"), F.lit(-1.0)).cast("int"),
            "ind_actividad_cliente": enc["ind_actividad_cliente"],
            "segmento": enc["segmento"],
        }

    def _channel_country_encoded(self, rows: DataFrame) -> DataFrame:
        rows = encode_column(rows, "pais_residencia", country_lookup(self.countries), "country dictionary")
        rows = encode_column(rows, "canal_entrada", channel_lookup(self.channels), "channel dictionary", null_code=CHANNEL_NULL_CODE)
        return rows.withColumn("canal_entrada", F.col("canal_entrada").cast("short"))

    def _category_codes(self, rows: DataFrame, exprs: dict[str, Column]) -> DataFrame:
        """Each combination of categories in ``rows``, as ``_categories``, with its ``_codes``.

        A long table takes its codes from here in one join.  With a join for each
        column, the code that Spark generates for a row outgrows what Java compiles.
        """
        found = rows.select(*CATEGORIES).distinct()
        texts = found.select(F.struct(*CATEGORIES).alias("_categories"), *[exprs[c].alias(c) for c in CATEGORIES])
        coded = encode_categories(texts, self.vocabulary, self.unseen_codes)
        return written(coded.select("_categories", F.struct(*CATEGORIES).alias("_codes")), "category_codes")

    def transform_history(self, history: DataFrame, products=PRODUCTS) -> DataFrame:
        """Cleaned history rows; rows with a null product flag are dropped."""
        complete = history.where(complete_flags(products))
        exprs = self._common("history")
        codes = self._category_codes(complete, exprs)
        exprs |= {c: F.col("_codes")[c] for c in CATEGORIES}
        exprs["renta"] = scale_fixed("income", *INCOME_RANGE)
        cols = [F.col(PERIOD), F.col(KEY)] + [exprs[c].alias(c) for c in CLEAN_ATTRIBUTES]
        cols += [F.col(p).cast("int").alias(p) for p in products]
        rows = self.fill_income(complete).join(codes, F.struct(*CATEGORIES) == F.col("_categories"), "left")
        return self._channel_country_encoded(rows.withColumn("_age", parse_number("age")).select(*cols))

    def transform_scoring(self, scoring: DataFrame) -> DataFrame:
        """Cleaned scoring customers; income is scaled but not filled."""
        exprs = self._common("scoring")
        exprs["renta"] = scale_fixed(parse_number("renta"), *INCOME_RANGE)
        rows = scoring.withColumn("_age", parse_number("age")).select(F.col(KEY), *[exprs[c].alias(c) for c in CLEAN_ATTRIBUTES])
        return self._channel_country_encoded(encode_categories(rows, self.vocabulary, self.unseen_codes))


def province_income(rows: DataFrame, medians: DataFrame) -> DataFrame:
    """``rows`` with column ``income``: the number in ``renta``, or else the province's median; null if there is neither."""
    donors = medians.select(F.col("cod_prov").alias("_province"), F.col("renta_median").alias("_median"))
    return (rows.join(donors, F.col("cod_prov") == F.col("_province"), "left")
            .withColumn("income", F.coalesce(parse_number("renta"), "_median")).drop("_province", "_median"))


def filled_categories(modes: dict) -> dict[str, Column]:
    """The eight categorical columns with their nulls filled, ready to encode."""
    out = {}
    for c in VOCAB_COLUMNS:
        if c in MODE_COLUMNS:
            fill = modes.get(c)
            out[c] = F.coalesce(F.col(c), F.lit(fill).cast("double" if c in NUMERIC_VOCAB else "string"))
        else:
            fill = FILL_DEFAULTS[c]
            out[c] = F.coalesce(F.col(c), F.lit(fill))
    return out


def category_texts(modes: dict) -> dict[str, Column]:
    """The filled categorical columns as the texts that the vocabulary lists."""
    return {c: number_text(v) if c in NUMERIC_VOCAB else v.cast("string") for c, v in filled_categories(modes).items()}


def encode_categories(rows: DataFrame, vocabulary: DataFrame, unseen_codes: dict | None = None) -> DataFrame:
    """Replace the eight categorical texts by their vocabulary codes; see :func:`encode_column` for unseen values."""
    for c in VOCAB_COLUMNS:
        rows = encode_column(rows, c, vocabulary.where(F.col("source_column") == c), f"label encoding {c}",
                             unseen_code=(unseen_codes or {}).get(c))
    return rows


def channel_lookup(channel_codes: DataFrame) -> DataFrame:
    return channel_codes.select(F.col("canal_entrada").alias("value"), "code")


def country_lookup(country_codes: DataFrame) -> DataFrame:
    return country_codes.select(F.col("pais_residencia").alias("value"), "code")


def scoring_province_medians(scoring: DataFrame) -> DataFrame:
    """Per non-null scoring province: customers and exact median income (null if none)."""
    rows = scoring.where(F.col("cod_prov").isNotNull())
    med = exact_median(rows, ["cod_prov"], parse_number("renta"), out="renta_median", rows_col="customers")
    return med.select("cod_prov", "customers", "renta_median")


def fit_modes(history: DataFrame, weight: str | None = None) -> dict:
    """History modes of the employee status and new-customer flag."""
    out = {}
    for c in MODE_COLUMNS:
        r = column_mode(history, F.col(c), weight=weight).collect()
        out[c] = r[0][0] if r else None
    return out


def _first_value(df: DataFrame):
    r = df.collect()
    return r[0][0] if r else None


def fit_cleaning(history: DataFrame, scoring: DataFrame, channel_codes: DataFrame, country_codes: DataFrame,
                 on_unseen: str = "error", parallelism: int = 8, clean: str = "both") -> CleaningModel:
    """Fit the statistics of the recipe; ``history`` and ``scoring`` should be written tables.

    The statistics are independent small jobs (only the income fallback
    waits for the province medians), so they are submitted together from a
    thread pool and run side by side on the cluster.  The history's
    categories are counted once, in combination; modes and vocabularies
    follow from those counts.

    ``clean`` names the table to be cleaned (``"history"``, ``"scoring"`` or
    ``"both"``); what the other one alone needs is not fitted.  ``on_unseen``
    decides what encoding does with a value the vocabulary lacks: ``"error"``
    stops the job, ``"extend"`` gives it one extra code past the vocabulary.
    """
    m = CleaningModel(channels=channel_codes, countries=country_codes)

    def income():
        m.province_medians = written(scoring_province_medians(scoring), "province_medians")
        m.income_fallback = _first_value(overall_median(province_income(history, m.province_medians), "income"))

    def year(df: DataFrame):
        med = _first_value(overall_median(df.select(extract_year("fecha_alta").alias("_y")), "_y"))
        return float(round(med)) if med is not None else None

    def categories():
        counted = written(history.groupBy(*VOCAB_COLUMNS, parse_number("indrel_1mes").alias("customer_type"))
                          .agg(F.count("*").alias("rows")), "category_counts")
        m.modes = fit_modes(counted, weight="rows")
        m.history_customer_type = _first_value(column_mode(counted, "customer_type", weight="rows"))
        m.vocabulary = written(fit_vocabulary(counted, filled_categories(m.modes), numeric=NUMERIC_VOCAB), "vocabulary")
        if on_unseen == "extend":
            sizes = m.vocabulary.groupBy("source_column").count().collect()
            m.unseen_codes = dict.fromkeys(VOCAB_COLUMNS, 0) | {r["source_column"]: r["count"] for r in sizes}

    tasks = {"categories": categories}
    if clean != "scoring":
        tasks |= {
            "income": income,
            "history_age": lambda: fit_age_repair(history, parse_number("age")),
            "history_join_year": lambda: year(history),
        }
    if clean != "history":
        tasks |= {
            "scoring_age": lambda: fit_age_repair(scoring, parse_number("age")),
            "scoring_customer_type": lambda: _first_value(column_mode(scoring, parse_number("indrel_1mes"))),
            "scoring_join_year": lambda: year(scoring),
        }
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        results = {name: f.result() for name, f in futures.items()}
    for name, value in results.items():
        if name not in ("income", "categories"):
            setattr(m, name, value)
    return m


def prepared_inputs(spark: SparkSession, data_dir: str, on_unseen: str = "extend", clean: str = "both", fit_until: _dt.date | None = None,
                    donors: str = "scoring", panel: DataFrame | None = None,
                    scoring: DataFrame | None = None) -> tuple[DataFrame, DataFrame, CleaningModel]:
    """The written history and scoring customers with the fitted cleaning model.

    ``panel`` and ``scoring`` stand in for the tables of ``data_dir``.
    History statistics come from months up to ``fit_until`` (default: all).
    ``donors`` names the rows from which the scoring set's statistics come:
    ``"scoring"``, ``"month"`` (the history of month ``fit_until``, for a
    backtest) or ``"history"`` (all of it).
    Feature pipelines encode scoring values the history never saw with one
    extra code, so one stray category does not stop the whole scoring run;
    :func:`label_encoded_attributes` and :func:`vocabulary_unseen_values`
    expose the strict check.
    """
    history = written(latest_versions(read_panel(spark, data_dir) if panel is None else panel), "history")
    scoring = written(distinct_rows_by_key(read_scoring(spark, data_dir) if scoring is None else scoring), "scoring")
    known = history.where(F.col(PERIOD) <= F.lit(fit_until)) if fit_until else history
    statistics = {"scoring": lambda: scoring, "month": lambda: known.where(F.col(PERIOD) == F.lit(fit_until)), "history": lambda: known}[donors]()
    model = fit_cleaning(known, statistics, read_channel_codes(spark, data_dir), read_country_codes(spark, data_dir),
                         on_unseen=on_unseen, clean=clean)
    return history, scoring, model


# ---------------------------------------------------------------- jobs: pipelines

def clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history cleaned by the recipe, rows with null product flags dropped."""
    history, _, model = prepared_inputs(spark, data_dir, clean="history")
    return model.transform_history(history)


def clean_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring customers cleaned by the recipe, with history-fitted vocabularies."""
    _, scoring, model = prepared_inputs(spark, data_dir, clean="scoring")
    return model.transform_scoring(scoring)


# ---------------------------------------------------------------- jobs: row-wise steps

def residence_and_status_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 flags of residence (``S``), deceased and foreign-born (not null and not ``N``)."""
    h = load_history(spark, data_dir, ["indresi", "indfall", "indext"])
    return h.select(PERIOD, KEY, flag_equals("indresi", "S").alias("indresi"),
                    flag_differs("indfall", "N").alias("indfall"),
                    flag_differs("indext", "N").cast("double").alias("indext"))


def numeric_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age, income and customer type read as numbers; non-numbers become null."""
    h = load_history(spark, data_dir, ["age", "renta", "indrel_1mes"])
    return h.select(PERIOD, KEY, parse_number("age").alias("age_num"), parse_number("renta").alias("renta_num"),
                    parse_number("indrel_1mes").alias("indrel_1mes_num"))


def income_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income on the fixed 0-1,500,000 range, neither filled nor clipped."""
    h = load_history(spark, data_dir, ["renta"])
    return h.select(PERIOD, KEY, scale_fixed(parse_number("renta"), *INCOME_RANGE).alias("renta_scaled"))


def join_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join year from the first four characters of the join date."""
    h = load_history(spark, data_dir, ["fecha_alta"])
    return h.select(PERIOD, KEY, extract_year("fecha_alta").alias("join_year"))


def tenure_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenure in whole months, never null or negative."""
    h = load_history(spark, data_dir, ["antiguedad"])
    return h.select(PERIOD, KEY, parse_nonnegative("antiguedad").alias("tenure"))


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring attributes with nulls replaced by the recipe's constants; cod_prov as an integer."""
    s = load_scoring(spark, data_dir)
    cols = [F.coalesce(F.col(c), F.lit(v)).alias(c) for c, v in FILL_DEFAULTS.items() if c != "cod_prov"]
    return s.select(KEY, *cols, F.coalesce(F.col("cod_prov"), F.lit(-1.0)).cast("int").alias("cod_prov"))


# ---------------------------------------------------------------- jobs: statistics

def province_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null provinces of the scoring customers."""
    return load_scoring(spark, data_dir).where(F.col("cod_prov").isNotNull()).select("cod_prov").distinct()


def province_income_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scoring province: customers and exact median income, the donor for history incomes."""
    return scoring_province_medians(load_scoring(spark, data_dir))


def attribute_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring-set age statistics: median, mean, extremes and the two donor-band means."""
    s = load_scoring(spark, data_dir).select(parse_number("age").alias("_a"))
    simple = s.agg(
        F.avg("_a").alias("age_mean"), F.min("_a").alias("age_min"), F.max("_a").alias("age_max"),
        F.avg(F.when(F.col("_a").between(*YOUNG_BAND), F.col("_a"))).alias("young_band_mean"),
        F.avg(F.when(F.col("_a").between(*ADULT_BAND), F.col("_a"))).alias("adult_band_mean"),
    )
    med = _first_value(overall_median(s, "_a"))
    return simple.select(F.lit(med).cast("double").alias("age_median"), "age_mean", "age_min", "age_max",
                         "young_band_mean", "adult_band_mean")


def attribute_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """History modes of employee status, new-customer flag and numeric customer type."""
    h = load_history(spark, data_dir, ["ind_empleado", "ind_nuevo", "indrel_1mes"])
    parts = [
        column_mode(h, F.col("ind_empleado")).select(F.lit("ind_empleado").alias("source_column"), F.col("mode")),
        column_mode(h, F.col("ind_nuevo")).select(F.lit("ind_nuevo").alias("source_column"), number_text("mode").alias("mode")),
        column_mode(h, parse_number("indrel_1mes")).select(F.lit("indrel_1mes").alias("source_column"),
                                                             number_text("mode").alias("mode")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def income_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """History incomes filled from scoring province medians, then the overall median; scaled."""
    h = materialize(load_history(spark, data_dir, ["renta", "cod_prov"]))
    m = CleaningModel(province_medians=written(scoring_province_medians(load_scoring(spark, data_dir)), "province_medians"))
    m.income_fallback = _first_value(overall_median(province_income(h, m.province_medians), "income"))
    return m.fill_income(h).select(PERIOD, KEY, F.col("income").alias("renta_filled"), scale_fixed("income", *INCOME_RANGE).alias("renta_scaled"))


def join_year_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring join years, nulls filled with the scoring set's median year rounded half to even."""
    s = materialize(load_scoring(spark, data_dir).select(KEY, "fecha_alta"))
    med = _first_value(overall_median(s.select(extract_year("fecha_alta").alias("_y")), "_y"))
    fill = F.bround(F.lit(med).cast("double"), 0)
    return s.select(KEY, F.coalesce(extract_year("fecha_alta").cast("double"), fill).alias("join_year"))


def age_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring ages repaired and filled with the scoring set's own statistics, truncated."""
    s = materialize(load_scoring(spark, data_dir).select(KEY, "age"))
    rep = fit_age_repair(s, parse_number("age"))
    return s.select(KEY, repaired_age(parse_number("age"), rep).alias("age"))


def age_observed_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned scoring ages scaled by ``round((age - min) / max)``, halves to even."""
    ages = materialize(age_imputed(spark, data_dir))
    lo, hi = ages.agg(F.min("age"), F.max("age")).collect()[0]
    scaled = F.bround((F.col("age") - F.lit(lo)) / F.lit(hi), 0).cast("int")
    return ages.select(KEY, "age", scaled.alias("age_scaled"))


def indrel_1mes_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring customer type as a number, nulls filled with its own mode."""
    s = materialize(load_scoring(spark, data_dir).select(KEY, "indrel_1mes"))
    mode = _first_value(column_mode(s, parse_number("indrel_1mes")))
    return s.select(KEY, F.coalesce(parse_number("indrel_1mes"), F.lit(mode).cast("double")).alias("indrel_1mes"))


# ---------------------------------------------------------------- jobs: encoding

def _history_vocabulary(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict]:
    h = materialize(load_history(spark, data_dir, VOCAB_COLUMNS))
    modes = fit_modes(h)
    return fit_vocabulary(h, filled_categories(modes), numeric=NUMERIC_VOCAB), modes


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct values of the eight categorical columns, numbered from 0."""
    vocab, _ = _history_vocabulary(spark, data_dir)
    return vocab


def label_encoded_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring categorical columns encoded with the history vocabulary; unseen values fail."""
    vocab, modes = _history_vocabulary(spark, data_dir)
    texts = category_texts(modes)
    rows = load_scoring(spark, data_dir).select(KEY, *[texts[c].alias(c) for c in VOCAB_COLUMNS])
    return encode_categories(rows, written(vocab, "vocabulary"))


def vocabulary_unseen_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring categorical values (filled as for encoding) missing from the history vocabulary."""
    vocab, modes = _history_vocabulary(spark, data_dir)
    filled = filled_categories(modes)
    s = load_scoring(spark, data_dir)
    vals = s.select(KEY, F.inline(F.array(*[
        F.struct(F.lit(c).alias("source_column"),
                 (number_text(filled[c]) if c in NUMERIC_VOCAB else filled[c].cast("string")).alias("value"))
        for c in VOCAB_COLUMNS
    ])))
    unseen = vals.join(vocab.select("source_column", "value"), ["source_column", "value"], "left_anti")
    # Scoring customers are already one row each, so a row count is a customer count.
    return unseen.groupBy("source_column", "value").agg(F.count("*").alias("customers"))


def channel_country_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring entry channel and country encoded with the fixed dictionaries; unknown values fail."""
    rows = load_scoring(spark, data_dir).select(KEY, "canal_entrada", F.coalesce(F.col("pais_residencia"), F.lit(DEFAULT_COUNTRY)).alias("pais_residencia"))
    rows = encode_column(rows, "canal_entrada", channel_lookup(read_channel_codes(spark, data_dir)), "channel dictionary", null_code=CHANNEL_NULL_CODE)
    rows = encode_column(rows, "pais_residencia", country_lookup(read_country_codes(spark, data_dir)), "country dictionary")
    return rows.select(KEY, F.col("canal_entrada").cast("short").alias("canal_code"), F.col("pais_residencia").alias("pais_code"))


def dictionary_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel and country values of the raw panel and scoring set that have no dictionary entry.

    Each table is read once: both coded columns are unpivoted into
    (column, value) pairs, counted, and anti-joined with the two
    dictionaries tagged by column.
    """
    dicts = (read_channel_codes(spark, data_dir)
             .select(F.lit("canal_entrada").alias("source_column"), F.col("canal_entrada").alias("value"))
             .unionByName(read_country_codes(spark, data_dir)
                          .select(F.lit("pais_residencia").alias("source_column"), F.col("pais_residencia").alias("value"))))
    out = None
    for name, df in (("panel", read_panel(spark, data_dir)), ("scoring", read_scoring(spark, data_dir))):
        pairs = df.select(F.inline(F.array(
            F.struct(F.lit("canal_entrada").alias("source_column"), F.col("canal_entrada").alias("value")),
            F.struct(F.lit("pais_residencia").alias("source_column"), F.col("pais_residencia").alias("value")),
        ))).where(F.col("value").isNotNull())
        counts = pairs.groupBy("source_column", "value").agg(F.count("*").alias("rows"))
        miss = counts.join(dicts, ["source_column", "value"], "left_anti").select(
            F.lit(name).alias("source_table"), "source_column", "value", "rows")
        out = miss if out is None else out.unionByName(miss)
    return out


def province_donor_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """History provinces with unparseable incomes, and whether the scoring set gives them a median."""
    h = load_history(spark, data_dir, ["renta", "cod_prov"])
    gaps = (h.where(F.col("cod_prov").isNotNull() & parse_number("renta").isNull())
              .groupBy("cod_prov").agg(F.count("*").alias("rows_to_fill")))
    donors = scoring_province_medians(load_scoring(spark, data_dir)).where(F.col("renta_median").isNotNull())
    return (gaps.join(donors.select("cod_prov", F.lit(True).alias("_d")), "cod_prov", "left")
                .select("cod_prov", "rows_to_fill", F.coalesce("_d", F.lit(False)).alias("has_donor")))


def raw_attribute_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per number-like text column: rows, nulls, NA placeholders, non-numbers and out-of-range values."""
    cols = {"age": AGE_LIMITS, "antiguedad": (0.0, None), "renta": INCOME_RANGE, "indrel_1mes": (None, None)}
    h = load_history(spark, data_dir, list(cols))
    parts = []
    for c, (lo, hi) in cols.items():
        num = parse_number(c)
        out = F.lit(False)
        if lo is not None:
            out = out | (num < lo)
        if hi is not None:
            out = out | (num > hi)
        parts.append(F.struct(
            F.lit(c).alias("source_column"),
            F.col(c).isNull().cast("int").alias("nulls"),
            F.coalesce(is_na_text(c), F.lit(False)).cast("int").alias("na_text"),
            (F.col(c).isNotNull() & ~is_na_text(c) & num.isNull()).cast("int").alias("non_numeric"),
            F.coalesce(out, F.lit(False)).cast("int").alias("out_of_range"),
        ))
    longf = h.select(F.inline(F.array(*parts)))
    return longf.groupBy("source_column").agg(
        F.count("*").alias("rows"),
        *[F.sum(x).cast("long").alias(x) for x in ("nulls", "na_text", "non_numeric", "out_of_range")],
    )



# ---------------------------------------------------------------- SQL statements of the results

def _num(col: str) -> str:
    return number_sql(col)


def _text_of_number(expr: str) -> str:
    return f"regexp_replace(CAST(CAST({expr} AS DOUBLE) AS VARCHAR), '\\.0$', '')"


_YEAR = "CASE WHEN regexp_matches(substr(fecha_alta, 1, 4), '^[0-9]{4}$') THEN CAST(substr(fecha_alta, 1, 4) AS INTEGER) END"

RESIDENCE_AND_STATUS_FLAGS_SQL = f"""
WITH {HISTORY_CTE}
SELECT fecha_dato, ncodpers,
  CASE WHEN indresi = 'S' THEN 1 ELSE 0 END AS indresi,
  CASE WHEN indfall IS NULL OR indfall = 'N' THEN 0 ELSE 1 END AS indfall,
  CAST(CASE WHEN indext IS NULL OR indext = 'N' THEN 0 ELSE 1 END AS DOUBLE) AS indext
FROM history"""

NUMERIC_ATTRIBUTES_SQL = f"""
WITH {HISTORY_CTE}
SELECT fecha_dato, ncodpers, {_num('age')} AS age_num, {_num('renta')} AS renta_num, {_num('indrel_1mes')} AS indrel_1mes_num
FROM history"""

INCOME_SCALED_SQL = f"""
WITH {HISTORY_CTE}
SELECT fecha_dato, ncodpers, ({_num('renta')} - 0.0) / 1500000.0 AS renta_scaled FROM history"""

JOIN_YEAR_SQL = f"WITH {HISTORY_CTE} SELECT fecha_dato, ncodpers, {_YEAR} AS join_year FROM history"

TENURE_MONTHS_SQL = f"""
WITH {HISTORY_CTE}
SELECT fecha_dato, ncodpers,
  CAST(greatest(coalesce(CASE WHEN regexp_matches(antiguedad, '^\\s*[+-]?[0-9]+\\s*$')
                              THEN TRY_CAST(trim(antiguedad) AS INTEGER) END, 0), 0) AS INTEGER) AS tenure
FROM history"""

FILL_DEFAULTS_SQL = f"""
WITH {SCORING_CTE}
SELECT ncodpers, coalesce(conyuemp, 'N') AS conyuemp, coalesce(segmento, 'Unknown') AS segmento,
  coalesce(sexo, 'Unknown') AS sexo, coalesce(tiprel_1mes, 'Unknown') AS tiprel_1mes,
  coalesce(ind_actividad_cliente, -1.0) AS ind_actividad_cliente, coalesce(indrel, 1.0) AS indrel,
  coalesce(pais_residencia, 'ES') AS pais_residencia, CAST(trunc(coalesce(cod_prov, -1.0)) AS INTEGER) AS cod_prov
FROM scoring_customers"""

PROVINCE_LIST_SQL = f"WITH {SCORING_CTE} SELECT DISTINCT cod_prov FROM scoring_customers WHERE cod_prov IS NOT NULL"

_PROVINCE_MEDIANS = f"""
prov AS (SELECT cod_prov, CAST(count(*) AS BIGINT) AS customers, median({_num('renta')}) AS renta_median
         FROM scoring_customers WHERE cod_prov IS NOT NULL GROUP BY cod_prov)"""

PROVINCE_INCOME_MEDIAN_SQL = f"WITH {SCORING_CTE}, {_PROVINCE_MEDIANS} SELECT * FROM prov"

ATTRIBUTE_STATS_SQL = f"""
WITH {SCORING_CTE}, a AS (SELECT {_num('age')} AS v FROM scoring_customers)
SELECT median(v) AS age_median, avg(v) AS age_mean, min(v) AS age_min, max(v) AS age_max,
  avg(CASE WHEN v BETWEEN 18 AND 30 THEN v END) AS young_band_mean,
  avg(CASE WHEN v BETWEEN 30 AND 100 THEN v END) AS adult_band_mean
FROM a"""


def _mode_sql(expr: str, source: str) -> str:
    return f"(SELECT v FROM (SELECT {expr} AS v, count(*) AS n FROM {source} WHERE {expr} IS NOT NULL GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1)"


ATTRIBUTE_MODES_SQL = f"""
WITH {HISTORY_CTE}
SELECT 'ind_empleado' AS source_column, {_mode_sql('ind_empleado', 'history')} AS mode
UNION ALL SELECT 'ind_nuevo', {_text_of_number(_mode_sql('ind_nuevo', 'history'))}
UNION ALL SELECT 'indrel_1mes', {_text_of_number(_mode_sql(_num('indrel_1mes'), 'history'))}"""

INCOME_IMPUTATION_SQL = f"""
WITH {HISTORY_CTE}, {SCORING_CTE}, {_PROVINCE_MEDIANS},
s1 AS (SELECT h.fecha_dato, h.ncodpers,
         coalesce({_num('h.renta')}, CASE WHEN h.cod_prov IS NOT NULL THEN p.renta_median END) AS r
       FROM history h LEFT JOIN prov p ON p.cod_prov = h.cod_prov),
fb AS (SELECT median(r) AS m FROM s1)
SELECT fecha_dato, ncodpers, coalesce(r, fb.m) AS renta_filled, coalesce(r, fb.m) / 1500000.0 AS renta_scaled
FROM s1, fb"""

JOIN_YEAR_IMPUTED_SQL = f"""
WITH {SCORING_CTE}, y AS (SELECT ncodpers, {_YEAR} AS year FROM scoring_customers),
m AS (SELECT round_even(median(year), 0) AS m FROM y)
SELECT ncodpers, CAST(coalesce(year, m.m) AS DOUBLE) AS join_year FROM y, m"""

_AGE_STEPS = f"""
a0 AS (SELECT ncodpers, {_num('age')} AS a FROM scoring_customers),
y AS (SELECT avg(a) AS m FROM a0 WHERE a BETWEEN 18 AND 30),
a1 AS (SELECT ncodpers, CASE WHEN a < 18 THEN (SELECT m FROM y) ELSE a END AS a FROM a0),
o AS (SELECT avg(a) AS m FROM a1 WHERE a BETWEEN 30 AND 100),
a2 AS (SELECT ncodpers, CASE WHEN a > 100 THEN (SELECT m FROM o) ELSE a END AS a FROM a1),
f AS (SELECT avg(a) AS m FROM a2),
ages AS (SELECT ncodpers, CAST(trunc(coalesce(a, (SELECT m FROM f))) AS INTEGER) AS age FROM a2)"""

AGE_IMPUTED_SQL = f"WITH {SCORING_CTE}, {_AGE_STEPS} SELECT ncodpers, age FROM ages"

AGE_OBSERVED_SCALE_SQL = f"""
WITH {SCORING_CTE}, {_AGE_STEPS}, b AS (SELECT min(age) AS lo, max(age) AS hi FROM ages)
SELECT ncodpers, age, CAST(round_even((age - lo) / hi, 0) AS INTEGER) AS age_scaled FROM ages, b"""

INDREL_1MES_IMPUTED_SQL = f"""
WITH {SCORING_CTE}
SELECT ncodpers, coalesce({_num('indrel_1mes')}, {_mode_sql(_num('indrel_1mes'), 'scoring_customers')}) AS indrel_1mes
FROM scoring_customers"""


def _filled_sql(table: str) -> str:
    return f"""
SELECT ncodpers,
  coalesce(conyuemp, 'N') AS conyuemp, coalesce(segmento, 'Unknown') AS segmento,
  coalesce(ind_actividad_cliente, -1.0) AS ind_actividad_cliente,
  coalesce(ind_empleado, {_mode_sql('ind_empleado', 'history')}) AS ind_empleado,
  coalesce(ind_nuevo, {_mode_sql('ind_nuevo', 'history')}) AS ind_nuevo,
  coalesce(sexo, 'Unknown') AS sexo, coalesce(indrel, 1.0) AS indrel,
  coalesce(tiprel_1mes, 'Unknown') AS tiprel_1mes
FROM {table}"""


def _long_values(filled: str) -> str:
    parts = []
    for c in VOCAB_COLUMNS:
        if c in NUMERIC_VOCAB:
            parts.append(f"SELECT ncodpers, '{c}' AS source_column, {_text_of_number(c)} AS value, CAST({c} AS DOUBLE) AS num, NULL AS txt FROM {filled}")
        else:
            parts.append(f"SELECT ncodpers, '{c}' AS source_column, {c} AS value, NULL AS num, {c} AS txt FROM {filled}")
    return " UNION ALL ".join(parts)


_VOCAB_CTES = f"""
hf AS ({_filled_sql('history')}),
hv AS (SELECT DISTINCT source_column, value, num, txt FROM ({_long_values('hf')})),
vocab AS (SELECT source_column, value,
            CAST(row_number() OVER (PARTITION BY source_column ORDER BY num ASC NULLS LAST, txt COLLATE C ASC NULLS LAST) - 1 AS INTEGER) AS code
          FROM hv)"""

CATEGORY_VOCABULARY_SQL = f"WITH {HISTORY_CTE}, {_VOCAB_CTES} SELECT * FROM vocab"

VOCABULARY_UNSEEN_VALUES_SQL = f"""
WITH {HISTORY_CTE}, {SCORING_CTE}, {_VOCAB_CTES},
sf AS ({_filled_sql('scoring_customers')}),
sv AS ({_long_values('sf')})
SELECT sv.source_column, sv.value, CAST(count(DISTINCT sv.ncodpers) AS BIGINT) AS customers
FROM sv LEFT JOIN vocab v ON v.source_column = sv.source_column AND v.value = sv.value
WHERE v.code IS NULL GROUP BY sv.source_column, sv.value"""

CHANNEL_COUNTRY_ENCODING_SQL = f"""
WITH {SCORING_CTE}
SELECT s.ncodpers,
  CAST(CASE WHEN s.canal_entrada IS NULL THEN 6
            ELSE coalesce(c.code, error('no code for channel ' || s.canal_entrada)) END AS SMALLINT) AS canal_code,
  coalesce(k.code, error('no code for country')) AS pais_code
FROM scoring_customers s
LEFT JOIN channel_codes c ON c.canal_entrada = s.canal_entrada
LEFT JOIN country_codes k ON k.pais_residencia = coalesce(s.pais_residencia, 'ES')"""

DICTIONARY_MISSES_SQL = """
SELECT 'panel' AS source_table, 'canal_entrada' AS source_column, canal_entrada AS value, CAST(count(*) AS BIGINT) AS rows
FROM panel WHERE canal_entrada IS NOT NULL AND canal_entrada NOT IN (SELECT canal_entrada FROM channel_codes) GROUP BY 3
UNION ALL
SELECT 'panel', 'pais_residencia', pais_residencia, CAST(count(*) AS BIGINT)
FROM panel WHERE pais_residencia IS NOT NULL AND pais_residencia NOT IN (SELECT pais_residencia FROM country_codes) GROUP BY 3
UNION ALL
SELECT 'scoring', 'canal_entrada', canal_entrada, CAST(count(*) AS BIGINT)
FROM scoring WHERE canal_entrada IS NOT NULL AND canal_entrada NOT IN (SELECT canal_entrada FROM channel_codes) GROUP BY 3
UNION ALL
SELECT 'scoring', 'pais_residencia', pais_residencia, CAST(count(*) AS BIGINT)
FROM scoring WHERE pais_residencia IS NOT NULL AND pais_residencia NOT IN (SELECT pais_residencia FROM country_codes) GROUP BY 3"""

PROVINCE_DONOR_GAPS_SQL = f"""
WITH {HISTORY_CTE}, {SCORING_CTE}, {_PROVINCE_MEDIANS}
SELECT h.cod_prov, CAST(count(*) AS BIGINT) AS rows_to_fill,
  coalesce(bool_or(p.renta_median IS NOT NULL), false) AS has_donor
FROM history h LEFT JOIN prov p ON p.cod_prov = h.cod_prov
WHERE h.cod_prov IS NOT NULL AND {_num('h.renta')} IS NULL
GROUP BY h.cod_prov"""


def _audit_sql(col: str, lo, hi) -> str:
    num = _num(col)
    rng = " OR ".join(x for x in ([f"{num} < {lo}"] if lo is not None else []) + ([f"{num} > {hi}"] if hi is not None else []))
    out = f"count(CASE WHEN {rng} THEN 1 END)" if rng else "0"
    return f"""
SELECT '{col}' AS source_column, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count({col}) AS BIGINT) AS nulls,
  CAST(count(CASE WHEN regexp_matches({col}, '^\\s*NA\\s*$') THEN 1 END) AS BIGINT) AS na_text,
  CAST(count(CASE WHEN {col} IS NOT NULL AND NOT regexp_matches({col}, '^\\s*NA\\s*$') AND {num} IS NULL THEN 1 END) AS BIGINT) AS non_numeric,
  CAST({out} AS BIGINT) AS out_of_range
FROM history"""


RAW_ATTRIBUTE_AUDIT_SQL = f"""
WITH {HISTORY_CTE}
{_audit_sql('age', 18, 100)} UNION ALL {_audit_sql('antiguedad', 0, None)}
UNION ALL {_audit_sql('renta', 0, 1500000)} UNION ALL {_audit_sql('indrel_1mes', None, None)}"""
