"""Reducing delivered rows to one current version per key.

The panel arrives with exact repeats and with restatements (a later load of
the same customer-month with one value changed).  The current history keeps,
per key, the row with the greatest load time.  Two *different* rows tied at
that time cannot be ordered, so the job fails instead of picking one.

The reduction is one sorted pass per key.  Each row carries a 64-bit
fingerprint of all its columns (null markers included, so a value moved
between columns changes it).  Rows of a key are ordered by load time and
fingerprint, both descending: the first row is the version kept, and any
other row with the same load time but a different fingerprint is a
conflicting version.  Only the fingerprint and the requested payload
columns are shuffled, so a job that needs four columns does not move
forty-nine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdwise.schema import KEY, LOADED_AT, PERIOD, PRODUCTS


#: Rows that one task sorts at a time, however large the table.
TASK_ROWS = 1_000_000


def clustered(df: DataFrame, rows: DataFrame, *columns: str) -> DataFrame:
    """``df`` hash-partitioned by ``columns``: as the session is set, or in more partitions if ``rows``, its source, has too many rows for those."""
    partitions = -(-rows.count() // TASK_ROWS)
    if partitions > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(partitions, *columns)
    return df.repartition(*columns)


def row_fingerprint(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """64-bit hash of whole rows, with each column's null-ness hashed too."""
    cols = list(columns or df.columns)
    parts: list[Column] = []
    for c in cols:
        parts.extend([F.col(c).isNull(), F.col(c)])
    return F.xxhash64(*parts)


def latest_versions(
    df: DataFrame,
    key: Sequence[str] = (PERIOD, KEY),
    order: str = LOADED_AT,
    columns: Sequence[str] | None = None,
    cluster_by: Sequence[str] | None = (KEY,),
    what: str = "panel",
    every_tie: bool = False,
) -> DataFrame:
    """One row per ``key``: the version with the greatest ``order`` value.

    Exact repeats count once.  Different rows tied at the greatest ``order``
    make the job fail; with ``every_tie``, so do different rows tied at any
    other ``order`` value.  ``columns`` limits the returned columns (default:
    all, in input order); the tie check still compares whole rows.
    ``cluster_by`` hash-partitions the input on a prefix of the key so that
    later per-customer work reuses the same partitioning without another
    shuffle.

    Within each key the rows are ordered by (``order``, fingerprint)
    descending; the first row is kept.  A row with the load time of the row
    before it but another fingerprint is a different version tied with it.
    """
    key = list(key)
    keep = list(columns) if columns is not None else list(df.columns)
    payload = [c for c in keep if c not in key and c != order]
    fp = row_fingerprint(df, [c for c in df.columns if c not in key])
    src = df.select(*key, F.col(order).alias("_ord"), fp.alias("_fp"), *payload)
    if cluster_by:
        src = clustered(src, df, *cluster_by)
    w = Window.partitionBy(*key).orderBy(F.col("_ord").desc(), F.col("_fp").desc())
    ranked = src.select(
        "*",
        F.row_number().over(w).alias("_rn"),
        (F.lag("_ord") if every_tie else F.first("_ord")).over(w).alias("_tied_ord"),
        (F.lag("_fp") if every_tie else F.first("_fp")).over(w).alias("_tied_fp"),
    )
    conflict = (F.col("_ord") == F.col("_tied_ord")) & (F.col("_fp") != F.col("_tied_fp"))
    msg = F.concat(
        F.lit(f"{what}: different rows share the {'same' if every_tie else 'latest'} {order} for key "),
        F.to_json(F.struct(*[F.col(k) for k in key])),
    )
    # One expression, so that the check cannot run after the filter has dropped the tied row.
    checked = ranked.where(F.when(conflict, F.raise_error(msg).cast("boolean")).otherwise(F.col("_rn") == 1))
    return checked.select(*[F.col("_ord").alias(order) if c == order else F.col(c) for c in keep])


def distinct_rows_by_key(df: DataFrame, key: str = KEY, what: str = "scoring") -> DataFrame:
    """Collapse identical copies of a key; fail if copies of one key differ.

    Used for the scoring set, where a repeated customer is allowed only as an
    exact copy.  Rows of a key are ordered by fingerprint; the first is
    kept, and any row with another fingerprint is a differing copy.
    """
    fp = row_fingerprint(df, [c for c in df.columns if c != key])
    w = Window.partitionBy(key).orderBy(F.col("_fp").desc())
    ranked = df.select("*", fp.alias("_fp")).select(
        "*", F.row_number().over(w).alias("_rn"), F.first("_fp").over(w).alias("_top"))
    msg = F.concat(F.lit(f"{what}: copies of {key} "), F.col(key).cast("string"), F.lit(" differ"))
    checked = ranked.where(F.when(F.col("_fp") != F.col("_top"), F.raise_error(msg).cast("boolean")).otherwise(F.col("_rn") == 1))
    return checked.select(*df.columns)


def complete_flags(products: Sequence[str] = PRODUCTS) -> Column:
    """True where every product flag is non-null."""
    cond = F.lit(True)
    for p in products:
        cond = cond & F.col(p).isNotNull()
    return cond


def as_of(df: DataFrame, cutoff, order: str = LOADED_AT) -> DataFrame:
    """Rows loaded at or before ``cutoff``: the input as an earlier job saw it."""
    return df.where(F.col(order) <= F.lit(str(cutoff)).cast("timestamp_ntz"))
