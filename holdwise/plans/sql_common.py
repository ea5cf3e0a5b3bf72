"""Building blocks of the DuckDB SQL that restates what each job returns.

Tests load the same Parquet tables into DuckDB as views named after the
tables and compare a job's rows with its SQL.  These fragments define the
shared inputs: the current history (latest load per key, failing on a tie
of different rows), complete rows, number parsing and the scoring customers.
"""

from __future__ import annotations

from holdwise.schema import PRODUCTS

def history_cte(source: str = "panel") -> str:
    """CTEs ending in ``history``: latest version per (fecha_dato, ncodpers) of ``source``.

    Different rows tied at the latest load raise an error.
    """
    return f"""
_h_ranked AS (
  SELECT *, max(loaded_at) OVER (PARTITION BY fecha_dato, ncodpers) AS _mx FROM {source}
), _h_latest AS (
  SELECT DISTINCT * EXCLUDE (_mx) FROM _h_ranked WHERE loaded_at = _mx
), history AS (
  SELECT * FROM _h_latest
  QUALIFY CASE WHEN count(*) OVER (PARTITION BY fecha_dato, ncodpers) > 1
             THEN error('different rows share the latest loaded_at') ELSE true END
)"""


HISTORY_CTE = history_cte()

# Scoring customers: identical repeats collapse; differing copies raise an error.
SCORING_CTE = """
_s_distinct AS (SELECT DISTINCT * FROM scoring),
scoring_customers AS (
  SELECT * FROM _s_distinct
  QUALIFY CASE WHEN count(*) OVER (PARTITION BY ncodpers) > 1
             THEN error('copies of a scoring customer differ') ELSE true END
)"""

COMPLETE_CONDITION = " AND ".join(f"{p} IS NOT NULL" for p in PRODUCTS)

# A number: optional sign, digits with optional fraction, optional exponent, around white space.
NUMBER_REGEX = r"^\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"


def number_sql(col: str) -> str:
    """DuckDB expression reading ``col`` as a number, null where it is not one."""
    return f"CASE WHEN regexp_matches({col}, '{NUMBER_REGEX}') THEN CAST(regexp_replace({col}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"


def products_values(products=PRODUCTS) -> str:
    """``VALUES`` rows ``(i, 'product')`` numbering the products from 0."""
    return ", ".join(f"({i}, '{p}')" for i, p in enumerate(products))


def flag_of(products=PRODUCTS, alias: str = "") -> str:
    """``CASE`` picking the flag of the product named in column ``product``."""
    pre = f"{alias}." if alias else ""
    whens = " ".join(f"WHEN '{p}' THEN {pre}{p}" for p in products)
    return f"CASE product {whens} END"
