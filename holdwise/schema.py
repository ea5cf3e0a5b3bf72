"""Table layouts, product list and the monthly calendar.

The panel is one row per customer and snapshot month.  Snapshot months are
dated on the 28th; every calendar computation in the library works on a whole
month index (``year * 12 + month - 1``) so that "N calendar months earlier"
is plain integer arithmetic and a skipped month is never mistaken for the
previous row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY = "ncodpers"
PERIOD = "fecha_dato"
LOADED_AT = "loaded_at"

# The 24 product flag columns, in the order the source delivers them.
PRODUCTS = [
    "ind_ahor_fin_ult1", "ind_aval_fin_ult1", "ind_cco_fin_ult1",
    "ind_cder_fin_ult1", "ind_cno_fin_ult1", "ind_ctju_fin_ult1",
    "ind_ctma_fin_ult1", "ind_ctop_fin_ult1", "ind_ctpp_fin_ult1",
    "ind_deco_fin_ult1", "ind_deme_fin_ult1", "ind_dela_fin_ult1",
    "ind_ecue_fin_ult1", "ind_fond_fin_ult1", "ind_hip_fin_ult1",
    "ind_plan_fin_ult1", "ind_pres_fin_ult1", "ind_reca_fin_ult1",
    "ind_tjcr_fin_ult1", "ind_valo_fin_ult1", "ind_viv_fin_ult1",
    "ind_nomina_ult1", "ind_nom_pens_ult1", "ind_recibo_ult1",
]

# Customer attributes shared by the panel and the scoring set, in source order.
ATTRIBUTE_FIELDS = [
    T.StructField("fecha_dato", T.DateType(), False),
    T.StructField("ncodpers", T.LongType(), False),
    T.StructField("ind_empleado", T.StringType()),
    T.StructField("pais_residencia", T.StringType()),
    T.StructField("sexo", T.StringType()),
    T.StructField("age", T.StringType()),
    T.StructField("fecha_alta", T.StringType()),
    T.StructField("ind_nuevo", T.DoubleType()),
    T.StructField("antiguedad", T.StringType()),
    T.StructField("indrel", T.DoubleType()),
    T.StructField("ult_fec_cli_1t", T.StringType()),
    T.StructField("indrel_1mes", T.StringType()),
    T.StructField("tiprel_1mes", T.StringType()),
    T.StructField("indresi", T.StringType()),
    T.StructField("indext", T.StringType()),
    T.StructField("conyuemp", T.StringType()),
    T.StructField("canal_entrada", T.StringType()),
    T.StructField("indfall", T.StringType()),
    T.StructField("tipodom", T.DoubleType()),
    T.StructField("cod_prov", T.DoubleType()),
    T.StructField("nomprov", T.StringType()),
    T.StructField("ind_actividad_cliente", T.DoubleType()),
    T.StructField("renta", T.StringType()),
    T.StructField("segmento", T.StringType()),
]

SCORING_SCHEMA = T.StructType(ATTRIBUTE_FIELDS)

PANEL_SCHEMA = T.StructType(
    ATTRIBUTE_FIELDS
    + [T.StructField(p, T.IntegerType()) for p in PRODUCTS]
    + [T.StructField(LOADED_AT, T.TimestampNTZType(), False)]
)

PANEL_COLUMNS = [f.name for f in PANEL_SCHEMA.fields]
ATTRIBUTE_COLUMNS = [f.name for f in ATTRIBUTE_FIELDS]

CHANNEL_CODES_SCHEMA = T.StructType([
    T.StructField("canal_entrada", T.StringType(), False),
    T.StructField("code", T.IntegerType(), False),
])
COUNTRY_CODES_SCHEMA = T.StructType([
    T.StructField("pais_residencia", T.StringType(), False),
    T.StructField("code", T.IntegerType(), False),
])

# Calendar of the delivered history and the month being scored.
HISTORY_START = _dt.date(2015, 1, 28)
HISTORY_END = _dt.date(2016, 4, 28)
SCORING_MONTH = _dt.date(2016, 5, 28)
EARLY_ANCHOR = _dt.date(2015, 8, 28)
RECENT_ANCHOR = _dt.date(2016, 4, 28)
LAG_DEPTH = 7


def month_index(col: Column | str) -> Column:
    """Whole-month index of a date column: ``year * 12 + month - 1``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.year(c) * 12 + F.month(c) - 1


def month_number(d: _dt.date) -> int:
    """Python twin of :func:`month_index` for parameters."""
    return d.year * 12 + d.month - 1


def add_months(d: _dt.date, n: int) -> _dt.date:
    """Shift a snapshot date by ``n`` calendar months, keeping its day."""
    m = month_number(d) + n
    return _dt.date(m // 12, m % 12 + 1, d.day)


def month_range(first: _dt.date, last: _dt.date) -> list[_dt.date]:
    """Every snapshot date from ``first`` to ``last`` inclusive."""
    return [add_months(first, i) for i in range(month_number(last) - month_number(first) + 1)]
