"""Late and bad deliveries: features of touched customers only, and rows set apart with their reasons."""

from __future__ import annotations

import datetime as dt
from holdwise.plans.quarantine import with_reasons
from holdwise.schema import PANEL_SCHEMA, PRODUCTS


def test_reasons_of_bad_rows(spark):
    """Rows made up for the test, most of them with one fault."""
    month, loaded = dt.date(2016, 4, 28), dt.datetime(2016, 5, 1)
    base = {"fecha_dato": month, "loaded_at": loaded, "canal_entrada": "003", "pais_residencia": "ES", **dict.fromkeys(PRODUCTS, 0)}
    made = [{}, {"canal_entrada": "3"}, {"pais_residencia": "es", PRODUCTS[3]: 2, "fecha_dato": dt.date(2016, 4, 27)}, {PRODUCTS[0]: None, "canal_entrada": None}]
    rows = [base | {"ncodpers": i} | change for i, change in enumerate(made)]
    rows += [rows[0], base | {"ncodpers": 9}, base | {"ncodpers": 9, "age": " 30"}, base | {"ncodpers": 9, "age": " 31", "loaded_at": dt.datetime(2016, 5, 2)}]
    panel = spark.createDataFrame([tuple(r.get(f.name) for f in PANEL_SCHEMA.fields) for r in rows], PANEL_SCHEMA)
    codes = spark.createDataFrame([("003", 1)], "canal_entrada string, code int"), spark.createDataFrame([("ES", 0)], "pais_residencia string, code int")
    found = sorted((r.ncodpers, r.age or "", r.reasons) for r in with_reasons(panel, *codes).collect())
    assert found == [(0, "", ""), (0, "", ""), (1, "", "channel"), (2, "", "country,flag,date"), (3, "", ""),
                     (9, "", "conflict"), (9, " 30", "conflict"), (9, " 31", "")]
