"""The saved cleaning recipe: values by hand, versions, and customers cleaned alone."""

from __future__ import annotations

import datetime as dt

import pytest

from holdwise.plans.cleaning import fit_cleaning
from holdwise.schema import PANEL_SCHEMA, PRODUCTS

MONTH = dt.date(2016, 4, 28)


def customer(key, **values):
    """A made-up customer; what is not given is null."""
    return tuple({"fecha_dato": MONTH, "ncodpers": key, "loaded_at": dt.datetime(2016, 5, 1), **dict.fromkeys(PRODUCTS, 0), **values}.get(f.name)
                 for f in PANEL_SCHEMA.fields)


@pytest.fixture(scope="module")
def fitted(spark):
    base = {"ind_empleado": "N", "sexo": "H", "ind_nuevo": 0.0, "indrel": 1.0, "indrel_1mes": "1.0", "tiprel_1mes": "A", "segmento": "02 - INDIVIDUAL",
            "ind_actividad_cliente": 1.0, "conyuemp": "N"}
    history = spark.createDataFrame([
        customer(1, **base, age=" 20", fecha_alta="2010-05-01", renta="150000", cod_prov=28.0),
        customer(2, **base, age="40", fecha_alta="2013-01-01", renta="450000", cod_prov=28.0),
        customer(3, **base | {"sexo": "V", "indrel_1mes": "3"}, age=" NA", fecha_alta="2012-01-01", cod_prov=8.0),
        customer(4, **base | {"ind_empleado": "A"}, age="2", cod_prov=28.0),
    ], PANEL_SCHEMA)
    channels = spark.createDataFrame([("003", 9)], "canal_entrada string, code int")
    countries = spark.createDataFrame([("ES", 0), ("FR", 4)], "pais_residencia string, code int")
    return history, fit_cleaning(history, history, channels, countries, on_unseen="extend")


def test_history_values_by_hand(fitted):
    history, model = fitted
    rows = {r.ncodpers: r for r in model.transform_history(history).collect()}
    # Province 28 has a median income of 300,000, which is also that of all; ages 20 and 40 repair the others.
    assert [round(rows[i].renta, 6) for i in (1, 2, 3, 4)] == [0.1, 0.3, 0.2, 0.2]
    assert [rows[i].age for i in (1, 2, 3, 4)] == [20, 40, 26, 20]
    assert [rows[i].fecha_alta for i in (1, 4)] == [2010.0, 2012.0]
    assert [rows[i].ind_empleado for i in (1, 4)] == [1, 0] and [rows[i].sexo for i in (1, 3)] == [0, 1]
    assert [rows[i].indrel_1mes for i in (1, 3)] == [1.0, 3.0] and {r.canal_entrada for r in rows.values()} == {6}
