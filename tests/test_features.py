"""Lags and transition counters on the worked five-customer history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from holdwise.operators.features import (
    combined_counts,
    holding_masks,
    lag_flag,
    present_at,
    transition_counts,
)
from holdwise.schema import add_months

BASE = dt.date(2015, 1, 28)
EARLY = dt.date(2015, 8, 28)
RECENT = dt.date(2016, 4, 28)
SCORING = dt.date(2016, 5, 28)

# One product; 16 characters per customer from 2015-01 to 2016-04, "." = no row.
HISTORIES = {
    1: "0011011100011110",   # complete
    2: "..........111111",   # late joiner
    3: "1111111111111.11",   # gap
    4: "000000000000011.",   # no April row
    5: "................",   # scoring only
}


def masks_of(spark):
    rows = []
    for k, h in HISTORIES.items():
        for i, ch in enumerate(h[:16]):
            if ch != ".":
                rows.append((add_months(BASE, i), k, int(ch)))
    df = spark.createDataFrame(rows, "fecha_dato date, ncodpers long, p int")
    masks = holding_masks(df, BASE, RECENT, products=["p"])
    keys = spark.createDataFrame([(k,) for k in HISTORIES], "ncodpers long")
    return keys.join(masks, "ncodpers", "left")


def counters(row_cnt):
    return tuple(row_cnt[c] for c in ("sum00", "sum01", "sum10", "sum11"))


def test_worked_counters_and_lags(spark):
    m = masks_of(spark)
    early = transition_counts("p", BASE, EARLY)
    recent = transition_counts("p", BASE, RECENT)
    comb = combined_counts("p", BASE, (EARLY, RECENT))
    out = m.select(
        "ncodpers",
        present_at(BASE, EARLY).alias("has_early"), present_at(BASE, RECENT).alias("has_recent"),
        F.struct(*[early[c].alias(c) for c in early]).alias("early"),
        F.struct(*[recent[c].alias(c) for c in recent]).alias("recent"),
        F.struct(*[comb[c].alias(c) for c in comb]).alias("comb"),
        F.array(*[lag_flag("p", BASE, RECENT, n) for n in (1, 2, 3)]).alias("train_lags"),
        F.array(*[lag_flag("p", BASE, SCORING, n) for n in (1, 2, 3)]).alias("score_lags"),
    )
    got = {r.ncodpers: r for r in out.collect()}
    assert counters(got[1].early) == (1, 1, 2, 2) and counters(got[1].recent) == (2, 0, 1, 3)
    assert counters(got[1].comb) == (3, 1, 3, 5)
    assert got[1].train_lags == [1, 1, 1] and got[1].score_lags == [0, 1, 1]
    assert not got[2].has_early and counters(got[2].recent) == (1, 0, 1, 4)
    assert counters(got[2].comb) == (None,) * 4 and got[2].score_lags == [1, 1, 1]
    assert counters(got[3].early) == (0, 0, 0, 6) and counters(got[3].recent) == (0, 1, 1, 4)
    assert counters(got[3].comb) == (0, 1, 1, 10)
    assert got[3].train_lags == [1, 0, 1] and got[3].score_lags == [1, 1, 0]
    assert counters(got[4].early) == (6, 0, 0, 0) and not got[4].has_recent and got[4].score_lags == [0, 1, 1]
    assert not got[5].has_early and not got[5].has_recent and got[5].score_lags == [0, 0, 0]
    for r in got.values():
        if r.has_early:
            assert sum(counters(r.early)) == 6
        if r.has_early and r.has_recent:
            assert sum(counters(r.comb)) == 12


def test_anchor_flags_do_not_change_features(spark):
    m = masks_of(spark)
    recent = transition_counts("p", BASE, RECENT)
    base = m.select("ncodpers", *[recent[c].alias(c) for c in recent]).collect()
    flipped_rows = []
    for k, h in HISTORIES.items():
        for i, ch in enumerate(h[:16]):
            if ch != ".":
                v = int(ch)
                if add_months(BASE, i) == RECENT:
                    v = 1 - v
                flipped_rows.append((add_months(BASE, i), k, v))
    df = spark.createDataFrame(flipped_rows, "fecha_dato date, ncodpers long, p int")
    keys = spark.createDataFrame([(k,) for k in HISTORIES], "ncodpers long")
    m2 = keys.join(holding_masks(df.repartition(3), BASE, RECENT, products=["p"]), "ncodpers", "left")
    assert sorted(m2.select("ncodpers", *[recent[c].alias(c) for c in recent]).collect()) == sorted(base)
