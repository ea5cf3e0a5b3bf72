"""Calendar lags and month-to-month transition counters from a holding bitmask.

Instead of one self-join per lag month, each customer's history is folded
into a few 64-bit integers in a single ``groupBy(customer)``:

* ``present`` has bit ``m`` set when the customer has a (complete) row in
  month ``m``, counted from a base month;
* ``<product>`` has bit ``m`` set when the product is held in month ``m``.

A lag of N months for anchor month ``a`` is bit ``a - N``; a month with no
row is simply a zero bit, so gaps read as "not held" and never as the
nearest earlier row.  Transition counters over the six adjacent pairs of
lags 1-7 are popcounts of two shifted 6-bit windows:

``new = (mask >> (a-6)) & 63`` holds lags 6..1 and ``old = (mask >> (a-7)) & 63``
holds lags 7..2, so ``sum11 = bitcount(new & old)``, ``sum10 =
bitcount(new & ~old)`` (an add: newer month held), ``sum01 =
bitcount(~new & old)`` (a drop) and ``sum00`` is the rest of the six.

The aggregation is all fixed-width longs, so it runs as a hash aggregate with
map-side partial aggregation, and every feature afterwards is row-local.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdwise.schema import KEY, LAG_DEPTH, PERIOD, PRODUCTS, month_index, month_number

PRESENT = "_present"
COUNTERS = ("sum00", "sum01", "sum10", "sum11")
MAX_SPAN = 62


def holding_masks(
    history: DataFrame,
    base: _dt.date,
    last: _dt.date,
    products: Sequence[str] = PRODUCTS,
    key: str = KEY,
    period: str = PERIOD,
    complete_only: bool = True,
) -> DataFrame:
    """Fold each customer's monthly flags into bitmasks, bit 0 being month ``base``.

    Only months from ``base`` to ``last`` are read (the filter reaches the
    scan).  With ``complete_only`` a row with any null flag counts as absent.
    Output: ``key``, ``_present`` and one long per product.
    """
    span = month_number(last) - month_number(base)
    if span < 0 or span > MAX_SPAN:
        raise ValueError(f"a mask covers at most {MAX_SPAN + 1} months, got {span + 1}")
    rows = history.where((F.col(period) >= F.lit(base)) & (F.col(period) <= F.lit(last)))
    if complete_only:
        cond = F.lit(True)
        for p in products:
            cond = cond & F.col(p).isNotNull()
        rows = rows.where(cond)
    rows = rows.withColumn("_bitpos", (month_index(period) - F.lit(month_number(base))).cast("int"))
    bit = F.expr("shiftleft(CAST(1 AS BIGINT), _bitpos)")
    aggs = [F.bit_or(bit).alias(PRESENT)]
    aggs += [F.bit_or(F.when(F.col(p) == 1, bit).otherwise(F.lit(0).cast("long"))).alias(p) for p in products]
    return rows.groupBy(key).agg(*aggs)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _bit(mask: Column | str, pos: int) -> Column:
    if pos < 0:
        return F.lit(0)
    return F.shiftright(F.coalesce(_c(mask), F.lit(0).cast("long")), pos).bitwiseAND(F.lit(1)).cast("int")


def present_at(base: _dt.date, month: _dt.date, mask: Column | str = PRESENT) -> Column:
    """True where the customer has a row in ``month``."""
    return _bit(mask, month_number(month) - month_number(base)) == 1


def lag_flag(mask: Column | str, base: _dt.date, anchor: _dt.date, n: int) -> Column:
    """The flag ``n`` calendar months before ``anchor``; 0 when absent."""
    return _bit(mask, month_number(anchor) - month_number(base) - n)


def flag_at(mask: Column | str, base: _dt.date, month: _dt.date) -> Column:
    """The flag in ``month`` itself; 0 when absent."""
    return _bit(mask, month_number(month) - month_number(base))


def transition_counts(mask: Column | str, base: _dt.date, anchor: _dt.date, depth: int = LAG_DEPTH) -> dict[str, Column]:
    """``sum00``..``sum11`` over the ``depth - 1`` adjacent pairs of lags 1..depth.

    The first digit is the newer month: ``sum10`` counts adds, ``sum01`` drops.
    """
    pos = month_number(anchor) - month_number(base)
    if pos - depth < 0:
        raise ValueError("the mask base must be at least `depth` months before the anchor")
    width = depth - 1
    full = (1 << width) - 1
    m = F.coalesce(_c(mask), F.lit(0).cast("long"))
    new = F.shiftright(m, pos - width).bitwiseAND(F.lit(full))
    old = F.shiftright(m, pos - depth).bitwiseAND(F.lit(full))
    s11 = F.bit_count(new.bitwiseAND(old))
    s10 = F.bit_count(new.bitwiseAND(F.bitwise_not(old)).bitwiseAND(F.lit(full)))
    s01 = F.bit_count(F.bitwise_not(new).bitwiseAND(old).bitwiseAND(F.lit(full)))
    s00 = F.lit(width) - s11 - s10 - s01
    return {"sum00": s00.cast("int"), "sum01": s01.cast("int"), "sum10": s10.cast("int"), "sum11": s11.cast("int")}


def combined_counts(
    mask: Column | str,
    base: _dt.date,
    anchors: Sequence[_dt.date],
    depth: int = LAG_DEPTH,
    present: Column | str = PRESENT,
    require_all: bool = True,
) -> dict[str, Column]:
    """Counters of several windows added together.

    With ``require_all`` (the training recipe) the sums are null unless the
    customer has a row at every anchor, so a missing early window does not
    leave the recent counts standing alone.  Otherwise a missing window
    contributes 0.
    """
    per = [transition_counts(mask, base, a, depth) for a in anchors]
    out = {}
    have = F.lit(True)
    for a in anchors:
        have = have & present_at(base, a, present)
    for c in COUNTERS:
        total = per[0][c]
        for p in per[1:]:
            total = total + p[c]
        if require_all:
            out[c] = F.when(have, total).cast("int")
        else:
            terms = [F.when(present_at(base, a, present), p[c]).otherwise(F.lit(0)) for a, p in zip(anchors, per)]
            s = terms[0]
            for t in terms[1:]:
                s = s + t
            out[c] = s.cast("int")
    return out


MASK = "_mask"


def explode_products(masks: DataFrame, keep: Sequence[str], products: Sequence[str] = PRODUCTS) -> DataFrame:
    """One row per (``keep``..., product) carrying that product's mask in ``_mask``.

    Exploding first keeps every later expression small: lags and counters
    are then written once against ``_mask`` instead of once per product.
    """
    pairs = F.array(*[F.struct(F.lit(p).alias("product"), F.col(p).alias(MASK)) for p in products])
    return masks.select(*[F.col(k) for k in keep], F.inline(pairs))


def mask_array(products: Sequence[str] = PRODUCTS) -> Column:
    """``array(struct(product, mask))`` over the products, for row-local higher-order functions."""
    return F.array(*[F.struct(F.lit(p).alias("product"), F.col(p).alias("mask")) for p in products])
