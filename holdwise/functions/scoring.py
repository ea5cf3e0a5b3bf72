"""Scaling and ranking expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scale_fixed(c: Column | str, lo: float, hi: float) -> Column:
    """``(x - lo) / (hi - lo)`` on a fixed range, not clipped."""
    return (_col(c) - F.lit(float(lo))) / F.lit(float(hi - lo))


def change_probability(p_hold: Column | str, last: Column | str) -> Column:
    """``|P(hold) - last|``: chance of adding an unheld product or dropping a held one."""
    return F.abs(_col(p_hold) - _col(last))


def transition_hold_probability(
    last: Column | str,
    sum00: Column | str,
    sum01: Column | str,
    sum10: Column | str,
    sum11: Column | str,
) -> Column:
    """Fixed transition-frequency scorer with add-one smoothing.

    If the product is held (``last = 1``), P(hold) is the smoothed share of
    kept months among months that started held: ``(sum11 + 1) / (sum11 +
    sum01 + 2)``.  Otherwise it is the smoothed share of adds among months
    that started unheld: ``(sum10 + 1) / (sum10 + sum00 + 2)``.  Missing
    counters read as 0.
    """
    z = [F.coalesce(_col(c), F.lit(0)).cast("double") for c in (sum00, sum01, sum10, sum11)]
    s00, s01, s10, s11 = z
    held = (s11 + 1.0) / (s11 + s01 + 2.0)
    unheld = (s10 + 1.0) / (s10 + s00 + 2.0)
    return F.when(_col(last) == 1, held).otherwise(unheld)


def join_names(ranked: Column | str, sep: str = " ") -> Column:
    """Join the ``product`` field of an array of ranked structs, keeping their order."""
    return F.array_join(F.transform(_col(ranked), lambda x: x["product"]), sep)
