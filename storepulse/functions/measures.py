"""Arithmetic on measures: net amounts, gauge axis, attainment band and guarded ratios."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def net_amount(gross, deduction) -> Column:
    """Gross less a deduction that defaults to zero; a null gross stays null."""
    return _col(gross) - F.coalesce(_col(deduction), F.lit(Decimal("0.00")))


def axis_max(stretch, headroom: str = "1.05") -> Column:
    """Gauge axis end: the stretch target plus 5%, computed exactly in decimal."""
    return _col(stretch) * F.lit(Decimal(headroom))


def attainment_band(net, target, stretch) -> Column:
    """``stretch_met``, ``target_met``, ``below_target``, or null when undecidable."""
    n, t, s = _col(net), _col(target), _col(stretch)
    return (
        F.when(n >= s, F.lit("stretch_met"))
        .when(n >= t, F.lit("target_met"))
        .when(n < t, F.lit("below_target"))
    )


def safe_ratio(numerator, denominator) -> Column:
    """``numerator / denominator`` as a double, null unless the denominator is positive."""
    num, den = _col(numerator).cast("double"), _col(denominator).cast("double")
    return F.when(den > 0, num / den)
