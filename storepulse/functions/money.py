"""Currency labels.

Two styles are used on the dashboard: the Brazilian one, ``R$ 1.234,50``
(dot between thousands, comma before the cents, a minus sign right after
``R$ ``), and the compact gauge one, ``R$1,234.50``.  ``format_number``
rounds decimals half-to-even, so ``0.125`` becomes ``0,12``.  A null amount
gives a null label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def brl_label(c) -> Column:
    """``R$ `` plus the amount with ``.`` between thousands and ``,`` before the cents."""
    grouped = F.format_number(_col(c), 2)
    return F.concat(F.lit("R$ "), F.translate(grouped, ",.", ".,"))


def gauge_label(c) -> Column:
    """``R$`` plus the amount with ``,`` between thousands and ``.`` before the cents."""
    return F.concat(F.lit("R$"), F.format_number(_col(c), 2))


def caption(prefix: str, c) -> Column:
    """``prefix`` followed by the Brazilian label of ``c``; null when ``c`` is null."""
    return F.concat(F.lit(prefix), brl_label(c))
