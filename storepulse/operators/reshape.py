"""Reshaping the month-per-column ledger."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot_months(df: DataFrame, ids: Sequence[str], months: Sequence[str]) -> DataFrame:
    """One row per input row and non-null month cell: ``ids``, ``month`` (column name), ``amount``.

    ``DataFrame.unpivot`` keeps null cells, so they are dropped explicitly.
    """
    long = df.unpivot(list(ids), list(months), "month", "amount")
    return long.where(F.col("amount").isNotNull())


def absolute_months(df: DataFrame, months: Sequence[str]) -> DataFrame:
    """Replace every month cell by its absolute value."""
    return df.withColumns({m: F.abs(F.col(m)) for m in months})


def row_total(months: Sequence[str], absolute: bool = False) -> Column:
    """Sum of a row's non-null month cells; null when every cell is null.

    Summing across columns avoids expanding each row into twelve before an
    aggregation that does not need the month.
    """
    cells = [F.abs(F.col(m)) if absolute else F.col(m) for m in months]
    total = cells[0]
    for c in cells[1:]:
        total = F.coalesce(total, F.lit(0)) + F.coalesce(c, F.lit(0))
    any_booked = F.lit(False)
    for m in months:
        any_booked = any_booked | F.col(m).isNotNull()
    return F.when(any_booked, total)
