"""Row filters: store lists, inclusive periods, exact codes and the month-to-date default."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.dates import first_of_month, in_period


def project_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select, rename and order columns: ``{source: target}``."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def filter_stores(df: DataFrame, store_ids: Iterable[int] | None, column: str = "store_id") -> DataFrame:
    """Keep the listed stores; ``None`` keeps every store."""
    if store_ids is None:
        return df
    return df.where(F.col(column).isin([int(s) for s in store_ids]))


def filter_period(df: DataFrame, column: str, start: dt.date, end: dt.date) -> DataFrame:
    """Keep ``start 00:00 <= column <= end 00:00``."""
    return df.where(in_period(column, start, end))


def code_filter(**equals: str) -> Column:
    cond = F.lit(True)
    for column, value in equals.items():
        cond = cond & F.coalesce(F.col(column) == F.lit(value), F.lit(False))
    return cond


def filter_codes(df: DataFrame, **equals: str) -> DataFrame:
    """AND of exact equalities, such as ``status="MA", nature="VM"``."""
    return df.where(code_filter(**equals))


def exclude_code(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` differs from ``value``; nulls drop too."""
    return df.where(F.col(column) != F.lit(value))


def month_to_date(as_of: dt.date) -> tuple[dt.date, dt.date]:
    """The default dashboard period: the first of ``as_of``'s month through ``as_of``."""
    return first_of_month(as_of), as_of
