"""Aggregations of sales, returns and ledger cells.

All are hash aggregations with map-side partial aggregation, so a store
holding a large share of the rows is summed within each task before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_sales(current: DataFrame, history: DataFrame) -> DataFrame:
    """Live and archived sales together, duplicates kept (an order in both counts twice)."""
    return current.unionByName(history)


def sales_by_store_date(sales: DataFrame) -> DataFrame:
    """Order count and amount per store and exact issue time."""
    return sales.groupBy("store_id", "issued_at").agg(
        F.count("order_id").alias("order_count"), F.sum("amount").alias("gross_sales")
    )


def sales_by_store(sales: DataFrame) -> DataFrame:
    """Order count and gross per store (nulls skipped; an all-null gross stays null)."""
    return sales.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("amount").alias("gross_sales"),
    )


def returns_by_store(returns: DataFrame) -> DataFrame:
    """Count and amount of qualifying returns per store."""
    return returns.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("return_count"),
        F.sum("amount").alias("returned_amount"),
    )


def ledger_totals(long_ledger: DataFrame, keys: Sequence[str], absolute: bool = False) -> DataFrame:
    """Sum of unpivoted ledger amounts by ``keys`` (of absolute cells when asked), with the cell count."""
    value = F.abs(F.col("amount")) if absolute else F.col("amount")
    return long_ledger.groupBy(*keys).agg(
        F.sum(value).cast("decimal(38,2)").alias("amount"), F.count(F.lit(1)).alias("cells")
    )
