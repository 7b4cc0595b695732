"""Joins of the scorecard: store names, the start month's targets and the return deduction.

Each joins a per-store result (a few rows per store) to a per-store
dimension or aggregate, so the planner broadcasts the smaller side by its
measured size; facts are never joined row to row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.dates import in_month
from storepulse.functions.measures import net_amount


def attach_store(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Left join the stored trade name as ``store_name``; unknown stores keep a null name."""
    return df.join(stores.select("store_id", F.col("trade_name").alias("store_name")), "store_id", "left")


def attach_month_target(df: DataFrame, goals: DataFrame, start: dt.date) -> DataFrame:
    """Left join the goal rows of ``start``'s month, folded to distinct value sets with their copies.

    The month filter runs on the goal rows before the join (as a half-open
    date range that reaches the scan), so stores without a goal that month
    keep null targets instead of dropping out.
    """
    sets = (
        goals.where(in_month("goal_month", start))
        .groupBy("store_id", "target", "stretch_target", "ticket_target")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return df.join(sets, "store_id", "left")


def deduct_returns(gross: DataFrame, returns: DataFrame, gross_col: str = "gross_sales",
                   returned_col: str = "returned_amount", out_col: str = "net_sales") -> DataFrame:
    """Per-store gross less that store's returns (0 when it has none); a null gross stays null."""
    joined = gross.join(returns.select("store_id", returned_col), "store_id", "left")
    return joined.withColumn(out_col, net_amount(F.col(gross_col), F.col(returned_col)))
