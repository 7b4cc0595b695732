"""Approximate statistics and audit sampling.

Sketches (quantile summaries, HyperLogLog++) merge map-side, so a store
that holds a third of all rows is summarised in every task before the
shuffle instead of landing whole in one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.dates import month_start
from storepulse.plans.history import dated_sales
from storepulse.plans.sales import all_current_sales, combined_sales


def approx_sale_quantiles(current: DataFrame, archive: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile sale amount per store and month (rank error 1/accuracy)."""
    sales = all_current_sales(current, archive).where(F.col("issued_at").isNotNull() & F.col("amount").isNotNull())
    per_group = sales.groupBy("store_id", month_start("issued_at").alias("month")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.percentile_approx("amount", [0.5, 0.9], accuracy).alias("q"),
    )
    return per_group.select(
        "store_id",
        "month",
        "sales",
        F.col("q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("q")[1].cast("decimal(18,2)").alias("p90"),
    )


def approx_distinct_orders(current: DataFrame, archive: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct orders sold per store and month; an order in both tables counts once."""
    sales = dated_sales(current, archive)
    return sales.groupBy("store_id", month_start("issued_at").alias("month")).agg(
        F.approx_count_distinct("order_id", rsd).cast("double").alias("distinct_orders")
    )


def audit_sample(
    current: DataFrame,
    archive: DataFrame,
    start: dt.date,
    end: dt.date,
    k: int = 50,
    seed: int = 7,
    store_ids: Iterable[int] | None = None,
) -> DataFrame:
    """A repeatable uniform sample of ``min(k, n)`` period sales per store.

    Each row's priority is a hash of the seed and its key, so the choice does
    not depend on partitioning or task order.  Keeping the ``k`` smallest
    priorities per store is a ``row_number() <= k`` filter, which Spark
    applies map-side before the shuffle, so a hot store ships at most ``k``
    rows per task.
    """
    sales = combined_sales(current, archive, start, end, store_ids)
    priority = F.xxhash64(F.lit(seed), F.col("source"), F.col("store_id"), F.col("order_id"))
    w = Window.partitionBy("store_id").orderBy("_priority", "source", "order_id")
    ranked = sales.withColumn("_priority", priority).withColumn("_pick", F.row_number().over(w))
    return ranked.where(F.col("_pick") <= k).drop("_priority", "_pick")
