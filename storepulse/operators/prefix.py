"""Running maxima over a global order, computed without one task seeing everything.

``max_before`` gives, for every distinct value ``t`` of an ordering column,
the greatest value among rows ordered strictly before ``t``.  Rows are
first collapsed to one per ``t`` (so piles of rows sharing a load time
cannot concentrate), then range-partitioned on ``t``: Spark samples the
values so the ranges are balanced even when loads burst into one hour.
A window inside each range gives the running maximum there, and an
exclusive prefix over the small table of range maxima (one row per range)
carries earlier ranges in.  The ranged table is checkpointed to the shared
checkpoint folder so its partition numbers stay fixed when tasks rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.session import shared_dir


def max_before(df: DataFrame, order_col: str, value_col: str, out_col: str, ranges: int | None = None) -> DataFrame:
    """One row per distinct ``order_col``: ``max(value_col)`` over rows with a smaller ``order_col``."""
    spark = df.sparkSession
    shared_dir(spark)
    n = ranges or max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    per_t = df.groupBy(order_col).agg(F.max(value_col).alias("_m"))
    ranged = per_t.repartitionByRange(n, order_col).withColumn("_range", F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy("_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max("_m").over(inside))
    maxima = ranged.groupBy("_range").agg(F.max("_m").alias("_rmax"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = maxima.select("_range", F.max("_rmax").over(earlier).alias("_carried"))
    joined = local.join(carried, "_range")
    return joined.select(order_col, F.greatest("_carried", "_local").alias(out_col))
