"""Current state from versioned extracts.

Extracts keep every version of a record, each stamped with its extraction
time, and some rows are delivered twice.  The current state of a key is
its row with the latest stamp (copies of that row are identical, so any one
will do).  ``row_number() ... = 1`` lets Spark insert a partial group
limit before the shuffle, so each map task ships one row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.dates import ntz_literal


def latest_version(df: DataFrame, keys: Sequence[str], stamp: str) -> DataFrame:
    """Keep each key's row with the greatest ``stamp``."""
    w = Window.partitionBy(*keys).orderBy(F.col(stamp).desc())
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop("_version_rank")


def current_orders(orders: DataFrame) -> DataFrame:
    """Latest-loaded row per (store_id, order_id) of one order table."""
    return latest_version(orders, ["store_id", "order_id"], "loaded_at")


def current_movements(movements: DataFrame) -> DataFrame:
    """Latest-updated row per movement document."""
    return latest_version(movements, ["movement_id"], "updated_at")


def as_of_load(df: DataFrame, stamp: str, cutoff) -> DataFrame:
    """Only the rows extracted by ``cutoff``: the extract as it stood then."""
    return df.where(F.col(stamp) <= ntz_literal(cutoff))


RANGE_BUCKETS = 1024


def versions_near_period(df: DataFrame, in_period, id_col: str, group_col: str | None = None,
                         buckets: int = RANGE_BUCKETS) -> DataFrame:
    """Rows whose key could have its latest version inside a period, pruned before any shuffle.

    A key whose latest version lies in the period has at least one row in
    it.  Ids are running numbers, so the ids of such keys fall inside the
    range of ids seen in the period, per ``group_col`` bucket when ids run
    per group (orders run per store).  The range table has at most
    ``buckets`` rows, so it is broadcast and every other row is dropped
    map-side; keys inside the range but outside the period are dropped again
    after the version step, so the result stays exact.
    """
    bucket = F.pmod(F.col(group_col), F.lit(buckets)) if group_col else F.lit(0)
    hits = df.where(in_period).groupBy(bucket.alias("_range_bucket")).agg(
        F.min(id_col).alias("_lo"), F.max(id_col).alias("_hi")
    )
    tagged = df.withColumn("_range_bucket", bucket)
    cond = (
        (tagged["_range_bucket"] == hits["_range_bucket"])
        & (tagged[id_col] >= hits["_lo"])
        & (tagged[id_col] <= hits["_hi"])
    )
    return tagged.join(F.broadcast(hits), cond, "left_semi").drop("_range_bucket")


def latest_in_period(df: DataFrame, keys: Sequence[str], stamp: str, in_period) -> DataFrame:
    """The latest version of each key, kept only when that version satisfies ``in_period``.

    Only the narrow (key, stamp) pairs of the whole table are shuffled, through
    a partial aggregation.  The period's rows are first reduced to their
    latest row per key (a map-side group limit, so piles of identical copies
    collapse before the shuffle) and kept when that row is also the key's
    latest overall.
    """
    latest = df.groupBy(*keys).agg(F.max(stamp).alias("_latest_stamp"))
    candidates = latest_version(df.where(in_period), keys, stamp)
    joined = candidates.join(latest, list(keys))
    return joined.where(F.col(stamp) == F.col("_latest_stamp")).drop("_latest_stamp")
