"""The lateness rule of the live streams.

Rows arrive in load-time order.  The watermark ``W`` of a row is the
greatest event time among rows loaded strictly before it; a row is late
when its event time is null or more than ``allowed`` earlier than ``W``.
Late rows are ignored by the live reports.  ``W`` is exact per row, not
per micro-batch: within a batch it comes from ``max_before`` and the
greatest event time of earlier batches is carried in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.operators.prefix import max_before
from storepulse.session import worked_out_once

ALLOWED_LATENESS = dt.timedelta(hours=48)


def flag_late(
    rows: DataFrame,
    event_col: str,
    load_col: str,
    earlier: DataFrame | None = None,
    allowed: dt.timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Add ``watermark`` (W), ``late`` and ``behind_hours`` (W minus event time, in hours).

    ``earlier`` holds the greatest event time of each load time of earlier
    batches, under the same two column names.
    """
    seen = rows.select(load_col, event_col)
    w = max_before(seen if earlier is None else seen.unionByName(earlier), load_col, event_col, "watermark")
    tagged = rows.join(w, load_col, "left")
    limit = F.col("watermark") - F.lit(allowed)
    late = F.col(event_col).isNull() | F.coalesce(F.col(event_col) < limit, F.lit(False))
    behind = F.timestamp_diff("MICROSECOND", F.col(event_col), F.col("watermark")).cast("double") / F.lit(3_600_000_000.0)
    return tagged.withColumn("late", late).withColumn("behind_hours", behind)


def split_by_hour(
    rows: DataFrame,
    event_col: str,
    load_col: str,
    earlier: DataFrame,
    allowed: dt.timedelta = ALLOWED_LATENESS,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``rows`` that are surely not late, the others, and all marks (load and event time) that ``W`` depends on.

    Load hours are few, so their greatest event times are broadcast, and no row is
    shuffled.  A row is in time if even ``W`` at the end of its hour lets it pass.  One
    that is no later than the events of earlier hours cannot raise ``W``, so only the
    others leave a mark, and the greatest of each hour.
    """
    hour = F.unix_date(F.to_date(load_col)) * 24 + F.hour(load_col)
    seen = rows.select(load_col, event_col).unionByName(earlier)
    hours = worked_out_once(seen.groupBy(hour.alias("_hour")).agg(F.max(event_col).alias("_greatest")))
    bounds = hours.join(max_before(hours, "_hour", "_greatest", "_before"), "_hour", "left")
    bounded = rows.withColumn("_hour", hour).join(F.broadcast(bounds), "_hour", "left")
    event = F.col(event_col)
    in_time = F.coalesce(event >= F.greatest("_before", "_greatest") - F.lit(allowed), F.lit(False))
    raises = F.coalesce(event > F.col("_before"), F.lit(True)) | (event == F.col("_greatest"))
    return (
        bounded.where(in_time).select(*rows.columns),
        bounded.where(~in_time).select(*rows.columns),
        bounded.where(event.isNotNull() & raises).select(load_col, event_col),
    )
