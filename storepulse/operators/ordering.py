"""Result orderings of the reports; nulls always sort last."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def report_order(scorecard: DataFrame) -> DataFrame:
    """Net sales ascending with nulls last, then store descending (target values break ties).

    A scorecard has one row per store and target set, so it is gathered into
    one partition and sorted there, which spares the sampling pass a
    distributed sort runs first.
    """
    return scorecard.repartition(1).orderBy(
        F.col("net_sales").asc_nulls_last(),
        F.col("store_id").desc(),
        F.col("target").asc_nulls_last(),
        F.col("stretch_target").asc_nulls_last(),
        F.col("ticket_target").asc_nulls_last(),
    )


def key_order(df: DataFrame, *keys: str) -> DataFrame:
    """Ascending by ``keys``, nulls last."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def ranking_columns():
    """Net sales descending with nulls last, ties broken by store ascending."""
    return [F.col("net_sales").desc_nulls_last(), F.col("store_id").asc()]


def ranking_order(scorecard: DataFrame) -> DataFrame:
    return scorecard.orderBy(*ranking_columns())
