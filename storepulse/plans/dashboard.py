"""Dashboard views derived from one store scorecard.

The directors' dashboard shows a company headline, a leaderboard and one
gauge per store.  All three are computed from the same scorecard
DataFrame, so their totals agree.  The scorecard holds one row per store
(and per distinct target set), a size bounded by the store table, so the
leaderboard's global ordering window is cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.measures import attainment_band, axis_max
from storepulse.functions.money import brl_label, caption, gauge_label
from storepulse.operators.ordering import key_order, ranking_columns
from storepulse.operators.versions import current_orders



def _total(column: str):
    return F.coalesce(F.sum(column).cast("decimal(38,2)"), F.lit(0).cast("decimal(38,2)"))


def grand_totals(scorecard: DataFrame) -> DataFrame:
    """Totals of net sales, target and stretch target; nulls skipped, empty gives 0.00."""
    return scorecard.agg(
        _total("net_sales").alias("total_net"),
        _total("target").alias("total_target"),
        _total("stretch_target").alias("total_stretch"),
    )


def target_captions(target: str = "target", stretch: str = "stretch_target") -> dict:
    """Caption columns: the headline's combined one and the gauge's two."""
    return {
        "headline": F.concat(caption("Meta: ", target), caption(" - BigMeta: ", stretch)),
        "target": caption("Meta: ", target),
        "stretch": caption("Big Meta: ", stretch),
    }


def company_headline(scorecard: DataFrame) -> DataFrame:
    """Exactly one row: the three totals, the net label and the target caption."""
    totals = grand_totals(scorecard)
    return totals.select(
        "total_net",
        "total_target",
        "total_stretch",
        brl_label("total_net").alias("net_label"),
        target_captions("total_target", "total_stretch")["headline"].alias("caption"),
    )


def column_maxima(scorecard: DataFrame) -> DataFrame:
    """The highest order count and net sales of a scorecard."""
    return scorecard.agg(F.max("order_count").alias("max_orders"), F.max("net_sales").alias("max_net"))


def _share(value: str, over: Window):
    top = F.max(value).over(over)
    return F.when(top > 0, F.col(value).cast("double") / top.cast("double"))


def store_leaderboard(scorecard: DataFrame) -> DataFrame:
    """Scorecard rows ranked by net sales, with labels and shares of the period maxima."""
    everything = Window.partitionBy()
    ranking = Window.orderBy(*ranking_columns())
    return scorecard.select(
        F.row_number().over(ranking).cast("int").alias("position"),
        "store_id",
        "store_name",
        "order_count",
        "net_sales",
        brl_label("net_sales").alias("net_label"),
        _share("order_count", everything).alias("count_share"),
        _share("net_sales", everything).alias("sales_share"),
    ).orderBy("position")


def target_gauges(scorecard: DataFrame) -> DataFrame:
    """Per-store gauge data: values, axis end, attainment band and labels, by store."""
    captions = target_captions()
    gauges = scorecard.select(
        "store_id",
        "store_name",
        "net_sales",
        "target",
        "stretch_target",
        axis_max("stretch_target").cast("decimal(22,4)").alias("axis_max"),
        attainment_band("net_sales", "target", "stretch_target").alias("band"),
        gauge_label("net_sales").alias("value_label"),
        captions["target"].alias("target_caption"),
        captions["stretch"].alias("stretch_caption"),
    )
    return key_order(gauges, "store_id", "target", "stretch_target")


# Independent DuckDB statements of the three views over a scorecard
# statement substituted for {scorecard}.  Labels are built with DuckDB's
# format(): '{:,.2f}' groups thousands with ',' and translate() swaps the
# separators for the Brazilian style.
COMPANY_HEADLINE_SQL = """
WITH sc AS ({scorecard}), t AS (
  SELECT CAST(coalesce(sum(net_sales), 0) AS DECIMAL(38,2)) AS total_net,
         CAST(coalesce(sum(target), 0) AS DECIMAL(38,2)) AS total_target,
         CAST(coalesce(sum(stretch_target), 0) AS DECIMAL(38,2)) AS total_stretch
  FROM sc)
SELECT total_net, total_target, total_stretch,
       'R$ ' || translate(format('{{:,.2f}}', CAST(total_net AS DOUBLE)), ',.', '.,') AS net_label,
       'Meta: R$ ' || translate(format('{{:,.2f}}', CAST(total_target AS DOUBLE)), ',.', '.,')
       || ' - BigMeta: R$ ' || translate(format('{{:,.2f}}', CAST(total_stretch AS DOUBLE)), ',.', '.,') AS caption
FROM t
"""

STORE_LEADERBOARD_SQL = """
WITH sc AS ({scorecard})
SELECT CAST(row_number() OVER (ORDER BY net_sales DESC NULLS LAST, store_id ASC) AS INTEGER) AS position,
       store_id, store_name, order_count, net_sales,
       'R$ ' || translate(format('{{:,.2f}}', CAST(net_sales AS DOUBLE)), ',.', '.,') AS net_label,
       CASE WHEN max(order_count) OVER () > 0
            THEN CAST(order_count AS DOUBLE) / CAST(max(order_count) OVER () AS DOUBLE) END AS count_share,
       CASE WHEN max(net_sales) OVER () > 0
            THEN CAST(net_sales AS DOUBLE) / CAST(max(net_sales) OVER () AS DOUBLE) END AS sales_share
FROM sc ORDER BY position
"""

TARGET_GAUGES_SQL = """
WITH sc AS ({scorecard})
SELECT store_id, store_name, net_sales, target, stretch_target,
       CAST(stretch_target * 1.05 AS DECIMAL(22,4)) AS axis_max,
       CASE WHEN net_sales >= stretch_target THEN 'stretch_met'
            WHEN net_sales >= target THEN 'target_met'
            WHEN net_sales < target THEN 'below_target' END AS band,
       'R$' || format('{{:,.2f}}', CAST(net_sales AS DOUBLE)) AS value_label,
       'Meta: R$ ' || translate(format('{{:,.2f}}', CAST(target AS DOUBLE)), ',.', '.,') AS target_caption,
       'Big Meta: R$ ' || translate(format('{{:,.2f}}', CAST(stretch_target AS DOUBLE)), ',.', '.,') AS stretch_caption
FROM sc ORDER BY store_id
"""


def currency_labels(current: DataFrame) -> DataFrame:
    """Both label styles for the amount of every order's latest-loaded row in the live table."""
    latest = current_orders(current.select("store_id", "order_id", "amount", "loaded_at"))
    return latest.select(
        "store_id", "order_id", "amount", brl_label("amount").alias("brl_label"), gauge_label("amount").alias("gauge_label")
    )


CURRENCY_LABELS_SQL = """
SELECT CAST(store_id AS INTEGER) AS store_id, order_id, amount,
       'R$ ' || translate(format('{:,.2f}', CAST(amount AS DOUBLE)), ',.', '.,') AS brl_label,
       'R$' || format('{:,.2f}', CAST(amount AS DOUBLE)) AS gauge_label
FROM (SELECT *, row_number() OVER (PARTITION BY store_id, order_id ORDER BY loaded_at DESC) AS rn FROM order_current)
WHERE rn = 1
"""
