"""Checks on the stores' monthly goals: the pace a store needs to reach its target, and goal rows to correct."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.dates import first_of_month, in_month, month_start, ntz_literal
from storepulse.plans.curation import goal_normalization
from storepulse.plans.history import without_outliers
from storepulse.plans.sales import all_current_sales, current_returns
from storepulse.session import worked_out_once


def target_pace(current: DataFrame, archive: DataFrame, movements: DataFrame, goals: DataFrame, as_of: dt.date) -> DataFrame:
    """Per store: net sales of ``as_of``'s month through the end of that day, and what each remaining day must bring.

    Stores with a goal row but no sale or return yet are listed too.  The target is null
    when the month's goal rows are missing or disagree.
    """
    start, after = first_of_month(as_of), as_of + dt.timedelta(days=1)
    days_left = calendar.monthrange(as_of.year, as_of.month)[1] - as_of.day

    def so_far(column: str):
        return (F.col(column) >= ntz_literal(start)) & (F.col(column) < ntz_literal(after))

    sales = all_current_sales(current, archive, period=(start, after)).where(so_far("issued_at"))
    returns = current_returns(movements, (start, after)).where(so_far("documented_at"))
    sold = sales.groupBy("store_id").agg(F.sum("amount").alias("sold"))
    returned = returns.groupBy("store_id").agg(F.sum("amount").alias("returned"))
    targets = goal_normalization(goals.where(in_month("goal_month", as_of))).select("store_id", "target")
    joined = sold.join(returned, "store_id", "full_outer").join(targets, "store_id", "full_outer")
    net = (F.coalesce("sold", F.lit(0)) - F.coalesce("returned", F.lit(0))).cast("decimal(29,2)")
    missing = F.greatest(F.col("target") - F.col("net_sales"), F.lit(0)).cast("double")
    return joined.withColumn("net_sales", net).select(
        "store_id",
        "net_sales",
        "target",
        F.lit(days_left).alias("days_left"),
        (F.col("net_sales").cast("double") / F.lit(as_of.day)).alias("sold_per_day"),
        F.when(F.col("target").isNotNull(), missing / F.nullif(F.lit(days_left), F.lit(0))).alias("needed_per_day"),
    )


def target_quality(current: DataFrame, archive: DataFrame, goals: DataFrame, max_gap: float = 0.4) -> DataFrame:
    """Goal rows whose stretch target is below the target, or whose ticket target is out of line with actual tickets.

    The actual average ticket is taken over the store's latest twelve months with sales
    up to the goal's month, without single orders far above the store's usual amounts.
    """
    sold = worked_out_once(all_current_sales(current, archive).where("amount is not null").select("store_id", "issued_at", "amount"))
    priced = without_outliers(sold).where("issued_at is not null")
    months = priced.groupBy("store_id", month_start("issued_at").alias("month")).agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n")
    )
    by_month = Window.partitionBy("store_id").orderBy("month")
    year = by_month.rowsBetween(-11, 0)
    tickets = months.select(
        F.col("store_id").alias("_store"),
        F.col("month").alias("_from"),
        F.lead("month").over(by_month).alias("_until"),
        (F.sum("amount").over(year).cast("double") / F.sum("n").over(year)).alias("average_ticket"),
    )
    month = month_start("goal_month")
    near = (F.col("store_id") == F.col("_store")) & (month >= F.col("_from")) & (F.col("_until").isNull() | (month < F.col("_until")))
    average = F.col("average_ticket")
    off = F.abs(F.col("ticket_target").cast("double") - average) > F.lit(max_gap) * average
    flagged = goals.join(tickets, near, "left").select(
        "store_id", "goal_month", "target", "stretch_target", "ticket_target", "average_ticket",
        F.coalesce(F.col("stretch_target") < F.col("target"), F.lit(False)).alias("stretch_below_target"),
        F.coalesce((average > 0) & off, F.lit(False)).alias("ticket_out_of_line"),
    )
    return flagged.where(F.col("stretch_below_target") | F.col("ticket_out_of_line"))


# Independent DuckDB statements.  {as_of} is an ISO date, {max_gap} a number.
_SALES_SQL = """(
  SELECT * FROM (
    FROM order_current QUALIFY row_number() OVER (PARTITION BY store_id, order_id ORDER BY loaded_at DESC) = 1
    UNION ALL
    FROM order_archive QUALIFY row_number() OVER (PARTITION BY store_id, order_id ORDER BY loaded_at DESC) = 1)
  WHERE status = 'MA' AND nature = 'VM')"""

TARGET_PACE_SQL = """
WITH facts AS (
  SELECT store_id, issued_at AS dated, amount FROM """ + _SALES_SQL + """
  UNION ALL
  SELECT store_id, documented_at, -amount
  FROM (FROM stock_movements QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY updated_at DESC) = 1)
  WHERE nature = 'DC' AND state = 'CL' AND print_only = 'N'
), net AS (
  SELECT store_id, coalesce(sum(amount), 0) AS net_sales FROM facts
  WHERE dated >= date_trunc('month', DATE '{as_of}') AND dated < DATE '{as_of}' + INTERVAL 1 DAY GROUP BY store_id
), goal AS (
  SELECT store_id, CASE WHEN count(DISTINCT (target, stretch_target, ticket_target)) = 1 THEN any_value(target) END AS target
  FROM store_goals WHERE date_trunc('month', goal_month) = date_trunc('month', DATE '{as_of}') GROUP BY store_id
), both_sides AS (
  SELECT store_id, coalesce(net_sales, 0) AS net_sales, target, CAST(day(last_day(DATE '{as_of}')) - day(DATE '{as_of}') AS INTEGER) AS days_left
  FROM net FULL OUTER JOIN goal USING (store_id)
)
SELECT CAST(store_id AS INTEGER), CAST(net_sales AS DECIMAL(29,2)), target, days_left,
       CAST(net_sales AS DOUBLE) / day(DATE '{as_of}'),
       CASE WHEN target IS NULL OR days_left = 0 THEN NULL WHEN net_sales >= target THEN 0.0::DOUBLE
            ELSE CAST(target - net_sales AS DOUBLE) / days_left END
FROM both_sides
"""

TARGET_QUALITY_SQL = """
WITH priced AS (FROM """ + _SALES_SQL + """ WHERE amount IS NOT NULL),
typical AS (SELECT store_id, quantile_disc(amount, 0.99) AS p99 FROM priced GROUP BY store_id),
months AS (
  SELECT store_id, date_trunc('month', issued_at) AS month, sum(amount) AS amount, count(*) AS n
  FROM priced JOIN typical USING (store_id) WHERE amount <= 10 * p99 AND issued_at IS NOT NULL GROUP BY ALL
), goal_rows AS (SELECT *, row_number() OVER () AS id FROM store_goals),
ranked AS (
  SELECT g.id, m.amount, m.n, row_number() OVER (PARTITION BY g.id ORDER BY m.month DESC) AS back
  FROM goal_rows g JOIN months m ON m.store_id = g.store_id AND m.month <= g.goal_month
), tickets AS (SELECT id, CAST(sum(amount) AS DOUBLE) / sum(n) AS average_ticket FROM ranked WHERE back <= 12 GROUP BY id)
SELECT * FROM (
  SELECT CAST(store_id AS INTEGER), goal_month, target, stretch_target, ticket_target, average_ticket,
         coalesce(stretch_target < target, false) AS stretch_below_target,
         coalesce(average_ticket > 0 AND abs(CAST(ticket_target AS DOUBLE) - average_ticket) > {max_gap} * average_ticket, false)
           AS ticket_out_of_line
  FROM goal_rows LEFT JOIN tickets USING (id))
WHERE stretch_below_target OR ticket_out_of_line
"""
