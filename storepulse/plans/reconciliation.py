"""Month-end check of the finance ledger against what the stores sold, took back and were asked to sell."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.dates import month_start
from storepulse.plans.curation import goal_normalization
from storepulse.plans.ledger import ledger_long
from storepulse.plans.sales import current_returns, sales_once

SUMS = ["booked_sales", "gross_sales", "booked_returns", "returned_amount", "budgeted_sales", "goal_total"]


def _booked(cells: DataFrame) -> DataFrame:
    """Per month, the unit's booked sales and returns (which the books carry as negative amounts) and its sales budget."""

    def cell(scenario: str, account: str):
        return F.sum(F.when((F.col("scenario") == scenario) & (F.col("account") == account), F.col("amount")))

    month = F.make_date(F.col("fiscal_year").cast("int"), F.col("month_number"), F.lit(1))
    return cells.groupBy(month.alias("month")).agg(
        cell("Actuals", "Sales").alias("booked_sales"),
        (-cell("Actuals", "Returns")).alias("booked_returns"),
        cell("Budget", "Sales").alias("budgeted_sales"),
    )


def finance_reconciliation(current: DataFrame, archive: DataFrame, movements: DataFrame, goals: DataFrame, ledger: DataFrame,
                           business_unit: str) -> DataFrame:
    """Per month: booked against actual sales and returns, and the stores' targets against the sales budget.

    An order in both order tables counts once.  A sum is null when nothing contributes to it,
    and so is a gap with one side missing; months without any sum are left out.
    """
    standard = ledger.where((F.col("business_unit") == business_unit) & F.col("fiscal_year").rlike(r"^[0-9]{4}\z"))
    sales, returns = sales_once(current, archive), current_returns(movements)
    sides = [
        _booked(ledger_long(standard)),
        sales.where("issued_at is not null").groupBy(month_start("issued_at").alias("month")).agg(F.sum("amount").alias("gross_sales")),
        returns.where("documented_at is not null").groupBy(month_start("documented_at").alias("month")).agg(
            F.sum("amount").alias("returned_amount")),
        goal_normalization(goals).groupBy("month").agg(F.sum("target").alias("goal_total")),
    ]
    joined = reduce(lambda left, right: left.join(right, "month", "full_outer"), sides)
    money = "decimal(38,2)"
    sums = joined.select("month", *[F.col(c).cast(money).alias(c) for c in SUMS]).where(F.coalesce(*SUMS).isNotNull())

    def gap(one: str, other: str):
        return (F.col(one) - F.col(other)).cast(money)

    return sums.select(
        "month",
        "booked_sales", "gross_sales", gap("booked_sales", "gross_sales").alias("sales_gap"),
        "booked_returns", "returned_amount", gap("booked_returns", "returned_amount").alias("returns_gap"),
        "budgeted_sales", "goal_total", gap("goal_total", "budgeted_sales").alias("goal_gap"),
    )


# Independent DuckDB statement.  {business_unit} is a text.
FINANCE_RECONCILIATION_SQL = """
WITH cells AS (
  SELECT make_date(CAST(fiscal_year AS INTEGER), CAST(substr(cell, 2) AS INTEGER), 1) AS month, scenario, account, amount
  FROM (UNPIVOT (SELECT * FROM finance_ledger WHERE business_unit = '{business_unit}' AND regexp_full_match(fiscal_year, '[0-9]{{4}}'))
        ON m01, m02, m03, m04, m05, m06, m07, m08, m09, m10, m11, m12 INTO NAME cell VALUE amount)
), orders_once AS (
  FROM (SELECT 1 AS live, * FROM order_current UNION ALL SELECT 0, * FROM order_archive)
  QUALIFY row_number() OVER (PARTITION BY store_id, order_id ORDER BY loaded_at DESC, live DESC) = 1
), amounts AS (
  SELECT month, 'booked_sales' AS kind, amount FROM cells WHERE scenario = 'Actuals' AND account = 'Sales'
  UNION ALL SELECT month, 'booked_returns', -amount FROM cells WHERE scenario = 'Actuals' AND account = 'Returns'
  UNION ALL SELECT month, 'budgeted_sales', amount FROM cells WHERE scenario = 'Budget' AND account = 'Sales'
  UNION ALL SELECT date_trunc('month', issued_at), 'gross_sales', amount FROM orders_once WHERE status = 'MA' AND nature = 'VM'
  UNION ALL SELECT date_trunc('month', documented_at), 'returned_amount', amount
  FROM (FROM stock_movements QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY updated_at DESC) = 1)
  WHERE nature = 'DC' AND state = 'CL' AND print_only = 'N'
  UNION ALL SELECT month, 'goal_total', any_value(target) FROM (
    SELECT DISTINCT store_id, date_trunc('month', goal_month) AS month, target, stretch_target, ticket_target FROM store_goals)
  GROUP BY store_id, month HAVING count(*) = 1
), sums AS (
  SELECT CAST(month AS DATE) AS month,
         sum(amount) FILTER (kind = 'booked_sales') AS bs, sum(amount) FILTER (kind = 'gross_sales') AS gs,
         sum(amount) FILTER (kind = 'booked_returns') AS br, sum(amount) FILTER (kind = 'returned_amount') AS ra,
         sum(amount) FILTER (kind = 'budgeted_sales') AS bb, sum(amount) FILTER (kind = 'goal_total') AS gt
  FROM amounts WHERE month IS NOT NULL AND amount IS NOT NULL GROUP BY 1
)
SELECT month, bs, gs, bs - gs, br, ra, br - ra, bb, gt, gt - bb FROM sums
"""
