"""Finance ledger reports.

The ledger holds one row per (fiscal year, scenario, business unit,
account, cost centre) booking with one signed amount column per calendar
month, ``m01`` to ``m12``; unbooked months are null.  Reports either sum a
row's cells across columns (when the month does not matter) or unpivot to
one row per booked cell (when it does).  Codes are compared exactly, so odd
spellings such as ``ACTUALS`` or ``FY2024`` form their own groups or drop
out of filters, and repeated ledger rows all count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.operators.aggregates import ledger_totals
from storepulse.operators.filters import code_filter, exclude_code
from storepulse.operators.reshape import row_total, unpivot_months
from storepulse.sources.schemas import MONTH_COLUMNS

KEYS = ["fiscal_year", "scenario", "business_unit", "account", "cost_center"]
SCENARIOS = ["Actuals", "Budget", "Forecast"]


def ledger_long(ledger: DataFrame) -> DataFrame:
    """One row per ledger row and booked month: keys, ``month``, ``month_number``, ``amount``."""
    long = unpivot_months(ledger.select(*KEYS, *MONTH_COLUMNS), KEYS, MONTH_COLUMNS)
    return long.select(
        *KEYS,
        "month",
        F.substring("month", 2, 2).cast("int").alias("month_number"),
        F.col("amount").cast("decimal(18,2)").alias("amount"),
    )


def _sum38(c):
    return F.sum(c).cast("decimal(38,2)")


def scenario_sales(ledger: DataFrame, fiscal_year: str = "2023") -> DataFrame:
    """Yearly ``Sales`` per (scenario, business_unit) for one fiscal year."""
    rows = ledger.where(code_filter(fiscal_year=fiscal_year, account="Sales"))
    totals = rows.groupBy("scenario", "business_unit").agg(_sum38(row_total(MONTH_COLUMNS)).alias("amount"))
    return totals.where(F.col("amount").isNotNull())


def monthly_scenario_series(ledger: DataFrame, fiscal_year: str = "2023", business_unit: str = "Software") -> DataFrame:
    """Unaggregated monthly ``Sales`` cells of one business unit and year, per scenario."""
    rows = ledger.where(code_filter(fiscal_year=fiscal_year, account="Sales", business_unit=business_unit))
    return ledger_long(rows).select("scenario", "month", "amount")


def yearly_account_actuals(ledger: DataFrame) -> DataFrame:
    """Per (account, fiscal_year): sum of absolute monthly ``Actuals`` of every account but ``Sales``."""
    rows = exclude_code(ledger.where(code_filter(scenario="Actuals")), "account", "Sales")
    totals = rows.groupBy("account", "fiscal_year").agg(_sum38(row_total(MONTH_COLUMNS, absolute=True)).alias("amount"))
    return totals.where(F.col("amount").isNotNull())


def ledger_rejection():
    """The first rule a ledger row breaks, or null when it is standard."""
    return (
        F.when(~F.coalesce(F.col("fiscal_year").rlike(r"^[0-9]{4}\z"), F.lit(False)), F.lit("bad_year"))
        .when(~F.coalesce(F.col("scenario").isin(*SCENARIOS), F.lit(False)), F.lit("bad_scenario"))
        .when(F.col("business_unit").isNull(), F.lit("null_business_unit"))
    )


def ledger_ingest(ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the ledger into standard rows and quarantined rows with their reason."""
    tagged = ledger.withColumn("reason", ledger_rejection())
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.where(F.col("reason").isNotNull())
    return valid, quarantine


def ledger_scenario_pivot(ledger: DataFrame) -> DataFrame:
    """Actuals beside budget and forecast per (year, unit, account), with variances."""
    rows = ledger.where(F.col("scenario").isin(*SCENARIOS)).withColumn("row_total", row_total(MONTH_COLUMNS))
    sums = {
        s.lower(): _sum38(F.when(F.col("scenario") == F.lit(s), F.col("row_total"))).alias(s.lower())
        for s in SCENARIOS
    }
    pivot = rows.groupBy("fiscal_year", "business_unit", "account").agg(*sums.values())
    return pivot.select(
        "fiscal_year",
        "business_unit",
        "account",
        "actuals",
        "budget",
        "forecast",
        (F.col("actuals") - F.col("budget")).cast("decimal(38,2)").alias("budget_variance"),
        (F.col("actuals") - F.col("forecast")).cast("decimal(38,2)").alias("forecast_variance"),
    )


def year_end_outlook(ledger: DataFrame, closed_through: dt.date) -> DataFrame:
    """Per (unit, account): booked actuals through the last closed month plus the forecast of the year's later months, against the budget."""
    closed = closed_through.month
    rows = ledger.where(code_filter(fiscal_year=f"{closed_through.year:04d}") & F.col("scenario").isin(*SCENARIOS))
    cells = {"Actuals": MONTH_COLUMNS[:closed], "Forecast": MONTH_COLUMNS[closed:], "Budget": MONTH_COLUMNS}
    amount = lambda s: row_total(cells[s]) if cells[s] else F.lit(None).cast("decimal(18,2)")
    sums = rows.groupBy("business_unit", "account").agg(
        *[_sum38(F.when(F.col("scenario") == s, amount(s))).alias(name)
          for s, name in (("Actuals", "actual_to_date"), ("Forecast", "forecast_rest"), ("Budget", "budget"))]
    )
    both = F.coalesce("actual_to_date", F.lit(0)) + F.coalesce("forecast_rest", F.lit(0))
    outlook = F.when(F.coalesce("actual_to_date", "forecast_rest").isNotNull(), both).cast("decimal(38,2)")
    return sums.withColumn("outlook", outlook).select(
        "business_unit", "account", "actual_to_date", "forecast_rest", "outlook", "budget",
        (F.col("outlook") - F.col("budget")).cast("decimal(38,2)").alias("budget_variance"),
    )


def ledger_quarterly_totals(ledger: DataFrame) -> DataFrame:
    """Amount and booked-cell count per (year, scenario, unit, account, calendar quarter)."""
    long = ledger_long(ledger).withColumn("quarter", (F.floor((F.col("month_number") - 1) / 3) + 1).cast("int"))
    return ledger_totals(long, ["fiscal_year", "scenario", "business_unit", "account", "quarter"])


def ledger_monthly_totals(ledger: DataFrame) -> DataFrame:
    """Amount and booked-cell count per (year, scenario, account, month) across units and cost centres."""
    return ledger_totals(ledger_long(ledger), ["fiscal_year", "scenario", "account", "month_number"])


def ledger_ytd_cumulative(ledger: DataFrame) -> DataFrame:
    """Month amount and year-to-date running total per (year, scenario, unit, account)."""
    group = ["fiscal_year", "scenario", "business_unit", "account"]
    monthly = ledger_long(ledger).groupBy(*group, "month_number").agg(_sum38("amount").alias("month_amount"))
    w = Window.partitionBy(*group).orderBy("month_number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("ytd_amount", F.sum("month_amount").over(w).cast("decimal(38,2)"))


def ledger_missing_cells(ledger: DataFrame) -> DataFrame:
    """Null month cells per ledger line: counts, wholly empty rows and the first unbooked month."""
    null_count = sum((F.col(m).isNull().cast("int") for m in MONTH_COLUMNS), F.lit(0))
    first_null = None
    for i, m in reversed(list(enumerate(MONTH_COLUMNS, start=1))):
        first_null = F.when(F.col(m).isNull(), F.lit(i)) if first_null is None else F.when(F.col(m).isNull(), F.lit(i)).otherwise(first_null)
    rows = ledger.select(*KEYS, null_count.alias("nulls"), first_null.alias("first_null"))
    return rows.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("nulls").cast("bigint").alias("null_cells"),
        F.sum((F.col("nulls") == len(MONTH_COLUMNS)).cast("int")).cast("bigint").alias("empty_rows"),
        F.min("first_null").cast("int").alias("first_null_month"),
    )


def ledger_duplicate_keys(ledger: DataFrame) -> DataFrame:
    """Ledger lines booked more than once, split into exact repeats and differing rows.

    Distinct rows are counted by grouping on every column first (nulls
    group together there, unlike ``count(DISTINCT ...)``), so both steps are
    partial aggregations.
    """
    all_columns = KEYS + MONTH_COLUMNS
    copies = ledger.groupBy(*all_columns).agg(F.count(F.lit(1)).alias("copies"))
    per_key = copies.groupBy(*KEYS).agg(
        F.sum("copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_key.where(F.col("rows") > 1).withColumn("exact_repeats", F.col("rows") - F.col("distinct_rows"))


def ledger_account_share(ledger: DataFrame) -> DataFrame:
    """Each account's share of its business unit's absolute booked volume per year and scenario."""
    group = ["fiscal_year", "scenario", "business_unit"]
    per_account = (
        ledger.groupBy(*group, "account")
        .agg(_sum38(row_total(MONTH_COLUMNS, absolute=True)).alias("account_volume"))
        .where(F.col("account_volume").isNotNull())
    )
    unit = Window.partitionBy(*group)
    with_unit = per_account.withColumn("unit_volume", F.sum("account_volume").over(unit).cast("decimal(38,2)"))
    return with_unit.withColumn(
        "share",
        F.when(F.col("unit_volume") != 0, F.col("account_volume").cast("double") / F.col("unit_volume").cast("double")),
    )


# Independent DuckDB statements.  DuckDB's UNPIVOT drops null cells, which
# is the ledger_long rule.  Placeholders: {fiscal_year}, {business_unit}.
LEDGER_LONG_SQL = """
SELECT fiscal_year, scenario, business_unit, account, cost_center, month,
       CAST(substr(month, 2, 2) AS INTEGER) AS month_number, CAST(amount AS DECIMAL(18,2)) AS amount
FROM (UNPIVOT (SELECT fiscal_year, scenario, business_unit, account, cost_center,
                      m01, m02, m03, m04, m05, m06, m07, m08, m09, m10, m11, m12 FROM finance_ledger)
      ON m01, m02, m03, m04, m05, m06, m07, m08, m09, m10, m11, m12 INTO NAME month VALUE amount)
"""

SCENARIO_SALES_SQL = """
SELECT scenario, business_unit, CAST(sum(amount) AS DECIMAL(38,2)) AS amount
FROM (""" + LEDGER_LONG_SQL + """)
WHERE fiscal_year = '{fiscal_year}' AND account = 'Sales'
GROUP BY scenario, business_unit
"""

MONTHLY_SCENARIO_SERIES_SQL = """
SELECT scenario, month, amount FROM (""" + LEDGER_LONG_SQL + """)
WHERE fiscal_year = '{fiscal_year}' AND account = 'Sales' AND business_unit = '{business_unit}'
"""

YEARLY_ACCOUNT_ACTUALS_SQL = """
SELECT account, fiscal_year, CAST(sum(abs(amount)) AS DECIMAL(38,2)) AS amount
FROM (""" + LEDGER_LONG_SQL + """)
WHERE scenario = 'Actuals' AND account <> 'Sales'
GROUP BY account, fiscal_year
"""

LEDGER_INGEST_SQL = """
SELECT * FROM finance_ledger
WHERE regexp_full_match(fiscal_year, '[0-9]{{4}}') AND scenario IN ('Actuals', 'Budget', 'Forecast')
  AND business_unit IS NOT NULL
"""

LEDGER_SCENARIO_PIVOT_SQL = """
WITH rows AS (
  SELECT fiscal_year, business_unit, account, scenario,
         CASE WHEN coalesce(m01, m02, m03, m04, m05, m06, m07, m08, m09, m10, m11, m12) IS NOT NULL THEN
           coalesce(m01,0)+coalesce(m02,0)+coalesce(m03,0)+coalesce(m04,0)+coalesce(m05,0)+coalesce(m06,0)
           +coalesce(m07,0)+coalesce(m08,0)+coalesce(m09,0)+coalesce(m10,0)+coalesce(m11,0)+coalesce(m12,0) END AS total
  FROM finance_ledger WHERE scenario IN ('Actuals', 'Budget', 'Forecast')
), p AS (
  SELECT fiscal_year, business_unit, account,
         CAST(sum(total) FILTER (WHERE scenario = 'Actuals') AS DECIMAL(38,2)) AS actuals,
         CAST(sum(total) FILTER (WHERE scenario = 'Budget') AS DECIMAL(38,2)) AS budget,
         CAST(sum(total) FILTER (WHERE scenario = 'Forecast') AS DECIMAL(38,2)) AS forecast
  FROM rows GROUP BY fiscal_year, business_unit, account
)
SELECT *, CAST(actuals - budget AS DECIMAL(38,2)) AS budget_variance,
       CAST(actuals - forecast AS DECIMAL(38,2)) AS forecast_variance FROM p
"""

LEDGER_QUARTERLY_TOTALS_SQL = """
SELECT fiscal_year, scenario, business_unit, account, CAST((month_number + 2) // 3 AS INTEGER) AS quarter,
       CAST(sum(amount) AS DECIMAL(38,2)) AS amount, count(*) AS cells
FROM (""" + LEDGER_LONG_SQL + """)
GROUP BY ALL
"""

LEDGER_MONTHLY_TOTALS_SQL = """
SELECT fiscal_year, scenario, account, month_number, CAST(sum(amount) AS DECIMAL(38,2)) AS amount, count(*) AS cells
FROM (""" + LEDGER_LONG_SQL + """)
GROUP BY ALL
"""

LEDGER_YTD_CUMULATIVE_SQL = """
WITH m AS (
  SELECT fiscal_year, scenario, business_unit, account, month_number, sum(amount) AS month_amount
  FROM (""" + LEDGER_LONG_SQL + """) GROUP BY ALL
)
SELECT a.fiscal_year, a.scenario, a.business_unit, a.account, a.month_number,
       CAST(a.month_amount AS DECIMAL(38,2)) AS month_amount,
       CAST(sum(b.month_amount) AS DECIMAL(38,2)) AS ytd_amount
FROM m a JOIN m b
  ON a.fiscal_year = b.fiscal_year AND a.scenario = b.scenario
 AND a.business_unit IS NOT DISTINCT FROM b.business_unit AND a.account = b.account
 AND b.month_number <= a.month_number
GROUP BY a.fiscal_year, a.scenario, a.business_unit, a.account, a.month_number, a.month_amount
"""

LEDGER_MISSING_CELLS_SQL = """
WITH cells AS (
  SELECT fiscal_year, scenario, business_unit, account, cost_center, r, month, amount
  FROM (SELECT row_number() OVER () AS r, * FROM finance_ledger)
  UNPIVOT INCLUDE NULLS (amount FOR month IN (m01, m02, m03, m04, m05, m06, m07, m08, m09, m10, m11, m12))
), per_row AS (
  SELECT fiscal_year, scenario, business_unit, account, cost_center, r,
         count(*) FILTER (WHERE amount IS NULL) AS nulls,
         min(CAST(substr(month, 2, 2) AS INTEGER)) FILTER (WHERE amount IS NULL) AS first_null
  FROM cells GROUP BY ALL
)
SELECT fiscal_year, scenario, business_unit, account, cost_center, count(*) AS rows,
       CAST(sum(nulls) AS BIGINT) AS null_cells, count(*) FILTER (WHERE nulls = 12) AS empty_rows,
       CAST(min(first_null) AS INTEGER) AS first_null_month
FROM per_row GROUP BY fiscal_year, scenario, business_unit, account, cost_center
"""

LEDGER_DUPLICATE_KEYS_SQL = """
WITH d AS (SELECT DISTINCT * FROM finance_ledger)
SELECT l.fiscal_year, l.scenario, l.business_unit, l.account, l.cost_center, l.rows, d.distinct_rows,
       l.rows - d.distinct_rows AS exact_repeats
FROM (SELECT fiscal_year, scenario, business_unit, account, cost_center, count(*) AS rows
      FROM finance_ledger GROUP BY ALL HAVING count(*) > 1) l
JOIN (SELECT fiscal_year, scenario, business_unit, account, cost_center, count(*) AS distinct_rows
      FROM d GROUP BY ALL) d
  ON l.fiscal_year = d.fiscal_year AND l.scenario = d.scenario
 AND l.business_unit IS NOT DISTINCT FROM d.business_unit AND l.account = d.account
 AND l.cost_center = d.cost_center
"""

LEDGER_ACCOUNT_SHARE_SQL = """
WITH v AS (
  SELECT fiscal_year, scenario, business_unit, account, sum(abs(amount)) AS account_volume
  FROM (""" + LEDGER_LONG_SQL + """) GROUP BY ALL
)
SELECT fiscal_year, scenario, business_unit, account, CAST(account_volume AS DECIMAL(38,2)) AS account_volume,
       CAST(sum(account_volume) OVER (PARTITION BY fiscal_year, scenario, business_unit) AS DECIMAL(38,2)) AS unit_volume,
       CASE WHEN sum(account_volume) OVER (PARTITION BY fiscal_year, scenario, business_unit) <> 0
            THEN CAST(account_volume AS DOUBLE)
                 / CAST(sum(account_volume) OVER (PARTITION BY fiscal_year, scenario, business_unit) AS DOUBLE) END AS share
FROM v
"""

# {year} is the four-digit year and {closed} the number of the last closed month.
YEAR_END_OUTLOOK_SQL = """
WITH cells AS (
  SELECT business_unit, account, scenario, unnest(range(1, 13)) AS m,
         unnest([m01, m02, m03, m04, m05, m06, m07, m08, m09, m10, m11, m12]) AS amount
  FROM finance_ledger WHERE fiscal_year = '{year}' AND scenario IN ('Actuals', 'Forecast', 'Budget')),
sums AS (
  SELECT business_unit, account,
         sum(amount) FILTER (scenario = 'Actuals' AND m <= {closed}) AS a,
         sum(amount) FILTER (scenario = 'Forecast' AND m > {closed}) AS f,
         sum(amount) FILTER (scenario = 'Budget') AS b
  FROM cells GROUP BY ALL)
SELECT business_unit, account, a, f, coalesce(a + f, a, f), b, coalesce(a + f, a, f) - b FROM sums
"""
