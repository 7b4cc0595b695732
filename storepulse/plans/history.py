"""Sales history over the whole extract span: daily, monthly and profile reports.

Sales are the current (latest-loaded) rows of both order tables with status
``MA`` and nature ``VM`` exactly; an order in both tables counts twice.
Returns are current movement documents that are closed customer returns.
Calendar periods are whole days or whole months here, unlike the
scorecard's period end at 00:00.

Facts are aggregated to (store, day) or (store, month) before any join or
window, so windows run over at most a few thousand rows per store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.codes import is_return, is_sale
from storepulse.functions.dates import month_start
from storepulse.functions.measures import safe_ratio
from storepulse.operators.quantiles import nearest_rank
from storepulse.plans.curation import goal_normalization
from storepulse.plans.sales import all_current_sales, current_returns, sales_once
from storepulse.session import worked_out_once


def _zero(scale: str = "decimal(28,2)"):
    return F.lit(0).cast(scale)


def dated_sales(current: DataFrame, archive: DataFrame) -> DataFrame:
    return all_current_sales(current, archive).where(F.col("issued_at").isNotNull())


def dated_returns(movements: DataFrame) -> DataFrame:
    return current_returns(movements).where(F.col("documented_at").isNotNull())


def daily_store_sales(current: DataFrame, archive: DataFrame) -> DataFrame:
    """Sales count and gross per (store, calendar day)."""
    return dated_sales(current, archive).groupBy("store_id", F.to_date("issued_at").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("amount").cast("decimal(28,2)").alias("gross_sales")
    )


def company_daily_totals(current: DataFrame, archive: DataFrame, movements: DataFrame) -> DataFrame:
    """Company-wide sales, returns and net per calendar day, all stores included."""
    sales = dated_sales(current, archive).groupBy(F.to_date("issued_at").alias("day")).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("amount").alias("gross_sales")
    )
    returns = dated_returns(movements).groupBy(F.to_date("documented_at").alias("day")).agg(
        F.sum("amount").alias("returned_amount")
    )
    joined = sales.join(returns, "day", "full_outer")
    gross = F.coalesce("gross_sales", _zero()).cast("decimal(28,2)")
    returned = F.coalesce("returned_amount", _zero()).cast("decimal(28,2)")
    return joined.select(
        "day",
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        gross.alias("gross_sales"),
        returned.alias("returned_amount"),
        (gross - returned).cast("decimal(29,2)").alias("net_sales"),
    )


def monthly_sales(current: DataFrame, archive: DataFrame) -> DataFrame:
    """Sales per (store, month): count, gross, priced orders."""
    return dated_sales(current, archive).groupBy("store_id", month_start("issued_at").alias("month")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("amount").alias("gross_sales"),
        F.count("amount").alias("priced_orders"),
    )


def monthly_scorecard_history(current: DataFrame, archive: DataFrame, movements: DataFrame, goals: DataFrame) -> DataFrame:
    """Sales, returns, net, target and attainment for every store and calendar month."""
    return monthly_history_from_current(all_current_sales(current, archive), current_returns(movements), goals)


def planning_history(current: DataFrame, archive: DataFrame, movements: DataFrame, goals: DataFrame, factor: int = 10) -> DataFrame:
    """The monthly history as plans need it.

    An order that is in both tables counts once, and a single order above
    ``factor`` times its store's 99th percentile amount is left out as a mistake.
    Months themselves are never cut, so seasons keep their peaks.
    """
    return monthly_history_from_current(without_outliers(sales_once(current, archive), factor), current_returns(movements), goals)


def without_outliers(sales: DataFrame, factor: int = 10) -> DataFrame:
    """``sales`` without amounts above ``factor`` times their store's 99th percentile; rows without an amount stay."""
    typical = nearest_rank(sales, ["store_id"], "amount", "0.99", out_col="p99").select("store_id", "p99")
    usual = F.coalesce(F.col("amount") <= F.col("p99") * F.lit(factor), F.lit(True))
    return sales.join(typical, "store_id", "left").where(usual).drop("p99")


def mark_outliers(sales: DataFrame, all_sales: DataFrame, factor: int = 10) -> DataFrame:
    """``sales`` with ``listed``: whether ``large_order_outliers`` lists an amount like this, going by the store's ``all_sales``."""
    typical = nearest_rank(all_sales, ["store_id"], "amount", "0.99", out_col="p99").select("store_id", "p99")
    listed = F.coalesce(F.col("amount") > F.col("p99") * F.lit(factor), F.lit(False))
    return sales.join(typical, "store_id", "left").withColumn("listed", listed).drop("p99")


def monthly_history_from_current(sales_rows: DataFrame, return_rows: DataFrame, goals: DataFrame) -> DataFrame:
    """The monthly history over rows that are already current (latest versions).

    ``sales_rows`` may hold any current order rows (non-sales are skipped) and
    ``return_rows`` any current movement documents (non-returns are skipped).
    """
    sales = sales_rows.where(is_sale() & F.col("issued_at").isNotNull()).groupBy(
        "store_id", month_start("issued_at").alias("month")
    ).agg(F.count(F.lit(1)).alias("order_count"), F.sum("amount").alias("gross_sales"))
    returns = return_rows.where(is_return() & F.col("documented_at").isNotNull()).groupBy(
        "store_id", month_start("documented_at").alias("month")
    ).agg(F.sum("amount").alias("returned_amount"))
    goals_m = goal_normalization(goals).select("store_id", "month", "target", "stretch_target")
    joined = sales.join(returns, ["store_id", "month"], "full_outer").join(goals_m, ["store_id", "month"], "left")
    gross = F.coalesce("gross_sales", _zero()).cast("decimal(28,2)")
    returned = F.coalesce("returned_amount", _zero()).cast("decimal(28,2)")
    net = (gross - returned).cast("decimal(29,2)")
    band = (
        F.when(net >= F.col("stretch_target"), F.lit("stretch_met"))
        .when(net >= F.col("target"), F.lit("target_met"))
        .when(F.col("target").isNotNull(), F.lit("below_target"))
    )
    return joined.select(
        "store_id",
        "month",
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        gross.alias("gross_sales"),
        returned.alias("returned_amount"),
        net.alias("net_sales"),
        "target",
        "stretch_target",
        safe_ratio(net, "target").alias("attainment"),
        band.alias("band"),
    )


def _month_index(c: str):
    return F.year(c) * 12 + F.month(c)


def target_streaks(history: DataFrame) -> DataFrame:
    """Per store: longest and current runs of consecutive months meeting the target."""
    by_store = Window.partitionBy("store_id")
    rows = history.select(
        "store_id",
        "month",
        _month_index("month").alias("mi"),
        F.col("band").isin("target_met", "stretch_met").alias("met"),
    ).withColumn("last_mi", F.max("mi").over(by_store)).withColumn("last_month", F.max("month").over(by_store))
    met = rows.where("met")
    order = Window.partitionBy("store_id").orderBy("mi")
    islands = met.withColumn("island", F.col("mi") - F.row_number().over(order))
    runs = islands.groupBy("store_id", "island").agg(
        F.count(F.lit(1)).cast("int").alias("length"), F.max("month").alias("end_month"), F.max("mi").alias("end_mi"),
        F.first("last_mi").alias("last_mi"),
    )
    per_store_runs = runs.groupBy("store_id").agg(
        F.max_by(F.struct("length", "end_mi", "end_month"), F.struct("length", "end_mi")).alias("best"),
        F.max(F.when(F.col("end_mi") == F.col("last_mi"), F.col("length"))).alias("current_run"),
    )
    stores = rows.groupBy("store_id").agg(F.max("last_month").alias("last_month"))
    joined = stores.join(per_store_runs, "store_id", "left")
    return joined.select(
        "store_id",
        F.coalesce(F.col("best.length"), F.lit(0)).cast("int").alias("longest_run"),
        F.col("best.end_month").alias("longest_run_end"),
        "last_month",
        F.coalesce("current_run", F.lit(0)).cast("int").alias("current_run"),
    )


def average_ticket_vs_target(current: DataFrame, archive: DataFrame, goals: DataFrame) -> DataFrame:
    """Average order value per store and month beside the month's ticket target."""
    sales = monthly_sales(current, archive)
    goals_m = goal_normalization(goals).select("store_id", "month", "ticket_target")
    joined = sales.join(goals_m, ["store_id", "month"], "left")
    average = F.when(F.col("priced_orders") > 0, F.col("gross_sales").cast("double") / F.col("priced_orders").cast("double"))
    return joined.select(
        "store_id",
        "month",
        F.col("priced_orders").cast("bigint").alias("priced_orders"),
        average.alias("average_ticket"),
        "ticket_target",
        safe_ratio(average, "ticket_target").alias("ticket_ratio"),
    )


def store_month_rank(history: DataFrame) -> DataFrame:
    """Each store's rank by net sales within its month; ties share a rank."""
    month = Window.partitionBy("month")
    ranking = month.orderBy(F.col("net_sales").desc())
    return history.select(
        "store_id",
        "month",
        "net_sales",
        F.rank().over(ranking).cast("int").alias("rank"),
        F.count(F.lit(1)).over(month).cast("int").alias("stores_in_month"),
    )


def _compare_months(history: DataFrame, months_back: int, name: str) -> DataFrame:
    earlier = history.select("store_id", F.add_months("month", months_back).alias("month"), F.col("net_sales").alias(name))
    joined = history.select("store_id", "month", "net_sales").join(earlier, ["store_id", "month"], "left")
    growth = F.when(
        F.col(name) > 0,
        (F.col("net_sales") - F.col(name)).cast("double") / F.col(name).cast("double"),
    )
    return joined.select("store_id", "month", "net_sales", name, growth.alias("growth"))


def month_over_month_growth(history: DataFrame) -> DataFrame:
    """Net sales against the previous calendar month (gaps are not bridged)."""
    return _compare_months(history, 1, "previous_net")


def year_over_year_growth(history: DataFrame) -> DataFrame:
    """Net sales against the same month one year earlier."""
    return _compare_months(history, 12, "prior_year_net")


def month_to_date_running(current: DataFrame, archive: DataFrame, movements: DataFrame) -> DataFrame:
    """Per store and day: the day's net and the month-to-date net and order count."""
    sales = dated_sales(current, archive).groupBy("store_id", F.to_date("issued_at").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("gross")
    )
    returns = dated_returns(movements).groupBy("store_id", F.to_date("documented_at").alias("day")).agg(
        F.sum("amount").alias("returned")
    )
    days = sales.join(returns, ["store_id", "day"], "full_outer").select(
        "store_id",
        "day",
        F.coalesce("orders", F.lit(0)).alias("orders"),
        (F.coalesce("gross", _zero()) - F.coalesce("returned", _zero())).cast("decimal(29,2)").alias("day_net"),
    )
    w = (
        Window.partitionBy("store_id", F.trunc("day", "month"))
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return days.select(
        "store_id",
        "day",
        "day_net",
        F.sum("day_net").over(w).cast("decimal(38,2)").alias("mtd_net"),
        F.sum("orders").over(w).cast("bigint").alias("mtd_orders"),
    )


def trailing_28_day_sales(daily: DataFrame) -> DataFrame:
    """Per store and sale day: gross, orders and active days over the 28 days ending that day."""
    w = Window.partitionBy("store_id").orderBy(F.unix_date("sale_date")).rangeBetween(-27, 0)
    return daily.select(
        "store_id",
        "sale_date",
        F.sum("gross_sales").over(w).cast("decimal(38,2)").alias("trailing_gross"),
        F.sum("order_count").over(w).cast("bigint").alias("trailing_orders"),
        F.count(F.lit(1)).over(w).cast("int").alias("active_days"),
    )


def returns_rate_by_month(history: DataFrame) -> DataFrame:
    """Returns as a share of gross sales per store and month."""
    return history.select(
        "store_id", "month", "gross_sales", "returned_amount", safe_ratio("returned_amount", "gross_sales").alias("return_rate")
    )


def store_sales_share(history: DataFrame) -> DataFrame:
    """Each store's share of company net sales per month."""
    month = Window.partitionBy("month")
    company = F.sum("net_sales").over(month).cast("decimal(38,2)")
    return history.select("store_id", "month", "net_sales", company.alias("company_net")).withColumn(
        "share", safe_ratio("net_sales", "company_net")
    )


def weekday_hour_profile(current: DataFrame, archive: DataFrame) -> DataFrame:
    """Sales per (store, weekday Monday=1..Sunday=7, hour); date-only times get a null hour."""
    sales = dated_sales(current, archive)
    midnight = F.col("issued_at") == F.date_trunc("day", F.col("issued_at"))
    return sales.groupBy(
        "store_id",
        (F.weekday("issued_at") + 1).cast("int").alias("weekday"),
        F.when(~midnight, F.hour("issued_at")).cast("int").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").cast("decimal(28,2)").alias("gross_sales"))


def large_order_outliers(current: DataFrame, archive: DataFrame, factor: int = 10, q: str = "0.99") -> DataFrame:
    """Sales above ``factor`` times their store's nearest-rank ``q`` percentile amount."""
    sales = worked_out_once(all_current_sales(current, archive).where(F.col("amount").isNotNull()))
    p = nearest_rank(sales, ["store_id"], "amount", q, out_col="p99").select("store_id", "p99")
    flagged = sales.join(p, "store_id").where(F.col("amount") > F.col("p99") * F.lit(factor))
    return flagged.select("source", "store_id", "order_id", "issued_at", "amount", F.col("p99").cast("decimal(18,2)").alias("p99"))


def daily_anomalies(daily: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Store days far from the store's typical day by a robust z-score (median and MAD).

    A store's days are bounded by the calendar, so the exact medians are
    computed over a per-store window.
    """
    days = daily.where(F.col("gross_sales").isNotNull()).select("store_id", "sale_date", "gross_sales")
    store = Window.partitionBy("store_id")
    with_median = days.withColumn("median", F.median(F.col("gross_sales").cast("double")).over(store))
    with_mad = with_median.withColumn(
        "mad", F.median(F.abs(F.col("gross_sales").cast("double") - F.col("median"))).over(store)
    )
    scored = with_mad.where(F.col("mad") > 0).withColumn(
        "score", (F.col("gross_sales").cast("double") - F.col("median")) / (F.lit(1.4826) * F.col("mad"))
    )
    return scored.where(F.abs("score") > F.lit(threshold))


def missing_goals(current: DataFrame, archive: DataFrame, goals: DataFrame) -> DataFrame:
    """Store-months with sales but no usable target: no goal row, or conflicting goal rows."""
    sales = monthly_sales(current, archive).select("store_id", "month", "order_count")
    goals_m = goal_normalization(goals).select("store_id", "month", "value_sets")
    joined = sales.join(goals_m, ["store_id", "month"], "left")
    issue = F.when(F.col("value_sets").isNull(), F.lit("missing")).when(F.col("value_sets") > 1, F.lit("conflicting"))
    return joined.select("store_id", "month", issue.alias("issue"), F.col("order_count").cast("bigint").alias("order_count")).where(
        F.col("issue").isNotNull()
    )


# Independent DuckDB statements.
_SALES = """(SELECT * FROM (
  SELECT 'current' AS source, *, row_number() OVER (PARTITION BY store_id, order_id ORDER BY loaded_at DESC) AS rn
  FROM order_current
  UNION ALL
  SELECT 'archive' AS source, *, row_number() OVER (PARTITION BY store_id, order_id ORDER BY loaded_at DESC) AS rn
  FROM order_archive) WHERE rn = 1 AND status = 'MA' AND nature = 'VM')"""

_RETURNS = """(SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY movement_id ORDER BY updated_at DESC) AS rn FROM stock_movements)
  WHERE rn = 1 AND nature = 'DC' AND state = 'CL' AND print_only = 'N' AND documented_at IS NOT NULL)"""

_GOALS = """(SELECT store_id, month, count(*) AS value_sets, any_value(target) AS target,
         any_value(stretch_target) AS stretch_target, any_value(ticket_target) AS ticket_target
  FROM (SELECT DISTINCT store_id, CAST(date_trunc('month', goal_month) AS DATE) AS month,
               target, stretch_target, ticket_target FROM store_goals)
  GROUP BY store_id, month)"""

DAILY_STORE_SALES_SQL = """
SELECT CAST(store_id AS INTEGER) AS store_id, CAST(issued_at AS DATE) AS sale_date, count(*) AS order_count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS gross_sales
FROM """ + _SALES + """ WHERE issued_at IS NOT NULL GROUP BY ALL
"""

COMPANY_DAILY_TOTALS_SQL = """
WITH s AS (SELECT CAST(issued_at AS DATE) AS day, count(*) AS n, sum(amount) AS gross
           FROM """ + _SALES + """ WHERE issued_at IS NOT NULL GROUP BY ALL),
r AS (SELECT CAST(documented_at AS DATE) AS day, sum(amount) AS returned FROM """ + _RETURNS + """ GROUP BY ALL)
SELECT coalesce(s.day, r.day) AS day, CAST(coalesce(s.n, 0) AS BIGINT) AS order_count,
       CAST(coalesce(s.gross, 0) AS DECIMAL(28,2)) AS gross_sales,
       CAST(coalesce(r.returned, 0) AS DECIMAL(28,2)) AS returned_amount,
       CAST(coalesce(s.gross, 0) - coalesce(r.returned, 0) AS DECIMAL(29,2)) AS net_sales
FROM s FULL OUTER JOIN r ON r.day = s.day
"""

MONTHLY_SCORECARD_HISTORY_SQL = """
WITH s AS (SELECT store_id, CAST(date_trunc('month', issued_at) AS DATE) AS month, count(*) AS n, sum(amount) AS gross
           FROM """ + _SALES + """ WHERE issued_at IS NOT NULL GROUP BY ALL),
r AS (SELECT store_id, CAST(date_trunc('month', documented_at) AS DATE) AS month, sum(amount) AS returned
      FROM """ + _RETURNS + """ GROUP BY ALL),
k AS (SELECT coalesce(s.store_id, r.store_id) AS store_id, coalesce(s.month, r.month) AS month,
             CAST(coalesce(s.n, 0) AS BIGINT) AS order_count,
             CAST(coalesce(s.gross, 0) AS DECIMAL(28,2)) AS gross_sales,
             CAST(coalesce(r.returned, 0) AS DECIMAL(28,2)) AS returned_amount
      FROM s FULL OUTER JOIN r ON r.store_id = s.store_id AND r.month = s.month),
h AS (SELECT k.*, CAST(gross_sales - returned_amount AS DECIMAL(29,2)) AS net_sales,
             CASE WHEN g.value_sets = 1 THEN g.target END AS target,
             CASE WHEN g.value_sets = 1 THEN g.stretch_target END AS stretch_target
      FROM k LEFT JOIN """ + _GOALS + """ g ON g.store_id = k.store_id AND g.month = k.month)
SELECT CAST(store_id AS INTEGER) AS store_id, month, order_count, gross_sales, returned_amount, net_sales,
       target, stretch_target,
       CASE WHEN target > 0 THEN CAST(net_sales AS DOUBLE) / CAST(target AS DOUBLE) END AS attainment,
       CASE WHEN net_sales >= stretch_target THEN 'stretch_met' WHEN net_sales >= target THEN 'target_met'
            WHEN target IS NOT NULL THEN 'below_target' END AS band
FROM h
"""

TARGET_STREAKS_SQL = """
WITH h AS (""" + MONTHLY_SCORECARD_HISTORY_SQL + """),
m AS (SELECT store_id, month, year(month) * 12 + month(month) AS mi,
             coalesce(band IN ('target_met', 'stretch_met'), false) AS met FROM h),
islands AS (SELECT store_id, month, mi, mi - row_number() OVER (PARTITION BY store_id ORDER BY mi) AS grp
            FROM m WHERE met),
runs AS (SELECT store_id, grp, count(*) AS len, max(month) AS end_month FROM islands GROUP BY ALL),
last AS (SELECT store_id, max(month) AS last_month FROM m GROUP BY store_id),
best AS (SELECT store_id, len, end_month,
                row_number() OVER (PARTITION BY store_id ORDER BY len DESC, end_month DESC) AS rk FROM runs)
SELECT l.store_id, CAST(coalesce(b.len, 0) AS INTEGER) AS longest_run, b.end_month AS longest_run_end,
       l.last_month, CAST(coalesce(c.len, 0) AS INTEGER) AS current_run
FROM last l
LEFT JOIN best b ON b.store_id = l.store_id AND b.rk = 1
LEFT JOIN runs c ON c.store_id = l.store_id AND c.end_month = l.last_month
"""

AVERAGE_TICKET_VS_TARGET_SQL = """
WITH s AS (SELECT store_id, CAST(date_trunc('month', issued_at) AS DATE) AS month, count(amount) AS priced,
                  sum(amount) AS gross
           FROM """ + _SALES + """ WHERE issued_at IS NOT NULL GROUP BY ALL),
j AS (SELECT s.*, CASE WHEN priced > 0 THEN CAST(gross AS DOUBLE) / priced END AS average_ticket,
             CASE WHEN g.value_sets = 1 THEN g.ticket_target END AS ticket_target
      FROM s LEFT JOIN """ + _GOALS + """ g ON g.store_id = s.store_id AND g.month = s.month)
SELECT CAST(store_id AS INTEGER) AS store_id, month, CAST(priced AS BIGINT) AS priced_orders, average_ticket, ticket_target,
       CASE WHEN ticket_target > 0 THEN average_ticket / CAST(ticket_target AS DOUBLE) END AS ticket_ratio
FROM j
"""

STORE_MONTH_RANK_SQL = """
WITH h AS (""" + MONTHLY_SCORECARD_HISTORY_SQL + """)
SELECT a.store_id, a.month, a.net_sales,
       CAST(1 + (SELECT count(*) FROM h b WHERE b.month = a.month AND b.net_sales > a.net_sales) AS INTEGER) AS rank,
       CAST((SELECT count(*) FROM h b WHERE b.month = a.month) AS INTEGER) AS stores_in_month
FROM h a
"""

MONTH_OVER_MONTH_GROWTH_SQL = """
WITH h AS (""" + MONTHLY_SCORECARD_HISTORY_SQL + """)
SELECT a.store_id, a.month, a.net_sales, b.net_sales AS previous_net,
       CASE WHEN b.net_sales > 0 THEN CAST(a.net_sales - b.net_sales AS DOUBLE) / CAST(b.net_sales AS DOUBLE) END AS growth
FROM h a LEFT JOIN h b ON b.store_id = a.store_id AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
"""

YEAR_OVER_YEAR_GROWTH_SQL = """
WITH h AS (""" + MONTHLY_SCORECARD_HISTORY_SQL + """)
SELECT a.store_id, a.month, a.net_sales, b.net_sales AS prior_year_net,
       CASE WHEN b.net_sales > 0 THEN CAST(a.net_sales - b.net_sales AS DOUBLE) / CAST(b.net_sales AS DOUBLE) END AS growth
FROM h a LEFT JOIN h b ON b.store_id = a.store_id AND b.month = CAST(a.month - INTERVAL 12 MONTH AS DATE)
"""

MONTH_TO_DATE_RUNNING_SQL = """
WITH s AS (SELECT store_id, CAST(issued_at AS DATE) AS day, count(*) AS n, sum(amount) AS gross
           FROM """ + _SALES + """ WHERE issued_at IS NOT NULL GROUP BY ALL),
r AS (SELECT store_id, CAST(documented_at AS DATE) AS day, sum(amount) AS returned FROM """ + _RETURNS + """ GROUP BY ALL),
d AS (SELECT coalesce(s.store_id, r.store_id) AS store_id, coalesce(s.day, r.day) AS day, coalesce(s.n, 0) AS n,
             CAST(coalesce(s.gross, 0) - coalesce(r.returned, 0) AS DECIMAL(29,2)) AS day_net
      FROM s FULL OUTER JOIN r ON r.store_id = s.store_id AND r.day = s.day)
SELECT CAST(a.store_id AS INTEGER) AS store_id, a.day, a.day_net,
       CAST(sum(b.day_net) AS DECIMAL(38,2)) AS mtd_net, CAST(sum(b.n) AS BIGINT) AS mtd_orders
FROM d a JOIN d b ON b.store_id = a.store_id AND date_trunc('month', b.day) = date_trunc('month', a.day) AND b.day <= a.day
GROUP BY a.store_id, a.day, a.day_net
"""

TRAILING_28_DAY_SALES_SQL = """
WITH d AS (""" + DAILY_STORE_SALES_SQL + """)
SELECT a.store_id, a.sale_date, CAST(sum(b.gross_sales) AS DECIMAL(38,2)) AS trailing_gross,
       CAST(sum(b.order_count) AS BIGINT) AS trailing_orders, CAST(count(*) AS INTEGER) AS active_days
FROM d a JOIN d b ON b.store_id = a.store_id AND b.sale_date BETWEEN a.sale_date - 27 AND a.sale_date
GROUP BY a.store_id, a.sale_date
"""

RETURNS_RATE_BY_MONTH_SQL = """
WITH h AS (""" + MONTHLY_SCORECARD_HISTORY_SQL + """)
SELECT store_id, month, gross_sales, returned_amount,
       CASE WHEN gross_sales > 0 THEN CAST(returned_amount AS DOUBLE) / CAST(gross_sales AS DOUBLE) END AS return_rate
FROM h
"""

STORE_SALES_SHARE_SQL = """
WITH h AS (""" + MONTHLY_SCORECARD_HISTORY_SQL + """),
c AS (SELECT month, sum(net_sales) AS company_net FROM h GROUP BY month)
SELECT h.store_id, h.month, h.net_sales, CAST(c.company_net AS DECIMAL(38,2)) AS company_net,
       CASE WHEN c.company_net > 0 THEN CAST(h.net_sales AS DOUBLE) / CAST(c.company_net AS DOUBLE) END AS share
FROM h JOIN c ON c.month = h.month
"""

WEEKDAY_HOUR_PROFILE_SQL = """
SELECT CAST(store_id AS INTEGER) AS store_id, CAST(isodow(issued_at) AS INTEGER) AS weekday,
       CAST(CASE WHEN issued_at <> date_trunc('day', issued_at) THEN hour(issued_at) END AS INTEGER) AS hour,
       count(*) AS orders, CAST(sum(amount) AS DECIMAL(28,2)) AS gross_sales
FROM """ + _SALES + """ WHERE issued_at IS NOT NULL GROUP BY ALL
"""

LARGE_ORDER_OUTLIERS_SQL = """
WITH s AS (SELECT * FROM """ + _SALES + """ WHERE amount IS NOT NULL),
ranked AS (SELECT store_id, amount, row_number() OVER (PARTITION BY store_id ORDER BY amount) AS pos,
                  count(*) OVER (PARTITION BY store_id) AS n FROM s),
p AS (SELECT store_id, amount AS p99 FROM ranked WHERE pos = CAST(ceil(n * 0.99) AS BIGINT))
SELECT s.source, CAST(s.store_id AS INTEGER) AS store_id, s.order_id, s.issued_at, s.amount, p.p99
FROM s JOIN p ON p.store_id = s.store_id WHERE s.amount > 10 * p.p99
"""

DAILY_ANOMALIES_SQL = """
WITH d AS (SELECT * FROM (""" + DAILY_STORE_SALES_SQL + """) WHERE gross_sales IS NOT NULL),
m AS (SELECT store_id, median(CAST(gross_sales AS DOUBLE)) AS median FROM d GROUP BY store_id),
a AS (SELECT d.store_id, median(abs(CAST(d.gross_sales AS DOUBLE) - m.median)) AS mad
      FROM d JOIN m ON m.store_id = d.store_id GROUP BY d.store_id),
z AS (SELECT d.store_id, d.sale_date, d.gross_sales, m.median, a.mad,
             (CAST(d.gross_sales AS DOUBLE) - m.median) / (1.4826 * a.mad) AS score
      FROM d JOIN m ON m.store_id = d.store_id JOIN a ON a.store_id = d.store_id WHERE a.mad > 0)
SELECT * FROM z WHERE abs(score) > 3.5
"""

MISSING_GOALS_SQL = """
WITH s AS (SELECT store_id, CAST(date_trunc('month', issued_at) AS DATE) AS month, count(*) AS n
           FROM """ + _SALES + """ WHERE issued_at IS NOT NULL GROUP BY ALL)
SELECT CAST(s.store_id AS INTEGER) AS store_id, s.month,
       CASE WHEN g.value_sets IS NULL THEN 'missing' ELSE 'conflicting' END AS issue, CAST(s.n AS BIGINT) AS order_count
FROM s LEFT JOIN """ + _GOALS + """ g ON g.store_id = s.store_id AND g.month = s.month
WHERE g.value_sets IS NULL OR g.value_sets > 1
"""


def year_to_date_attainment(history: DataFrame, year: int) -> DataFrame:
    """Per store: the year's net sales and, over its months with a usable target, net against target."""
    rows = history.where(F.year("month") == F.lit(year))
    targeted = F.col("target").isNotNull()
    per_store = rows.groupBy("store_id").agg(
        F.count(F.lit(1)).cast("int").alias("months"),
        F.sum("net_sales").cast("decimal(38,2)").alias("net_sales"),
        F.count(F.when(targeted, F.lit(1))).cast("int").alias("months_with_target"),
        F.sum(F.when(targeted, F.col("net_sales"))).cast("decimal(38,2)").alias("targeted_net"),
        F.sum("target").cast("decimal(38,2)").alias("target"),
        F.count(F.when(F.col("band").isin("target_met", "stretch_met"), F.lit(1))).cast("int").alias("months_met"),
    )
    return per_store.select(
        "store_id", F.lit(year).alias("year"), "months", "net_sales", "months_with_target", "targeted_net", "target",
        "months_met", safe_ratio("targeted_net", "target").alias("attainment"),
    )


YEAR_TO_DATE_ATTAINMENT_SQL = """
WITH h AS (""" + MONTHLY_SCORECARD_HISTORY_SQL + """)
SELECT store_id, CAST({year} AS INTEGER) AS year, CAST(count(*) AS INTEGER) AS months,
       CAST(sum(net_sales) AS DECIMAL(38,2)) AS net_sales,
       CAST(count(*) FILTER (WHERE target IS NOT NULL) AS INTEGER) AS months_with_target,
       CAST(sum(net_sales) FILTER (WHERE target IS NOT NULL) AS DECIMAL(38,2)) AS targeted_net,
       CAST(sum(target) AS DECIMAL(38,2)) AS target,
       CAST(count(*) FILTER (WHERE band IN ('target_met', 'stretch_met')) AS INTEGER) AS months_met,
       CASE WHEN sum(target) > 0
            THEN CAST(sum(net_sales) FILTER (WHERE target IS NOT NULL) AS DOUBLE) / CAST(sum(target) AS DOUBLE) END AS attainment
FROM h WHERE year(month) = {year}
GROUP BY store_id
"""


def store_cohort_growth(history: DataFrame, stores: DataFrame) -> DataFrame:
    """Net sales per opening-year cohort of stores and calendar year, against the cohort's previous year.

    Stores missing from the store table, or without an opening date, form
    the null cohort.
    """
    cohorts = stores.select("store_id", F.year("opened_on").alias("cohort"))
    yearly = history.select("store_id", F.year("month").alias("year"), "net_sales").join(cohorts, "store_id", "left")
    per_cohort = yearly.groupBy("cohort", "year").agg(
        F.countDistinct("store_id").cast("int").alias("stores"),
        F.sum("net_sales").cast("decimal(38,2)").alias("net_sales"),
    )
    current = per_cohort.alias("cur")
    previous = per_cohort.select(
        "cohort", (F.col("year") + 1).alias("year"), F.col("net_sales").alias("previous_net")
    ).alias("prev")
    cond = F.col("cur.cohort").eqNullSafe(F.col("prev.cohort")) & (F.col("cur.year") == F.col("prev.year"))
    joined = current.join(previous, cond, "left")
    growth = F.when(
        F.col("previous_net") > 0,
        (F.col("cur.net_sales") - F.col("previous_net")).cast("double") / F.col("previous_net").cast("double"),
    )
    return joined.select(
        F.col("cur.cohort").alias("cohort"), F.col("cur.year").alias("year"), "stores",
        F.col("cur.net_sales").alias("net_sales"), "previous_net", growth.alias("growth"),
    )


STORE_COHORT_GROWTH_SQL = """
WITH h AS (""" + MONTHLY_SCORECARD_HISTORY_SQL + """),
c AS (SELECT year(u.opened_on) AS cohort, year(h.month) AS year, h.store_id, h.net_sales
      FROM h LEFT JOIN store_units u ON u.store_id = h.store_id),
g AS (SELECT cohort, year, CAST(count(DISTINCT store_id) AS INTEGER) AS stores,
             CAST(sum(net_sales) AS DECIMAL(38,2)) AS net_sales FROM c GROUP BY cohort, year)
SELECT a.cohort, a.year, a.stores, a.net_sales, b.net_sales AS previous_net,
       CASE WHEN b.net_sales > 0 THEN CAST(a.net_sales - b.net_sales AS DOUBLE) / CAST(b.net_sales AS DOUBLE) END AS growth
FROM g a LEFT JOIN g b ON b.cohort IS NOT DISTINCT FROM a.cohort AND b.year = a.year - 1
"""
