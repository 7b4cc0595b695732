"""Store sales for a period: qualifying sales, returns, targets and the store scorecard.

The scorecard answers "what did each store sell in a period, net of
customer returns, against the targets of the period's first month?".  Its
rules, which the other period reports share:

* Each order table is reduced to its latest-loaded row per
  (store_id, order_id) before anything else, and stock movements to their
  latest-updated row per document.
* A sale has status ``MA`` and nature ``VM`` exactly and an issue time from
  ``start`` 00:00 through ``end`` 00:00, so later times on the end day fall
  out.  An order present in both the live and the archived table counts
  twice.
* A return has nature ``DC``, state ``CL`` and print-only ``N`` exactly and a
  document time in the same range; it matches the store, not the order.
* Targets are the goal rows dated in the start date's month.  Each distinct
  (target, stretch_target, ticket_target) gives its own row, and n identical
  goal rows multiply the order count and gross sales n-fold while returns
  come off once.  A store without goal rows gets null targets.
* Only stores with a sale appear; the store name is the stored trade name.

Plan shape: both order tables are filtered by store (pushed below the
version window to the scan), reduced to current rows, filtered and
aggregated per store before any join, so every join sees at most a few rows
per store.  Goal rows are folded into (store, values, copies) first, so
repeated goal rows multiply by arithmetic rather than by a join fan-out.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.codes import is_return, is_sale
from storepulse.functions.dates import first_of_month, in_month, in_period
from storepulse.operators.aggregates import returns_by_store, sales_by_store, union_sales
from storepulse.operators.filters import filter_stores
from storepulse.operators.joins import attach_month_target, attach_store, deduct_returns
from storepulse.operators.ordering import report_order
from storepulse.operators.versions import (
    current_movements, current_orders, latest_in_period, latest_version, versions_near_period,
)

SALE_COLUMNS = ["store_id", "order_id", "issued_at", "amount", "status", "nature", "loaded_at"]


def _zero():
    return F.lit(0).cast("decimal(18,2)")


def current_sales_rows(orders: DataFrame, source: str, store_ids: Iterable[int] | None = None,
                       period: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Current rows of one order table that are sales, tagged with their table of origin.

    With a ``period``, rows that cannot be the latest version of an order
    issued in it are pruned before the version shuffle (the period filter
    itself still applies afterwards).
    """
    rows = filter_stores(orders.select(*SALE_COLUMNS), store_ids)
    if period is not None:
        rows = versions_near_period(rows, in_period("issued_at", *period), "order_id", "store_id")
    return current_orders(rows).where(is_sale()).withColumn("source", F.lit(source))


def all_current_sales(current: DataFrame, archive: DataFrame, store_ids: Iterable[int] | None = None,
                      period: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Sales from both tables; an order in both appears twice.  See ``current_sales_rows``."""
    return union_sales(
        current_sales_rows(current, "current", store_ids, period),
        current_sales_rows(archive, "archive", store_ids, period),
    )


def sales_once(current: DataFrame, archive: DataFrame) -> DataFrame:
    """Sales of both tables, an order in both counted once: its latest-loaded row decides, the live table's on a tie."""
    both = current.select(*SALE_COLUMNS, F.lit(1).alias("_live")).unionByName(archive.select(*SALE_COLUMNS, F.lit(0).alias("_live")))
    stamped = both.withColumn("_stamp", F.struct("loaded_at", "_live"))
    return latest_version(stamped, ["store_id", "order_id"], "_stamp").where(is_sale()).drop("_stamp", "_live")


def combined_sales(
    current: DataFrame,
    archive: DataFrame,
    start: dt.date,
    end: dt.date,
    store_ids: Iterable[int] | None = None,
) -> DataFrame:
    """Qualifying sales of a period, one row per table and order."""
    sales = all_current_sales(current, archive, store_ids, (start, end)).where(in_period("issued_at", start, end))
    return sales.select("source", "store_id", "order_id", "issued_at", "amount")


def current_returns(movements: DataFrame, period: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Current movement documents that are closed customer returns.

    With a ``period``, only documents whose latest version is dated in it
    are returned, and only their rows are shuffled whole (document ids are
    not ordered in time, so the narrow latest-stamp join prunes instead).
    """
    cols = ["movement_id", "store_id", "documented_at", "amount", "nature", "state", "print_only", "updated_at"]
    rows = movements.select(*cols)
    if period is not None:
        return latest_in_period(rows, ["movement_id"], "updated_at", in_period("documented_at", *period)).where(is_return())
    return current_movements(rows).where(is_return())


def store_returns(
    movements: DataFrame,
    start: dt.date,
    end: dt.date,
    store_ids: Iterable[int] | None = None,
) -> DataFrame:
    """Closed customer returns per store for a period: count and amount."""
    kept = filter_stores(current_returns(movements, (start, end)).where(in_period("documented_at", start, end)), store_ids)
    return returns_by_store(kept)


def month_targets(goals: DataFrame, day: dt.date) -> DataFrame:
    """Goal rows dated anywhere in ``day``'s month, repeats kept, stamped with the month."""
    return goals.where(in_month("goal_month", day)).select(
        "store_id",
        F.lit(first_of_month(day)).alias("month"),
        "target",
        "stretch_target",
        "ticket_target",
    )


def scorecard_from_current(
    sales_rows: DataFrame,
    return_rows: DataFrame,
    stores: DataFrame,
    goals: DataFrame,
    start: dt.date,
    end: dt.date,
    store_ids: Iterable[int] | None = None,
) -> DataFrame:
    """The scorecard over rows that are already current.

    ``sales_rows`` are current order rows of both tables (``store_id``,
    ``issued_at``, ``amount``, ``status``, ``nature``; an order in both tables
    appears twice) and ``return_rows`` current movement documents
    (``store_id``, ``documented_at``, ``amount``, ``nature``, ``state``,
    ``print_only``).
    """
    sales = filter_stores(sales_rows, store_ids).where(is_sale() & in_period("issued_at", start, end))
    returns = filter_stores(return_rows, store_ids).where(is_return() & in_period("documented_at", start, end))
    return assemble_scorecard(sales_by_store(sales), returns_by_store(returns), stores, goals, start)


def assemble_scorecard(
    per_store: DataFrame,
    returned: DataFrame,
    stores: DataFrame,
    goals: DataFrame,
    start: dt.date,
) -> DataFrame:
    """Scorecard rows from per-store sales (``order_count``, ``gross_sales``) and returns.

    ``returned`` holds ``store_id`` and ``returned_amount``; only stores in
    ``per_store`` appear.
    """
    # Repeated goal rows multiply count and gross before returns come off once.
    copies = F.coalesce(F.col("copies"), F.lit(1))
    targeted = attach_month_target(per_store, goals, start).select(
        "store_id",
        (F.col("order_count") * copies).cast("bigint").alias("order_count"),
        (F.col("gross_sales") * copies).cast("decimal(28,2)").alias("gross_sales"),
        "target",
        "stretch_target",
        "ticket_target",
    )
    netted = deduct_returns(targeted, returned)
    scorecard = attach_store(netted, stores).select(
        F.col("store_id").cast("int").alias("store_id"),
        "store_name",
        "order_count",
        F.col("net_sales").cast("decimal(28,2)").alias("net_sales"),
        "target",
        "stretch_target",
        "ticket_target",
    )
    return report_order(scorecard)


def store_scorecard(
    current: DataFrame,
    archive: DataFrame,
    movements: DataFrame,
    stores: DataFrame,
    goals: DataFrame,
    start: dt.date,
    end: dt.date,
    store_ids: Iterable[int] | None = None,
) -> DataFrame:
    """The store scorecard for a period from the versioned extracts; see the module docstring."""
    period = (start, end)
    sales_rows = all_current_sales(current, archive, store_ids, period)
    return scorecard_from_current(sales_rows, current_returns(movements, period), stores, goals, start, end, store_ids)


def store_net_sales(
    current: DataFrame,
    archive: DataFrame,
    movements: DataFrame,
    stores: DataFrame,
    start: dt.date,
    end: dt.date,
    store_ids: Iterable[int] | None = None,
) -> DataFrame:
    """Per-store sales, returns and net for a period, without targets.

    One row per store with a sale or a return.  Counts default to 0 and the
    return amount to 0.00; gross sales are 0.00 without a sale and null when
    every sale amount is null.
    """
    per_store = sales_by_store(combined_sales(current, archive, start, end, store_ids)).withColumn("has_sale", F.lit(True))
    returns = store_returns(movements, start, end, store_ids).select("store_id", "returned_amount")
    joined = attach_store(per_store.join(returns, "store_id", "full_outer"), stores)
    gross = F.when(F.col("has_sale"), F.col("gross_sales")).otherwise(_zero()).cast("decimal(28,2)")
    returned = F.coalesce(F.col("returned_amount"), _zero()).cast("decimal(28,2)")
    return joined.select(
        F.col("store_id").cast("int").alias("store_id"),
        "store_name",
        F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint").alias("order_count"),
        gross.alias("gross_sales"),
        returned.alias("returned_amount"),
        (gross - returned).cast("decimal(29,2)").alias("net_sales"),
    )


def stores_without_sales(
    current: DataFrame,
    archive: DataFrame,
    movements: DataFrame,
    goals: DataFrame,
    start: dt.date,
    end: dt.date,
    store_ids: Iterable[int] | None = None,
) -> DataFrame:
    """Stores with a return in the period or a goal in its first month, but no sale."""
    sellers = combined_sales(current, archive, start, end, store_ids).select("store_id").distinct()
    returns = store_returns(movements, start, end, store_ids).select("store_id", "returned_amount")
    goal_stores = (
        filter_stores(month_targets(goals, start), store_ids).select("store_id").distinct().withColumn("has_goal", F.lit(True))
    )
    candidates = returns.join(goal_stores, "store_id", "full_outer")
    return candidates.join(sellers, "store_id", "left_anti").select(
        F.col("store_id").cast("int").alias("store_id"),
        F.coalesce(F.col("returned_amount"), _zero()).cast("decimal(28,2)").alias("returned_amount"),
        F.coalesce(F.col("has_goal"), F.lit(False)).alias("has_goal"),
    )


def scorecard_restatement(early: DataFrame, late: DataFrame) -> DataFrame:
    """Compare two ``store_net_sales`` results taken at an early and a late extraction time."""
    e = early.select("store_id", F.col("order_count").alias("early_orders"), F.col("net_sales").alias("early_net"))
    l = late.select("store_id", F.col("order_count").alias("late_orders"), F.col("net_sales").alias("late_net"))
    zero = F.lit(0).cast("decimal(29,2)")
    joined = e.join(l, "store_id", "full_outer")
    early_net = F.when(F.col("early_orders").isNull(), zero).otherwise(F.col("early_net"))
    late_net = F.when(F.col("late_orders").isNull(), zero).otherwise(F.col("late_net"))
    return joined.select(
        F.col("store_id").cast("int").alias("store_id"),
        F.coalesce("early_orders", F.lit(0)).cast("bigint").alias("early_orders"),
        F.coalesce("late_orders", F.lit(0)).cast("bigint").alias("late_orders"),
        early_net.cast("decimal(29,2)").alias("early_net"),
        late_net.cast("decimal(29,2)").alias("late_net"),
        (F.coalesce(late_net, zero) - F.coalesce(early_net, zero)).cast("decimal(30,2)").alias("net_change"),
    )


# Each store's sales and returns are summed once; equal goal rows of the month then multiply its count and gross.
# Placeholders: {start}, {end}, {month} (ISO dates) and the sources {oc}, {oa}, {sm} (tables or subqueries).
STORE_SCORECARD_SQL = """
WITH latest_orders AS (
  FROM {oc} QUALIFY row_number() OVER (PARTITION BY store_id, order_id ORDER BY loaded_at DESC) = 1
  UNION ALL
  FROM {oa} QUALIFY row_number() OVER (PARTITION BY store_id, order_id ORDER BY loaded_at DESC) = 1
), store_sales AS (
  SELECT store_id, count(*) AS orders, sum(amount) AS gross
  FROM latest_orders
  WHERE status = 'MA' AND nature = 'VM' AND issued_at >= DATE '{start}' AND issued_at <= DATE '{end}'
  GROUP BY store_id
), store_returns AS (
  SELECT store_id, sum(amount) AS returned
  FROM (FROM {sm} QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY updated_at DESC) = 1)
  WHERE nature = 'DC' AND state = 'CL' AND print_only = 'N'
    AND documented_at >= DATE '{start}' AND documented_at <= DATE '{end}'
  GROUP BY store_id
), month_goals AS (
  SELECT store_id, target, stretch_target, ticket_target, count(*) AS copies
  FROM store_goals
  WHERE goal_month >= DATE '{month}' AND goal_month < DATE '{month}' + INTERVAL 1 MONTH
  GROUP BY ALL
)
SELECT CAST(store_id AS INTEGER) AS store_id, trade_name AS store_name,
       CAST(orders * coalesce(copies, 1) AS BIGINT) AS order_count,
       CAST(gross * coalesce(copies, 1) - coalesce(returned, 0) AS DECIMAL(28,2)) AS net_sales,
       target, stretch_target, ticket_target
FROM store_sales
LEFT JOIN store_returns USING (store_id)
LEFT JOIN month_goals USING (store_id)
LEFT JOIN (SELECT store_id, trade_name FROM store_units) USING (store_id)
ORDER BY net_sales ASC NULLS LAST, store_id DESC
"""

COMBINED_SALES_SQL = """
SELECT source, CAST(store_id AS INTEGER) AS store_id, order_id, issued_at, amount FROM (
  SELECT 'current' AS source, *, row_number() OVER (PARTITION BY store_id, order_id ORDER BY loaded_at DESC) AS rn
  FROM order_current
  UNION ALL
  SELECT 'archive' AS source, *, row_number() OVER (PARTITION BY store_id, order_id ORDER BY loaded_at DESC) AS rn
  FROM order_archive
) WHERE rn = 1 AND status = 'MA' AND nature = 'VM'
  AND issued_at >= TIMESTAMP '{start} 00:00:00' AND issued_at <= TIMESTAMP '{end} 00:00:00'
"""

STORE_RETURNS_SQL = """
SELECT CAST(store_id AS INTEGER) AS store_id, count(*) AS return_count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS returned_amount
FROM (SELECT *, row_number() OVER (PARTITION BY movement_id ORDER BY updated_at DESC) AS rn FROM stock_movements)
WHERE rn = 1 AND nature = 'DC' AND state = 'CL' AND print_only = 'N'
  AND documented_at >= TIMESTAMP '{start} 00:00:00' AND documented_at <= TIMESTAMP '{end} 00:00:00'
GROUP BY store_id
"""

STORE_NET_SALES_SQL = """
WITH sales AS (""" + COMBINED_SALES_SQL + """),
per_store AS (SELECT store_id, count(*) AS n, sum(amount) AS gross FROM sales GROUP BY store_id),
rets AS (""" + STORE_RETURNS_SQL + """),
keys AS (SELECT store_id FROM per_store UNION SELECT store_id FROM rets)
SELECT k.store_id, u.trade_name AS store_name,
       CAST(coalesce(p.n, 0) AS BIGINT) AS order_count,
       CAST(CASE WHEN p.store_id IS NULL THEN 0 ELSE p.gross END AS DECIMAL(28,2)) AS gross_sales,
       CAST(coalesce(r.returned_amount, 0) AS DECIMAL(28,2)) AS returned_amount,
       CAST(CASE WHEN p.store_id IS NULL THEN 0 ELSE p.gross END - coalesce(r.returned_amount, 0) AS DECIMAL(29,2)) AS net_sales
FROM keys k
LEFT JOIN per_store p ON p.store_id = k.store_id
LEFT JOIN rets r ON r.store_id = k.store_id
LEFT JOIN store_units u ON u.store_id = k.store_id
"""

MONTH_TARGETS_SQL = """
SELECT CAST(store_id AS INTEGER) AS store_id, DATE '{month}' AS month, target, stretch_target, ticket_target
FROM store_goals WHERE year(goal_month) = year(DATE '{month}') AND month(goal_month) = month(DATE '{month}')
"""

STORES_WITHOUT_SALES_SQL = """
WITH sales AS (""" + COMBINED_SALES_SQL + """),
rets AS (""" + STORE_RETURNS_SQL + """),
goals AS (SELECT DISTINCT store_id FROM (""" + MONTH_TARGETS_SQL + """)),
cands AS (SELECT store_id FROM rets UNION SELECT store_id FROM goals)
SELECT CAST(c.store_id AS INTEGER) AS store_id,
       CAST(coalesce(r.returned_amount, 0) AS DECIMAL(28,2)) AS returned_amount,
       g.store_id IS NOT NULL AS has_goal
FROM cands c LEFT JOIN rets r ON r.store_id = c.store_id LEFT JOIN goals g ON g.store_id = c.store_id
WHERE c.store_id NOT IN (SELECT store_id FROM sales)
"""


def as_of_sql(statement: str, cutoff) -> str:
    """``statement`` over only the extract rows loaded by ``cutoff`` (a timestamp literal text)."""
    limits = {
        "order_current": f"(SELECT * FROM order_current WHERE loaded_at <= TIMESTAMP '{cutoff}')",
        "order_archive": f"(SELECT * FROM order_archive WHERE loaded_at <= TIMESTAMP '{cutoff}')",
        "stock_movements": f"(SELECT * FROM stock_movements WHERE updated_at <= TIMESTAMP '{cutoff}')",
    }
    for table, limited in limits.items():
        statement = statement.replace(f"FROM {table}\n", f"FROM {limited}\n").replace(f"FROM {table})", f"FROM {limited})")
    return statement


SCORECARD_RESTATEMENT_SQL = """
WITH e AS ({early}), l AS ({late})
SELECT CAST(coalesce(e.store_id, l.store_id) AS INTEGER) AS store_id,
       CAST(coalesce(e.order_count, 0) AS BIGINT) AS early_orders, CAST(coalesce(l.order_count, 0) AS BIGINT) AS late_orders,
       CAST(CASE WHEN e.store_id IS NULL THEN 0 ELSE e.net_sales END AS DECIMAL(29,2)) AS early_net,
       CAST(CASE WHEN l.store_id IS NULL THEN 0 ELSE l.net_sales END AS DECIMAL(29,2)) AS late_net,
       CAST(coalesce(l.net_sales, 0) - coalesce(e.net_sales, 0) AS DECIMAL(30,2)) AS net_change
FROM e FULL OUTER JOIN l ON l.store_id = e.store_id
"""
