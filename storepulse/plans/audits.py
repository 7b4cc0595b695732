"""Data-quality audits of the extracts and of how the reports treat them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.codes import is_sale
from storepulse.functions.dates import month_start
from storepulse.operators.versions import current_orders
from storepulse.plans.curation import tagged_orders
from storepulse.plans.sales import all_current_sales


def order_overlap_audit(current: DataFrame, archive: DataFrame) -> DataFrame:
    """Orders current in both tables, their two amounts and load times, and whether they agree."""
    cols = ["store_id", "order_id", "issued_at", "amount", "status", "nature", "loaded_at"]
    c = current_orders(current.select(*cols)).alias("c")
    a = current_orders(archive.select(*cols)).alias("a")
    joined = c.join(a, ["store_id", "order_id"], "inner")
    same = F.lit(True)
    for col in ["issued_at", "amount", "status", "nature"]:
        same = same & F.col(f"c.{col}").eqNullSafe(F.col(f"a.{col}"))
    return joined.select(
        "store_id",
        "order_id",
        F.col("c.amount").alias("current_amount"),
        F.col("a.amount").alias("archive_amount"),
        same.alias("same_values"),
        F.col("c.loaded_at").alias("current_loaded_at"),
        F.col("a.loaded_at").alias("archive_loaded_at"),
    )


def repeated_rows(df: DataFrame, table_name: str) -> DataFrame:
    """One row: total rows, distinct rows (nulls equal, text exact) and exact repeats of a table."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    counted = copies.agg(F.sum("copies").cast("bigint").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return counted.select(
        F.lit(table_name).alias("table_name"),
        F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
        "distinct_rows",
        (F.coalesce("total_rows", F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
    )


def repeated_row_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """``repeated_rows`` for each named table, stacked."""
    result = None
    for name, df in tables.items():
        one = repeated_rows(df, name)
        result = one if result is None else result.unionByName(one)
    return result


def delay_days(later: str, earlier: str):
    """``later - earlier`` in days as a double, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", F.col(earlier), F.col(later)).cast("double") / F.lit(86_400_000_000.0)


def late_arrival_report(current: DataFrame, archive: DataFrame, lag_days: float = 3) -> DataFrame:
    """Per (source, store, issue month): rows, rows loaded more than ``lag_days`` late, worst delay."""
    rows = tagged_orders(current, archive).where(F.col("issued_at").isNotNull())
    rows = rows.select("source", "store_id", month_start("issued_at").alias("issue_month"), delay_days("loaded_at", "issued_at").alias("delay"))
    return rows.groupBy("source", "store_id", "issue_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("delay") > F.lit(float(lag_days)), F.lit(1))).alias("late_rows"),
        F.max("delay").alias("max_delay_days"),
    )


def _current_both(current: DataFrame, archive: DataFrame) -> DataFrame:
    cols = ["store_id", "order_id", "issued_at", "amount", "status", "nature", "loaded_at"]
    return current_orders(current.select(*cols)).unionByName(current_orders(archive.select(*cols)))


def orphan_store_sales(current: DataFrame, archive: DataFrame, stores: DataFrame) -> DataFrame:
    """Current orders booked to store ids missing from the store table, per store id."""
    orphans = _current_both(current, archive).join(stores.select("store_id"), "store_id", "left_anti")
    sale = is_sale()
    return orphans.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(sale, F.lit(1))).alias("sales"),
        F.coalesce(F.sum(F.when(sale, F.col("amount"))), F.lit(0)).cast("decimal(28,2)").alias("gross_sales"),
        F.min("issued_at").alias("first_issued"),
        F.max("issued_at").alias("last_issued"),
    )


def reversed_sales(current: DataFrame, archive: DataFrame) -> DataFrame:
    """Orders an earlier version showed as a sale but whose latest version is not one.

    When the latest version is not a sale, every sale version is earlier
    (copies of the latest row are identical), so one aggregation per key
    answers both questions without a window.
    """
    rows = tagged_orders(current, archive).select(
        "source", "store_id", "order_id", "amount", "status", "loaded_at", is_sale().alias("sale")
    )
    per_key = rows.groupBy("source", "store_id", "order_id").agg(
        F.max_by("sale", "loaded_at").alias("final_sale"),
        F.max_by("status", "loaded_at").alias("final_status"),
        F.max_by("amount", "loaded_at").alias("final_amount"),
        F.max("loaded_at").alias("reversed_at"),
        F.max_by("amount", F.when(F.col("sale"), F.col("loaded_at"))).alias("sold_amount"),
        F.max(F.col("sale").cast("int")).alias("ever_sale"),
    )
    return per_key.where((F.col("ever_sale") == 1) & ~F.col("final_sale")).select(
        "source", "store_id", "order_id", "sold_amount", "final_status", "final_amount", "reversed_at"
    )


def status_mix(current: DataFrame, archive: DataFrame) -> DataFrame:
    """Current orders per (store, month, status, nature), codes exactly as stored."""
    rows = _current_both(current, archive).where(F.col("issued_at").isNotNull())
    return rows.groupBy("store_id", month_start("issued_at").alias("month"), "status", "nature").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").cast("decimal(28,2)").alias("amount")
    )




# Independent DuckDB statements.  Placeholder: {lag_days}.
_LATEST = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY store_id, order_id ORDER BY loaded_at DESC) AS rn
                FROM {table}) WHERE rn = 1)"""

ORDER_OVERLAP_AUDIT_SQL = """
SELECT CAST(c.store_id AS INTEGER) AS store_id, c.order_id, c.amount AS current_amount, a.amount AS archive_amount,
       (c.issued_at IS NOT DISTINCT FROM a.issued_at AND c.amount IS NOT DISTINCT FROM a.amount
        AND c.status IS NOT DISTINCT FROM a.status AND c.nature IS NOT DISTINCT FROM a.nature) AS same_values,
       c.loaded_at AS current_loaded_at, a.loaded_at AS archive_loaded_at
FROM """ + _LATEST.format(table="order_current") + """ c
JOIN """ + _LATEST.format(table="order_archive") + """ a ON a.store_id = c.store_id AND a.order_id = c.order_id
"""

REPEATED_ROW_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS total_rows,"
    f" (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,"
    f" (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows"
    for t in ["order_current", "order_archive", "stock_movements", "user_grants", "finance_ledger"]
)

LATE_ARRIVAL_REPORT_SQL = """
SELECT source, CAST(store_id AS INTEGER) AS store_id, CAST(date_trunc('month', issued_at) AS DATE) AS issue_month,
       count(*) AS rows, count(*) FILTER (WHERE delay > {lag_days}) AS late_rows, max(delay) AS max_delay_days
FROM (SELECT source, store_id, issued_at,
             CAST(epoch_us(loaded_at) - epoch_us(issued_at) AS DOUBLE) / 86400000000.0 AS delay
      FROM (SELECT 'current' AS source, * FROM order_current UNION ALL SELECT 'archive' AS source, * FROM order_archive)
      WHERE issued_at IS NOT NULL)
GROUP BY ALL
"""

_BOTH_LATEST = "(SELECT * FROM " + _LATEST.format(table="order_current") + " UNION ALL SELECT * FROM " + _LATEST.format(table="order_archive") + ")"

ORPHAN_STORE_SALES_SQL = """
SELECT CAST(store_id AS INTEGER) AS store_id, count(*) AS orders,
       count(*) FILTER (WHERE status = 'MA' AND nature = 'VM') AS sales,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'MA' AND nature = 'VM'), 0) AS DECIMAL(28,2)) AS gross_sales,
       min(issued_at) AS first_issued, max(issued_at) AS last_issued
FROM """ + _BOTH_LATEST + """
WHERE store_id NOT IN (SELECT store_id FROM store_units)
GROUP BY store_id
"""

REVERSED_SALES_SQL = """
WITH rows AS (
  SELECT 'current' AS source, * FROM order_current UNION ALL SELECT 'archive' AS source, * FROM order_archive
), latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source, store_id, order_id ORDER BY loaded_at DESC) AS rn
                 FROM rows) WHERE rn = 1
), earlier_sale AS (
  SELECT r.source, r.store_id, r.order_id, r.amount,
         row_number() OVER (PARTITION BY r.source, r.store_id, r.order_id ORDER BY r.loaded_at DESC) AS rn
  FROM rows r JOIN latest l ON l.source = r.source AND l.store_id = r.store_id AND l.order_id = r.order_id
  WHERE r.loaded_at < l.loaded_at AND r.status = 'MA' AND r.nature = 'VM'
)
SELECT l.source, CAST(l.store_id AS INTEGER) AS store_id, l.order_id, e.amount AS sold_amount,
       l.status AS final_status, l.amount AS final_amount, l.loaded_at AS reversed_at
FROM latest l JOIN earlier_sale e ON e.source = l.source AND e.store_id = l.store_id AND e.order_id = l.order_id AND e.rn = 1
WHERE NOT coalesce(l.status = 'MA' AND l.nature = 'VM', false)
"""

STATUS_MIX_SQL = """
SELECT CAST(store_id AS INTEGER) AS store_id, CAST(date_trunc('month', issued_at) AS DATE) AS month, status, nature,
       count(*) AS orders, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM """ + _BOTH_LATEST + """
WHERE issued_at IS NOT NULL
GROUP BY ALL
"""


def closed_store_sales(current: DataFrame, archive: DataFrame, stores: DataFrame) -> DataFrame:
    """Current sales dated after their store's closing day or before its opening day."""
    sales = all_current_sales(current, archive).where(F.col("issued_at").isNotNull())
    dims = stores.select("store_id", "opened_on", "closed_on")
    day = F.to_date("issued_at")
    issue = F.when(day > F.col("closed_on"), F.lit("after_closing")).when(day < F.col("opened_on"), F.lit("before_opening"))
    flagged = sales.join(dims, "store_id").withColumn("issue", issue).where(F.col("issue").isNotNull())
    return flagged.select("source", "store_id", "order_id", "issued_at", "amount", "opened_on", "closed_on", "issue")


CLOSED_STORE_SALES_SQL = """
SELECT s.source, CAST(s.store_id AS INTEGER) AS store_id, s.order_id, s.issued_at, s.amount, u.opened_on, u.closed_on,
       CASE WHEN CAST(s.issued_at AS DATE) > u.closed_on THEN 'after_closing' ELSE 'before_opening' END AS issue
FROM (SELECT * FROM (
        SELECT 'current' AS source, *, row_number() OVER (PARTITION BY store_id, order_id ORDER BY loaded_at DESC) AS rn
        FROM order_current
        UNION ALL
        SELECT 'archive' AS source, *, row_number() OVER (PARTITION BY store_id, order_id ORDER BY loaded_at DESC) AS rn
        FROM order_archive)
      WHERE rn = 1 AND status = 'MA' AND nature = 'VM' AND issued_at IS NOT NULL) s
JOIN store_units u ON u.store_id = s.store_id
WHERE CAST(s.issued_at AS DATE) > u.closed_on OR CAST(s.issued_at AS DATE) < u.opened_on
"""
