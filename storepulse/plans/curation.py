"""Curated current-state tables built from the versioned extracts.

* Orders: the latest-loaded row of each (source, store_id, order_id) decides.
  When it breaks a validation rule the key is left out, even if an older
  version was valid, and every breaking input row goes to a quarantine with
  the first rule it breaks.
* Movements: the latest-updated row of each document, flagged when it is a
  closed customer return.
* Goals: one row per store and month; repeated goal rows fold into one and
  conflicting ones are flagged with null values instead of multiplying sales.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.functions.codes import is_return, is_sale, order_rejection
from storepulse.functions.dates import month_start
from storepulse.operators.versions import current_movements, latest_version
from storepulse.sources.schemas import MOVEMENTS, ORDERS
from storepulse.sources.sinks import Part

ORDER_COLUMNS = ["store_id", "order_id", "issued_at", "amount", "status", "nature", "remarks", "loaded_at"]
CURATED_ORDER_COLUMNS = ["source", *ORDER_COLUMNS, "is_sale"]
REJECTED_COLUMNS = ["source", "store_id", "order_id", "loaded_at", "status", "nature", "reason"]


def tagged_orders(current: DataFrame, archive: DataFrame) -> DataFrame:
    """Both order extracts stacked with their table of origin (``current`` or ``archive``)."""
    return current.select(F.lit("current").alias("source"), *ORDER_COLUMNS).unionByName(
        archive.select(F.lit("archive").alias("source"), *ORDER_COLUMNS)
    )


def order_quarantine(current: DataFrame, archive: DataFrame) -> DataFrame:
    """Every extract row, versions and copies included, that breaks a rule, with the first rule."""
    tagged = tagged_orders(current, archive).withColumn("reason", order_rejection())
    return tagged.where(F.col("reason").isNotNull()).select(*REJECTED_COLUMNS)


def latest_order_rows(orders: DataFrame) -> DataFrame:
    """Latest-loaded row per (source, store_id, order_id), valid or not, with its validity."""
    latest = latest_version(orders, ["source", "store_id", "order_id"], "loaded_at")
    return latest.withColumn("valid", order_rejection().isNull())


def curate_orders(latest: DataFrame) -> DataFrame:
    """The curated order table from latest rows: valid keys only, with the sale flag."""
    return latest.where(F.col("valid")).select(*[c for c in CURATED_ORDER_COLUMNS if c != "is_sale"], is_sale().alias("is_sale"))


def ingest_orders(current: DataFrame, archive: DataFrame) -> DataFrame:
    """Curated current-state order table over both extracts."""
    return curate_orders(latest_order_rows(tagged_orders(current, archive)))


def movement_current_state(movements: DataFrame) -> DataFrame:
    """Latest-updated row per movement document with the closed-return flag."""
    return current_movements(movements).withColumn("is_return", is_return())


def goal_normalization(goals: DataFrame) -> DataFrame:
    """One goal row per (store_id, month) with its number of distinct value sets.

    Distinct value sets are counted by grouping on the triple first, which
    treats two nulls as equal.
    """
    by_month = goals.withColumn("month", month_start("goal_month"))
    sets = by_month.groupBy("store_id", "month", "target", "stretch_target", "ticket_target").agg(
        F.count(F.lit(1)).alias("copies")
    )
    folded = sets.groupBy("store_id", "month").agg(
        F.count(F.lit(1)).cast("int").alias("value_sets"),
        F.max("target").alias("t"),
        F.max("stretch_target").alias("s"),
        F.max("ticket_target").alias("k"),
    )
    single = F.col("value_sets") == 1
    target = F.when(single, F.col("t"))
    stretch = F.when(single, F.col("s"))
    return folded.select(
        "store_id",
        "month",
        target.alias("target"),
        stretch.alias("stretch_target"),
        F.when(single, F.col("k")).alias("ticket_target"),
        "value_sets",
        (F.col("value_sets") > 1).alias("conflicting"),
        F.coalesce(stretch < target, F.lit(False)).alias("stretch_below_target"),
    )


def rejected_copies(orders: DataFrame) -> DataFrame:
    """The rows of ``order_quarantine`` among ``orders``, equal ones folded into one with their number."""
    rejected = orders.withColumn("reason", order_rejection()).where(F.col("reason").isNotNull())
    return rejected.groupBy(*REJECTED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def _most_copies(rejected: DataFrame) -> DataFrame:
    # A day that is merged again brings its rows again, so the counts of equal rows are not added up.
    return rejected.groupBy(*REJECTED_COLUMNS).agg(F.max("copies").alias("copies"))


def load_counts(read: dict[str, DataFrame], rejected: dict[str, DataFrame], loaded: dict[str, DataFrame]) -> DataFrame:
    """Per curated table: rows of its extract, rows quarantined and rows loaded."""
    columns = {"input_rows": read, "rejected_rows": rejected, "output_rows": loaded}
    counts = [
        df.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("table_name"), *[(F.col("n") if c == column else F.lit(0).cast("bigint")).alias(c) for c in columns]
        )
        for column, tables in columns.items()
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts).groupBy("table_name").agg(*[F.sum(c).alias(c) for c in columns])


LOAD_DAYS = T.StructType([T.StructField("load_day", T.DateType()), T.StructField("row_count", T.LongType())])
_REJECTED = T.StructType([
    T.StructField("source", T.StringType()),
    *[ORDERS[c] for c in ("store_id", "order_id", "loaded_at", "status", "nature")],
    T.StructField("reason", T.StringType()),
    T.StructField("copies", T.LongType()),
])
_DAYS = Part(LOAD_DAYS, lambda days: days.groupBy("load_day").agg(F.max("row_count").alias("row_count")))

# Datasets of the maintained order table.  An invalid latest row stays, as it hides its key.
ORDER_PARTS = {
    "orders": Part(
        T.StructType([T.StructField("source", T.StringType()), *ORDERS.fields]),
        lambda rows: latest_version(rows, ["source", "store_id", "order_id"], "loaded_at"),
    ),
    "quarantine": Part(_REJECTED, _most_copies),
    "load_days": _DAYS,
}
MOVEMENT_PARTS = {"movements": Part(MOVEMENTS, current_movements), "load_days": _DAYS}


# Independent DuckDB statements.
_ORDER_REASON = """CASE WHEN issued_at IS NULL THEN 'null_issued_at' WHEN amount IS NULL THEN 'null_amount'
       WHEN status IS NULL THEN 'null_status' WHEN nature IS NULL THEN 'null_nature'
       WHEN status NOT IN ('MA', 'AB', 'CA', 'PE') THEN 'unknown_status'
       WHEN nature NOT IN ('VM', 'TR', 'BO', 'CS') THEN 'unknown_nature' END"""

ORDER_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT source, CAST(store_id AS INTEGER) AS store_id, order_id, loaded_at, status, nature, """ + _ORDER_REASON + """ AS reason
  FROM (SELECT 'current' AS source, * FROM order_current UNION ALL SELECT 'archive' AS source, * FROM order_archive)
) WHERE reason IS NOT NULL
"""

INGEST_ORDERS_SQL = """
SELECT source, CAST(store_id AS INTEGER) AS store_id, order_id, issued_at, amount, status, nature, remarks, loaded_at,
       status = 'MA' AND nature = 'VM' AS is_sale
FROM (
  SELECT *, row_number() OVER (PARTITION BY source, store_id, order_id ORDER BY loaded_at DESC) AS rn
  FROM (SELECT 'current' AS source, * FROM order_current UNION ALL SELECT 'archive' AS source, * FROM order_archive)
) WHERE rn = 1 AND (""" + _ORDER_REASON + """) IS NULL
"""

MOVEMENT_CURRENT_STATE_SQL = """
SELECT movement_id, CAST(store_id AS INTEGER) AS store_id, documented_at, amount, nature, state, print_only, updated_at,
       coalesce(nature = 'DC' AND state = 'CL' AND print_only = 'N', false) AS is_return
FROM (SELECT *, row_number() OVER (PARTITION BY movement_id ORDER BY updated_at DESC) AS rn FROM stock_movements)
WHERE rn = 1
"""

GOAL_NORMALIZATION_SQL = """
WITH sets AS (
  SELECT DISTINCT store_id, CAST(date_trunc('month', goal_month) AS DATE) AS month, target, stretch_target, ticket_target
  FROM store_goals
), g AS (
  SELECT store_id, month, count(*) AS value_sets, any_value(target) AS t, any_value(stretch_target) AS s,
         any_value(ticket_target) AS k
  FROM sets GROUP BY store_id, month
)
SELECT CAST(store_id AS INTEGER) AS store_id, month,
       CASE WHEN value_sets = 1 THEN t END AS target,
       CASE WHEN value_sets = 1 THEN s END AS stretch_target,
       CASE WHEN value_sets = 1 THEN k END AS ticket_target,
       CAST(value_sets AS INTEGER) AS value_sets, value_sets > 1 AS conflicting,
       coalesce(value_sets = 1 AND s < t, false) AS stretch_below_target
FROM g
"""
