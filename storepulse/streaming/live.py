"""Live tables maintained from extract rows streaming in load order.

A ``LiveExtract`` runs a Structured Streaming query whose micro-batches are
merged into a ``MergedTable``: late rows (see ``lateness``) are counted and set
aside, the accepted rows replace older versions of their key, and both commit
under one marker.  A micro-batch replayed after a restart is recognised by its
batch id and skipped, so nothing is lost or counted twice; the streaming
checkpoint resumes at the first unprocessed file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.functions.codes import is_return, is_sale
from storepulse.operators.versions import latest_version
from storepulse.sources.schemas import MOVEMENTS, ORDERS
from storepulse.sources.sinks import MergedTable, Part
from storepulse.streaming.lateness import flag_late, split_by_hour


LATE_ROWS = T.StructType([
    T.StructField("store_id", T.IntegerType()),
    T.StructField("load_date", T.DateType()),
    T.StructField("late_rows", T.LongType()),
    T.StructField("max_behind_hours", T.DoubleType()),
])


def _late_totals(late: DataFrame) -> DataFrame:
    return late.groupBy("store_id", "load_date").agg(
        F.sum("late_rows").alias("late_rows"), F.max("max_behind_hours").alias("max_behind_hours")
    )


class LiveExtract:
    """A versioned extract maintained live as current-state rows.

    ``event_col`` enables the lateness rule against ``load_col`` order; late
    rows are then counted per store and load day.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str], load_col: str,
                 event_col: str | None = None, compact_after: int = 50):
        self.load_col = load_col
        self.event_col = event_col
        parts = {"rows": Part(schema, lambda rows: latest_version(rows, keys, load_col))}
        if event_col is not None:
            marks = lambda by: lambda rows: rows.groupBy(by).agg(F.max(event_col).alias(event_col))
            parts["event_marks"] = Part(T.StructType([schema[load_col], schema[event_col]]), marks(load_col), load_col)
            parts["day_marks"] = Part(T.StructType([T.StructField("load_day", T.DateType()), schema[event_col]]), marks("load_day"))
            parts["late_rows"] = Part(LATE_ROWS, _late_totals)
        self.table = MergedTable(spark, root, parts, compact_after)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch; a batch already committed is skipped."""
        if batch_id <= self.table.last_batch():
            return
        if self.event_col is None:
            self.table.merge_batch(batch_id, {"rows": batch})
            return
        earlier = self._earlier_marks(batch)
        in_time, others, marks = split_by_hour(batch, self.event_col, self.load_col, earlier)
        flagged = flag_late(others, self.event_col, self.load_col, earlier.unionByName(marks)).persist()
        late = flagged.where("late").select(
            "store_id", F.to_date(self.load_col).alias("load_date"), F.lit(1).alias("late_rows"),
            F.col("behind_hours").alias("max_behind_hours"),
        )
        self.table.merge_batch(batch_id, {
            "rows": in_time.unionByName(flagged.where(~F.col("late")).select(*batch.columns)), "event_marks": marks,
            "day_marks": batch.withColumn("load_day", F.to_date(self.load_col)), "late_rows": late,
        })
        flagged.unpersist()

    def _earlier_marks(self, batch: DataFrame) -> DataFrame:
        """The greatest event time by load time, as far as the batch needs it: one mark for all days before its own."""
        first = F.lit(batch.agg(F.min(F.to_date(self.load_col))).first()[0]).cast("date")
        own_days = self.table.read("event_marks").where(F.col(self.load_col) >= first.cast("timestamp_ntz"))
        before = self.table.read("day_marks").where(F.col("load_day") < first).agg(F.max(self.event_col).alias(self.event_col))
        day_before = F.date_sub(first, 1).cast("timestamp_ntz").alias(self.load_col)
        return own_days.unionByName(before.where(F.col(self.event_col).isNotNull()).select(day_before, self.event_col))

    def run(self, source: DataFrame, checkpoint: str) -> None:
        """Process everything available in ``source`` (a streaming DataFrame), then stop."""
        query = (
            source.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def current(self) -> DataFrame:
        """The accepted rows, the latest version of each key."""
        return self.table.read("rows")


def live_orders(spark: SparkSession, root: str, compact_after: int = 50) -> LiveExtract:
    """Live order table: accepted versions per (store_id, order_id) and the late-row audit."""
    return LiveExtract(spark, root, ORDERS, ["store_id", "order_id"], "loaded_at", "issued_at", compact_after)


def live_movements(spark: SparkSession, root: str, lateness: bool = True) -> LiveExtract:
    """Live movement table: latest version per document."""
    return LiveExtract(spark, root, MOVEMENTS, ["movement_id"], "updated_at", "documented_at" if lateness else None)


def daily_store_sales(orders: LiveExtract) -> DataFrame:
    """Per store and sale day: sales count and gross over the live order state."""
    sales = orders.current().where(is_sale() & F.col("issued_at").isNotNull())
    return sales.groupBy("store_id", F.to_date("issued_at").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("amount").cast("decimal(28,2)").alias("gross_sales")
    )


def late_row_audit(orders: LiveExtract) -> DataFrame:
    """Per store and load day: late rows ignored by the live stream and how far behind they were."""
    return orders.table.read("late_rows")


def movement_state(movements: LiveExtract) -> DataFrame:
    """Current state of every movement document with the closed-return flag."""
    return movements.current().withColumn("is_return", is_return())


def stream_extract(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """The extract files under ``path`` (a folder or a glob) as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


ORDER_COPY = ["store_id", "order_id", "loaded_at"]


def _distinct_orders(spark: SparkSession, root: str) -> MergedTable:
    return MergedTable(spark, root, {"orders": Part(ORDERS, lambda rows: latest_version(rows, ORDER_COPY, "loaded_at"), "loaded_at")})


def dedup_orders(spark: SparkSession, source: DataFrame, root: str, checkpoint: str) -> None:
    """Append each distinct order row once; copies share (store_id, order_id, loaded_at).

    A batch's rows are held against the stored rows of its own span of load times, so
    a copy is known however late it comes and no first arrival is lost.  A batch
    that runs again after it was committed changes nothing.
    """
    table = _distinct_orders(spark, root)

    def process(batch: DataFrame, batch_id: int) -> None:
        first, last = batch.agg(F.min("loaded_at"), F.max("loaded_at")).first()
        known = table.read("orders").where(F.col("loaded_at").between(first, last)).select(ORDER_COPY)
        table.merge_batch(batch_id, {"orders": batch.join(known, ORDER_COPY, "left_anti")})

    query = source.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def deduplicated_orders(spark: SparkSession, root: str) -> DataFrame:
    """The rows that ``dedup_orders`` has stored so far."""
    return _distinct_orders(spark, root).read("orders")


# Independent DuckDB statements of the final results of the live jobs.
# {accepted_orders} / {accepted_movements} expand to the rows the lateness
# rule keeps; placeholders {start} and {end} bound the month-to-date period.
FLAGGED_ORDERS_SQL = """(
  WITH per AS (SELECT loaded_at, max(issued_at) AS m FROM order_current GROUP BY loaded_at),
  w AS (SELECT loaded_at, max(m) OVER (ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
        FROM per)
  SELECT o.*, w.wm,
         o.issued_at IS NULL OR coalesce(o.issued_at < w.wm - INTERVAL 48 HOUR, false) AS late
  FROM order_current o JOIN w USING (loaded_at))"""

FLAGGED_MOVEMENTS_SQL = """(
  WITH per AS (SELECT updated_at, max(documented_at) AS m FROM stock_movements GROUP BY updated_at),
  w AS (SELECT updated_at, max(m) OVER (ORDER BY updated_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
        FROM per)
  SELECT s.*, documented_at IS NULL OR coalesce(s.documented_at < w.wm - INTERVAL 48 HOUR, false) AS late
  FROM stock_movements s JOIN w USING (updated_at))"""

ACCEPTED_ORDERS_SQL = ("(SELECT order_id, store_id, issued_at, amount, status, nature, remarks, loaded_at FROM "
                       + FLAGGED_ORDERS_SQL + " WHERE NOT late)")
ACCEPTED_MOVEMENTS_SQL = ("(SELECT movement_id, store_id, documented_at, amount, nature, state, print_only, updated_at FROM "
                          + FLAGGED_MOVEMENTS_SQL + " WHERE NOT late)")

STREAMING_DAILY_STORE_SALES_SQL = """
SELECT CAST(store_id AS INTEGER) AS store_id, CAST(issued_at AS DATE) AS sale_date, count(*) AS order_count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS gross_sales
FROM (SELECT *, row_number() OVER (PARTITION BY store_id, order_id ORDER BY loaded_at DESC) AS rn
      FROM """ + ACCEPTED_ORDERS_SQL + """)
WHERE rn = 1 AND status = 'MA' AND nature = 'VM' AND issued_at IS NOT NULL
GROUP BY ALL
"""

STREAMING_LATE_ROW_AUDIT_SQL = """
SELECT CAST(store_id AS INTEGER) AS store_id, CAST(loaded_at AS DATE) AS load_date, count(*) AS late_rows,
       max(CAST(epoch_us(wm) - epoch_us(issued_at) AS DOUBLE) / 3600000000.0) AS max_behind_hours
FROM """ + FLAGGED_ORDERS_SQL + """
WHERE late GROUP BY ALL
"""

STREAMING_ORDER_DEDUP_SQL = "SELECT DISTINCT * FROM order_current"
