"""JDBC reads: partitioned range queries conformed to the declared schema, over in-memory Derby."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from storepulse.sources.extracts import read_jdbc_table
from storepulse.sources.schemas import ORDERS
from tests import builders as b

URL = "jdbc:derby:memory:storepulse;create=true"
DRIVER = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_partitioned_read_and_pushdown(spark):
    rows = [(s, 100 + i, "2024-03-0%d 10:00:00" % (1 + i % 5), 10.0 + i, "MA", "VM") for i, s in enumerate([1, 2, 3] * 7)]
    source = b.orders(spark, rows).select(
        F.col("order_id").alias("ORDER_ID"), F.col("store_id").alias("STORE_ID"), F.col("issued_at").cast("timestamp").alias("ISSUED_AT"),
        F.col("amount").alias("AMOUNT"), F.col("status").alias("STATUS"), F.col("nature").alias("NATURE"),
        F.col("loaded_at").cast("timestamp").alias("LOADED_AT"))
    (source.write.mode("overwrite")
     .option("createTableColumnTypes", "STATUS VARCHAR(4), NATURE VARCHAR(4)")
     .jdbc(URL, "ORDERS_EXTRACT", properties=DRIVER))
    df = read_jdbc_table(spark, URL, "ORDERS_EXTRACT", ORDERS, "STORE_ID", 1, 4, 3, DRIVER)
    # The table has no remarks column; the declared schema fills it with nulls.
    assert df.schema == ORDERS
    assert df.rdd.getNumPartitions() == 3
    picked = df.where((F.col("store_id") == 2) & (F.col("status") == "MA"))
    assert picked.count() == 7
    first = picked.orderBy("order_id").first()
    assert first["issued_at"] == dt.datetime(2024, 3, 2, 10, 0) and first["amount"] == Decimal("11.00")
