"""Named operators: parameterised SQL over frames, table scans, filters, unions and orderings."""

import datetime as dt
from decimal import Decimal

import pytest

from storepulse.operators import aggregates, filters, ordering, reshape
from storepulse.plans import dashboard
from storepulse.sources.extracts import bound_query, conform, scan_table
from storepulse.sources.schemas import ORDERS
from tests import builders as b

ROWS = [
    (2, 1, "2024-03-01 00:00:00", 10.00, "MA", "VM"),
    (2, 2, "2024-03-01 00:00:00", 5.00, "MA", "VM"),
    (3, 3, "2024-03-31 10:00:00", 7.00, "MA", "VM"),
    (4, 4, "2024-03-10 00:00:00", None, "ma", "VM"),
]


def test_bound_query_over_frames_with_named_parameters(spark):
    orders = b.orders(spark, ROWS)
    sql = "SELECT store_id, count(*) AS n FROM {t} WHERE status = :status AND store_id IN (:a, :b) GROUP BY store_id"
    got = {r["store_id"]: r["n"] for r in bound_query(spark, sql, {"status": "MA", "a": 2, "b": 4}, t=orders).collect()}
    assert got == {2: 2}


def test_scan_table_conforms_parquet(spark, tmp_path):
    path = str(tmp_path / "orders.parquet")
    b.orders(spark, ROWS).withColumnRenamed("amount", "AMOUNT").drop("remarks").write.parquet(path)
    df = scan_table(spark, path, ORDERS)
    assert df.schema == ORDERS and df.count() == 4
    assert sorted(r["amount"] for r in df.collect() if r["amount"] is not None)[0] == Decimal("5.00")
    with pytest.raises(ValueError, match="issued_at"):
        conform(b.orders(spark, ROWS).drop("issued_at"), ORDERS)


def test_filters_and_period_end(spark):
    orders = b.orders(spark, ROWS)
    kept = filters.filter_period(filters.filter_codes(orders, status="MA"), "issued_at", dt.date(2024, 3, 1), dt.date(2024, 3, 31))
    assert sorted(r["order_id"] for r in kept.collect()) == [1, 2]
    assert filters.filter_stores(orders, [3, 4]).count() == 2
    assert filters.exclude_code(orders, "status", "MA").count() == 1
    assert filters.month_to_date(dt.date(2024, 3, 17)) == (dt.date(2024, 3, 1), dt.date(2024, 3, 17))
    renamed = filters.project_columns(orders, {"order_id": "id", "store_id": "store"})
    assert renamed.columns == ["id", "store"]


def test_union_aggregates_and_orders(spark):
    orders = b.orders(spark, ROWS)
    both = aggregates.union_sales(orders, orders)
    per_time = {(r["store_id"], r["issued_at"]): (r["order_count"], r["gross_sales"])
                for r in aggregates.sales_by_store_date(both).collect()}
    assert per_time[(2, dt.datetime(2024, 3, 1))] == (4, Decimal("30.00"))
    per_store = aggregates.sales_by_store(both)
    maxima = dashboard.column_maxima(per_store.withColumnRenamed("gross_sales", "net_sales")).first()
    assert (maxima["max_orders"], maxima["max_net"]) == (4, Decimal("30.00"))
    ranked = ordering.ranking_order(per_store.withColumnRenamed("gross_sales", "net_sales")).collect()
    assert [r["store_id"] for r in ranked] == [2, 3, 4]
    assert [r["store_id"] for r in ordering.key_order(per_store, "store_id").collect()] == [2, 3, 4]


def test_absolute_months(spark):
    lg = b.ledger(spark, [("2023", "Actuals", "U", "Rent", "C", [10, -4] + [None] * 10)])
    cells = reshape.absolute_months(lg, ["m01", "m02"]).select("m01", "m02").first()
    assert (cells["m01"], cells["m02"]) == (Decimal("10.00"), Decimal("4.00"))
