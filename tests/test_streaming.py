"""Live streams over extract files arriving one by one, with restarts (all rows made up)."""

import datetime as dt
import os
import random

import pytest

from storepulse.plans import sales
from storepulse.sources.schemas import MOVEMENTS, ORDERS
from storepulse import jobs
from storepulse.streaming import live
from tests import builders as b
from tests.compare import assert_same_rows, duck

# Three deliveries in load order; the third carries a row issued days before
# the watermark of what came earlier (late) and a row without an issue time.
DELIVERIES = [
    [
        (1, 1, "2024-03-01 09:00:00", 10.00, "MA", "VM", "2024-03-01 10:00:00"),
        (1, 2, "2024-03-02 00:00:00", 20.00, "MA", "VM", "2024-03-02 01:00:00"),
        (2, 3, "2024-03-02 08:00:00", None, "MA", "VM", "2024-03-02 09:00:00"),
    ],
    [
        (1, 1, "2024-03-01 09:00:00", 10.00, "CA", "VM", "2024-03-03 10:00:00"),
        (1, 4, "2024-03-04 00:00:00", 40.00, "MA", "VM", "2024-03-04 05:00:00"),
        (1, 4, "2024-03-04 00:00:00", 40.00, "MA", "VM", "2024-03-04 05:00:00"),
        (2, 5, "2024-03-03 12:00:00", 50.00, "MA", "VM", "2024-03-04 06:00:00"),
    ],
    [
        (2, 6, "2024-03-01 00:00:00", 60.00, "MA", "VM", "2024-03-05 07:00:00"),
        (2, 7, None, 70.00, "MA", "VM", "2024-03-05 08:00:00"),
        (1, 2, "2024-03-02 00:00:00", 25.00, "MA", "VM", "2024-03-05 09:00:00"),
        (1, 8, "2024-03-04 23:00:00", 80.00, "MA", "VM", "2024-03-05 10:00:00"),
    ],
]


def _land(spark, folder, i, rows):
    b.orders(spark, rows).coalesce(1).write.parquet(os.path.join(folder, f"delivery-{i}"))


def _stream(spark, landing):
    return live.stream_extract(spark, os.path.join(landing, "delivery-*"), ORDERS, max_files_per_trigger=1)


def _expected_con(spark, tmp_path):
    folder = str(tmp_path / "all")
    b.orders(spark, [r for d in DELIVERIES for r in d]).write.parquet(os.path.join(folder, "order_current.parquet"))
    return duck(folder, ["order_current"])


def test_live_orders_match_batch_rule_across_restarts(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "live")
    for i, rows in enumerate(DELIVERIES[:2]):
        _land(spark, landing, i, rows)
    orders = live.live_orders(spark, os.path.join(root, "orders"))
    orders.run(_stream(spark, landing), os.path.join(root, "checkpoint"))
    assert orders.table.last_batch() == 1
    # Stop, a new delivery lands, restart from the checkpoint.
    _land(spark, landing, 2, DELIVERIES[2])
    orders = live.live_orders(spark, os.path.join(root, "orders"))
    orders.run(_stream(spark, landing), os.path.join(root, "checkpoint"))
    assert orders.table.last_batch() == 2
    con = _expected_con(spark, tmp_path)
    assert_same_rows(live.daily_store_sales(orders), con, live.STREAMING_DAILY_STORE_SALES_SQL)
    assert_same_rows(live.late_row_audit(orders), con, live.STREAMING_LATE_ROW_AUDIT_SQL)
    late = {(r["store_id"], r["late_rows"]) for r in live.late_row_audit(orders).collect()}
    assert late == {(2, 2)}


def test_replayed_batch_is_skipped(spark, tmp_path):
    orders = live.live_orders(spark, str(tmp_path / "orders"))
    batch = b.orders(spark, DELIVERIES[0])
    orders.process(batch, 0)
    before = sorted(map(tuple, live.daily_store_sales(orders).collect()))
    orders.process(batch, 0)
    assert sorted(map(tuple, live.daily_store_sales(orders).collect())) == before
    assert orders.table.last_batch() == 0


def test_live_month_to_date_board(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "live")
    for i, rows in enumerate(DELIVERIES):
        _land(spark, landing, i, rows)
    orders = live.live_orders(spark, os.path.join(root, "orders"))
    orders.run(_stream(spark, landing), os.path.join(root, "ock"))
    moves = [(1, "2024-03-02 00:00:00", 5.00, "DC", "CL", "N", 1, "2024-03-02 02:00:00"),
             (1, "2024-03-02 00:00:00", 5.00, "DC", "CA", "N", 1, "2024-03-03 02:00:00"),
             (2, "2024-03-03 00:00:00", 7.00, "DC", "CL", "N", 2, "2024-03-03 02:00:00")]
    b.movements(spark, moves).coalesce(1).write.parquet(os.path.join(landing, "moves-0"))
    movements = live.live_movements(spark, os.path.join(root, "movements"))
    movements.run(live.stream_extract(spark, os.path.join(landing, "moves-*"), MOVEMENTS), os.path.join(root, "mck"))
    import datetime as dt
    start, end = dt.date(2024, 3, 1), dt.date(2024, 3, 4)
    stores, goals = b.stores(spark, [(1, "One")]), b.goals(spark, [(1, "2024-03-01", 50, 60, 10)])
    board = sales.scorecard_from_current(orders.current(), movements.current(), stores, goals, start, end)
    got = {r["store_id"]: (r["order_count"], r["net_sales"]) for r in board.collect()}
    # Store 1: orders 2 (25.00 after its later version) and 4 (at end-day midnight); order 1 was cancelled.
    # Store 2: order 5 only (3 has no amount; 6 is late); its return of 7.00 comes off.
    from decimal import Decimal
    assert got == {1: (2, Decimal("65.00")), 2: (2, Decimal("43.00"))}


def test_dedup_stream_emits_each_row_once(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "dedup")
    for i, rows in enumerate(DELIVERIES[:2]):
        _land(spark, landing, i, rows)
    out, ck = os.path.join(root, "out"), os.path.join(root, "ck")
    live.dedup_orders(spark, _stream(spark, landing), out, ck)
    _land(spark, landing, 2, DELIVERIES[2] + [DELIVERIES[2][0]])
    live.dedup_orders(spark, _stream(spark, landing), out, ck)
    got = live.deduplicated_orders(spark, out)
    everything = b.orders(spark, [r for d in DELIVERIES for r in d])
    assert got.count() == everything.distinct().count()
    assert got.exceptAll(everything.distinct()).count() == 0


def test_streams_read_folders_and_stand_all_late_and_empty_batches(spark, tmp_path):
    folder = str(tmp_path / "extracts")
    rows = [r for d in DELIVERIES for r in d]
    b.orders(spark, rows).repartition(3).write.parquet(f"{folder}/order_current.parquet")
    assert jobs.streaming_order_dedup(spark, folder, str(tmp_path / "dedup")).count() == b.orders(spark, rows).distinct().count()
    jobs.streaming_daily_store_sales(spark, folder, str(tmp_path / "live")).collect()
    late = str(tmp_path / "late")  # made up: no row has an issue time, so all count as late
    b.orders(spark, [(1, 1, None, 5, "MA", "VM")]).write.parquet(f"{late}/order_current.parquet")
    assert jobs.streaming_daily_store_sales(spark, late, str(tmp_path / "late_live")).collect() == []
    empty = str(tmp_path / "empty")
    b.orders(spark, []).write.parquet(f"{empty}/order_current.parquet")
    assert jobs.streaming_order_dedup(spark, empty, str(tmp_path / "empty_dedup")).collect() == []


def test_a_batch_reads_few_marks(spark, tmp_path):
    orders = live.live_orders(spark, str(tmp_path / "orders"), compact_after=3)
    day = lambda k, hour: f"2024-03-{k:02d} {hour:02d}:00:00"
    everything = []
    for k in range(1, 8):
        rows = [(1, 100 * k + h, day(k, h), 5, "MA", "VM", day(k, h + 1)) for h in range(12)]
        rows.append((1, 100 * k + 50, day(max(1, k - 3), 0), 5, "MA", "VM", day(k, 14)))  # late from the fourth day on
        batch = b.orders(spark, rows)
        assert orders._earlier_marks(batch).count() <= 1
        orders.process(batch, k)
        everything += rows
    again = b.orders(spark, everything[-13:])
    assert orders._earlier_marks(again).count() == 14  # the marks of the batch's own day, and one for all days before
    folder = str(tmp_path / "all")
    b.orders(spark, everything).write.parquet(f"{folder}/order_current.parquet")
    assert_same_rows(live.late_row_audit(orders), duck(folder, ["order_current"]), live.STREAMING_LATE_ROW_AUDIT_SQL)


def test_lateness_keeps_few_marks_and_is_exact_within_hours(spark, tmp_path):
    rng, rows, start = random.Random(5), [], dt.datetime(2024, 3, 1)
    for k in range(600):  # 50 rows an hour, each issued up to five hours, or days, before it was loaded
        loaded = start + dt.timedelta(seconds=72 * k)
        issued = loaded - dt.timedelta(hours=rng.choice([1, 2, 5, 47, 48, 49, 50]), minutes=rng.randrange(60))
        rows.append((k % 3, k, None if k % 97 == 0 else str(issued), 5, "MA", "VM", str(loaded)))
    orders = live.live_orders(spark, str(tmp_path / "orders"))
    for k, (first, last) in enumerate([(0, 220), (220, 230), (230, 600)]):  # batches end within an hour
        orders.process(b.orders(spark, rows[first:last]), k)
    folder = str(tmp_path / "all")
    b.orders(spark, rows).write.parquet(f"{folder}/order_current.parquet")
    con = duck(folder, ["order_current"])
    assert_same_rows(live.late_row_audit(orders), con, live.STREAMING_LATE_ROW_AUDIT_SQL)
    assert_same_rows(live.daily_store_sales(orders), con, live.STREAMING_DAILY_STORE_SALES_SQL)
    assert live.late_row_audit(orders).count() > 0
    assert orders.table.read("event_marks").count() < 300
