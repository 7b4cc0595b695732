"""Published outputs: refresh visibility and reruns, and the day-by-day order upsert."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from storepulse import jobs
from storepulse.plans import curation
from storepulse.sources import sinks
from storepulse.sources.schemas import EXTRACTS
from tests import builders as b


def test_publish_replaces_only_its_key_and_hides_uncommitted(spark, tmp_path):
    root = str(tmp_path / "out")
    one = spark.createDataFrame([(1,)], "x int")
    two = spark.createDataFrame([(2,)], "x int")
    sinks.publish(spark, root, "p1", {"t": one})
    sinks.publish(spark, root, "p2", {"t": one})
    sinks.publish(spark, root, "p1", {"t": two})
    # A refresh staged but never committed (a stop before the marker) stays invisible.
    sinks.stage(root, "p2", sinks.new_refresh_id(), "t", two)
    assert [r["x"] for r in sinks.read_published(spark, root, "t", "p1").collect()] == [2]
    assert [r["x"] for r in sinks.read_published(spark, root, "t", "p2").collect()] == [1]


def test_dashboard_refresh_outputs_agree(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.01")
    root = str(tmp_path / "dash")
    start, end = jobs.DEFAULT_START, jobs.DEFAULT_END
    jobs.refresh_dashboard(spark, base, root, start, end)
    jobs.refresh_dashboard(spark, base, root, start, end)
    jobs.refresh_dashboard(spark, base, root, dt.date(2024, 9, 1), dt.date(2024, 9, 30))
    key = jobs.period_key(start, end)
    board = sinks.read_published(spark, root, "leaderboard", key)
    head = sinks.read_published(spark, root, "headline", key).collect()
    gauges = sinks.read_published(spark, root, "gauges", key)
    card = sinks.read_published(spark, root, "scorecard", key)
    assert len(head) == 1
    total = board.agg(F.sum("net_sales")).first()[0]
    assert head[0]["total_net"] == total
    assert board.count() == gauges.count() == card.count() == jobs.store_scorecard(spark, base).count()
    assert sinks.read_published(spark, root, "headline").count() == 2


def _write_extracts(spark, folder, current, archive):
    b.orders(spark, current).write.parquet(os.path.join(folder, "order_current.parquet"))
    b.orders(spark, archive).write.parquet(os.path.join(folder, "order_archive.parquet"))


CURRENT = [
    (1, 10, "2024-01-01 09:00:00", 10.00, "AB", "VM", "2024-01-01 10:00:00"),
    (1, 10, "2024-01-01 09:00:00", 10.00, "MA", "VM", "2024-01-02 10:00:00"),
    (1, 10, "2024-01-01 09:00:00", 10.00, "MA", "VM", "2024-01-02 10:00:00"),
    (1, 11, "2024-01-02 09:00:00", 20.00, "MA", "VM", "2024-01-02 11:00:00"),
    (1, 11, "2024-01-02 09:00:00", 20.00, "ma", "VM", "2024-01-04 11:00:00"),
    (2, 10, "2024-01-03 09:00:00", None, "MA", "VM", "2024-01-03 12:00:00"),
    (2, 12, "2024-01-03 09:00:00", 5.00, "CA", "TR", "2024-01-03 12:00:00"),
    (2, 12, "2024-01-03 09:00:00", 6.00, "MA", "TR", "2024-01-05 08:00:00"),
]
ARCHIVE = [
    (1, 10, "2024-01-01 09:00:00", 10.00, "MA", "VM", "2024-01-02 10:00:00"),
    (1, 9, "2023-12-30 09:00:00", 7.00, "MA", "VM", "2024-01-01 01:00:00"),
]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_upsert_ends_equal_to_full_load_with_restart_replay_and_late_rows(spark, tmp_path):
    folder, root = str(tmp_path / "extracts"), str(tmp_path / "state")
    _write_extracts(spark, folder, CURRENT, ARCHIVE)
    # Stopped after two load days, the job goes on at the third.
    assert jobs.merge_orders(spark, folder, root, through=dt.date(2024, 1, 2)).read("load_days").count() == 2
    expected = _rows(jobs.ingest_orders(spark, folder))
    assert _rows(jobs.order_upsert(spark, folder, root)) == expected
    table = jobs.merge_orders(spark, folder, root)
    assert table.read("load_days").count() == 5 and table.last_batch() == 1
    keys = {(r[0], r[1], r[2]) for r in expected}
    assert ("current", 1, 11) not in keys and ("current", 2, 10) not in keys
    assert ("current", 2, 12) in keys and ("archive", 1, 9) in keys
    # An old day merged again changes nothing.
    rows = b.orders(spark, CURRENT).select(F.lit("current").alias("source"), "*")
    table.merge_batch(2, {"orders": rows.where(F.to_date("loaded_at") == F.lit(dt.date(2024, 1, 2)))})
    assert _rows(jobs.order_upsert(spark, folder, root)) == expected
    # Rows that arrive later for a merged day are picked up.
    b.orders(spark, [(3, 1, "2024-01-02 08:00:00", 1.00, "MA", "VM", "2024-01-02 23:00:00")]).write.mode("append").parquet(
        os.path.join(folder, "order_current.parquet"))
    assert _rows(jobs.order_upsert(spark, folder, root)) == _rows(jobs.ingest_orders(spark, folder)) != expected
    quarantine = table.read("quarantine").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("copies", "copy")
    assert _rows(quarantine) == _rows(jobs.order_quarantine(spark, folder))


def test_first_upsert_stopped_midway_goes_on_at_the_next_day(spark, tmp_path, monkeypatch):
    folder, root = str(tmp_path / "extracts"), str(tmp_path / "state")
    _write_extracts(spark, folder, CURRENT, ARCHIVE)
    monkeypatch.setattr(jobs, "DAYS_AT_ONCE", 2)
    merge = sinks.MergedTable.merge_batch

    def stop_at_second(self, seq, rows):
        if seq == 1:
            raise InterruptedError
        merge(self, seq, rows)

    monkeypatch.setattr(sinks.MergedTable, "merge_batch", stop_at_second)
    with pytest.raises(InterruptedError):
        jobs.order_upsert(spark, folder, root)
    monkeypatch.setattr(sinks.MergedTable, "merge_batch", merge)
    days = sinks.MergedTable(spark, root, curation.ORDER_PARTS).read("load_days").select("load_day").collect()
    assert {r[0].day for r in days} == {1, 2}
    assert _rows(jobs.order_upsert(spark, folder, root)) == _rows(jobs.ingest_orders(spark, folder))
    assert jobs.merge_orders(spark, folder, root).last_batch() == 2


def test_first_upsert_reads_the_extracts_once_for_all_writes(spark, tmp_path, monkeypatch):
    folder, root, read = str(tmp_path / "extracts"), str(tmp_path / "state"), []
    _write_extracts(spark, folder, CURRENT, ARCHIVE)
    monkeypatch.setattr(jobs, "DAYS_AT_ONCE", 2)
    merge = sinks.MergedTable.merge_batch

    def noted(self, seq, rows):
        read.append(set(rows["orders"].inputFiles()))
        merge(self, seq, rows)

    monkeypatch.setattr(sinks.MergedTable, "merge_batch", noted)
    assert _rows(jobs.order_upsert(spark, folder, root)) == _rows(jobs.ingest_orders(spark, folder))
    assert len(read) == 3 and all(read) and len(set().union(*read)) == sum(map(len, read))


def test_merged_table_reads_stay_small_over_many_batches(spark, tmp_path):
    table = sinks.MergedTable(spark, str(tmp_path / "state"), curation.MOVEMENT_PARTS, compact_after=3)
    for i in range(8):
        moves = [(1, "2024-01-02 00:00:00", i, "DC", "CL", "N", m, f"2024-01-{i + 1:02d} 05:00:00") for m in (7, 100 + i)]
        table.merge_batch(i, {"movements": b.movements(spark, moves)})
        table.merge_batch(i, {"movements": b.movements(spark, moves[:1])})
    state = table.read("movements")
    assert len({os.path.dirname(f) for f in state.inputFiles()}) == 3
    amounts = {r["movement_id"]: int(r["amount"]) for r in state.collect()}
    assert amounts == {7: 7, **{100 + i: i for i in range(8)}}


def test_scorecard_from_maintained_state_equals_raw(spark, tmp_path):
    folder = str(tmp_path / "extracts")
    current = CURRENT + [(3, 30, "2024-01-03 00:00:00", 9.00, "MA", "VM", "2024-01-03 01:00:00")]
    _write_extracts(spark, folder, current, ARCHIVE)
    moves = [(1, "2024-01-02 00:00:00", 3.00, "DC", "CL", "N", 7, "2024-01-02 05:00:00"),
             (1, "2024-01-02 00:00:00", 3.00, "DC", "CA", "N", 7, "2024-01-04 05:00:00"),
             (2, "2024-01-03 00:00:00", 4.00, "DC", "CL", "N", 8, "2024-01-03 05:00:00")]
    b.movements(spark, moves).write.parquet(os.path.join(folder, "stock_movements.parquet"))
    b.stores(spark, [(1, "One"), (2, "Two")]).write.parquet(os.path.join(folder, "store_units.parquet"))
    b.goals(spark, [(1, "2024-01-01", 20, 30, 5)]).write.parquet(os.path.join(folder, "store_goals.parquet"))
    order_root, movement_root = str(tmp_path / "orders"), str(tmp_path / "movements")
    jobs.merge_orders(spark, folder, order_root)
    jobs.merge_movements(spark, folder, movement_root)
    start, end = dt.date(2024, 1, 1), dt.date(2024, 1, 3)
    from_state = jobs.scorecard_from_state(spark, folder, order_root, movement_root, start, end)
    raw = jobs.store_scorecard(spark, folder, start, end)
    assert _rows(from_state) == _rows(raw) and raw.count() >= 2
    history_state = jobs.monthly_history_from_state(spark, folder, order_root, movement_root)
    assert _rows(history_state) == _rows(jobs.monthly_scorecard_history(spark, folder))


def test_publishing_jobs_return_what_they_write(spark, data_root, tmp_path):
    base, root = os.path.join(data_root, "sf0.001"), str(tmp_path / "published")
    for _ in range(2):
        assert _rows(jobs.publish_store_scorecard(spark, base, out_root=root)) == _rows(jobs.store_scorecard(spark, base))
        assert _rows(jobs.publish_orders(spark, base, root)) == _rows(jobs.ingest_orders(spark, base))
        assert _rows(jobs.publish_ledger(spark, base, root)) == _rows(jobs.ledger_ingest(spark, base))
        assert _rows(jobs.publish_goals(spark, base, root)) == _rows(jobs.goal_normalization(spark, base))
        assert _rows(jobs.publish_grants(spark, base, root)) == _rows(jobs.user_access_snapshot(spark, base))
    # A second run leaves one visible result.
    assert _rows(sinks.read_published(spark, root, "orders")) == _rows(jobs.ingest_orders(spark, base))
    assert sinks.read_published(spark, root, "order_quarantine").count() == jobs.order_quarantine(spark, base).count()


def test_nightly_load_counts_and_empty_extracts(spark, data_root, tmp_path):
    base, root = os.path.join(data_root, "odd"), str(tmp_path / "nightly")
    base = base if os.path.exists(base) else os.path.join(data_root, "sf0.001")
    first = _rows(jobs.nightly_load(spark, base, root))
    assert _rows(jobs.nightly_load(spark, base, root)) == first
    counts = {r[0]: r[1:] for r in first}
    assert counts["orders"][1:] == (jobs.order_quarantine(spark, base).count(), jobs.ingest_orders(spark, base).count())
    assert counts["ledger"][0] == counts["ledger"][1] + counts["ledger"][2]
    empty = str(tmp_path / "empty")
    for name, schema in EXTRACTS.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(empty, f"{name}.parquet"))
    rows = _rows(jobs.nightly_load(spark, empty, str(tmp_path / "empty_nightly")))
    assert rows == [(name, 0, 0, 0) for name in ("goals", "grants", "ledger", "movements", "orders")]
