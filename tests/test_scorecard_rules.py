"""The scorecard's rules on a hand-built period with hand-derived answers.

Period 2024-03-01 to 2024-03-31 over stores 2, 3, 4, 5, 9, 10, 13, 14, 18, 19, 20.
"""

import datetime as dt
from decimal import Decimal

import pytest

from storepulse.plans import dashboard, sales
from tests import builders as b

START, END = dt.date(2024, 3, 1), dt.date(2024, 3, 31)
STORE_LIST = [2, 3, 4, 5, 9, 10, 13, 14, 18, 19, 20]

CURRENT = [
    (2, 1, "2024-03-01 00:00:00", 1000.00, "MA", "VM"),
    (2, 2, "2024-03-31 00:00:00", 500.50, "MA", "VM"),
    (2, 3, "2024-03-31 10:00:00", 999.00, "MA", "VM"),
    (2, 4, "2024-03-10 00:00:00", 999.00, "XX", "VM"),
    (2, 5, "2024-03-10 00:00:00", 999.00, "MA", "XX"),
    (3, 6, "2024-03-05 00:00:00", 100.00, "MA", "VM"),
    (5, 7, "2024-03-05 00:00:00", 300.00, "MA", "VM"),
    (7, 8, "2024-03-05 00:00:00", 999.00, "MA", "VM"),
    (9, 9, "2024-03-05 00:00:00", None, "MA", "VM"),
]
HISTORY = [
    (2, 1, "2024-03-01 00:00:00", 1000.00, "MA", "VM"),
    (2, 10, "2024-02-29 00:00:00", 999.00, "MA", "VM"),
    (20, 11, "2024-03-15 00:00:00", 300.00, "MA", "VM"),
]
MOVEMENTS = [
    (2, "2024-03-02 00:00:00", 200.00, "DC", "CL", "N"),
    (2, "2024-03-02 00:00:00", 999.00, "DC", "CL", "S"),
    (2, "2024-03-02 00:00:00", 999.00, "DC", "XX", "N"),
    (2, "2024-03-02 00:00:00", 999.00, "XX", "CL", "N"),
    (2, "2024-04-01 00:00:00", 999.00, "DC", "CL", "N"),
    (3, "2024-03-06 00:00:00", 150.00, "DC", "CL", "N"),
    (4, "2024-03-06 00:00:00", 70.00, "DC", "CL", "N"),
]
STORES = [(2, "North"), (3, "South"), (4, "East"), (5, "West"), (9, "Centre")]
GOALS = [
    (2, "2024-03-15", 1500.00, 2000.00, 50.00),
    (2, "2023-03-01", 9999.00, 9999.00, 99.00),
    (3, "2024-03-01", 100.00, 200.00, 50.00),
    (4, "2024-03-01", 700.00, 800.00, 50.00),
    (5, "2024-03-01", 300.00, 400.00, 50.00),
]


def scorecard(spark, goals=GOALS, start=START, end=END, current=CURRENT):
    return sales.store_scorecard(
        b.orders(spark, current), b.orders(spark, HISTORY), b.movements(spark, MOVEMENTS),
        b.stores(spark, STORES), b.goals(spark, goals), start, end, STORE_LIST,
    )


def D(v):
    return None if v is None else Decimal(v)


def test_scorecard_rows_and_report_order(spark):
    rows = [tuple(r) for r in scorecard(spark).collect()]
    assert [r[0] for r in rows] == [3, 20, 5, 2, 9]
    by_store = {r[0]: r for r in rows}
    assert by_store[2] == (2, "North", 3, D("2300.50"), D("1500.00"), D("2000.00"), D("50.00"))
    assert by_store[5] == (5, "West", 1, D("300.00"), D("300.00"), D("400.00"), D("50.00"))
    assert by_store[20] == (20, None, 1, D("300.00"), None, None, None)
    assert by_store[3] == (3, "South", 1, D("-50.00"), D("100.00"), D("200.00"), D("50.00"))
    assert by_store[9] == (9, "Centre", 1, None, None, None, None)


def test_gauges_bands_and_axis(spark):
    rows = {r["store_id"]: r for r in dashboard.target_gauges(scorecard(spark)).collect()}
    assert rows[2]["band"] == "stretch_met" and rows[2]["axis_max"] == D("2100.0000")
    assert rows[5]["band"] == "target_met" and rows[5]["axis_max"] == D("420.0000")
    assert rows[3]["band"] == "below_target" and rows[3]["axis_max"] == D("210.0000")
    assert rows[20]["band"] is None and rows[20]["axis_max"] is None
    assert rows[9]["band"] is None and rows[9]["value_label"] is None
    assert rows[2]["value_label"] == "R$2,300.50"
    assert rows[2]["target_caption"] == "Meta: R$ 1.500,00"
    assert rows[2]["stretch_caption"] == "Big Meta: R$ 2.000,00"


def test_headline_totals(spark):
    row = dashboard.company_headline(scorecard(spark)).collect()
    assert len(row) == 1
    assert (row[0]["total_net"], row[0]["total_target"], row[0]["total_stretch"]) == (
        D("2850.50"), D("1900.00"), D("2600.00"))
    assert row[0]["net_label"] == "R$ 2.850,50"
    assert row[0]["caption"] == "Meta: R$ 1.900,00 - BigMeta: R$ 2.600,00"


def test_leaderboard_ties_and_shares(spark):
    rows = dashboard.store_leaderboard(scorecard(spark)).collect()
    assert [r["store_id"] for r in rows] == [2, 5, 20, 3, 9]
    assert [r["position"] for r in rows] == [1, 2, 3, 4, 5]
    assert rows[0]["sales_share"] == 1.0 and rows[0]["count_share"] == 1.0
    assert rows[3]["sales_share"] == pytest.approx(-50.0 / 2300.5)
    assert rows[4]["sales_share"] is None


def test_identical_goal_rows_multiply(spark):
    rows = [r for r in scorecard(spark, GOALS + [GOALS[2]]).collect() if r["store_id"] == 3]
    assert [(r["order_count"], r["net_sales"]) for r in rows] == [(2, D("50.00"))]


def test_differing_goal_rows_give_one_row_each(spark):
    goals = GOALS + [(3, "2024-03-20", 111.00, 222.00, 50.00)]
    rows = [r for r in scorecard(spark, goals).collect() if r["store_id"] == 3]
    assert sorted((r["order_count"], r["net_sales"], r["target"]) for r in rows) == [
        (1, D("-50.00"), D("100.00")), (1, D("-50.00"), D("111.00"))]


def test_target_month_follows_start(spark):
    rows = {r["store_id"]: r for r in scorecard(spark, start=dt.date(2024, 2, 29)).collect()}
    assert (rows[2]["order_count"], rows[2]["net_sales"]) == (4, D("3299.50"))
    assert all(r["target"] is None for r in rows.values())


def test_empty_period(spark):
    card = scorecard(spark, start=dt.date(2024, 4, 2), end=dt.date(2024, 4, 1))
    assert card.count() == 0
    head = dashboard.company_headline(card).collect()
    assert [(r["total_net"], r["total_target"], r["total_stretch"]) for r in head] == [(D("0.00"),) * 3]
    assert dashboard.store_leaderboard(card).count() == 0
    assert dashboard.target_gauges(card).count() == 0


def test_latest_version_decides(spark):
    # Order 6 of store 3 is later re-extracted as cancelled, so store 3 has no sale left.
    current = CURRENT + [(3, 6, "2024-03-05 00:00:00", 100.00, "CA", "VM", "2024-04-03 00:00:00")]
    rows = {r["store_id"] for r in scorecard(spark, current=current).collect()}
    assert 3 not in rows and 2 in rows


def test_moving_orders_between_tables_changes_nothing(spark):
    everything = CURRENT + HISTORY
    split_a = sales.store_scorecard(
        b.orders(spark, everything), b.orders(spark, []), b.movements(spark, MOVEMENTS),
        b.stores(spark, STORES), b.goals(spark, GOALS), START, END, STORE_LIST)
    split_b = sales.store_scorecard(
        b.orders(spark, []), b.orders(spark, everything), b.movements(spark, MOVEMENTS),
        b.stores(spark, STORES), b.goals(spark, GOALS), START, END, STORE_LIST)
    assert sorted(map(tuple, split_a.collect()), key=str) == sorted(map(tuple, split_b.collect()), key=str)


def test_extra_return_lowers_only_its_store(spark):
    base = {r["store_id"]: r["net_sales"] for r in scorecard(spark).collect()}
    extra = sales.store_scorecard(
        b.orders(spark, CURRENT), b.orders(spark, HISTORY),
        b.movements(spark, MOVEMENTS + [(5, "2024-03-09 00:00:00", 25.00, "DC", "CL", "N")]),
        b.stores(spark, STORES), b.goals(spark, GOALS), START, END, STORE_LIST)
    after = {r["store_id"]: r["net_sales"] for r in extra.collect()}
    assert after[5] == base[5] - D("25.00")
    assert all(after[s] == base[s] for s in base if s != 5)
