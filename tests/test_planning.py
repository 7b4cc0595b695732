"""Planning aids on histories with a known pattern, and a held-out check."""

import datetime as dt
import math
import random
from decimal import Decimal

import pytest

from storepulse.plans import planning

SEASON = [100, 90, 110, 120, 130, 125, 140, 150, 135, 145, 160, 200]


def _history(spark, stores, years=(2021, 2022, 2023), growth=0.1, noise=0.0, seed=1, season_of=None):
    rng = random.Random(seed)
    rows = []
    for store in stores:
        season = season_of(store) if season_of else SEASON
        for y in years:
            for m in range(1, 13):
                value = season[m - 1] * store * (1 + growth) ** (y - years[0]) * (1 + rng.uniform(-noise, noise))
                rows.append((store, dt.date(y, m, 1), Decimal(str(round(value, 2))), "target_met"))
    return spark.createDataFrame(rows, "store_id int, month date, net_sales decimal(29,2), band string")


def test_forecast_recovers_seasonal_growth(spark):
    history = _history(spark, [1, 2])
    got = {(r["store_id"], r["month"]): float(r["forecast_net"]) for r in planning.sales_forecast(history, 12).collect()}
    for store in (1, 2):
        for m in range(1, 13):
            truth = SEASON[m - 1] * store * 1.1 ** 3
            assert got[(store, dt.date(2024, m, 1))] == pytest.approx(truth, rel=0.002)


def test_forecast_beats_flat_average_on_held_out_year(spark):
    history = _history(spark, [3, 4, 5], years=(2020, 2021, 2022, 2023), noise=0.05)
    train = history.where("month < date'2023-01-01'")
    held = {(r["store_id"], r["month"]): float(r["net_sales"]) for r in history.where("month >= date'2023-01-01'").collect()}
    fc = {(r["store_id"], r["month"]): float(r["forecast_net"]) for r in planning.sales_forecast(train, 12).collect()}
    flat = {}
    for r in train.where("month >= date'2022-01-01'").groupBy("store_id").avg("net_sales").collect():
        flat[r["store_id"]] = float(r[1])
    err_fc = sum(abs(fc[k] - v) / v for k, v in held.items()) / len(held)
    err_flat = sum(abs(flat[k[0]] - v) / v for k, v in held.items()) / len(held)
    assert err_fc < 0.08 and err_fc < err_flat / 2


def test_planning_history_counts_orders_once_and_drops_mistakes(spark):
    from storepulse.plans.history import planning_history
    from tests import builders as b

    rows = [(1, i, "2023-12-05 10:00:00", 100, "MA", "VM") for i in range(300)]
    wrong = (1, 900, "2023-12-06 10:00:00", 5_000_000, "MA", "VM")
    history = planning_history(b.orders(spark, [*rows, wrong]), b.orders(spark, rows[:50]), b.movements(spark, []), b.goals(spark, []))
    assert [(r["order_count"], int(r["net_sales"])) for r in history.collect()] == [(300, 30_000)]


def test_targets_cover_the_next_year(spark):
    from tests import builders as b

    history = _history(spark, [1], years=(2022, 2023)).where("month < date'2023-11-01' and month <> date'2023-05-01'")
    rows = planning.target_proposal(history, b.goals(spark, [])).collect()
    assert sorted(r["month"] for r in rows) == [dt.date(2024, m, 1) for m in range(1, 13)]
    assert all(r["proposed_target"] > 0 for r in rows)


def test_target_proposal_follows_growth_and_stretch_ratio(spark):
    from tests import builders as b
    history = _history(spark, [1], years=(2022, 2023))
    goals = b.goals(spark, [(1, f"2023-{m:02d}-01", 100, 130, 10) for m in range(1, 13)])
    rows = {r["month"]: r for r in planning.target_proposal(history, goals, year=2024).collect()}
    assert len(rows) == 12
    jan = rows[dt.date(2024, 1, 1)]
    # 10% growth plus 5% for meeting targets all year, over January 2023.
    assert float(jan["proposed_target"]) == pytest.approx(110 * 1.15, rel=1e-3)
    assert float(jan["proposed_stretch"]) == pytest.approx(110 * 1.15 * 1.3, rel=1e-3)


def test_clustering_separates_opposite_seasons(spark):
    summer = [50, 60, 80, 100, 140, 200, 220, 210, 150, 90, 60, 50]
    winter = list(reversed(summer))
    history = _history(spark, list(range(1, 9)), growth=0.0, noise=0.02,
                       season_of=lambda s: summer if s <= 4 else winter)
    got = {r["store_id"]: r["cluster"] for r in planning.store_clustering(history, k=2).collect()}
    assert len({got[s] for s in range(1, 5)}) == 1 and len({got[s] for s in range(5, 9)}) == 1
    assert got[1] != got[5]
