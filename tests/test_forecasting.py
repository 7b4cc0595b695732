"""Forecasts of every past month against a plain version that starts over for each month, on a small made-up history."""

import datetime as dt
import math
import os
import random
from collections import defaultdict

import pytest

from storepulse import jobs
from storepulse.plans import forecasting
from tests import builders as b

MONTHS = 40


def _month(k):
    return dt.date(2020 + k // 12, k % 12 + 1, 1)


def _season(net, made_at):
    """January to December as shares of the average of the thirteen months around them, by the chain's sales."""
    total = {k: sum(v.get(k, 0.0) for v in net.values()) for k in {k for v in net.values() for k in v}}
    shares = defaultdict(list)
    for k in range(6, made_at - 5):
        around = [total[i] for i in range(k - 6, k + 7) if i in total]
        if len(around) == 13 and k in total:
            average = (sum(around) - (around[0] + around[-1]) / 2) / 12
            if average > 0:
                shares[k % 12].append(total[k] / average)
    return [sum(shares[m]) / len(shares[m]) if shares[m] else 1.0 for m in range(12)]


def _as_known(orders, returns, made_at):
    net = defaultdict(dict)
    for store in {o[0] for o in orders + returns if o[1] <= made_at}:
        sold = [(k, a) for s, k, a in orders if s == store and k <= made_at]
        size = lambda a: math.floor(math.log10(a) * 25) if a > 0 else -100
        sizes = sorted(size(a) for _, a in sold)
        limit = sizes[math.ceil(0.9 * len(sizes)) - 1] + 33 if sizes else 1000
        for k, a in [(k, a) for k, a in sold if size(a) <= limit] + [(k, -a) for s, k, a in returns if s == store and k <= made_at]:
            net[store][k] = net[store].get(k, 0.0) + a
    return net


def _plain(net, made_at):
    season, found = _season(net, made_at), {}
    for store, own in net.items():
        recent = [made_at - a for a in range(min(4, made_at - min(own) + 1))]
        level = sum(own.get(k, 0.0) for k in recent) / sum(season[k % 12] for k in recent)
        year = [own[k] for k in range(made_at - 11, made_at + 1) if k in own]
        both = [k for k in range(made_at - 11, made_at + 1) if k in own and k - 12 in own]
        before = sum(own[k - 12] for k in both)
        growth = sum(own[k] for k in both) / before if before > 0 else 1.0
        for k in range(made_at + 1, made_at + 13):
            found[store, k] = level * season[k % 12], own.get(k - 12, sum(year) / len(year) if year else 0.0) * growth
    return found


@pytest.mark.parametrize("yearly_growth, noise", [(1.0, 0.5), (2.0, 0.02)])
def test_every_month_is_forecast_as_if_it_were_the_last(spark, yearly_growth, noise):
    rng = random.Random(23)
    orders, returns = [], []
    for store in (1, 2, 3):
        for k in range(5 * (store - 1), MONTHS):
            if (store, k) not in {(2, 20), (3, 30)}:
                level = 100 * store * (2 if k % 12 == 11 else 1) * yearly_growth ** (k // 12)
                orders += [(store, k, round(level * rng.uniform(1 - noise, 1 + noise), 2)) for _ in range(4)]
        returns += [(store, k, 25.5) for k in range(12, MONTHS, 7)]
    orders.append((2, 15, 9_000_000.0))  # a mistake
    day = lambda k: f"{_month(k).isoformat()} 10:00:00"
    sold = b.orders(spark, [(s, i, day(k), a, "MA", "VM") for i, (s, k, a) in enumerate(orders)])
    sold = sold.selectExpr("store_id", "issued_at", "amount", "amount > 1000000 as listed")
    taken_back = b.movements(spark, [(s, day(k), a, "DC", "CL", "N") for s, k, a in returns])
    amounts = forecasting.monthly_amounts(sold, taken_back).checkpoint()
    known = forecasting.known_history(amounts, _month(MONTHS - 1)).checkpoint()
    rows = forecasting.forecast_accuracy(amounts, known, _month(MONTHS - 1)).collect()

    at = [_as_known(orders, returns, k) for k in range(MONTHS)]
    plain = [_plain(at[k], k) for k in range(MONTHS)]
    missed = [{key: [abs(f - at[key[1]][key[0]].get(key[1], 0.0)) for f in both] for key, both in p.items() if key[1] < MONTHS} for p in plain]
    expected, grew = {}, set()
    for k in range(MONTHS):
        errors = [e for j in range(max(0, k - 12), k) for key, e in missed[j].items() if key[1] <= k]
        grows = sum(e[1] for e in errors) < sum(e[0] for e in errors)
        grew.add(grows)
        expected |= {(s, _month(k), _month(m)): both[grows] for (s, m), both in plain[k].items() if m < MONTHS}
    assert True in grew or yearly_growth == 1
    assert {(r["store_id"], r["made_at"], r["month"]) for r in rows} == expected.keys()
    for r in rows:
        assert float(r["forecast"]) == pytest.approx(expected[r["store_id"], r["made_at"], r["month"]], abs=0.011), r
        assert r["error"] == r["forecast"] - r["actual_net"]
        assert (r["outlier_sales"] > 0) == (r["store_id"] == 2 and r["month"] == _month(15))


def test_forecasts_beat_last_year(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    rows = jobs.forecast_accuracy(spark, base).select("store_id", "made_at", "month", "forecast", (jobs.F.col("actual_net") - jobs.F.col("outlier_sales")).alias("net")).collect()
    sold = {(r["store_id"], r["month"]): float(r["net"]) for r in rows}
    for made_at in (dt.date(2021, 12, 1), dt.date(2023, 12, 1), dt.date(2024, 6, 1)):
        own = [r for r in rows if r["made_at"] == made_at]
        error = sum(abs(float(r["forecast"]) - float(r["net"])) for r in own)
        last_year = sum(abs(sold.get((r["store_id"], r["month"].replace(year=r["month"].year - 1)), 0.0) - float(r["net"])) for r in own)
        assert error < 0.85 * last_year, made_at
