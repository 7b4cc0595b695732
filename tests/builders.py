"""Small hand-built extracts for rule tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from storepulse.sources.schemas import GOALS, GRANTS, LEDGER, MOVEMENTS, ORDERS, STORES, USERS

LOAD = dt.datetime(2024, 4, 2, 3, 0, 0)


def ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


def money(v) -> Decimal | None:
    return None if v is None else Decimal(str(v)).quantize(Decimal("0.01"))


def orders(spark, rows):
    """rows: (store_id, order_id, issued_at, amount, status, nature[, loaded_at])."""
    data = []
    for r in rows:
        store, order, issued, amount, status, nature = r[:6]
        loaded = ts(r[6]) if len(r) > 6 else LOAD
        data.append((order, store, ts(issued), money(amount), status, nature, None, loaded))
    return spark.createDataFrame(data, ORDERS)


def movements(spark, rows):
    """rows: (store_id, documented_at, amount, nature, state, print_only[, movement_id, updated_at])."""
    data = []
    for i, r in enumerate(rows):
        store, documented, amount, nature, state, print_only = r[:6]
        movement = r[6] if len(r) > 6 else 1000 + i
        updated = ts(r[7]) if len(r) > 7 else LOAD
        data.append((movement, store, ts(documented), money(amount), nature, state, print_only, updated))
    return spark.createDataFrame(data, MOVEMENTS)


def stores(spark, rows):
    return spark.createDataFrame([(s, n, None, None, None, None, "S") for s, n in rows], STORES)


def goals(spark, rows):
    """rows: (store_id, goal_month ISO date, target, stretch, ticket)."""
    return spark.createDataFrame(
        [(s, dt.date.fromisoformat(m), money(t), money(st), money(k)) for s, m, t, st, k in rows], GOALS
    )


def users(spark, rows):
    return spark.createDataFrame(rows, USERS)


def grants(spark, rows):
    return spark.createDataFrame([(u, m, s, LOAD) for u, m, s in rows], GRANTS)


def ledger(spark, rows):
    """rows: (fiscal_year, scenario, business_unit, account, cost_center, [12 cells])."""
    return spark.createDataFrame([(*r[:5], *[money(v) for v in r[5]]) for r in rows], LEDGER)
