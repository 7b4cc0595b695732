"""The scorecard against a plain-Python statement of its rules, on random extracts (all rows made up)."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from storepulse.plans import sales
from tests import builders as b

START, END = dt.date(2024, 3, 1), dt.date(2024, 3, 31)
TIMES = ["2024-02-29 23:00:00", "2024-03-01 00:00:00", "2024-03-15 12:00:00", "2024-03-31 00:00:00",
         "2024-03-31 10:00:00", None]

order = st.tuples(
    st.integers(1, 3), st.integers(1, 4), st.sampled_from(TIMES), st.sampled_from([None, 10, 25, -5]),
    st.sampled_from(["MA", "CA", "ma"]), st.sampled_from(["VM", "TR", None]), st.integers(1, 3),
)
movement = st.tuples(
    st.integers(1, 3), st.sampled_from(TIMES), st.sampled_from([None, 4, 7]), st.sampled_from(["DC", "TR"]),
    st.sampled_from(["CL", "CA"]), st.sampled_from(["N", "S"]), st.integers(1, 4), st.integers(1, 3),
)
goal = st.tuples(st.integers(1, 3), st.sampled_from(["2024-03-01", "2024-03-20", "2024-04-01"]),
                 st.sampled_from([None, 30, 50]), st.sampled_from([None, 60]), st.sampled_from([None, 5]))


def _versions(rows, key, stamp):
    """Give every version of a key its own load time so the latest one is unambiguous."""
    seen = defaultdict(set)
    out = []
    for r in rows:
        k = key(r)
        if stamp(r) in seen[k]:
            continue
        seen[k].add(stamp(r))
        out.append(r)
    return out


def _latest(rows, key, stamp):
    best = {}
    for r in rows:
        k = key(r)
        if k not in best or stamp(r) > stamp(best[k]):
            best[k] = r
    return list(best.values())


def _in_period(text):
    return text is not None and dt.datetime(2024, 3, 1) <= dt.datetime.fromisoformat(text) <= dt.datetime(2024, 3, 31)


def brute_scorecard(current, archive, moves, goals):
    sales_rows = []
    for table in (current, archive):
        for r in _latest(table, lambda r: (r[0], r[1]), lambda r: r[6]):
            if r[4] == "MA" and r[5] == "VM" and _in_period(r[2]):
                sales_rows.append(r)
    per_store = defaultdict(lambda: [0, None])
    for r in sales_rows:
        acc = per_store[r[0]]
        acc[0] += 1
        if r[3] is not None:
            acc[1] = (acc[1] or Decimal(0)) + Decimal(r[3])
    returned = defaultdict(Decimal)
    for m in _latest(moves, lambda m: m[6], lambda m: m[7]):
        if m[3] == "DC" and m[4] == "CL" and m[5] == "N" and _in_period(m[1]) and m[2] is not None:
            returned[m[0]] += Decimal(m[2])
    sets = defaultdict(lambda: defaultdict(int))
    for g in goals:
        if g[1].startswith("2024-03"):
            sets[g[0]][(g[2], g[3], g[4])] += 1
    out = []
    for store, (count, gross) in per_store.items():
        for (t, s, k), copies in (sets[store].items() or [((None, None, None), 1)]):
            net = None if gross is None else gross * copies - returned[store]
            dec = lambda v: None if v is None else Decimal(v).quantize(Decimal("0.01"))
            out.append((store, None, count * copies, dec(net), dec(t), dec(s), dec(k)))
    return sorted(out, key=str)


@settings(max_examples=10, deadline=None)
@given(st.lists(order, max_size=14), st.lists(order, max_size=8), st.lists(movement, max_size=8),
       st.lists(goal, max_size=6))
def test_scorecard_matches_brute_force(spark, current, archive, moves, goals):
    current = _versions(current, lambda r: (r[0], r[1]), lambda r: r[6])
    archive = _versions(archive, lambda r: (r[0], r[1]), lambda r: r[6])
    moves = _versions(moves, lambda m: m[6], lambda m: m[7])
    stamp = lambda v: f"2024-04-0{v} 03:00:00"
    cur = b.orders(spark, [(*r[:6], stamp(r[6])) for r in current])
    arc = b.orders(spark, [(*r[:6], stamp(r[6])) for r in archive])
    mov = b.movements(spark, [(*m[:7], stamp(m[7])) for m in moves])
    card = sales.store_scorecard(cur, arc, mov, b.stores(spark, []), b.goals(spark, goals), START, END)
    got = sorted((tuple(r) for r in card.collect()), key=str)
    assert got == brute_scorecard(current, archive, moves, goals)
