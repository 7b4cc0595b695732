"""Entitlement rules: exact codes, admins only, repeated and dangling grants (all people made up)."""

from storepulse.plans import access
from tests import builders as b

USERS = [(1, "Ana", "S"), (2, "BRUNO ", "N"), (3, None, "S"), (4, "Caio", "s"), (5, "Dora", "S")]
GRANTS = [
    (1, "REP_DAILY_SALES", 1), (1, "REP_DAILY_SALES", 1), (2, "REP_DAILY_SALES", 1),
    (3, "REP_DAILY_SALES", 1), (4, "REP_DAILY_SALES", 1), (5, "rep_daily_sales", 1),
    (5, "REP_DAILY_SALES", 2), (9, "REP_DAILY_SALES", 1),
]


def test_entitled_users(spark):
    rows = access.entitled_users(b.users(spark, USERS), b.grants(spark, GRANTS)).collect()
    assert [(r["user_id"], r["user_name"]) for r in rows] == [(1, "Ana"), (3, None)]


def test_login_gate_always_one_row(spark):
    u, g = b.users(spark, USERS), b.grants(spark, GRANTS)
    answers = {uid: access.login_entitlement(u, g, uid).collect() for uid in [1, 2, 5, 42]}
    assert all(len(rows) == 1 for rows in answers.values())
    assert [answers[uid][0]["allowed"] for uid in [1, 2, 5, 42]] == [True, False, False, False]
    assert answers[42][0]["user_name"] is None


def test_grant_hygiene(spark):
    u, g = b.users(spark, USERS), b.grants(spark, GRANTS)
    assert [(r["user_id"], r["copies"]) for r in access.dangling_grants(u, g).collect()] == [(9, 1)]
    assert access.users_without_grants(u, g).count() == 0
    snap = {(r["user_id"], r["menu_item"], r["store_id"]): r for r in access.user_access_snapshot(u, g).collect()}
    assert len(snap) == 7 and snap[(9, "REP_DAILY_SALES", 1)]["known_user"] is False
    matrix = {(r["menu_item"], r["store_id"]): r for r in access.grant_coverage_matrix(u, g).collect()}
    cell = matrix[("REP_DAILY_SALES", 1)]
    assert (cell["users"], cell["admins"], cell["unknown_users"]) == (5, 2, 1)
