"""Report entitlement: who may open the daily sales dashboard, and grant hygiene.

The dashboard admits an administrator (``is_admin`` exactly ``S``) who
holds the daily sales report grant at store 1.  Menu codes are compared
exactly, so ``rep_daily_sales`` is a different grant.  Grants repeat and
some name users missing from the user table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.operators.ordering import key_order

DAILY_SALES_REPORT = "REP_DAILY_SALES"
HEAD_OFFICE = 1


def _holders(grants: DataFrame, menu_item: str, store_id: int) -> DataFrame:
    return grants.where((F.col("menu_item") == F.lit(menu_item)) & (F.col("store_id") == F.lit(store_id))).select("user_id")


def _admins(users: DataFrame) -> DataFrame:
    return users.where(F.col("is_admin") == F.lit("S"))


def entitled_users(users: DataFrame, grants: DataFrame, menu_item: str = DAILY_SALES_REPORT,
                   store_id: int = HEAD_OFFICE) -> DataFrame:
    """Administrators holding ``menu_item`` at ``store_id``, once each, by user id."""
    holders = _holders(grants, menu_item, store_id)
    return (
        _admins(users)
        .join(holders, "user_id", "left_semi")
        .select("user_id", "user_name")
    ).transform(lambda df: key_order(df, "user_id"))


def visible_stores(users: DataFrame, grants: DataFrame, stores: Sequence[int]) -> DataFrame:
    """Each (user_id, store_id) of ``stores`` that an administrator may see: those of their daily sales grants, or all with one at the head office."""
    held = grants.where(F.col("menu_item") == F.lit(DAILY_SALES_REPORT)).join(_admins(users), "user_id", "left_semi")
    own = F.when(F.col("store_id") == F.lit(HEAD_OFFICE), F.lit(list(stores)).cast("array<int>")).otherwise(F.array("store_id"))
    return held.select("user_id", F.explode(own).alias("store_id")).distinct()


def login_entitlement(users: DataFrame, grants: DataFrame, user_id: int, menu_item: str = DAILY_SALES_REPORT,
                      store_id: int = HEAD_OFFICE) -> DataFrame:
    """Exactly one row telling whether ``user_id`` may open the dashboard.

    Only that user's rows are read (the id filter reaches both scans).  The
    user row and the matching grants are stacked and folded by one global
    aggregate, which always yields a row, also for an unknown user.
    """
    me = users.where(F.col("user_id") == F.lit(user_id)).select(
        "user_name",
        (F.col("is_admin") == F.lit("S")).cast("int").alias("admin"),
        F.lit(0).alias("granted"),
    )
    mine = _holders(grants.where(F.col("user_id") == F.lit(user_id)), menu_item, store_id).select(
        F.lit(None).cast("string").alias("user_name"),
        F.lit(None).cast("int").alias("admin"),
        F.lit(1).alias("granted"),
    )
    folded = me.unionByName(mine).agg(
        F.max("user_name").alias("user_name"),
        F.max("admin").alias("admin"),
        F.max("granted").alias("granted"),
    )
    return folded.select(
        F.lit(user_id).cast("bigint").alias("user_id"),
        "user_name",
        ((F.coalesce(F.col("admin"), F.lit(0)) == 1) & (F.coalesce(F.col("granted"), F.lit(0)) == 1)).alias("allowed"),
    )


def user_access_snapshot(users: DataFrame, grants: DataFrame) -> DataFrame:
    """Each distinct grant with its earliest grant time and its user's name and admin flag."""
    distinct = grants.groupBy("user_id", "menu_item", "store_id").agg(F.min("granted_at").alias("granted_at"))
    people = users.select("user_id", "user_name", "is_admin", F.lit(True).alias("known_user"))
    return distinct.join(people, "user_id", "left").select(
        "user_id",
        "menu_item",
        "store_id",
        "granted_at",
        "user_name",
        "is_admin",
        F.coalesce(F.col("known_user"), F.lit(False)).alias("known_user"),
    )


def dangling_grants(users: DataFrame, grants: DataFrame) -> DataFrame:
    """Distinct grants naming a user id absent from the user table, with their row counts."""
    distinct = grants.groupBy("user_id", "menu_item", "store_id").agg(F.count(F.lit(1)).alias("copies"))
    return distinct.join(users.select("user_id"), "user_id", "left_anti")


def users_without_grants(users: DataFrame, grants: DataFrame) -> DataFrame:
    """Users holding no grant at all."""
    return users.join(grants.select("user_id"), "user_id", "left_anti").select("user_id", "user_name", "is_admin")


def grant_coverage_matrix(users: DataFrame, grants: DataFrame) -> DataFrame:
    """Per (menu item, store): distinct holders, administrators among them and unknown users."""
    holders = grants.select("menu_item", "store_id", "user_id").distinct()
    people = users.select("user_id", (F.col("is_admin") == F.lit("S")).alias("admin"), F.lit(True).alias("known"))
    joined = holders.join(people, "user_id", "left")
    return joined.groupBy("menu_item", "store_id").agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(F.col("admin"), F.lit(1))).alias("admins"),
        F.count(F.when(F.col("known").isNull(), F.lit(1))).alias("unknown_users"),
    )


# Independent DuckDB statements.  Placeholders: {menu_item}, {store_id}, {user_id}.
ENTITLED_USERS_SQL = """
SELECT u.user_id, u.user_name FROM app_users u
WHERE u.is_admin = 'S'
  AND EXISTS (SELECT 1 FROM user_grants g
              WHERE g.user_id = u.user_id AND g.menu_item = '{menu_item}' AND g.store_id = {store_id})
ORDER BY u.user_id
"""

LOGIN_ENTITLEMENT_SQL = """
SELECT CAST({user_id} AS BIGINT) AS user_id,
       (SELECT user_name FROM app_users WHERE user_id = {user_id}) AS user_name,
       coalesce((SELECT is_admin = 'S' FROM app_users WHERE user_id = {user_id}), false)
       AND EXISTS (SELECT 1 FROM user_grants WHERE user_id = {user_id} AND menu_item = '{menu_item}'
                   AND store_id = {store_id}) AS allowed
"""

USER_ACCESS_SNAPSHOT_SQL = """
SELECT g.user_id, g.menu_item, g.store_id, min(g.granted_at) AS granted_at, u.user_name, u.is_admin,
       u.user_id IS NOT NULL AS known_user
FROM user_grants g LEFT JOIN app_users u ON u.user_id = g.user_id
GROUP BY g.user_id, g.menu_item, g.store_id, u.user_name, u.is_admin, u.user_id
"""

DANGLING_GRANTS_SQL = """
SELECT user_id, menu_item, store_id, count(*) AS copies FROM user_grants
WHERE user_id NOT IN (SELECT user_id FROM app_users)
GROUP BY user_id, menu_item, store_id
"""

USERS_WITHOUT_GRANTS_SQL = """
SELECT user_id, user_name, is_admin FROM app_users
WHERE user_id NOT IN (SELECT user_id FROM user_grants)
"""

GRANT_COVERAGE_MATRIX_SQL = """
SELECT g.menu_item, g.store_id, count(DISTINCT g.user_id) AS users,
       count(DISTINCT g.user_id) FILTER (WHERE u.is_admin = 'S') AS admins,
       count(DISTINCT g.user_id) FILTER (WHERE u.user_id IS NULL) AS unknown_users
FROM user_grants g LEFT JOIN app_users u ON u.user_id = g.user_id
GROUP BY g.menu_item, g.store_id
"""

# {scorecard} is the month-to-date scorecard of all stores.
PERSONAL_SCORECARDS_SQL = """
WITH card AS ({scorecard}),
held AS (SELECT user_id, g.store_id FROM user_grants g JOIN app_users u USING (user_id)
         WHERE u.is_admin = 'S' AND g.menu_item = 'REP_DAILY_SALES')
SELECT u.user_id, card.* FROM (SELECT DISTINCT user_id FROM held) u, card
WHERE EXISTS (FROM held h WHERE h.user_id = u.user_id AND h.store_id IN (1, card.store_id))
"""
