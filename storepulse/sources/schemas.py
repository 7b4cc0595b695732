"""Declared schemas of the ERP extracts.

Every job reads its inputs with these schemas instead of inferring them, so
a drifting extract fails at the scan rather than deep inside a report.
Money is decimal(18,2); event times are timestamp_ntz in local shop time.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

# Free text that no report computes with.
OPTIONAL_COLUMNS = {"remarks"}

_ORDER_FIELDS = [
    T.StructField("order_id", T.LongType()),
    T.StructField("store_id", T.IntegerType()),
    T.StructField("issued_at", T.TimestampNTZType()),
    T.StructField("amount", MONEY),
    T.StructField("status", T.StringType()),
    T.StructField("nature", T.StringType()),
    T.StructField("remarks", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
]

ORDERS = T.StructType(_ORDER_FIELDS)

MOVEMENTS = T.StructType([
    T.StructField("movement_id", T.LongType()),
    T.StructField("store_id", T.IntegerType()),
    T.StructField("documented_at", T.TimestampNTZType()),
    T.StructField("amount", MONEY),
    T.StructField("nature", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("print_only", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

STORES = T.StructType([
    T.StructField("store_id", T.IntegerType()),
    T.StructField("trade_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state_code", T.StringType()),
    T.StructField("opened_on", T.DateType()),
    T.StructField("closed_on", T.DateType()),
    T.StructField("is_active", T.StringType()),
])

GOALS = T.StructType([
    T.StructField("store_id", T.IntegerType()),
    T.StructField("goal_month", T.DateType()),
    T.StructField("target", MONEY),
    T.StructField("stretch_target", MONEY),
    T.StructField("ticket_target", MONEY),
])

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("is_admin", T.StringType()),
])

GRANTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("menu_item", T.StringType()),
    T.StructField("store_id", T.IntegerType()),
    T.StructField("granted_at", T.TimestampNTZType()),
])

# The ledger carries one signed money column per calendar month.
MONTH_COLUMNS = [f"m{m:02d}" for m in range(1, 13)]

LEDGER = T.StructType(
    [
        T.StructField("fiscal_year", T.StringType()),
        T.StructField("scenario", T.StringType()),
        T.StructField("business_unit", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("cost_center", T.StringType()),
    ]
    + [T.StructField(m, MONEY) for m in MONTH_COLUMNS]
)

EXTRACTS = {
    "order_current": ORDERS,
    "order_archive": ORDERS,
    "stock_movements": MOVEMENTS,
    "store_units": STORES,
    "store_goals": GOALS,
    "app_users": USERS,
    "user_grants": GRANTS,
    "finance_ledger": LEDGER,
}
