"""Column expressions: currency labels, calendar helpers, business-code predicates and ratios.

Every helper returns a native Spark ``Column`` so it stays inside
whole-stage code generation; none is a Python UDF.
"""

from storepulse.functions.codes import is_return, is_sale, order_rejection, ORDER_STATUSES, ORDER_NATURES
from storepulse.functions.dates import day_end_bound, month_key, month_start, next_month_start, period_bounds
from storepulse.functions.measures import attainment_band, axis_max, net_amount, safe_ratio
from storepulse.functions.money import brl_label, caption, gauge_label

__all__ = [
    "ORDER_NATURES",
    "ORDER_STATUSES",
    "attainment_band",
    "axis_max",
    "brl_label",
    "caption",
    "day_end_bound",
    "gauge_label",
    "is_return",
    "is_sale",
    "month_key",
    "month_start",
    "net_amount",
    "next_month_start",
    "order_rejection",
    "period_bounds",
    "safe_ratio",
]
