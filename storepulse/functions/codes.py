"""Business-code predicates.

Codes are compared exactly: ``ma``, `` MA`` and ``MA `` are not ``MA``.
A sale is an order with status ``MA`` (completed) and nature ``VM`` (sale).
A customer return is a stock movement with nature ``DC``, state ``CL``
(closed) and print-only flag ``N`` (a real movement, not a printed copy).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid order status codes: completed, open, cancelled, pending.
ORDER_STATUSES = ["MA", "AB", "CA", "PE"]
# Valid order nature codes: sale, transfer, bonus goods, consignment.
ORDER_NATURES = ["VM", "TR", "BO", "CS"]


def _exact(column: str, value: str) -> Column:
    # A null code is never a match: coalesce the comparison to false.
    return F.coalesce(F.col(column) == F.lit(value), F.lit(False))


def is_sale(status: str = "status", nature: str = "nature") -> Column:
    return _exact(status, "MA") & _exact(nature, "VM")


def is_return(nature: str = "nature", state: str = "state", print_only: str = "print_only") -> Column:
    return _exact(nature, "DC") & _exact(state, "CL") & _exact(print_only, "N")


def order_rejection() -> Column:
    """The first validation rule an order row breaks, or null for a valid row."""
    return (
        F.when(F.col("issued_at").isNull(), F.lit("null_issued_at"))
        .when(F.col("amount").isNull(), F.lit("null_amount"))
        .when(F.col("status").isNull(), F.lit("null_status"))
        .when(F.col("nature").isNull(), F.lit("null_nature"))
        .when(~F.col("status").isin(*ORDER_STATUSES), F.lit("unknown_status"))
        .when(~F.col("nature").isin(*ORDER_NATURES), F.lit("unknown_nature"))
    )
