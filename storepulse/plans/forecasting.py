"""Forecasts of each store's monthly net sales, as they would have been made at the end of any month.

Two methods compete.  One takes the store's level over the last four months and the
season of the whole chain; the other takes the store's same month of a year ago, raised by
its yearly growth.  For each month at whose end a forecast is made, that method speaks
which came closer to the chain's sales in the forecasts of the twelve months before.

Nothing later than that month counts, not even for telling mistaken amounts: what a
store is known to have sold depends on the month in which one looks.  Orders are
therefore first summed per store, month and size class.  These sums are few, however many
orders there are, and hold all that the limits and forecasts of every month need.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.dates import month_start
from storepulse.functions.measures import safe_ratio

# Size classes by amount.  An order is a mistake if it is over 33 of them, some twenty times, above
# the 90th percentile of its store, which a single mistake does not shift even among ten orders.
CLASSES_PER_TENFOLD, CLASSES_ABOVE = 25, 33
UNPRICED, NOT_POSITIVE, ANY_SIZE = -1000, -100, 1000
LEVEL_MONTHS = 4
YEAR = 12


def _months_between(later: Column | str, earlier: Column | str) -> Column:
    return (F.year(later) - F.year(earlier)) * YEAR + F.month(later) - F.month(earlier)


def monthly_amounts(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Orders and net amount per (store_id, month, size class); ``outliers`` is the part of sales that are marked ``listed``.

    Returns and orders without an amount have a class of their own, which no limit cuts off.
    """
    size = F.floor(F.log10(F.col("amount").cast("double")) * CLASSES_PER_TENFOLD).cast("int")
    sold = sales.where("issued_at is not null").select(
        "store_id",
        month_start("issued_at").alias("month"),
        F.when(F.col("amount").isNull(), UNPRICED).when(F.col("amount") <= 0, NOT_POSITIVE).otherwise(size).alias("size"),
        F.col("amount").isNotNull().cast("long").alias("orders"),
        F.coalesce("amount", F.lit(0)).alias("amount"),
        F.when(F.col("listed"), F.col("amount")).alias("outliers"),
    )
    returned = returns.where("documented_at is not null").select(
        "store_id", month_start("documented_at").alias("month"), F.lit(UNPRICED), F.lit(0).cast("long"), -F.coalesce("amount", F.lit(0)), F.lit(None)
    )
    sums = [F.sum(c).alias(c) for c in ("orders", "amount", "outliers")]
    return sold.union(returned).groupBy("store_id", "month", "size").agg(*sums)


def _limits(amounts: DataFrame, last: dt.date) -> DataFrame:
    """The greatest size class that counts for each store, looked at from the end of each month (``made_at``) since its first."""
    stores = amounts.groupBy("store_id").agg(F.min("month").alias("first"), F.collect_set("size").alias("sizes"))
    months = stores.select("store_id", "sizes", F.explode(F.sequence("first", F.lit(last), F.expr("interval 1 month"))).alias("month"))
    grid = months.select("store_id", "month", F.explode("sizes").alias("size")).join(amounts, ["store_id", "month", "size"], "left")
    of_size = Window.partitionBy("store_id", "size").orderBy("month")
    of_month = Window.partitionBy("store_id", "month")
    counted = grid.withColumn("so_far", F.coalesce(F.sum("orders").over(of_size), F.lit(0)))
    ranked = counted.withColumn("up_to", F.sum("so_far").over(of_month.orderBy("size"))).withColumn("all", F.sum("so_far").over(of_month))
    percentile = F.min(F.when((F.col("all") > 0) & (10 * F.col("up_to") >= 9 * F.col("all")), F.col("size")))
    limit = F.coalesce(percentile + CLASSES_ABOVE, F.lit(ANY_SIZE))
    return ranked.groupBy("store_id", F.col("month").alias("made_at")).agg(limit.alias("limit"))


def known_history(amounts: DataFrame, last: dt.date, since: dt.date | None = None) -> DataFrame:
    """Net sales per (store_id, made_at, month) without mistaken amounts, as known at the end of each ``made_at`` from ``since`` on."""
    limits = _limits(amounts, last)
    limits = limits.where(F.col("made_at") >= F.lit(since)) if since else limits
    # Classes that every limit lets through are summed up first, which leaves little more than a row a month.
    safe = limits.groupBy("store_id").agg(F.min("limit").alias("safe"))
    few = amounts.join(safe, "store_id").groupBy("store_id", "month", F.greatest("size", "safe").alias("size")).agg(F.sum("amount").alias("amount"))
    seen = few.join(limits, "store_id").where((F.col("month") <= F.col("made_at")) & (F.col("size") <= F.col("limit")))
    return seen.groupBy("store_id", "made_at", "month").agg(F.sum("amount").alias("net"))


def known_at_all_times(history: DataFrame, last: dt.date, since: dt.date) -> DataFrame:
    """A history (store_id, month, net_sales) that was never corrected, as known at the end of each month from ``since`` to ``last``."""
    made_at = F.explode(F.sequence(F.greatest("month", F.lit(since)), F.lit(last), F.expr("interval 1 month")))
    return history.where(F.col("month") <= F.lit(last)).select("store_id", made_at.alias("made_at"), "month", F.col("net_sales").alias("net"))


def _seasons(known: DataFrame) -> DataFrame:
    """For each ``made_at`` the chain's ``season``: the usual share of January to December in a month's average, 1 where unknown."""
    totals = known.groupBy("made_at", "month").agg(F.sum(F.col("net").cast("double")).alias("net"))
    around = Window.partitionBy("made_at").orderBy(_months_between("month", F.lit(dt.date(1970, 1, 1)))).rangeBetween(-6, 6)
    ends = (F.first("net").over(around) + F.last("net").over(around)) / 2
    average = F.when(F.count("net").over(around) == YEAR + 1, (F.sum("net").over(around) - ends) / YEAR)
    usual = totals.withColumn("share", safe_ratio("net", average)).groupBy("made_at", F.month("month").alias("m")).agg(F.avg("share").alias("share"))
    shares = usual.groupBy("made_at").agg(F.map_from_entries(F.collect_list(F.struct("m", F.coalesce("share", F.lit(1.0))))).alias("shares"))
    every = F.transform(F.sequence(F.lit(1), F.lit(YEAR)), lambda m: F.coalesce(F.try_element_at("shares", m), F.lit(1.0)))
    return shares.select("made_at", every.alias("season"))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, v: total + F.coalesce(v, F.lit(0.0)))


def _both_forecasts(known: DataFrame, horizon: int) -> DataFrame:
    """The forecasts of both methods for ``horizon`` months after each ``made_at``."""
    age = _months_between("made_at", "month")
    last_two_years = F.collect_list(F.when(age < 2 * YEAR, F.struct(age.alias("age"), F.col("net").cast("double").alias("net"))))
    stores = known.groupBy("store_id", "made_at").agg(F.map_from_entries(last_two_years).alias("nets"), F.max(age).alias("oldest"))
    net = lambda a: F.try_element_at("nets", a)
    ages = lambda n: F.sequence(F.lit(0), n)
    season = lambda months_on: F.get("season", F.pmod(F.month("made_at") - 1 + months_on, F.lit(YEAR)))

    recent = ages(F.least(F.lit(LEVEL_MONTHS - 1), "oldest"))
    compared = F.filter(ages(F.lit(YEAR - 1)), lambda a: net(a).isNotNull() & net(a + YEAR).isNotNull())
    told = F.filter(ages(F.lit(YEAR - 1)), lambda a: net(a).isNotNull())
    measured = stores.join(_seasons(known), "made_at").select(
        "*",
        (_total(F.transform(recent, net)) / F.nullif(_total(F.transform(recent, lambda a: season(-a))), F.lit(0.0))).alias("level"),
        F.coalesce(safe_ratio(_total(F.transform(compared, net)), _total(F.transform(compared, lambda a: net(a + YEAR)))) - 1, F.lit(0.0)).alias("growth"),
        F.coalesce(_total(F.transform(told, net)) / F.nullif(F.size(told), F.lit(0)), F.lit(0.0)).alias("average"),
    )
    steps = measured.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    base, years = net(F.pmod(-F.col("step"), F.lit(YEAR))), F.ceil(F.col("step") / YEAR)
    return steps.select(
        "store_id", "made_at", "step", F.add_months("made_at", F.col("step")).alias("month"), "growth", base.alias("base"),
        F.coalesce(F.col("level") * season(F.col("step")), "average").alias("by_level"),
        (F.coalesce(base, "average") * F.pow(1 + F.col("growth"), years)).alias("by_growth"),
    )


def forecasts(known: DataFrame, last: dt.date, horizon: int = YEAR) -> DataFrame:
    """Each store's forecasts for the ``horizon`` months after every ``made_at`` of ``known`` (store_id, made_at, month, net).

    ``method`` is ``level`` or ``growth``, whichever came closer lately; without an earlier forecast to judge by it is ``level``.
    """
    both = _both_forecasts(known, max(horizon, YEAR))
    # A forecast is held against what was known at the end of its month, and counts for a year after it was made.
    told = known.where("made_at = month").select("store_id", "month", F.col("net").cast("double"))
    missed = lambda c: F.sum(F.abs(F.col(c) - F.coalesce("net", F.lit(0.0)))).alias(c)
    judged = both.where((F.col("step") <= YEAR) & (F.col("month") <= F.lit(last))).join(told, ["store_id", "month"], "left")
    errors = judged.groupBy("made_at", "month").agg(missed("by_level"), missed("by_growth"))
    until = F.sequence("month", F.add_months("made_at", YEAR), F.expr("interval 1 month"))
    better = errors.select(F.explode(until).alias("made_at"), "by_level", "by_growth").groupBy("made_at")
    better = better.agg((F.sum("by_growth") < F.sum("by_level")).alias("grows"))
    grows = F.coalesce("grows", F.lit(False))
    return both.where(F.col("step") <= horizon).join(better, "made_at", "left").select(
        "store_id", "made_at", "month", "step",
        F.when(grows, F.col("by_growth")).otherwise(F.col("by_level")).cast("decimal(29,2)").alias("forecast"),
        F.col("base").cast("decimal(29,2)").alias("base_net"),
        "growth",
        F.when(grows, "growth").otherwise("level").alias("method"),
    )


def forecast_accuracy(amounts: DataFrame, known: DataFrame, last: dt.date, horizon: int = YEAR) -> DataFrame:
    """Every forecast over the ``known`` history for a month up to ``last``, beside what the store then sold.

    ``amounts`` are those of ``monthly_amounts``; ``outlier_sales`` is the part of a month's sales from outlying orders.
    """
    made = forecasts(known, last, horizon).where(F.col("month") <= F.lit(last))
    sold = amounts.groupBy("store_id", "month").agg(F.sum("amount").alias("net"), F.sum("outliers").alias("outliers"))
    actual = F.coalesce("net", F.lit(0)).cast("decimal(29,2)")
    error = F.col("forecast") - F.col("actual_net")
    return made.join(sold, ["store_id", "month"], "left").withColumn("actual_net", actual).select(
        "store_id", "made_at", "month", "forecast", "actual_net",
        F.coalesce("outliers", F.lit(0)).cast("decimal(28,2)").alias("outlier_sales"),
        error.cast("decimal(30,2)").alias("error"),
        safe_ratio(error, "actual_net").alias("error_share"),
    )
