"""Planning aids derived from the monthly store history: forecasts, target proposals, store groups.

All three start from per-store monthly net sales (sales less closed
returns), a table bounded by stores times calendar months, so the
per-store windows and joins here stay small however large the facts grow.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.dates import first_of_month
from storepulse.functions.measures import safe_ratio
from storepulse.plans import forecasting
from storepulse.plans.curation import goal_normalization


def _months_between(later, earlier):
    return (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))


def last_month(history: DataFrame) -> dt.date | None:
    """The latest month of the history (one value)."""
    return history.agg(F.max("month")).first()[0]


def next_months(known: DataFrame, through: dt.date, horizon: int) -> DataFrame:
    """The forecasts made at the end of ``through``, over a history as known then and in the year before."""
    made = forecasting.forecasts(known, through, horizon).where(F.col("made_at") == F.lit(through))
    return made.select("store_id", "month", "step", F.col("forecast").alias("forecast_net"), "base_net", "growth", "method")


def sales_forecast(history: DataFrame, horizon: int = 6, through: dt.date | None = None) -> DataFrame:
    """Monthly net sales forecast per store for the ``horizon`` months after ``through`` (default: the history's last month).

    See ``storepulse.plans.forecasting`` for the two methods.  ``base_net`` is the same
    calendar month of the year up to ``through``, null if the store has none.
    """
    through = through or last_month(history) or first_of_month(dt.date.today())
    return next_months(forecasting.known_at_all_times(history, through, year_before(through)), through, horizon)


def year_before(month: dt.date) -> dt.date:
    return month.replace(year=month.year - 1)


def target_proposal(history: DataFrame, goals: DataFrame, year: int | None = None) -> DataFrame:
    """Proposed target and stretch target of every month of ``year`` (default: the one after the history's last month).

    The target is the forecast of the month's net sales, plus 5% of the store's latest
    net of that calendar month (or of its average month) if it met its targets in at
    least three judged months of four.  The stretch target keeps the store's usual
    ratio to the target (median of its goal rows of the last year, 1.2 without one).
    """
    last = last_month(history)
    year = year or (last.year + 1 if last else dt.date.today().year)
    through = min(last or dt.date(year - 1, 12, 1), dt.date(year - 1, 12, 1))
    age = _months_between(F.lit(through), F.col("month"))
    stores = history.where((age >= 0) & (age < 12)).groupBy("store_id").agg(
        F.avg("net_sales").alias("average"),
        (F.count_if(F.col("band").isin("target_met", "stretch_met")) / F.nullif(F.count("band"), F.lit(0))).alias("attainment_rate"),
    )
    ratio = (
        goal_normalization(goals)
        .where((age >= 0) & (age < 12) & (F.col("target") > 0) & F.col("stretch_target").isNotNull())
        .groupBy("store_id")
        .agg(F.median(F.col("stretch_target").cast("double") / F.col("target").cast("double")).alias("stretch_ratio"))
    )
    horizon = (year - through.year) * 12 + 12 - through.month
    months = sales_forecast(history, horizon, through).where(F.year("month") == year).join(stores, "store_id").join(ratio, "store_id", "left")
    base = F.coalesce("base_net", "average").cast("double")
    bonus = F.when(F.col("attainment_rate") >= 0.75, 0.05).otherwise(0.0) * F.greatest(base, F.lit(0.0))
    target = F.greatest(F.col("forecast_net").cast("double") + bonus, F.lit(0.0))
    stretch = target * F.coalesce(F.greatest(F.col("stretch_ratio"), F.lit(1.0)), F.lit(1.2))
    return months.select(
        "store_id",
        "month",
        base.cast("decimal(29,2)").alias("base_net"),
        (safe_ratio(target, base) - 1).alias("raise"),
        "attainment_rate",
        target.cast("decimal(18,2)").alias("proposed_target"),
        stretch.cast("decimal(18,2)").alias("proposed_stretch"),
    )


def seasonal_profiles(history: DataFrame, years: int = 2, through: dt.date | None = None) -> DataFrame:
    """Per store: share of its net sales falling in each calendar month over the last ``years`` years."""
    through = through or last_month(history)
    age = _months_between(F.lit(through), F.col("month"))
    recent = history.where((age >= 0) & (age < 12 * years)).select("store_id", F.month("month").alias("m"), "net_sales")
    by_month = recent.groupBy("store_id").pivot("m", list(range(1, 13))).agg(F.sum("net_sales"))
    cols = [F.coalesce(F.col(str(m)).cast("double"), F.lit(0.0)) for m in range(1, 13)]
    total = sum(cols[1:], cols[0])
    return by_month.select(
        "store_id",
        total.alias("total_net"),
        *[F.when(total > 0, c / total).otherwise(F.lit(0.0)).alias(f"share_{m:02d}") for m, c in enumerate(cols, 1)],
    )


def store_clustering(history: DataFrame, k: int = 4, seed: int = 7, years: int = 2) -> DataFrame:
    """Stores grouped by seasonal profile (k-means on monthly shares) and sales level.

    Features are the twelve monthly shares plus the log of yearly net sales,
    so stores group by both seasonality and size.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    profiles = seasonal_profiles(history, years).withColumn(
        "log_level", F.log1p(F.greatest(F.col("total_net") / F.lit(float(years)), F.lit(0.0)))
    )
    share_cols = [f"share_{m:02d}" for m in range(1, 13)]
    assembled = VectorAssembler(inputCols=[*share_cols, "log_level"], outputCol="raw").transform(profiles)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled).transform(assembled)
    n = scaled.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    clustered = model.transform(scaled)
    peak = F.array_position(F.array(*[F.col(c) for c in share_cols]), F.array_max(F.array(*[F.col(c) for c in share_cols])))
    return clustered.select(
        "store_id",
        F.col("cluster").cast("int").alias("cluster"),
        F.col("total_net").cast("decimal(29,2)").alias("net_sales"),
        peak.cast("int").alias("peak_month"),
        *share_cols,
    )
