"""Quantiles, approximations and sampling against brute force on built rows, including a hot store."""

import datetime as dt
import math
import os
import random
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from storepulse import jobs
from storepulse.plans import approx
from tests import builders as b


def _brute_nearest(values, q):
    ordered = sorted(values)
    k = math.ceil(Decimal(q) * len(ordered))
    return ordered[k - 1]


def _sales(spark, n=4000, hot=0.6, seed=11):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        store = 12 if rng.random() < hot else rng.randint(1, 5)
        issued = dt.datetime(2024, rng.randint(1, 3), rng.randint(1, 28), rng.randint(0, 23))
        rows.append((store, i, issued.isoformat(sep=" "), round(rng.uniform(1, 500), 2), "MA", "VM"))
    return rows


def test_approx_quantiles_within_rank_tolerance(spark):
    rows = _sales(spark)
    cur = b.orders(spark, rows)
    empty = b.orders(spark, [])
    got = approx.approx_sale_quantiles(cur, empty).collect()
    pdf = pd.DataFrame(rows, columns=["store", "id", "issued", "amount", "s", "n"])
    pdf["month"] = pd.to_datetime(pdf["issued"]).dt.to_period("M").dt.to_timestamp().dt.date
    for r in got:
        amounts = pdf[(pdf.store == r["store_id"]) & (pdf.month == r["month"])]["amount"].map(lambda a: Decimal(str(a)).quantize(Decimal("0.01")))
        n = len(amounts)
        assert r["sales"] == n
        for q, v in [(0.5, r["p50"]), (0.9, r["p90"])]:
            assert (amounts <= v).sum() >= (q - 0.01) * n
            assert (amounts < v).sum() <= (q + 0.01) * n


def test_approx_distinct_within_three_percent(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    est = jobs.approx_distinct_orders(spark, base)
    sales = jobs.combined_sales(spark, base, dt.date(1900, 1, 1), dt.date(2100, 1, 1))
    exact = sales.groupBy("store_id", F.trunc(F.to_date("issued_at"), "month").alias("month")).agg(
        F.countDistinct("order_id").alias("exact"))
    joined = est.join(exact, ["store_id", "month"], "full_outer").collect()
    assert joined and all(r["exact"] is not None and r["distinct_orders"] is not None for r in joined)
    assert all(abs(r["distinct_orders"] - r["exact"]) <= 0.03 * r["exact"] for r in joined)


def test_audit_sample_counts_membership_and_repeatability(spark):
    rows = _sales(spark)
    cur, arc = b.orders(spark, rows), b.orders(spark, rows[:500])
    start, end = dt.date(2024, 1, 1), dt.date(2024, 3, 31)
    sample = approx.audit_sample(cur, arc, start, end, k=25, seed=5)
    again = approx.audit_sample(cur, arc, start, end, k=25, seed=5)
    other = approx.audit_sample(cur, arc, start, end, k=25, seed=6)
    population = approx.combined_sales(cur, arc, start, end)
    per_store = {r["store_id"]: r["count"] for r in population.groupBy("store_id").count().collect()}
    got = {r["store_id"]: r["count"] for r in sample.groupBy("store_id").count().collect()}
    assert got == {s: min(25, n) for s, n in per_store.items()}
    assert sample.exceptAll(population).count() == 0
    assert sample.select("source", "order_id").distinct().count() == sample.count()
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, again.collect()))
    assert sorted(map(tuple, sample.collect())) != sorted(map(tuple, other.collect()))


def test_approx_quantiles_and_sample_on_odd_sample(spark, data_root):
    base = os.path.join(data_root, "odd")
    quantiles = jobs.approx_sale_quantiles(spark, base)
    sales = jobs.combined_sales(spark, base, dt.date(1900, 1, 1), dt.date(2100, 1, 1)).where(F.col("amount").isNotNull())
    sales = sales.withColumn("month", F.trunc(F.to_date("issued_at"), "month"))
    checked = sales.join(quantiles, ["store_id", "month"]).groupBy("store_id", "month", "sales", "p50", "p90").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("amount") <= F.col("p50")).cast("int")).alias("le50"),
        F.sum((F.col("amount") < F.col("p50")).cast("int")).alias("lt50"),
        F.sum((F.col("amount") <= F.col("p90")).cast("int")).alias("le90"),
        F.sum((F.col("amount") < F.col("p90")).cast("int")).alias("lt90"),
    ).collect()
    assert len(checked) == quantiles.count()
    for r in checked:
        assert r["n"] == r["sales"]
        assert r["le50"] >= 0.49 * r["n"] and r["lt50"] <= 0.51 * r["n"]
        assert r["le90"] >= 0.89 * r["n"] and r["lt90"] <= 0.91 * r["n"]
    start, end = jobs.DEFAULT_START, jobs.DEFAULT_END
    sample = jobs.audit_sample(spark, base, start, end, k=3)
    population = jobs.combined_sales(spark, base, start, end)
    sizes = {r["store_id"]: r["count"] for r in population.groupBy("store_id").count().collect()}
    got = {r["store_id"]: r["count"] for r in sample.groupBy("store_id").count().collect()}
    assert got == {s: min(3, n) for s, n in sizes.items()}
    assert sample.exceptAll(population).count() == 0
