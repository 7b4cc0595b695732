"""Column expressions: currency labels, bands and ratios."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storepulse.functions import attainment_band, brl_label, gauge_label, safe_ratio


@pytest.mark.parametrize(
    "value,label",
    [
        ("0", "R$ 0,00"),
        ("1234567.8", "R$ 1.234.567,80"),
        ("-1234.5", "R$ -1.234,50"),
        ("999.999", "R$ 1.000,00"),
        ("0.125", "R$ 0,12"),
        ("2.675", "R$ 2,68"),
        (None, None),
    ],
)
def test_brl_label(spark, value, label):
    df = spark.createDataFrame([(None if value is None else Decimal(value),)], "x decimal(20,3)")
    assert df.select(brl_label("x")).first()[0] == label


def test_gauge_label(spark):
    df = spark.createDataFrame([(Decimal("1234567.80"),), (Decimal("-1234.50"),), (None,)], "x decimal(18,2)")
    assert [r[0] for r in df.select(gauge_label("x")).collect()] == ["R$1,234,567.80", "R$-1,234.50", None]


def test_band_needs_operands(spark):
    rows = [(100, 50, None), (10, 50, 80), (None, 50, 80), (90, None, None), (80, 50, 80)]
    df = spark.createDataFrame(rows, "n int, t int, s int")
    assert [r[0] for r in df.select(attainment_band("n", "t", "s")).collect()] == [
        "target_met", "below_target", None, None, "stretch_met"]


def test_safe_ratio(spark):
    df = spark.createDataFrame([(1, 2), (1, 0), (1, -1), (None, 2)], "a int, b int")
    assert [r[0] for r in df.select(safe_ratio("a", "b")).collect()] == [0.5, None, None, None]


def test_period_bounds_ignore_time_zones(spark):
    import datetime as dt
    import os
    import time

    from storepulse.functions.dates import in_period

    rows = [(dt.datetime(2024, 3, 1, 0, 0),), (dt.datetime(2024, 2, 29, 23, 59),), (dt.datetime(2024, 3, 31, 0, 0),),
            (dt.datetime(2024, 3, 31, 0, 0, 1),)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    before_tz, before_session = os.environ.get("TZ"), spark.conf.get("spark.sql.session.timeZone")
    try:
        os.environ["TZ"] = "Asia/Tokyo"
        time.tzset()
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        kept = [r["t"] for r in df.where(in_period("t", dt.date(2024, 3, 1), dt.date(2024, 3, 31))).collect()]
    finally:
        if before_tz is None:
            os.environ.pop("TZ", None)
        else:
            os.environ["TZ"] = before_tz
        time.tzset()
        spark.conf.set("spark.sql.session.timeZone", before_session)
    assert sorted(kept) == [dt.datetime(2024, 3, 1, 0, 0), dt.datetime(2024, 3, 31, 0, 0)]


def test_month_helpers(spark):
    import datetime as dt

    from storepulse.functions import month_key, month_start

    df = spark.createDataFrame([(dt.datetime(2024, 3, 17, 10, 5),), (None,)], "t timestamp_ntz")
    rows = df.select(month_start("t").alias("m"), month_key("t").alias("k")).collect()
    assert (rows[0]["m"], rows[0]["k"]) == (dt.date(2024, 3, 1), "032024")
    assert (rows[1]["m"], rows[1]["k"]) == (None, None)
