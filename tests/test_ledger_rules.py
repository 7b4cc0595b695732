"""Ledger rules: null cells drop out of the unpivot, absolute sums, exact filters."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from storepulse.plans import ledger
from tests import builders as b

CELLS = [10, -4, None] + [None] * 9


def test_unpivot_drops_null_cells_and_sums(spark):
    lg = b.ledger(spark, [("2023", "Actuals", "Software", "Payroll", "CC1", CELLS)])
    long = ledger.ledger_long(lg).collect()
    assert [(r["month"], r["month_number"], r["amount"]) for r in sorted(long, key=lambda r: r["month"])] == [
        ("m01", 1, Decimal("10.00")), ("m02", 2, Decimal("-4.00"))]
    assert sum(r["amount"] for r in long) == Decimal("6.00")
    actuals = ledger.yearly_account_actuals(lg).collect()
    assert [(r["account"], r["amount"]) for r in actuals] == [("Payroll", Decimal("14.00"))]


def test_exact_codes_and_repeats(spark):
    rows = [
        ("2023", "Actuals", "Software", "Sales", "CC1", [1] * 12),
        ("2023", "Actuals", "Software", "Sales", "CC1", [1] * 12),
        ("2023", "Actuals ", "Software", "Sales", "CC1", [5] * 12),
        ("2023", "Budget", None, "Sales", "CC2", [2] * 12),
        ("2023", "Forecast", "Software", "sales", "CC1", [7] * 12),
        ("2023", "Forecast", "Software", "Sales", "CC3", [None] * 12),
    ]
    got = {(r["scenario"], r["business_unit"]): r["amount"] for r in ledger.scenario_sales(b.ledger(spark, rows)).collect()}
    assert got == {("Actuals", "Software"): Decimal("24.00"), ("Actuals ", "Software"): Decimal("60.00"),
                   ("Budget", None): Decimal("24.00")}
    actuals = {r["account"]: r["amount"] for r in ledger.yearly_account_actuals(b.ledger(spark, rows)).collect()}
    assert actuals == {}


def test_ingest_quarantine_reasons(spark):
    rows = [
        ("2023", "Actuals", "Software", "Sales", "CC1", [1] * 12),
        ("FY2024", "Actuals", "Software", "Sales", "CC1", [1] * 12),
        (" 2023", "ACTUALS", None, "Sales", "CC1", [1] * 12),
        ("2023", "ACTUALS", None, "Sales", "CC1", [1] * 12),
        ("2023", "Budget", None, "Sales", "CC1", [1] * 12),
        ("2023\n", "Budget", "Software", "Sales", "CC1", [1] * 12),
    ]
    valid, quarantine = ledger.ledger_ingest(b.ledger(spark, rows))
    assert valid.count() == 1
    assert sorted(r["reason"] for r in quarantine.collect()) == [
        "bad_scenario", "bad_year", "bad_year", "bad_year", "null_business_unit"]


def test_missing_cells_and_duplicates(spark):
    rows = [
        ("2023", "Actuals", "Software", "Rent", "CC1", [None, 1] + [2] * 10),
        ("2023", "Actuals", "Software", "Rent", "CC1", [None, 1] + [2] * 10),
        ("2023", "Actuals", "Software", "Rent", "CC1", [None] * 12),
        ("2023", "Actuals", None, "Rent", "CC1", [3] * 12),
    ]
    lg = b.ledger(spark, rows)
    missing = {r["business_unit"]: r for r in ledger.ledger_missing_cells(lg).collect()}
    soft = missing["Software"]
    assert (soft["rows"], soft["null_cells"], soft["empty_rows"], soft["first_null_month"]) == (3, 14, 1, 1)
    assert missing[None]["first_null_month"] is None
    dup = ledger.ledger_duplicate_keys(lg).collect()
    assert [(r["business_unit"], r["rows"], r["distinct_rows"], r["exact_repeats"]) for r in dup] == [
        ("Software", 3, 2, 1)]


def test_ytd_and_quarters(spark):
    lg = b.ledger(spark, [("2023", "Budget", "Retail", "Rent", "CC1", [1, None, 3, 4, None, None, 7, 8, 9, 10, 11, 12])])
    ytd = [(r["month_number"], r["ytd_amount"]) for r in ledger.ledger_ytd_cumulative(lg).orderBy("month_number").collect()]
    assert ytd[:3] == [(1, Decimal("1.00")), (3, Decimal("4.00")), (4, Decimal("8.00"))]
    quarters = {r["quarter"]: (r["amount"], r["cells"]) for r in ledger.ledger_quarterly_totals(lg).collect()}
    assert quarters == {1: (Decimal("4.00"), 2), 2: (Decimal("4.00"), 1), 3: (Decimal("24.00"), 3), 4: (Decimal("33.00"), 3)}


CELL = st.one_of(st.none(), st.integers(-10_000, 10_000))


@settings(max_examples=6, deadline=None)
@given(st.lists(st.lists(CELL, min_size=12, max_size=12), min_size=1, max_size=8))
def test_unpivot_preserves_totals(spark, months):
    rows = [("2023", "Actuals", "U", "Rent" if i % 2 else "Sales", "C", cells) for i, cells in enumerate(months)]
    lg = b.ledger(spark, rows)
    long = ledger.ledger_long(lg).collect()
    booked = [v for cells in months for v in cells if v is not None]
    assert len(long) == len(booked)
    assert sum((r["amount"] for r in long), Decimal(0)) == sum((Decimal(v) for v in booked), Decimal(0))
    totals = ledger.ledger_quarterly_totals(lg).collect()
    assert sum((r["amount"] for r in totals), Decimal(0)) == sum((Decimal(v) for v in booked), Decimal(0))
