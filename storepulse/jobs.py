"""Job entry points: each reads the extracts of one folder and returns a report.

Every function takes ``(spark, base_dir)`` plus keyword parameters with the
defaults below, reads the extracts it needs with their declared schemas and
returns a lazy DataFrame.  Nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid
from collections.abc import Callable, Iterable
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.codes import is_return, order_rejection
from storepulse.functions.dates import ntz_literal
from storepulse.operators.filters import month_to_date
from storepulse.operators.ordering import report_order
from storepulse.operators.versions import as_of_load
from storepulse.plans import access, approx, audits, curation, dashboard, forecasting, history, ledger, planning, reconciliation, sales, targets
from storepulse.session import shared_dir, worked_out_once
from storepulse.sources import sinks
from storepulse.sources.extracts import Extracts
from storepulse.sources.schemas import EXTRACTS
from storepulse.sources.sinks import MergedTable
from storepulse.streaming import live

# Default report period: one full month of the live table.
DEFAULT_START = dt.date(2024, 8, 1)
DEFAULT_END = dt.date(2024, 8, 31)
# Default "today" of the month-to-date view.
DEFAULT_AS_OF = dt.date(2024, 8, 20)
# Default date of the administrators' own scorecards, and last closed month of the finance outlook.
DEFAULT_PERSONAL_AS_OF = dt.date(2024, 12, 15)
DEFAULT_CLOSED_THROUGH = dt.date(2025, 6, 1)
# Default extraction cutoffs for as-of-load and restatement reports.
DEFAULT_CUTOFF = dt.datetime(2024, 9, 5)
DEFAULT_LATE_CUTOFF = dt.datetime(2024, 11, 1)


def _scorecard(x: Extracts, start, end, store_ids, cutoff=None) -> DataFrame:
    current, archive, movements = x.order_current, x.order_archive, x.stock_movements
    if cutoff is not None:
        current = as_of_load(current, "loaded_at", cutoff)
        archive = as_of_load(archive, "loaded_at", cutoff)
        movements = as_of_load(movements, "updated_at", cutoff)
    return sales.store_scorecard(current, archive, movements, x.store_units, x.store_goals, start, end, store_ids)


def store_scorecard(spark: SparkSession, base_dir: str, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END,
                    store_ids: Iterable[int] | None = None) -> DataFrame:
    """Per-store orders and net sales of a period beside the targets of its first month."""
    return _scorecard(Extracts(spark, base_dir), start, end, store_ids)


def month_to_date_scorecard(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                            store_ids: Iterable[int] | None = None) -> DataFrame:
    """The scorecard from the first of ``as_of``'s month through ``as_of`` (the dashboard's default period)."""
    start, end = month_to_date(as_of)
    return _scorecard(Extracts(spark, base_dir), start, end, store_ids)


def scorecard_as_of_load(spark: SparkSession, base_dir: str, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END,
                         store_ids: Iterable[int] | None = None, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """The scorecard as it stood at ``cutoff``: only rows extracted by then count."""
    return _scorecard(Extracts(spark, base_dir), start, end, store_ids, cutoff)


def company_headline(spark: SparkSession, base_dir: str, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END,
                     store_ids: Iterable[int] | None = None) -> DataFrame:
    """One row: company net sales, target and stretch totals with their labels and caption."""
    return dashboard.company_headline(store_scorecard(spark, base_dir, start, end, store_ids))


def store_leaderboard(spark: SparkSession, base_dir: str, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END,
                      store_ids: Iterable[int] | None = None) -> DataFrame:
    """Scorecard rows ranked by net sales with labels and shares of the period maxima."""
    return dashboard.store_leaderboard(store_scorecard(spark, base_dir, start, end, store_ids))


def target_gauges(spark: SparkSession, base_dir: str, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END,
                  store_ids: Iterable[int] | None = None) -> DataFrame:
    """Per-store gauge data: values, axis end, attainment band and labels."""
    return dashboard.target_gauges(store_scorecard(spark, base_dir, start, end, store_ids))


def currency_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Brazilian and gauge currency labels for every live order's current amount."""
    return dashboard.currency_labels(Extracts(spark, base_dir).order_current)


def combined_sales(spark: SparkSession, base_dir: str, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END,
                   store_ids: Iterable[int] | None = None) -> DataFrame:
    """Qualifying sales of a period from both order tables, one row per table and order."""
    x = Extracts(spark, base_dir)
    return sales.combined_sales(x.order_current, x.order_archive, start, end, store_ids)


def store_returns(spark: SparkSession, base_dir: str, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """Closed customer returns of a period per store."""
    return sales.store_returns(Extracts(spark, base_dir).stock_movements, start, end)


def store_net_sales(spark: SparkSession, base_dir: str, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END,
                    store_ids: Iterable[int] | None = None) -> DataFrame:
    """Per-store sales, returns and net of a period, without targets."""
    x = Extracts(spark, base_dir)
    return sales.store_net_sales(x.order_current, x.order_archive, x.stock_movements, x.store_units, start, end, store_ids)


def month_targets(spark: SparkSession, base_dir: str, day: dt.date = DEFAULT_START) -> DataFrame:
    """Goal rows dated in ``day``'s month, repeats kept."""
    return sales.month_targets(Extracts(spark, base_dir).store_goals, day)


def stores_without_sales(spark: SparkSession, base_dir: str, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END,
                         store_ids: Iterable[int] | None = None) -> DataFrame:
    """Stores with a return or goal in the period but no sale, which the scorecard omits."""
    x = Extracts(spark, base_dir)
    return sales.stores_without_sales(x.order_current, x.order_archive, x.stock_movements, x.store_goals, start, end, store_ids)


def scorecard_restatement(spark: SparkSession, base_dir: str, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END,
                          store_ids: Iterable[int] | None = None, early: dt.datetime = DEFAULT_CUTOFF,
                          late: dt.datetime = DEFAULT_LATE_CUTOFF) -> DataFrame:
    """How each store's period net changed between two extraction times."""
    x = Extracts(spark, base_dir)

    def net_at(cutoff):
        return sales.store_net_sales(
            as_of_load(x.order_current, "loaded_at", cutoff),
            as_of_load(x.order_archive, "loaded_at", cutoff),
            as_of_load(x.stock_movements, "updated_at", cutoff),
            x.store_units, start, end, store_ids,
        )

    return sales.scorecard_restatement(net_at(early), net_at(late))


# ---------------------------------------------------------------- ledger

def _ledger(spark, base_dir):
    return Extracts(spark, base_dir).finance_ledger


def scenario_sales(spark: SparkSession, base_dir: str, fiscal_year: str = "2023") -> DataFrame:
    """Yearly ledger sales per scenario and business unit."""
    return ledger.scenario_sales(_ledger(spark, base_dir), fiscal_year)


def monthly_scenario_series(spark: SparkSession, base_dir: str, fiscal_year: str = "2023",
                            business_unit: str = "Software") -> DataFrame:
    """Unaggregated monthly sales cells of one business unit and year, per scenario."""
    return ledger.monthly_scenario_series(_ledger(spark, base_dir), fiscal_year, business_unit)


def yearly_account_actuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of absolute monthly actuals per account (except Sales) and year."""
    return ledger.yearly_account_actuals(_ledger(spark, base_dir))


def ledger_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledger as one row per booked month cell."""
    return ledger.ledger_long(_ledger(spark, base_dir))


def ledger_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standard ledger rows (the quarantined ones are published by ``publish_ledger``)."""
    return ledger.ledger_ingest(_ledger(spark, base_dir))[0]


def ledger_scenario_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actuals beside budget and forecast per year, unit and account, with variances."""
    return ledger.ledger_scenario_pivot(_ledger(spark, base_dir))


def year_end_outlook(spark: SparkSession, base_dir: str, closed_through: dt.date = DEFAULT_CLOSED_THROUGH) -> DataFrame:
    """What each unit's accounts will end the year at: closed months as booked, the others as forecast, against the budget."""
    return ledger.year_end_outlook(_ledger(spark, base_dir), closed_through)


def ledger_quarterly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger amounts per calendar quarter."""
    return ledger.ledger_quarterly_totals(_ledger(spark, base_dir))


def ledger_monthly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger amounts per year, scenario, account and month."""
    return ledger.ledger_monthly_totals(_ledger(spark, base_dir))


def ledger_ytd_cumulative(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-to-date running ledger totals, month by month."""
    return ledger.ledger_ytd_cumulative(_ledger(spark, base_dir))


def ledger_missing_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unbooked month cells per ledger line."""
    return ledger.ledger_missing_cells(_ledger(spark, base_dir))


def ledger_duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger lines booked more than once, split into exact repeats and differing rows."""
    return ledger.ledger_duplicate_keys(_ledger(spark, base_dir))


def ledger_account_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account's share of its business unit's absolute booked volume."""
    return ledger.ledger_account_share(_ledger(spark, base_dir))


# ---------------------------------------------------------------- access

# Default user of the login gate.
DEFAULT_LOGIN_USER = 1


def entitled_users(spark: SparkSession, base_dir: str, menu_item: str = access.DAILY_SALES_REPORT,
                   store_id: int = access.HEAD_OFFICE) -> DataFrame:
    """Administrators holding ``menu_item`` at ``store_id``."""
    x = Extracts(spark, base_dir)
    return access.entitled_users(x.app_users, x.user_grants, menu_item, store_id)


def login_entitlement(spark: SparkSession, base_dir: str, user_id: int = DEFAULT_LOGIN_USER,
                      menu_item: str = access.DAILY_SALES_REPORT, store_id: int = access.HEAD_OFFICE) -> DataFrame:
    """One row telling whether ``user_id`` may open the dashboard."""
    x = Extracts(spark, base_dir)
    return access.login_entitlement(x.app_users, x.user_grants, user_id, menu_item, store_id)


def user_access_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct grant with its user's name and admin flag."""
    x = Extracts(spark, base_dir)
    return access.user_access_snapshot(x.app_users, x.user_grants)


def dangling_grants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grants naming users missing from the user table."""
    x = Extracts(spark, base_dir)
    return access.dangling_grants(x.app_users, x.user_grants)


def users_without_grants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users holding no grant at all."""
    x = Extracts(spark, base_dir)
    return access.users_without_grants(x.app_users, x.user_grants)


def grant_coverage_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holders, administrators and unknown users per menu item and store."""
    x = Extracts(spark, base_dir)
    return access.grant_coverage_matrix(x.app_users, x.user_grants)


# ---------------------------------------------------------------- curation and audits

def ingest_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated current-state orders of both extracts, invalid latest versions left out."""
    x = Extracts(spark, base_dir)
    return curation.ingest_orders(x.order_current, x.order_archive)


def order_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order extract row that breaks a validation rule, with the first rule."""
    x = Extracts(spark, base_dir)
    return curation.order_quarantine(x.order_current, x.order_archive)


def movement_current_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest version of every movement document with the closed-return flag."""
    return curation.movement_current_state(Extracts(spark, base_dir).stock_movements)


def goal_normalization(spark: SparkSession, base_dir: str) -> DataFrame:
    """One goal row per store and month, conflicting goals flagged."""
    return curation.goal_normalization(Extracts(spark, base_dir).store_goals)


def order_overlap_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders current in both tables and whether the two copies agree."""
    x = Extracts(spark, base_dir)
    return audits.order_overlap_audit(x.order_current, x.order_archive)


def repeated_row_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact repeated rows per extract."""
    x = Extracts(spark, base_dir)
    names = ["order_current", "order_archive", "stock_movements", "user_grants", "finance_ledger"]
    return audits.repeated_row_audit({n: getattr(x, n) for n in names})


def late_arrival_report(spark: SparkSession, base_dir: str, lag_days: float = 3) -> DataFrame:
    """Order rows loaded more than ``lag_days`` after issue, per store and issue month."""
    x = Extracts(spark, base_dir)
    return audits.late_arrival_report(x.order_current, x.order_archive, lag_days)


def orphan_store_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders booked to store ids missing from the store table."""
    x = Extracts(spark, base_dir)
    return audits.orphan_store_sales(x.order_current, x.order_archive, x.store_units)


def reversed_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders once extracted as sales whose latest version is not a sale."""
    x = Extracts(spark, base_dir)
    return audits.reversed_sales(x.order_current, x.order_archive)


def status_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current orders per store, month and status and nature codes as stored."""
    x = Extracts(spark, base_dir)
    return audits.status_mix(x.order_current, x.order_archive)


def missing_goals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store-months with sales but no usable target."""
    x = Extracts(spark, base_dir)
    return history.missing_goals(x.order_current, x.order_archive, x.store_goals)


# ---------------------------------------------------------------- history

def daily_store_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales per store and calendar day over the whole history."""
    x = Extracts(spark, base_dir)
    return history.daily_store_sales(x.order_current, x.order_archive)


def company_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Company sales, returns and net per calendar day."""
    x = Extracts(spark, base_dir)
    return history.company_daily_totals(x.order_current, x.order_archive, x.stock_movements)


def monthly_scorecard_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales, returns, net, targets and attainment per store and month."""
    x = Extracts(spark, base_dir)
    return history.monthly_scorecard_history(x.order_current, x.order_archive, x.stock_movements, x.store_goals)


def target_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Longest and current runs of months meeting the target, per store."""
    return history.target_streaks(monthly_scorecard_history(spark, base_dir))


def average_ticket_vs_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average order value per store and month against the ticket target."""
    x = Extracts(spark, base_dir)
    return history.average_ticket_vs_target(x.order_current, x.order_archive, x.store_goals)


def store_month_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each store's rank by net sales within its month."""
    return history.store_month_rank(monthly_scorecard_history(spark, base_dir))


def month_over_month_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net sales against the previous calendar month."""
    return history.month_over_month_growth(monthly_scorecard_history(spark, base_dir))


def year_over_year_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net sales against the same month a year earlier."""
    return history.year_over_year_growth(monthly_scorecard_history(spark, base_dir))


def month_to_date_running(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-to-date net and orders per store and day."""
    x = Extracts(spark, base_dir)
    return history.month_to_date_running(x.order_current, x.order_archive, x.stock_movements)


def trailing_28_day_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gross sales, orders and active days over the 28 days ending each sale day."""
    return history.trailing_28_day_sales(daily_store_sales(spark, base_dir))


def returns_rate_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Returns as a share of gross sales per store and month."""
    return history.returns_rate_by_month(monthly_scorecard_history(spark, base_dir))


def store_sales_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each store's share of company net sales per month."""
    return history.store_sales_share(monthly_scorecard_history(spark, base_dir))


def weekday_hour_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales per store, weekday and hour of day."""
    x = Extracts(spark, base_dir)
    return history.weekday_hour_profile(x.order_current, x.order_archive)


def large_order_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales above ten times their store's 99th percentile amount."""
    x = Extracts(spark, base_dir)
    return history.large_order_outliers(x.order_current, x.order_archive)


def daily_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store days far from the store's typical day by a median/MAD score."""
    return history.daily_anomalies(daily_store_sales(spark, base_dir))


# ---------------------------------------------------------------- approximations and sampling

def approx_sale_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile sale amount per store and month."""
    x = Extracts(spark, base_dir)
    return approx.approx_sale_quantiles(x.order_current, x.order_archive)


def approx_distinct_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct orders sold per store and month."""
    x = Extracts(spark, base_dir)
    return approx.approx_distinct_orders(x.order_current, x.order_archive)


def audit_sample(spark: SparkSession, base_dir: str, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END,
                 k: int = 50, seed: int = 7) -> DataFrame:
    """A repeatable random sample of up to ``k`` period sales per store."""
    x = Extracts(spark, base_dir)
    return approx.audit_sample(x.order_current, x.order_archive, start, end, k, seed)


# ---------------------------------------------------------------- published outputs

def _state_root(spark: SparkSession, name: str, base_dir: str) -> str:
    """Default folder of a stateful job over ``base_dir``, under the shared checkpoint folder."""
    return shared_dir(spark, name, hashlib.sha1(os.path.abspath(base_dir).encode()).hexdigest()[:12])


def period_key(start: dt.date, end: dt.date, store_ids: Iterable[int] | None = None) -> str:
    """Name of a period's outputs: its dates and a digest of its store list, which may be long."""
    listed = "-".join(str(s) for s in sorted({int(s) for s in store_ids})) if store_ids is not None else None
    stores = "all" if listed is None else hashlib.sha1(listed.encode()).hexdigest()[:16]
    return f"{start.isoformat()}_{end.isoformat()}_{stores}"


def _publish(spark: SparkSession, out_root: str, output_key: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Publish ``tables`` together, replacing the earlier ones of ``output_key``, and read back what was written."""
    refresh_id = sinks.publish(spark, out_root, output_key, tables)
    return {name: spark.read.schema(df.schema).parquet(sinks.refresh_path(out_root, name, output_key, refresh_id))
            for name, df in tables.items()}


def publish_store_scorecard(spark: SparkSession, base_dir: str, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END,
                            store_ids: Iterable[int] | None = None, out_root: str | None = None) -> DataFrame:
    """Publish the scorecard of a period, replacing an earlier one for the same period and stores, and return it."""
    out_root = out_root or _state_root(spark, "scorecards", base_dir)
    card = store_scorecard(spark, base_dir, start, end, store_ids)
    return report_order(_publish(spark, out_root, period_key(start, end, store_ids), {"scorecard": card})["scorecard"])


def personal_scorecards(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_PERSONAL_AS_OF, out_root: str | None = None) -> DataFrame:
    """Publish the month-to-date scorecard rows that each administrator may see, replacing those of an earlier run for the same date."""
    x = Extracts(spark, base_dir)
    card = worked_out_once(month_to_date_scorecard(spark, base_dir, as_of))
    stores = [r["store_id"] for r in card.select("store_id").distinct().collect()]  # as few as there are stores
    seen = access.visible_stores(x.app_users, x.user_grants, stores).join(card, "store_id").select("user_id", *card.columns)
    out_root = out_root or _state_root(spark, "personal_scorecards", base_dir)
    return _publish(spark, out_root, as_of.isoformat(), {"scorecards": seen})["scorecards"]


def refresh_dashboard(spark: SparkSession, base_dir: str, out_root: str, start: dt.date = DEFAULT_START,
                      end: dt.date = DEFAULT_END, store_ids: Iterable[int] | None = None) -> str:
    """One dashboard refresh: the scorecard computed once, then headline, leaderboard and gauges.

    The scorecard is staged first and the three views are derived from the
    staged files, so all four agree and the facts are scanned once.  The
    refresh becomes visible only when its marker commits.
    """
    key = period_key(start, end, store_ids)
    refresh_id = sinks.new_refresh_id()
    sinks.stage(out_root, key, refresh_id, "scorecard", store_scorecard(spark, base_dir, start, end, store_ids))
    card = spark.read.parquet(sinks.refresh_path(out_root, "scorecard", key, refresh_id))
    views = {
        "headline": dashboard.company_headline(card),
        "leaderboard": dashboard.store_leaderboard(card),
        "gauges": dashboard.target_gauges(card),
    }
    for name, df in views.items():
        sinks.stage(out_root, key, refresh_id, name, df)
    sinks.commit(spark, out_root, key, refresh_id, ["scorecard", *views])
    return refresh_id


def dashboard_refresh(spark: SparkSession, base_dir: str, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END,
                      store_ids: Iterable[int] | None = None, out_root: str | None = None) -> DataFrame:
    """Refresh the dashboard for a period and return its published leaderboard."""
    out_root = out_root or _state_root(spark, "dashboard", base_dir)
    refresh_dashboard(spark, base_dir, out_root, start, end, store_ids)
    board = sinks.read_published(spark, out_root, "leaderboard", period_key(start, end, store_ids))
    return board.orderBy("position")


def publish_orders(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Publish the curated order table together with its quarantine, and return the curated rows."""
    tables = {"orders": ingest_orders(spark, base_dir), "order_quarantine": order_quarantine(spark, base_dir)}
    return _publish(spark, out_root or _state_root(spark, "curated", base_dir), "orders", tables)["orders"]


def publish_ledger(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Publish the standard ledger rows together with the quarantined ones, and return the standard rows."""
    valid, quarantine = ledger.ledger_ingest(_ledger(spark, base_dir))
    out_root = out_root or _state_root(spark, "curated", base_dir)
    return _publish(spark, out_root, "ledger", {"ledger": valid, "ledger_quarantine": quarantine})["ledger"]


def publish_goals(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Publish the normalized goal table and return it."""
    out_root = out_root or _state_root(spark, "curated", base_dir)
    return _publish(spark, out_root, "goals", {"goals": goal_normalization(spark, base_dir)})["goals"]


def publish_grants(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Publish the curated grant table and return it."""
    out_root = out_root or _state_root(spark, "curated", base_dir)
    return _publish(spark, out_root, "grants", {"grants": user_access_snapshot(spark, base_dir)})["grants"]


def nightly_load(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Load every extract into its curated table, publish all of them together and return their row counts.

    Rejected order and ledger rows go to quarantine tables of the same refresh.  Readers
    see a run's tables together or, if it stops midway, those of the run before.
    """
    x = Extracts(spark, base_dir)
    valid, rejected = ledger.ledger_ingest(x.finance_ledger)
    written = _publish(spark, out_root or _state_root(spark, "nightly", base_dir), "nightly", {
        "orders": ingest_orders(spark, base_dir),
        "order_quarantine": order_quarantine(spark, base_dir),
        "movements": movement_current_state(spark, base_dir),
        "goals": goal_normalization(spark, base_dir),
        "ledger": valid,
        "ledger_quarantine": rejected,
        "grants": user_access_snapshot(spark, base_dir),
    })
    return curation.load_counts(
        read={
            "orders": curation.tagged_orders(x.order_current, x.order_archive), "movements": x.stock_movements,
            "goals": x.store_goals, "ledger": x.finance_ledger, "grants": x.user_grants,
        },
        rejected={"orders": written["order_quarantine"], "ledger": written["ledger_quarantine"]},
        loaded={name: df for name, df in written.items() if not name.endswith("_quarantine")},
    )


# ---------------------------------------------------------------- incremental tables

# Load days that one write of a first run merges.
DAYS_AT_ONCE = 180

def _merge_load_days(table: MergedTable, rows: DataFrame, stamp: str, datasets: Callable[[DataFrame], dict[str, DataFrame]],
                     through: dt.date | None) -> None:
    """Merge the rows of each load day that is new, or has grown since it was merged.

    Each night that is one day.  A first run finds all of history and merges it oldest
    first, ``DAYS_AT_ONCE`` in each write; if it is stopped, the next run goes on with the
    first day that was not committed.  The days merged so far and their row counts are
    kept beside the data.
    """
    day = F.to_date(stamp)
    found = rows.groupBy(day.alias("load_day")).agg(F.count(F.lit(1)).alias("row_count"))
    if through is not None:
        found = found.where(F.col("load_day") <= F.lit(through))
    missing = found.join(table.read("load_days"), ["load_day", "row_count"], "left_anti").persist()
    batches = list(batched((r["load_day"] for r in missing.select("load_day").sort("load_day").collect()), DAYS_AT_ONCE))
    # The range reaches the scan; days between that are merged already are left out by the join.
    near = rows
    if batches:
        end = batches[-1][-1] + dt.timedelta(days=1)
        near = rows.where((F.col(stamp) >= ntz_literal(batches[0][0])) & (F.col(stamp) < ntz_literal(end)))
    fresh = near.join(missing, day == F.col("load_day"), "left_semi")
    folder = None
    if len(batches) > 1:
        # Dealt out first, so that the extracts are read once and not for every write.
        folder = shared_dir(rows.sparkSession, f"load-days-{uuid.uuid4().hex}")
        starts = F.array(*[F.lit(days[0]) for days in batches])
        number = F.size(F.filter(starts, lambda start: start <= day))
        fresh.withColumn("write", number).write.partitionBy("write").parquet(folder)
    for k, days in enumerate(batches, 1):
        part = rows.sparkSession.read.schema(rows.schema).parquet(os.path.join(folder, f"write={k}")) if folder else fresh
        own = missing.where(F.col("load_day").between(days[0], days[-1]))
        table.merge_batch(table.last_batch() + 1, {**datasets(part), "load_days": own})
    missing.unpersist()


def merge_orders(spark: SparkSession, base_dir: str, out_root: str, through: dt.date | None = None) -> MergedTable:
    """Merge the load days (up to ``through``) that the maintained order table lacks, with their quarantined rows."""
    x = Extracts(spark, base_dir)
    table = MergedTable(spark, out_root, curation.ORDER_PARTS)
    _merge_load_days(table, curation.tagged_orders(x.order_current, x.order_archive), "loaded_at",
                     lambda rows: {"orders": rows, "quarantine": curation.rejected_copies(rows)}, through)
    return table


def order_upsert(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """The curated order table, kept current by merging each load day's rows."""
    table = merge_orders(spark, base_dir, out_root or _state_root(spark, "order_upsert", base_dir))
    return curation.curate_orders(table.read("orders").withColumn("valid", order_rejection().isNull()))


def merge_movements(spark: SparkSession, base_dir: str, out_root: str, through: dt.date | None = None) -> MergedTable:
    """Merge the update days (up to ``through``) that the maintained movement table lacks."""
    table = MergedTable(spark, out_root, curation.MOVEMENT_PARTS)
    _merge_load_days(table, Extracts(spark, base_dir).stock_movements, "updated_at", lambda rows: {"movements": rows}, through)
    return table


def movement_upsert(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """The latest version of every movement document, kept current by merging each update day's rows."""
    table = merge_movements(spark, base_dir, out_root or _state_root(spark, "movement_upsert", base_dir))
    return table.read("movements").withColumn("is_return", is_return())


# ---------------------------------------------------------------- live streams

def _live_root(spark: SparkSession, name: str, base_dir: str) -> str:
    """Per-source folder of a live job, so a rerun resumes from its checkpoint."""
    return _state_root(spark, os.path.join("live", name), base_dir)


def extract_stream(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Stream extract ``name``, a file or a folder of parts, in which new parts are picked up as they arrive."""
    # A stream takes a plain path for a folder; a pattern finds a single file as well.
    return live.stream_extract(spark, os.path.join(base_dir, f"{name}.parque[t]"), EXTRACTS[name])


def _run_live_orders(spark: SparkSession, base_dir: str, root: str) -> live.LiveExtract:
    orders = live.live_orders(spark, os.path.join(root, "orders"))
    orders.run(extract_stream(spark, base_dir, "order_current"), os.path.join(root, "orders_checkpoint"))
    return orders


def streaming_daily_store_sales(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Run the live order stream and return per-store daily sales over its accepted rows."""
    root = root or _live_root(spark, "orders", base_dir)
    return live.daily_store_sales(_run_live_orders(spark, base_dir, root))


def streaming_late_row_audit(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Run the live order stream and return the rows it ignored as late, per store and load day."""
    root = root or _live_root(spark, "orders", base_dir)
    return live.late_row_audit(_run_live_orders(spark, base_dir, root))


def streaming_movement_state(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Run the movement stream into its keyed current-state table and return that state."""
    root = root or _live_root(spark, "movement_state", base_dir)
    movements = live.live_movements(spark, os.path.join(root, "movements"), lateness=False)
    movements.run(extract_stream(spark, base_dir, "stock_movements"), os.path.join(root, "movements_checkpoint"))
    return live.movement_state(movements)


def streaming_month_to_date_scorecard(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                                      store_ids: Iterable[int] | None = None, root: str | None = None) -> DataFrame:
    """Run the live order and movement streams and return the month-to-date scorecard over accepted rows."""
    root = root or _live_root(spark, "orders", base_dir)
    orders = _run_live_orders(spark, base_dir, root)
    movements = live.live_movements(spark, os.path.join(root, "movements"))
    movements.run(extract_stream(spark, base_dir, "stock_movements"), os.path.join(root, "movements_checkpoint"))
    start, end = month_to_date(as_of)
    x = Extracts(spark, base_dir)
    return sales.scorecard_from_current(orders.current(), movements.current(), x.store_units, x.store_goals, start, end, store_ids)


def streaming_order_dedup(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Run the live order stream through deduplication into a file sink and return what it wrote."""
    root = root or _live_root(spark, "order_dedup", base_dir)
    live.dedup_orders(spark, extract_stream(spark, base_dir, "order_current"), root, os.path.join(root, "checkpoint"))
    return live.deduplicated_orders(spark, root)


# ---------------------------------------------------------------- planning

def _planning_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly history that plans start from, worked out once: a row per store and month."""
    x = Extracts(spark, base_dir)
    shared_dir(spark)
    return history.planning_history(x.order_current, x.order_archive, x.stock_movements, x.store_goals).checkpoint()


def sales_forecast(spark: SparkSession, base_dir: str, horizon: int = 6) -> DataFrame:
    """Monthly net sales forecast per store for the next ``horizon`` months."""
    x = Extracts(spark, base_dir)
    amounts = _monthly_amounts(spark, sales.sales_once(x.order_current, x.order_archive).withColumn("listed", F.lit(False)), x)
    last = planning.last_month(amounts) or DEFAULT_AS_OF.replace(day=1)
    known = forecasting.known_history(amounts, last, planning.year_before(last)).checkpoint()
    return planning.next_months(known, last, horizon)


def forecast_accuracy(spark: SparkSession, base_dir: str, horizon: int = 12) -> DataFrame:
    """How far the forecasts made at the end of every past month lay from what each store then sold."""
    x = Extracts(spark, base_dir)
    once = history.mark_outliers(sales.sales_once(x.order_current, x.order_archive), sales.all_current_sales(x.order_current, x.order_archive))
    amounts = _monthly_amounts(spark, once, x)
    last = planning.last_month(amounts) or DEFAULT_AS_OF.replace(day=1)
    return forecasting.forecast_accuracy(amounts, forecasting.known_history(amounts, last).checkpoint(), last, horizon)


def _monthly_amounts(spark: SparkSession, sales_rows: DataFrame, x: Extracts) -> DataFrame:
    """Sums per store, month and size class, worked out once: all that forecasts need."""
    shared_dir(spark)
    return forecasting.monthly_amounts(sales_rows, sales.current_returns(x.stock_movements)).checkpoint()


def target_proposal(spark: SparkSession, base_dir: str, year: int | None = None) -> DataFrame:
    """Proposed monthly target and stretch target per store for a year."""
    return planning.target_proposal(_planning_history(spark, base_dir), Extracts(spark, base_dir).store_goals, year)


def store_clustering(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Stores grouped by seasonal profile and sales level."""
    return planning.store_clustering(_planning_history(spark, base_dir), k)


# ---------------------------------------------------------------- reports over maintained state

def scorecard_from_state(spark: SparkSession, base_dir: str, order_root: str, movement_root: str,
                         start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END,
                         store_ids: Iterable[int] | None = None) -> DataFrame:
    """The store scorecard read from the tables that ``merge_orders`` and ``merge_movements`` maintain.

    Invalid rows are included there, as the scorecard counts them.
    """
    orders = MergedTable(spark, order_root, curation.ORDER_PARTS).read("orders")
    movements = MergedTable(spark, movement_root, curation.MOVEMENT_PARTS).read("movements")
    x = Extracts(spark, base_dir)
    return sales.scorecard_from_current(orders, movements, x.store_units, x.store_goals, start, end, store_ids)


def monthly_history_from_state(spark: SparkSession, base_dir: str, order_root: str, movement_root: str) -> DataFrame:
    """The monthly store history read from maintained tables, for the same follow-on reports as ``monthly_scorecard_history``."""
    orders = MergedTable(spark, order_root, curation.ORDER_PARTS).read("orders")
    movements = MergedTable(spark, movement_root, curation.MOVEMENT_PARTS).read("movements")
    return history.monthly_history_from_current(orders, movements, Extracts(spark, base_dir).store_goals)


# ---------------------------------------------------------------- further reports

# Default year of the year-to-date attainment report.
DEFAULT_YEAR = 2024


def closed_store_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales dated after their store closed or before it opened."""
    x = Extracts(spark, base_dir)
    return audits.closed_store_sales(x.order_current, x.order_archive, x.store_units)


def year_to_date_attainment(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per store, a year's net sales against its summed monthly targets."""
    return history.year_to_date_attainment(monthly_scorecard_history(spark, base_dir), year)


def store_cohort_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net sales per opening-year cohort of stores and year, with growth on the cohort's previous year."""
    return history.store_cohort_growth(monthly_scorecard_history(spark, base_dir), Extracts(spark, base_dir).store_units)


# Default "today" of the target pace, in the month with the highest targets.
DEFAULT_PACE_DAY = dt.date(2024, 12, 15)


def target_pace(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_PACE_DAY) -> DataFrame:
    """What each store sold per day so far in ``as_of``'s month, and needs per remaining day to reach its target."""
    x = Extracts(spark, base_dir)
    return targets.target_pace(x.order_current, x.order_archive, x.stock_movements, x.store_goals, as_of)


def target_quality(spark: SparkSession, base_dir: str, max_gap: float = 0.4) -> DataFrame:
    """Goal rows to correct: a stretch target below the target, or a ticket target far from the actual average."""
    x = Extracts(spark, base_dir)
    return targets.target_quality(x.order_current, x.order_archive, x.store_goals, max_gap)


def finance_reconciliation(spark: SparkSession, base_dir: str, business_unit: str = "Retail Stores") -> DataFrame:
    """Booked against actual sales and returns, and store targets against the sales budget, per month."""
    x = Extracts(spark, base_dir)
    return reconciliation.finance_reconciliation(
        x.order_current, x.order_archive, x.stock_movements, x.store_goals, x.finance_ledger, business_unit)
