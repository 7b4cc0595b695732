"""Independent DuckDB SQL for the reports whose result SQL can state.

Each statement lives beside its report as a constant; this module renders
them with the job defaults (see ``storepulse.jobs``), for tests that run
them over views named after the extracts.
"""

from __future__ import annotations

import datetime as dt

from storepulse import jobs
from storepulse.functions.dates import first_of_month
from storepulse.plans import access, audits, curation, dashboard, history, ledger, reconciliation, sales, targets
from storepulse.streaming import live


def scorecard_sql(start: dt.date, end: dt.date, cutoff: dt.datetime | None = None, live_only: bool = False) -> str:
    """The scorecard statement for a period, optionally over rows extracted by ``cutoff``.

    ``live_only`` states the live month-to-date board instead: only the live
    order table's accepted rows and the accepted movements.
    """
    if live_only:
        oc, oa, sm = live.ACCEPTED_ORDERS_SQL, "(SELECT * FROM order_current WHERE false)", live.ACCEPTED_MOVEMENTS_SQL
    elif cutoff is None:
        oc, oa, sm = "order_current", "order_archive", "stock_movements"
    else:
        c = f"TIMESTAMP '{cutoff.isoformat(sep=' ')}'"
        oc = f"(SELECT * FROM order_current WHERE loaded_at <= {c})"
        oa = f"(SELECT * FROM order_archive WHERE loaded_at <= {c})"
        sm = f"(SELECT * FROM stock_movements WHERE updated_at <= {c})"
    return sales.STORE_SCORECARD_SQL.format(
        start=start.isoformat(), end=end.isoformat(), month=first_of_month(start).isoformat(), oc=oc, oa=oa, sm=sm
    )


def period_sql(template: str, start: dt.date, end: dt.date) -> str:
    return template.format(start=start.isoformat(), end=end.isoformat(), month=first_of_month(start).isoformat())


def oracle_sql() -> dict[str, str]:
    start, end = jobs.DEFAULT_START, jobs.DEFAULT_END
    card = scorecard_sql(start, end)
    mtd_start = first_of_month(jobs.DEFAULT_AS_OF)
    return {
        "store_scorecard": card,
        "month_to_date_scorecard": scorecard_sql(mtd_start, jobs.DEFAULT_AS_OF),
        "scorecard_as_of_load": scorecard_sql(start, end, jobs.DEFAULT_CUTOFF),
        "company_headline": dashboard.COMPANY_HEADLINE_SQL.format(scorecard=card),
        "store_leaderboard": dashboard.STORE_LEADERBOARD_SQL.format(scorecard=card),
        "dashboard_refresh": dashboard.STORE_LEADERBOARD_SQL.format(scorecard=card),
        "target_gauges": dashboard.TARGET_GAUGES_SQL.format(scorecard=card),
        "combined_sales": period_sql(sales.COMBINED_SALES_SQL, start, end),
        "store_returns": period_sql(sales.STORE_RETURNS_SQL, start, end),
        "store_net_sales": period_sql(sales.STORE_NET_SALES_SQL, start, end),
        "month_targets": period_sql(sales.MONTH_TARGETS_SQL, start, end),
        "stores_without_sales": period_sql(sales.STORES_WITHOUT_SALES_SQL, start, end),
        "scorecard_restatement": sales.SCORECARD_RESTATEMENT_SQL.format(
            early=sales.as_of_sql(period_sql(sales.STORE_NET_SALES_SQL, start, end), jobs.DEFAULT_CUTOFF.isoformat(sep=" ")),
            late=sales.as_of_sql(period_sql(sales.STORE_NET_SALES_SQL, start, end), jobs.DEFAULT_LATE_CUTOFF.isoformat(sep=" ")),
        ),
        "currency_labels": dashboard.CURRENCY_LABELS_SQL,
        "ledger_long": ledger.LEDGER_LONG_SQL,
        "scenario_sales": ledger.SCENARIO_SALES_SQL.format(fiscal_year="2023"),
        "monthly_scenario_series": ledger.MONTHLY_SCENARIO_SERIES_SQL.format(fiscal_year="2023", business_unit="Software"),
        "yearly_account_actuals": ledger.YEARLY_ACCOUNT_ACTUALS_SQL,
        "ledger_ingest": ledger.LEDGER_INGEST_SQL.format(),
        "ledger_scenario_pivot": ledger.LEDGER_SCENARIO_PIVOT_SQL,
        "ledger_quarterly_totals": ledger.LEDGER_QUARTERLY_TOTALS_SQL,
        "ledger_monthly_totals": ledger.LEDGER_MONTHLY_TOTALS_SQL,
        "ledger_ytd_cumulative": ledger.LEDGER_YTD_CUMULATIVE_SQL,
        "ledger_missing_cells": ledger.LEDGER_MISSING_CELLS_SQL,
        "ledger_duplicate_keys": ledger.LEDGER_DUPLICATE_KEYS_SQL,
        "ledger_account_share": ledger.LEDGER_ACCOUNT_SHARE_SQL,
        "year_end_outlook": ledger.YEAR_END_OUTLOOK_SQL.format(
            year=jobs.DEFAULT_CLOSED_THROUGH.year, closed=jobs.DEFAULT_CLOSED_THROUGH.month),
        "personal_scorecards": access.PERSONAL_SCORECARDS_SQL.format(
            scorecard=scorecard_sql(first_of_month(jobs.DEFAULT_PERSONAL_AS_OF), jobs.DEFAULT_PERSONAL_AS_OF)),
        "entitled_users": access.ENTITLED_USERS_SQL.format(menu_item=access.DAILY_SALES_REPORT, store_id=access.HEAD_OFFICE),
        "login_entitlement": access.LOGIN_ENTITLEMENT_SQL.format(
            user_id=jobs.DEFAULT_LOGIN_USER, menu_item=access.DAILY_SALES_REPORT, store_id=access.HEAD_OFFICE
        ),
        "user_access_snapshot": access.USER_ACCESS_SNAPSHOT_SQL,
        "dangling_grants": access.DANGLING_GRANTS_SQL,
        "users_without_grants": access.USERS_WITHOUT_GRANTS_SQL,
        "grant_coverage_matrix": access.GRANT_COVERAGE_MATRIX_SQL,
        "ingest_orders": curation.INGEST_ORDERS_SQL,
        "order_upsert": curation.INGEST_ORDERS_SQL,
        "order_quarantine": curation.ORDER_QUARANTINE_SQL,
        "movement_current_state": curation.MOVEMENT_CURRENT_STATE_SQL,
        "goal_normalization": curation.GOAL_NORMALIZATION_SQL,
        "order_overlap_audit": audits.ORDER_OVERLAP_AUDIT_SQL,
        "repeated_row_audit": audits.REPEATED_ROW_AUDIT_SQL,
        "late_arrival_report": audits.LATE_ARRIVAL_REPORT_SQL.format(lag_days=3),
        "orphan_store_sales": audits.ORPHAN_STORE_SALES_SQL,
        "reversed_sales": audits.REVERSED_SALES_SQL,
        "status_mix": audits.STATUS_MIX_SQL,
        "missing_goals": history.MISSING_GOALS_SQL,
        "daily_store_sales": history.DAILY_STORE_SALES_SQL,
        "company_daily_totals": history.COMPANY_DAILY_TOTALS_SQL,
        "monthly_scorecard_history": history.MONTHLY_SCORECARD_HISTORY_SQL,
        "target_streaks": history.TARGET_STREAKS_SQL,
        "average_ticket_vs_target": history.AVERAGE_TICKET_VS_TARGET_SQL,
        "store_month_rank": history.STORE_MONTH_RANK_SQL,
        "month_over_month_growth": history.MONTH_OVER_MONTH_GROWTH_SQL,
        "year_over_year_growth": history.YEAR_OVER_YEAR_GROWTH_SQL,
        "month_to_date_running": history.MONTH_TO_DATE_RUNNING_SQL,
        "trailing_28_day_sales": history.TRAILING_28_DAY_SALES_SQL,
        "returns_rate_by_month": history.RETURNS_RATE_BY_MONTH_SQL,
        "store_sales_share": history.STORE_SALES_SHARE_SQL,
        "weekday_hour_profile": history.WEEKDAY_HOUR_PROFILE_SQL,
        "large_order_outliers": history.LARGE_ORDER_OUTLIERS_SQL,
        "daily_anomalies": history.DAILY_ANOMALIES_SQL,
        "closed_store_sales": audits.CLOSED_STORE_SALES_SQL,
        "store_cohort_growth": history.STORE_COHORT_GROWTH_SQL,
        "year_to_date_attainment": history.YEAR_TO_DATE_ATTAINMENT_SQL.format(year=jobs.DEFAULT_YEAR),
        "target_pace": targets.TARGET_PACE_SQL.format(as_of=jobs.DEFAULT_PACE_DAY.isoformat()),
        "target_quality": targets.TARGET_QUALITY_SQL.format(max_gap=0.4),
        "finance_reconciliation": reconciliation.FINANCE_RECONCILIATION_SQL.format(business_unit="Retail Stores"),
        "streaming_daily_store_sales": live.STREAMING_DAILY_STORE_SALES_SQL,
        "streaming_late_row_audit": live.STREAMING_LATE_ROW_AUDIT_SQL,
        "streaming_movement_state": curation.MOVEMENT_CURRENT_STATE_SQL,
        "streaming_order_dedup": live.STREAMING_ORDER_DEDUP_SQL,
        "streaming_month_to_date_scorecard": scorecard_sql(mtd_start, jobs.DEFAULT_AS_OF, live_only=True),
    }
