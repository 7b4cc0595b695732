"""storepulse: retail sales performance analytics on Spark.

Builds store scorecards, company headlines, leaderboards, target gauges,
curated current-state tables, audits, monthly history and finance ledger
reports from ERP extracts, as composable DataFrame transformations.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "jobs"]
