"""Physical plans: filters and column lists reach the scans, and no Python UDF runs."""

import contextlib
import io
import os

import pytest

from storepulse import jobs
from storepulse.oracles import oracle_sql


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def test_scorecard_pushes_store_list_and_prunes_columns(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    text = plan_text(jobs.store_scorecard(spark, base, store_ids=[2, 3, 12]))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters:")]
    assert sum("In(store_id, [12,2,3])" in line for line in pushed) >= 3
    assert "GreaterThanOrEqual(goal_month,2024-08-01), LessThan(goal_month,2024-09-01)" in text
    order_scans = [line for line in text.splitlines() if line.startswith("ReadSchema: struct<order_id")]
    assert order_scans and all("remarks" not in line for line in order_scans)
    # The version window ships one row per key per task before the shuffle.
    assert "WindowGroupLimit" in text and "Partial" in text


STATEFUL = {"dashboard_refresh", "order_upsert"}
BATCH_QUERIES = sorted(
    {n for n in oracle_sql() if not n.startswith("streaming_") and n not in STATEFUL}
    | {"approx_sale_quantiles", "approx_distinct_orders", "audit_sample", "sales_forecast", "target_proposal"}
)


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_in_the_plan(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.01")))
    for node in ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct",
                 "BroadcastNestedLoopJoin"]:
        assert node not in text, f"{name} plan has {node}"


def test_login_gate_reads_only_one_user(spark, data_root):
    text = plan_text(jobs.login_entitlement(spark, os.path.join(data_root, "sf0.01"), user_id=7))
    assert "EqualTo(user_id,7)" in text
