"""Batch plans stay on the JVM: no Python UDF, no cartesian product, and
the parquet scans prune columns."""

from assetflow.plans import accounts, analytics


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_or_cartesian(spark, small):
    for q in (analytics.current_user_asset, analytics.user_asset_updates, accounts.apply_trades_cash,
              analytics.mark_to_market_history):
        p = _plan(q(spark, small))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_scan_prunes_columns(spark, small):
    p = _plan(accounts.state_user_asset(spark, small))
    assert "ReadSchema: struct<uid:bigint,stock_id:string,quantity:double>" in p
