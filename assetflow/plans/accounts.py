"""Bulk account operations and lookups over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetflow.operators import accounts as A
from assetflow.operators.trend import trend_range
from assetflow.plans import inputs, jobs
from assetflow.schemas import QUOTE
from assetflow.sinks.versioned import VersionedStore
from assetflow.sources import topics as topic_src


def _t(spark, base, name):
    return inputs.table(spark, base, name)


def _settle(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply the folder's trade orders; publish cash and holdings as one
    version and return (cash, holdings, rejects) as published."""
    priced = A.price_orders(_t(spark, base, "trade_orders"), _t(spark, base, "stock_quotes")).persist()
    cash = A.apply_cash(_t(spark, base, "cash_balances"), priced)
    holdings = A.apply_holdings(_t(spark, base, "holdings"), priced)
    store = VersionedStore(spark, inputs.sink_root(spark, base, "trades"))
    store.publish(tables={"cash": cash, "holdings": holdings})
    rejects = A.trade_rejects(priced)
    return store.read_table("cash"), store.read_table("holdings"), rejects


def apply_trades_cash(spark: SparkSession, base: str) -> DataFrame:
    return _settle(spark, base)[0]


def apply_trades_holdings(spark: SparkSession, base: str) -> DataFrame:
    return _settle(spark, base)[1]


def trade_rejects(spark: SparkSession, base: str) -> DataFrame:
    return A.trade_rejects(A.price_orders(_t(spark, base, "trade_orders"), _t(spark, base, "stock_quotes")))


def apply_trades_asof_cash(spark: SparkSession, base: str) -> DataFrame:
    records = inputs.topic_records(spark, base)
    quotes = topic_src.decode(topic_src.as_wire(records), QUOTE)
    priced = A.price_orders_asof(_t(spark, base, "trade_orders"), quotes)
    return A.apply_cash(_t(spark, base, "cash_balances"), priced)


def upsert_quotes(spark: SparkSession, base: str) -> DataFrame:
    return A.upsert_quotes(_t(spark, base, "stock_quotes"), _t(spark, base, "quote_requests"))


def append_inout(spark: SparkSession, base: str) -> DataFrame:
    return A.append_inout(_t(spark, base, "ledger_entries"), _t(spark, base, "ledger_requests"))


def amend_inout(spark: SparkSession, base: str) -> DataFrame:
    return A.amend_inout(_t(spark, base, "ledger_entries"), _t(spark, base, "ledger_requests"))


def ledger_maintenance(spark: SparkSession, base: str) -> DataFrame:
    return A.ledger_maintenance(_t(spark, base, "ledger_entries"), _t(spark, base, "ledger_requests"))


def state_user_asset(spark: SparkSession, base: str) -> DataFrame:
    return A.state_user_asset(_t(spark, base, "cash_balances"), _t(spark, base, "holdings"),
                              _t(spark, base, "stock_quotes"))


def state_user_profit(spark: SparkSession, base: str) -> DataFrame:
    return A.state_user_profit(state_user_asset(spark, base), _t(spark, base, "ledger_entries"))


def trade_then_asset(spark: SparkSession, base: str) -> DataFrame:
    cash, holdings, _ = _settle(spark, base)
    return A.state_user_asset(cash, holdings, _t(spark, base, "stock_quotes"))


def quote_update_revaluation(spark: SparkSession, base: str) -> DataFrame:
    return A.state_user_asset(_t(spark, base, "cash_balances"), _t(spark, base, "holdings"),
                              upsert_quotes(spark, base))


def ledger_update_profit(spark: SparkSession, base: str) -> DataFrame:
    return A.state_user_profit(state_user_asset(spark, base), ledger_maintenance(spark, base))


# ---- lookups ---------------------------------------------------------------------------

def _requests(spark, base, kind):
    return _t(spark, base, "query_requests").where(F.col("kind") == kind)


def asset_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Each asset request with the user's row of the live user_asset table
    (nulls for an unknown user)."""
    table = jobs.user_asset_job(spark, base)
    return (_requests(spark, base, "asset").select("request_id", "uid")
            .join(table, "uid", "left")
            .select("request_id", "uid", "cash_value", "position_value", "total_value"))


def profit_lookup(spark: SparkSession, base: str) -> DataFrame:
    table = jobs.user_profit_job(spark, base)
    return (_requests(spark, base, "profit").select("request_id", "uid")
            .join(table, "uid", "left").select("request_id", "uid", "profit_value"))


def asset_trend_range(spark: SparkSession, base: str) -> DataFrame:
    """The points that each asset trend request asks for."""
    trend = jobs.asset_trend_store(spark, base).read_table("user_asset_snapshot")
    return trend_range(_requests(spark, base, "asset_trend"), trend, "asset")


def profit_trend_range(spark: SparkSession, base: str) -> DataFrame:
    """The points that each profit trend request asks for."""
    trend = jobs.profit_trend_store(spark, base).read_table("user_profit_snapshot")
    return trend_range(_requests(spark, base, "profit_trend"), trend, "profit")
