"""Valuation, window and trend queries over a data folder (no sinks)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assetflow.operators import valuation as V
from assetflow.operators import windows as W
from assetflow.operators import trend as TR
from assetflow.plans import inputs
from assetflow.schemas import CASH, INOUT, POSITION, QUOTE


def _logs(spark, base):
    return inputs.logs(spark, base)


def position_valuation(spark: SparkSession, base: str) -> DataFrame:
    """Holding changes priced as-of their stock's last usable quote."""
    lg = _logs(spark, base)
    return V.price_positions(lg[POSITION], lg[QUOTE])[0]


def pending_position_release(spark: SparkSession, base: str) -> DataFrame:
    """Holding changes released at their stock's first usable quote."""
    lg = _logs(spark, base)
    return V.price_positions(lg[POSITION], lg[QUOTE])[1]


def _valued(lg):
    return V.valued_changes(lg[POSITION], lg[QUOTE])


def user_asset_updates(spark: SparkSession, base: str) -> DataFrame:
    lg = _logs(spark, base)
    return V.user_asset_updates(lg[CASH], _valued(lg))


def user_profit_updates(spark: SparkSession, base: str) -> DataFrame:
    lg = _logs(spark, base)
    return V.user_profit_updates(V.user_asset_updates(lg[CASH], _valued(lg)), lg[INOUT])


def position_total(spark: SparkSession, base: str) -> DataFrame:
    return V.position_total(_valued(_logs(spark, base)))


def net_inflow(spark: SparkSession, base: str) -> DataFrame:
    return V.net_inflow(inputs.log(spark, base, INOUT))


def current_user_asset(spark: SparkSession, base: str) -> DataFrame:
    lg = _logs(spark, base)
    return V.current_user_asset(lg[CASH], _valued(lg))


def current_user_profit(spark: SparkSession, base: str) -> DataFrame:
    lg = _logs(spark, base)
    return V.current_user_profit(lg[CASH], _valued(lg), lg[INOUT])


def mark_to_market_asset(spark: SparkSession, base: str) -> DataFrame:
    lg = _logs(spark, base)
    return V.mark_to_market_asset(lg[CASH], lg[POSITION], lg[QUOTE])


def mark_to_market_history(spark: SparkSession, base: str) -> DataFrame:
    lg = _logs(spark, base)
    return V.mark_to_market_history(lg[POSITION], lg[QUOTE])


# ---- windows ----------------------------------------------------------------------

def cash_debounce(spark: SparkSession, base: str) -> DataFrame:
    return W.cash_debounce(inputs.log(spark, base, CASH))


def position_debounce(spark: SparkSession, base: str) -> DataFrame:
    return W.position_debounce(inputs.log(spark, base, POSITION))


def quote_throttle(spark: SparkSession, base: str) -> DataFrame:
    return W.quote_throttle(inputs.log(spark, base, QUOTE))


def inout_throttle(spark: SparkSession, base: str) -> DataFrame:
    return W.inout_throttle(inputs.log(spark, base, INOUT))


def asset_settle(spark: SparkSession, base: str) -> DataFrame:
    return W.asset_settle(user_asset_updates(spark, base))


def asset_throttle(spark: SparkSession, base: str) -> DataFrame:
    return W.asset_throttle(user_asset_updates(spark, base))


def profit_settle(spark: SparkSession, base: str) -> DataFrame:
    return W.profit_settle(user_profit_updates(spark, base))


def profit_throttle(spark: SparkSession, base: str) -> DataFrame:
    return W.profit_throttle(user_profit_updates(spark, base))


# ---- trend --------------------------------------------------------------------------

def snapshot_on_change(spark: SparkSession, base: str) -> DataFrame:
    return TR.snapshot_on_change(asset_throttle(spark, base))


def snapshot_heartbeat(spark: SparkSession, base: str) -> DataFrame:
    until = inputs.until_of(inputs.topic_records(spark, base))
    return TR.snapshot_heartbeat(asset_throttle(spark, base), until)


def asset_trend_clock(spark: SparkSession, base: str) -> DataFrame:
    until = inputs.until_of(inputs.topic_records(spark, base))
    return TR.clock_series(asset_throttle(spark, base), until)
