"""Latest-value windows on event time: debounce (session) and throttle
(tumbling).

Both keep, per key and window, the row with the greatest ``seq`` (a delete
wins on equal seq) and stamp it with the window end as its ``ts``:

* ``session_latest``: rows of a key sorted by ts form sessions, maximal runs
  where each ts is at most ``gap`` after the previous one; the end is the
  session's last ts plus the gap.
* ``tumbling_latest``: fixed windows ``[n·size, (n+1)·size)`` from the epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetflow.operators.changelog import latest_order
from assetflow.operators.scan import Agg, running, time_chunk


def _with_delete_flag(log: DataFrame) -> DataFrame:
    return log if "is_delete" in log.columns else log.withColumn("is_delete", F.lit(False))


def session_latest(log: DataFrame, keys: list[str], values: list[str], gap_seconds: float) -> DataFrame:
    """Latest row per key and session of ``gap_seconds``.

    Sessions are found by a running scan (gaps and islands), so a key with
    one very long session is spread over chunks rather than one task; the
    final ``max_by`` aggregates partially before its shuffle.
    """
    log = _with_delete_flag(log)
    chunk = time_chunk(log)
    gap_us = int(round(gap_seconds * 1_000_000))
    order = [F.col("ts").asc(), F.col("seq").asc(), F.col("is_delete").asc()]
    prev = running(log, keys, order, [Agg("__prev_ts", "max", F.col("ts"), inclusive=False)], chunk=chunk)
    starts = prev.withColumn("__start", F.when(
        F.col("__prev_ts").isNull()
        | ((F.unix_micros("ts") - F.unix_micros("__prev_ts")) > F.lit(gap_us)), F.col("ts")))
    sessions = running(starts, keys, order, [Agg("__session", "last", F.col("__start"))], chunk=chunk)
    row = F.struct(*[F.col(v) for v in values], F.col("is_delete"), F.col("seq"))
    return (sessions.groupBy(*keys, "__session")
            .agg(F.max_by(row, latest_order()).alias("__w"), F.max("ts").alias("__last"))
            .select(*keys, *[F.col(f"__w.{v}").alias(v) for v in values],
                    F.col("__w.is_delete").alias("is_delete"), F.col("__w.seq").alias("seq"),
                    F.timestamp_micros(F.unix_micros("__last") + F.lit(gap_us)).alias("ts")))


def tumbling_latest(log: DataFrame, keys: list[str], values: list[str], size_seconds: float) -> DataFrame:
    """Latest row per key and tumbling window of ``size_seconds``."""
    log = _with_delete_flag(log)
    size_us = int(round(size_seconds * 1_000_000))
    row = F.struct(*[F.col(v) for v in values], F.col("is_delete"), F.col("seq"))
    return (log.groupBy(*keys, F.window("ts", f"{size_us} microseconds").alias("__win"))
            .agg(F.max_by(row, latest_order()).alias("__w"))
            .select(*keys, *[F.col(f"__w.{v}").alias(v) for v in values],
                    F.col("__w.is_delete").alias("is_delete"), F.col("__w.seq").alias("seq"),
                    F.col("__win.end").alias("ts")))


# Presets with the production window sizes (seconds).
CASH_DEBOUNCE_S = 1
POSITION_DEBOUNCE_S = 1
ASSET_SETTLE_S = 10
PROFIT_SETTLE_S = 5
QUOTE_THROTTLE_S = 30
ASSET_THROTTLE_S = 10
INOUT_THROTTLE_S = 1
PROFIT_THROTTLE_S = 1

ASSET_VALUES = ["cash_value", "position_value", "total_value"]


def cash_debounce(cash_log: DataFrame, gap_seconds: float = CASH_DEBOUNCE_S) -> DataFrame:
    return session_latest(cash_log, ["uid"], ["cash_value"], gap_seconds)


def position_debounce(position_log: DataFrame, gap_seconds: float = POSITION_DEBOUNCE_S) -> DataFrame:
    return session_latest(position_log, ["uid", "stock_id"], ["quantity"], gap_seconds)


def asset_settle(asset_updates: DataFrame, gap_seconds: float = ASSET_SETTLE_S) -> DataFrame:
    return session_latest(asset_updates, ["uid"], ASSET_VALUES, gap_seconds)


def profit_settle(profit_updates: DataFrame, gap_seconds: float = PROFIT_SETTLE_S) -> DataFrame:
    return session_latest(profit_updates, ["uid"], ["profit_value"], gap_seconds)


def quote_throttle(quote_log: DataFrame, size_seconds: float = QUOTE_THROTTLE_S) -> DataFrame:
    """Deletes are dropped before the window, so a deleted quote never wins."""
    return tumbling_latest(quote_log.where(~F.col("is_delete")), ["stock_id"], ["price"], size_seconds)


def asset_throttle(asset_updates: DataFrame, size_seconds: float = ASSET_THROTTLE_S) -> DataFrame:
    return tumbling_latest(asset_updates, ["uid"], ASSET_VALUES, size_seconds)


def inout_throttle(inout_log: DataFrame, size_seconds: float = INOUT_THROTTLE_S) -> DataFrame:
    return tumbling_latest(inout_log.where(~F.col("is_delete")), ["id"],
                           ["uid", "inout_type", "inout_value"], size_seconds)


def profit_throttle(profit_updates: DataFrame, size_seconds: float = PROFIT_THROTTLE_S) -> DataFrame:
    return tumbling_latest(profit_updates, ["uid"], ["profit_value"], size_seconds)
