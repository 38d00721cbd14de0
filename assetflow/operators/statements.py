"""Daily account statements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assetflow.operators.changelog import latest_by_key
from assetflow.operators.valuation import MONEY, usable_quotes


def _each_day(log: DataFrame, keys: list[str], value: Column, last_day) -> DataFrame:
    """(keys, day, value): what is in force at the end of each day, from the key's first
    day to ``last_day``. Only a key's last change of a day is kept before days are compared."""
    closing = (log.groupBy(*keys, F.to_date("ts").alias("from"))
               .agg(F.max_by(value, F.struct("seq", "is_delete")).alias("value")))
    following = F.lead("from").over(Window.partitionBy(*keys).orderBy("from"))
    until = F.coalesce(F.date_sub(following, 1), F.lit(last_day))
    return closing.withColumn("until", until).select(*keys, F.explode(F.sequence("from", "until")).alias("day"), "value")


def daily_statement(cash_log: DataFrame, position_log: DataFrame, quote_log: DataFrame, inout_log: DataFrame,
                    last_day) -> DataFrame:
    """One row per user and UTC day, from the user's first to ``last_day``:
    opening_value, closing_value, net_deposits and profit, rounded to cents.

    The closing value is cash plus all holdings at the day's last prices. Ledger
    entries count with their latest amount on the day of their first appearance, so an
    amendment corrects that day; a deleted entry never counts. Profit is what the value
    rose by, less net deposits.
    """
    amount = lambda name: F.when(F.col("is_delete"), F.lit(0.0)).otherwise(F.coalesce(name, F.lit(0.0)))
    cash = _each_day(cash_log, ["uid"], amount("cash_value"), last_day)
    prices = _each_day(usable_quotes(quote_log), ["stock_id"], F.col("price"), last_day).withColumnRenamed("value", "price")
    holdings = (_each_day(position_log, ["uid", "stock_id"], amount("quantity"), last_day)
                .join(prices, ["stock_id", "day"], "left")
                .select("uid", "day", (F.col("value") * F.coalesce("price", F.lit(0.0))).alias("value")))
    dated = inout_log.groupBy("id").agg(F.to_date(F.min("ts")).alias("day"))
    deposits = (latest_by_key(inout_log, ["id"], ["uid", "inout_value"]).join(dated, "id")
                .groupBy("uid", "day").agg(F.sum(F.coalesce("inout_value", F.lit(0.0)).cast(MONEY)).alias("deposits")))
    worth = (cash.unionByName(holdings).groupBy("uid", "day").agg(F.sum(F.col("value").cast(MONEY)).alias("worth"))
             .join(deposits, ["uid", "day"], "full"))
    calendar = (worth.groupBy("uid").agg(F.min("day").alias("first"))
                .select("uid", F.explode(F.sequence("first", F.lit(last_day))).alias("day")))
    zero = F.lit(0).cast(MONEY)
    days = calendar.join(worth, ["uid", "day"], "left").fillna(0, ["worth", "deposits"])
    opening = F.coalesce(F.lag("worth").over(Window.partitionBy("uid").orderBy("day")), zero)
    return days.withColumn("opening", opening).select(
        "uid", "day", F.col("opening").cast("double").alias("opening_value"), F.col("worth").cast("double").alias("closing_value"),
        F.col("deposits").cast("double").alias("net_deposits"),
        F.round(F.col("worth") - F.col("opening") - F.col("deposits"), 2).cast("double").alias("profit"))
