"""Realized and unrealized gains of holdings, first in, first out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetflow.operators.scan import Agg, offset_chunk, running
from assetflow.operators.valuation import MONEY, current_prices


def holding_gains(valued: DataFrame, quote_log: DataFrame) -> DataFrame:
    """Per (uid, stock_id) of the valued holding changes: quantity and market_value
    now, cost_value of what is still open, realized_gain and unrealized_gain, in cents.

    Each change of quantity is bought or sold at its row's price. The n-th share
    bought belongs to the n-th share sold, whichever came first, and shares can be
    fractions. As all of the first m shares on both sides are matched, where m is the
    smaller of the two totals, no pairs need to be formed: the gain is what the first m
    sold brought less what the first m bought cost. Running totals tell how much of
    each change lies within the first m.
    """
    keys, order = ["uid", "stock_id"], [F.col("seq")]
    held = F.when(F.col("is_delete"), F.lit(0.0)).otherwise(F.coalesce("quantity", F.lit(0.0)))
    rows = valued.select(*keys, "seq", "price", held.cast(MONEY).alias("held"))
    rows = running(rows, keys, order, [Agg("before", "last", F.col("held"), inclusive=False)], offset_chunk(rows, F.col("seq")))
    change = F.col("held") - F.coalesce("before", F.lit(0).cast(MONEY))
    zero = F.lit(0).cast(MONEY)
    rows = rows.withColumns({"bought": F.greatest(change, zero).cast(MONEY), "sold": F.greatest(-change, zero).cast(MONEY)})
    rows = running(rows, keys, order, [Agg("all_bought", "sum", F.col("bought")), Agg("all_sold", "sum", F.col("sold"))],
                   offset_chunk(rows, F.col("seq")))
    totals = rows.groupBy(*keys).agg(F.least(F.sum("bought"), F.sum("sold")).alias("matched"))

    def money(share, running_total):
        """Value of the shares of a side, and of those among the first ``matched``."""
        within = F.least(F.col(running_total), "matched") - F.least(F.col(running_total) - F.col(share), "matched")
        return [F.sum((quantity.cast("double") * F.col("price")).cast(MONEY)) for quantity in (F.col(share), within)]

    cost, matched_cost = money("bought", "all_bought")
    income, matched_income = money("sold", "all_sold")
    sums = rows.join(totals, keys).groupBy(*keys).agg(
        F.max_by(F.col("held"), F.col("seq")).cast("double").alias("quantity"),
        (matched_income - matched_cost).alias("realized"), (cost - matched_cost - income + matched_income).alias("cost"))
    cents = lambda amount: F.round(amount.cast("double"), 2) + F.lit(0.0)       # no negative zero
    market = (F.col("quantity") * F.col("price")).cast(MONEY)
    return (sums.join(current_prices(quote_log), "stock_id").select(
        *keys, "quantity", cents(market).alias("market_value"), cents(F.col("cost")).alias("cost_value"),
        cents(F.col("realized")).alias("realized_gain"), cents(market - F.col("cost")).alias("unrealized_gain")))
