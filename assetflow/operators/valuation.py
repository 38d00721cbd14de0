"""Valuation: pricing holding changes, running asset and profit per user.

Semantics (valuation at change): a holding change is priced at its stock's
last usable quote before it and is not revalued by later quotes; changes that
precede a stock's first usable quote wait for it and are released at its
price and time (only the latest per holder). A user's asset after each event
is the latest cash plus the sum of the latest value per stock; profit is the
latest asset minus the running net deposits, where an amended ledger entry
replaces its earlier amount.

Running sums are computed as running totals of deltas against the previous
value of the same (user, stock) or (user, ledger entry). Deltas are summed in
DECIMAL(38,10), so removing every holding gives exactly zero rather than a
floating-point residue, and values are cast back to DOUBLE at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetflow.operators.changelog import latest_by_key
from assetflow.operators.scan import Agg, running, time_chunk, together
from assetflow.session import many_tasks

MONEY = "decimal(38,10)"
QUOTE_BLOCK = 1024      # quotes of a stock that holdings are joined with at once


def _time_chunk(df: DataFrame) -> Column | None:
    return time_chunk(df, F.col("ts"))


def usable_quotes(quote_log: DataFrame) -> DataFrame:
    """Quotes that set a price: deletes and null prices change nothing."""
    return quote_log.where(~F.col("is_delete") & F.col("price").isNotNull())


VALUED = ["uid", "stock_id", "quantity", "price", "position_value", "is_delete", "seq", "ts"]


def _worth() -> Column:
    return F.coalesce(F.col("quantity"), F.lit(0.0)) * F.col("price")


def _with_quotes(position_log: DataFrame, quote_log: DataFrame) -> DataFrame:
    """Add to each position row ``__price``, its stock's last usable quote by then, and
    ``__first``, the price and ts of the stock's first usable quote.

    The as-of join is a union of both sides and a forward fill of the price
    per stock in (ts, quotes first, seq) order, split into time chunks so a
    heavily quoted stock does not land in one task.
    """
    quotes = usable_quotes(quote_log).select(
        "stock_id", "price", "seq", "ts", F.lit(0).alias("__side"))
    positions = position_log.select(
        "uid", "stock_id", "quantity", "is_delete", "seq", "ts", F.lit(1).alias("__side"))
    both = quotes.unionByName(positions, allowMissingColumns=True)
    quote = F.when(F.col("__side") == 0, F.struct("price", "ts"))
    priced = running(both, ["stock_id"], [F.col("ts"), F.col("__side"), F.col("seq")],
                     [Agg("__price", "last", F.col("price")), Agg("__first", "first", quote, inclusive=None)], chunk=_time_chunk(both))
    return priced.where(F.col("__side") == 1)


def price_positions(position_log: DataFrame, quote_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valued, pending): position rows priced as-of their stock's last usable
    quote, and the rows released at the stock's first usable quote."""
    rows = _with_quotes(position_log, quote_log)
    valued = rows.where(F.col("__price").isNotNull()).withColumn("price", F.col("__price"))
    pending = (rows.where(F.col("__price").isNull() & F.col("__first").isNotNull())
               .groupBy("uid", "stock_id")
               .agg(F.max_by(F.struct("quantity", "is_delete", "seq", "__first"), F.col("seq")).alias("__p"))
               .select("uid", "stock_id", "__p.*").select("*", "__first.*"))
    return tuple(part.withColumn("position_value", _worth()).select(*VALUED) for part in (valued, pending))


def position_valuation(position_log: DataFrame, quote_log: DataFrame) -> DataFrame:
    return price_positions(position_log, quote_log)[0]


def pending_position_release(position_log: DataFrame, quote_log: DataFrame) -> DataFrame:
    return price_positions(position_log, quote_log)[1]


def valued_changes(position_log: DataFrame, quote_log: DataFrame) -> DataFrame:
    """The valued and the pending rows of ``price_positions``, from one pass over
    both logs. The rows are dealt by user for the running sums that follow."""
    rows = together(_with_quotes(position_log, quote_log).where(F.col("__first").isNotNull())
                    .select("uid", "stock_id", "quantity", "__price", "__first", "is_delete", "seq", "ts"), ["uid"])
    waits = F.col("__price").isNull()
    rows = running(rows, ["uid", "stock_id"], [F.col("ts"), F.col("seq")],
                   [Agg("__released", "max", F.when(waits, F.col("seq")), inclusive=None)], chunk=_time_chunk(rows))
    return (rows.where(~waits | (F.col("seq") == F.col("__released")))
            .withColumns({"price": F.coalesce("__price", "__first.price"), "ts": F.when(waits, F.col("__first.ts")).otherwise(F.col("ts"))})
            .withColumn("position_value", _worth()).select(*VALUED))


def _deltas(rows: DataFrame, keys: list[str], order: list[Column], value: Column) -> DataFrame:
    """Add ``__delta``: value minus the previous value of the same key."""
    rows = rows.withColumn("__val", value.cast(MONEY))
    prev = running(rows, keys, order, [Agg("__prev", "last", F.col("__val"), inclusive=False)],
                   chunk=_time_chunk(rows))
    return prev.withColumn("__delta", F.col("__val") - F.coalesce(F.col("__prev"), F.lit(0).cast(MONEY)))


def position_total(valued: DataFrame) -> DataFrame:
    """Running sum of the latest value per stock, per user, after each valued
    holding change (a delete removes the stock)."""
    order = [F.col("ts"), F.col("stock_id"), F.col("seq")]
    rows = _deltas(valued, ["uid", "stock_id"], [F.col("ts"), F.col("seq")],
                   F.when(F.col("is_delete"), F.lit(0.0)).otherwise(F.col("position_value")))
    out = running(rows, ["uid"], order, [Agg("__total", "sum", F.col("__delta"))], chunk=_time_chunk(rows))
    return out.select("uid", "stock_id", "seq", "ts", F.col("__total").cast("double").alias("position_total"))


def net_inflow(inout_log: DataFrame) -> DataFrame:
    """Running net deposits per user; a repeated entry id replaces its amount,
    deletes are ignored and null amounts count as 0."""
    rows = _deltas(together(inout_log.where(~F.col("is_delete")), ["uid"]), ["uid", "id"], [F.col("ts"), F.col("seq")],
                   F.coalesce(F.col("inout_value"), F.lit(0.0)))
    out = running(rows, ["uid"], [F.col("ts"), F.col("id"), F.col("seq")],
                  [Agg("__net", "sum", F.col("__delta"))], chunk=_time_chunk(rows))
    return out.select("uid", "id", "seq", "ts", F.col("__net").cast("double").alias("net_inflow"))


def user_asset_updates(cash_log: DataFrame, valued: DataFrame) -> DataFrame:
    """One row per cash change or valued holding change, per user, ordered by
    (ts, cash first, stock_id, seq): the latest cash (0 before any, after a
    delete or when null), the sum of the latest value per stock, the total,
    ``seq`` = the event's rank and its ``ts``."""
    holdings = _deltas(valued.select("uid", "stock_id", "position_value", "is_delete", "seq", "ts"),
                       ["uid", "stock_id"], [F.col("ts"), F.col("seq")],
                       F.when(F.col("is_delete"), F.lit(0.0)).otherwise(F.col("position_value")))
    holdings = holdings.select("uid", "stock_id", "seq", "ts", F.lit(1).alias("__side"),
                               F.lit(None).cast("double").alias("__cash"), "__delta")
    cash = cash_log.select(
        "uid", F.lit(None).cast("string").alias("stock_id"), "seq", "ts", F.lit(0).alias("__side"),
        F.when(F.col("is_delete"), F.lit(0.0)).otherwise(F.coalesce(F.col("cash_value"), F.lit(0.0)))
        .alias("__cash"),
        F.lit(0).cast(MONEY).alias("__delta"))
    events = cash.unionByName(holdings)
    order = [F.col("ts"), F.col("__side"), F.col("stock_id"), F.col("seq")]
    out = running(events, ["uid"], order,
                  [Agg("__c", "last", F.col("__cash")), Agg("__p", "sum", F.col("__delta")),
                   Agg("__rank", "sum", F.lit(1).cast("long"))], chunk=_time_chunk(events))
    cash_value = F.coalesce(F.col("__c"), F.lit(0.0))
    pos = F.col("__p").cast("double")
    return out.select("uid", cash_value.alias("cash_value"), pos.alias("position_value"),
                      (cash_value + pos).alias("total_value"),
                      F.col("__rank").cast("long").alias("seq"), "ts")


def user_profit_updates(asset_changes: DataFrame, inout_log: DataFrame) -> DataFrame:
    """One row per asset or ledger change, per user, ordered by (ts, assets
    first, id, seq): profit = latest total asset (0 before any) minus the sum
    of the latest amount per ledger entry. Ledger deletes are ignored."""
    ledger = _deltas(together(inout_log.where(~F.col("is_delete")).select("uid", "id", "inout_value", "seq", "ts"), ["uid"]),
                     ["uid", "id"], [F.col("ts"), F.col("seq")],
                     F.coalesce(F.col("inout_value"), F.lit(0.0)))
    ledger = ledger.select("uid", "id", "seq", "ts", F.lit(1).alias("__side"),
                           F.lit(None).cast("double").alias("__asset"), "__delta")
    assets = asset_changes.select(
        "uid", F.lit(None).cast("long").alias("id"), "seq", "ts", F.lit(0).alias("__side"),
        F.col("total_value").alias("__asset"), F.lit(0).cast(MONEY).alias("__delta"))
    events = assets.unionByName(ledger)
    order = [F.col("ts"), F.col("__side"), F.col("id"), F.col("seq")]
    out = running(events, ["uid"], order,
                  [Agg("__a", "last", F.col("__asset")), Agg("__n", "sum", F.col("__delta")),
                   Agg("__rank", "sum", F.lit(1).cast("long"))], chunk=_time_chunk(events))
    profit = F.coalesce(F.col("__a"), F.lit(0.0)) - F.col("__n").cast("double")
    return out.select("uid", profit.alias("profit_value"), F.col("__rank").cast("long").alias("seq"), "ts")


def current_user_asset(cash_log: DataFrame, valued: DataFrame) -> DataFrame:
    """Each user's asset now: the last row of ``user_asset_updates``, computed
    directly from the winning change per key (no per-user ordering needed)."""
    cash = (latest_by_key(cash_log, ["uid"], ["cash_value"], keep_deleted=True)
            .select("uid", F.when(F.col("is_delete"), F.lit(0.0))
                    .otherwise(F.coalesce(F.col("cash_value"), F.lit(0.0))).alias("cash_value")))
    holdings = (latest_by_key(valued, ["uid", "stock_id"], ["position_value"], keep_deleted=True)
                .groupBy("uid")
                .agg(F.sum(F.when(F.col("is_delete"), F.lit(0)).otherwise(F.col("position_value"))
                           .cast(MONEY)).alias("__p")))
    joined = cash.join(holdings, "uid", "full")
    cash_value = F.coalesce(F.col("cash_value"), F.lit(0.0))
    pos = F.coalesce(F.col("__p").cast("double"), F.lit(0.0))
    return joined.select("uid", cash_value.alias("cash_value"), pos.alias("position_value"),
                         (cash_value + pos).alias("total_value"))


def net_deposits_now(inout_log: DataFrame) -> DataFrame:
    """Per user, the sum of the latest amount of each of its ledger entries
    (deletes ignored, null amounts as 0)."""
    latest = latest_by_key(inout_log.where(~F.col("is_delete")), ["uid", "id"], ["inout_value"])
    return latest.groupBy("uid").agg(
        F.sum(F.coalesce(F.col("inout_value"), F.lit(0.0)).cast(MONEY)).alias("__net"))


def profit_now(asset_now: DataFrame, net_now: DataFrame) -> DataFrame:
    """profit = total asset (0 if absent) minus net deposits (0 if none)."""
    j = asset_now.select("uid", "total_value").join(net_now, "uid", "full")
    return j.select("uid", (F.coalesce(F.col("total_value"), F.lit(0.0))
                            - F.coalesce(F.col("__net").cast("double"), F.lit(0.0))).alias("profit_value"))


def current_user_profit(cash_log: DataFrame, valued: DataFrame, inout_log: DataFrame) -> DataFrame:
    return profit_now(current_user_asset(cash_log, valued), net_deposits_now(inout_log))


def current_prices(quote_log: DataFrame) -> DataFrame:
    """The price of each stock's usable quote with the greatest seq."""
    return (usable_quotes(quote_log).groupBy("stock_id")
            .agg(F.max_by(F.col("price"), F.col("seq")).alias("price")))


def mark_to_market_asset(cash_log: DataFrame, position_log: DataFrame, quote_log: DataFrame) -> DataFrame:
    """Asset now with every current holding at its stock's current price.
    Users and cash are those of ``current_user_asset``."""
    valued = valued_changes(position_log, quote_log)
    users = current_user_asset(cash_log, valued).select("uid", "cash_value")
    holdings = latest_by_key(position_log, ["uid", "stock_id"], ["quantity"])
    worth = (holdings.join(current_prices(quote_log), "stock_id", "inner")
             .groupBy("uid")
             .agg(F.sum((F.coalesce(F.col("quantity"), F.lit(0.0)) * F.col("price")).cast(MONEY)).alias("__p")))
    j = users.join(worth, "uid", "left")
    pos = F.coalesce(F.col("__p").cast("double"), F.lit(0.0))
    return j.select("uid", "cash_value", pos.alias("position_value"), (F.col("cash_value") + pos).alias("total_value"))


def mark_to_market_history(position_log: DataFrame, quote_log: DataFrame) -> DataFrame:
    """One row per usable quote and per holder of its stock at that moment.

    A stock's quotes are numbered by time. A holding row is in force for those from its
    own time to the next row of the same (uid, stock), so both meet on the stock and a
    block of ``QUOTE_BLOCK`` quotes. Blocks spread a heavily quoted stock over tasks, and a
    holding enters only blocks in which it has a quote; the output itself is holders × quotes
    by definition.
    """
    quotes = usable_quotes(quote_log).select("stock_id", "price", "seq", "ts", F.lit(0).alias("__side"))
    positions = position_log.select("uid", "stock_id", "quantity", "is_delete", "seq", "ts", F.lit(1).alias("__side"))
    both = quotes.unionByName(positions, allowMissingColumns=True)
    numbered = running(both, ["stock_id"], [F.col("ts"), F.col("__side"), F.col("seq")],
                       [Agg("__n", "sum", (1 - F.col("__side")).cast("long"), inclusive=False)], chunk=_time_chunk(both))
    changes = numbered.where(F.col("__side") == 1)
    chunk = _time_chunk(changes)
    changes = running(changes, ["uid", "stock_id"], [F.col("ts").desc(), F.col("seq").desc()],
                      [Agg("__next", "min", F.col("__n"), inclusive=False)], chunk=None if chunk is None else -chunk)
    last = quotes.groupBy("stock_id").agg(F.count("*").alias("__quotes"))
    block = lambda n: F.floor(n / F.lit(QUOTE_BLOCK)).cast("long")
    held = (changes.where(~F.col("is_delete")).join(last, "stock_id")
            .select("uid", "stock_id", "quantity", F.col("__n").alias("__from"), F.coalesce("__next", "__quotes").alias("__to"))
            .where(F.col("__from") < F.col("__to"))
            .withColumn("__block", F.explode(F.sequence(block(F.col("__from")), block(F.col("__to") - 1)))))
    priced = (numbered.where(F.col("__side") == 0)
              .select("stock_id", "ts", F.col("seq").alias("quote_seq"), "price", "__n", block(F.col("__n")).alias("__block")))
    # Sizes are measured before holdings enter their blocks and meet quotes, so they must decide neither
    # on a broadcast nor on the number of tasks.
    held = held.repartition(many_tasks(held.sparkSession), "stock_id", "__block")
    j = held.hint("merge").join(priced, ["stock_id", "__block"]).where((F.col("__from") <= F.col("__n")) & (F.col("__n") < F.col("__to")))
    return j.select("uid", "stock_id", "ts", "quote_seq", "quantity", "price",
                    (F.coalesce(F.col("quantity"), F.lit(0.0)) * F.col("price")).alias("position_value"))


def market_changes(cash_log: DataFrame, position_log: DataFrame, quote_log: DataFrame) -> DataFrame:
    """Each user's value (total_value) at every change of cash, of a quoted holding or
    of the price of a stock then held; ``seq`` numbers a user's changes.

    A change adds its difference to the user's running sum: a new price the quantity
    held times the rise, a new quantity its rise times the price. Changes of one moment
    are added up first, so no total is recomputed and no user's rows must meet in one task.
    """
    quotes = usable_quotes(quote_log)
    rises = running(quotes, ["stock_id"], [F.col("ts"), F.col("seq")], [Agg("__old", "last", F.col("price"), inclusive=False)],
                    chunk=_time_chunk(quotes)).withColumn("price", F.col("price") - F.coalesce("__old", F.lit(0.0)))
    revalued = mark_to_market_history(position_log, rises).select("uid", "ts", F.col("position_value").alias("rise"))
    held = F.when(F.col("is_delete"), F.lit(0.0)).otherwise(F.coalesce("quantity", F.lit(0.0)))
    moved = _deltas(position_log, ["uid", "stock_id"], [F.col("ts"), F.col("seq")], held)
    moved = price_positions(moved.withColumn("quantity", F.col("__delta").cast("double"))
                            .select("uid", "stock_id", "quantity", "is_delete", "seq", "ts"), quote_log)[0]
    money = F.when(F.col("is_delete"), F.lit(0.0)).otherwise(F.coalesce("cash_value", F.lit(0.0)))
    cash = _deltas(cash_log, ["uid"], [F.col("ts"), F.col("seq")], money).select("uid", "ts", F.col("__delta").cast("double").alias("rise"))
    rises = cash.unionByName(revalued).unionByName(moved.select("uid", "ts", F.col("position_value").alias("rise")))
    moments = rises.groupBy("uid", "ts").agg(F.sum(F.col("rise").cast(MONEY)).alias("__rise"))
    out = running(moments, ["uid"], [F.col("ts")], [Agg("__total", "sum", F.col("__rise")), Agg("seq", "sum", F.lit(1).cast("long"))],
                  chunk=_time_chunk(moments), grown=True)
    return out.select("uid", F.col("__total").cast("double").alias("total_value"), F.col("seq").cast("long").alias("seq"), "ts")
