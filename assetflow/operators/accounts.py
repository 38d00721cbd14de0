"""Bulk account operations on current-state tables, and valuation of those
tables.

Each operation takes a batch of requests and the current table(s) and returns
the new table(s); sinks publish them. All are joins and grouped aggregates:
no balance check exists, so a batch's effect does not depend on its order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(38,10)"


# ---- trades -----------------------------------------------------------------

def distinct_orders(orders: DataFrame) -> DataFrame:
    """A retried order repeats its row exactly: one row per order_id."""
    return orders.dropDuplicates(["order_id"])


def price_orders(orders: DataFrame, quotes: DataFrame) -> DataFrame:
    """Orders with the quote table's price (exact stock code match) and a
    ``reason`` that is null for accepted orders, else 'no_quote',
    'null_price' or 'null_quantity' (first that applies)."""
    q = quotes.select("stock_id", F.col("price"), F.lit(True).alias("__listed"))
    j = distinct_orders(orders).join(q, "stock_id", "left")
    reason = (F.when(F.col("__listed").isNull(), F.lit("no_quote"))
              .when(F.col("price").isNull(), F.lit("null_price"))
              .when(F.col("quantity").isNull(), F.lit("null_quantity")))
    return j.withColumn("reason", reason).drop("__listed")


def apply_cash(cash: DataFrame, priced: DataFrame) -> DataFrame:
    """cash -= Σ quantity × price per user over accepted orders; users with
    orders and no cash row start from 0, and so does a null balance. An order for
    0 is accepted like any other."""
    spend = (priced.where(F.col("reason").isNull())
             .groupBy("uid")
             .agg(F.sum((F.col("quantity") * F.col("price")).cast(MONEY)).alias("__spend")))
    j = cash.select("uid", "cash_value", F.lit(True).alias("__had")).join(spend, "uid", "full")
    new = (F.coalesce(F.col("cash_value"), F.lit(0.0)).cast(MONEY) - F.col("__spend")).cast("double")
    return j.select("uid", F.when(F.col("__spend").isNull(), F.col("cash_value")).otherwise(new)
                    .alias("cash_value"))


def apply_holdings(holdings: DataFrame, priced: DataFrame) -> DataFrame:
    """quantity += Σ accepted order quantities per (uid, stock_id); new pairs
    and null quantities start from 0, even when all orders are for 0. Rows reaching
    0 stay; short positions are kept."""
    moved = (priced.where(F.col("reason").isNull())
             .groupBy("uid", "stock_id")
             .agg(F.sum(F.col("quantity").cast(MONEY)).alias("__q")))
    j = holdings.select("uid", "stock_id", "quantity").join(moved, ["uid", "stock_id"], "full")
    new = (F.coalesce(F.col("quantity"), F.lit(0.0)).cast(MONEY) + F.col("__q")).cast("double")
    return j.select("uid", "stock_id", F.when(F.col("__q").isNull(), F.col("quantity")).otherwise(new)
                    .alias("quantity"))


def trade_rejects(priced: DataFrame) -> DataFrame:
    return priced.where(F.col("reason").isNotNull()).select(
        "order_id", "uid", "stock_id", "quantity", "placed_ts", "reason")


def price_orders_asof(orders: DataFrame, quote_log: DataFrame) -> DataFrame:
    """Orders priced at the stock's usable quote with the greatest (ts, seq)
    at or before ``placed_ts``; ``reason`` as in ``price_orders`` with
    'no_quote' when no such quote exists.

    As-of join by a union with the quote history and a forward fill per stock,
    chunked in time so a hot stock is spread over tasks.
    """
    from assetflow.operators.scan import Agg, running, time_chunk
    from assetflow.operators.valuation import usable_quotes
    o = distinct_orders(orders)
    quotes = usable_quotes(quote_log).select(
        "stock_id", F.col("ts").alias("__t"), F.lit(0).alias("__side"), F.col("seq").alias("__s"),
        F.col("price").alias("__p"))
    rows = o.select("*", F.col("placed_ts").cast("timestamp").alias("__t"), F.lit(1).alias("__side"),
                    F.lit(None).cast("long").alias("__s"), F.lit(None).cast("double").alias("__p"))
    both = quotes.unionByName(rows, allowMissingColumns=True)
    chunk = time_chunk(both, F.col("__t"))
    filled = running(both, ["stock_id"], [F.col("__t"), F.col("__side"), F.col("__s")],
                     [Agg("price", "last", F.col("__p"))], chunk=chunk, grown=True)
    out = filled.where(F.col("__side") == 1)
    reason = (F.when(F.col("price").isNull(), F.lit("no_quote"))
              .when(F.col("quantity").isNull(), F.lit("null_quantity")))
    return out.withColumn("reason", reason).select(*o.columns, "price", "reason")


# ---- quotes and ledger ------------------------------------------------------

def upsert_quotes(quotes: DataFrame, requests: DataFrame) -> DataFrame:
    """Latest non-null request price per stock (requested_ts, then the greater
    request_id) replaces or inserts; other stocks keep their price."""
    win = (requests.where(F.col("price").isNotNull())
           .groupBy("stock_id")
           .agg(F.max_by("price", F.struct("requested_ts", "request_id")).alias("__new")))
    j = quotes.select("stock_id", "price").join(win, "stock_id", "full")
    return j.select("stock_id", F.when(F.col("__new").isNotNull(), F.col("__new"))
                    .otherwise(F.col("price")).alias("price"))


def _ledger_requests(requests: DataFrame, action: str | None = None) -> DataFrame:
    r = requests.dropDuplicates(["request_id"]).where(F.col("inout_value").isNotNull())
    return r if action is None else r.where(F.col("action") == action)


LEDGER_COLS = ["id", "uid", "inout_type", "inout_value"]


def append_inout(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Add entries; an id already in the ledger is ignored (a retry is
    harmless); among adds of one new id the earliest request wins."""
    adds = (_ledger_requests(requests, "add")
            .join(ledger.select(F.col("id").alias("inout_id")), "inout_id", "left_anti")
            .groupBy("inout_id")
            .agg(F.min_by(F.struct("uid", "inout_type", "inout_value"),
                          F.struct("requested_ts", "request_id")).alias("__a"))
            .select(F.col("inout_id").alias("id"), "__a.*"))
    return ledger.select(*LEDGER_COLS).unionByName(adds)


def amend_inout(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Replace type and amount of existing entries with the latest amend;
    amends of unknown ids do nothing; uid stays."""
    amends = (_ledger_requests(requests, "amend")
              .groupBy(F.col("inout_id").alias("id"))
              .agg(F.max_by(F.struct("inout_type", "inout_value"),
                            F.struct("requested_ts", "request_id")).alias("__m")))
    j = ledger.select(*LEDGER_COLS).join(amends, "id", "left")
    hit = F.col("__m").isNotNull()
    return j.select("id", "uid",
                    F.when(hit, F.col("__m.inout_type")).otherwise(F.col("inout_type")).alias("inout_type"),
                    F.when(hit, F.col("__m.inout_value")).otherwise(F.col("inout_value")).alias("inout_value"))


def ledger_maintenance(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Adds and amends applied one by one in (requested_ts, request_id) order,
    expressed per entry id without a sequential loop: an existing id takes
    its last amend; a new id is created by its first add and then takes the
    last amend that comes after that add; other requests do nothing."""
    r = _ledger_requests(requests).withColumn("__o", F.struct("requested_ts", "request_id"))
    first_add = (r.where(F.col("action") == "add").groupBy("inout_id")
                 .agg(F.min_by(F.struct("uid", "inout_type", "inout_value", "__o"), F.col("__o")).alias("__a")))
    amends = r.where(F.col("action") == "amend").select("inout_id", "inout_type", "inout_value", "__o")
    old = ledger.select(*LEDGER_COLS, F.lit(True).alias("__old"))
    ids = (old.withColumnRenamed("id", "inout_id")
           .join(first_add, "inout_id", "full"))
    # The add is a no-op when the id existed; amends count from the id's start.
    start = F.when(F.col("__old").isNull(), F.col("__a.__o"))
    base = ids.select("inout_id", "__old", start.alias("__start"),
                      F.when(F.col("__old").isNotNull(), F.col("uid")).otherwise(F.col("__a.uid")).alias("uid"),
                      F.when(F.col("__old").isNotNull(), F.col("inout_type"))
                      .otherwise(F.col("__a.inout_type")).alias("inout_type"),
                      F.when(F.col("__old").isNotNull(), F.col("inout_value"))
                      .otherwise(F.col("__a.inout_value")).alias("inout_value"))
    last_amend = (amends.join(base.select("inout_id", "__start"), "inout_id", "inner")
                  .where(F.col("__start").isNull() | (F.col("__o") > F.col("__start")))
                  .groupBy("inout_id")
                  .agg(F.max_by(F.struct("inout_type", "inout_value"), F.col("__o")).alias("__m")))
    j = base.join(last_amend, "inout_id", "left")
    hit = F.col("__m").isNotNull()
    return j.select(F.col("inout_id").alias("id"), "uid",
                    F.when(hit, F.col("__m.inout_type")).otherwise(F.col("inout_type")).alias("inout_type"),
                    F.when(hit, F.col("__m.inout_value")).otherwise(F.col("inout_value")).alias("inout_value"))


# ---- valuation of current tables ---------------------------------------------

def state_user_asset(cash: DataFrame, holdings: DataFrame, quotes: DataFrame) -> DataFrame:
    """cash (0 if null or absent) + Σ quantity (null as 0) × price over
    holdings whose exact stock code has a non-null price; one row per user
    with a cash row or a priced holding."""
    priced = (holdings.join(quotes.where(F.col("price").isNotNull()).select("stock_id", "price"),
                            "stock_id", "inner")
              .groupBy("uid")
              .agg(F.sum((F.coalesce(F.col("quantity"), F.lit(0.0)) * F.col("price")).cast(MONEY)).alias("__p")))
    j = cash.select("uid", "cash_value").join(priced, "uid", "full")
    c = F.coalesce(F.col("cash_value"), F.lit(0.0))
    p = F.coalesce(F.col("__p").cast("double"), F.lit(0.0))
    return j.select("uid", c.alias("cash_value"), p.alias("position_value"), (c + p).alias("total_value"))


def state_user_profit(asset: DataFrame, ledger: DataFrame) -> DataFrame:
    """total asset (0 if absent) − Σ ledger amounts (null as 0) per user."""
    net = ledger.groupBy("uid").agg(
        F.sum(F.coalesce(F.col("inout_value"), F.lit(0.0)).cast(MONEY)).alias("__net"))
    j = asset.select("uid", "total_value").join(net, "uid", "full")
    return j.select("uid", (F.coalesce(F.col("total_value"), F.lit(0.0))
                            - F.coalesce(F.col("__net").cast("double"), F.lit(0.0))).alias("profit_value"))
