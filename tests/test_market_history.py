"""Holdings revalued at every quote, block by block."""

import random

from pyspark.sql import functions as F

from assetflow.operators import valuation as V


def test_every_quote_revalues_its_holders(spark, monkeypatch):
    monkeypatch.setattr(V, "QUOTE_BLOCK", 4)
    rnd = random.Random(3)
    hour = 3_600_000_000
    moment = lambda: rnd.randrange(40) * hour       # some fall together
    quotes = [(rnd.choice("AAAB"), rnd.choice([None, 1.5, 2.0, 3.0]), rnd.random() < 0.1, i, moment()) for i in range(60)]
    held = sorted(moment() for _ in range(60))
    held = [(rnd.randrange(4), rnd.choice("ABC"), rnd.choice([None, 0.0, 5.0]), rnd.random() < 0.2, i, at) for i, at in enumerate(held)]
    at = F.timestamp_micros("us").alias("ts")
    quote_log = spark.createDataFrame(quotes, "stock_id string, price double, is_delete boolean, seq long, us long").select("*", at).drop("us")
    positions = spark.createDataFrame(held, "uid long, stock_id string, quantity double, is_delete boolean, seq long, us long").select("*", at).drop("us")
    want = []
    for stock, price, gone, seq, us in quotes:
        latest = {r[0]: r for r in held if r[1] == stock and r[5] < us}
        want += [(uid, stock, seq, r[2], price, (r[2] or 0.0) * price) for uid, r in latest.items()
                 if not (gone or price is None or r[3])]
    got = V.mark_to_market_history(positions, quote_log)
    key = lambda r: r[:3]
    assert sorted((tuple(r) for r in got.drop("ts").select("uid", "stock_id", "quote_seq", "quantity", "price", "position_value").collect()),
                  key=key) == sorted(want, key=key)


def test_holdings_are_not_sent_through_the_driver(spark):
    """A holding turns into many rows before the join, so sizes taken earlier say little about a broadcast's."""
    at = F.timestamp_seconds(F.col("id") * 60).alias("ts")
    quotes = spark.range(50).select(F.lit("A").alias("stock_id"), F.lit(1.0).alias("price"), F.lit(False).alias("is_delete"), F.col("id").alias("seq"), at)
    held = spark.range(50).select(F.col("id").alias("uid"), F.lit("A").alias("stock_id"), F.lit(1.0).alias("quantity"), F.lit(False).alias("is_delete"),
                                  F.col("id").alias("seq"), at)
    found = V.mark_to_market_history(held, quotes)
    assert found.count() == 50 * 49 // 2
    joins = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line and "__block" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
