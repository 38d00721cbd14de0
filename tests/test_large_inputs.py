"""Inputs of many chunks: the same results, without recomputing the input, and
rejected rows published beside the accepted ones."""

import pytest
from pyspark.sql import functions as F

from assetflow.operators import scan, valuation


@pytest.fixture
def many_chunks(spark):
    spark.conf.set(scan.ROWS_CONF, "300")
    yield
    for name in (scan.ROWS_CONF, scan.TIME_BOUNDS_CONF, scan.OFFSET_BOUNDS_CONF, scan.HOT_CONF):
        spark.conf.unset(name)


def scans(df):
    return df._jdf.queryExecution().executedPlan().toString().count("FileScan parquet")


def test_a_burst_is_spread_over_chunks(spark, many_chunks):
    rows = spark.range(3000).select(F.timestamp_seconds(F.when(F.col("id") == 0, 0).otherwise(1.7e9 + F.col("id") / 1000)).alias("ts"))
    scan.configure_chunking(rows, ts="ts", offset=None)
    sizes = [r["count"] for r in rows.groupBy(scan.time_chunk(rows).alias("c")).count().collect()]
    assert len(sizes) == 10 and max(sizes) < 600


def test_only_hot_keys_are_split(spark, many_chunks):
    uid = F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") + 10)
    rows = spark.range(3000).select(uid.alias("uid"), F.lit("A").alias("stock_id"), F.col("id").alias("seq"),
                                    F.timestamp_seconds(F.col("id")).alias("ts"))
    scan.configure_chunking(rows, ts="ts", offset=None, row=F.to_json(F.struct("uid", "stock_id")))
    count = lambda df, keys: scan.running(df, keys, [F.col("ts")], [scan.Agg("n", "sum", F.lit(1))], scan.time_chunk(df))
    split = count(rows, ["uid"])
    assert [r.n for r in split.where("uid = 7").orderBy("seq").collect()] == list(range(1, 1001))
    assert split.where("uid <> 7 and n = 1").count() == 2000
    assert scans(split) == 0 and scan.CHUNK in split._jdf.queryExecution().executedPlan().toString()

    scan.configure_chunking(rows.where("uid <> 7"), ts="ts", offset=None, row=F.to_json(F.struct("uid")))
    assert scan.time_chunk(rows) is not None and scans(count(rows.where("uid <> 7"), ["uid"])) == 0


def test_keys_that_are_whole_stay_together(spark):
    rows = spark.range(100).select((F.col("id") % 5).alias("uid"), F.timestamp_seconds(F.col("id")).alias("ts"))
    once = scan.running(rows, ["uid"], [F.col("ts")], [scan.Agg("n", "sum", F.lit(1))])
    plan = once.groupBy("uid", "n").count()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_holdings_are_shuffled_once_by_stock_and_once_by_user(spark):
    log = lambda rows, schema: spark.createDataFrame(rows, schema).withColumn("ts", F.timestamp_seconds("ts"))
    quotes = log([("A", 2.0, False, 1, 10), ("A", 3.0, False, 2, 20)], "stock_id string, price double, is_delete boolean, seq long, ts long")
    holdings = log([(1, "A", 5.0, False, 1, 1), (1, "A", 7.0, False, 2, 2), (2, "A", 1.0, False, 3, 25), (1, "B", 9.0, False, 4, 3)],
                   "uid long, stock_id string, quantity double, is_delete boolean, seq long, ts long")
    totals = valuation.position_total(valuation.valued_changes(holdings, quotes))
    assert totals._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2
    got = totals.withColumn("at", F.unix_seconds("ts")).collect()
    assert sorted((r.uid, r.stock_id, r.seq, r["at"], r.position_total) for r in got) == [(1, "A", 2, 10, 14.0), (2, "A", 3, 25, 3.0)]
