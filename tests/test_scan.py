"""The chunked running aggregate equals a plain window, for every kind and
frame, including a hot key spread over many chunks."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from assetflow.operators.scan import Agg, chunk_by_bounds, chunk_by_width, running


def test_chunked_equals_whole(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(600):
        key = "hot" if i % 3 else rnd.choice(["a", "b", "c"])
        val = None if rnd.random() < 0.2 else rnd.uniform(-5, 5)
        rows.append((key, i, rnd.randint(0, 50) * 10, val))
    df = spark.createDataFrame(rows, "k string, seq long, t long, v double")
    order = [F.col("t"), F.col("seq")]
    aggs = [Agg("s", "sum", F.coalesce(F.col("v"), F.lit(0.0))), Agg("mx", "max", F.col("v")),
            Agg("mn", "min", F.col("v"), inclusive=False), Agg("l", "last", F.col("v")),
            Agg("lx", "last", F.col("v"), inclusive=False), Agg("f", "first", F.col("v")),
            Agg("fa", "first", F.col("v"), inclusive=None), Agg("ma", "max", F.col("v"), inclusive=None)]
    chunked = running(df, ["k"], order, aggs, chunk=chunk_by_width(F.col("t"), 0, 37))
    whole = running(df, ["k"], order, aggs, chunk=None)
    w = Window.partitionBy("k").orderBy(*order)
    plain = df.withColumn("s2", F.sum(F.coalesce(F.col("v"), F.lit(0.0))).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    a = {r.seq: r for r in chunked.collect()}
    b = {r.seq: r for r in whole.collect()}
    c = {r.seq: r for r in plain.collect()}
    assert a.keys() == b.keys() == c.keys()
    for key in ("hot", "a", "b", "c"):
        values = [r[3] for r in sorted(rows, key=lambda r: (r[2], r[1])) if r[0] == key and r[3] is not None]
        assert {(r.fa, r.ma) for r in a.values() if r.k == key} == {(values[0], max(values))}
    for s in a:
        for col in ["mx", "mn", "l", "lx", "f", "fa", "ma"]:
            assert a[s][col] == b[s][col], (s, col)
        assert abs(a[s]["s"] - b[s]["s"]) < 1e-9 and abs(a[s]["s"] - c[s]["s2"]) < 1e-9


def test_chunks_by_bounds_are_counted_right(spark):
    rnd = random.Random(3)
    for n in (1, 2, 3, 10, 700):
        bounds = sorted(rnd.sample(range(5000), n))
        got = spark.range(-5, 5005, 7).select("id", chunk_by_bounds(F.col("id"), bounds).alias("c")).collect()
        assert all(r.c == sum(b <= r.id for b in bounds) for r in got)
