"""Keyed tables: a merge gives the right rows and writes only the parts it touches."""

import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from assetflow.sinks import versioned
from assetflow.sinks.versioned import Merge, VersionedStore

LOG = "id long, name string, amount double, is_delete boolean, seq long"


def contents(df):
    return {(r.id, r.name): r.amount for r in df.collect()}


def files(store, version):
    return glob.glob(f"{store.root}/accounts/v={version}/part=*/*.parquet")


def test_one_key_of_many_writes_one_part(spark):
    store = VersionedStore(spark, tempfile.mkdtemp(prefix="store-"))
    rows = spark.range(1_000_000).select("id", F.lit("a").alias("name"), F.lit(1.0).alias("amount"),
                                         F.lit(False).alias("is_delete"), F.lit(1).cast("long").alias("seq"))
    first = store.publish(merges={"accounts": Merge(rows, ["id", "name"], ["amount"])})
    assert len(files(store, first)) == 10
    change = spark.createDataFrame([(7, "a", 5.0, False, 2)], LOG)
    second = store.publish(merges={"accounts": Merge(change, ["id", "name"], ["amount"])})
    assert len(files(store, second)) == 1
    table = store.read_table("accounts")
    assert table.count() == 1_000_000 and table.agg(F.sum("amount")).first()[0] == 1_000_004


@pytest.fixture
def small_parts(monkeypatch):
    monkeypatch.setattr(versioned, "PART_ROWS", 5)


def test_merges_equal_a_dictionary(spark, small_parts):
    store, want = VersionedStore(spark, tempfile.mkdtemp(prefix="store-")), {}
    assert store.read_table("accounts") is None
    # Inserts, replacements, deletes, growth past the first split, and emptying the table.
    batches = [[(i, "a", float(i), False, 1) for i in range(12)],
               [(3, "a", None, False, 2), (4, "a", 0.0, True, 2), (4, "b", 9.0, False, 1), (99, "z", 0.0, True, 1)],
               [(i, "c", 1.0, False, 5) for i in range(200)],
               [(5, "c", 2.0, False, 6), (5, "c", 3.0, False, 7)],
               [],
               [(i, n, 0.0, True, 9) for i in range(200) for n in "abc"]]
    for rows in batches:
        for i, name, amount, gone, _ in rows:
            want.pop((i, name), None) if gone else want.update({(i, name): amount})
        store.publish(merges={"accounts": Merge(spark.createDataFrame(rows, LOG), ["id", "name"], ["amount"])})
        assert contents(store.read_table("accounts")) == want
