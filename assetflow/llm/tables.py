"""Intermediate tables in the shared work folder."""

from __future__ import annotations

import uuid

import pyarrow as pa
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetflow.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back: later steps
    neither recompute it nor lose it with an executor."""
    spark = df.sparkSession
    path = f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def one_row_per_id(df: DataFrame, key: str) -> DataFrame:
    """Keep one row of each repeated ``key``. Only ids are shuffled unless a key
    does repeat; rows without a key all stay."""
    repeated = stored(df.groupBy(key).count().where(F.col(key).isNotNull() & (F.col("count") > 1))
                      .select(key), "repeated-ids")
    if repeated.isEmpty():
        return df
    return df.join(repeated, key, "left_anti").unionByName(
        df.join(repeated, key, "left_semi").dropDuplicates([key]).select(df.columns))


MOST_BITS = 1 << 27     # 16 MB, for about 11 million ids; more ids only let more rows through
BITS_PER_ID, HASHES = 12, 4


def split_by_ids(rows: DataFrame, key: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows whose ``key`` may be among that of ``ids``, all other rows).

    The first hold every row that is, and a few that aren't, so that only they need
    to be shuffled for a join with ``ids``. A Bloom filter tells them apart; its size
    is bounded, whatever the number of ids.
    """
    spark = rows.sparkSession
    bits = min(max(1 << (BITS_PER_ID * ids.count()).bit_length(), 1 << 12), MOST_BITS)
    places = [F.pmod(F.xxhash64(F.lit(i), F.col(key)), F.lit(bits)) for i in range(HASHES)]
    found = (ids.select(F.explode(F.array(*places)).alias("place")).groupBy((F.col("place") / 64).cast("long").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits")).toArrow())
    table = np.zeros(bits // 64, np.int64)
    table[np.asarray(found["word"])] = np.asarray(found["bits"])
    shared = spark.sparkContext.broadcast(table.view(np.uint64))

    @F.arrow_udf("boolean")
    def may_hold(*places: pa.Array) -> pa.Array:
        at = np.array([np.asarray(p) for p in places], np.uint64)
        return pa.array(((shared.value[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1)).all(0))

    return rows.where(may_hold(*places)), rows.where(~may_hold(*places))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or the first of ``name_``, ``name__``, … that no column has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def require_free(df: DataFrame, name: str) -> None:
    """Raise an error if ``df`` has a column ``name``, in upper or lower case."""
    if free_name(df, name) != name:
        raise ValueError(f"column {name} exists already")


def lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column from its values laid end to end."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def text_sha256(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)
