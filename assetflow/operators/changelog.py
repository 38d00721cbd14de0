"""Changelog operators: compaction to a current table, upsert filtering,
retract streams and the upsert wire encoding.

A changelog has the key columns, value columns, ``is_delete``, ``seq`` (orders
the changes of one key) and ``ts``. On equal ``seq`` a delete wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetflow.operators.scan import Agg, offset_chunk, running


def latest_order(seq: str = "seq", is_delete: str = "is_delete") -> Column:
    """Ordering struct of the winning change: greatest seq, then a delete."""
    return F.struct(F.col(seq), F.col(is_delete))


def latest_by_key(log: DataFrame, keys: list[str], values: list[str],
                  keep_deleted: bool = False) -> DataFrame:
    """Current table of a changelog: the winning change per key, deleted keys
    removed afterwards. ``max_by`` aggregates partially before the shuffle, so
    a hot key costs one row per map task, not all its rows in one task."""
    row = F.struct(*[F.col(v) for v in values], F.col("is_delete"))
    won = (log.groupBy(*keys)
           .agg(F.max_by(row, latest_order()).alias("__w"))
           .select(*keys, *[F.col(f"__w.{v}").alias(v) for v in values],
                   F.col("__w.is_delete").alias("is_delete")))
    if keep_deleted:
        return won
    return won.where(~F.col("is_delete")).drop("is_delete")


def upserts_only(log: DataFrame) -> DataFrame:
    """Drop deletes; every other row stays as it is."""
    return log.where(~F.col("is_delete"))


def retractions(log: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Upsert changelog -> retract stream (``is_add`` true adds, false retracts).

    Per key in seq order the state is the last upsert since the last delete.
    An upsert retracts the state (old value and seq) if there is one, then
    adds itself; a delete retracts the state if there is one. Rows carry the
    ts of the change that caused them. ``seq`` must be the records' offset.
    """
    prev = F.struct(F.col("is_delete").alias("d"), F.col(value).alias("v"), F.col("seq").alias("s"))
    with_prev = running(log, keys, [F.col("seq").asc(), F.col("is_delete").asc()],
                        [Agg("__prev", "last", prev, inclusive=False)],
                        chunk=offset_chunk(log, F.col("seq")))
    has_state = F.col("__prev").isNotNull() & ~F.col("__prev.d")
    retract = F.when(has_state, F.struct(F.col("__prev.v").alias(value), F.lit(False).alias("is_add"),
                                         F.col("__prev.s").alias("seq")))
    add = F.when(~F.col("is_delete"), F.struct(F.col(value).alias(value), F.lit(True).alias("is_add"),
                                               F.col("seq").alias("seq")))
    return (with_prev
            .select(*keys, "ts", F.explode(F.filter(F.array(retract, add), lambda r: r.isNotNull())).alias("r"))
            .select(*keys, F.col(f"r.{value}").alias(value), "r.is_add", "r.seq", "ts"))


def encode_upserts(log: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Changelog -> upsert wire rows: key = JSON of the key fields, value =
    JSON of the row with nulls written out, or null for a delete."""
    opts = {"ignoreNullFields": "false"}
    is_delete = F.col("is_delete") if "is_delete" in log.columns else F.lit(False)
    return log.select(
        F.to_json(F.struct(*keys), opts).alias("key"),
        F.when(~is_delete, F.to_json(F.struct(*keys, *values), opts)).alias("value"),
        "seq", "ts")
