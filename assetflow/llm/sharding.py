"""Even assignment of rows to shards that changes little when shards come or go.

A lookup table with a prime number of slots is filled in turns: each shard has
an order of preference over all slots, a permutation that its name determines,
and claims the first one that is still free. A row's key picks a slot by hash.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetflow.llm.tables import free_name, require_free

SLOTS = 65_537      # prime, and at least 100 times the shards for even shares


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The shard (its place in ``shards``) of each slot."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shard names must be unique, and there must be one")
    if slots < len(shards) or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError(f"{slots} slots: not a prime number that covers {len(shards)} shards")
    seeds = [int.from_bytes(hashlib.sha256(name.encode()).digest()[:16], "big") for name in shards]
    place = [seed % slots for seed in seeds]
    stride = [1 + (seed >> 64) % (slots - 1) for seed in seeds]
    table, free = [-1] * slots, slots
    while free:
        for shard in range(min(len(shards), free)):
            while table[place[shard]] >= 0:
                place[shard] = (place[shard] + stride[shard]) % slots
            table[place[shard]] = shard
            free -= 1
    return table


def assign_shards(rows: DataFrame, shards: list[str], key: str = "doc_id", out: str = "shard",
                  slots: int = SLOTS) -> DataFrame:
    """Add column ``out`` with the name of each row's shard.

    Equal keys go to one shard. Rows without a key are spread by all their
    columns instead, so that they don't pile up. The table goes to all executors
    as one value; its size is that of ``slots``, whatever the number of rows.
    """
    require_free(rows, out)
    table = rows.sparkSession.createDataFrame(
        [(slot, shards[shard]) for slot, shard in enumerate(lookup_table(shards, slots))], "slot int, shard string")
    slot, name = free_name(rows, "slot"), out
    others = [F.to_json(F.struct(F.col(f"`{c}`"))) for c in rows.columns]
    return (rows.withColumn(slot, F.pmod(_spread(F.col(key), others), F.lit(slots)).cast("int"))
            .join(F.broadcast(table.toDF(slot, name)), slot).drop(slot))


def _spread(key: Column, others: list[Column]) -> Column:
    return F.when(key.isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(*others))
