"""Comparison of keyed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def differences(source: DataFrame, rebuilt: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The keys on which two tables disagree: record_key (the key as text, joined by |)
    and status: 'missing' from the rebuilt table, 'extra' in it or 'changed'.

    Null equals null and differs from every value; text is compared exactly. Of rows
    that are exact copies one counts.
    """
    sides = [t.select(*keys, F.struct(*values).alias(name)).distinct() for t, name in ((source, "old"), (rebuilt, "new"))]
    changed = reduce(lambda a, b: a | b, [~F.col(f"old.{v}").eqNullSafe(F.col(f"new.{v}")) for v in values])
    status = F.when(F.col("new").isNull(), "missing").when(F.col("old").isNull(), "extra").when(changed, "changed")
    return (sides[0].join(sides[1], keys, "full").select(F.concat_ws("|", *keys).alias("record_key"), status.alias("status"))
            .where("status is not null"))
