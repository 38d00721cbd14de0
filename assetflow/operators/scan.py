"""Running (prefix) aggregates per key that stay balanced when a key is hot.

A plain ``Window.partitionBy(key).orderBy(...)`` puts every row of a key in one
task. With a hot key (one stock, one user or one ledger entry holding a large
share of all rows) that task becomes the whole job. ``running`` splits each key
into chunks along its order, computes the running aggregate inside every
(key, chunk) group, then adds the carry of all earlier chunks, which comes from
a small table with one row per (key, chunk). The result equals the plain
window's.

Only keys with too many rows for one task need that. ``configure_chunking`` finds
them in the raw input; all other keys stay whole. The carries come from a pass over
the hot keys' rows alone, so nothing is written. Where hot keys aren't known, every
key is split, and the chunked rows are written once to the shared work folder and
read for both purposes.

Supported aggregates are monoids: ``sum``, ``max``, ``min``, ``first`` and ``last``
(the first or last non-null value; the latter is a forward fill). Frames are inclusive
(up to and including the current row), exclusive (strictly before it) or the whole key.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from assetflow.session import written_once

CHUNK = "__chunk"
_RN = "__rn"

# Default number of rows a (key, chunk) group should hold at most.
DEFAULT_ROWS_PER_CHUNK = 2_000_000


@dataclass(frozen=True)
class Agg:
    """One running output: ``name`` = ``kind`` of ``expr`` over the key's rows
    up to the current one (``inclusive``) or strictly before it; with ``inclusive``
    as None, over all rows of the key."""
    name: str
    kind: str
    expr: Column
    inclusive: bool | None = True


def _local(kind: str, expr: Column, w) -> Column:
    if kind == "sum":
        return F.sum(expr).over(w)
    if kind == "max":
        return F.max(expr).over(w)
    if kind == "min":
        return F.min(expr).over(w)
    if kind == "first":
        return F.first(expr, ignorenulls=True).over(w)
    if kind == "last":
        return F.last(expr, ignorenulls=True).over(w)
    raise ValueError(f"unknown running aggregate {kind!r}")


def _combine(kind: str, local: Column, carry: Column, inclusive: bool | None = True) -> Column:
    if inclusive is None or kind == "first":    # a carry over all chunks, or from earlier ones, comes first
        return F.coalesce(carry, local)
    if kind == "sum":
        return F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0))
    if kind == "max":
        return F.greatest(local, carry)
    if kind == "min":
        return F.least(local, carry)
    return F.coalesce(local, carry)


def _frames(w: WindowSpec) -> dict[bool | None, WindowSpec]:
    """The frame up to the current row, by whether that row belongs to it; None: all rows."""
    return {True: w.rowsBetween(Window.unboundedPreceding, Window.currentRow), False: w.rowsBetween(Window.unboundedPreceding, -1),
            None: w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)}


def running(df: DataFrame, keys: list[str], order: list[Column], aggs: list[Agg],
            chunk: Column | None = None, chunk_descending: bool = False, grown: bool = False) -> DataFrame:
    """Add one column per ``Agg`` holding its running value per ``keys``.

    ``order`` must be a total order within a key. ``chunk`` must never
    decrease along ``order`` within a key (never increase when
    ``chunk_descending``); ``None`` keeps each key whole, which is right for
    keys known to be small. Sums over an empty frame are 0; other aggregates
    over an empty frame are null. Key columns must not be null.

    Only keys that are hot in the input are split into chunks, if those are known.
    ``grown`` says that a key may have many more rows here than there.
    """
    hot = None if chunk is None or grown else _hot(df, keys)
    if chunk is None or hot is False:
        # Partitioned by the keys alone, so that what follows on the same keys needs no shuffle.
        rows = _frames(Window.partitionBy(*keys).orderBy(*order))
        return df.withColumns({a.name: _combine(a.kind, _local(a.kind, a.expr, rows[a.inclusive]), F.lit(None))
                               if a.kind == "sum" else _local(a.kind, a.expr, rows[a.inclusive]) for a in aggs})

    base = df.withColumn(CHUNK, chunk if hot is None else F.when(hot, chunk))      # null keeps a key whole
    w_rows = Window.partitionBy(*keys, CHUNK).orderBy(*order)
    rows = _frames(w_rows)
    cols = {f"__loc_{a.name}": _local(a.kind, a.expr, rows[a.inclusive]) for a in aggs}
    # Per chunk: the aggregate over the whole chunk, read off its last row.
    ends = {f"__tot_{a.name}": _local(a.kind, a.expr, rows[True]) for a in aggs} | {_RN: F.row_number().over(w_rows)}
    if hot is None:
        local = whole = written_once(base.withColumns(cols | ends), "running")
    else:
        local, whole = base.withColumns(cols), base.where(hot).withColumns(ends)

    totals = whole.groupBy(*keys, CHUNK).agg(
        *[F.max_by(F.col(f"__tot_{a.name}"), F.col(_RN)).alias(f"__tot_{a.name}") for a in aggs])
    c_order = F.col(CHUNK).desc() if chunk_descending else F.col(CHUNK).asc()
    chunks = _frames(Window.partitionBy(*keys).orderBy(c_order))
    carry = totals.select(*keys, CHUNK, *[
        _local(a.kind, F.col(f"__tot_{a.name}"), chunks[None if a.inclusive is None else False]).alias(f"__car_{a.name}")
        for a in aggs])

    if hot is not None:
        # Hot keys are few, so their carries are computed once and reach all rows without a shuffle of those.
        carry = F.broadcast(df.sparkSession.createDataFrame(carry.toArrow(), carry.schema))
    joined = local.join(carry, on=[*keys, CHUNK], how="left")
    finals = {a.name: _combine(a.kind, F.col(f"__loc_{a.name}"), F.col(f"__car_{a.name}"), a.inclusive)
              for a in aggs}
    drop = [CHUNK, _RN] + [c for a in aggs for c in
                           (f"__loc_{a.name}", f"__tot_{a.name}", f"__car_{a.name}")]
    return joined.withColumns(finals).drop(*drop)


def together(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` dealt by ``keys``, so that running aggregates by these and by more keys
    shuffle it once. Where such a key may be hot, ``df`` stays as it is, for ``running`` to split."""
    chunked = df.sparkSession.conf.get(TIME_BOUNDS_CONF, None)
    return df if chunked and _hot(df, keys) is not False else df.repartition(*keys)


def chunk_by_width(value: Column, origin: int, width: int) -> Column:
    """Chunk id ``floor((value - origin) / width)``; monotone in ``value``."""
    return F.floor((value - F.lit(origin)) / F.lit(max(int(width), 1))).cast("long")


def chunk_by_bounds(value: Column, bounds: list[int]) -> Column:
    """Chunk id: how many of ``bounds`` (in order) are at or below ``value``.

    Looks through every step-th bound first and then within that step, so the work per
    row grows with the square root of the number of chunks.
    """
    step = max(math.isqrt(len(bounds)), 1)
    at_or_below = lambda found: F.size(F.filter(found, lambda b: b <= value))
    all_bounds = F.array(*[F.lit(b) for b in bounds])
    steps = at_or_below(F.array(*[F.lit(b) for b in bounds[step - 1::step]]))
    return (steps * step + at_or_below(F.slice(all_bounds, steps * step + 1, step))).cast("long")


# Session settings holding the chunk bounds that ``configure_chunking`` derives
# from the input; unset means keys are kept whole.
TIME_BOUNDS_CONF = "assetflow.scan.timeBounds"
OFFSET_BOUNDS_CONF = "assetflow.scan.offsetBounds"
ROWS_CONF = "assetflow.scan.rowsPerChunk"
# The values of each field in ``HOT_FIELDS`` that more than half a chunk's rows may share, as JSON.
HOT_CONF = "assetflow.scan.hotKeys"
HOT_FIELDS = ("uid", "stock_id", "id")
LEAST_SUPPORT = 1e-4    # the least share of all rows that can be told apart; bounds the counters per task


def configure_chunking(records: DataFrame, ts: str = "timestamp", offset: str | None = "offset",
                       rows_per_chunk: int | None = None, row: Column | None = None) -> None:
    """Choose time and offset bounds from one pass of statistics over the raw
    input, so that each chunk holds about ``rows_per_chunk`` of its rows,
    however many chunks that takes.

    Bounds are quantiles, so a burst or a single wrong clock doesn't put most
    rows into one chunk. An input of one chunk needs no bounds. ``row`` is the JSON
    text of a record, by which hot keys are found; without it every key is split.
    """
    spark = records.sparkSession
    rows_per_chunk = rows_per_chunk or _conf_rows_per_chunk(records)
    spark.conf.unset(TIME_BOUNDS_CONF)
    spark.conf.unset(OFFSET_BOUNDS_CONF)
    spark.conf.unset(HOT_CONF)
    chunks = -(-records.count() // rows_per_chunk)
    if chunks < 2:
        return
    shares = [i / chunks for i in range(1, chunks)]
    values = {TIME_BOUNDS_CONF: F.unix_micros(F.col(ts).cast("timestamp"))}
    if offset:
        values[OFFSET_BOUNDS_CONF] = F.col(offset).cast("long")
    found = records.agg(*[F.percentile_approx(v, shares, max(10_000, 20 * chunks)).alias(name) for name, v in values.items()]).first()
    for name in values:
        if found[name]:
            spark.conf.set(name, ",".join(str(b) for b in sorted(set(found[name]))))
    if row is not None:
        fields = records.select(F.json_tuple(row, *HOT_FIELDS).alias(*HOT_FIELDS))
        frequent = fields.stat.freqItems(list(HOT_FIELDS), max(0.5 / chunks, LEAST_SUPPORT)).first()
        # Those hold every frequent value, but others too, so they are counted.
        likely = [F.when(F.col(f).isin([v for v in frequent[f"{f}_freqItems"] if v is not None]),
                         F.struct(F.lit(f).alias("field"), F.col(f).alias("value"))) for f in HOT_FIELDS]
        counts = fields.select(F.inline(F.filter(F.array(*likely), lambda x: x.isNotNull()))).groupBy("field", "value").count()
        hot = {f: [] for f in HOT_FIELDS}
        for found in counts.where(F.col("count") > rows_per_chunk // 2).collect():
            hot[found["field"]].append(found["value"])
        spark.conf.set(HOT_CONF, json.dumps(hot))


def _hot(df: DataFrame, keys: list[str]) -> Column | bool | None:
    """Whether a row's key may be hot: a condition, False if none is, None if that isn't known."""
    found = json.loads(df.sparkSession.conf.get(HOT_CONF, None) or "{}")
    known = [k for k in keys if k in found]
    if not known:
        return None
    if not all(found[k] for k in known):
        return False
    return reduce(lambda a, b: a & b, [F.col(k).cast("string").isin(found[k]) for k in known])


def _chunk(df: DataFrame, conf: str, value: Column) -> Column | None:
    bounds = df.sparkSession.conf.get(conf, None)
    return chunk_by_bounds(value, [int(b) for b in bounds.split(",")]) if bounds else None


def time_chunk(df: DataFrame, ts: Column | None = None) -> Column | None:
    """Chunk of a timestamp column by the configured bounds (None: unchunked)."""
    return _chunk(df, TIME_BOUNDS_CONF, F.unix_micros(ts if ts is not None else F.col("ts")))


def offset_chunk(df: DataFrame, offset: Column) -> Column | None:
    """Chunk of an offset column by the configured bounds (None: unchunked)."""
    return _chunk(df, OFFSET_BOUNDS_CONF, offset)


def _conf_rows_per_chunk(df: DataFrame) -> int:
    v = df.sparkSession.conf.get(ROWS_CONF, None)
    return int(v) if v else DEFAULT_ROWS_PER_CHUNK
