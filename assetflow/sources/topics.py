"""Upsert topics: reading the log and decoding it into typed changelogs.

A topic record carries a JSON primary key and a JSON row as value; a null
value is a delete (tombstone). Decoding gives one changelog row per valid
record with columns ``key fields…, value fields…, is_delete, seq, ts``:

* ``seq`` is the record's offset, which orders the changes of one key;
* ``ts`` is the greatest producer timestamp among the key's valid records up
  to this offset, so ``ts`` never falls as ``seq`` rises even when a producer
  clock or a retry sends a record late.

Records that are not valid JSON, whose key lacks a key field of the right
JSON type, or whose value disagrees with the key or has a field of the wrong
type are quarantined by ``malformed_records`` instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assetflow.functions import json_rows as J
from assetflow.operators.scan import Agg, offset_chunk, running
from assetflow.schemas import CASH, INOUT, POSITION, QUOTE, REQUIRED_VALUES, TABLES, SourceTable

RECORD_IDENTITY = ["topic", "partition", "offset"]


def read_topic_records(spark: SparkSession, path: str) -> DataFrame:
    """Topic records from a parquet table with columns topic, partition,
    offset, key, value, timestamp."""
    return spark.read.parquet(path)


def distinct_records(records: DataFrame) -> DataFrame:
    """Drop redelivered copies: a (topic, partition, offset) is one record."""
    return records.dropDuplicates(RECORD_IDENTITY)


def as_wire(records: DataFrame) -> DataFrame:
    """Topic records in the decoder's shape (topic, key, value, seq, ts)."""
    return records.select("topic", "key", "value", F.col("offset").alias("seq"),
                          F.col("timestamp").alias("ts"))


def _valid(table: SourceTable, kdoc: Column, vdoc: Column, value: Column) -> Column:
    key_ok = reduce(lambda a, b: a & b,
                    [J.KIND_CHECKS[kind](kdoc, name) for name, kind in table.keys])
    same_key = reduce(lambda a, b: a & b, [
        J.KIND_CHECKS[kind](vdoc, name)
        & (J.get(vdoc, name, J.KIND_SQL_TYPES[kind]) == J.get(kdoc, name, J.KIND_SQL_TYPES[kind]))
        for name, kind in table.keys])
    required = REQUIRED_VALUES.get(table.topic, ())
    fields_ok = reduce(lambda a, b: a & b, [
        J.KIND_CHECKS[kind](vdoc, name) if name in required
        else J.is_null_or(vdoc, name, J.KIND_CHECKS[kind])
        for name, kind in table.values], F.lit(True))
    row_ok = F.coalesce(same_key & fields_ok, F.lit(False))
    return F.coalesce(key_ok, F.lit(False)) & (value.isNull() | row_ok)


def _parsed(records: DataFrame) -> DataFrame:
    """Add the parsed key and value, ``__k`` and ``__v``. A generator makes them, as
    checks on its output stay above it; on plain columns each check would parse anew."""
    docs = F.struct(J.parse(F.col("key")).alias("__k"), J.parse(F.col("value")).alias("__v"))
    return records.select("*", F.inline(F.array(docs)))


def decode(wire: DataFrame, topic: str) -> DataFrame:
    """Typed changelog of one topic from wire rows (topic, key, value, seq, ts).
    A redelivered copy repeats the ``seq`` of its key and is dropped on the way."""
    table = TABLES[topic]
    parsed = _parsed(wire.where(F.col("topic") == topic).select("key", "value", "seq", "ts"))
    valid = parsed.where(_valid(table, F.col("__k"), F.col("__v"), F.col("value")))
    is_delete = F.col("value").isNull()
    typed = valid.select(
        *[J.get(F.col("__k"), n, J.KIND_SQL_TYPES[k]).alias(n) for n, k in table.keys],
        *[F.when(~is_delete, J.get(F.col("__v"), n, J.KIND_SQL_TYPES[k])).alias(n)
          for n, k in table.values],
        is_delete.alias("is_delete"), F.col("seq").cast("long").alias("seq"),
        F.col("ts").cast("timestamp").alias("raw_ts"))
    chunk = offset_chunk(typed, F.col("seq"))
    out = running(typed, table.key_names, [F.col("seq").asc()],
                  [Agg("ts", "max", F.col("raw_ts")), Agg("__before", "max", F.col("seq"), inclusive=False)], chunk=chunk)
    return out.where("__before is null or __before < seq").select(*table.key_names, *table.value_names, "is_delete", "seq", "ts")


def _any_valid(kdoc: Column, vdoc: Column) -> Column:
    """Whether the record's own decoder accepts it (false for an unknown topic)."""
    cases = F
    for topic, table in TABLES.items():
        cases = cases.when(F.col("topic") == topic, _valid(table, kdoc, vdoc, F.col("value")))
    return cases.otherwise(F.lit(False))


def malformed(records: DataFrame) -> DataFrame:
    """Distinct topic records that no decoder accepts (unknown topics too)."""
    return distinct_records(rejected(records))


def rejected(records: DataFrame) -> DataFrame:
    """The records that no decoder accepts, as they are."""
    return _parsed(records).where(~_any_valid(F.col("__k"), F.col("__v"))).select(
        "topic", "partition", "offset", "key", "value", "timestamp")


# The field of each table's rows that holds its number.
AMOUNTS = {CASH: "cash_value", POSITION: "quantity", QUOTE: "price", INOUT: "inout_value"}


def changes(records: DataFrame) -> DataFrame:
    """Valid records of all topics in one shape, row by row, for streams: topic,
    record (the key as text), uid, stock_id, id, amount, is_delete, seq and the
    record's own ``timestamp``, which may fall as ``seq`` rises."""
    key, doc = F.col("__k"), F.col("__v")
    parsed = _parsed(records)
    amount, ledger = F, F.col("topic") == INOUT
    for topic, name in AMOUNTS.items():
        amount = amount.when(F.col("topic") == topic, J.get(doc, name, "double"))
    uid = F.when(ledger, J.get(doc, "uid", "bigint")).otherwise(J.get(key, "uid", "bigint"))
    stock, entry = J.get(key, "stock_id", "string"), F.when(ledger, J.get(key, "id", "bigint"))
    # Asking for the time keeps this filter above a watermark, which all records move on.
    typed = parsed.where(F.when(F.col("timestamp").isNotNull(), _any_valid(key, doc))).select(
        "topic", uid.alias("uid"), stock.alias("stock_id"), entry.alias("id"), amount.alias("amount"),
        F.col("value").isNull().alias("is_delete"), F.col("offset").cast("long").alias("seq"), "timestamp")
    owner = F.when(ledger, F.col("id")).otherwise(F.col("uid")).cast("string")
    return typed.withColumn("record", F.concat_ws("|", owner, "stock_id"))


def topic_logs(records: DataFrame) -> dict[str, DataFrame]:
    """The four decoded changelogs of a topic-record table, keyed by topic."""
    wire = as_wire(records)
    return {t: decode(wire, t) for t in (CASH, POSITION, QUOTE, INOUT)}


def cash_log(records: DataFrame) -> DataFrame:
    return decode(as_wire(records), CASH)


def position_log(records: DataFrame) -> DataFrame:
    return decode(as_wire(records), POSITION)


def quote_log(records: DataFrame) -> DataFrame:
    return decode(as_wire(records), QUOTE)


def inout_log(records: DataFrame) -> DataFrame:
    return decode(as_wire(records), INOUT)
