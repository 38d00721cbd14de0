"""The four live jobs as batch replays over event time, with their sinks.

* asset job: cash, holdings and quote topics -> debounce / throttle ->
  valuation -> running asset -> settle = the asset changelog; sinks: the
  ``user_asset`` table (upsert on uid) and the asset changelog topic.
* profit job: asset changelog + ledger topic -> throttle -> running profit
  -> settle = the profit changelog; sinks: ``user_profit`` and its topic.
* trend jobs: throttled changelog -> change points + minute heartbeats;
  sink: the snapshot table (upsert on (uid, ts)).

One computation feeds both sinks of a job (the changelog is persisted once),
and a rerun over the same input leaves every sink with the same content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assetflow.operators import windows as W
from assetflow.operators.changelog import encode_upserts
from assetflow.operators.trend import merge_runs, points_of_runs, trend_runs
from assetflow.operators.valuation import user_asset_updates, user_profit_updates, valued_changes
from assetflow.plans import inputs
from assetflow.schemas import CASH, INOUT, POSITION, QUOTE
from assetflow.session import many_tasks, written_once
from assetflow.sinks.versioned import Merge, VersionedStore, new_log_rows
from assetflow.sources import topics as topic_src

REJECTED = "malformed_records"
ASSET_COLS = ["uid", "cash_value", "position_value", "total_value"]


@dataclass(frozen=True)
class WindowSizes:
    """Window sizes in seconds; the defaults are the production settings."""
    cash_debounce: float = W.CASH_DEBOUNCE_S
    position_debounce: float = W.POSITION_DEBOUNCE_S
    quote_throttle: float = W.QUOTE_THROTTLE_S
    asset_settle: float = W.ASSET_SETTLE_S
    asset_throttle: float = W.ASSET_THROTTLE_S
    inout_throttle: float = W.INOUT_THROTTLE_S
    profit_settle: float = W.PROFIT_SETTLE_S
    profit_throttle: float = W.PROFIT_THROTTLE_S


DEFAULT_SIZES = WindowSizes()


# ---- pure DataFrame pipelines ---------------------------------------------------

def asset_changelog(cash_log: DataFrame, position_log: DataFrame, quote_log: DataFrame,
                    sizes: WindowSizes = DEFAULT_SIZES) -> DataFrame:
    """The asset changelog: uid, cash_value, position_value, total_value,
    is_delete, seq, ts (ts = settle window end)."""
    cash = W.cash_debounce(cash_log, sizes.cash_debounce)
    holdings = W.position_debounce(position_log, sizes.position_debounce)
    quotes = W.quote_throttle(quote_log, sizes.quote_throttle)
    updates = user_asset_updates(cash, valued_changes(holdings, quotes))
    return W.asset_settle(updates, sizes.asset_settle)


def profit_changelog(asset_log: DataFrame, inout_log: DataFrame,
                     sizes: WindowSizes = DEFAULT_SIZES) -> DataFrame:
    """The profit changelog: uid, profit_value, is_delete, seq, ts."""
    assets = W.asset_throttle(asset_log.select(*ASSET_COLS, "seq", "ts"), sizes.asset_throttle)
    ledger = W.inout_throttle(inout_log, sizes.inout_throttle)
    return W.profit_settle(user_profit_updates(assets, ledger), sizes.profit_settle)


def latest_rows(log: DataFrame, values: list[str]) -> DataFrame:
    """Per uid the changelog row with the greatest seq."""
    return (log.groupBy("uid").agg(F.max_by(F.struct(*values), F.col("seq")).alias("__r"))
            .select("uid", *[F.col(f"__r.{v}").alias(v) for v in values]))


ASSET_WIRE_SCHEMA = T.StructType([T.StructField("uid", T.LongType()),
                                  T.StructField("cash_value", T.DoubleType()),
                                  T.StructField("position_value", T.DoubleType()),
                                  T.StructField("total_value", T.DoubleType())])
PROFIT_WIRE_SCHEMA = T.StructType([T.StructField("uid", T.LongType()),
                                   T.StructField("profit_value", T.DoubleType())])


def decode_published(wire: DataFrame, schema: T.StructType) -> DataFrame:
    """Typed changelog back from a topic this library published."""
    v = F.from_json("value", schema)
    return wire.select(v.alias("__v"), "seq", "ts").select(
        "__v.*", F.lit(False).alias("is_delete"), "seq", "ts")


# ---- jobs with sinks ------------------------------------------------------------

def _publish_keyed(store: VersionedStore, table_name: str, topic_name: str, log: DataFrame,
                   keys: list[str], values: list[str], rejected: DataFrame | None = None) -> None:
    """Upsert the changelog into the table and append its new wire rows to
    the topic, as one version, with the input's ``rejected`` records if given.
    The changelog is persisted so both sinks come from one computation."""
    log = log.persist()
    wire = encode_upserts(log, keys, values)
    topic = new_log_rows(store.read_topic(topic_name), wire, ["key", "seq"])
    topics = {topic_name: topic}
    if rejected is not None:
        topics[REJECTED] = new_log_rows(store.read_topic(REJECTED), rejected, topic_src.RECORD_IDENTITY)
    store.publish(merges={table_name: Merge(log, keys, values)}, topics=topics)
    log.unpersist()


def run_asset_job(spark: SparkSession, logs: dict[str, DataFrame], root: str,
                  sizes: WindowSizes = DEFAULT_SIZES, rejected: DataFrame | None = None) -> VersionedStore:
    """Run the asset job on decoded logs (keyed by topic) and publish both
    sinks under ``root``; ``rejected`` records are quarantined beside them."""
    log = asset_changelog(logs[CASH], logs[POSITION], logs[QUOTE], sizes)
    store = VersionedStore(spark, root)
    _publish_keyed(store, "user_asset", "asset_changelog", log, ["uid"], ASSET_COLS[1:], rejected)
    return store


def run_profit_job(spark: SparkSession, records: DataFrame, asset_store: VersionedStore, root: str,
                   sizes: WindowSizes = DEFAULT_SIZES) -> VersionedStore:
    asset_log = decode_published(asset_store.read_topic("asset_changelog"), ASSET_WIRE_SCHEMA)
    inout = topic_src.decode(topic_src.as_wire(records), INOUT)
    log = profit_changelog(asset_log, inout, sizes)
    store = VersionedStore(spark, root)
    _publish_keyed(store, "user_profit", "profit_changelog", log, ["uid"], ["profit_value"])
    return store


def run_trend_job(spark: SparkSession, changelog: DataFrame, until, root: str, table_name: str,
                  value: str, out: str, throttle_seconds: float) -> VersionedStore:
    """Upsert the changelog's trend into the table, which keeps points a minute apart with one
    value as one row (``trend_runs``); ``trend_points`` reads them one by one."""
    throttled = W.tumbling_latest(changelog, ["uid"], [value], throttle_seconds)
    store = VersionedStore(spark, root)
    current, runs = store.read_table(table_name), trend_runs(throttled, until, value, out)
    if current is not None:
        runs = merge_runs(current, written_once(runs, "trend-runs"), out)
    store.publish(tables={table_name: runs}, folders={table_name: "day"})
    return store


def trend_points(store: VersionedStore, table_name: str, out: str) -> DataFrame:
    """The points (uid, ts, value) of a trend table."""
    runs = store.read_table(table_name)
    return points_of_runs(runs.repartition(many_tasks(runs.sparkSession), "uid", "first_ts"), out).select("uid", "ts", out)


# ---- queries over a data folder -------------------------------------------------

def asset_store(spark: SparkSession, base: str) -> VersionedStore:
    """Run (or rerun, idempotently) the asset job over the folder."""
    records = inputs.topic_records(spark, base)
    return run_asset_job(spark, topic_src.topic_logs(records), inputs.sink_root(spark, base, "asset_job"),
                         rejected=topic_src.malformed(records))


def profit_store(spark: SparkSession, base: str) -> VersionedStore:
    records = inputs.topic_records(spark, base)
    assets = asset_store(spark, base)
    return run_profit_job(spark, records, assets, inputs.sink_root(spark, base, "profit_job"))


def user_asset_job(spark: SparkSession, base: str) -> DataFrame:
    """The live user_asset table after replaying the folder's topics."""
    return asset_store(spark, base).read_table("user_asset").select(*ASSET_COLS)


def user_profit_job(spark: SparkSession, base: str) -> DataFrame:
    """The live user_profit table after replaying assets and the ledger."""
    return profit_store(spark, base).read_table("user_profit").select("uid", "profit_value")


def asset_trend_store(spark: SparkSession, base: str) -> VersionedStore:
    """Run the asset trend job; its table has a folder per day."""
    until = inputs.until_of(inputs.topic_records(spark, base))
    log = decode_published(asset_store(spark, base).read_topic("asset_changelog"), ASSET_WIRE_SCHEMA)
    store = run_trend_job(spark, log, until, inputs.sink_root(spark, base, "asset_trend_job"),
                          "user_asset_snapshot", "total_value", "asset", W.ASSET_THROTTLE_S)
    return store


def asset_trend_job(spark: SparkSession, base: str) -> DataFrame:
    """user_asset_snapshot: every throttled asset change plus minute heartbeats."""
    return trend_points(asset_trend_store(spark, base), "user_asset_snapshot", "asset")


def profit_trend_store(spark: SparkSession, base: str) -> VersionedStore:
    """Run the profit trend job; its table has a folder per day."""
    until = inputs.until_of(inputs.topic_records(spark, base))
    log = decode_published(profit_store(spark, base).read_topic("profit_changelog"), PROFIT_WIRE_SCHEMA)
    store = run_trend_job(spark, log, until, inputs.sink_root(spark, base, "profit_trend_job"),
                          "user_profit_snapshot", "profit_value", "profit", W.PROFIT_THROTTLE_S)
    return store


def profit_trend_job(spark: SparkSession, base: str) -> DataFrame:
    """user_profit_snapshot: every throttled profit change plus minute heartbeats."""
    return trend_points(profit_trend_store(spark, base), "user_profit_snapshot", "profit")
