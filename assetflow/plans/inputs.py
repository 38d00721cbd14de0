"""Reading the input tables of a data folder, and where jobs keep their sinks."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetflow.operators.scan import configure_chunking
from assetflow.session import ensure_utc, work_dir
from assetflow.sources import topics as topic_src


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The parquet table ``name`` of the folder ``base``."""
    ensure_utc(spark)
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def topic_records(spark: SparkSession, base: str) -> DataFrame:
    """The folder's topic records; sizes scan chunks from their statistics."""
    records = table(spark, base, "topic_records")
    configure_chunking(records, ts="timestamp", offset="offset", row=F.coalesce("value", "key"))
    return records


def change_events(spark: SparkSession, base: str) -> DataFrame:
    """The folder's captured row changes; sizes scan chunks from them."""
    events = table(spark, base, "change_events")
    configure_chunking(events, ts="commit_ts", offset="lsn", row=F.coalesce("after", "before"))
    return events


def logs(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The four decoded changelogs of the folder's topic records."""
    return topic_src.topic_logs(topic_records(spark, base))


def log(spark: SparkSession, base: str, topic: str) -> DataFrame:
    """The decoded changelog of one topic; the others aren't decoded."""
    return topic_src.decode(topic_src.as_wire(topic_records(spark, base)), topic)


def until_of(records: DataFrame):
    """The greatest record timestamp: where heartbeats stop."""
    return records.agg(F.max("timestamp")).first()[0]


def sink_root(spark: SparkSession, base: str, job: str) -> str:
    """Sink folder of a job run over ``base``, inside the shared work folder."""
    tag = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/assetflow-sinks/{tag}/{job}"
