"""Versioned table and topic sinks with an atomic commit.

Parquet has no merge and no multi-table transaction, so a store publishes
numbered versions:

* every table written in version N goes to ``<root>/<table>/v=N`` (a whole
  snapshot); every topic gets an append segment ``<root>/<topic>/v=N``;
* a keyed table is split by a hash of its keys, and a version holds only the parts
  that its changes fall into, so a merge costs what it touches. It is split anew
  when its parts have grown ``REGROWN`` times too large;
* after all data files are written, one commit row (version, tables, topics,
  source id) is appended to ``<root>/commits``. A reader takes, per name, the
  greatest committed version, so it sees a version whole or not at all, and
  several tables published together change together.

Data of a version that never committed is never read. A ``source_id`` makes a
publish idempotent: publishing the same source again returns the version
already committed. One writer per store is assumed.
"""

from __future__ import annotations

import datetime as _dt
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assetflow.operators.changelog import latest_by_key

_COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType(), False),
    T.StructField("tables", T.ArrayType(T.StringType()), False),
    T.StructField("topics", T.ArrayType(T.StringType()), False),
    T.StructField("source_id", T.StringType(), True),
    T.StructField("committed_at", T.TimestampType(), False),
    # Per keyed table: a JSON object with its number of parts, those written and its schema.
    T.StructField("merged", T.MapType(T.StringType(), T.StringType()), True),
])

PART_ROWS = 100_000     # rows that a part of a keyed table should have
FOLDER_FILES = 8        # files at most in each folder of a table that is split by a column
OPEN_FILES = 16         # that a task writes at once; with more folders than that, it sorts the rest
REGROWN = 4             # how far parts may outgrow that


@dataclass(frozen=True)
class Merge:
    """Changes (key columns, ``values``, is_delete, seq) to merge into a keyed table."""
    log: DataFrame
    keys: list[str]
    values: list[str]


class VersionedStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ---- commit log ----------------------------------------------------------
    def _commits(self) -> list:
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).parquet(f"{self.root}/commits").collect()
        except Exception as e:  # no commit yet
            if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                return []
            raise

    def committed(self, source_id: str) -> int | None:
        hits = [c.version for c in self._commits() if c.source_id == source_id]
        return max(hits) if hits else None

    def version_of(self, name: str) -> int | None:
        vs = [c.version for c in self._commits() if name in c.tables]
        return max(vs) if vs else None

    def _parts_of(self, name: str) -> tuple[dict[int, int], int, str] | None:
        """A keyed table's parts with the version that each was last written in,
        their number and the schema."""
        latest, parts, schema = {}, 0, None
        for c in sorted(self._commits(), key=lambda c: c.version):
            entry = (c.merged or {}).get(name)
            if entry:
                entry = json.loads(entry)
                if entry["parts"] != parts:
                    latest, parts = {}, entry["parts"]
                latest |= dict.fromkeys(entry["written"], c.version)
                schema = entry["schema"]
        return (latest, parts, schema) if schema else None

    def _read_parts(self, name: str, only: list[int] | None = None) -> DataFrame | None:
        """The keyed table, or some of its parts, in one scan pruned to the current files."""
        found = self._parts_of(name)
        if not found:
            return None
        latest, _, schema = found
        current = {}
        for part, version in latest.items():
            if only is None or part in only:
                current.setdefault(version, []).append(part)
        schema = T.StructType.fromJson(json.loads(schema))
        if not current:
            return self.spark.createDataFrame([], schema)
        folder = f"{self.root}/{name}"
        rows = (self.spark.read.schema(T.StructType(schema.fields + [T.StructField("v", T.LongType()), T.StructField("part", T.IntegerType())]))
                .option("basePath", folder).parquet(*[f"{folder}/v={v}" for v in sorted(current)]))
        is_current = F.lit(False)
        for version, parts in current.items():
            is_current |= (F.col("v") == version) & F.col("part").isin(parts)
        return rows.where(is_current).select(schema.fieldNames())

    def segments_of(self, topic: str) -> list[int]:
        return sorted(c.version for c in self._commits() if topic in c.topics)

    # ---- readers -------------------------------------------------------------
    def read_table(self, name: str) -> DataFrame | None:
        v = self.version_of(name)
        return self._read_parts(name) if v is None else self.spark.read.parquet(f"{self.root}/{name}/v={v}")

    def read_topic(self, topic: str) -> DataFrame | None:
        segs = self.segments_of(topic)
        if not segs:
            return None
        return self.spark.read.parquet(*[f"{self.root}/{topic}/v={v}" for v in segs])

    # ---- writer --------------------------------------------------------------
    def publish(self, tables: dict[str, DataFrame] | None = None,
                topics: dict[str, DataFrame] | None = None, source_id: str | None = None,
                merges: dict[str, Merge] | None = None, folders: dict[str, str] | None = None) -> int:
        """Write the tables (snapshots), topic segments and the touched parts of
        keyed tables, then commit them as one version. Returns that version.
        ``folders`` names the column by whose values a table is split into folders."""
        if source_id is not None:
            done = self.committed(source_id)
            if done is not None:
                return done
        tables, topics = tables or {}, topics or {}
        commits = self._commits()
        version = (max(c.version for c in commits) if commits else 0) + 1
        for name, df in tables.items():
            if name in (folders or {}):
                self._write_folders(df, folders[name], f"{self.root}/{name}/v={version}")
            else:
                df.write.mode("overwrite").parquet(f"{self.root}/{name}/v={version}")
        for name, df in topics.items():
            df.write.mode("overwrite").parquet(f"{self.root}/{name}/v={version}")
        merged = {name: self._merge(name, merge, version) for name, merge in (merges or {}).items()}
        row = (version, list(tables), list(topics), source_id,
               _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None), merged)
        (self.spark.createDataFrame([row], _COMMIT_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{self.root}/commits"))
        return version

    def _write_folders(self, df: DataFrame, by: str, path: str) -> None:
        part = F.pmod(F.xxhash64(*df.columns[:1]), F.lit(FOLDER_FILES))
        rows = df.repartition(by, part)
        conf, writers = self.spark.conf, "spark.sql.maxConcurrentOutputFileWriters"
        before = conf.get(writers)
        conf.set(writers, OPEN_FILES)       # a task has rows of few folders, so it needn't sort them first
        try:
            rows.write.mode("overwrite").partitionBy(by).parquet(path)
        finally:
            conf.set(writers, before)

    def _merge(self, name: str, merge: Merge, version: int) -> str:
        """Write the parts that a merge touches; returns their entry for the commit."""
        found = self._parts_of(name)
        size = (self._read_parts(name) if found else merge.log).count()
        wanted = max(-(-size // PART_ROWS), 1)
        parts = found[1] if found and wanted <= REGROWN * found[1] else wanted
        part = F.pmod(F.xxhash64(*merge.keys), F.lit(parts)).cast("int")
        if found and parts == found[1]:
            written = [r.part for r in merge.log.select(part.alias("part")).distinct().collect()]
            current = self._read_parts(name, written)
        else:
            written, current = list(range(parts)), self._read_parts(name)
        rows = merge_upserts(current, merge.log, merge.keys, merge.values)
        (rows.withColumn("part", part).repartition("part").write.mode("overwrite").partitionBy("part")
         .parquet(f"{self.root}/{name}/v={version}"))
        return json.dumps({"parts": parts, "written": written, "schema": rows.schema.json()})


def merge_upserts(current: DataFrame | None, log: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Merge a changelog into a keyed table: per key the winning change (a
    delete wins on equal seq) removes, replaces or inserts the row; keys
    absent from the log keep their row. Merging the same log again gives the
    same table."""
    latest = latest_by_key(log, keys, values, keep_deleted=True)
    upserts = latest.where(~F.col("is_delete")).select(*keys, *values)
    if current is None:
        return upserts
    kept = current.select(*keys, *values).join(latest.select(*keys), keys, "left_anti")
    return kept.unionByName(upserts)


def new_log_rows(existing: DataFrame | None, rows: DataFrame, identity: list[str]) -> DataFrame:
    """Rows of a changelog not yet published, by identity columns, so that a
    rerun appends nothing."""
    if existing is None:
        return rows
    return rows.join(existing.select(*identity), identity, "left_anti")
