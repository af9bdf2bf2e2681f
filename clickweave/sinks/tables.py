"""Keyed result tables kept up to date from a stream of changed rows.

A table holds one current row per key, spread over buckets by a hash of the key.  An update never
touches files that readers may use:

    rows/<id>/__bucket=<n>/     the rows of the buckets that one update changed
    versions/version=<n>/       one small text file: where each bucket's current rows lie

An update writes the changed buckets anew, then publishes a version that points to them and, for all
other buckets, to the files of earlier updates.  A version is one file, which appears whole or not at
all.  So a job that stops between the two steps leaves the table as it was, and its repetition
changes each key once.  A table has one writer at a time and any number of readers.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

# Versions of one job's updates that stay for readers who have begun to read them.
KEPT_VERSIONS = 20


class KeyedTable:
    """A table of ``folder`` with one row per ``key``; a null key is a key like any other."""

    def __init__(self, spark: SparkSession, folder: str, key: str, buckets: int = 64) -> None:
        self.spark, self.folder, self.key, self.buckets = spark, folder.rstrip("/"), key, buckets
        # What this object has written and may remove: versions, with the rows they name, and rows.
        self._versions: list[tuple[int, set[str]]] = []
        self._written: set[str] = set()

    def _latest(self) -> tuple[int, dict]:
        try:
            versions = self.spark.read.schema("value string, version long").text(f"{self.folder}/versions")
            newest = versions.orderBy(F.desc("version")).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            newest = None
        return (newest["version"], json.loads(newest["value"])) if newest else (0, {"buckets": {}})

    def _rows(self, state: dict, buckets: list[str]) -> DataFrame:
        """Current rows of some buckets, as far as they have any."""
        schema = T.StructType.fromJson(state["schema"])
        paths = [f"{self.folder}/rows/{state['buckets'][b]}/__bucket={b}"
                 for b in buckets if b in state["buckets"]]
        return (self.spark.read.schema(schema).parquet(*paths) if paths
                else self.spark.createDataFrame([], schema))

    def read(self) -> DataFrame:
        """All current rows.  Later updates don't change what this frame reads."""
        version, state = self._latest()
        if not version:
            raise FileNotFoundError(f"no keyed table in {self.folder}")
        return self._rows(state, list(state["buckets"]))

    def upsert(self, changed: DataFrame) -> None:
        """Put each row of ``changed`` in the place of the row with its key, if there is one.

        ``changed`` has one row per key.  The same update may run twice.
        """
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        version, state = self._latest()
        # At most one row per bucket.
        touched = [str(b) for b, in changed.select(bucket).distinct().collect()]
        if version:
            kept = self._rows(state, touched)
            kept = kept.join(changed.select(F.col(self.key).alias("__key")),
                             F.col(self.key).eqNullSafe(F.col("__key")), "left_anti")
            changed = kept.unionByName(changed.select(kept.columns))
        rows = uuid.uuid4().hex
        (changed.withColumn("__bucket", bucket).hint("rebalance", "__bucket")
         .write.partitionBy("__bucket").parquet(f"{self.folder}/rows/{rows}"))
        state = {"schema": state.get("schema") or changed.schema.jsonValue(),
                 "buckets": state["buckets"] | dict.fromkeys(touched, rows)}
        self._publish(version + 1, state)
        self._versions.append((version + 1, set(state["buckets"].values())))
        self._written.add(rows)
        self._remove_outdated()

    def _publish(self, version: int, state: dict) -> None:
        line = self.spark.createDataFrame([(json.dumps(state),)], "value string").coalesce(1)
        line.write.text(f"{self.folder}/versions/version={version}")

    def _remove_outdated(self) -> None:
        """Remove this object's own versions beyond the kept ones, and own rows that no other names."""
        outdated, self._versions = self._versions[:-KEPT_VERSIONS], self._versions[-KEPT_VERSIONS:]
        named = set().union(*(rows for _, rows in self._versions))
        for part in [f"versions/version={version}" for version, _ in outdated] + [
                f"rows/{rows}" for rows in self._written - named]:
            self._remove(part)
        self._written &= named

    def _remove(self, part: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{part}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def upsert_by_key(spark: SparkSession, changed: DataFrame, table_dir: str, key: str,
                  buckets: int = 64) -> None:
    """Replace the rows of ``changed``'s keys in the table (nulls are one key)."""
    KeyedTable(spark, table_dir, key, buckets).upsert(changed)


def upsert_stream(changed: DataFrame, table_dir: str, key: str, checkpoint_dir: str,
                  buckets: int = 64) -> StreamingQuery:
    """Streaming form: an update-mode aggregation's changed rows upserted per micro-batch.

    A micro-batch that is repeated after a restart holds the same totals, so nothing counts twice.
    """
    table = KeyedTable(changed.sparkSession, table_dir, key, buckets)

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        # The batch is read twice: for the buckets it touches and for its rows.
        batch = batch.persist()
        try:
            table.upsert(batch)
        finally:
            batch.unpersist()

    return (changed.writeStream.outputMode("update").foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint_dir).start())


def read_keyed_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current row of each key."""
    return KeyedTable(spark, table_dir, "").read()
