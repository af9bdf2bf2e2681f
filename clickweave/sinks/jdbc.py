"""Appending rows to a database table through JDBC.

Connection settings come from the caller.  Appends have no key, upsert or
deduplication; a streaming append writes each micro-batch and is at-least-once
after a restart (a batch that failed mid-write is written again).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def append_table(rows: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Insert every row into ``table`` (append mode)."""
    rows.write.jdbc(url, table, mode="append", properties=properties or {})


def append_table_stream(rows: DataFrame, url: str, table: str, checkpoint_dir: str,
                        properties: dict | None = None) -> StreamingQuery:
    """Streaming form: each micro-batch is appended with ``append_table``."""
    props = dict(properties or {})

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        append_table(batch, url, table, props)

    return (rows.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint_dir).start())


def read_table(spark, url: str, table: str, properties: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties or {})
