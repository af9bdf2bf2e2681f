"""Writing records to a message-broker topic (needs the broker connector on the classpath)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def write_topic_stream(records: DataFrame, bootstrap_servers: str, topic: str,
                       checkpoint_dir: str, options: dict | None = None) -> StreamingQuery:
    """Write ``value`` (and ``key`` when present) to ``topic``; at-least-once after restarts."""
    cols = [F.col("value").cast("binary").alias("value")]
    if "key" in records.columns:
        cols.insert(0, F.col("key").cast("binary").alias("key"))
    writer = (records.select(*cols).writeStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
              .option("checkpointLocation", checkpoint_dir))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    return writer.start()
