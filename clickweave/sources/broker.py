"""Message-broker records: topic, partition, offset, timestamp, key, value.

Records have the columns Spark's broker source delivers (``timestampType`` is
called ``timestamp_type``).  Values are bytes: string topics are decoded as
UTF-8, replacing ill-formed bytes, and web-click topics carry a two-field CSV
payload ``user_name,url`` whose event time is the record timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.csv import field, has_fields
from clickweave.functions.utf8 import decode_utf8, is_valid_utf8

BROKER_COLUMNS = ["topic", "partition", "offset", "timestamp", "timestamp_type", "key", "value"]
WEB_CLICKS = "web-clicks"
APP_NOTES = "app-notes"


def read_broker_stream(spark: SparkSession, bootstrap_servers: str, topics: str,
                       starting_offsets: str = "latest", group_id: str | None = None,
                       options: dict | None = None) -> DataFrame:
    """Subscribe to topics as a stream with the broker record schema.

    Progress is kept in the query's checkpoint, so a restart resumes where it
    stopped; ``starting_offsets`` applies to the first start only.  Needs the
    broker connector package on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topics)
              .option("startingOffsets", starting_offsets))
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().withColumnRenamed("timestampType", "timestamp_type").select(*BROKER_COLUMNS)


def topic_strings(records: DataFrame, topic: str) -> DataFrame:
    """partition, offset and the value decoded from UTF-8 for one topic's records."""
    return (records.where(F.col("topic") == F.lit(topic))
            .select("partition", "offset", decode_utf8("value").alias("value")))


def parse_web_clicks(records: DataFrame, topic: str = WEB_CLICKS) -> DataFrame:
    """A topic's records with user_name, url, ts_ms and ``reason`` (null when valid).

    Valid: non-null value, well-formed UTF-8, exactly two CSV fields.
    """
    rec = records.where(F.col("topic") == F.lit(topic))
    text = F.col("value").cast("string")
    utf8_ok = is_valid_utf8("value")
    two = has_fields(text, 2)
    reason = (F.when(F.col("value").isNull(), F.lit("null value"))
              .when(~utf8_ok, F.lit("invalid utf-8"))
              .when(~two, F.lit("not two csv fields")))
    ok = F.col("value").isNotNull() & utf8_ok & two
    return rec.select(
        "*",
        F.when(ok, field(text, 2, 1)).alias("user_name"),
        F.when(ok, field(text, 2, 2)).alias("url"),
        F.unix_millis("timestamp").alias("ts_ms"),
        reason.alias("reason"))


def valid_web_clicks(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull())


def quarantined_records(parsed: DataFrame) -> DataFrame:
    """Invalid non-null records with partition, offset and the reason."""
    return parsed.where(F.col("reason").isNotNull() & F.col("value").isNotNull()).select(
        "topic", "partition", "offset", "reason", "value")
