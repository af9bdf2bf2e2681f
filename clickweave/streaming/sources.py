"""Stream readers: Parquet folders (replayed tables), text folders, the click schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.session import ensure_utc

CLICK_SCHEMA = "arrival_seq bigint, click_id bigint, user_name string, url string, ts_ms bigint"


def read_parquet_stream(spark: SparkSession, path: str, schema: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of a folder as a stream, oldest first.

    A table staged as files in arrival order replays as a stream in that order;
    ``max_files_per_trigger`` sets how many files each micro-batch takes.
    """
    ensure_utc(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def event_time_clicks(clicks: DataFrame, delay_ms: int) -> DataFrame:
    """Clicks with an ``event_time`` column from ts_ms and a watermark ``delay_ms`` behind it.

    Rows without a time carry no event time and are left out.  Downstream
    windows and timers use this watermark as event-time progress.
    """
    return (clicks.where(F.col("ts_ms").isNotNull())
            .withColumn("event_time", F.timestamp_millis("ts_ms"))
            .withWatermark("event_time", f"{delay_ms} milliseconds"))
