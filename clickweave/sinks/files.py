"""File outputs: headerless CSV click folders and hour-bucketed text exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickweave.sources.csv_clicks import (quarantined, read_click_csv, read_click_csv_stream,
                                           valid_clicks)

# The CSV writer trims leading spaces unless told not to; URLs start with one.
CSV_WRITE_OPTIONS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                     "header": "false", "escape": '"'}


def append_csv(rows: DataFrame, out_dir: str) -> None:
    """Append rows to a folder of headerless CSV parts, keeping every space."""
    rows.write.mode("append").options(**CSV_WRITE_OPTIONS).csv(out_dir)


def copy_click_csv(spark: SparkSession, src: str, out_dir: str, quarantine_dir: str) -> None:
    """Parse CSV click files, append valid rows as CSV and the rejected lines as Parquet."""
    parsed = read_click_csv(spark, src)
    append_csv(valid_clicks(parsed), out_dir)
    quarantined(parsed).write.mode("append").parquet(quarantine_dir)


def copy_click_csv_stream(spark: SparkSession, src: str, out_dir: str, quarantine_dir: str,
                          checkpoint_dir: str, max_files_per_trigger: int | None = None
                          ) -> list[StreamingQuery]:
    """Streaming form over a watched folder; the file sinks commit once per micro-batch,
    so a restart from the checkpoints neither repeats nor skips rows."""
    parsed = read_click_csv_stream(spark, src, max_files_per_trigger)
    rows = (valid_clicks(parsed).writeStream.format("csv").options(**CSV_WRITE_OPTIONS)
            .option("path", out_dir).option("checkpointLocation", f"{checkpoint_dir}/rows")
            .outputMode("append").start())
    bad = (quarantined(parsed).writeStream.format("parquet").option("path", quarantine_dir)
           .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
           .outputMode("append").start())
    return [rows, bad]


def write_bucketed_text(lines: DataFrame, out_dir: str, max_records_per_file: int | None = None
                        ) -> None:
    """Write (bucket, line) rows as UTF-8 text, one folder per bucket (``bucket=<value>``)."""
    writer = lines.select("bucket", "line").write.mode("append").partitionBy("bucket")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.text(out_dir)


def read_bucketed_text(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read a bucketed text export back as (bucket, line)."""
    return (spark.read.option("basePath", out_dir).text(out_dir)
            .withColumnRenamed("value", "line").selectExpr("CAST(bucket AS STRING) AS bucket", "line"))
