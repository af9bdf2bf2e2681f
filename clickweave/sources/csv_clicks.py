"""Headerless CSV click files: ``user_name, url, ts`` per line.

The declared schema is ``user_name STRING, url STRING, ts BIGINT``.  Strings
keep their spaces (the files put a space after each comma, so a URL usually
starts with one); the number is trimmed of spaces before it is parsed.  A line
is valid when it has exactly three fields and the third is an optional minus
sign and digits within the signed 64-bit range.  Every other line (empty lines,
header lines, wrong field counts, bad numbers) is set aside with its file,
line number and a reason instead of becoming a row of nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.csv import field, has_fields
from clickweave.sources.text_files import read_text_lines, read_text_lines_stream

CLICK_CSV_SCHEMA = "user_name STRING, url STRING, ts BIGINT"


def parse_click_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add user_name, url, ts and ``reason`` (null for a valid line) to each line."""
    line = F.col(line_col)
    three = has_fields(line, 3)
    number = F.trim(field(line, 3, 3))
    digits = number.rlike(r"\A-?[0-9]+\z")
    ts = F.when(three & digits, number.try_cast("bigint"))
    reason = (F.when(line == F.lit(""), F.lit("empty line"))
              .when(~three, F.lit("not three fields"))
              .when(~digits, F.lit("ts is not an integer"))
              .when(ts.isNull(), F.lit("ts out of range")))
    return lines.select(
        "*",
        F.when(three, field(line, 3, 1)).alias("user_name"),
        F.when(three, field(line, 3, 2)).alias("url"),
        ts.alias("ts"),
        reason.alias("reason"))


def valid_clicks(parsed: DataFrame) -> DataFrame:
    """The typed rows of the valid lines."""
    return parsed.where(F.col("reason").isNull()).select("user_name", "url", "ts")


def quarantined(parsed: DataFrame) -> DataFrame:
    """Invalid lines with file_name, line_no, the raw line and the reason."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason")


def read_click_csv(spark: SparkSession, path: str) -> DataFrame:
    """Parse the CSV click files under ``path`` (file_name, line_no, line, fields, reason)."""
    lines = read_text_lines(spark, path).withColumnRenamed("value", "line")
    return parse_click_lines(lines)


def read_click_csv_stream(spark: SparkSession, path: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming form over a watched folder of CSV click files."""
    lines = read_text_lines_stream(spark, path, max_files_per_trigger=max_files_per_trigger)
    return parse_click_lines(lines.withColumnRenamed("value", "line"))


def read_written_clicks(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV parts written by ``clickweave.sinks.files.append_csv`` with the same schema.

    Strings are never null in the click table, so no field text stands for null
    and an empty field reads back as an empty string.
    """
    return (spark.read.schema(CLICK_CSV_SCHEMA)
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("escape", '"')
            .option("nullValue", "\u0000")
            .option("emptyValue", "")
            .csv(path))
