"""CSV click files as a typed table, and SQL over it.

``click_lines`` holds the raw lines of the files (file_name, line_no, line);
for files on disk ``clickweave.sources.csv_clicks.read_click_csv`` produces the
same parsed frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave.sources.csv_clicks import parse_click_lines, quarantined, valid_clicks
from clickweave.sources.tables import click_lines

CSV_CLICKS_VIEW = "csv_clicks"


def parsed_click_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_click_lines(click_lines(spark, data_dir))


def csv_click_table_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed (user_name, url, ts) rows of every valid CSV line, repeats included.

    ``clickweave.sinks.files.copy_click_csv`` appends these rows to a CSV folder
    and writes the quarantined lines beside them.
    """
    return valid_clicks(parsed_click_lines(spark, data_dir))


def csv_click_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines the CSV table sets aside, with file, line number, raw line and reason."""
    return quarantined(parsed_click_lines(spark, data_dir))


def csv_click_view_filter(spark: SparkSession, data_dir: str, name: str = "Ostravel") -> DataFrame:
    """Register the CSV click table, a view of its user names, and filter that view in SQL."""
    csv_click_table_copy(spark, data_dir).createOrReplaceTempView(CSV_CLICKS_VIEW)
    spark.sql(f"SELECT user_name FROM {CSV_CLICKS_VIEW}").createOrReplaceTempView("csv_click_users")
    return spark.sql("SELECT user_name FROM csv_click_users WHERE user_name = :name",
                     args={"name": name})
