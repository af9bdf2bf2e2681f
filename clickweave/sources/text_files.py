"""Text files as lines with their file and 1-based line number.

``spark.read.text`` gives lines but not their position.  Each input split is
read front to back into one partition, so a line's rank inside its split
follows from ``monotonically_increasing_id``; the number of lines in the earlier
splits of the same file (a summary with one row per split) gives the offset.
Files of any size stay spread over tasks.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Lines of the UTF-8 text files under ``path``: file_name, line_no, value.

    ``file_name`` is the file's path relative to ``root`` (default ``path``).
    Lines keep every character; only the line break is removed.
    """
    root_uri = _as_uri(root or path)
    raw = (spark.read.option("recursiveFileLookup", "true").text(path)
           .select(F.col("value"),
                   F.col("_metadata.file_path").alias("__path"),
                   F.col("_metadata.file_block_start").alias("__block"),
                   F.monotonically_increasing_id().alias("__id")))
    splits = raw.groupBy("__path", "__block").agg(F.min("__id").alias("__first"),
                                                  F.count(F.lit(1)).alias("__n"))
    earlier = (Window.partitionBy("__path").orderBy("__block")
               .rowsBetween(Window.unboundedPreceding, -1))
    splits = splits.withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
    lines = raw.join(splits.select("__path", "__block", "__first", "__before"),
                     ["__path", "__block"])
    return lines.select(
        _relative(F.col("__path"), root_uri).alias("file_name"),
        (F.col("__before") + F.col("__id") - F.col("__first") + 1).alias("line_no"),
        F.col("value"))


def read_text_lines_stream(spark: SparkSession, path: str, root: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming form: each new file in the watched folder becomes its numbered lines.

    New files are read whole (``wholetext``) and split at line breaks, so one
    file must fit in a task; files arrive in the order of their names.
    """
    root_uri = _as_uri(root or path)
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.text(path, wholetext=True).select(F.col("value").alias("__text"),
                                     F.col("_metadata.file_path").alias("__path"))
    return files.select(
        _relative(F.col("__path"), root_uri).alias("file_name"),
        F.posexplode(split_lines(F.col("__text"))).alias("__pos", "value"),
    ).select("file_name", (F.col("__pos") + 1).cast("bigint").alias("line_no"), "value")


def split_lines(text) -> F.Column:
    """A file's text as lines: split at LF (dropping a CR before it); a final break ends
    the last line rather than starting an empty one."""
    body = F.regexp_replace(text, "\r?\n$", "")
    return F.when(text == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(body, "\r?\n", -1))


def write_text_files(lines: DataFrame, out_dir: str) -> None:
    """Write (file_name, line_no, value) rows back as text files below ``out_dir``.

    Test and export helper: files are written through Spark, one folder per
    file_name, with lines in line_no order.
    """
    (lines.repartition("file_name").sortWithinPartitions("file_name", "line_no")
     .select("file_name", "value").write.mode("overwrite").partitionBy("file_name")
     .text(out_dir))


def _as_uri(path: str) -> str:
    if "://" in path or path.startswith("file:"):
        return path.rstrip("/") + "/"
    return "file://" + path.rstrip("/") + "/"


def _relative(path_col, root_uri: str):
    # Spark gives paths as encoded URIs; a "+" in them is a plus sign.
    path_col = F.url_decode(F.replace(path_col, F.lit("+"), F.lit("%2B")))
    root_uri = unquote(root_uri)
    plain = root_uri.replace("file://", "file:")
    rel = F.when(path_col.startswith(root_uri), F.substring(path_col, len(root_uri) + 1, 1 << 30))
    rel = rel.when(path_col.startswith(plain), F.substring(path_col, len(plain) + 1, 1 << 30))
    return rel.otherwise(path_col)
