"""Several outputs from one pass over the input, each with its own folder and columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def _only_own_columns(tagged: DataFrame, outputs: dict[str, list[str]]) -> DataFrame:
    """Rows of the named outputs, with nulls in the columns that an output doesn't have."""
    columns = list(dict.fromkeys(c for own in outputs.values() for c in own))
    return tagged.where(F.col("tag").isin(list(outputs))).select("tag", *(
        F.when(F.col("tag").isin([t for t, own in outputs.items() if c in own]), F.col(c)).alias(c)
        for c in columns))


def write_outputs(tagged: DataFrame, folder: str, outputs: dict[str, list[str]]) -> None:
    """Append the rows of each ``tag`` to its own folder of Parquet files.

    ``outputs`` names the columns of each tag; rows of other tags are left out.  All are written
    by one job, so the input is read once.
    """
    (_only_own_columns(tagged, outputs).write.mode("append").partitionBy("tag").parquet(folder))


def write_outputs_stream(tagged: DataFrame, folder: str, outputs: dict[str, list[str]],
                         checkpoint_dir: str) -> StreamingQuery:
    """Streaming form: one query for all outputs, which a restart neither repeats nor skips."""
    return (_only_own_columns(tagged, outputs).writeStream.partitionBy("tag").format("parquet")
            .option("path", folder).option("checkpointLocation", checkpoint_dir)
            .outputMode("append").start())


def read_output(spark: SparkSession, folder: str, tag: str, columns: list[str]) -> DataFrame:
    """One output with its columns; only its own folder is read."""
    return spark.read.parquet(folder).where(F.col("tag") == tag).select(*columns)
