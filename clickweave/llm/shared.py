"""Helpers that several text operators use: intermediate tables and tokenizer files."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from clickweave.session import checkpoint_root


def shared_folder(spark: SparkSession) -> str:
    """The folder of ``spark.checkpoint.dir``, which every machine of the cluster reaches.

    A local session that names none gets a temporary folder, since driver and tasks share a disk.
    """
    root = checkpoint_root(spark)
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master:
        return tempfile.mkdtemp(prefix="clickweave-")
    raise RuntimeError("set spark.checkpoint.dir to a folder that the whole cluster shares")


def shared_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    The result no longer depends on the work that made it, so a lost executor costs a read, not
    a recomputation.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
