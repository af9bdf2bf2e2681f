"""User logic plugged into jobs: per-task rich map."""

from __future__ import annotations

import logging

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from clickweave.operators.udfs import rich_map as rich_map_operator
from clickweave.sources.tables import click_log

log = logging.getLogger(__name__)

RICH_MAP_SCHEMA = "arrival_seq bigint, ts_ms bigint, task_index int"


def _event_time(batch: pd.DataFrame, task_index: int) -> pd.DataFrame:
    return pd.DataFrame({"arrival_seq": batch["arrival_seq"], "ts_ms": batch["ts_ms"],
                         "task_index": pd.Series([task_index] * len(batch), dtype="int32")})


def _setup(task_index: int) -> None:
    log.info("rich map: task %d opened", task_index)


def _teardown(task_index: int, _resource: object) -> None:
    log.info("rich map: task %d closed", task_index)


def rich_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click mapped to its event time by per-task logic that knows its task index."""
    clicks = click_log(spark, data_dir).select("arrival_seq", "ts_ms")
    return rich_map_operator(clicks, _event_time, RICH_MAP_SCHEMA, _setup, _teardown)
