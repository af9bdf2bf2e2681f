"""Text files by bucket that roll by size, age and idleness.

    lines/bucket=<value>/<id>.txt    UTF-8 lines
    log/<job>-<batch>                the files of one finished write, a path a line

Tasks write files and the job's end makes them count, by one log file that appears whole.  Files of
a write that stopped half-way are in no log.  A micro-batch that is repeated after a restart finds
its log and removes its own new files again, so no line is lost or repeated.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceStreamArrowWriter,
                                    WriterCommitMessage)
from pyspark.sql.streaming import StreamingQuery

MAX_BYTES = 1 << 30
MAX_AGE_S = 900
MAX_IDLE_S = 300
# A task with more open buckets closes the one that has been idle longest.
MAX_OPEN = 200


@dataclass
class Limits:
    """When a file is closed: at a size, an age, and after a time without new lines."""

    max_bytes: int = MAX_BYTES
    max_age_s: float = MAX_AGE_S
    max_idle_s: float = MAX_IDLE_S


@dataclass
class _OpenFile:
    stream: pa.NativeFile
    opened: float
    written: float
    size: int = 0


@dataclass
class RollingFiles:
    """Files of one task, at most one open for each bucket."""

    store: fs.FileSystem
    root: str
    limits: Limits
    clock: Callable[[], float] = time.monotonic
    names: list[str] = field(default_factory=list)
    open: dict[str, _OpenFile] = field(default_factory=dict)

    def _file(self, bucket: str) -> _OpenFile:
        if bucket not in self.open:
            if len(self.open) >= MAX_OPEN:
                self.close(min(self.open, key=lambda b: self.open[b].written))
            folder = f"lines/bucket={quote(bucket, safe=' -')}"
            self.store.create_dir(f"{self.root}/{folder}", recursive=True)
            self.names.append(f"{folder}/{uuid.uuid4().hex}.txt")
            now = self.clock()
            self.open[bucket] = _OpenFile(
                self.store.open_output_stream(f"{self.root}/{self.names[-1]}"), now, now)
        return self.open[bucket]

    def close(self, bucket: str) -> None:
        self.open.pop(bucket).stream.close()

    def close_due(self) -> None:
        """Close files that are too old or were idle for too long."""
        now = self.clock()
        for bucket, file in list(self.open.items()):
            if (now - file.opened >= self.limits.max_age_s
                    or now - file.written >= self.limits.max_idle_s):
                self.close(bucket)

    def write(self, bucket: str, lines: list[str]) -> None:
        data = [f"{line}\n".encode() for line in lines]
        ends, start = np.cumsum([len(line) for line in data]), 0
        while start < len(data):
            file = self._file(bucket)
            before = int(ends[start - 1]) if start else 0
            # The line that reaches the limit is the file's last one.
            stop = int(np.searchsorted(ends, before + self.limits.max_bytes - file.size)) + 1
            file.stream.write(b"".join(data[start:stop]))
            file.size += int(ends[min(stop, len(data)) - 1]) - before
            file.written, start = self.clock(), stop
            if file.size >= self.limits.max_bytes:
                self.close(bucket)


@dataclass
class _Written(WriterCommitMessage):
    names: list[str]


def _location(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:")
                                  else f"file://{folder}")


class _Writer(DataSourceArrowWriter, DataSourceStreamArrowWriter):
    """Writes (bucket, line) batches; ``job`` names the query whose batches are numbered."""

    def __init__(self, options: dict[str, str]) -> None:
        self.folder = options["path"]
        self.job = options.get("job") or uuid.uuid4().hex
        self.limits = Limits(int(options.get("maxBytes", MAX_BYTES)),
                             float(options.get("maxAgeSeconds", MAX_AGE_S)),
                             float(options.get("maxIdleSeconds", MAX_IDLE_S)))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        files = RollingFiles(*_location(self.folder), self.limits)
        for batch in iterator:
            files.close_due()
            buckets, lines = batch.column("bucket"), batch.column("line")
            for bucket in pc.unique(buckets).to_pylist():
                files.write(bucket, lines.filter(pc.equal(buckets, bucket)).to_pylist())
        for bucket in list(files.open):
            files.close(bucket)
        return _Written(files.names)

    def commit(self, messages: list[_Written | None], batchId: int = 0) -> None:
        store, root = _location(self.folder)
        log, names = f"{root}/log/{self.job}-{batchId}", [n for m in messages if m for n in m.names]
        if store.get_file_info(log).type != fs.FileType.NotFound:
            self._remove(names)
            return
        store.create_dir(f"{root}/log", recursive=True)
        draft = f"{root}/log/.{uuid.uuid4().hex}"
        with store.open_output_stream(draft) as out:
            out.write("".join(f"{name}\n" for name in names).encode())
        store.move(draft, log)

    def abort(self, messages: list[_Written | None], batchId: int = 0) -> None:
        self._remove([n for m in messages if m for n in m.names])

    def _remove(self, names: list[str]) -> None:
        """Remove files that this write has made."""
        store, root = _location(self.folder)
        for name in names:
            store.delete_file(f"{root}/{name}")


class RollingText(DataSource):
    """Sink format ``rolling_text`` for frames with string columns bucket and line, neither null."""

    @classmethod
    def name(cls) -> str:
        return "rolling_text"

    def writer(self, schema, overwrite: bool) -> _Writer:
        return _Writer(self.options)

    def streamWriter(self, schema, overwrite: bool) -> _Writer:
        return _Writer(self.options)


def _options(limits: Limits) -> dict[str, str]:
    return {"maxBytes": str(limits.max_bytes), "maxAgeSeconds": str(limits.max_age_s),
            "maxIdleSeconds": str(limits.max_idle_s)}


def write_rolling_text(lines: DataFrame, folder: str, limits: Limits = Limits()) -> None:
    """Append (bucket, line) rows to a folder of rolled text files."""
    lines.sparkSession.dataSource.register(RollingText)
    (lines.select("bucket", "line").write.format("rolling_text").options(**_options(limits))
     .mode("append").save(folder))


def export_text_stream(lines: DataFrame, folder: str, checkpoint_dir: str,
                       roll_interval: str = "15 minutes", limits: Limits = Limits()) -> StreamingQuery:
    """Stream (bucket, line) rows into rolled text files.

    A micro-batch closes its files, so they are never open for longer than ``roll_interval``.
    """
    lines.sparkSession.dataSource.register(RollingText)
    job = hashlib.sha256(checkpoint_dir.encode()).hexdigest()[:32]
    return (lines.select("bucket", "line").writeStream.format("rolling_text")
            .options(job=job, **_options(limits)).option("checkpointLocation", checkpoint_dir)
            .trigger(processingTime=roll_interval).outputMode("append").start(folder))


def read_rolling_text(spark: SparkSession, folder: str) -> DataFrame:
    """The (bucket, line) rows of all finished writes."""
    # One name for each file, and files hold up to a gibibyte.
    names = [f"{folder}/{name}" for name, in spark.read.text(f"{folder}/log").collect()]
    if not names:
        return spark.createDataFrame([], "bucket string, line string")
    # Encoded by the writer, and once more in the path that Spark reports.
    bucket = F.url_decode(F.url_decode(
        F.regexp_extract("_metadata.file_path", "/bucket=([^/]*)/[^/]*$", 1)))
    return spark.read.text(names).select(bucket.alias("bucket"), F.col("value").alias("line"))
