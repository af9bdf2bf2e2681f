"""Token-id files: length-delimited binary records with a separate offset index.

Each record is

    length   8 bytes, little-endian, bytes of data
    check    4 bytes, masked CRC-32 of the length field
    data     token ids, little-endian, 2 or 4 bytes each
    check    4 bytes, masked CRC-32 of the data

The mask rotates the checksum and adds a constant, so that the checksum of data which itself holds
checksums stays sound.  The index is a table with one row per record, so a training job reads
records in any order by offset.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.llm.encoder import WordEncoder, text_groups

MASK = 0xA282EAD8
# Bytes of a record before and after its data.
HEAD, TAIL = 12, 4
# Characters of text that go to one file, about.
FILE_CHARS = 128_000_000
GROUP_CHARS = 1_000_000
# Bytes read at once.  Their ids exist several times over on the way to Spark, in both processes.
READ_BYTES = 4_000_000

INDEX = ("doc_id long, file string, shard long, offset long, n_bytes long, n_tokens long, "
         "before long, id_bytes int")


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    """One record around ``data``."""
    length = struct.pack("<Q", len(data))
    return b"".join((length, struct.pack("<I", masked_crc(length)), data,
                     struct.pack("<I", masked_crc(data))))


def unframe(record: bytes | memoryview) -> bytes:
    """The data of one record; raises ValueError where a checksum or length is wrong."""
    length, check = struct.unpack_from("<QI", record)
    if masked_crc(bytes(record[:8])) != check or len(record) != HEAD + length + TAIL:
        raise ValueError("damaged record length")
    data = bytes(record[HEAD:HEAD + length])
    if masked_crc(data) != struct.unpack_from("<I", record, HEAD + length)[0]:
        raise ValueError("damaged record data")
    return data


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:")
                                  else f"file://{folder}")


def write_token_records(docs: DataFrame, tokenizer_json: str, end_id: int, folder: str,
                        file_chars: int = FILE_CHARS) -> DataFrame:
    """Encode (doc_id, text) rows, write their ids to ``folder`` and return the index table.

    Files follow each other in ascending doc_id order, as do the records in a file; rows that
    repeat an id are ordered by text, and a null id comes first.  Every text ends with ``end_id``;
    a null text counts as empty.  Other columns are ignored, and an empty table gives an empty
    index.  A repeated task writes a new file, and only files named in the index count.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    chars = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shared = spark.sparkContext.broadcast(tokenizer_json)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        encoder, out = WordEncoder(shared.value), None
        end = np.array([end_id], encoder.dtype).tobytes()
        width, offset, before = encoder.dtype.itemsize, 0, 0
        name = f"ids-{uuid.uuid4().hex}.rec"
        for batch in batches:
            out = out or store.open_output_stream(f"{root}/{name}")
            doc_ids, texts = batch.column("doc_id"), batch.column("text")
            # Only the texts at hand become Python strings.
            for start, stop in text_groups(pc.utf8_length(texts).to_pylist(), GROUP_CHARS):
                data = [ids + end for ids in encoder.encode(texts[start:stop].to_pylist())]
                out.write(b"".join(map(frame, data)))
                tokens = np.array([len(x) // width for x in data])
                sizes = tokens * width + HEAD + TAIL
                yield pa.RecordBatch.from_pydict({
                    "doc_id": doc_ids[start:stop].cast(pa.int64()), "file": [name] * len(data),
                    "shard": np.zeros(len(data), np.int64),
                    "offset": offset + np.cumsum(sizes) - sizes, "n_bytes": sizes,
                    "n_tokens": tokens, "before": before + np.cumsum(tokens) - tokens,
                    "id_bytes": np.full(len(data), width, np.int32)})
                offset, before = offset + int(sizes.sum()), before + int(tokens.sum())
        if out:
            out.close()

    store, root = _open(folder)
    store.create_dir(root, recursive=True)
    # Each file's task learns its words anew, so there are no more files than keep all cores busy.
    cores = spark.sparkContext.defaultParallelism
    shards = max(1, round(chars / file_chars), min(cores, round(chars / 1_000_000)))
    index = (docs.repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "text")
             .mapInArrow(write, INDEX).withColumn("shard", F.spark_partition_id().cast("long")))
    index.write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def token_starts(index: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids in all records before each one, to an index."""
    # One row per file, and a file holds millions of ids.
    sizes = index.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("shard", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("first"))
    return (index.join(F.broadcast(sizes), "shard")
            .withColumn("start", F.col("first") + F.col("before")).drop("first"))


def read_blocks(folder: str, index: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Read and check the records of index rows, about ``READ_BYTES`` at once; adds ``ids``."""
    store, root = _open(folder)
    for batch in index:
        for name, rows in batch.groupby("file", sort=False):
            rows = rows.sort_values("offset")
            with store.open_input_file(f"{root}/{name}") as source:
                for a, b in text_groups(rows["n_bytes"].tolist(), READ_BYTES):
                    part = rows.iloc[a:b]
                    first = int(part["offset"].iloc[0])
                    last = int(part["offset"].iloc[-1] + part["n_bytes"].iloc[-1])
                    # Records that lie together are read at once.
                    near = last - first <= 2 * int(part["n_bytes"].sum())
                    block = memoryview(source.read_at(last - first, first)) if near else None
                    ids = []
                    for offset, size, width in zip(part["offset"], part["n_bytes"],
                                                   part["id_bytes"]):
                        record = (block[offset - first:offset - first + size] if near
                                  else source.read_at(size, offset))
                        data = np.frombuffer(unframe(record), f"<u{width}")
                        ids.append(data.astype("<u4").tobytes())
                    yield part.assign(ids=ids)


def read_token_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records an index names and check them; adds ``ids``, little-endian 32-bit ids."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in index.schema)
    return index.mapInPandas(partial(read_blocks, folder), f"{schema}, ids binary")


def token_record_report(docs: DataFrame, tokenizer_json: str, end_id: int,
                        folder: str) -> DataFrame:
    """Write token-id files and read them back: doc_id, start, n_tokens and CRC-32 of each record."""
    index = token_starts(write_token_records(docs, tokenizer_json, end_id, folder))
    rows = read_token_records(index, folder)
    return rows.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                       F.crc32("ids").alias("ids_crc32"), "file", "offset")
