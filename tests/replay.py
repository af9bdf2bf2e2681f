"""Replay a table as a stream: ordered files with increasing modification times."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq


def stage_parquet(table: pa.Table, folder: str, order_col: str, files: int,
                  start: int = 0, stop: int | None = None) -> None:
    """Write chunks ``start``..``stop`` of ``table`` (sorted by ``order_col``) as files.

    The file stream source takes files oldest first, so file i gets mtime base + i.
    """
    os.makedirs(folder, exist_ok=True)
    table = table.sort_by(order_col)
    bounds = np.linspace(0, table.num_rows, files + 1).astype(int)
    for i in range(start, files if stop is None else stop):
        path = os.path.join(folder, f"chunk-{i:05d}.parquet")
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def stage_text_files(lines: list[tuple[str, int, str]], folder: str) -> None:
    """Write (file_name, line_no, line) rows as real text files, mtimes in name order."""
    by_file: dict[str, list[tuple[int, str]]] = {}
    for name, no, line in lines:
        by_file.setdefault(name, []).append((no, line))
    for i, name in enumerate(sorted(by_file)):
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        rows = [line for _, line in sorted(by_file[name])]
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(rows) + "\n")
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def run_to_end(query) -> None:
    query.processAllAvailable()
    query.stop()
