"""Idempotent per-batch outputs for ``foreachBatch`` sinks.

A micro-batch writes its output to ``{root}/batch=<id>``, replacing that folder. When a
batch is replayed after a failure it rewrites the same folder, so the output is the same
as if it had run once. Readers take committed folders only (those with ``_SUCCESS``).
"""

from __future__ import annotations

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

from paylens.sources import files

_PREFIX = "batch="


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{_PREFIX}{batch_id:012d}"


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write ``df`` as the output of micro-batch ``batch_id`` (replacing a partial earlier try)."""
    df.write.format(fmt).mode("overwrite").save(batch_folder(root, batch_id))


def committed_batches(root: str) -> list[int]:
    """Ids of the batches whose output was committed, ascending."""
    fs, base = files.filesystem(root)
    info = fs.get_file_info(base)
    if info.type != pafs.FileType.Directory:
        return []
    ids = []
    for entry in fs.get_file_info(pafs.FileSelector(base)):
        if entry.type == pafs.FileType.Directory and entry.base_name.startswith(_PREFIX):
            done = fs.get_file_info(f"{entry.path}/_SUCCESS")
            if done.type == pafs.FileType.File:
                ids.append(int(entry.base_name[len(_PREFIX):]))
    return sorted(ids)


def latest_batch(root: str, before: int | None = None) -> int | None:
    ids = [i for i in committed_batches(root) if before is None or i < before]
    return ids[-1] if ids else None


def read_latest(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """The latest committed snapshot (optionally older than ``before``), or an empty frame."""
    last = latest_batch(root, before)
    if last is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_folder(root, last))


def read_all(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """The union of every committed batch output, optionally of those older than ``before``
    (for append-style per-batch sinks)."""
    ids = [i for i in committed_batches(root) if before is None or i < before]
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[batch_folder(root, i) for i in ids])
