"""File-system access from executors through ``pyarrow.fs`` (local, HDFS, object stores)."""

from __future__ import annotations

import hashlib
import os

import pyarrow.fs as pafs


# Hadoop scheme names that pyarrow knows under another name.
_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    """(file system, path) for a URI or a local path (``s3a://`` is read as ``s3://``)."""
    scheme = uri.split("://", 1)[0] if "://" in uri else ""
    if scheme in _SCHEMES:
        uri = f"{_SCHEMES[scheme]}://{uri.split('://', 1)[1]}"
    if "://" not in uri and not uri.startswith("file:"):
        return pafs.LocalFileSystem(), os.path.abspath(uri)
    if uri.startswith("file:") and not uri.startswith("file://"):
        return pafs.LocalFileSystem(), uri[len("file:"):]
    fs, path = pafs.FileSystem.from_uri(uri)
    return fs, path.rstrip("/")


def sha256_if_exists(fs: pafs.FileSystem, path: str) -> str | None:
    """The digest of a file's content, read in chunks; None if there is no such file."""
    if fs.get_file_info(path).type != pafs.FileType.File:
        return None
    digest = hashlib.sha256()
    with fs.open_input_stream(path, compression=None) as f:
        while chunk := f.read(1 << 20):
            digest.update(chunk)
    return digest.hexdigest()


def write_bytes(fs: pafs.FileSystem, path: str, data: bytes) -> None:
    with fs.open_output_stream(path) as f:
        f.write(data)
