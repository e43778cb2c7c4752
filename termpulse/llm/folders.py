"""Folders that tasks write their own files to."""

from __future__ import annotations

from urllib.parse import urlsplit

from pyarrow import fs as filesystems


def arrow_uri(folder: str) -> str:
    """The folder's address as pyarrow knows it, which has one name for S3 where Hadoop has three."""
    scheme, colon, rest = folder.partition(":")
    return f"s3:{rest}" if colon and scheme in ("s3a", "s3n") else folder


def file_system(folder: str) -> tuple[filesystems.FileSystem, str]:
    """The file system that has the folder, and its path there."""
    where = urlsplit(folder)
    if where.scheme in ("", "file"):
        return filesystems.LocalFileSystem(), where.path
    return filesystems.FileSystem.from_uri(arrow_uri(folder))
