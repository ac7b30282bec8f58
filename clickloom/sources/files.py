"""File utilities for any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    return _resolve_path(spark, path)[1].toString()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, excluding those that Spark treats as hidden."""
    fs, hadoop_path = _resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def content_hash(content: Any) -> str:
    """Return a short, deterministic, filename-safe hash of JSON-serializable ``content``."""
    return hashlib.sha256(json.dumps(content).encode()).hexdigest()[:16]


def staging_path(path: str) -> str:
    """Return a unique hidden sibling of ``path`` for staging output before renaming it into place."""
    parent, separator, _ = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}_staging-{uuid.uuid4().hex}"


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, raising FileExistsError if the target already exists."""
    fs, target = _resolve_path(spark, new_path)
    if fs.exists(target):
        raise FileExistsError(new_path)
    fs.mkdirs(target.getParent())
    if not fs.rename(_resolve_path(spark, path)[1], target):
        raise OSError(f"could not rename {path} to {new_path}")


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named temporary directory and delete it on exit. Nothing else is ever deleted."""
    path = f"{parent}/temporary-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically write a small JSON file, which must not already exist."""
    temp_path = staging_path(path)
    fs, hadoop_path = _resolve_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)
