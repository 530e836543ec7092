"""Helpers for small control files and directory listings on any file system Spark is configured for."""

import json
from contextlib import closing
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for a location."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Make a path absolute. The catalog would resolve a relative path against its own directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return (
        hadoop_path if hadoop_path.isAbsolute() else fs.makeQualified(hadoop_path)
    ).toString()


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Check whether a path is on a file system mounted by the operating system, such as NFS."""
    return get_fs_and_path(spark, path)[0].getUri().getScheme() == "file"


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories that match a glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the files and subdirectories in a directory."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def read_first_bytes(spark: SparkSession, path: str, size: int) -> bytes:
    """Read the first `size` bytes of a file, decompressing it as Spark's readers would."""
    codec_streams = getattr(
        spark._jvm, "org.apache.spark.sql.execution.datasources.CodecStreams"
    )
    with closing(
        codec_streams.createInputStream(
            spark._jsc.hadoopConfiguration(), get_fs_and_path(spark, path)[1]
        )
    ) as stream:
        return bytes(stream.readNBytes(size))


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document, overwriting any existing file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(json.dumps(document, indent=2).encode())


def create_json(spark: SparkSession, path: str, document: Any) -> None:
    """Atomically create a JSON document. Raise FileExistsError if the path already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    temp_path = f"{path}.{uuid4().hex}.draft"
    write_json(spark, temp_path, document)
    if fs.exists(hadoop_path) or not fs.rename(
        get_fs_and_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(path)
