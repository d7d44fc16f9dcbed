"""Helpers for listings and small control files on any file system configured in Spark.

Datasets do not pass through this module; Spark jobs read and write them.
"""

import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def is_missing_or_empty(spark: SparkSession, path: str) -> bool:
    """Return whether the path is missing or is an empty folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return (
        not fs.exists(hadoop_path) or not fs.listStatusIterator(hadoop_path).hasNext()
    )


def list_partition_folders(spark: SparkSession, table_path: str) -> dict[str, str]:
    """Map each value of a table's first partition column, as a string, to its folder name."""
    return {
        unquote(name.partition("=")[2]): name
        for name in list_names(spark, table_path)
        if "=" in name
    }


def to_uri_path(spark: SparkSession, path: str) -> str:
    """Return the absolute, URL-encoded path as it appears in ``_metadata.file_path``, but without the scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getRawPath()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI that PyArrow can resolve on any node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return (
        fs.makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file or the total size of a folder's contents."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, paths: Iterable[str]) -> str:
    """Return a fingerprint of the path, size and modification time of every file at or under the given paths."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(sorted(paths))
    )
    n_files, digest = listing.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{n_files}:{digest}"


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Read the first line of a possibly compressed text file, or of a folder's first non-empty part file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.isDirectory(hadoop_path):
        return _read_first_line(spark, fs, hadoop_path)
    part_names = (
        name for name in list_names(spark, path) if not name.startswith(("_", "."))
    )
    first_lines = (read_first_line(spark, f"{path}/{name}") for name in part_names)
    return next((line for line in first_lines if line is not None), None)


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically. Never overwrites an existing file."""
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder. The target must not already exist."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _read_first_line(spark: SparkSession, fs, hadoop_path) -> str | None:
    codec_factory = _get_jvm_class(
        spark, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(fs.getConf())
    codec = codec_factory.getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    try:
        reader = _get_jvm_class(spark, "java.io.InputStreamReader")(
            codec.createInputStream(stream) if codec else stream, "UTF-8"
        )
        line = _get_jvm_class(spark, "java.io.BufferedReader")(reader).readLine()
    finally:
        stream.close()
    return None if line is None else line.removeprefix("\N{BYTE ORDER MARK}")
