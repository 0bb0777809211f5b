"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Sequence
from contextlib import closing
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, struct, to_json, xxhash64

# Output folders created by this process. It never deletes from any other output folder.
_own_folders: set[str] = set()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at exactly this path, without a directory listing."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the path, size and modification time of all files at or under ``paths``, without opening them."""
    existing_paths = [path for path in paths if find(spark, path)]
    if not existing_paths:
        return "none"
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(existing_paths)
    )
    return (
        files_df.select(
            F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
        ).first()[0]
        or "none"
    )


def content_digest(df: DataFrame) -> str:
    """Return an order-independent hash of all rows, for DataFrames that cannot be fingerprinted by their files."""
    return str(
        df.agg(F.sum(xxhash64(to_json(struct("*"))).cast("decimal(28, 0)"))).first()[0]
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def _make_temp_path(path: str) -> str:
    return f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON file via a temporary path so readers never see a partial write. ``path`` must not exist."""
    temp_path = _make_temp_path(path)
    write_bytes(spark, temp_path, json.dumps(value).encode())
    move(spark, temp_path, path)


def try_claim_folder(spark: SparkSession, folder: str, name: str, value: Any) -> bool:
    """Try to create a folder containing one JSON file, and return whether this caller succeeded.

    Exactly one concurrent caller succeeds. This relies on atomic folder renames, as on HDFS and local disks: a rename
    that loses the race either fails or ends up nested inside the winner's folder.
    """
    temp_path = _make_temp_path(folder)
    write_bytes(spark, f"{temp_path}/{name}", json.dumps(value).encode())
    fs, target = _get_fs_and_path(spark, folder)
    if not fs.exists(target):
        fs.rename(_get_fs_and_path(spark, temp_path)[1], target)
    remove(spark, temp_path)
    return exists(spark, f"{folder}/{name}")


def new_owned_folder(spark: SparkSession, stem: str) -> str:
    """Return a unique folder path prefixed with ``stem``, registered so that ``remove_if_owned`` may delete it."""
    path = f"{stem}.{uuid.uuid4().hex[:16]}"
    _own_folders.add(qualify_path(spark, path))
    return path


def remove_if_owned(spark: SparkSession, path: str) -> None:
    """Delete a folder only if this process registered it, or its direct parent, with ``new_owned_folder``."""
    path = qualify_path(spark, path)
    if not _own_folders.isdisjoint((path, path.rpartition("/")[0])):
        remove(spark, path)


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Use only on folders the caller created."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``. For a table, this is its total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def count_input_files(df: DataFrame) -> int:
    """Count the input files of ``df`` without transferring their names to Python."""
    return len(df._jdf.inputFiles())


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    fs, source = _get_fs_and_path(spark, path)
    _, destination = _get_fs_and_path(spark, target)
    fs.mkdirs(destination.getParent())
    if fs.exists(destination) or not fs.rename(source, destination):
        raise OSError(f"Could not move {path} to {target}.")
