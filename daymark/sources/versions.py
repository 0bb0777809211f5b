"""Versioned tables with partition-level overwrites.

A write stages its changed partitions in a new folder, then commits a small manifest with every partition's location.
An interrupted write leaves either the old version or the new one, and unchanged partitions keep their files.
Each version number can be committed only once, so the slower of two concurrent writers detects the conflict.

The partition count must depend on time or geography, not on the row count.
"""

import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import takewhile
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from daymark.session import default_settings
from daymark.sources import filesystem

_PARTITION_COLUMN = "part"
_REMOVED = "_REMOVED"

# Each task writes only a few partitions. Keeping a file open for each avoids sorting or buffering rows.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


class StaleWrite(RuntimeError):
    """Another job modified the table after this job read it. This write was not committed; rerun the job."""


class BucketSpec(NamedTuple):
    """Hash bucketing of each partition into ``count`` files by ``keys``, so joins on those keys avoid a shuffle."""

    count: int
    keys: Sequence[str]


@dataclass(frozen=True)
class Version:
    """A committed table version. ``label`` identifies the run that wrote it."""

    spark: SparkSession = field(repr=False, compare=False)
    number: int
    label: str
    folder: str

    @cached_property
    def entry(self) -> dict[str, Any]:
        """The manifest committed with this version."""
        return filesystem.read_json(self.spark, f"{self.folder}/{self.label}.json")

    @property
    def partitions(self) -> dict[str, str]:
        """Each partition's folder, relative to the table path."""
        return self.entry["partitions"]

    @property
    def buckets(self) -> BucketSpec | None:
        """The bucket spec, or None if this version is not bucketed."""
        return BucketSpec(*self.entry["buckets"]) if self.entry.get("buckets") else None

    def folders(self) -> set[str]:
        """Return this version's partition folders and any change log folder, relative to the table path."""
        return {*self.partitions.values(), self.entry.get("changes")} - {None}

    def is_removed(self) -> bool:
        """Return whether this version is marked as removed, in which case its files may have been deleted."""
        return filesystem.exists(self.spark, f"{self.folder}/{_REMOVED}")


def repartition_for_write(
    df: DataFrame, partition: Column, buckets: BucketSpec | None = None
) -> DataFrame:
    """Repartition to one file per bucket, or rebalance to a few files per partition, splitting skewed partitions."""
    if buckets:
        return df.repartition(buckets.count, *buckets.keys)
    return (
        df.withColumn(_PARTITION_COLUMN, partition)
        .hint("rebalance", _PARTITION_COLUMN)
        .drop(_PARTITION_COLUMN)
    )


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a name for an external table and drop it on exit. Spark stores bucketing metadata only in its catalog."""
    table_name = f"daymark_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table at ``path``, with ``schema`` given as a DDL string.

    A job uses ``is_visible`` to hide versions that other jobs commit while it runs. It then reads a consistent
    snapshot, and its own next commit conflicts with theirs.
    """

    spark: SparkSession
    path: str
    schema: str
    is_visible: Callable[[Version], bool] | None = field(default=None, kw_only=True)

    def versions(self) -> list[Version]:
        """List all visible versions starting from 0, including removed ones."""
        manifest_paths = (
            path.rpartition("/")
            for path in filesystem.find(
                self.spark, f"{self.path}/versions/[0-9]*/*.json"
            )
        )
        all_versions = (
            Version(
                self.spark,
                int(folder.rpartition("/")[2]),
                filename.removesuffix(".json"),
                folder,
            )
            for folder, _, filename in manifest_paths
        )
        return list(filter(self.is_visible, all_versions))

    def last(self, before: str | None = None) -> Version | None:
        """Return the latest version, or the one preceding the run labelled ``before``."""
        return next(
            reversed(
                list(
                    takewhile(lambda version: version.label != before, self.versions())
                )
            ),
            None,
        )

    def labelled(self, label: str) -> Version | None:
        """Return the version committed with ``label``, if any."""
        return next(
            (version for version in self.versions() if version.label == label), None
        )

    def numbered(self, number: int) -> Version:
        """Return the version with this number, or raise ``LookupError`` if it is missing or removed."""
        for version in self.versions():
            if version.number == number and not version.is_removed():
                return version
        raise LookupError(f"{self.path} has no version {number}, or has it no longer.")

    def read(
        self, version: Version | None, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read some or all partitions of a version without listing other files. A None version reads as empty."""
        partition_folders = version.partitions.items() if version else ()
        folders = [
            folder
            for name, folder in partition_folders
            if partitions is None or name in partitions
        ]
        if not folders or not version.buckets:
            return self.read_folders(folders)
        n_buckets, keys = version.buckets
        location = f"{self.path}/{{{','.join(folders)}}}"
        with _temporary_catalog_table(self.spark) as name:
            bucket_clause = f"CLUSTERED BY ({', '.join(keys)}) INTO {n_buckets} BUCKETS"
            statement = f"CREATE TABLE {name} ({self.schema}) USING parquet {bucket_clause} LOCATION :location"
            self.spark.sql(
                statement, {"location": filesystem.qualify_path(self.spark, location)}
            )
            return self.spark.table(name)

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        """Read the given folders under the table path, regardless of version."""
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )

    def latest(self) -> DataFrame:
        """Read the latest version of the table."""
        return self.read(self.last())

    def new_folder(self, kind: str, base_version: Version | None) -> str:
        """Allocate a folder, relative to the table path, for the version following ``base_version``."""
        prefix = (
            f"{self.path}/{kind}/{base_version.number + 1 if base_version else 0:09d}"
        )
        return filesystem.new_owned_folder(self.spark, prefix).removeprefix(
            f"{self.path}/"
        )

    def write_partitions(
        self,
        df: DataFrame,
        partition: Column,
        base_version: Version | None,
        buckets: BucketSpec | None = None,
    ) -> tuple[dict[str, str], int]:
        """Stage ``df`` without repartitioning. The files are not visible to readers until committed.

        Returns each partition's folder and the row count observed during the write.
        """
        folder = self.new_folder("data", base_version)
        observation = Observation()
        observed_df = df.withColumn(_PARTITION_COLUMN, partition).observe(
            observation, F.count("*").alias("rows")
        )
        writer = observed_df.write.format("parquet").partitionBy(_PARTITION_COLUMN)
        location = filesystem.qualify_path(self.spark, f"{self.path}/{folder}")
        if buckets:
            with _temporary_catalog_table(self.spark) as name:
                writer.bucketBy(buckets.count, *buckets.keys).saveAsTable(
                    name, path=location
                )
        else:
            with default_settings(self.spark, _UNSORTED_WRITE_SETTINGS):
                writer.save(location)
        names = (
            path.rpartition("=")[2]
            for path in filesystem.find(self.spark, f"{location}/{_PARTITION_COLUMN}=*")
        )
        return {
            name: f"{folder}/{_PARTITION_COLUMN}={name}" for name in names
        }, observation.get["rows"]

    def publish(
        self, base_version: Version | None, label: str, manifest: Mapping[str, Any]
    ) -> Version:
        """Commit ``manifest`` as the version after ``base_version``, or raise ``StaleWrite`` on conflict."""
        number = base_version.number + 1 if base_version else 0
        folder = filesystem.qualify_path(
            self.spark, f"{self.path}/versions/{number:09d}"
        )
        if not filesystem.try_claim_folder(
            self.spark, folder, f"{label}.json", manifest
        ):
            raise StaleWrite(
                f"Another job wrote version {number} of {self.path} while {label} was running."
            )
        return Version(self.spark, number, label, folder)

    def give_up(self, versions: Collection[Version]) -> None:
        """Mark versions as removed before deletion, so a partially deleted version is never read or restored."""
        if self.last() in versions:
            raise ValueError("The latest version cannot be removed.")
        for version in versions:
            if not version.is_removed():
                filesystem.write_bytes(self.spark, f"{version.folder}/{_REMOVED}", b"")

    def unneeded(self, abandoned: bool = False) -> list[str]:
        """List existing folders that are referenced only by removed versions.

        With ``abandoned``, include orphans of interrupted or stale writes whose version number is already committed.
        """
        versions = replace(self, is_visible=None).versions()
        referenced = {folder for version in versions for folder in version.folders()}
        retained = {
            folder
            for version in versions
            if not version.is_removed()
            for folder in version.folders()
        }
        root = filesystem.qualify_path(self.spark, self.path)
        paths = filesystem.find(
            self.spark,
            f"{root}/{{changes/*,data/*/{_PARTITION_COLUMN}=*,data/*/_temporary}}",
        )
        existing = {path.removeprefix(f"{root}/") for path in paths}
        candidates = {
            folder
            for folder in existing
            if int(folder.split("/")[1].partition(".")[0]) < len(versions)
        }
        return sorted((candidates if abandoned else existing & referenced) - retained)

    def delete(self, folders: Collection[str]) -> None:
        """Delete the given folders if this process wrote them. Others are left for the storage owner to clean up."""
        for folder in folders:
            filesystem.remove_if_owned(self.spark, f"{self.path}/{folder}")
