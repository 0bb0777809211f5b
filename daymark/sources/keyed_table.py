"""A versioned table with one row per key that records each version's changes and rewrites only affected partitions."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise, takewhile
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from daymark.functions.columns import literal_struct_array, alias_columns
from daymark.operators.keyed import Edits, change_type, select_join_keys, upsert
from daymark.operators.tallies import union_all
from daymark.session import materialize
from daymark.sources.versions import (
    BucketSpec,
    Version,
    VersionedTable,
    repartition_for_write,
)

_LOG_SCHEMA = (
    "version int, job_name string, run_id string, run_time timestamp, items_written bigint, items_deleted bigint, "
    "partitions_written int, is_removed boolean"
)


class Author(NamedTuple):
    """Metadata for the run that commits a version. ``label`` is the idempotency key: it is published at most once."""

    label: str
    job: str
    time: datetime


@dataclass(frozen=True)
class KeyedTable(VersionedTable):
    """A table with unique ``keys``. ``partition`` derives from them and contains only letters, digits and dashes."""

    keys: Sequence[str]
    partition: Column

    def lay_out(
        self, initial_df: DataFrame, commit: Author, buckets: int | None = None
    ) -> Version:
        """Rewrite the full table, optionally bucketed by key into ``buckets`` buckets. Later versions keep this layout.

        ``initial_df`` seeds the table if it has no version yet.
        """
        if published := self.labelled(commit.label):
            return published
        latest = self.last()
        bucket_spec = BucketSpec(buckets, self.keys) if buckets else None
        df = repartition_for_write(
            self.read(latest) if latest else initial_df, self.partition, bucket_spec
        )
        partitions, n_rows = self.write_partitions(
            df, self.partition, latest, bucket_spec
        )
        metrics = {
            "items_written": n_rows,
            "items_deleted": 0,
            "partitions_written": len(partitions),
        }
        return self._publish(
            latest,
            commit,
            {"partitions": partitions, "buckets": bucket_spec, **metrics},
        )

    def edit(self, edits: Edits, initial_df: DataFrame, commit: Author) -> Version:
        """Commit ``edits`` as a new version. If the table has no version yet, apply them to ``initial_df``.

        Only partitions targeted by an edit are compared, and only those with changed rows are rewritten.
        All metrics are collected during the writes.
        """
        if published := self.labelled(commit.label):
            return published
        if not (latest := self.last()):
            return self.lay_out(edits.applied_to(initial_df, self.keys), commit)
        observation = Observation()
        aggs = {"partitions": collect_set(self.partition), "n_keys": count("*")}
        edits_df = materialize(
            self._wanted(edits, latest).observe(observation, *alias_columns(aggs)),
            "edits",
        )
        changes_df, metadata = self._record(
            self.plan_changes(edits_df, latest, **observation.get), latest
        )
        affected = metadata.pop("touched")
        merged_df = self.plan_merge(
            changes_df,
            latest,
            affected,
            metadata["items_written"] + metadata["items_deleted"],
        )
        rewritten = (
            self.write_partitions(merged_df, self.partition, latest, latest.buckets)[0]
            if affected
            else {}
        )
        unchanged = {
            name: folder
            for name, folder in latest.partitions.items()
            if name not in affected
        }
        layout = {
            "partitions": unchanged | rewritten,
            "buckets": latest.buckets,
            "partitions_written": len(rewritten),
        }
        return self._publish(latest, commit, layout | metadata)

    def plan_changes(
        self,
        edits_df: DataFrame,
        version: Version,
        partitions: Sequence[str] | None = None,
        n_keys: int | None = None,
    ) -> DataFrame:
        """Join each edit's ``new`` row image (null for a delete) to the stored ``old`` one and keep those that differ.

        Stored rows are only filtered, which needs no shuffle if the table is bucketed or ``n_keys`` is small.
        """
        keys = list(self.keys)
        matched_df = self.read(version, partitions).join(
            select_join_keys(edits_df, keys, n_keys), keys, "left_semi"
        )
        return self._differing(
            edits_df.join(self._imaged(matched_df, "old").hint("merge"), keys, "left")
        )

    def plan_merge(
        self,
        changes_df: DataFrame,
        version: Version,
        partitions: Sequence[str] | None = None,
        n_keys: int | None = None,
    ) -> DataFrame:
        """Apply the changes to the partitions and return the rows to write. Only upserted rows are repartitioned."""
        changed_keys_df = select_join_keys(changes_df, self.keys, n_keys)
        unchanged_df = self.read(version, partitions).join(
            changed_keys_df, list(self.keys), "left_anti"
        )
        upserts_df = changes_df.filter(isnotnull("new")).select(*self.keys, "new.*")
        return unchanged_df.unionByName(
            repartition_for_write(upserts_df, self.partition, version.buckets)
        )

    def restore(self, version_number: int, commit: Author) -> Version:
        """Restore an earlier version as a new version. Its files are reused, so no partitions are written."""
        if published := self.labelled(commit.label):
            return published
        latest = self.last()
        target = self.numbered(version_number)
        affected = {
            name
            for name, _folder in latest.partitions.items() ^ target.partitions.items()
        }
        old_df = self._imaged(self.read(latest, affected), "old")
        new_df = self._imaged(self.read(target, affected), "new")
        _, metadata = self._record(
            self._differing(old_df.join(new_df, list(self.keys), "full")), latest
        )
        del metadata["touched"]
        layout = {
            "partitions": target.partitions,
            "buckets": target.buckets,
            "partitions_written": 0,
        }
        return self._publish(latest, commit, layout | metadata)

    def snapshot(self, version: Version) -> DataFrame:
        """Return all rows of a version as inserts in the ``changes`` schema, to bootstrap a change feed consumer."""
        inserts_df = self._imaged(self.read(version), "new").withColumn(
            "old", when(lit(False), col("new"))
        )
        return self._differing(inserts_df).withColumn("version", lit(version.number))

    def changes(self, version: Version) -> DataFrame:
        """Return the keys changed by ``version``, each with its ``change_type`` and ``old`` and ``new`` row images."""
        if version.number == 0:
            return self.snapshot(version)
        schema = self._differing(
            self._imaged(self.read(None), "new").withColumn("old", col("new"))
        ).schema
        folders = (
            [f"{self.path}/{version.entry['changes']}"]
            if "changes" in version.entry
            else []
        )
        return (
            self.spark.read.schema(schema)
            .parquet(*folders)
            .withColumn("version", lit(version.number))
        )

    def log(self) -> DataFrame:
        """Return the commit log: one row per version with its run metadata, write metrics and removal status."""
        entries = (
            version.entry
            | {
                "version": version.number,
                "run_id": version.label,
                "is_removed": version.is_removed(),
            }
            for version in self.versions()
        )
        return self.spark.range(1, numPartitions=1).select(
            inline(literal_struct_array(entries, _LOG_SCHEMA))
        )

    def superseded_by(self, cutoff: datetime) -> list[Version]:
        """Return the oldest consecutive versions whose successors were committed at or before ``cutoff``."""
        pairs = pairwise(self.versions())
        superseded = takewhile(
            lambda pair: datetime.fromisoformat(pair[1].entry["run_time"]) <= cutoff,
            pairs,
        )
        return [version for version, _successor in superseded]

    def history(self, tracked_cols: Sequence[str]) -> DataFrame:
        """Return, for each key, the ranges of consecutive retained versions in which ``tracked_cols`` did not change.

        Each folder is read once, even if several versions share it.
        """
        versions_by_folder = defaultdict(tuple)
        folders_by_versions = defaultdict(list, {(): []})
        for version in self.versions():
            for folder in () if version.is_removed() else version.partitions.values():
                versions_by_folder[folder] += (version.number,)
        for folder, numbers in versions_by_folder.items():
            folders_by_versions[numbers].append(folder)
        tagged_dfs = (
            self.read_folders(folders).select(
                *self.keys,
                *tracked_cols,
                lit(list(numbers)).cast("array<int>").alias("held"),
            )
            for numbers, folders in folders_by_versions.items()
        )
        version_numbers = col("held")

        def find_range_bounds(step: int) -> Column:
            return array_except(
                version_numbers,
                transform(version_numbers, lambda number: number - step),
            )

        ranges = arrays_zip(
            find_range_bounds(-1).alias("from_version"),
            find_range_bounds(1).alias("to_version"),
        )
        return (
            union_all(*tagged_dfs)
            .groupBy(*self.keys, *tracked_cols)
            .agg(sort_array(flatten(collect_list(version_numbers))).alias("held"))
            .select(*self.keys, inline(ranges), *tracked_cols)
        )

    def _imaged(self, df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            *self.keys,
            struct(*(name for name in df.columns if name not in self.keys)).alias(
                alias
            ),
        )

    def _differing(self, images_df: DataFrame) -> DataFrame:
        return images_df.filter("not old <=> new").select(
            *self.keys, change_type().alias("change_type"), "old", "new"
        )

    def _wanted(self, edits: Edits, version: Version) -> DataFrame:
        upserts_df = self._imaged(edits.whole_puts(self.read(None)), "new")
        if edits.deletes is None:
            return upserts_df
        deletes_df = (
            self.read(version).filter(edits.deletes)
            if isinstance(edits.deletes, Column)
            else edits.deletes
        )
        return upsert(
            deletes_df.select(*self.keys).hint("merge"), upserts_df, self.keys
        )

    def _record(
        self, changes_df: DataFrame, parent: Version
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Write the changes and return the stored rows along with their folder, counts and ``touched`` partitions."""
        folder = self.new_folder("changes", parent)
        observation = Observation()
        counters = {
            "items_written": count("new"),
            "items_deleted": count("*") - count("new"),
            "touched": collect_set(self.partition),
        }
        changes_df.observe(observation, *alias_columns(counters)).write.parquet(
            f"{self.path}/{folder}"
        )
        written_df = self.spark.read.schema(changes_df.schema).parquet(
            f"{self.path}/{folder}"
        )
        return written_df, {"changes": folder, **observation.get}

    def _publish(
        self, parent: Version | None, commit: Author, entry: Mapping[str, Any]
    ) -> Version:
        return self.publish(
            parent,
            commit.label,
            {"job_name": commit.job, "run_time": commit.time.isoformat(), **entry},
        )
