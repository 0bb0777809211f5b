"""Tables partitioned by day or month, so that a load only rewrites the affected partitions."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from daymark.operators import keyed
from daymark.session import materialize
from daymark.sources import filesystem
from daymark.sources.versions import Version, VersionedTable, repartition_for_write

# Compact on rewrite when average files per period exceed the first threshold and rows per file are below the second.
_FILES_PER_PERIOD = 8
_ROWS_PER_FILE = 100_000


def collect_distinct_periods(df: DataFrame, period: Column | str) -> set[date]:
    """Collect the distinct days or months. The result size depends on the time range, not the row count."""
    return {start for (start,) in df.select(period).distinct().collect()}


def _is_fragmented(df: DataFrame, n_periods: int) -> bool:
    n_files = filesystem.count_input_files(df)
    return (
        n_files > n_periods * _FILES_PER_PERIOD
        and df.count() < n_files * _ROWS_PER_FILE
    )


@dataclass(frozen=True)
class PeriodTable:
    """A table at ``path``, partitioned by the ``period`` column, which holds each period's start date."""

    spark: SparkSession
    path: str
    period: str
    schema: StructType
    is_visible: Callable[[Version], bool] | None = None

    @property
    def storage(self) -> VersionedTable:
        """The underlying versioned table."""
        return VersionedTable(
            self.spark,
            self.path,
            self.schema.toNullable().toDDL(),
            is_visible=self.is_visible,
        )

    def folders(self) -> dict[date, str]:
        """Return each period's current folder, relative to ``path``."""
        latest = self.storage.last()
        return (
            {
                date.fromisoformat(name): folder
                for name, folder in latest.partitions.items()
            }
            if latest
            else {}
        )

    def read(
        self,
        periods: Collection[date] | None = None,
        before: str | None = None,
        after: str | None = None,
    ) -> DataFrame:
        """Read some or all periods from the latest version, or as of just ``before`` or ``after`` a labelled write."""
        storage = self.storage
        version = storage.last(before) if after is None else storage.labelled(after)
        return storage.read(
            version, None if periods is None else set(map(str, periods))
        )

    def plan_upsert(
        self,
        incoming: DataFrame,
        keys: Sequence[str],
        periods: Collection[date],
        label: str,
    ) -> tuple[DataFrame, DataFrame]:
        """Return the merged rows and the inserted rows for an upsert into ``periods`` as of just before ``label``.

        A key must determine its period. Only keys are compared, and existing rows are shuffled only if many keys match
        or compaction is due. The result is therefore clustered by period if ``incoming`` is.
        ``incoming`` is evaluated several times.
        """
        base_version = self.storage.last(label)
        existing_periods = [
            period
            for period in periods
            if base_version and str(period) in base_version.partitions
        ]
        if not existing_periods:
            return incoming, incoming
        existing = self.read(existing_periods, before=label)
        candidates = incoming.filter(col(self.period).isin(existing_periods))
        matched = existing.select(*keys).join(
            keyed.select_join_keys(candidates, keys, candidates.count()),
            list(keys),
            "left_semi",
        )
        matched = materialize(matched, "taken-keys")
        n_matched = matched.count()
        matched_keys = keyed.select_join_keys(matched, keys, n_matched)
        unchanged = keyed.delete_keys(existing, matched_keys, keys)
        if n_matched > keyed.BROADCAST_KEYS or _is_fragmented(
            existing, len(existing_periods)
        ):
            unchanged = repartition_for_write(unchanged, col(self.period))
        return unchanged.unionByName(incoming), keyed.delete_keys(
            incoming, matched_keys, keys
        )

    def replace(
        self,
        df: DataFrame,
        periods: Collection[date],
        label: str,
        is_gathered: bool = False,
    ) -> None:
        """Overwrite ``periods`` with ``df``, unless ``label`` has already been committed.

        Set ``is_gathered`` to skip repartitioning when each period is already clustered in a few tasks.
        """
        storage = self.storage
        if not storage.labelled(label):
            latest = storage.last()
            replaced = set(map(str, periods))
            unchanged = (
                {
                    name: folder
                    for name, folder in latest.partitions.items()
                    if name not in replaced
                }
                if latest
                else {}
            )
            period = col(self.period)
            written, _ = storage.write_partitions(
                df if is_gathered else repartition_for_write(df, period), period, latest
            )
            storage.publish(latest, label, {"partitions": unchanged | written})
