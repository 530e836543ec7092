"""Incremental merges that rewrite only the partitions affected by a batch."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ordermill.operators.combine import union_all
from ordermill.operators.lookup import lookup_join
from ordermill.sources.atomic import AtomicTable


def merge(
    table: AtomicTable,
    upserts: DataFrame,
    keys: DataFrame,
    batch_id: int | None = None,
    partitions: Collection[str] | None = None,
) -> None:
    """Atomically delete the existing rows that match `keys` and insert `upserts`.

    `keys` is a single column of distinct values. It should be materialized, so that its size is known and a
    small batch is broadcast. If `partitions` is omitted, the table is scanned to find the partitions to rewrite.
    """
    if not table.exists():
        table.append(upserts, batch_id)
    elif not table.has_batch(batch_id):
        if partitions is None:
            partitions = table.partitions_of(_filter_by_keys(table.read(), keys))
        table.replace_partitions(
            upserts.unionByName(_exclude_keys(table.read(partitions), keys)),
            partitions,
            batch_id,
        )


@dataclass(frozen=True)
class Rollup:
    """A `detail` table and its `summary`, kept in sync and partitioned the same way (e.g. by month).

    Affected partitions are fully re-aggregated, so non-invertible aggregates such as distinct counts and
    minimums stay exact. The summary is committed before the detail: if a run fails between the two commits,
    the retry sees the unchanged detail table and computes the same partitions and the same summary.
    """

    detail: AtomicTable
    summary: AtomicTable
    summarize: Callable[[DataFrame], DataFrame]

    def overwrite(self, detail_rows: DataFrame) -> None:
        """Rebuild both tables from the full set of detail rows."""
        self._replace(detail_rows, None)

    def merge(self, upserts: DataFrame, changes: DataFrame, key: str) -> None:
        """Replace the detail rows for every `key` in `changes` with `upserts`. This operation is idempotent.

        `changes` must be materialized, with one row per key, and include the partition column. `upserts` must
        fall within its partitions, which avoids evaluating `upserts` just to find the target partitions.
        """
        if not self.detail.exists():
            self.overwrite(upserts)
            return
        keys = changes.select(key)
        matched_rows = _filter_by_keys(self.detail.read(), keys)
        if partitions := self.detail.partitions_of(union_all([matched_rows, changes])):
            self._replace(
                upserts.unionByName(_exclude_keys(self.detail.read(partitions), keys)),
                partitions,
            )

    def _replace(self, detail_rows: DataFrame, partitions: set[str] | None) -> None:
        def refresh_summary(staged_rows: DataFrame) -> None:
            self.summary.replace_partitions(self.summarize(staged_rows), partitions)

        self.detail.replace_partitions(
            detail_rows, partitions, before_commit=refresh_summary
        )


def _filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    return lookup_join(df, keys, keys.columns[0], "left_semi")


def _exclude_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    return lookup_join(df, keys, keys.columns[0], "left_anti")
