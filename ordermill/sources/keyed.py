"""A merge-on-read table for streaming upserts and deletes, whose write cost scales with batch size, not table size.

Each batch only appends its new rows and tombstones. Readers merge these changes with the base data. Once the changes
are as large as the base, they are compacted into it, so each row is rewritten an amortized constant number of times.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, ifnull, lit

from ordermill.session import estimate_size_bytes
from ordermill.sources.atomic import MAX_FOLDERS_PER_PARTITION, AtomicTable

_BASE = "base"
_METADATA_COLUMNS = ("_batch_id", "_is_removal")


class KeyedTable:
    """A table keyed by its first column, which must be non-null. All rows with the same key are replaced together."""

    def __init__(self, spark: SparkSession, path: str):
        batch_partition = expr(f"string(_batch_id div {MAX_FOLDERS_PER_PARTITION})")
        self._log = AtomicTable(
            spark, path, ifnull(batch_partition, lit(_BASE)), rebalance=False
        )

    def exists(self) -> bool:
        """Check whether any batch has been committed."""
        return self._log.exists()

    def change(
        self, df: DataFrame, batch_id: int, removed_keys: DataFrame | None = None
    ) -> None:
        """Upsert `df` by key and delete any `removed_keys` not in `df`. Replaying a batch is a no-op."""
        if not self.exists():
            self._log.overwrite(_with_batch_metadata(df, None), batch_id)
            return
        changes_df = _with_batch_metadata(df, batch_id)
        if removed_keys is not None:
            changes_df = changes_df.unionByName(
                _with_batch_metadata(removed_keys, batch_id, is_removal=True),
                allowMissingColumns=True,
            )
        self._log.append(changes_df, batch_id)
        if estimate_size_bytes(self._log.read()) >= 2 * estimate_size_bytes(
            self._log.read([_BASE])
        ):
            self._log.overwrite(_with_batch_metadata(self.read(), None))

    def read(self) -> DataFrame:
        """Return the current rows. If no changes are pending compaction, only the base is read."""
        if self._log.partitions() <= {_BASE}:
            return self._log.read([_BASE]).drop(*_METADATA_COLUMNS)
        log_df = self._log.read()
        key = log_df.columns[0]
        batch_id = col("_batch_id")
        latest_df = (
            log_df.filter(batch_id.isNotNull())
            .groupBy(key)
            .agg(F.max(batch_id).alias("_newest"))
        )
        # AQE splits a skewed key only if each side of the join reads directly from its own shuffle.
        current_df = log_df.join(latest_df.hint("rebalance"), key, "left").filter(
            batch_id.eqNullSafe(col("_newest"))
        )
        return current_df.filter(~col("_is_removal")).drop(
            "_newest", *_METADATA_COLUMNS
        )


def _with_batch_metadata(
    df: DataFrame, batch_id: int | None, is_removal: bool = False
) -> DataFrame:
    return df.withColumns(
        dict(zip(_METADATA_COLUMNS, (lit(batch_id).cast("bigint"), lit(is_removal))))
    )
