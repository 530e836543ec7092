"""Atomic writes to plain Parquet.

Spark's overwrite mode deletes the target before writing, which is unsafe for tables that are merged into
or read concurrently. Instead, each write is staged in a new folder and becomes visible only when a versioned
commit file lists it alongside the unchanged partitions:

    TABLE/data/0000000007-WRITE_ID/part=2024-05/*.parquet
    TABLE/commits/0000000007.json
"""

from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import ifnull, lit
from pyspark.sql.types import StructType

from ordermill.sources import files

# A partition that reaches this many folders is compacted by the next write.
MAX_FOLDERS_PER_PARTITION = 32
WHOLE_TABLE = "all"


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version. Version 0 represents the table before its first write."""

    version: int = 0
    folders: list[str] = field(default_factory=list)
    schema: dict | None = None
    batch_id: int = -1
    write_id: str | None = None


class AtomicTable:
    """A single-writer Parquet table with atomic commits, so readers never see a partial write.

    `partition` is a low-cardinality expression over the table's columns, such as a month. `rebalance` shuffles
    rows by partition before writing; disable it if every write targets a single partition.
    Writes with a streaming `batch_id` are idempotent: a batch that is already committed is skipped on replay.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: Column | None = None,
        rebalance: bool = True,
    ):
        self.spark = spark
        self.path = path
        self._label = (
            None if partition is None else ifnull(partition.cast("string"), lit("none"))
        )
        self._rebalance = rebalance
        self._seen = Commit()

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._latest().version > 0

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether the given micro-batch is already committed."""
        return batch_id is not None and batch_id <= self._latest().batch_id

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the latest commit's data folders, oldest first, optionally filtered to `partitions`."""
        return self._paths(
            [
                name
                for name in self._latest().folders
                if _is_in_partitions(name, partitions)
            ]
        )

    def partitions(self) -> set[str]:
        """Return the partition values in the latest commit."""
        return set(map(_parse_partition_value, self._latest().folders))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the latest committed version, optionally filtered to `partitions`."""
        commit = self._latest()
        if commit.schema is None:
            raise FileNotFoundError(f"No table has been committed at {self.path}")
        selected_folders = [
            name for name in commit.folders if _is_in_partitions(name, partitions)
        ]
        return self._scan(selected_folders, StructType.fromJson(commit.schema))

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in `df`."""
        if self._label is None:
            return {WHOLE_TABLE}
        return {row[0] for row in df.select(self._label).distinct().collect()}

    def rows_in(self, df: DataFrame, partitions: Collection[str]) -> DataFrame:
        """Filter `df` to rows in the given partitions."""
        return df.filter(
            (lit(WHOLE_TABLE) if self._label is None else self._label).isin(
                list(partitions)
            )
        )

    def overwrite(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        audit: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Replace the whole table. `audit` receives the staged rows and can raise to abort the commit."""
        self.replace_partitions(df, None, batch_id, audit)

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append `df` to the table."""
        self.replace_partitions(df, (), batch_id)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[str] | None,
        batch_id: int | None = None,
        before_commit: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Drop the given partitions (all if None) and append `df`, preserving existing rows in other partitions.

        `before_commit` receives the staged rows while readers still see the previous version.
        """
        base_commit = self._latest()
        if self.has_batch(batch_id):
            return
        retained_folders = [
            name
            for name in base_commit.folders
            if not _is_in_partitions(name, partitions)
        ]
        folder_counts = Counter(map(_parse_partition_value, retained_folders))
        if to_compact := {
            part
            for part, count in folder_counts.items()
            if count >= MAX_FOLDERS_PER_PARTITION
        }:
            df = self.read(to_compact).unionByName(df)
            retained_folders = [
                name
                for name in retained_folders
                if not _is_in_partitions(name, to_compact)
            ]

        write_id = f"{base_commit.version + 1:010d}-{uuid4().hex}"
        staged_folders = self._write_aside(df, write_id)
        if before_commit:
            before_commit(self._scan(staged_folders, df.schema))
        last_batch_id = base_commit.batch_id if batch_id is None else batch_id
        commit = Commit(
            base_commit.version + 1,
            retained_folders + staged_folders,
            df.schema.jsonValue(),
            last_batch_id,
            write_id,
        )
        files.create_json(self.spark, self._commit_path(commit.version), asdict(commit))
        self._seen = commit

    def obsolete_folders(self, keep_versions: int = 2) -> list[str]:
        """List folders referenced only by expired versions or orphaned by failed writes that a commit superseded.

        Deleting them is left to the table owner's retention job.
        """
        commits = [
            self._commit(version) for version in range(self._latest().version, 0, -1)
        ]
        retained_folders = {
            name
            for commit in commits[: max(keep_versions, 1)]
            for name in commit.folders
        }
        committed_folders = {name for commit in commits for name in commit.folders}
        write_ids = files.list_dir(self.spark, f"{self.path}/data") if commits else []
        committed_ids = {commit.write_id for commit in commits} | {
            name.partition("/")[0] for name in committed_folders
        }
        failed_ids = {
            name for name in write_ids if name < f"{len(commits) + 1:010d}"
        } - committed_ids
        return self._paths(sorted((committed_folders - retained_folders) | failed_ids))

    def _write_aside(self, df: DataFrame, write_id: str) -> list[str]:
        write_path = f"{self.path}/data/{write_id}"
        if self._label is None:
            df.write.parquet(f"{write_path}/part={WHOLE_TABLE}")
        else:
            # Rebalancing writes a small partition as one file, while still splitting a large one across tasks.
            partitioned_df = df.withColumn("part", self._label)
            output_df = (
                partitioned_df.hint("rebalance", "part")
                if self._rebalance
                else partitioned_df
            )
            output_df.write.parquet(write_path, partitionBy="part")
        return [
            f"{write_id}/{name}"
            for name in files.list_dir(self.spark, write_path)
            if name.startswith("part=")
        ]

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*self._paths(folders))

    def _latest(self) -> Commit:
        """Return the latest commit. Versions are contiguous, so no directory listing is needed once one is cached."""
        version = self._seen.version or files.count_glob_matches(
            self.spark, f"{self.path}/commits/*.json"
        )
        while files.exists(self.spark, self._commit_path(version + 1)):
            version += 1
        if version != self._seen.version:
            self._seen = self._commit(version)
        return self._seen

    def _commit(self, version: int) -> Commit:
        return Commit(**files.read_json(self.spark, self._commit_path(version)))

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:010d}.json"

    def _paths(self, folders: Sequence[str]) -> list[str]:
        return [f"{self.path}/data/{name}" for name in folders]


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.partition("/part=")[2])


def _is_in_partitions(folder: str, partitions: Collection[str] | None) -> bool:
    return partitions is None or _parse_partition_value(folder) in partitions
