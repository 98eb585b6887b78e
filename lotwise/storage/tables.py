"""Versioned Parquet tables for incremental writes.

Each write goes to its own version folder and is committed only once Spark adds the `_SUCCESS` marker. Partial writes
are therefore invisible and safe to retry, and rewriting a committed version is a no-op. Streams use the batch ID as
the version, which gives exactly-once semantics. Concurrent writers are not supported.

Write and lookup costs scale with the batch size rather than the table history. Every 8th write compacts the last 8
versions into one folder, every 64th the last 64, and so on, so write and read amplification are both logarithmic.
A table with a `partition` expression stores each value in a subfolder, which lets lookups prune partitions.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from lotwise.relational.joins import null_safe_join
from lotwise.relational.ranking import get_latest_per_key
from lotwise.storage.folders import list_child_names, exists

# Commit types. A snapshot supersedes all earlier commits; a compacted ("folded") commit only the versions it spans.
_SNAPSHOT = "snapshot"
_FOLDED = "folded"
_CHANGES = "changes"
_COMPACTION_FACTOR = 8
_PARTITION = "_partition"
_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def replace_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite an unversioned Parquet table and return the written data.

    Rebalancing keeps the file count per partition low while still splitting large partitions across tasks.
    """
    rebalanced_df = df.hint("rebalance", *partition_by) if partition_by else df
    rebalanced_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def hash_bucket(num_buckets: int, *keys: str) -> Column:
    """Return a `partition` expression that hashes keys evenly. A table's bucket count must never change."""
    return pmod(xxhash64(*keys), lit(num_buckets))


def collect_partition_values(df: DataFrame, partition: Column) -> set[int]:
    """Collect the distinct partition values to the driver. The bucket count or date range bounds the result size."""
    return {value for (value,) in df.select(partition).distinct().collect()}


class _VersionedTable:
    def __init__(self, spark: SparkSession, path: str, partition: Column | None = None):
        self.spark = spark
        self.path = path
        self.partition = partition
        self._schemas = {}

    def last_version(self) -> int | None:
        """Return the latest committed version, or None if there are no commits."""
        return max((version for version, _ in self._complete()), default=None)

    def _folder(self, version: int, commit_type: str) -> str:
        return f"{self.path}/{version:010d}-{commit_type}"

    def _is_complete(self, version: int, commit_type: str) -> bool:
        return exists(self.spark, f"{self._folder(version, commit_type)}/_SUCCESS")

    def _complete(self, up_to: int | None = None) -> list[tuple[int, str]]:
        """Return the minimal list of commits needed to read a version, oldest first.

        Passing `up_to` avoids listing the table folder.
        """
        version = up_to
        if version is None:
            prefixes = (
                name.partition("-")[0]
                for name in list_child_names(self.spark, self.path)
            )
            version = max(
                (int(prefix) for prefix in prefixes if prefix.isdigit()), default=-1
            )
        commits = []
        while version >= 0:
            commit_type = next(
                (
                    t
                    for t in (_SNAPSHOT, _FOLDED, _CHANGES)
                    if self._is_complete(version, t)
                ),
                None,
            )
            if commit_type:
                commits.append((version, commit_type))
            version -= {_SNAPSHOT: version + 1, _FOLDED: _compaction_span(version)}.get(
                commit_type, 1
            )
        return commits[::-1]

    def _scan(
        self,
        commits: Sequence[tuple[int, str]],
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        if not commits:
            raise FileNotFoundError(f"Nothing has been written to {self.path} yet")
        paths = [self._folder(*commit) for commit in commits]
        if self.partition is not None:
            requested_dirs = (
                None
                if partitions is None
                else {f"{_PARTITION}={value}" for value in partitions}
            )
            existing_dirs = (
                (path, name)
                for path in paths
                for name in list_child_names(self.spark, path)
                if "=" in name
            )
            partition_paths = [
                f"{path}/{name}"
                for path, name in existing_dirs
                if requested_dirs is None or name in requested_dirs
            ]
            paths = [f"{self.path}/schema", *partition_paths]
        commit_type = commits[0][1]
        if commit_type not in self._schemas:
            self._schemas[commit_type] = self.spark.read.parquet(paths[0]).schema
        return self.spark.read.schema(self._schemas[commit_type]).parquet(*paths)

    def _write(self, df: DataFrame, version: int, commit_type: str) -> None:
        if self._is_complete(version, commit_type):
            # A replayed batch must still be fully consumed, or the streaming query would not commit its state.
            df.write.format("noop").mode("append").save()
            return
        writer = df.write
        if self.partition is not None:
            # An empty partitioned write produces no data files, so store the schema in a separate zero-row file.
            if not exists(self.spark, f"{self.path}/schema/_SUCCESS"):
                df.limit(0).write.mode("overwrite").option(_MARK_SUCCESS, True).parquet(
                    f"{self.path}/schema"
                )
            partitioned_df = df.withColumn(_PARTITION, self.partition).hint(
                "rebalance", _PARTITION
            )
            writer = partitioned_df.write.partitionBy(_PARTITION)
        writer.mode("overwrite").option(_MARK_SUCCESS, True).parquet(
            self._folder(version, commit_type)
        )

    def _add(self, df: DataFrame, version: int) -> None:
        self._write(df, version, _CHANGES)
        if _compaction_span(version) > 1:
            commits = self._complete(version)
            commits_to_compact = [
                commit
                for commit in commits
                if commit[0] > version - _compaction_span(version)
            ]
            if commits[-1][1] == _CHANGES and commits_to_compact == commits:
                self._write(self._snapshot(version), version, _SNAPSHOT)
            elif commits[-1][1] == _CHANGES:
                self._write(
                    self._folded(self._scan(commits_to_compact)), version, _FOLDED
                )

    def _snapshot(self, version: int) -> DataFrame:
        return self._scan(self._complete(version))

    def _folded(self, changes_df: DataFrame) -> DataFrame:
        return changes_df

    def _next_version(self) -> int:
        last_version = self.last_version()
        return 0 if last_version is None else last_version + 1


class AppendTable(_VersionedTable):
    """An append-only table."""

    def append(self, df: DataFrame, version: int) -> None:
        """Append rows, unless this version is already committed."""
        self._add(df, version)

    def read(
        self, up_to: int | None = None, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table, optionally as of version `up_to` or limited to the given partitions."""
        return self._scan(self._complete(up_to), partitions)

    def added(self, version: int) -> DataFrame:
        """Return the rows appended in the given version."""
        return self._scan([(version, _CHANGES)])


class UpsertTable(_VersionedTable):
    """A merge-on-read table with one row per key, using null-safe key equality.

    An upsert writes only the changed rows, which reads merge with the latest snapshot. The `partition` expression
    must depend only on the key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition: Column | None = None,
    ):
        super().__init__(spark, path, partition)
        self.keys = list(keys)

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table contents with `df` and return the new version."""
        version = self._next_version()
        self._write(_add_version_columns(df, version), version, _SNAPSHOT)
        self._schemas.clear()
        return version

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        delete_when: Column | None = None,
    ) -> None:
        """Upsert `df`, which must have at most one row per key. Rows matching `delete_when` delete their key."""
        version = self._next_version() if version is None else version
        self._add(_add_version_columns(df, version, delete_when), version)

    def read(
        self,
        up_to: int | None = None,
        matching: DataFrame | None = None,
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the table, optionally as of version `up_to` or limited to the given partitions.

        `matching` holds values for a subset of the key columns. If given, only matching rows are merged and returned.
        """
        commits = self._complete(up_to)
        snapshot_commits = [commit for commit in commits if commit[1] == _SNAPSHOT]
        delta_commits = commits[len(snapshot_commits) :]

        def scan(selected_commits: Sequence[tuple[int, str]]) -> DataFrame:
            df = self._scan(selected_commits, partitions)
            return (
                df
                if matching is None
                else null_safe_join(df, matching, matching.columns, "left_semi")
            )

        if not delta_commits:
            return scan(snapshot_commits).drop("_version", "_deleted")
        changes_df = scan(delta_commits)
        current_df = (
            changes_df if len(delta_commits) == 1 else self._folded(changes_df)
        ).filter(~col("_deleted"))
        if snapshot_commits:
            unchanged_df = null_safe_join(
                scan(snapshot_commits),
                changes_df.select(*self.keys),
                self.keys,
                "left_anti",
            )
            current_df = unchanged_df.unionByName(current_df, allowMissingColumns=True)
        return current_df.drop("_version", "_deleted")

    def _snapshot(self, version: int) -> DataFrame:
        return _add_version_columns(self.read(version), version)

    def _folded(self, changes_df: DataFrame) -> DataFrame:
        return get_latest_per_key(changes_df, self.keys, "_version")


def _add_version_columns(
    df: DataFrame, version: int, delete_when: Column | None = None
) -> DataFrame:
    is_deleted = lit(False) if delete_when is None else delete_when.eqNullSafe(True)
    return df.withColumns({"_version": lit(version), "_deleted": is_deleted})


def _compaction_span(version: int) -> int:
    """Return the number of versions to compact into one folder after writing `version`."""
    span = 1
    while (version + 1) % (span * _COMPACTION_FACTOR) == 0:
        span *= _COMPACTION_FACTOR
    return span
