"""A merge-on-read Parquet table that supports upserts, partitioned by day.

Each write adds an immutable, numbered commit folder, and reads return the latest row per key. A
write is committed only once it has saved its manifest, which lists each partition's folders, so
an interrupted write has no effect and is safe to retry. Use one writer per table.

A partition that has accumulated many commits is compacted into a snapshot; other partitions are
unchanged. Snapshots start a new *generation* of folders, which keeps listings short. Folders that
the latest manifest does not reference are never read and may be deleted.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from posixpath import basename

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeworks.operators.joins import join_null_safe
from gaugeworks.sources import files
from gaugeworks.sources.scratch import checkpoint_with_metrics

# Days per partition for summary tables, where daily partitions would produce small files.
SUMMARY_DAYS = 32

_DELETED_COLUMN = "is_deleted"
_PARTITION_COLUMN = "stored_days"
_MANIFEST_FILE = "_contents.json"


@dataclass(frozen=True, eq=False)
class KeyedTable:
    """A table stored at `path`, with at most one row per `key`. Key comparison is null-safe.

    Without a key, the table is append-only. `day` gives each row's epoch day, and `last_day` the
    end day of a multi-day row. To move a key to other days, pass its old row as `superseded`.
    Daily files are sorted by the first column, which enables data skipping for filters on it.
    A small table can use several `days_per_partition`; one task then writes each as one file.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    day: Column | None = None
    last_day: Column | None = None
    days_per_partition: int = 1
    compact_after: int = 30

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(_read_manifest(self.spark, self.path))

    def has_label(self, label: str) -> bool:
        """Return whether the latest commit has this label. Used to detect a replayed batch."""
        return _read_manifest(self.spark, self.path).get("label") == label

    def read(self, days: Sequence[int] | None = None) -> DataFrame:
        """Read the current rows, optionally pruned to partitions that overlap ascending `days`."""

        def overlaps_days(partition: str) -> bool:
            start_day, end_day = map(int, partition.split("_"))
            return bisect_left(days, start_day) < bisect_right(days, end_day)

        partitions = _read_manifest(self.spark, self.path).get("partitions", {})
        if days is not None and self.day is not None:
            partitions = {
                name: commits
                for name, commits in partitions.items()
                if overlaps_days(name)
            }
        return self._current(partitions).drop(_PARTITION_COLUMN, _DELETED_COLUMN)

    def upsert(
        self, df: DataFrame, superseded: DataFrame | None = None, label: str = "change"
    ) -> None:
        """Atomically delete the `superseded` rows and upsert `df`, which must be unique by key."""
        changes = df.select(
            *self.schema.names, self._partition(), F.lit(False).alias(_DELETED_COLUMN)
        )
        if superseded is not None:
            tombstones = superseded.select(
                *self.key, self._partition(), F.lit(True).alias(_DELETED_COLUMN)
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._write(changes, label)
        self.compact(self.compact_after)

    def replace(self, df: DataFrame, scope: Sequence[str]) -> None:
        """Upsert `df`, deleting stored rows in its days' partitions that match it on `scope`."""
        if not self.exists():
            self.upsert(df)
            return
        df, metrics = checkpoint_with_metrics(df, days=F.collect_set(self._first_day()))
        existing = self.read(sorted(metrics["days"]))
        scope_keys = df.select(*scope).distinct()
        self.upsert(df, join_null_safe(existing, scope_keys, scope, "left_semi"))

    def compact(self, max_commits: int = 1) -> None:
        """Compact partitions with more than `max_commits` commits, reusing the latest label."""
        manifest = _read_manifest(self.spark, self.path)
        partitions = manifest.get("partitions", {}).items()
        if to_compact := {
            name: commits for name, commits in partitions if len(commits) > max_commits
        }:
            self._write(
                self._current(to_compact), manifest["label"], replacing=list(to_compact)
            )

    def _first_day(self) -> Column:
        return F.lit(0) if self.day is None else self.day

    def _partition(self) -> Column:
        last_day = self._first_day() if self.last_day is None else self.last_day
        bucket_days = self.days_per_partition
        first_bucket, last_bucket = (
            day - F.pmod(day, F.lit(bucket_days))
            for day in (self._first_day(), last_day)
        )
        return F.concat_ws("_", first_bucket, last_bucket + bucket_days - 1).alias(
            _PARTITION_COLUMN
        )

    def _current(self, partitions: dict[str, list[str]]) -> DataFrame:
        """Merge each partition's base commit with its deltas. Only the deltas are aggregated."""
        if not self.key:
            return self._scan(partitions, slice(None)).drop("write")
        df = self._scan(partitions, slice(1)).drop("write")
        if any(len(commits) > 1 for commits in partitions.values()):
            deltas = self._scan(partitions, slice(1, None))
            merge_key = [*self.key, _PARTITION_COLUMN]
            latest_row = F.max_by(
                F.struct(*df.columns), F.struct("write", ~F.col(_DELETED_COLUMN))
            )
            latest_deltas = (
                deltas.groupBy(*merge_key).agg(latest_row.alias("row")).select("row.*")
            )
            df = join_null_safe(
                df, deltas.select(*merge_key), merge_key, "left_anti"
            ).unionByName(latest_deltas)
        return df.filter(~F.col(_DELETED_COLUMN))

    def _scan(self, partitions: dict[str, list[str]], commit_slice: slice) -> DataFrame:
        """Read a slice of each partition's commits, with each row's source commit in `write`."""
        read_schema = StructType(list(self.schema)).add(_DELETED_COLUMN, "boolean")
        paths = [
            files.escape_glob(f"{self.path}/{commit}/{_PARTITION_COLUMN}={name}")
            for name, commits in partitions.items()
            for commit in commits[commit_slice]
        ]
        reader = self.spark.read.schema(read_schema).option("recursiveFileLookup", True)
        df = reader.parquet(*paths)
        file_path = F.col("_metadata.file_path")
        partition = F.substring_index(F.substring_index(file_path, "=", -1), "/", 1)
        commit = F.substring_index(F.substring_index(file_path, "/", -4), "/", 2)
        return df.withColumns({_PARTITION_COLUMN: partition, "write": commit})

    def _write(self, df: DataFrame, label: str, replacing: Sequence[str] = ()) -> None:
        manifest = _read_manifest(self.spark, self.path)
        generation = manifest.get("generation")
        if replacing or not generation:
            generation = self._next_name(self.path, "generation")
        suffix = f"snapshot-{label}" if replacing else label
        commit = f"{generation}/{self._next_name(f'{self.path}/{generation}', suffix)}"
        commit_path = f"{self.path}/{commit}"
        if self.days_per_partition > 1:
            df = df.repartition(_PARTITION_COLUMN)
        elif self.day is not None:
            sort_columns = [_PARTITION_COLUMN, self.schema.names[0]]
            df = df.hint("rebalance", _PARTITION_COLUMN).sortWithinPartitions(
                sort_columns
            )
        df.write.partitionBy(_PARTITION_COLUMN).parquet(commit_path)

        previous_partitions = manifest.get("partitions", {}).items()
        partitions = {
            name: commits
            for name, commits in previous_partitions
            if name not in replacing
        }
        for partition_path in files.glob_paths(
            self.spark, f"{files.escape_glob(commit_path)}/{_PARTITION_COLUMN}=*"
        ):
            partitions.setdefault(partition_path.rpartition("=")[2], []).append(commit)
        manifest = {
            "schema": self.schema.jsonValue(),
            "key": list(self.key),
            "label": label,
            "generation": generation,
            "partitions": partitions,
        }
        files.write_text(
            self.spark, f"{commit_path}/{_MANIFEST_FILE}", json.dumps(manifest)
        )

    def _next_name(self, parent: str, label: str) -> str:
        existing_paths = files.glob_paths(
            self.spark, f"{files.escape_glob(parent)}/[0-9]*-*"
        )
        sequence_number = (
            int(basename(existing_paths[-1]).partition("-")[0]) + 1
            if existing_paths
            else 0
        )
        return f"{sequence_number:09d}-{label}"


def open_table(spark: SparkSession, path: str) -> KeyedTable | None:
    """Open a table for reading with its stored schema and key. Return None if it does not exist."""
    if manifest := _read_manifest(spark, path):
        return KeyedTable(
            spark, path, StructType.fromJson(manifest["schema"]), manifest["key"]
        )
    return None


def _read_manifest(spark: SparkSession, path: str) -> dict:
    """Return the manifest of the latest commit, or an empty dict if there is none."""
    for generation in reversed(
        files.glob_paths(spark, f"{files.escape_glob(path)}/*-generation")
    ):
        if manifest_paths := files.glob_paths(
            spark, f"{files.escape_glob(generation)}/*/{_MANIFEST_FILE}"
        ):
            return json.loads(files.read_text(spark, manifest_paths[-1]))
    return {}
