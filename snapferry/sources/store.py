"""A versioned Parquet store with atomic multi-table commits.

Every write goes to a new directory under `data/`. A manifest under `versions/` then lists the directories that
make up each table, and readers use the latest manifest. A run that fails before writing its manifest has no
visible effect, and published files are immutable.
"""

from __future__ import annotations

import copy
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field
from itertools import islice
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, count

from snapferry.operators.numbering import next_id
from snapferry.sources.files import Folder, UniqueFolder, Journal
from snapferry.sources.layouts import PARTITION, BucketLayout, PartitionLayout
from snapferry.sources.named_views import refresh_views
from snapferry.sources.parquet import empty_table, read_statistics
from snapferry.spec import TableSpec


class ConcurrentRun(RuntimeError):
    """Raised when another run published first, so this run's changes are based on a stale version."""


@dataclass
class Manifest:
    """Metadata describing one version of the store.

    `folders` are relative to the store root, except for linked tables. `views` are SQL templates that reference
    tables as `{table}`; publishing also creates them in the catalog database `view_database`, if set.
    `buckets` and `partitions` hold the layouts of bucketed and partitioned tables. `notes` holds arbitrary job
    state that must be committed atomically with the tables.
    """

    schemas: dict[str, str] = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    views: dict[str, str] = field(default_factory=dict)
    view_database: str | None = None
    next_ids: dict[str, int] = field(default_factory=dict)
    buckets: dict[str, dict[str, Any]] = field(default_factory=dict)
    partitions: dict[str, dict[str, Any]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class Version:
    """A point-in-time view of the store that provides consistent reads across tables."""

    def __init__(self, store: TableStore, number: int, manifest: Manifest):
        self.store = store
        self.number = number
        self.manifest = manifest

    def has(self, spec: TableSpec) -> bool:
        return spec.name in self.manifest.folders

    def paths(self, name: str) -> list[str]:
        if name not in self.manifest.folders:
            raise LookupError(f"{self.store.root} has no table {name}")
        return [
            path if ":" in path else f"{self.store.root}/{path}"
            for path in self.manifest.folders[name]
        ]

    def table(self, name: str) -> DataFrame:
        paths = self.paths(name)
        return self.store.spark.read.schema(self.manifest.schemas[name]).parquet(*paths)

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec.name)

    def read_or_empty(self, spec: TableSpec) -> DataFrame:
        """Read a table, or return an empty DataFrame if it has not been created yet."""
        return (
            self.read(spec) if self.has(spec) else empty_table(self.store.spark, spec)
        )

    def buckets(self, spec: TableSpec) -> BucketLayout | None:
        layout_config = self.manifest.buckets.get(spec.name)
        return BucketLayout(**layout_config) if layout_config else None

    def read_buckets(self, spec: TableSpec) -> DataFrame:
        """Read a bucketed table with its bucketing metadata, so Spark can avoid shuffling it."""
        (path,) = self.paths(spec.name)
        return self.buckets(spec).read(
            self.store.spark, self.manifest.schemas[spec.name], path
        )

    def partitions(self, spec: TableSpec) -> PartitionLayout | None:
        layout_config = self.manifest.partitions.get(spec.name)
        return PartitionLayout(**layout_config) if layout_config else None

    def read_partitions(
        self, spec: TableSpec, partition_ids: Collection[int]
    ) -> DataFrame:
        """Read only the given partitions of a table. The others are pruned before file listing."""
        paths = [
            path
            for path in self.paths(spec.name)
            if _parse_partition_number(path) in partition_ids
        ]
        if not paths:
            return empty_table(self.store.spark, spec)
        return self.store.spark.read.schema(spec.schema).parquet(*paths)

    def next_id(self, spec: TableSpec) -> int:
        """Return the next serial ID from the manifest, or derive it from the max key in the footer statistics."""
        if spec.name in self.manifest.next_ids:
            return self.manifest.next_ids[spec.name]
        stats_df = read_statistics(
            self.store.spark, self.manifest.schemas[spec.name], self.paths(spec.name)
        )
        try:
            return stats_df.agg(next_id(spec.key)).first()[0]
        except (Py4JJavaError, PySparkException) as error:
            # Files written by external tools may lack statistics, so fall back to a scan.
            if "No min/max found" not in str(error):
                raise
            return self.read(spec).agg(next_id(spec.key)).first()[0]

    def through(self, session: SparkSession) -> Version:
        """Return this version bound to another Spark session."""
        return Version(TableStore(session, self.store.root), self.number, self.manifest)

    def keys(self, spec: TableSpec) -> DataFrame:
        return self.read(spec).select(spec.key)

    def view(self, name: str) -> DataFrame:
        sql = self.manifest.views[name]
        tables = {
            table: self.table(table)
            for table in self.manifest.folders
            if f"{{{table}}}" in sql
        }
        return self.store.spark.sql(sql, **tables)


class Draft(Version):
    """An uncommitted next version, visible only to the run writing it. Its tables may be written concurrently.

    Exiting the `with` block without publishing rolls back the draft by deleting the directories it wrote.
    """

    def __init__(self, base: Version):
        super().__init__(base.store, base.number + 1, copy.deepcopy(base.manifest))
        self.base = base
        self.folder = UniqueFolder(
            self.store.spark, f"{self.store.root}/data", f"{self.number:010d}"
        )
        self.table_folders: list[UniqueFolder] = []
        self._abandoned = True

    def replace(
        self,
        spec: TableSpec,
        df: DataFrame,
        layout: BucketLayout | PartitionLayout | None = None,
    ) -> int:
        """Overwrite the table and return the row count. Also records the next ID if the key is serial.

        The data is not repartitioned, so `df` should already be shuffled to match `layout` if one is given.
        """
        folders, metrics = self._write(spec, df, layout)
        if layout and not metrics["rows"]:
            # For an empty DataFrame, only a write without a layout produces a file containing the schema.
            return self.replace(spec, empty_table(self.store.spark, spec))
        self._declare(spec, folders, layout)
        if spec.is_serial:
            self.manifest.next_ids[spec.name] = metrics["next_id"]
        return metrics["rows"]

    def replace_partitions(
        self, spec: TableSpec, partition_ids: Collection[int], df: DataFrame
    ) -> None:
        """Replace the given partitions with `df`, whose rows may belong to any partition. Others keep their files."""
        if not partition_ids:
            return
        layout = self.partitions(spec)
        retained = [
            path
            for path in self.manifest.folders[spec.name]
            if _parse_partition_number(path) not in partition_ids
        ]
        if retained:
            self._declare(spec, retained + self._write(spec, df, layout)[0], layout)
            self._record_next_id(spec)
        else:
            self.replace(spec, df, layout)

    def append(self, spec: TableSpec, df: DataFrame) -> int:
        """Append rows without rewriting existing files and return their count. Also records the next serial ID.

        Partitioning is preserved. Bucketing is not, so the table is read as unbucketed until it is overwritten.
        """
        if not self.has(spec):
            return self.replace(spec, df)
        layout = self.partitions(spec)
        folders, metrics = self._write(
            spec, layout.gathered(df) if layout else df, layout
        )
        if metrics["rows"]:
            self._declare(spec, self.manifest.folders[spec.name] + folders, layout)
        self._record_next_id(spec)
        return metrics["rows"]

    def join_last_parts(self, spec: TableSpec, num_folders: int) -> None:
        """Compact the latest `num_folders` directories of an unpartitioned, unbucketed table into one."""
        df = self.store.spark.read.schema(spec.schema).parquet(
            *self.paths(spec.name)[-num_folders:]
        )
        self.manifest.folders[spec.name][-num_folders:] = self._write(spec, df)[0]

    def link(self, spec: TableSpec, path: str) -> None:
        """Register external Parquet data as a copy-on-write table. The store never modifies the external files."""
        self._declare(spec, [Folder(self.store.spark, path).uri()])

    def publish(self, notes: Mapping[str, Any] | None = None) -> None:
        """Atomically commit all changes together with `notes`."""
        self.manifest.notes.update(notes or {})
        # After any error other than a write conflict, the manifest may have been written, so keep the data.
        self._abandoned = False
        try:
            self.store.versions.append(asdict(self.manifest), after=self.base.number)
        except FileExistsError as error:
            self._abandoned = True
            raise ConcurrentRun(
                f"{self.store.root} has changed since this run began"
            ) from error
        self.store.published(self)

    def _declare(
        self,
        spec: TableSpec,
        folders: list[str],
        layout: BucketLayout | PartitionLayout | None = None,
    ) -> None:
        manifest = self.manifest
        manifest.schemas[spec.name] = ", ".join(
            f"`{col.name}` {col.type.simpleString()}" for col in spec.fields
        )
        manifest.folders[spec.name] = folders
        for metadata in (manifest.next_ids, manifest.buckets, manifest.partitions):
            metadata.pop(spec.name, None)
        if layout:
            (
                manifest.buckets
                if isinstance(layout, BucketLayout)
                else manifest.partitions
            )[spec.name] = asdict(layout)

    def _record_next_id(self, spec: TableSpec) -> None:
        if spec.is_serial:
            self.manifest.next_ids[spec.name] = self.next_id(spec)

    def _write(
        self,
        spec: TableSpec,
        df: DataFrame,
        layout: BucketLayout | PartitionLayout | None = None,
    ) -> tuple[list[str], dict[str, Any]]:
        """Write `df` and return the new directories and observed metrics. Empty partitions get no directory."""
        table_folder = UniqueFolder(self.store.spark, self.folder.path, spec.name)
        self.table_folders.append(table_folder)
        relative_path = f"data/{self.folder.name}/{table_folder.name}"
        typed_df = df.selectExpr(
            *(f"CAST(`{col.name}` AS {col.type.simpleString()})" for col in spec.fields)
        )
        metric_exprs = [count("*").alias("rows")]
        if spec.is_serial:
            metric_exprs.append(next_id(spec.key).alias("next_id"))
        if isinstance(layout, PartitionLayout):
            metric_exprs.append(collect_set(layout.number).alias("partitions"))
        observed_df = typed_df.observe(observation := Observation(), *metric_exprs)
        if layout:
            layout.write(observed_df, table_folder.path)
        else:
            observed_df.write.parquet(table_folder.path)
        metrics = observation.get
        if isinstance(layout, PartitionLayout):
            return [
                f"{relative_path}/{PARTITION}={number}"
                for number in sorted(metrics["partitions"])
            ], metrics
        return [relative_path], metrics

    def __enter__(self) -> Draft:
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self._abandoned:
            self.folder.remove()


class TableStore:
    """A set of versioned tables under one root directory, with one writer at a time and any number of readers.

    `keep_versions` limits disk usage in long-running services: this instance deletes the directories it wrote once
    none of the latest `keep_versions` versions references them. Directories written by other runs are never deleted.
    """

    def __init__(
        self, spark: SparkSession, root: str, keep_versions: int | None = None
    ):
        if keep_versions is not None and keep_versions < 1:
            raise ValueError("the current version has to be kept")
        self.spark = spark
        self.root = Folder(spark, root).uri()
        self.versions = Journal(spark, f"{self.root}/versions")
        self._keep_versions = keep_versions
        self._own_folders: list[UniqueFolder] = []

    def current(self) -> Version:
        return self.version(self.versions.last_number())

    def version(self, number: int) -> Version:
        """Return a published version. Version 0 is the empty store before the first commit."""
        return Version(
            self,
            number,
            Manifest(**self.versions.get(number)) if number else Manifest(),
        )

    def draft(self) -> Draft:
        return Draft(self.current())

    def published(self, draft: Draft) -> None:
        """Refresh views and apply the retention policy. Called by a draft after it commits."""
        refresh_views(draft)
        if self._keep_versions is None:
            return
        # Track table directories individually so a long-lived partition does not block cleanup of its run's other tables.
        self._own_folders += [*draft.table_folders, draft.folder]
        retained_manifests = islice(self.versions.newest_first(), self._keep_versions)
        paths = (
            path
            for record in retained_manifests
            for folders in record["folders"].values()
            for path in folders
        )
        referenced_names = {name for path in paths for name in path.split("/")}
        for folder in [
            folder
            for folder in self._own_folders
            if folder.name not in referenced_names
        ]:
            folder.remove()
            self._own_folders.remove(folder)


def _parse_partition_number(path: str) -> int:
    return int(path.rpartition("=")[2])
