"""A directory-based table store with atomic multi-table commits.

Spark's overwrite mode deletes a table before it writes the new one, and cannot span multiple tables.
A job that fails midway would leave readers with no data, or with a mix of two runs. Instead, each
transaction writes its files to a new folder and then publishes a small JSON commit file that lists
the folders of each table::

    <root>/_commits/0000000002.json                  the latest commit defines the current snapshot
    <root>/manifest.json                             the same snapshot at a fixed path, for consumers
    <root>/0000000002-1f0c9a7e/<table>/part-*        ordinary Parquet, CSV or text files

Committed files are never modified or deleted; :meth:`Store.superseded` lists those that a retention
job may clean up. A store supports only one writer at a time.
"""

from __future__ import annotations

import copy
import json
import re
import uuid
from collections.abc import Collection, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, collect_set, lit
from pyspark.sql.types import StructType

from cellarbook.errors import InputError, ConcurrentCommitError
from cellarbook.operators.combining import Aggregates, aggregate_by, union_by_name
from cellarbook.operators.joins import prune_history, splittable_join
from cellarbook.session import materialize_with_metrics, create_scratch_folder
from cellarbook.sources.formats import PARQUET, read_files, write_files
from cellarbook.sources.location import Location
from cellarbook.sources.manifest import MANIFEST, get_published_tables

# Partition label for null partition values and for unpartitioned tables.
NO_PARTITION = "none"
CONCURRENT_WRITES = 4
FOLDERS_PER_RUN = 16

_PARTITION_COLUMN = "partition"
_TRANSACTION_FOLDER_PATTERN = r"([0-9]{10})-[0-9a-f]{8}"


def partition_label(value: Column) -> Column:
    """Return a value's partition label. Values must be simple and low-cardinality, e.g. days, months or quarters."""
    return coalesce(value.cast("string"), lit(NO_PARTITION))


class Snapshot:
    """A read-only view of the tables as of one commit."""

    def __init__(self, spark: SparkSession, root: Location, commit: dict[str, Any]):
        self.spark = spark
        self.root = root
        self._commit = commit

    @property
    def notes(self) -> dict[str, Any]:
        """Small JSON metadata that a job commits with its tables, such as its progress."""
        return self._commit["notes"]

    @property
    def loads(self) -> list[str]:
        """The names of the completed loads, oldest first."""
        return self._commit["loads"]

    def table_names(self) -> list[str]:
        return sorted(self._commit["tables"])

    def partitions(self, table: str) -> list[str]:
        return sorted(self._entry(table).get("partitions", {}))

    def folders(
        self, table: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return a table's data folders, optionally restricted to the given partitions."""
        return [
            f"{self.root.uri}/{folder}"
            for label, folders in self._entry(table).get("partitions", {}).items()
            if partitions is None or label in partitions
            for folder in folders
        ]

    def read(
        self,
        table: str,
        *,
        like: DataFrame | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read a table. If it does not exist, return an empty DataFrame with the schema of ``like``, if given."""
        entry = self._entry(table)
        if entry:
            schema = StructType.fromJson(entry["schema"])
            return read_files(
                self.spark, self.folders(table, partitions), entry["format"], schema
            )
        if like is None:
            raise InputError(f"The store {self.root.uri} has no table {table}")
        return like.limit(0)

    def _entry(self, table: str) -> dict[str, Any]:
        return self._commit["tables"].get(table, {})

    def _version(self, folder: str) -> int:
        """Return the version of the transaction that wrote a folder."""
        return int(
            re.match(
                _TRANSACTION_FOLDER_PATTERN, folder.removeprefix(f"{self.root.uri}/")
            )[1]
        )


class Store(Snapshot):
    """The tables under ``root``, as of the latest commit when the store was opened or last written.

    Without a root, a temporary store is created in the shared folder and lasts until the application exits.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        location = Location(spark, root or create_scratch_folder(spark, "store"))
        super().__init__(
            spark, location, {"version": 0, "tables": {}, "loads": [], "notes": {}}
        )
        commits = [
            name for name in (self.root / "_commits").names() if name.endswith(".json")
        ]
        if commits:
            self._commit = json.loads(
                (self.root / f"_commits/{commits[-1]}").read_text()
            )

    @contextmanager
    def transaction(self, load_name: str | None = None) -> Iterator[Transaction]:
        """Stage writes and commit them atomically if the block exits without an error.

        ``load_name`` is recorded in the same commit, so a job can check whether a load was already applied.
        Files from a failed transaction are never visible and are deleted when the application exits.
        """
        draft = copy.deepcopy(self._commit)
        draft["version"] += 1
        if load_name is not None:
            draft["loads"].append(load_name)
        name = f"{draft['version']:010d}-{uuid.uuid4().hex[:8]}"
        folder = self.root / name
        folder.make_temporary_folder()
        with ThreadPoolExecutor(CONCURRENT_WRITES) as pool:
            transaction = Transaction(self.spark, self.root, draft, name, pool)
            yield transaction
            transaction.wait()

        pending_commit = self.root / f"_commits/{name}.pending"
        pending_commit.write_text(json.dumps(draft))
        folder.keep()
        try:
            pending_commit.move_to(self.root / f"_commits/{draft['version']:010d}.json")
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"The store {self.root.uri} changed since it was opened"
            ) from error
        self._commit = draft
        (self.root / MANIFEST).replace_text(
            self._manifest(), self.root / f"_commits/{name}.manifest"
        )

    def superseded(self) -> list[str]:
        """List folders from earlier or aborted transactions that no current table or manifest entry references."""
        in_use = [
            f"{folder}/"
            for table in self.table_names()
            for folder in self.folders(table)
        ]
        published = (
            folder
            for entry in get_published_tables(self.root).values()
            for folder in entry["folders"]
        )
        in_use += [f"{self.root.uri}/{folder}/" for folder in published]

        def find_unused(location: Location) -> list[str]:
            if not any(folder.startswith(f"{location.uri}/") for folder in in_use):
                return [location.uri]
            children = (
                []
                if f"{location.uri}/" in in_use
                else [name for name in location.names() if name != "_SUCCESS"]
            )
            return [
                folder for name in children for folder in find_unused(location / name)
            ]

        paths = [
            self.root / name
            for name in self.root.names()
            if re.fullmatch(_TRANSACTION_FOLDER_PATTERN, name)
        ]
        return [
            uri
            for path in paths
            if self._version(path.uri) <= self._commit["version"]
            for uri in find_unused(path)
        ]

    def _manifest(self) -> str:
        tables = {
            table: {
                "format": entry["format"],
                "folders": [
                    folder
                    for folders in entry["partitions"].values()
                    for folder in folders
                ],
                "schema": entry["schema"],
            }
            for table, entry in sorted(self._commit["tables"].items())
        }
        return json.dumps({"version": self._commit["version"], "tables": tables})


class Transaction(Snapshot):
    """A set of concurrent table writes. Reads see the transaction's own uncommitted writes."""

    def __init__(
        self,
        spark: SparkSession,
        root: Location,
        draft: dict[str, Any],
        name: str,
        pool: ThreadPoolExecutor,
    ):
        super().__init__(spark, root, draft)
        self._name = name
        self._pool = pool
        self._writes: dict[str, Future] = {}

    def replace(self, table: str, df: DataFrame, file_format: str = PARQUET) -> None:
        """Overwrite the table with ``df``."""
        self._write(table, df, file_format, None, self.folders(table))

    def append(
        self, table: str, df: DataFrame, partition: Column | None = None
    ) -> None:
        """Append ``df`` to the table.

        To keep a stream from accumulating one folder per batch, an append periodically compacts a run of
        existing folders into its output. Each row is rewritten a logarithmic number of times.
        """
        to_compact = [
            uri
            for label in self.partitions(table)
            for uri in self._even_run(self.folders(table, [label]))
        ]
        if to_compact:
            df = union_by_name(
                df, read_files(self.spark, to_compact, PARQUET, df.schema)
            )
        self._write(table, df, PARQUET, partition, to_compact)

    def replace_partitions(
        self, table: str, df: DataFrame, partition: Column, labels: Collection[str]
    ) -> None:
        """Drop the partitions in ``labels`` and append ``df``, leaving all other files unchanged."""
        self._write(table, df, PARQUET, partition, self.folders(table, labels))

    def merge(
        self,
        table: str,
        updates: DataFrame,
        keys: Sequence[str],
        aggs: Aggregates,
        partition: Column | None = None,
    ) -> None:
        """Upsert ``updates``, combining existing and new values into one row per key with per-column aggregates.

        If ``partition`` is given, the keys are scanned to find the affected partitions, and only those are
        rewritten. A row may move to another partition.
        """
        updates = updates.select(*keys, *aggs)
        affected = self.partitions(table)
        if partition is not None and affected:
            updates, metrics = materialize_with_metrics(updates)
            existing = prune_history(self.read(table), updates, metrics["count"], keys)
            matched = splittable_join(
                existing, updates.select(*keys), keys, "left_semi"
            )
            affected = matched.agg(collect_set(partition_label(partition))).first()[0]
        merged = aggregate_by(
            union_by_name(self.read(table, like=updates, partitions=affected), updates),
            keys,
            aggs,
        )
        self._write(table, merged, PARQUET, partition, self.folders(table, affected))

    def merge_in_place(
        self,
        table: str,
        updates: DataFrame,
        keys: Sequence[str],
        aggs: Aggregates,
        partition: Column,
    ) -> None:
        """Upsert like :meth:`merge`, reading only the partitions in ``updates``. Keys must never change partition."""
        labels = collect_set(partition_label(partition))
        updates, metrics = materialize_with_metrics(
            updates.select(*keys, *aggs), touched=labels
        )
        existing = self.read(table, like=updates, partitions=metrics["touched"])
        merged = aggregate_by(union_by_name(existing, updates), keys, aggs)
        self.replace_partitions(table, merged, partition, metrics["touched"])

    def wait(self) -> None:
        """Wait for all submitted writes and propagate any failure."""
        for future in self._writes.values():
            future.result()

    def _entry(self, table: str) -> dict[str, Any]:
        if table in self._writes:
            self._writes[table].result()
        return super()._entry(table)

    def _even_run(self, folders: list[str]) -> list[str]:
        """Select the latest folders for compaction.

        Requires ``FOLDERS_PER_RUN`` folders, the oldest of which spans at most twice their mean number of commits.
        """
        if len(folders) < FOLDERS_PER_RUN:
            return []
        base_version, first_version, *_, last_version = [
            0,
            *map(self._version, folders),
        ][-FOLDERS_PER_RUN - 1 :]
        mean_span = (last_version - base_version) / FOLDERS_PER_RUN
        return (
            folders[-FOLDERS_PER_RUN:]
            if first_version - base_version <= 2 * mean_span
            else []
        )

    def _write(
        self,
        table: str,
        df: DataFrame,
        file_format: str,
        partition: Column | None,
        folders_to_drop: Collection[str],
    ) -> None:
        if table in self._writes:
            raise ValueError(f"The table {table} is written twice in one transaction")
        partitions = {}
        for label, folders in self._entry(table).get("partitions", {}).items():
            if retained := [
                folder
                for folder in folders
                if f"{self.root.uri}/{folder}" not in folders_to_drop
            ]:
                partitions[label] = retained

        def write_table() -> None:
            for label, folder in self._write_folders(
                f"{self._name}/{table}", df, file_format, partition
            ).items():
                partitions.setdefault(label, []).append(folder)
            entry = {
                "format": file_format,
                "schema": df.schema.jsonValue(),
                "partitions": partitions,
            }
            self._commit["tables"][table] = entry

        self._writes[table] = self._pool.submit(
            inheritable_thread_target(self.spark)(write_table)
        )

    def _write_folders(
        self, folder: str, df: DataFrame, file_format: str, partition: Column | None
    ) -> dict[str, str]:
        """Write the data files and return a mapping from partition label to new folder."""
        target = self.root / folder
        if partition is None:
            write_files(df, target.uri, file_format)
            return {NO_PARTITION: folder}
        write_files(
            df.withColumn(_PARTITION_COLUMN, partition_label(partition)),
            target.uri,
            file_format,
            _PARTITION_COLUMN,
        )
        prefix = f"{_PARTITION_COLUMN}="
        return {
            name.removeprefix(prefix): f"{folder}/{name}"
            for name in target.names()
            if name.startswith(prefix)
        }


def save_table(table: str, df: DataFrame, root: str | None = None) -> DataFrame:
    """Overwrite a Parquet table in the store at ``root`` and read it back."""
    store = Store(df.sparkSession, root)
    with store.transaction() as transaction:
        transaction.replace(table, df)
    return store.read(table)
