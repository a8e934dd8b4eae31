"""Atomic publishing of a job's tables and reports.

Parquet directories cannot be updated in place or replaced as a group. A job therefore writes all its output to a new
release directory and, once every write has succeeded, commits a small numbered manifest of the table locations::

    <root>/000000002-1f3a9c0e/dividend_ledger/part-...parquet
    <root>/000000002-1f3a9c0e/payments/part-...parquet
    <root>/manifests/000000002.json

Readers use the latest manifest. An incomplete run commits no manifest, so its writes are never visible. Files are
never overwritten or deleted, which also lets a job read the table that it is replacing.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, as_completed
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import asdict, dataclass, replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.types import StructType

from scripdesk.functions.columns import alias_columns, quoted
from scripdesk.operators.joins import (
    estimate_input_bytes,
    is_broadcastable,
    lookup_join,
)
from scripdesk.scratch import NO_SUCCESS_FILE_OPTIONS, new_scratch_path
from scripdesk.session import temporary_settings
from scripdesk.sources.folders import Folder

log = logging.getLogger(__name__)

# Reader and writer options per format. CSV preserves surrounding whitespace and doubles quotes, as spreadsheets expect.
FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

# Let AQE size the partitions of cached DataFrames by data volume, as it does for other queries.
ADAPTIVE_CACHE = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}

RELEASE_FOLDER = r"[0-9]{9}-[0-9a-f]{8}"
PARALLEL_WRITES = 4
LOGGED_ERRORS = 20

# An upsert writes only the changed rows, as a change set. After MAX_CHANGE_SETS, the next upsert compacts them into
# one, or rewrites the full table if they have reached REWRITE_SHARE of its size.
MAX_CHANGE_SETS = 24
REWRITE_SHARE = 0.25


@dataclass(frozen=True)
class ManifestEntry:
    """Metadata for one table: its directory, partitions reused from earlier releases (``kept``) and change sets."""

    folder: str
    schema: dict
    format: str = "parquet"
    key: Sequence[str] = ()
    changes: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    kept: Sequence[str] = ()


class Store:
    """The published output of a job under ``root``, or under a new scratch directory if none is given."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = Folder(spark, root or new_scratch_path(spark, "output"))
        self._manifests = Folder(spark, self.root.path("manifests"))
        self._latest: tuple[int, dict[str, ManifestEntry]] = (0, {})

    def names(self) -> list[str]:
        """Return the sorted names of the published tables and reports."""
        return sorted(self._current()[1])

    def read(self, name: str) -> DataFrame:
        """Read the latest published version of a table."""
        return self.load(self._current()[1][name])

    def find(self, name: str) -> DataFrame | None:
        """Read a table, or return None if it has not been published yet."""
        entry = self._current()[1].get(name)
        return self.load(entry) if entry else None

    def path(self, name: str) -> str:
        """Return the directory of a report, or the one that a table was last written to."""
        return self.paths()[name]

    def paths(self) -> dict[str, str]:
        """Return the ``path`` of every published table and report, keyed by name."""
        return {
            name: self.root.path(entry.folder)
            for name, entry in self._current()[1].items()
        }

    def superseded(self) -> list[str]:
        """List the release directories that no published table references, for cleanup by a retention policy."""
        number, entries = self._current()
        folders = (
            folder
            for entry in entries.values()
            for folder in (entry.folder, *entry.kept, *entry.changes)
        )
        referenced = {folder.split("/")[0] for folder in folders}
        releases = (
            [name for name in self.root.names() if re.fullmatch(RELEASE_FOLDER, name)]
            if number
            else []
        )
        return [
            self.root.path(name)
            for name in releases
            if name not in referenced and int(name.split("-")[0]) <= number
        ]

    @contextmanager
    def release(self) -> Iterator[Release]:
        """Group the writes in a ``with`` block and commit them atomically on exit. Other tables are unchanged.

        Raises ``FileExistsError`` if a concurrent run has committed first.
        """
        number, entries = self._current()
        release = Release(self, number + 1, entries)
        try:
            yield release
            release.wait()
        finally:
            release.close()
        manifest = {name: asdict(entry) for name, entry in release.entries.items()}
        self._manifests.create_text(
            _manifest_name(release.number), json.dumps(manifest)
        )
        self._latest = (release.number, release.entries)
        log.info("Published release %d of %s", release.number, self.root.location)

    def load(self, entry: ManifestEntry) -> DataFrame:
        """Load a manifest entry, merging change sets on read. Each changed key uses its latest change set."""
        schema = StructType.fromJson(entry.schema)
        options = FORMAT_OPTIONS[entry.format]
        if entry.kept:
            options = {
                **options,
                "basePath": self.root.location,
                "ignoreInvalidPartitionPaths": "true",
            }
        paths = [self.root.path(folder) for folder in (entry.folder, *entry.kept)]
        df = self.spark.read.load(paths, entry.format, schema, **options)
        if entry.changes:
            changes = self.load_changes(entry)
            versions = df.unionByName(
                changes.filter("_is_row"), allowMissingColumns=True
            )
            df = _get_latest_versions(versions, changes, entry.key)
        return df if df.columns == schema.names else df.select(*quoted(schema.names))

    def load_changes(self, entry: ManifestEntry) -> DataFrame:
        """Load an entry's change sets, tagged with ``_release``. A row without ``_is_row`` is a tombstone for its key."""
        change_schema = (
            StructType.fromJson(entry.schema)
            .add("_release", "long")
            .add("_is_row", "boolean")
        )
        return self.spark.read.schema(change_schema).parquet(
            *map(self.root.path, entry.changes)
        )

    def _current(self) -> tuple[int, dict[str, ManifestEntry]]:
        # Manifest numbers are consecutive, so two existence checks avoid a listing that grows with every release.
        cached_number = self._latest[0]
        if not self._manifests.exists(
            _manifest_name(cached_number + 1)
        ) and self._manifests.exists(_manifest_name(cached_number)):
            return self._latest
        name = self._manifests.last_name("*.json")
        if name and (number := int(name.removesuffix(".json"))) != cached_number:
            manifest = json.loads(self._manifests.read_text(name))
            self._latest = (
                number,
                {table: ManifestEntry(**entry) for table, entry in manifest.items()},
            )
        return self._latest


class Release:
    """The writes of one run. They start immediately and run concurrently; ``read`` blocks on the one it needs."""

    def __init__(
        self, store: Store, number: int, entries: Mapping[str, ManifestEntry]
    ) -> None:
        self.number = number
        self.entries = dict(entries)
        self._store = store
        self._folder = f"{number:09}-{uuid.uuid4().hex[:8]}"
        self._pool = ThreadPoolExecutor(PARALLEL_WRITES)
        self._writes: dict[str, Future] = {}
        self._cached: list[DataFrame] = []

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        format: str = "parquet",
    ) -> None:
        """Replace a table with ``df``."""
        entry = ManifestEntry(
            f"{self._folder}/{name}",
            df.schema.jsonValue(),
            format,
            partition_by=partition_by,
        )
        self._start(
            {name: entry}, lambda: self._save(df, entry.folder, format, partition_by)
        )

    def replace_parts(
        self,
        name: str,
        base_df: DataFrame,
        column: str,
        values: Sequence[int],
        df: DataFrame,
    ) -> None:
        """Publish ``base_df`` partitioned by an integer ``column``, replacing the partitions in ``values`` with ``df``.

        If ``base_df`` is the currently published table, its other partitions are reused. Otherwise they are copied.
        """
        entry = self.entries.get(name)
        reused_partitions = []
        if (
            entry
            and list(entry.partition_by) == [column]
            and not entry.changes
            and _is_equivalent(base_df, self._store.load(entry))
        ):
            children = Folder(
                self._store.spark, self._store.root.path(entry.folder)
            ).names()
            partitions = [
                *entry.kept,
                *(
                    f"{entry.folder}/{child}"
                    for child in children
                    if child.startswith(f"{column}=")
                ),
            ]
            reused_partitions = [
                path
                for path in partitions
                if not path.endswith(tuple(f"/{column}={value}" for value in values))
            ]
        else:
            df = df.unionByName(
                base_df.filter(~col(column).isin(values) | isnull(column))
            )
        self.replace(name, df.hint("rebalance", column), [column])
        self.entries[name] = replace(self.entries[name], kept=reused_partitions)

    def export(self, name: str, df: DataFrame, partition_by: Sequence[str]) -> None:
        """Replace a set of CSV reports, writing one directory per partition with a single file unless it is large."""
        self.replace(name, df.hint("rebalance", *partition_by), partition_by, "csv")

    def replace_split(
        self,
        names: Mapping[str, str],
        df: DataFrame,
        label_col: str,
        format: str = "parquet",
    ) -> None:
        """Replace several tables in one pass. ``names`` maps each value of ``label_col`` to a table name.

        A table whose label has no rows is replaced with an empty table.
        """
        parent = f"{self._folder}/{min(names.values())}-split"
        empty_df = df.drop(label_col).limit(0)
        schema = empty_df.schema.jsonValue()
        entries = {
            name: ManifestEntry(f"{parent}/{label_col}={label}", schema, format)
            for label, name in names.items()
        }

        def write() -> None:
            self._save(df, parent, format, [label_col])
            for entry in entries.values():
                if not self._store.root.exists(entry.folder):
                    self._save(empty_df, entry.folder, format)

        self._start(entries, write)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        cleared: DataFrame | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Replace all rows for each key in ``df`` or ``cleared``, leaving other keys unchanged.

        Keys need not be unique: a site's month, for example, has many rows. Keys that appear only in ``cleared`` are
        deleted. New columns are added to the table schema.
        """
        entry = self.entries.get(name)
        if entry is None:
            self.replace(name, df, partition_by)
            return
        if entry.changes and list(entry.key) != list(key):
            raise ValueError(f"{name} is kept by the key {', '.join(entry.key)}.")
        changes = df.withColumn("_is_row", lit(True))
        if cleared is not None:
            changes = changes.unionByName(
                cleared.select(*key), allowMissingColumns=True
            )
        old_schema = StructType.fromJson(entry.schema)
        schema = StructType(
            [
                *old_schema,
                *(field for field in df.schema if field.name not in old_schema.names),
            ]
        ).jsonValue()
        updated_entry = replace(
            entry,
            schema=schema,
            key=key,
            changes=[*entry.changes, f"{self._folder}/{name}-changes"],
        )
        rewritten_entry = compacted_entry = None
        if len(updated_entry.changes) > MAX_CHANGE_SETS:
            table_bytes = estimate_input_bytes(
                self._store.load(replace(entry, changes=()))
            )
            if (
                estimate_input_bytes(self._store.load_changes(entry))
                >= REWRITE_SHARE * table_bytes
            ):
                rewritten_entry = ManifestEntry(
                    f"{self._folder}/{name}", schema, partition_by=partition_by
                )
            else:
                compacted_entry = replace(
                    updated_entry, changes=[f"{self._folder}/{name}-merged"]
                )

        def write() -> None:
            self._save(
                changes.withColumn("_release", lit(self.number).cast("bigint")),
                updated_entry.changes[-1],
            )
            if rewritten_entry:
                self._save(
                    self._store.load(updated_entry),
                    rewritten_entry.folder,
                    partition_by=partition_by,
                )
            elif compacted_entry:
                all_changes = self._store.load_changes(updated_entry)
                self._save(
                    _get_latest_versions(all_changes, all_changes, key),
                    compacted_entry.changes[0],
                )

        self._start({name: rewritten_entry or compacted_entry or updated_entry}, write)

    def report_errors(self, name: str, errors: DataFrame) -> None:
        """Replace a table of skipped records, and log its first rows as errors."""
        entry = ManifestEntry(f"{self._folder}/{name}", errors.schema.jsonValue())

        def write() -> None:
            self._save(errors, entry.folder)
            error_sample = self._store.load(entry).take(LOGGED_ERRORS + 1)
            for error in error_sample[:LOGGED_ERRORS]:
                log.error("%s: %s", name, error.asDict())
            if len(error_sample) > LOGGED_ERRORS:
                log.error(
                    "%s: the full list is in %s",
                    name,
                    self._store.root.path(entry.folder),
                )

        self._start({name: entry}, write)

    def cache(self, df: DataFrame) -> DataFrame:
        """Eagerly cache a DataFrame for reuse across writes until the release ends. Lost blocks are recomputed."""
        with temporary_settings(df.sparkSession, ADAPTIVE_CACHE):
            self._cached.append(df.persist())
        df.select().write.save(format="noop", mode="append")
        return df

    def share(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame unless its input is so small that recomputing it in each concurrent write is faster."""
        return df if is_broadcastable(df) else self.cache(df)

    def read(self, name: str) -> DataFrame:
        """Read a table, including this release's uncommitted writes."""
        if name in self._writes:
            self._writes[name].result()
        return self._store.load(self.entries[name])

    def wait(self) -> None:
        """Wait for every write started so far, and raise the first failure."""
        for future in as_completed(self._writes.values()):
            future.result()

    def close(self) -> None:
        """Cancel any writes still outstanding after a failure, and unpersist the cached DataFrames."""
        self._pool.shutdown(wait=False, cancel_futures=True)
        self._store.spark.sparkContext.cancelJobsWithTag(self._folder)
        self._pool.shutdown()
        for df in reversed(self._cached):
            df.unpersist()

    def _start(
        self, entries: Mapping[str, ManifestEntry], write: Callable[[], None]
    ) -> None:
        if duplicate_names := entries.keys() & self._writes.keys():
            raise ValueError(f"A release can write {min(duplicate_names)} only once.")

        def write_and_log() -> None:
            self._store.spark.sparkContext.addJobTag(self._folder)
            write()
            for name in entries:
                log.info("Wrote %s", name)

        self.entries.update(entries)
        future = self._pool.submit(
            copy_context().run,
            inheritable_thread_target(self._store.spark)(write_and_log),
        )
        self._writes.update(dict.fromkeys(entries, future))

    def _save(
        self,
        df: DataFrame,
        folder: str,
        format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> None:
        writer = df.write.options(**FORMAT_OPTIONS[format], **NO_SUCCESS_FILE_OPTIONS)
        writer.save(
            self._store.root.path(folder),
            format,
            partitionBy=list(partition_by) or None,
        )


def _manifest_name(number: int) -> str:
    return f"{number:09}.json"


def _get_latest_versions(
    versions: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return each key's rows from the latest release that changed it, or its base rows if it has no changes."""
    latest_releases = changes.groupBy(*key).agg(*alias_columns(_last="max(_release)"))
    return (
        lookup_join(versions, latest_releases, key, nulls_match=True, sparse=True)
        .filter("_release <=> _last")
        .drop("_last")
    )


def _is_equivalent(one: DataFrame, other: DataFrame) -> bool:
    """Check whether two DataFrames have the same columns and equivalent plans, ignoring no-op casts and aliases."""
    left_plan, right_plan = (
        df._jdf.queryExecution().optimizedPlan() for df in (one, other)
    )
    return one.columns == other.columns and left_plan.sameResult(right_plan)
