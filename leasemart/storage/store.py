"""A store of Parquet tables in one folder, with atomic multi-table commits.

A job writes to new subfolders and commits by adding a small release manifest that lists every table's folders.
Readers use the latest release, so they never see partial writes, and a failed job leaves existing tables unchanged.
A store supports only one writer at a time.
"""

import json
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, zeroifnull
from pyspark.sql.types import StructType

from leasemart.operators.key_sets import KeySet
from leasemart.operators.shaping import conform_to_schema
from leasemart.operators.sizing import broadcast_ids_if_small
from leasemart.storage.clustering import prune_files_by_ids, write_clustered
from leasemart.storage.folders import Folder, resolve_output_path, generate_unique_name

RELEASES_DIR = "releases"
MAX_PATCHES = 16
REWRITE_SHARE = 0.25
COMPRESSION = "zstd"

_DRAFT_NAME_PATTERN = re.compile(r"(?P<number>\d{8,})-[0-9a-f]{32}")
_EMPTY_MARKER = "empty"
_RELEASE_NO = "_release_no"
_TOMBSTONE = "_removed"


@dataclass(frozen=True)
class _Table:
    """Table metadata: a base folder plus patch folders whose rows supersede all earlier rows with the same key."""

    schema: dict
    base: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    n_patched_keys: int = 0
    clustered_by: list[str] = field(default_factory=list)

    @property
    def patch_schema(self) -> StructType:
        return (
            StructType.fromJson(self.schema)
            .add(_RELEASE_NO, "long")
            .add(_TOMBSTONE, "boolean")
        )


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.filter(isnull(_TOMBSTONE)).drop(_RELEASE_NO, _TOMBSTONE)


class Release:
    """A snapshot of a store's tables, with the `progress` metadata recorded by the job that wrote it."""

    def __init__(self, spark: SparkSession, folder: Folder, age: int = 0):
        self.spark = spark
        self._folder = folder
        release_files = folder.names(RELEASES_DIR)[::-1]
        manifest = (
            json.loads(folder.read_text(f"{RELEASES_DIR}/{release_files[age]}"))
            if age < len(release_files)
            else {}
        )
        self.number: int = manifest.get("number", 0)
        self.progress: dict = manifest.get("progress", {})
        self._tables = {
            name: _Table(**table) for name, table in manifest.get("tables", {}).items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str) -> DataFrame:
        """Read a table with its patches applied."""
        if name not in self:
            raise KeyError(f"no table {name} in {self._folder.path}")
        table = self._tables[name]
        return self._live_rows(table, table.base + table.patches)

    def look_up(self, name: str, column: str, keys: KeySet) -> DataFrame:
        """Return the rows whose `column` is in `keys`, pruning files if the table is clustered by that column.

        Rows are filtered before the join with the patched keys, which shuffles and sorts them if many keys are patched.
        """
        table = self._tables[name]
        paths = table.base + table.patches
        if keys.ascending is not None:
            folders = [
                Folder(self.spark, self._folder.path_of(folder)) for folder in paths
            ]
            paths = [
                path
                for folder in folders
                for path in prune_files_by_ids(folder, column, keys.ascending)
            ]
        return self._live_rows(table, paths, lambda rows: keys.restrict(rows, column))

    def location(self, name: str) -> str:
        """Return the path of a table's plain Parquet folder. Fails if the table has patches."""
        table = self._tables[name]
        if table.patches:
            raise ValueError(f"table {name} has patches, so no single folder holds it")
        if not table.base:
            self._folder.make(_EMPTY_MARKER)
        return self._folder.path_of(table.base[0] if table.base else _EMPTY_MARKER)

    def folders(self) -> set[str]:
        """Return all data folders referenced by this release."""
        return {
            folder
            for table in self._tables.values()
            for folder in table.base + table.patches
        }

    def _scan(self, schema: StructType, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return conform_to_schema(self.spark.range(0).drop("id"), schema)
        return self.spark.read.schema(schema).parquet(*map(self._folder.path_of, paths))

    def _live_rows(
        self,
        table: _Table,
        paths: Sequence[str],
        row_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        if table.patches:
            return _drop_tombstones(
                self._newest_rows(
                    table, row_filter(self._scan(table.patch_schema, paths))
                )
            )
        return row_filter(self._scan(StructType.fromJson(table.schema), paths))

    def _newest_rows(self, table: _Table, rows: DataFrame) -> DataFrame:
        patches = self._scan(table.patch_schema, table.patches)
        patched_keys = patches.groupBy(table.key).agg(
            F.max(_RELEASE_NO).alias(_RELEASE_NO)
        )
        same_key = [rows[name].eqNullSafe(patched_keys[name]) for name in table.key]
        is_older = zeroifnull(rows[_RELEASE_NO]) < patched_keys[_RELEASE_NO]
        return rows.join(
            broadcast_ids_if_small(patched_keys, table.n_patched_keys),
            [*same_key, is_older],
            "left_anti",
        )


class Draft(Release):
    """An uncommitted release. It reads its own writes, and different tables can be written concurrently."""

    def __init__(self, spark: SparkSession, folder: Folder):
        super().__init__(spark, folder)
        self.before = Release(spark, folder)
        self.number += 1
        self.name = generate_unique_name(f"{self.number:08d}")
        self.file = f"{RELEASES_DIR}/{self.number:012d}.json"
        self.written: list[str] = []

    def create(
        self, name: str, schema: StructType, clustered_by: Sequence[str] = ()
    ) -> None:
        """Create an empty table if it doesn't exist."""
        self._tables.setdefault(
            name, _Table(schema.jsonValue(), clustered_by=list(clustered_by))
        )

    def truncate(self, name: str) -> None:
        """Remove all rows from a table, preserving its schema."""
        self._tables[name] = _Table(self._tables[name].schema)

    def drop(self, name: str) -> None:
        """Drop a table from this release if it exists."""
        self._tables.pop(name, None)

    def replace(
        self, name: str, rows: DataFrame, clustered_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table with `rows` and return a DataFrame backed by the written files.

        Set `clustered_by` to the ID columns used for lookups, most important first.
        """
        base = self._write(name, rows, clustered_by)
        self._tables[name] = _Table(
            rows.schema.jsonValue(), [base], clustered_by=list(clustered_by)
        )
        return self.read(name)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        clear: DataFrame | None = None,
        n_keys: int | None = None,
    ) -> DataFrame:
        """Replace all stored rows whose key is in `rows` or `clear` with `rows`, and return the new rows from disk.

        Readers choose a join strategy based on the number of affected keys. Pass `n_keys` to avoid counting them.
        """
        self.create(name, rows.schema)
        if set(self._tables[name].patches) & set(self.written):
            raise ValueError(f"table {name} can take only one upsert per release")
        if len(self._tables[name].patches) >= MAX_PATCHES:
            self._compact(name)
        if clear is not None:
            rows = rows.unionByName(
                clear.select(*key, lit(True).alias(_TOMBSTONE)),
                allowMissingColumns=True,
            )

        table = self._tables[name]
        patch = self._write(
            name, rows.withColumn(_RELEASE_NO, lit(self.number).cast("long"))
        )
        if n_keys is None:
            n_keys = self._count_keys(table, patch, key)
        if n_keys:
            n_keys += table.n_patched_keys
            self._tables[name] = replace(
                table,
                patches=[*table.patches, patch],
                key=list(key),
                n_patched_keys=n_keys,
            )
        return _drop_tombstones(self._scan(table.patch_schema, [patch]))

    def to_json(self) -> str:
        """Serialize the release manifest to JSON."""
        tables = {name: asdict(table) for name, table in self._tables.items()}
        return json.dumps(
            {"number": self.number, "progress": self.progress, "tables": tables}
        )

    def _compact(self, name: str) -> None:
        """Merge the patches into one, or into the base once they reach `REWRITE_SHARE` of its size."""
        table = self._tables[name]
        base_size, patch_size = (
            sum(map(self._folder.size_of, folders))
            for folders in (table.base, table.patches)
        )
        if patch_size >= REWRITE_SHARE * base_size:
            self.replace(name, self.read(name), table.clustered_by)
        else:
            patches = self._scan(table.patch_schema, table.patches)
            merged_patch = self._write(
                name, self._newest_rows(table, patches), table.clustered_by
            )
            n_keys = self._count_keys(table, merged_patch, table.key)
            self._tables[name] = replace(
                table, patches=[merged_patch], n_patched_keys=n_keys
            )

    def _count_keys(self, table: _Table, patch: str, key: Sequence[str]) -> int:
        return self._scan(table.patch_schema, [patch]).select(*key).distinct().count()

    def _write(
        self, name: str, rows: DataFrame, clustered_by: Sequence[str] = ()
    ) -> str:
        folder = f"{self.name}/{name}.parquet"
        if folder in self.written:
            folder = f"{self.name}/{generate_unique_name(name)}.parquet"
        self.written.append(folder)
        if clustered_by:
            write_clustered(
                rows,
                clustered_by,
                Folder(self.spark, self._folder.path_of(folder)),
                COMPRESSION,
            )
        else:
            rows.write.parquet(self._folder.path_of(folder), compression=COMPRESSION)
        return folder


class TableStore:
    """A folder of versioned tables. An instance deletes data it wrote once the last two releases no longer use it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._published: list[Draft] = []

    def current(self) -> Release:
        """Return the latest release. Use a single release for consistent reads across tables."""
        return Release(self.spark, self.folder)

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest release."""
        return self.current().read(name)

    def superseded(self) -> list[str]:
        """List older release folders that the last two releases don't reference. The operator must expire them."""
        current = self.current()
        previous = Release(self.spark, self.folder, age=1)
        referenced = {
            folder.split("/")[0] for folder in current.folders() | previous.folders()
        }
        matches = filter(None, map(_DRAFT_NAME_PATTERN.fullmatch, self.folder.names()))
        older_folders = [
            match[0] for match in matches if int(match["number"]) < previous.number
        ]
        return [
            self.folder.path_of(name)
            for name in older_folders
            if name not in referenced
        ]

    def create(self, schemas: Mapping[str, StructType]) -> None:
        """Create and publish an empty table for each name that doesn't exist yet."""
        with self.publishing() as draft:
            for name, schema in schemas.items():
                draft.create(name, schema)

    @contextmanager
    def publishing(self) -> Iterator[Draft]:
        """Stage changes to any number of tables and commit them atomically if the block succeeds."""
        draft = Draft(self.spark, self.folder)
        previous_folders = draft.folders()
        initial_manifest = draft.to_json()
        try:
            yield draft
        except BaseException:
            self.folder.remove(draft.name)
            raise
        if draft.to_json() == initial_manifest and not draft.written:
            return
        self.folder.make(RELEASES_DIR)
        self.folder.publish_text(draft.file, draft.to_json())
        self._published.append(draft)
        self._remove_superseded(previous_folders | draft.folders())

    def _remove_superseded(self, referenced: set[str]) -> None:
        for draft in self._published[:-2]:
            for folder in set(draft.written) - referenced:
                self.folder.remove(folder)
                draft.written.remove(folder)
            if not draft.written:
                self.folder.remove(draft.name)
                self.folder.remove(draft.file)
                self._published.remove(draft)


def open_store(spark: SparkSession, output_dir: str | None, label: str) -> TableStore:
    """Open the store at `output_dir` if given, otherwise a new store in the shared folder."""
    return TableStore(spark, resolve_output_path(spark, output_dir, label))


def publish_table(name: str, rows: DataFrame, output_dir: str | None) -> DataFrame:
    """Publish `rows` as a table and return a DataFrame backed by the written files."""
    with open_store(rows.sparkSession, output_dir, name).publishing() as draft:
        return draft.replace(name, rows)
