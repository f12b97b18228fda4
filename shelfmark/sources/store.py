"""A Parquet table store with atomic multi-table commits.

Spark writes every change to new files. A small JSON manifest then lists the files that make up each table,
and readers use the latest manifest. An interrupted job therefore leaves the previous snapshot intact, and no
file is ever overwritten or deleted. The manifest also holds idempotency markers (``marks``), which record the
applied batches so that a rerun can skip them. A store supports only one writer at a time.
"""

from __future__ import annotations

import copy
import json
import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from posixpath import basename

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from shelfmark.model import Library
from shelfmark.operators.frames import (
    COMPACT_CODEC,
    materialize,
    union_by_name,
    temporary_tables,
)
from shelfmark.operators.joins import fits_broadcast, build_key_range_filter
from shelfmark.session import new_scratch_path, setting
from shelfmark.sources.files import Folder, escape_glob

logger = logging.getLogger(__name__)

MANIFESTS_DIR = "_manifests"

# A very high file open cost stops Spark from packing multiple files into one task.
ONE_FILE_PER_TASK = ("spark.sql.files.openCostInBytes", str(2**40))


class Snapshot:
    """A point-in-time view of a store's tables."""

    def __init__(self, spark: SparkSession, folder: Folder, manifest: dict):
        self.spark = spark
        self.folder = folder
        self._manifest = manifest

    def __contains__(self, name: str) -> bool:
        return name in self._manifest["tables"]

    @property
    def tables(self) -> list[str]:
        return sorted(self._manifest["tables"])

    @property
    def artifacts(self) -> dict[str, str]:
        """The current directory of each non-table artifact, such as a model."""
        return {
            name: self.folder.path(part)
            for name, part in sorted(self._manifest["artifacts"].items())
        }

    @property
    def paths_in_use(self) -> list[str]:
        """All paths this snapshot references. Any others are left over from earlier snapshots or interrupted jobs."""
        parts = [
            part
            for entry in self._manifest["tables"].values()
            for part in entry["parts"]
        ]
        return sorted([*map(self.folder.path, parts), *self.artifacts.values()])

    @property
    def marks(self) -> list[str]:
        return sorted(self._manifest["marks"])

    def mark(self, name: str) -> int | None:
        return self._manifest["marks"].get(name)

    def read(self, name: str) -> DataFrame:
        return self._scan(self._schema(name), *self._manifest["tables"][name]["parts"])

    def over(self, fallback: Library) -> Library:
        """Return a library of this snapshot's tables, reading any missing tables from ``fallback``."""
        snapshot = Snapshot(self.spark, self.folder, copy.deepcopy(self._manifest))
        return Library(
            lambda name: snapshot.read(name) if name in snapshot else fallback[name]
        )

    def register_views(self, prefix: str = "") -> None:
        """Register each table as a temporary view for ``spark.sql``, with an optional name prefix."""
        for name in self.tables:
            self.read(name).createOrReplaceTempView(prefix + name)

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._manifest["tables"][name]["schema"])

    def _scan(self, schema: StructType, *parts: str) -> DataFrame:
        if not parts:
            return (
                self.spark.range(0)
                .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
                .limit(0)
            )
        return self.spark.read.schema(schema).parquet(
            *(escape_glob(self.folder.path(part)) for part in parts)
        )


class Transaction(Snapshot):
    """A set of changes that stay invisible to other readers until they are all committed.

    Each write returns a DataFrame backed by the new files, so downstream steps do not recompute its rows.
    """

    def declare(
        self,
        name: str,
        schema: StructType,
        sorted_by: Sequence[str] = (),
        bloom_filter_on: str | None = None,
    ) -> None:
        """Create an empty table if it does not exist. All later writes use the layout specified here.

        Sorting enables file skipping based on min/max statistics, and a Bloom filter enables row group
        skipping on a second column. A unique final sort column spreads even a heavily skewed key over many files.
        """
        layout = {"sorted_by": list(sorted_by), "bloom_filter_on": bloom_filter_on}
        self._manifest["tables"].setdefault(
            name, {"schema": schema.jsonValue(), "parts": [], **layout}
        )

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        self.declare(name, df.schema)
        part = self._write(name, df)
        self._manifest["tables"][name].update(
            schema=df.schema.jsonValue(), parts=[part]
        )
        return self._scan(df.schema, part)

    def append(self, name: str, df: DataFrame, in_order: bool = False) -> DataFrame:
        """Append rows. Their keys must not already exist in the table.

        Set ``in_order`` to skip the shuffle if the input files are already range-partitioned by the table's sort key.
        """
        self.declare(name, df.schema)
        self._check_columns(name, df)
        with setting(self.spark, *ONE_FILE_PER_TASK) if in_order else nullcontext():
            part = self._write(name, df, in_order)
        self._manifest["tables"][name]["parts"].append(part)
        return self._scan(df.schema, part)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        remove: Column | None = None,
    ) -> DataFrame:
        """Upsert one row per key, and delete the keys whose incoming row matches ``remove``.

        Only files that contain an incoming key are rewritten. Returns the upserted rows,
        including any columns that are not in the table schema.
        """
        self.declare(name, df.schema)
        self._check_columns(name, df)
        changes = materialize(df)
        schema = self._schema(name)
        entry = self._manifest["tables"][name]
        upserts = changes if remove is None else changes.where(~remove.eqNullSafe(True))
        if changes.isEmpty():
            return upserts
        affected_files, unaffected_files = self._split_files(name, changes, list(keys))
        unchanged_df = self._scan(schema, *affected_files).join(
            changes, list(keys), "left_anti"
        )
        merged_df = union_by_name([unchanged_df, upserts]).select(*schema.names)
        # A sort or a shuffle join already coalesces the output, so rebalance only if neither prevents small files.
        is_coalesced = entry["sorted_by"] or (
            affected_files and not fits_broadcast(changes.select(*keys))
        )
        output_df = merged_df if is_coalesced else merged_df.hint("rebalance")
        entry["parts"] = [*unaffected_files, self._write(name, output_df)]
        return upserts

    def new_artifact(self, name: str) -> str:
        """Register and return a new output path for an artifact, superseding any previous one with that name."""
        self._manifest["artifacts"][name] = self._new_part(name)
        logger.info("Writing %s to %s", name, self.artifacts[name])
        return self.artifacts[name]

    def set_mark(self, name: str, value: int = 1) -> None:
        self._manifest["marks"][name] = value

    def _split_files(
        self, name: str, changes: DataFrame, keys: list[str]
    ) -> tuple[list[str], list[str]]:
        """Split the table's files into those that contain a key from ``changes`` and those that do not.

        Matching by base name is safe because Spark gives every file a unique name.
        """
        if not self._manifest["tables"][name]["parts"]:
            return [], []
        df = self.read(name)
        pruned_df = (
            df.where(build_key_range_filter(changes, keys[0]))
            if dict(df.dtypes)[keys[0]] == "bigint"
            else df
        )
        matched_df = (
            pruned_df.select(*keys, "_metadata.file_name")
            .join(changes, keys, "left_semi")
            .select("file_name")
        )
        affected = {row.file_name for row in matched_df.distinct().collect()}
        files = sorted("/".join(path.split("/")[-3:]) for path in df.inputFiles())
        return [f for f in files if basename(f) in affected], [
            f for f in files if basename(f) not in affected
        ]

    def _check_columns(self, name: str, df: DataFrame) -> None:
        actual_types = dict(df.dtypes)
        for field in self._schema(name):
            if actual_types.get(field.name) != field.dataType.simpleString():
                raise ValueError(
                    f"{name} needs the column {field.simpleString()}, but got {actual_types}"
                )

    def _write(self, name: str, df: DataFrame, in_order: bool = False) -> str:
        entry = self._manifest["tables"][name]
        part = self._new_part(name)
        options = {}
        if sort_cols := entry["sorted_by"]:
            df = (
                df if in_order else df.repartitionByRange(*sort_cols)
            ).sortWithinPartitions(*sort_cols)
        if column := entry["bloom_filter_on"]:
            options = {
                f"parquet.bloom.filter.enabled#{column}": True,
                "parquet.bloom.filter.adaptive.enabled": True,
            }
        df.write.options(**options).parquet(
            self.folder.path(part), compression=COMPACT_CODEC
        )
        return part

    def _new_part(self, name: str) -> str:
        return f"{name}/v{self._manifest['version'] + 1:06d}-{uuid.uuid4().hex[:8]}"


class Store(Snapshot):
    """The latest snapshot of the store at ``location``. Defaults to a new store in the shared directory."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        folder = Folder(spark, location or new_scratch_path(spark, "store"))
        latest = folder.last_name(f"{MANIFESTS_DIR}/*.json")
        empty = {"version": 0, "tables": {}, "artifacts": {}, "marks": {}}
        super().__init__(
            spark,
            folder,
            (
                json.loads(folder.read_text(f"{MANIFESTS_DIR}/{latest}"))
                if latest
                else empty
            ),
        )

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._manifest["version"]

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction and commit it on success. Raise ``FileExistsError`` if another writer committed first."""
        manifest = copy.deepcopy(self._manifest)
        yield Transaction(self.spark, self.folder, manifest)
        if manifest != self._manifest:
            manifest["version"] += 1
            self.folder.publish(
                f"{MANIFESTS_DIR}/{manifest['version']:012d}.json", json.dumps(manifest)
            )
            self._manifest = manifest
            logger.info(
                "Published version %d of %s", self.version, self.folder.location
            )

    def apply_once(
        self, marker: str, apply_changes: Callable[[Transaction], object]
    ) -> None:
        """Run ``apply_changes`` unless ``marker`` is already set, committing the changes and the marker atomically.

        Temporary tables created by ``apply_changes`` are dropped afterwards.
        """
        if not self.mark(marker):
            with temporary_tables(), self.transaction() as tx:
                apply_changes(tx)
                tx.set_mark(marker)
