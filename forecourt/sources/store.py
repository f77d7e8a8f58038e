"""Keyed Parquet tables with atomic commits.

Every write goes to a new directory and then publishes a small manifest listing the table's
directories. Until then readers see the previous version, so a job can safely stop at any point.
Nothing is overwritten or deleted. Each table supports one writer at a time. Large tables are
bucketed by key; see :mod:`forecourt.sources.buckets`.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forecourt.concurrency import run_in_parallel
from forecourt.operators.merge import (
    keep_earliest,
    keep_latest,
    find_new_rows,
    upsert_rows,
)
from forecourt.sources import buckets
from forecourt.sources.filesystem import Location
from forecourt.sources.parquet import find_table, read_parquet
from forecourt.sources.schemas import Table
from forecourt.sources.scratch import materialize
from forecourt.sources.sizes import estimate_parquet_bytes, will_be_broadcast


class KeyViolationError(ValueError):
    """Raised when rows have duplicate or null keys."""


@dataclass
class Manifest:
    """A table version. ``parts`` are directories with disjoint keys; ``patches`` are upserts written only by streams."""

    version: int = 0
    parts: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)
    run_name: str | None = None
    note: dict | None = None


class Store:
    """Read and write the tables under ``root``. Writes return the written rows, read back from storage.

    A table not yet in the store is seeded from the data directory ``start_from``, or else starts
    empty. The seed rows are copied in on the first write. Commits are tagged with ``run_name``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        start_from: str | None = None,
        run_name: str | None = None,
    ):
        self.spark = spark
        self.root = Location(spark, str(root)).uri
        self.start_from = start_from
        self.run_name = run_name
        self._known_versions: dict[str, int] = {}

    def read(self, table: Table, matching: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes.

        If ``matching`` is given, return only the rows with those keys, scanning just their buckets and
        shuffling no table rows. ``matching`` is evaluated more than once.
        """

        def scan(folders: list[str], *extra_exprs: str) -> DataFrame:
            if matching is None or not folders:
                return self._scan(table, folders).selectExpr("*", *extra_exprs)
            return lookup.matches(
                self._scan(table, lookup.buckets(folders)).selectExpr("*", *extra_exprs)
            )

        manifest = self.manifest(table)
        lookup = buckets.KeyLookup(table, matching)
        base_df = scan(self._parts(table, manifest))
        if not manifest.patches:
            return base_df
        patches_df = scan(manifest.patches, "_metadata.file_path AS patch_file")
        return upsert_rows(
            base_df, keep_latest(patches_df, table.key, ["patch_file"]), table.key
        )

    def missing(self, table: Table, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose keys are not in the table. ``df`` is evaluated more than once."""
        return df.join(
            self.read(table, matching=df.select(*table.key)),
            list(table.key),
            "left_anti",
        )

    def write(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace the whole table, bucketed for key lookups. Reject schema mismatches and duplicate or null keys."""
        manifest = self.manifest(table)
        table.check(dict(df.dtypes))
        parts = self._write_folder(table, manifest, buckets.bucket_by_size(df, table))
        is_invalid_key = " OR ".join(
            ["count > 1", *(f"{column} IS NULL" for column in table.key)]
        )
        if (
            violation := self._scan(table, parts)
            .groupBy(*table.key)
            .count()
            .filter(is_invalid_key)
            .first()
        ):
            raise KeyViolationError(
                f"{table.name}: null or repeated key, such as {violation.asDict()}"
            )
        self._publish(table, manifest, parts)
        return self._scan(table, parts)

    def replace(
        self, table: Table, df: DataFrame, note: dict | None = None
    ) -> DataFrame:
        """Replace the whole table with ``df``. The caller must ensure that its keys are unique."""
        manifest = self.manifest(table)
        parts = self._write_folder(table, manifest, df)
        self._publish(table, manifest, parts, note=note)
        return self._scan(table, parts)

    def append(
        self,
        table: Table,
        df: DataFrame,
        note: dict | None = None,
        n_bytes: int | None = None,
    ) -> DataFrame:
        """Append ``df`` without a shuffle. The caller must ensure that its keys are unique and not in the table.

        ``n_bytes`` is its size on disk, for cases where the query plan gives no usable estimate.
        """
        manifest, parts, new_parts = self._write_addition(
            table, buckets.bucket_without_shuffle(df, table, n_bytes)
        )
        self._publish(table, manifest, parts + new_parts, manifest.patches, note)
        return self._scan(table, new_parts)

    def patch(self, table: Table, df: DataFrame) -> DataFrame:
        """Upsert a micro-batch with unique keys as a patch, to be merged on read or by :meth:`compact`."""
        manifest, parts, new_patches = self._write_addition(table, df)
        self._publish(table, manifest, parts, manifest.patches + new_patches)
        return self._scan(table, new_patches)

    def merge(self, table: Table, updates_df: DataFrame) -> DataFrame:
        """Upsert ``updates_df``, which must be materialized and have unique keys, and return the whole table.

        Only the affected buckets are rewritten, and only the updates and the rows they replace are
        shuffled. If the table has streaming patches, it is fully compacted as part of the merge instead.
        """
        manifest = self.manifest(table)
        if manifest.patches:
            return self.replace(
                table,
                buckets.bucket_by_size(
                    upsert_rows(self.read(table), updates_df, table.key), table
                ),
            )
        unchanged_parts, merged_df = buckets.merged(
            table, self._parts(table, manifest), partial(self._scan, table), updates_df
        )
        self._publish(
            table,
            manifest,
            unchanged_parts + self._write_folder(table, manifest, merged_df),
        )
        return self.read(table)

    def append_missing(
        self, table: Table, df: DataFrame, note: dict | None = None
    ) -> DataFrame:
        """Idempotently append the rows whose keys are not in the table. ``df`` must have unique keys."""
        return self.append(table, self.missing(table, df).select(table.columns), note)

    def insert_new(
        self, table: Table, batch_df: DataFrame, order_by: Sequence[str]
    ) -> DataFrame:
        """Insert the earliest row for each key that is not already in the table."""
        if will_be_broadcast(existing_keys_df := self.read(table).select(*table.key)):
            return self.append(
                table,
                find_new_rows(existing_keys_df, batch_df, table.key, order_by).select(
                    table.columns
                ),
            )
        return self.append_missing(
            table,
            materialize(
                keep_earliest(batch_df, table.key, order_by).select(table.columns)
            ),
        )

    def upsert(
        self, table: Table, batch_df: DataFrame, order_by: Sequence[str]
    ) -> DataFrame:
        """Upsert the batch's latest row for each key, replacing any existing row."""
        return self.merge(
            table,
            materialize(
                keep_latest(batch_df, table.key, order_by).select(table.columns)
            ),
        )

    def compact(self, table: Table) -> int:
        """Compact the table if it changed since the last compaction, and return the number of directories compacted."""
        manifest = self.manifest(table)
        note = manifest.note or {}
        if not manifest.parts + manifest.patches or note.get("compacted"):
            return 0
        # Compaction does not change the rows, so the previous commit's metadata is still valid.
        self.replace(
            table,
            buckets.bucket_by_size(self.read(table), table),
            note | {"compacted": True},
        )
        return len(manifest.parts + manifest.patches)

    def n_bytes(self, table: Table) -> int:
        """Return the size of the table's files, including patches. The files are listed but not read."""
        manifest = self.manifest(table)
        return estimate_parquet_bytes(
            self._scan(table, self._parts(table, manifest) + manifest.patches)
        )

    def manifest(self, table: Table) -> Manifest:
        """Return the latest manifest. Versions are contiguous, so exponential search from the cached one finds it."""
        version = self._known_versions.get(table.name, 0)
        stride = 1
        while stride:
            exists = self._manifest_file(table, version + stride).exists()
            version, stride = (
                (version + stride, 2 * stride) if exists else (version, stride // 2)
            )
        self._known_versions[table.name] = version
        return (
            Manifest(**json.loads(self._manifest_file(table, version).read_text()))
            if version
            else Manifest()
        )

    def _manifest_file(self, table: Table, version: int) -> Location:
        return Location(
            self.spark, f"{self.root}/{table.name}/version-{version:010d}.json"
        )

    def _parts(self, table: Table, manifest: Manifest) -> list[str]:
        """Return the table's part directories or, before its first write, the URI of its seed table."""
        if manifest.version or not self.start_from:
            return manifest.parts
        return list(filter(None, [find_table(self.spark, self.start_from, table)]))

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        paths = (
            folder if ":/" in folder else f"{self.root}/{table.name}/{folder}"
            for folder in folders
        )
        return read_parquet(self.spark, table, *paths)

    def _write_addition(
        self, table: Table, df: DataFrame
    ) -> tuple[Manifest, list[str], list[str]]:
        """Stage ``df`` and any seed data. Return the current manifest, the existing parts and the new directories."""
        manifest = self.manifest(table)
        if (parts := self._parts(table, manifest)) == manifest.parts:
            return manifest, parts, self._write_folder(table, manifest, df)
        seed_df = buckets.bucket_without_shuffle(self._scan(table, parts), table)
        writes = (
            partial(self._write_folder, table, manifest, source_df)
            for source_df in (seed_df, df)
        )
        return manifest, *run_in_parallel(self.spark, *writes)

    def _write_folder(
        self, table: Table, prev_manifest: Manifest, df: DataFrame
    ) -> list[str]:
        # Directory names sort by version, which determines patch precedence.
        folder = f"{prev_manifest.version + 1:010d}-{uuid.uuid4().hex[:12]}"
        return [
            f"{folder}/{name}"
            for name in buckets.write_buckets(
                df, table, f"{self.root}/{table.name}/{folder}"
            )
        ]

    def _publish(
        self,
        table: Table,
        prev_manifest: Manifest,
        parts: list[str],
        patches: Sequence[str] = (),
        note: dict | None = None,
    ) -> None:
        manifest = Manifest(
            prev_manifest.version + 1, parts, list(patches), self.run_name, note
        )
        self._manifest_file(table, manifest.version).publish(
            json.dumps(asdict(manifest)).encode()
        )
