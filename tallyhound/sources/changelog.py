"""Keyed Parquet tables that support incremental writes and key lookups without a full scan.

Rows are sorted by key hash and written in small pages. Lookups push their key hashes down to the scan, so Parquet
can skip row groups using min/max statistics and Bloom filters, and skip pages using page-level statistics.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    pmod,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyhound.functions.names import quoted
from tallyhound.operators.joins import GroupedRows, semi_join, anti_join
from tallyhound.operators.merging import keep_last
from tallyhound.session import session_settings, get_shuffle_partitions
from tallyhound.sources.stages import FINISHED_MARKER
from tallyhound.storage import (
    checkpoint,
    list_names,
    read_text,
    folder_size_bytes,
    subfolder_path,
    write_output,
    write_text,
)

DELETED = "_deleted"
_VERSION = "_version"
_HASH = "_key_hash"

_PAGE_LAYOUT = {
    "parquet.block.size": 32 << 20,
    "parquet.page.row.count.limit": 128,
    "parquet.dictionary.page.size": 16 << 10,
    "parquet.size.statistics.enabled": False,
    "parquet.column.statistics.enabled": False,
    f"parquet.column.statistics.enabled#{_HASH}": True,
}
# Delta files need Bloom filters: their few rows span the whole hash range, so min/max statistics cannot prune them.
# Snapshots can be pruned by statistics alone, which take less space.
_BLOOM_FILTER = {
    f"parquet.bloom.filter.enabled#{_HASH}": True,
    f"parquet.bloom.filter.fpp#{_HASH}": 1e-6,
    f"parquet.bloom.filter.candidates.number#{_HASH}": 10,
    "parquet.bloom.filter.adaptive.enabled": True,
}
# Spark pushes an IN list down to Parquet as a chain of comparisons, so its depth must be limited.
_HASHES_PER_LIST = 256
# Pushing down one hash costs about as much as scanning this many bytes. Past the break-even point, or the upper
# bound on hashes, a full scan is cheaper.
_BYTES_PER_PUSHED_HASH = 16 << 10
_PUSHED_HASHES = (1 << 10, 1 << 14)
_FEWEST_TO_COMPACT = 5


@dataclass(frozen=True)
class _CommitMarker:
    """Metadata for a committed version. ``folders`` maps the snapshot, then each later delta, to its size in bytes.

    If the initial rows were pre-partitioned into ``parts`` partitions, every hash is prefixed with its partition id.
    An ``implied`` column is stored as null wherever it equals its default expression.
    """

    version: int
    schema: str
    folders: dict[str, int]
    gathered_by: Sequence[str] = ()
    parts: int = 1
    implied: Sequence[tuple[str, str]] = ()

    @property
    def part_bits(self) -> int:
        return (self.parts - 1).bit_length()

    @property
    def fields(self) -> StructType:
        return StructType.fromJson(json.loads(self.schema))


@dataclass(frozen=True)
class ChangeLogTable:
    """A table with one row per key, stored as a snapshot plus versioned delta folders.

    ``found_by`` is the lookup key: all of ``keys`` or a subset. A folder is compacted with the later ones once there
    are enough of them and their total size reaches ``compact_share`` of its size. Small deltas are therefore merged
    with each other, the folder count stays logarithmic, and the snapshot is rewritten only after substantial change.

    ``grouped_by`` names a low-cardinality column of ``found_by``. Every file is clustered by it, so a scan that
    filters on it skips the pages of other values, regardless of how many keys are requested.

    A version is committed only once its marker is written, so an interrupted write leaves the previous one readable.
    Folders not referenced by the last two markers are used only by ``history``. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    found_by: Sequence[str] | None = None
    compact_share: float = 0.5
    grouped_by: str | None = None

    def next_version(self, before: int | None = None) -> int:
        """Return the latest committed version (below ``before``, if given) plus one, or 0 if there is none."""
        marker = self._marker(before)
        return marker.version + 1 if marker else 0

    def read(
        self, before: int | None = None, *, groups: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the current rows, or those before a version. Snapshot rows are shuffled only if they may have changed.

        With ``groups``, only rows and changes with one of these ``grouped_by`` values are read.
        """
        marker = self._finished_marker(before)
        snapshot_folder, *delta_folders = marker.folders
        group_filter = (
            lit(True) if groups is None else col(quoted(self.grouped_by)).isin(*groups)
        )
        rows = self._scan(marker, [snapshot_folder]).filter(group_filter)
        if delta_folders:
            changed = self._scan(marker, delta_folders).filter(group_filter)
            unchanged = anti_join(
                rows, changed.select(*map(quoted, self.keys)), self.keys
            )
            rows = unchanged.unionByName(self._latest(changed, len(delta_folders)))
        return rows.filter(f"NOT {DELETED}").drop(DELETED, _VERSION, _HASH)

    def find(
        self,
        lookup_keys: DataFrame,
        before: int | None = None,
        *,
        group: str | None = None,
    ) -> DataFrame:
        """Checkpoint and return the rows of ``read`` that match ``lookup_keys`` on ``found_by`` (null-safe).

        With ``group``, only rows with this ``grouped_by`` value are searched.
        """
        marker = self._finished_marker(before)
        key_names = self.found_by or self.keys
        typed_columns = [
            col(quoted(name)).cast(marker.fields[name].dataType.simpleString())
            for name in key_names
        ]
        lookup_keys = checkpoint(lookup_keys.select(*typed_columns).distinct())
        _, max_hashes, _ = sorted(
            [*_PUSHED_HASHES, sum(marker.folders.values()) // _BYTES_PER_PUSHED_HASH]
        )
        hashes = (
            lookup_keys.select(self._hash(marker))
            .limit(max_hashes + 1)
            .toArrow()
            .column(0)
            .to_pylist()
        )
        rows = self._scan(marker, list(marker.folders))
        if not hashes:
            return rows.limit(0).drop(DELETED, _VERSION, _HASH)
        if group is not None:
            rows = rows.filter(col(quoted(self.grouped_by)) == group)
        if len(hashes) <= max_hashes:
            rows = rows.filter(_build_hash_predicate(sorted(hashes)))
        with session_settings(
            self.spark,
            {"spark.sql.parquet.pushdown.inFilterThreshold": str(_HASHES_PER_LIST)},
        ):
            matched = semi_join(rows, lookup_keys, key_names, spread_by=self.keys)
            matched = self._latest(matched, len(marker.folders))
            return checkpoint(
                matched.filter(f"NOT {DELETED}").drop(DELETED, _VERSION, _HASH)
            )

    def history(self, since: int, before: int | None = None) -> DataFrame:
        """Return the changes committed from version ``since`` onward, with ``_deleted``. No other version is read."""
        marker = self._finished_marker(before)
        version_folders = filter(str.isdigit, list_names(self.spark, self.folder))
        selected_folders = [
            name for name in version_folders if since <= int(name) <= marker.version
        ]
        return self._scan(marker, selected_folders).drop(_VERSION, _HASH)

    def create(
        self, shares: Sequence[GroupedRows], implied: Mapping[str, str] | None = None
    ) -> None:
        """Write version 0 from the output of ``partition_groups``, unless the table already exists.

        ``shares`` must be grouped by a subset of ``found_by``. The pre-partitioned rows are written without a shuffle.

        ``implied`` maps columns to default SQL expressions, which may reference regular and earlier implied columns.
        Every version then stores only non-default values. Such a column may be null only where its expression is null.
        """
        if self._marker():
            return
        partitioned, *remaining = shares
        marker, name = _CommitMarker(
            0, partitioned.rows.schema.json(), {}, partitioned.keys, partitioned.tasks
        ), version_name(0)
        marker = replace(marker, implied=tuple((implied or {}).items()))
        rebalanced = [
            self._in_ranges(marker, self._stamped(marker, subset.rows))
            for subset in remaining
        ]
        self._add_folder(
            marker,
            name,
            reduce(
                DataFrame.union, rebalanced, self._stamped(marker, partitioned.rows)
            ),
        )
        self._finish(marker)

    def commit(self, changes: DataFrame, version: int | None = None) -> None:
        """Upsert rows by key. A row whose optional ``_deleted`` column is true deletes its key.

        Committing an already committed version is a no-op, so replaying a batch is safe. Otherwise
        ``changes`` is evaluated exactly once, as a stateful streaming micro-batch requires.
        """
        marker = self._marker() or _CommitMarker(
            -1, changes.drop(DELETED).schema.json(), {}
        )
        if version is not None and version <= marker.version:
            return
        marker = replace(
            marker, version=marker.version + 1 if version is None else version
        )
        name = version_name(marker.version)
        self._add_folder(
            marker, name, self._in_ranges(marker, self._stamped(marker, changes))
        )

        if folders_to_compact := self._due_for_compaction(marker.folders):
            rows = self._latest(
                self._scan(marker, folders_to_compact), len(folders_to_compact)
            )
            marker = replace(
                marker,
                folders=dict(list(marker.folders.items())[: -len(folders_to_compact)]),
            )
            rows = rows if marker.folders else rows.filter(f"NOT {DELETED}")
            self._add_folder(
                marker,
                f"{name}-compacted",
                self._in_ranges(marker, _omit_implied_values(marker, rows)),
            )
        self._finish(marker)

    def _finish(self, marker: _CommitMarker) -> None:
        folder = subfolder_path(self.folder, version_name(marker.version))
        write_text(self.spark, folder, FINISHED_MARKER, json.dumps(asdict(marker)))

    def _stamped(self, marker: _CommitMarker, changes: DataFrame) -> DataFrame:
        is_deleted = col(DELETED) if DELETED in changes.columns else lit(False)
        typed_columns = [
            col(quoted(field.name)).cast(field.dataType.simpleString())
            for field in marker.fields
        ]
        rows = changes.select(
            *typed_columns,
            is_deleted.alias(DELETED),
            lit(marker.version).cast("long").alias(_VERSION),
        )
        return _omit_implied_values(marker, rows.withColumn(_HASH, self._hash(marker)))

    def _hash(self, marker: _CommitMarker) -> Column:
        key_hash = xxhash64(*map(quoted, self.found_by or self.keys))
        if not marker.part_bits:
            return key_hash
        partition_id = pmod(
            F.hash(*map(quoted, marker.gathered_by)), marker.parts
        ).cast("long")
        return shiftleft(partition_id, 64 - marker.part_bits).bitwiseOR(
            shiftrightunsigned(key_hash, marker.part_bits)
        )

    def _due_for_compaction(self, folders: dict[str, int]) -> list[str]:
        names = list(folders)
        sizes = list(folders.values())
        start_indices = range(len(names) - _FEWEST_TO_COMPACT + 1)
        return next(
            (
                names[i:]
                for i in start_indices
                if sum(sizes[i + 1 :]) >= self.compact_share * sizes[i]
            ),
            [],
        )

    def _in_ranges(self, marker: _CommitMarker, rows: DataFrame) -> DataFrame:
        # Hashes are uniform within a partition, so their leading bits define ranges without sampling.
        # Rebalancing splits skewed ranges.
        prefix_bits = (
            max(get_shuffle_partitions(self.spark).bit_length(), marker.part_bits + 1)
            + 3
        )
        return (
            rows.withColumn("_range", shiftright(_HASH, 64 - prefix_bits))
            .hint("rebalance", "_range")
            .drop("_range")
        )

    def _add_folder(self, marker: _CommitMarker, name: str, rows: DataFrame) -> None:
        sort_columns = [_HASH]
        options = _PAGE_LAYOUT | (_BLOOM_FILTER if marker.folders else {})
        if self.grouped_by:
            sort_columns.insert(0, quoted(self.grouped_by))
            options[f"parquet.column.statistics.enabled#{self.grouped_by}"] = True
        writer = rows.sortWithinPartitions(*sort_columns).write.options(**options)
        marker.folders[name] = folder_size_bytes(
            self.spark, write_output(self.spark, self.folder, name, writer.parquet)
        )

    def _scan(self, marker: _CommitMarker, folder_names: Sequence[str]) -> DataFrame:
        schema = (
            marker.fields.add(DELETED, "boolean")
            .add(_VERSION, "long")
            .add(_HASH, "long")
        )
        rows = self.spark.read.schema(schema).parquet(
            *(subfolder_path(self.folder, name) for name in folder_names)
        )
        for name, default_expr in marker.implied:
            rows = rows.withColumn(
                name, expr(f"coalesce({quoted(name)}, {default_expr})")
            )
        return rows

    def _latest(self, rows: DataFrame, n_folders: int) -> DataFrame:
        return (
            keep_last(rows, [_HASH, *map(quoted, self.keys)], [_VERSION])
            if n_folders > 1
            else rows
        )

    def _finished_marker(self, before: int | None) -> _CommitMarker:
        marker = self._marker(before)
        if marker is None:
            raise FileNotFoundError(f"{self.folder} holds no finished version")
        return marker

    def _marker(self, before: int | None = None) -> _CommitMarker | None:
        for name in reversed(list_names(self.spark, self.folder)):
            if name.isdigit() and (before is None or int(name) < before):
                text = read_text(
                    self.spark, subfolder_path(self.folder, name, FINISHED_MARKER)
                )
                with suppress(json.JSONDecodeError):
                    marker = _CommitMarker(**json.loads(text or ""))
                    if not isinstance(marker.folders, dict):
                        raise ValueError(
                            f"{self.folder} is laid out in hash buckets; load it afresh in a new folder"
                        )
                    return marker
        return None


def _omit_implied_values(marker: _CommitMarker, rows: DataFrame) -> DataFrame:
    for name, default_expr in reversed(marker.implied):
        rows = rows.withColumn(
            name, expr(f"if({quoted(name)} = ({default_expr}), NULL, {quoted(name)})")
        )
    return rows


def _build_hash_predicate(hashes: list[int]) -> str:
    """Build a SQL predicate matching any of the sorted hashes, as a balanced OR tree of short IN lists."""
    if len(hashes) > _HASHES_PER_LIST:
        middle = len(hashes) // 2
        return f"({_build_hash_predicate(hashes[:middle])}) OR ({_build_hash_predicate(hashes[middle:])})"
    return f"{_HASH} >= {hashes[0]}L AND {_HASH} <= {hashes[-1]}L AND {_HASH} IN ({'L, '.join(map(str, hashes))}L)"


def version_name(version: int) -> str:
    """Return a version's folder name, zero-padded so that names sort in numeric order."""
    return f"{version:012d}"
