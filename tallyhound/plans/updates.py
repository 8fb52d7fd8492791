"""Incremental updates of stored results as new batches of records arrive."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tallyhound.functions.fields import CENSUS_DATE
from tallyhound.operators.incremental import (
    ENTRY_KEY,
    LOOKUP_KEY,
    IS_SURVIVOR,
    SURVIVING_KINDS,
    SURVIVOR_STRUCT,
    DEFAULT_KEY_EXPRS,
    build_initial_entries,
    compute_entry_changes,
    with_survivor,
)
from tallyhound.operators.match_rows import DedupSpec, to_match_rows
from tallyhound.operators.merging import keep_first
from tallyhound.operators.registry import (
    ANIMAL_KEY,
    build_registry,
    compute_registry_changes,
    with_outcome,
)
from tallyhound.operators.tabulation import complete_grid
from tallyhound.plans.deduplication import CORE_OF_MATCH_ROW
from tallyhound.plans.tabulation import get_living_with_area
from tallyhound.sources.changelog import DELETED, ChangeLogTable
from tallyhound.storage import checkpoint, new_scratch_path, subfolder_path
from tallyhound.tables import BLOCK_COLUMNS, load_table, require_columns

_SURVIVOR_COLUMNS = (
    "if(row_id.from_feed, 'feed', 'raw') AS source",
    "row_id.id AS source_id",
    *CORE_OF_MATCH_ROW,
)
_CELL = ("area", "provider")


@dataclass(frozen=True)
class ChipRegistry:
    """A persistent table with one row per block and chip. An interrupted merge leaves it unchanged."""

    spark: SparkSession
    folder: str

    @property
    def _table(self) -> ChangeLogTable:
        return ChangeLogTable(
            self.spark, subfolder_path(self.folder, "registry"), ANIMAL_KEY
        )

    def load(self, records: DataFrame) -> None:
        """Build the registry from pooled records. Does nothing if the registry already exists."""
        self._table.commit(build_registry(records), version=0)

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch of feed records: insert new animals and reconcile the status of existing ones."""
        existing = self._table.find(batch.filter("chip IS NOT NULL"))
        self._table.commit(compute_registry_changes(existing, batch).drop("before"))

    def read(self) -> DataFrame:
        """Return each animal with its ``outcome`` from the batches merged so far."""
        return with_outcome(self._table.read()).select(
            *BLOCK_COLUMNS, "chip", "provider", "postcode", "status", "outcome"
        )


@dataclass(frozen=True)
class IncrementalDedup:
    """A persistent four-phase deduplication whose result after each batch equals a full recomputation.

    Storing only survivors is not enough, because a new record can match a previously removed duplicate. The store
    therefore holds the entries of ``operators.incremental`` in a single table that each batch updates atomically.
    Feed records are treated as sparse and rank after all pooled records. Each entry records the survivor it
    ``replaced``, so a batch's changes can be derived from its own file.
    """

    spark: SparkSession
    folder: str

    @property
    def _table(self) -> ChangeLogTable:
        folder = subfolder_path(self.folder, "entries")
        return ChangeLogTable(
            self.spark, folder, ENTRY_KEY, found_by=LOOKUP_KEY, grouped_by="kind"
        )

    def version(self) -> int:
        """Return the number of batches merged since the initial load."""
        if not (next_version := self._table.next_version()):
            raise FileNotFoundError(
                f"{self.folder} holds no deduplication; load pooled records into it first"
            )
        return next_version - 1

    def load(self, records: DataFrame) -> None:
        """Deduplicate pooled records into a new store. Does nothing if the store already exists."""
        if not self._table.next_version():
            rows = _with_source(
                to_match_rows(records, carry=["provider"]), from_feed=False
            )
            self._table.create(build_initial_entries(rows), implied=DEFAULT_KEY_EXPRS)

    def merge(self, batch: DataFrame) -> None:
        """Recompute the linked chips and postcodes affected by a batch of feed records, and write only the changes.

        This is idempotent: merging the same batch again changes nothing.
        """
        self._table.commit(
            compute_entry_changes(_to_feed_match_rows(batch), self._table)
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Return survivors, now or as of a version. ``source`` is 'raw' or 'feed'; ``source_id`` is the original id."""
        entries = self._table.read(
            None if version is None else version + 1, groups=SURVIVING_KINDS
        )
        return (
            entries.filter(IS_SURVIVOR)
            .withColumn("status", col("final_status"))
            .selectExpr(*_SURVIVOR_COLUMNS)
        )

    def changes(self, after: int, until: int | None = None) -> DataFrame:
        """Return the net survivor changes for versions in ``(after, until]``. ``until`` defaults to the latest.

        The columns are those of ``read``, plus ``earlier_status`` and ``change``: 'inserted', 'removed', or 'updated'
        for a status change. Removed survivors have a null ``status``. Only the files of those versions are read.
        """
        deltas = self._moves(
            after, self.version() if until is None else until
        ).repartition("source", "source_id")
        columns = deltas.drop("sign").columns
        net_deltas = (
            deltas.groupBy(columns).agg(F.sum("sign").alias("sign")).filter("sign != 0")
        )
        return net_deltas.groupBy(columns[:-1]).agg(
            expr("max(if(sign > 0, status, NULL)) AS status"),
            expr("max(if(sign < 0, status, NULL)) AS earlier_status"),
            expr(
                "CASE sum(sign) WHEN 1 THEN 'inserted' WHEN -1 THEN 'removed' ELSE 'updated' END AS change"
            ),
        )

    def living_counts(self, census: date = CENSUS_DATE) -> DataFrame:
        """Count the survivors living on the census date, for every area and provider.

        The counts are stored alongside the entries, under the version they reflect. Only the first call scans the
        store. Later calls apply the changes since that version, so an interruption after a merge loses no updates.
        """
        counts_table = ChangeLogTable(
            self.spark,
            subfolder_path(self.folder, "living_counts", census.isoformat()),
            _CELL,
        )
        counted_version = counts_table.next_version() - 1
        latest_version = self.version()
        if counted_version < latest_version:
            deltas = (
                self._moves(counted_version, latest_version)
                if counted_version >= 0
                else self.read(latest_version).selectExpr("*", "1 AS sign")
            )
            counts = (
                get_living_with_area(deltas, census)
                .groupBy(*_CELL)
                .agg(F.sum("sign").alias("n"))
                .filter("n != 0")
            )
            if counted_version >= 0:
                counts = checkpoint(counts)
                counts = (
                    counts.unionByName(counts_table.find(counts))
                    .groupBy(*_CELL)
                    .agg(F.sum("n").alias("n"))
                )
            counts_table.commit(
                counts.withColumn(DELETED, expr("n = 0")), latest_version
            )
        return complete_grid(counts_table.read())

    def trace(self, records: DataFrame) -> DataFrame:
        """Map each distinct feed record to its survivor, or to nulls if the store has no matching animal.

        The records need not have been merged. This is a read-only key lookup that avoids a full scan of the store.
        """
        lookup_rows = _to_feed_match_rows(records).select(
            "row_id", "block", "chip", "chip2", "postcode"
        )
        return with_survivor(
            keep_first(lookup_rows, ["row_id"], ["row_id"]), self._table
        ).selectExpr(
            "row_id.id AS feed_id",
            "CASE survivor.row_id.from_feed WHEN true THEN 'feed' WHEN false THEN 'raw' END AS source",
            "survivor.row_id.id AS source_id",
            *(
                f"survivor.{name}"
                for name in ("provider", "chip", "postcode", "status")
            ),
        )

    def _moves(self, after: int, until: int) -> DataFrame:
        """Return survivor deltas for versions in ``(after, until]``: ``sign`` is 1 if written and -1 if replaced."""
        if not 0 <= after <= until <= self.version():
            raise ValueError(
                f"the versions must rise within 0 to {self.version()}, but are {after} and {until}"
            )
        entries = self._table.history(after + 1, until + 1)
        require_columns(entries, ["replaced"], "the stored entries")
        new_survivor_expr = (
            f"if({IS_SURVIVOR} AND NOT {DELETED}, {SURVIVOR_STRUCT}, NULL)"
        )
        deltas = entries.selectExpr(
            "block",
            f"posexplode(array({new_survivor_expr}, replaced)) AS (is_replaced, survivor)",
        )
        deltas = deltas.filter("survivor IS NOT NULL").selectExpr(
            "block", "survivor.*", "1 - 2 * is_replaced AS sign"
        )
        return deltas.selectExpr(*_SURVIVOR_COLUMNS, "sign")


def _to_feed_match_rows(batch: DataFrame) -> DataFrame:
    feed = to_match_rows(batch, DedupSpec(row_id="feed_id"), carry=["provider"])
    return _with_source(feed, from_feed=True).withColumn("is_sparse", lit(True))


def _with_source(rows: DataFrame, from_feed: bool) -> DataFrame:
    """Make ``row_id`` a composite (source, id) key for identity and ordering, since ids overlap between sources."""
    return rows.withColumn(
        "row_id", expr(f"struct({from_feed} AS from_feed, row_id AS id)")
    )


def _build_updated_store(
    spark: SparkSession, data_dir: str, *, counted: bool = False
) -> IncrementalDedup:
    store = IncrementalDedup(spark, new_scratch_path(spark, "incremental"))
    store.load(load_table(spark, data_dir, "raw_records"))
    if counted:
        store.living_counts()
    store.merge(load_table(spark, data_dir, "record_feed"))
    return store


def incremental_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the pooled records, merge the feed incrementally, and return the survivors."""
    return _build_updated_store(spark, data_dir).read()


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's survivor inserts, deletes and status updates, for consumers of an earlier export to apply."""
    return _build_updated_store(spark, data_dir).changes(after=0)


def incremental_living_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model input: the pooled records' living counts, updated incrementally with the feed's changes."""
    return _build_updated_store(spark, data_dir, counted=True).living_counts()


def feed_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each feed record to its survivor, so the outcome can be reported to the provider."""
    return _build_updated_store(spark, data_dir).trace(
        load_table(spark, data_dir, "record_feed")
    )
