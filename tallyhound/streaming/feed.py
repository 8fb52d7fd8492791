"""Streaming jobs for the provider record feed, which contains duplicate, late and out-of-order rows."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tallyhound.operators.merging import (
    ROW_COUNT_AGGREGATE,
    merge_records,
    with_merged_row_count,
)
from tallyhound.operators.registry import (
    ANIMAL_KEY,
    compute_count_deltas,
    compute_registry_changes,
)
from tallyhound.plans.updates import IncrementalDedup
from tallyhound.sources.changelog import DELETED, ChangeLogTable
from tallyhound.storage import subfolder_path
from tallyhound.streaming.runner import StreamingJob, upsert_into
from tallyhound.tables import BLOCK_COLUMNS, FEED_FIELDS, to_ddl_schema

LATE_AFTER_HOURS = 24


def drop_recent_duplicates(feed_df: DataFrame) -> DataFrame:
    """Drop rows whose ``feed_id`` the same task has already seen in the current or previous Arrow batch.

    A stuck producer can flood the feed with one record, and streaming deduplication would shuffle every copy to
    one task. This stateless, map-side pass reduces that skew by keeping about one copy per input task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        previous_ids = pa.array([], pa.int64())
        for batch in batches:
            ids = batch["feed_id"].unique()
            new_ids = ids.filter(pc.invert(pc.is_in(ids, previous_ids)))
            previous_ids = ids
            yield batch.take(pc.index_in(new_ids, batch["feed_id"]))

    return feed_df.mapInArrow(deduplicate_batches, feed_df.schema)


class FeedJob(StreamingJob):
    """Base class for jobs that read feed records from Parquet files."""

    def reader(self) -> DataStreamReader:
        return self.spark.readStream.format("parquet").schema(
            to_ddl_schema(FEED_FIELDS)
        )

    def first_deliveries(self, feed_df: DataFrame) -> DataFrame:
        """Deduplicate by ``feed_id``. State never expires, so duplicates are dropped however late they arrive."""
        return drop_recent_duplicates(feed_df).dropDuplicates(["feed_id"])


class StoreOnce(FeedJob):
    """Appends each feed record to ``records`` exactly once."""

    def sinks(self, stream_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        return {"records": self.append_to(self.first_deliveries(stream_df), "records")}

    def read(self) -> DataFrame:
        return self.spark.read.schema(to_ddl_schema(FEED_FIELDS)).parquet(
            subfolder_path(self.output, "records")
        )


class CurrentAnimals(FeedJob):
    """Maintains ``animals``: the first record per blocking key and chip, with its reconciled status."""

    @property
    def _animals(self) -> ChangeLogTable:
        return self.keyed_table("animals", ANIMAL_KEY)

    def sinks(self, stream_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        chipped_df = stream_df.filter("chip IS NOT NULL").select(
            "feed_id", *BLOCK_COLUMNS, "chip", "provider", "postcode", "status"
        )
        animals_df = merge_records(
            with_merged_row_count(self.first_deliveries(chipped_df)),
            ANIMAL_KEY,
            ["feed_id"],
            ROW_COUNT_AGGREGATE,
        )
        updates_df = animals_df.withColumnRenamed("merged_rows", "n_records")
        return {"animals": upsert_into(updates_df, self._animals)}

    def read(self) -> DataFrame:
        return self._animals.read()


class CurrentDedup(FeedJob):
    """Updates the ``IncrementalDedup`` store already loaded into the output folder, and refreshes its living counts.

    Merges are idempotent, so duplicates and replayed batches are safe and the query is stateless.
    """

    @property
    def store(self) -> IncrementalDedup:
        return IncrementalDedup(self.spark, self.output)

    def sinks(self, stream_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        self.store.living_counts()
        return {"entries": stream_df.writeStream.foreachBatch(self.apply_batch)}

    def apply_batch(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Merge a micro-batch using its own SparkSession, since the store's lookups must set their config there."""
        store = IncrementalDedup(batch_df.sparkSession, self.output)
        store.merge(batch_df)
        store.living_counts()

    def read(self) -> DataFrame:
        return self.store.read()


class DailyCompleteness(FeedJob):
    """Maintains ``days``: volume, completeness and lateness metrics per provider and event date.

    Late records update the metrics for their event date. Records with a null ``recorded_at`` go to ``undated``.
    """

    @property
    def _days(self) -> ChangeLogTable:
        return self.keyed_table("days", ["recorded_day", "provider"])

    def sinks(self, stream_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        has_blocking_key = " AND ".join(
            f"{column} IS NOT NULL" for column in BLOCK_COLUMNS
        )
        checks_df = stream_df.filter("recorded_at IS NOT NULL").selectExpr(
            "feed_id",
            "date(recorded_at) AS recorded_day",
            "provider",
            "true AS n_records",
            "chip IS NOT NULL AS with_chip",
            "postcode IS NOT NULL AS with_postcode",
            f"{has_blocking_key} AS with_full_block",
            f"received_at > recorded_at + INTERVAL {LATE_AFTER_HOURS} HOURS AS late_records",
        )
        count_exprs = [
            count_if(name).alias(name)
            for name, dtype in checks_df.dtypes
            if dtype == "boolean"
        ]
        daily_df = (
            self.first_deliveries(checks_df)
            .groupBy("recorded_day", "provider")
            .agg(*count_exprs)
        )
        return {
            "days": upsert_into(daily_df, self._days),
            "undated": self.append_to(
                self.first_deliveries(stream_df.filter("recorded_at IS NULL")),
                "undated",
            ),
        }

    def read(self) -> DataFrame:
        return self._days.read()


class LivingCounts(FeedJob):
    """Maintains ``counts``: the number of distinct chipped animals, living and dead, per area and provider.

    A record can mark an animal as dead or move it to another group, and streaming aggregations do not support
    retractions. Each micro-batch is therefore merged into the ``animals`` table, and the counts are adjusted
    by the delta between the old and new states of the changed animals.
    """

    @property
    def _animals(self) -> ChangeLogTable:
        return self.keyed_table("animals", ANIMAL_KEY)

    @property
    def _counts(self) -> ChangeLogTable:
        return self.keyed_table("counts", ["area", "provider"])

    def sinks(self, stream_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        return {"counts": stream_df.writeStream.foreachBatch(self.apply_batch)}

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update both tables from their versions before this batch, so that replays are idempotent."""
        is_first_batch = not self._animals.next_version(before=batch_id)
        animals_df = (
            None
            if is_first_batch
            else self._animals.find(
                batch_df.filter("chip IS NOT NULL"), before=batch_id
            )
        )
        changes_df = compute_registry_changes(animals_df, batch_df).persist()
        try:
            self._animals.commit(changes_df.drop("before"), batch_id)
            counts_df = compute_count_deltas(changes_df)
            if not is_first_batch:
                stored_df = self._counts.read(before=batch_id).join(
                    counts_df, ["area", "provider"], "left_semi"
                )
                counts_df = (
                    counts_df.unionByName(stored_df)
                    .groupBy("area", "provider")
                    .sum()
                    .toDF(*counts_df.columns)
                )
            self._counts.commit(
                counts_df.withColumn(DELETED, expr("n_animals = 0")), batch_id
            )
        finally:
            changes_df.unpersist()

    def read(self) -> DataFrame:
        return self._counts.read()
