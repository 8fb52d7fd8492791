"""A registry with one row per chipped animal, maintained by upserting batches of records.

The merge is associative and idempotent, so the registry does not depend on how records are batched,
the order in which batches arrive, or whether a batch is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhound.functions.fields import ALIVE, DEAD, postcode_area
from tallyhound.operators.merging import merge_records
from tallyhound.tables import BLOCK_COLUMNS

ANIMAL_KEY = ("chip", *BLOCK_COLUMNS)
# Records from the pooled file take precedence over feed records.
_ORDER = ("from_feed", "source_id")
_STATE = f"struct({', '.join(_ORDER)}, provider, postcode, status)"


def _animals(records: DataFrame, id_column: str, from_feed: bool) -> DataFrame:
    chipped_records = records.filter("chip IS NOT NULL").selectExpr(
        *ANIMAL_KEY,
        f"{from_feed} AS from_feed",
        f"{id_column} AS source_id",
        "provider",
        "postcode",
        "status",
    )
    return merge_records(chipped_records, ANIMAL_KEY, _ORDER)


def build_registry(records: DataFrame) -> DataFrame:
    """Build the registry from pooled records. ``loaded_status`` preserves the initial status across later merges."""
    return _animals(records, "row_id", from_feed=False).selectExpr(
        "*", "status AS loaded_status"
    )


def compute_registry_changes(registry: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Return the registry rows inserted or updated by a feed batch, with their previous state in ``before``.

    ``registry`` only needs to contain the animals that appear in the batch.
    """
    incoming = _animals(batch, "feed_id", from_feed=True).selectExpr(
        "*", "string(NULL) AS loaded_status"
    )
    if registry is None:
        return incoming.selectExpr("*", f"if(false, {_STATE}, NULL) AS before")
    existing = registry.selectExpr("*", f"{_STATE} AS before")
    registry_aggregates = {
        "before": "max(before)",
        "loaded_status": "max(loaded_status)",
    }
    combined = existing.unionByName(incoming, allowMissingColumns=True)
    return merge_records(combined, ANIMAL_KEY, _ORDER, registry_aggregates).filter(
        f"NOT before <=> {_STATE}"
    )


def with_outcome(registry: DataFrame) -> DataFrame:
    """Add the feed's ``outcome`` for each animal: 'inserted', 'updated' (status changed) or 'unchanged'."""
    outcome = "CASE WHEN from_feed THEN 'inserted' WHEN status <=> loaded_status THEN 'unchanged' ELSE 'updated' END"
    return registry.withColumn("outcome", expr(outcome))


def compute_count_deltas(changes: DataFrame) -> DataFrame:
    """Compute count deltas by area and provider from ``compute_registry_changes``, retracting each previous state."""
    states = changes.selectExpr(
        f"stack(2, 1, {_STATE}, -1, before) AS (sign, state)"
    ).select("sign", "state.*")
    return (
        states.withColumn("area", postcode_area())
        .dropna(subset=["area", "provider"])
        .groupBy("area", "provider")
        .agg(
            expr("sum(sign) AS n_animals"),
            expr(f"sum(if(status = '{ALIVE}', sign, 0)) AS n_alive"),
            expr(f"sum(if(status = '{DEAD}', sign, 0)) AS n_dead"),
        )
    )
