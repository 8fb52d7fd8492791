"""Test the jobs' shuffle volume and peak task memory. All records are synthetic."""

import json
from contextlib import contextmanager
from types import SimpleNamespace

import pytest

from tallyhound.operators import dedup
from tallyhound.operators.joins import semi_join, anti_join
from tallyhound.operators.match_rows import to_match_rows
from tallyhound.operators.near_matches import near_matches
from tallyhound.plans.profiling import split_sparse_records
from tallyhound.plans.updates import IncrementalDedup
from tallyhound.session import BROADCAST_BYTES_KEY, session_settings
from tallyhound.sources.changelog import version_name
from tallyhound.sources.standard_csv import infer_column_types
from tallyhound.streaming.feed import CurrentDedup
from tests.helpers import to_sorted_rows, make_df

RECORDS, DELIVERED = 20_000, 300
# Lower the threshold so that a batch's join keys are too large to broadcast, as they would be at scale.
LOW_BROADCAST_LIMIT_CONF = {
    BROADCAST_BYTES_KEY: "4000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def measured(spark, folder):
    """Log Spark events to ``folder`` and yield metrics set on exit: ``shuffled`` rows and peak task ``memory``."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    metrics = SimpleNamespace()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_uri, conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        with session_settings(spark, LOW_BROADCAST_LIMIT_CONF):
            yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "events").read_text().splitlines())
    tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
    metrics.shuffled = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )
    metrics.memory = max(task["Peak Execution Memory"] for task in tasks)


def animals(spark, count, id_column="row_id", status="Alive"):
    """Generate records of distinct animals, two per blocking key."""
    return spark.range(0, count, 1, 2).selectExpr(
        f"id AS {id_column}",
        "'vets' AS provider",
        "string(id div 2) AS name3",
        "'2020-01' AS birth_month",
        "'Collie' AS breed",
        "'F' AS sex",
        "concat('chip ', id) AS chip",
        "string(NULL) AS chip2",
        "concat('P', id) AS postcode",
        f"'{status}' AS status",
    )


def deaths(spark):
    return animals(spark, DELIVERED, "feed_id", "Dead")


@pytest.fixture(scope="module")
def streamed(spark, tmp_path_factory):
    """Load a store, apply a batch of death records, and return the store with the metrics of each step."""
    job = CurrentDedup(spark, str(tmp_path_factory.mktemp("store")))
    with measured(spark, tmp_path_factory.mktemp("load")) as load_metrics:
        job.store.load(animals(spark, RECORDS))
    job.store.living_counts()
    with measured(spark, tmp_path_factory.mktemp("batch")) as batch_metrics:
        job.apply_batch(deaths(spark), 0)
    return SimpleNamespace(store=job.store, load=load_metrics, batch=batch_metrics)


def test_initial_load_shuffles_records_once(streamed):
    assert RECORDS <= streamed.load.shuffled < 1.2 * RECORDS


def test_initial_load_does_not_reshuffle_linked_records(spark, tmp_path):
    chip2_expr = "if(row_id % 2 = 0, concat('chip ', row_id + 1), NULL) AS chip2"
    store = IncrementalDedup(spark, str(tmp_path))
    with measured(spark, tmp_path) as metrics:
        store.load(animals(spark, RECORDS).selectExpr("* EXCEPT (chip2)", chip2_expr))
    assert to_sorted_rows(store.living_counts()) == [("P", "vets", RECORDS // 2)]
    # Each record and each chip's label is shuffled once, and each pair's edge twice.
    assert metrics.shuffled < 3.2 * RECORDS


def test_batch_does_not_shuffle_store(streamed):
    assert streamed.batch.shuffled < RECORDS / 2


@pytest.mark.usefixtures("either_route")
@pytest.mark.parametrize("wanted", [[], [None, *range(0, 600, 2)]])
def test_semi_and_anti_joins_are_exact(spark, wanted):
    keys = [None, None, 4, *range(1000)]
    left, right = (
        make_df(spark, [(key,) for key in side], "key bigint")
        for side in (keys, wanted)
    )
    matched = semi_join(left, right, ["key"], spread_by=["key"])
    unmatched = anti_join(left, right, ["key"])
    assert to_sorted_rows(matched) == to_sorted_rows(
        (key,) for key in keys if key in wanted
    )
    assert to_sorted_rows(unmatched) == to_sorted_rows(
        (key,) for key in keys if key not in wanted
    )


def test_trace_does_not_shuffle_store(spark, streamed, tmp_path):
    with measured(spark, tmp_path) as metrics:
        traced = to_sorted_rows(
            streamed.store.trace(deaths(spark)).select("feed_id", "source_id", "status")
        )
    assert traced == to_sorted_rows(
        (feed_id, feed_id, "Dead") for feed_id in range(DELIVERED)
    )
    assert metrics.shuffled < RECORDS / 2


def test_read_shuffles_only_potentially_changed_rows(spark, streamed, tmp_path):
    with measured(spark, tmp_path) as metrics:
        status_counts = to_sorted_rows(streamed.store.read().groupBy("status").count())
    assert status_counts == [("Alive", RECORDS - DELIVERED), ("Dead", DELIVERED)]
    assert metrics.shuffled < RECORDS / 10


@pytest.mark.parametrize(("version", "count"), [(0, RECORDS), (1, DELIVERED)])
def test_keys_redundant_with_chip_or_postcode_are_not_written(
    spark, streamed, version, count
):
    entries = spark.read.parquet(
        f"{streamed.store.folder}/entries/{version_name(version)}"
    )
    assert to_sorted_rows(
        entries.selectExpr("count(*)", "count(anchor)", "count(place)")
    ) == [(2 * count, 0, 0)]


def test_read_skips_changes_to_non_survivor_entries(spark, streamed, tmp_path):
    with measured(spark, tmp_path) as metrics:
        assert len(to_sorted_rows(streamed.store.read())) == RECORDS
    # Each changed survivor shuffles three rows: its hash, its key and the row it supersedes.
    assert metrics.shuffled < 4 * DELIVERED


def test_load_batch_and_change_feed_shuffle_records_about_once(
    spark, streamed, tmp_path
):
    with measured(spark, tmp_path) as metrics:
        changes = to_sorted_rows(
            streamed.store.changes(after=0)
            .groupBy("earlier_status", "status", "change")
            .count()
        )
    assert changes == [("Alive", "Dead", "updated", DELIVERED)]
    assert (
        streamed.load.shuffled + streamed.batch.shuffled + metrics.shuffled
        < 1.7 * RECORDS
    )


def test_change_feed_shuffles_each_old_and_new_survivor_once(spark, streamed, tmp_path):
    with measured(spark, tmp_path) as metrics:
        assert len(to_sorted_rows(streamed.store.changes(after=0))) == DELIVERED
    assert metrics.shuffled <= 2 * DELIVERED


def test_load_merge_and_living_counts_shuffle_records_about_once(spark, tmp_path):
    store = IncrementalDedup(spark, str(tmp_path))
    with measured(spark, tmp_path) as metrics:
        store.load(animals(spark, RECORDS))
        store.merge(deaths(spark))
        counts = to_sorted_rows(store.living_counts())
    assert counts == [("P", "vets", RECORDS - DELIVERED)]
    assert metrics.shuffled < 1.7 * RECORDS


def test_near_matches_shuffles_each_record_once_not_per_group(spark, tmp_path):
    near_duplicate = animals(spark, 1).selectExpr(
        "* EXCEPT (row_id, chip)", "-1L AS row_id", "string(NULL) AS chip"
    )
    with measured(spark, tmp_path) as metrics:
        matches = to_sorted_rows(
            near_matches(animals(spark, RECORDS).unionByName(near_duplicate))
        )
    assert matches == [(-1, 1, 0, "none"), (0, 1, -1, "none")]
    assert metrics.shuffled < 1.2 * RECORDS


def test_only_candidate_duplicates_are_shuffled(spark, tmp_path):
    duplicates = animals(spark, 100).selectExpr(
        f"row_id + {RECORDS} AS row_id", "* EXCEPT (row_id)"
    )
    weights = f"if(row_id % 2 = 0, if(row_id < {RECORDS}, 0D, -0D), if(row_id < {RECORDS}, NULL, double('nan')))"
    records = (
        animals(spark, RECORDS)
        .union(duplicates)
        .selectExpr("*", f"{weights} AS weight", "map(1, 2) AS extras")
    )
    with measured(spark, tmp_path) as metrics:
        deduplicated = dedup.drop_exact_copies(
            to_match_rows(records, fingerprints=True)
        )
        assert to_sorted_rows(deduplicated.selectExpr("count(*)", "max(row_id)")) == [
            (RECORDS, RECORDS - 1)
        ]
    # Only the checksums are counted, one per record.
    assert metrics.shuffled < 1.1 * RECORDS
    (tmp_path / "rows").mkdir()
    with measured(spark, tmp_path / "rows") as metrics:
        assert len(to_sorted_rows(deduplicated)) == RECORDS
    assert metrics.shuffled < RECORDS / 20


def test_type_inference_scans_beyond_first_rows(spark):
    strings_df = spark.range(0, RECORDS, 1, 1).selectExpr(
        "if(id = 0, 'x', '1') AS early_text",
        f"if(id = {RECORDS - 1}, 'x', '1') AS late_text",
        f"if(id = {RECORDS - 1}, '1.5', '1') AS late_fraction",
        f"if(id = {RECORDS - 1}, '1', NULL) AS late_number",
        "string(NULL) AS unknown",
    )
    assert list(infer_column_types(strings_df).values()) == [
        "string",
        "string",
        "double",
        "bigint",
        "string",
    ]


def test_split_sparse_records_uses_no_execution_memory(spark, tmp_path):
    note_exprs = [
        f"if(row_id % 4 = 0, NULL, 'x') AS note_{index}" for index in range(15)
    ]
    with measured(spark, tmp_path) as metrics:
        stored = split_sparse_records(
            animals(spark, RECORDS).selectExpr("*", *note_exprs), str(tmp_path)
        )
    assert to_sorted_rows(stored.groupBy("is_sparse").count()) == [
        (False, RECORDS * 3 // 4),
        (True, RECORDS // 4),
    ]
    assert metrics.memory == 0


def test_postcode_phase_shuffles_rows_once(spark, tmp_path):
    with measured(spark, tmp_path) as metrics:
        assert (
            len(
                to_sorted_rows(
                    dedup.merge_same_postcode(to_match_rows(animals(spark, RECORDS)))
                )
            )
            == RECORDS
        )
    assert metrics.shuffled < 1.2 * RECORDS
