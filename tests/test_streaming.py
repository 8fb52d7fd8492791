"""Tests for streaming jobs with incremental file input and restarts between and within micro-batches."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tallyhound.plans.reporting_sql import CHAIN_DIAGNOSTICS
from tallyhound.session import session_settings
from tallyhound.sources.changelog import ChangeLogTable
from tallyhound.streaming.chains import ChainMonitor
from tallyhound.streaming.feed import (
    CurrentAnimals,
    DailyCompleteness,
    LivingCounts,
    StoreOnce,
    drop_recent_duplicates,
)
from tallyhound.streaming.ingest import CsvIngest
from tests.helpers import make_arrow_table, to_sorted_rows, assert_matches_sql


def record(feed_id, chip, provider, postcode, status, recorded_day=1):
    recorded_at = recorded_day and datetime(2024, 7, recorded_day, 23, 30)
    fields = {
        "feed_id": feed_id,
        "chip": chip,
        "provider": provider,
        "postcode": postcode,
        "status": status,
    }
    return fields | {
        "recorded_at": recorded_at,
        "received_at": datetime(2024, 7, 3, 23, 30),
    }


JULY_1 = date(2024, 7, 1)
JULY_2 = date(2024, 7, 2)
FIRST_FILE = [
    record(5, "a", "vets", "QB1 1AA", "Alive", recorded_day=2),
    record(5, "a", "vets", "QB1 1AA", "Alive", recorded_day=2),
    record(6, "b", "vets", "V1 1AA", "Alive"),
    record(7, None, None, None, None, recorded_day=None),
]
# Duplicates, an out-of-order record that changes animal a's area, and a late record marking animal b as dead.
SECOND_FILE = [
    *FIRST_FILE[1:],
    record(2, "a", "shelter", "ZZ1 1AA", None),
    record(8, "b", "vets", None, "Dead"),
]

# Per job: (columns to check, expected rows after the first file, expected rows after both files).
EXPECTED = {
    StoreOnce: (["feed_id"], [(5,), (6,), (7,)], [(2,), (5,), (6,), (7,), (8,)]),
    CurrentAnimals: (
        ["chip", "feed_id", "provider", "status", "n_records"],
        [("a", 5, "vets", "Alive", 1), ("b", 6, "vets", "Alive", 1)],
        [("a", 2, "shelter", "Alive", 2), ("b", 6, "vets", "Dead", 2)],
    ),
    LivingCounts: (
        ["area", "provider", "n_animals", "n_alive", "n_dead"],
        [("QB", "vets", 1, 1, 0), ("V", "vets", 1, 1, 0)],
        [("V", "vets", 1, 0, 1), ("ZZ", "shelter", 1, 1, 0)],
    ),
    DailyCompleteness: (
        ["provider", "recorded_day", "n_records", "with_postcode", "late_records"],
        [("vets", JULY_1, 1, 1, 1), ("vets", JULY_2, 1, 1, 0)],
        [
            ("shelter", JULY_1, 1, 1, 1),
            ("vets", JULY_1, 2, 1, 2),
            ("vets", JULY_2, 1, 1, 0),
        ],
    ),
}


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def uncommit_last_batch(output_dir):
    """Simulate a crash after the job writes its output but before Spark commits the batch to the checkpoint."""
    for commits_dir in (output_dir / "progress").glob("*/commits"):
        last_batch_id = max(
            path.name for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / last_batch_id).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job_type", EXPECTED)
def test_feed_job_resumes_without_loss_or_double_count(
    spark, inbox, tmp_path, job_type
):
    columns, expected_after_first, expected_after_both = EXPECTED[job_type]

    def run_and_collect():
        job = job_type(spark, str(tmp_path))
        job.run(job.watch(str(inbox)))
        return to_sorted_rows(job.read().select(columns))

    pq.write_table(make_arrow_table(FIRST_FILE, "record_feed"), inbox / "1.parquet")
    assert run_and_collect() == expected_after_first
    uncommit_last_batch(tmp_path)
    pq.write_table(make_arrow_table(SECOND_FILE, "record_feed"), inbox / "2.parquet")
    assert run_and_collect() == expected_after_both
    uncommit_last_batch(tmp_path)
    assert run_and_collect() == expected_after_both


@pytest.mark.parametrize("job_type", [StoreOnce, CurrentAnimals, DailyCompleteness])
def test_hot_key_duplicates_are_reduced_before_shuffle(
    spark, inbox, tmp_path, job_type
):
    columns, expected_after_first, expected_after_both = EXPECTED[job_type]
    job = job_type(spark, str(tmp_path))
    for name in "abcd":
        pq.write_table(
            make_arrow_table(FIRST_FILE + FIRST_FILE[:1] * 500, "record_feed"),
            inbox / f"{name}.parquet",
        )
    queries = job.start(job.watch(str(inbox)))
    for query in queries:
        query.awaitTermination()
    progress = queries[0].lastProgress
    (dedupe_op,) = (op for op in progress.stateOperators if op.operatorName == "dedupe")
    assert (
        progress.numInputRows >= 2000
        and dedupe_op.customMetrics["numDroppedDuplicateRows"] < 10
    )
    assert to_sorted_rows(job.read().select(columns)) == expected_after_first

    uncommit_last_batch(tmp_path)
    pq.write_table(make_arrow_table(SECOND_FILE, "record_feed"), inbox / "e.parquet")
    job.run(job.watch(str(inbox)))
    assert to_sorted_rows(job.read().select(columns)) == expected_after_both


@pytest.mark.parametrize("flood", ["-1", "NULL"])
def test_drop_recent_duplicates_keeps_all_ids_and_one_hot_key_row_per_partition(
    spark, flood
):
    feed_df = spark.range(0, 3000, 1, 2).selectExpr(
        f"if(id % 3 = 0, {flood}, id) AS feed_id"
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        ids = [row.feed_id for row in drop_recent_duplicates(feed_df).collect()]
    assert (
        set(ids) == {row.feed_id for row in feed_df.collect()} and len(ids) == 2000 + 2
    )


def test_living_counts_recover_from_failure_between_table_commits(
    spark, inbox, tmp_path, monkeypatch
):
    for name, rows in (("1", FIRST_FILE), ("2", SECOND_FILE)):
        pq.write_table(make_arrow_table(rows, "record_feed"), inbox / f"{name}.parquet")
    job = LivingCounts(spark, str(tmp_path))
    stream = job.watch(str(inbox), files_per_batch=1)
    original_commit = ChangeLogTable.commit

    def fail_on_second_counts_commit(table, changes, version):
        if table.folder.endswith("counts") and version == 1:
            raise InterruptedError("stopped")
        original_commit(table, changes, version)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(ChangeLogTable, "commit", fail_on_second_counts_commit)
        job.run(stream)
    job.run(stream)
    assert to_sorted_rows(job.read()) == EXPECTED[LivingCounts][2]


@pytest.mark.parametrize(
    ("job_type", "total"),
    [(CurrentAnimals, "count(*)"), (LivingCounts, "sum(n_alive)")],
)
def test_running_job_continues_after_compaction(
    spark, inbox, tmp_path, job_type, total
):
    job = job_type(spark, str(tmp_path), state_partitions=1)
    (query,) = job.start(job.watch(str(inbox)), every="100 milliseconds")
    try:
        for i in range(12):
            rows = [
                record(i, str(i), "vets", "V1 1AA", "Alive"),
                record(0, "0", "vets", "V1 1AA", "Alive"),
            ]
            pq.write_table(make_arrow_table(rows, "record_feed"), tmp_path / "arriving")
            (tmp_path / "arriving").rename(inbox / f"{i}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert list(tmp_path.glob("*/*-compacted"))
    assert job.read().selectExpr(total).first()[0] == 12


def test_undated_records_are_quarantined_once(spark, inbox, tmp_path):
    pq.write_table(
        make_arrow_table(FIRST_FILE + SECOND_FILE, "record_feed"), inbox / "1.parquet"
    )
    job = DailyCompleteness(spark, str(tmp_path))
    job.run(job.watch(str(inbox)))
    assert to_sorted_rows(
        spark.read.parquet(str(tmp_path / "undated")).select("feed_id")
    ) == [(7,)]


def test_csv_lines_are_processed_exactly_once_across_restarts(spark, inbox, tmp_path):
    job = CsvIngest(spark, str(tmp_path))
    # The malformed lines are synthetic test data.
    (inbox / "1.csv").write_text(
        'provider,name_original,name3\nvets,Rex,,,,,007\nvets,"unclosed\n'
    )
    job.run(job.watch(str(inbox)))
    uncommit_last_batch(tmp_path)
    (inbox / "2.csv").write_text("vets,Rex,,,,,007\n\nNA" + "," * 17 + "12.5\n")
    job.run(job.watch(str(inbox)))

    accepted_rows = to_sorted_rows(job.read().select("file_name", "chip", "weight_kg"))
    assert accepted_rows == [
        ("1.csv", "007", None),
        ("2.csv", "007", None),
        ("2.csv", None, 12.5),
    ]
    assert to_sorted_rows(job.quarantine()) == [
        (None, "1.csv", 'vets,"unclosed', "misplaced or unclosed quote")
    ]
    summary = to_sorted_rows(job.summary().select("outcome", "provider", "n_lines"))
    assert summary == [
        ("accepted", "vets", 2),
        ("accepted", None, 1),
        ("rejected", None, 1),
    ]


def test_chain_monitor_matches_batch_diagnostics(spark, odd_dir, inbox, tmp_path):
    draws = pq.read_table(f"{odd_dir}/posterior_draws.parquet")
    job = ChainMonitor(spark, str(tmp_path))
    stream = job.watch(str(inbox), files_per_batch=1)
    pq.write_table(draws.slice(0, 100), inbox / "1.parquet")
    job.run(stream)
    assert job.read().agg({"n_draws": "sum"}).first()[0] == 100
    uncommit_last_batch(tmp_path)
    pq.write_table(draws.slice(100, 5), inbox / "2.parquet")
    pq.write_table(draws.slice(105), inbox / "3.parquet")
    job.run(stream)
    assert_matches_sql(job.read(), CHAIN_DIAGNOSTICS, odd_dir)
