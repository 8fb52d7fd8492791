"""Tests for deduplication store reads that avoid a full scan: change feeds, counts and animal lookups."""

import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tallyhound.cli import main
from tallyhound.plans import updates_sql
from tallyhound.plans.updates import IncrementalDedup
from tallyhound.sources.changelog import ChangeLogTable, version_name
from tallyhound.streaming.feed import CurrentDedup
from tests.helpers import (
    make_arrow_table,
    to_sorted_rows,
    assert_matches_sql,
    assert_same_rows,
    make_df,
    run_sql,
    write_tables,
)


@pytest.fixture(scope="module")
def updated(spark, tmp_path_factory):
    """Return a store of synthetic records with many key collisions after two batches, and each version's inputs."""
    rng = random.Random(11)
    base_dir = tmp_path_factory.mktemp("updated")

    def make_record(id_column, record_id):
        chips = [None] * 5 + list("abcdefghijkl")
        return {
            id_column: record_id,
            "provider": rng.choice(["vets", "shelter", "insurer", None]),
            "name3": str(rng.randrange(40)),
            "birth_month": "2020-01",
            "chip": rng.choice(chips),
            "chip2": rng.choice(chips + [None] * 9),
            "postcode": rng.choice(["P1", "Q1", "ac", None]),
            "status": rng.choice([None] * 5 + ["Alive"] * 6 + ["Lost"]),
        }

    # The only animal in its area is later marked dead, which empties its (area, provider) group.
    singleton = {
        "provider": "vets",
        "birth_month": "2020-01",
        "chip": "z",
        "postcode": "Z1",
    }
    pooled = [make_record("row_id", i) for i in range(120)] + [
        singleton | {"row_id": 120, "status": "Alive"}
    ]
    # The second batch has lower IDs and takes precedence, so it supersedes existing records and their chip links.
    batch1, batch2 = (
        [make_record("feed_id", i) for i in range(start, start + 150)]
        for start in (200, 0)
    )
    batch2 += [singleton | {"feed_id": 199, "status": "Dead"}, *batch1[:10]]

    store = IncrementalDedup(spark, str(base_dir / "store"))
    store.load(make_df(spark, pooled, "raw_records"))
    store.living_counts()
    for batch in (batch1, batch2):
        store.merge(make_df(spark, batch, "record_feed"))
    feeds = enumerate([[], batch1, batch1 + batch2])
    data_dirs = [
        write_tables(base_dir / str(version), raw_records=pooled, record_feed=feed)
        for version, feed in feeds
    ]
    return SimpleNamespace(store=store, tables=data_dirs)


@pytest.mark.parametrize(("after", "until"), [(0, 1), (1, 2), (0, 2), (2, 2)])
def test_changes_match_diff_between_full_recomputes(updated, after, until):
    old, new = (
        {
            row[:-1]: row[-1]
            for row in to_sorted_rows(
                run_sql(updates_sql.INCREMENTAL_DEDUP, updated.tables[version])
            )
        }
        for version in (after, until)
    )
    expected = [(*animal, new[animal], None, "inserted") for animal in new.keys() - old]
    expected += [(*animal, None, old[animal], "removed") for animal in old.keys() - new]
    changed = (animal for animal in new.keys() & old if new[animal] != old[animal])
    expected += [(*animal, new[animal], old[animal], "updated") for animal in changed]

    changes = updated.store.changes(after, until)
    assert_same_rows(changes, expected)
    assert len({row[-1] for row in expected}) == (3 if after < until else 0)
    folders_read = {Path(file).parent.name for file in changes.inputFiles()}
    assert folders_read == set(map(version_name, range(after + 1, until + 1)))


def test_reads_past_versions_and_rejects_future_versions(updated):
    assert_matches_sql(
        updated.store.read(version=1), updates_sql.INCREMENTAL_DEDUP, updated.tables[1]
    )
    with pytest.raises(ValueError, match="within 0 to 2"):
        updated.store.changes(after=3)


def test_counts_catch_up_on_multiple_batches_without_full_scan(
    spark, updated, tmp_path, monkeypatch
):
    monkeypatch.delattr(IncrementalDedup, "read")
    main(["recount", "--store", updated.store.folder, "--output", str(tmp_path)])
    for counts in (
        spark.read.parquet(str(tmp_path / "counts")),
        updated.store.living_counts(),
    ):
        assert_matches_sql(
            counts, updates_sql.INCREMENTAL_LIVING_COUNTS, updated.tables[2]
        )


def test_cli_exports_changes(spark, updated, tmp_path):
    main(
        [
            "changes",
            "--store",
            updated.store.folder,
            "--after",
            "0",
            "--output",
            str(tmp_path),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "changes")),
        updates_sql.DELIVERY_CHANGES,
        updated.tables[2],
    )


def test_traced_lineage_matches_full_recompute(spark, updated, tmp_path, either_route):
    feed_path = f"{updated.tables[2]}/record_feed.parquet"
    main(
        [
            "trace",
            "--store",
            updated.store.folder,
            "--records",
            feed_path,
            "--output",
            str(tmp_path),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "traced")),
        updates_sql.FEED_LINEAGE,
        updated.tables[2],
    )


def test_trace_looks_up_unmerged_records_by_chip_or_postcode(spark, updated):
    lookups = [
        {"chip": "z"},
        {"chip2": "z"},
        {"postcode": "Z1"},
        {"chip": "y", "postcode": "Z1"},
        {"postcode": "Y1"},
    ]
    records = [
        fields | {"feed_id": i, "birth_month": "2020-01"}
        for i, fields in enumerate(lookups)
    ]
    traced_df = updated.store.trace(make_df(spark, records, "record_feed")).select(
        "feed_id", "source_id", "status"
    )
    assert to_sorted_rows(traced_df) == [
        (0, 120, "Dead"),
        (1, 120, "Dead"),
        (2, 120, "Dead"),
        (3, None, None),
        (4, None, None),
    ]


def test_stream_recovers_from_failure_between_merge_and_counts_commit(
    spark, tmp_path, monkeypatch
):
    def make_record(id_column, record_id, chip, chip2, postcode):
        fields = {"provider": "vets", "birth_month": "2020-01", "status": "Alive"}
        return fields | {
            id_column: record_id,
            "chip": chip,
            "chip2": chip2,
            "postcode": postcode,
        }

    (tmp_path / "inbox").mkdir()
    feed = [
        make_record("feed_id", 1, "b", "c", "R1"),
        make_record("feed_id", 2, "d", None, "S1"),
    ]
    pq.write_table(
        make_arrow_table(feed, "record_feed"), tmp_path / "inbox" / "1.parquet"
    )
    job = CurrentDedup(spark, str(tmp_path))
    commit = ChangeLogTable.commit
    stream = job.watch(str(tmp_path / "inbox"))
    with pytest.raises(FileNotFoundError, match="load pooled records"):
        job.run(stream)

    def fail_on_counts_update(table, changes, version=None):
        if version:
            raise InterruptedError("stopped")
        commit(table, changes, version)

    pooled = [
        make_record("row_id", 1, "a", "b", "P1"),
        make_record("row_id", 2, "c", None, "Q1"),
    ]
    job.store.load(make_df(spark, pooled, "raw_records"))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(ChangeLogTable, "commit", fail_on_counts_update)
        job.run(stream)
    job.run(stream)

    assert job.store.version() == 2 and job.store.changes(after=1).isEmpty()
    assert to_sorted_rows(job.store.changes(after=0).select("chip", "change")) == [
        ("c", "removed"),
        ("d", "inserted"),
    ]
    assert to_sorted_rows(job.store.living_counts()) == [
        ("P", "vets", 1),
        ("S", "vets", 1),
    ]
