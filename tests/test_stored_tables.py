"""Tests for change log tables and the stores built on them: merge results and I/O per batch."""

import json
import random
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyhound.operators.joins import partition_groups
from tallyhound.plans import updates, updates_sql
from tallyhound.session import session_settings
from tallyhound.sources import changelog
from tallyhound.sources.changelog import DELETED, ChangeLogTable, version_name
from tallyhound.tables import load_table
from tests.helpers import (
    to_sorted_rows,
    assert_matches_sql,
    assert_same_rows,
    make_df,
    write_tables,
)


def part_file_bytes(folder):
    return sum(path.stat().st_size for path in Path(folder).rglob("part-*"))


@contextmanager
def counting_reads(spark, monkeypatch):
    """Count the rows returned and the total file bytes read during ``ChangeLogTable.find`` calls."""
    metrics = SimpleNamespace(bytes=0, rows=0)
    find = ChangeLogTable.find

    def get_bytes_read():
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    def spy_find(table, keys_df, **options):
        keys_df = make_df(spark, keys_df.toArrow().to_pylist(), keys_df.schema.toDDL())
        bytes_before = get_bytes_read()
        matched_df = find(table, keys_df, **options)
        metrics.bytes += get_bytes_read() - bytes_before
        metrics.rows += matched_df.count()
        return matched_df

    # Vectored reads of local files are not counted, and a large buffer would inflate the count with read-ahead.
    io_conf = {
        "parquet.hadoop.vectored.io.enabled": "false",
        "fs.file.impl.disable.cache": "true",
    }
    with monkeypatch.context() as patch, session_settings(
        spark, io_conf | {"io.file.buffer.size": "64"}
    ):
        patch.setattr(ChangeLogTable, "find", spy_find)
        with session_settings(
            spark, {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem"}
        ):
            yield metrics


@pytest.mark.usefixtures("either_route")
def test_change_log_inserts_updates_deletes_and_compacts(spark, tmp_path):
    table = ChangeLogTable(spark, str(tmp_path), ["key"])
    with pytest.raises(FileNotFoundError):
        table.read()
    expected, keys_df = {}, make_df(
        spark, [(None,), ("a",), ("a",), ("z",)], "key string"
    )
    for batch in (
        {None: 1, "a": 2},
        {None: 3, "b": 4},
        {"a": None},
        {},
        {"a": 5, "b": None},
        {None: None},
    ):
        changes = [(key, value, value is None) for key, value in batch.items()]
        table.commit(
            make_df(spark, changes, f"key string, value int, {DELETED} boolean")
        )
        expected = {
            key: value for key, value in (expected | batch).items() if value is not None
        }
        assert_same_rows(table.read(), expected.items())
    assert table.next_version() == 6
    folders_read = {Path(file).parent.name for file in table.read().inputFiles()}
    assert folders_read == {f"{version_name(4)}-compacted", version_name(5)}
    assert_same_rows(table.read(before=2), [(None, 3), ("a", 2), ("b", 4)])
    assert [to_sorted_rows(table.find(keys_df, before)) for before in (3, None)] == [
        [(None, 3)],
        [("a", 5)],
    ]


def test_derived_values_are_not_stored_and_are_restored_after_compaction(
    spark, tmp_path
):
    table = ChangeLogTable(spark, str(tmp_path), ["key"])
    schema = "key string, text string, title string"
    rows = [
        ("A", "a", "A!"),
        ("x", "b", "x!"),
        ("C", "c", "other"),
        ("y", None, ""),
        (None, None, None),
    ]
    derived_exprs = {"key": "upper(text)", "title": "key || '!'"}
    table.create(
        partition_groups(make_df(spark, rows[:1], schema), ["key"]), derived_exprs
    )
    for row in rows[1:]:
        table.commit(make_df(spark, [row], schema))

    compacted_df = spark.read.parquet(str(tmp_path / f"{version_name(4)}-compacted"))
    assert to_sorted_rows(
        compacted_df.selectExpr("count(*)", "count(key)", "count(title)")
    ) == [(5, 2, 2)]
    for result in (
        table.read(),
        table.history(0).drop(DELETED),
        table.find(make_df(spark, rows, schema)),
    ):
        assert_same_rows(result, rows)


def test_uses_minor_compaction_until_changes_reach_fraction_of_snapshot(
    spark, tmp_path
):
    def get_active_folders():
        marker = tmp_path / version_name(table.next_version() - 1) / "_FINISHED"
        return list(json.loads(marker.read_text())["folders"])

    table = ChangeLogTable(spark, str(tmp_path), ["id"])
    table.commit(spark.range(40_000).selectExpr("id", "0 AS turn"))
    for i in range(1, 8):
        table.commit(
            spark.range(i, i + 2).selectExpr(
                "id", f"{i} AS turn", f"id = {i} AS {DELETED}"
            )
        )
    assert get_active_folders() == [
        version_name(0),
        f"{version_name(5)}-compacted",
        version_name(6),
        version_name(7),
    ]
    assert part_file_bytes(tmp_path) < 1.1 * part_file_bytes(tmp_path / version_name(0))
    assert to_sorted_rows(table.read().filter("id < 10")) == [(0, 0), (8, 7), (9, 0)]

    table.commit(spark.range(20_000, 50_000).selectExpr("id", "8 AS turn"))
    assert get_active_folders() == [f"{version_name(8)}-compacted"]
    assert to_sorted_rows(table.read().groupBy("turn").count()) == [
        (0, 19_992),
        (7, 1),
        (8, 30_000),
    ]
    for key_count in (0, 16_000, 17_000):
        assert (
            table.find(
                spark.range(10, 10 + key_count).selectExpr("int(id) AS id")
            ).count()
            == key_count
        )


def test_bloom_filters_skip_change_files_without_matching_keys(
    spark, tmp_path, monkeypatch
):
    table = ChangeLogTable(spark, str(tmp_path), ["id"])
    for start, end in ((0, 1), (10_000, 20_000)):
        table.commit(
            spark.range(start, end).selectExpr("id", "sha2(string(id), 256) AS text")
        )
    with counting_reads(spark, monkeypatch) as metrics:
        table.find(spark.range(1000))
    assert metrics.rows == 1 and 0 < metrics.bytes < 0.25 * part_file_bytes(tmp_path)


def test_change_log_ignores_replayed_and_incomplete_versions(spark, tmp_path):
    table = ChangeLogTable(spark, str(tmp_path), ["id"])
    table.commit(spark.range(2).selectExpr("id", "'first' AS text"), version=0)
    table.commit(spark.range(9).selectExpr("id", "'replayed' AS text"), version=0)
    with pytest.raises(Exception, match="stopped"):
        table.commit(
            spark.range(9).selectExpr(
                "id", "if(id = 8, raise_error('stopped'), 'half') AS text"
            )
        )
    assert to_sorted_rows(table.read()) == [(0, "first"), (1, "first")]
    table.commit(spark.range(1).selectExpr("id", "'second' AS text"))
    assert to_sorted_rows(table.read()) == [(0, "second"), (1, "first")]


def test_registry_inserts_and_reconciles(spark, tmp_path):
    def make_records(table, id_column, *rows):
        return make_df(
            spark,
            [dict(zip([id_column, "chip", "provider", "status"], row)) for row in rows],
            table,
        )

    registry = updates.ChipRegistry(spark, str(tmp_path))
    pooled = [
        (5, "a", "vets", "Alive"),
        (6, "b", "vets", "Alive"),
        (7, None, "vets", "Alive"),
    ]
    registry.load(make_records("raw_records", "row_id", *pooled))
    registry.merge(
        make_records(
            "record_feed",
            "feed_id",
            (9, "c", "late", None),
            (1, "a", "shelter", "Dead"),
        )
    )
    registry.merge(
        make_records(
            "record_feed", "feed_id", (2, "c", "early", "Alive"), (3, "b", None, None)
        )
    )
    assert to_sorted_rows(
        registry.read().select("chip", "provider", "status", "outcome")
    ) == [
        ("a", "vets", "Dead", "updated"),
        ("b", "vets", "Alive", "unchanged"),
        ("c", "early", "Alive", "inserted"),
    ]


def test_registry_is_unaffected_by_batching_replays_and_failed_merges(
    spark, odd_dir, tmp_path
):
    records = load_table(spark, odd_dir, "raw_records")
    feed = load_table(spark, odd_dir, "record_feed")
    single_batch, multi_batch = (
        updates.ChipRegistry(spark, str(tmp_path / name)) for name in ("once", "parts")
    )
    single_batch.load(records)
    single_batch.merge(feed)

    multi_batch.load(records)
    multi_batch.merge(feed.filter("feed_id > 40"))
    rows_before = to_sorted_rows(multi_batch.read())
    with pytest.raises(Exception, match="stopped"):
        multi_batch.merge(feed.filter("assert_true(feed_id != 20, 'stopped') IS NULL"))
    assert to_sorted_rows(multi_batch.read()) == rows_before
    multi_batch.merge(feed.filter("feed_id <= 60"))
    multi_batch.merge(feed)

    assert_same_rows(multi_batch.read(), single_batch.read())
    assert spark.read.parquet(
        str(tmp_path / "parts" / "registry" / version_name(3))
    ).isEmpty()


def make_skewed_records(ids_df, id_column, status):
    """Generate skewed synthetic records: a third share one blocking key, and half of those share one postcode."""
    return ids_df.selectExpr(
        f"id AS {id_column}",
        "concat('provider ', id % 11) AS provider",
        "if(id % 3 = 0, 'UNK', left(md5(string(id)), 3)) AS name3",
        "if(id % 3 = 0, '2015-01', concat(2005 + id % 19, '-0', 1 + id % 7)) AS birth_month",
        "if(id % 3 = 0, 'Crossbreed', concat('breed ', id % 53)) AS breed",
        "'U' AS sex",
        "lpad(string(id * 7919 % 1000000007), 10, '0') AS chip",
        "if(id % 300 = 0, lpad(string((id + 3) * 7919 % 1000000007), 10, '0'), NULL) AS chip2",
        "if(id % 6 = 0, 'QB1 1AA', right(md5(string(id)), 7)) AS postcode",
        f"'{status}' AS status",
    )


@pytest.mark.parametrize(
    ("store_type", "share"),
    [(updates.ChipRegistry, 0.2), (updates.IncrementalDedup, 0.3)],
)
def test_small_batch_reads_and_writes_small_fraction_of_store(
    spark, tmp_path, monkeypatch, store_type, share
):
    store = store_type(spark, str(tmp_path))
    store.load(make_skewed_records(spark.range(1_000_000), "row_id", "Alive"))
    initial_bytes = part_file_bytes(tmp_path)
    with counting_reads(spark, monkeypatch) as metrics:
        store.merge(
            make_skewed_records(spark.range(500, 1_201_500, 1201), "feed_id", "Dead")
        )

    assert (
        800 < metrics.rows < 2000
        and 0.01 * initial_bytes < metrics.bytes < share * initial_bytes
    )
    assert part_file_bytes(tmp_path) - initial_bytes < 0.01 * initial_bytes
    assert store.read().filter("status = 'Dead'").count() == 1000


def test_batch_too_large_for_key_pushdown_scans_store_about_once(
    spark, tmp_path, monkeypatch
):
    store = updates.IncrementalDedup(spark, str(tmp_path))
    store.load(make_skewed_records(spark.range(100_000), "row_id", "Alive"))
    initial_bytes = part_file_bytes(tmp_path)
    with counting_reads(spark, monkeypatch) as metrics:
        store.merge(make_skewed_records(spark.range(1, 100_000, 10), "feed_id", "Dead"))

    assert 0.5 * initial_bytes < metrics.bytes < 1.25 * initial_bytes
    assert store.read().filter("status = 'Dead'").count() == 10_000


def test_merge_into_large_block_recomputes_only_affected_chips_and_merge_targets(
    spark, tmp_path, monkeypatch
):
    filler_records = [
        {"row_id": i, "chip": f"x{i}", "postcode": "office"} for i in range(10, 500)
    ]
    pooled = [
        {"row_id": 1, "chip": "host", "postcode": "office", "status": "Alive"},
        {"row_id": 2, "chip": "a", "postcode": "office", "status": "Alive"},
        {"row_id": 3, "chip": "b", "postcode": "office", "status": "Alive"},
    ]
    feed = [
        {"feed_id": 1, "chip": "c", "chip2": "a", "postcode": "office"},
        {"feed_id": 2, "chip": "b", "status": "Dead"},
        {"feed_id": 3, "postcode": "office", "status": "Lost"},
    ]
    store = updates.IncrementalDedup(spark, str(tmp_path))
    store.load(make_df(spark, pooled + filler_records, "raw_records"))
    with counting_reads(spark, monkeypatch) as metrics:
        store.merge(make_df(spark, feed, "record_feed"))
    store.merge(make_df(spark, feed, "record_feed"))

    first_df, replay_df = (
        spark.read.parquet(str(tmp_path / "entries" / version_name(version)))
        for version in (1, 2)
    )
    assert metrics.rows == 3 and replay_df.isEmpty()
    assert to_sorted_rows(
        first_df.filter("survives").select("chip", "final_status", DELETED)
    ) == [
        ("a", "Alive", True),
        ("b", "Dead", False),
        ("c", "Alive", False),
        ("host", "Dead", False),
    ]

    with counting_reads(spark, monkeypatch) as metrics:
        traced_df = store.trace(make_df(spark, feed, "record_feed")).select(
            "feed_id", "chip"
        )
    assert metrics.rows == 6 and to_sorted_rows(traced_df) == [
        (1, "c"),
        (2, "b"),
        (3, "host"),
    ]


def test_noop_updates_skip_postcode_recompute(spark, tmp_path, monkeypatch):
    existing = [
        {"chip": f"x{i}", "postcode": f"P{i}", "status": "Alive"} for i in range(50)
    ]
    feed = [*existing[1:], existing[0] | {"status": "Dead"}]
    store = updates.IncrementalDedup(spark, str(tmp_path))
    store.load(
        make_df(
            spark,
            [fields | {"row_id": i} for i, fields in enumerate(existing)],
            "raw_records",
        )
    )
    with counting_reads(spark, monkeypatch) as metrics:
        store.merge(
            make_df(
                spark,
                [fields | {"feed_id": i} for i, fields in enumerate(feed)],
                "record_feed",
            )
        )

    assert metrics.rows == len(existing) + 1
    assert to_sorted_rows(
        store.changes(after=0).select("source_id", "status", "change")
    ) == [(0, "Dead", "updated")]


def test_adding_and_removing_chip_links_matches_full_recompute(spark, tmp_path):
    rng = random.Random(7)

    def make_record(id_column, record_id):
        chips = [None] * 5 + list("abcdefghijkl")
        chip_fields = {
            "chip": rng.choice(chips),
            "chip2": rng.choice(chips + [None] * 9),
        }
        attrs = {
            "postcode": rng.choice(["P", "Q", "ac", None]),
            "status": rng.choice([None] * 9 + ["Alive", "Lost"]),
        }
        return (
            {id_column: record_id, "name3": str(rng.randrange(40))}
            | chip_fields
            | attrs
        )

    pooled = [make_record("row_id", i) for i in range(120)]
    feed = []
    store = updates.IncrementalDedup(spark, str(tmp_path / "store"))
    store.load(make_df(spark, pooled, "raw_records"))
    # Each batch takes precedence over the previous one, so it supersedes existing records and their chip links.
    for start_id in (600, 400, 200, 0):
        batch = [
            make_record("feed_id", i) for i in range(start_id, start_id + 150)
        ] + feed[:10]
        store.merge(make_df(spark, batch, "record_feed"))
        feed += batch
        data_dir = write_tables(
            tmp_path / str(start_id), raw_records=pooled, record_feed=feed
        )
        assert_matches_sql(store.read(), updates_sql.INCREMENTAL_DEDUP, data_dir)


def test_failed_merge_leaves_store_unchanged_and_can_be_retried(
    spark, odd_dir, tmp_path, monkeypatch
):
    store = updates.IncrementalDedup(spark, str(tmp_path))
    feed = load_table(spark, odd_dir, "record_feed")
    store.load(load_table(spark, odd_dir, "raw_records"))
    rows_before = to_sorted_rows(store.read())

    def fail_write(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(changelog, "write_text", fail_write)
        store.merge(feed.filter("feed_id <= 50"))
    assert to_sorted_rows(store.read()) == rows_before
    store.merge(feed.filter("feed_id > 50"))
    store.merge(feed.filter("feed_id <= 50"))
    assert_matches_sql(store.read(), updates_sql.INCREMENTAL_DEDUP, odd_dir)
