"""Test that bitmap filtering of Parquet rows matches a join without shuffling full records."""

import pytest

from tallyhound.operators.row_bitmaps import (
    get_row_address,
    has_addresses,
    filter_by_address,
)
from tallyhound.plans import deduplication
from tallyhound.session import session_settings
from tallyhound.tables import load_table
from tests.helpers import to_sorted_rows, assert_same_rows

_MARK = "struct(nullif(id % 3, 0) AS remainder) AS mark"


def exchanged_columns(df):
    """Return the names of all columns that are shuffled or broadcast in the physical plan."""
    names = set()
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if "Exchange" in node.nodeName():
            names |= set(node.schema().fieldNames())
        children = node.children()
        nodes += [children.apply(index) for index in range(children.size())]
        nodes += [node.executedPlan()] if node.nodeName() == "AdaptiveSparkPlan" else []
    return names


@pytest.mark.usefixtures("either_route")
def test_filter_by_address_preserves_marks_across_files_and_row_groups(spark, tmp_path):
    source_df = spark.range(0, 30_000, 1, 3).selectExpr(
        "id", "string(id) AS `file.row`", "id div 25000 AS mark"
    )
    source_df.write.option("parquet.block.size", 20_000).parquet(
        str(tmp_path / "a b"), partitionBy="mark"
    )
    predicate = "id >= 10000 AND (hash(id) % 4 != 0 OR id % 64 IN (15, 16)) AND id NOT BETWEEN 12000 AND 16000"
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "40000"}):
        df = spark.read.parquet(str(tmp_path / "a b")).filter("id % 7 != 0")
        addresses_df = (
            df.select("id", get_row_address(df).alias("address"))
            .filter(predicate)
            .selectExpr("address", _MARK)
        )
        filtered_df = filter_by_address(df, addresses_df.repartition(5), "found")
        assert filtered_df.columns == [
            *df.columns,
            "found",
        ] and "file.row" not in exchanged_columns(filtered_df)
        assert_same_rows(filtered_df, df.filter(predicate).selectExpr("*", _MARK))


def test_only_plain_parquet_scans_have_addresses(spark, odd_dir):
    records = load_table(spark, odd_dir, "raw_records")
    assert has_addresses(records.filter("row_id > 3").drop("notes"))
    unsupported = [
        records.union(records),
        records.selectExpr("explode(array(1, 2))"),
        records.limit(3),
        spark.range(3),
    ]
    assert not any(map(has_addresses, unsupported))


@pytest.mark.usefixtures("either_route")
def test_deduplication_does_not_shuffle_or_broadcast_notes(spark, odd_dir, monkeypatch):
    records = load_table(spark, odd_dir, "raw_records")
    exchanged = set()
    df_class = type(records)
    checkpoint = type(records).checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: exchanged.update(exchanged_columns(df)) or checkpoint(df),
    )
    deduplicated_df = deduplication.get_surviving_records(records)
    assert "chip" in exchanged and "notes" not in exchanged | exchanged_columns(
        deduplicated_df
    )


def test_bitmap_and_join_paths_return_same_records(spark, odd_dir, tmp_path):
    records = load_table(spark, odd_dir, "raw_records")
    joined_df = deduplication.get_surviving_records(records.coalesce(2))
    assert "notes" in exchanged_columns(joined_df)
    expected = to_sorted_rows(joined_df)
    assert_same_rows(deduplication.get_surviving_records(records), expected)
    phases = deduplication.deduplicate_in_phases(
        spark, f"{odd_dir}/raw_records.parquet", str(tmp_path)
    )
    assert_same_rows(phases[-1].drop("is_sparse"), expected)
