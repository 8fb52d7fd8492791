"""Test the deduplication rules on cases small enough to verify by hand."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from tallyhound.operators.match_rows import DedupSpec, to_match_rows
from tallyhound.plans import audits, audits_sql, deduplication, deduplication_sql
from tests.helpers import (
    to_sorted_rows,
    assert_matches_sql,
    assert_same_rows,
    make_df,
    write_tables,
)
from tests.odd_tables import raw_records

# Each case lists the input rows, then the expected survivors and their statuses in documented and as-coded mode.
# Input rows are "postcode chip chip2 status", numbered from 1, with - for null.
CASES = {
    "exact copy": ("P a - A; P a - A", "1A", "1A"),
    "status conflict": ("P a - A; Q a - D", "1D", "1D"),
    "unknown status": ("P a - A; P a - -", "1A", "1D"),
    "no status at all": ("P a - -; Q a - -", "1-", "1-"),
    "conflict without a death": ("P a - A; P a - L", "1D", "1D"),
    "chipless, apart": ("P - - A; Q - - A", "1A 2A", "1A"),
    "chipless, together": ("P - - A; P - - D", "1D", "1D"),
    "chipless, no postcode": ("- - - A; - a - A", "2A", "1A"),
    "second chip": ("P a b A; Q b - D", "1D", "1A"),
    "second chip alone": ("P - a D; Q a - A", "2D", "1D"),
    "second chip of a merged row is forgotten": (
        "P a - A; P a b A; Q b - D",
        "1A 3D",
        "1A 3D",
    ),
    "chain": ("P a b A; Q b c A; R c - D", "1D", "1A"),
    "names itself": ("P a a A", "1A", "1A"),
    "name each other": ("P a b A; Q b a A", "1A", "1A"),
    "ring with a tail": ("P a b A; Q b a A; R c a A", "1A", "3A"),
    "shared second chip": ("P a c A; Q b c A; R d - A", "1A 3A", "1A 2A 3A"),
    "chipped and chipless": ("P a - A; P - - D", "1D", "2D"),
    "two chips": ("P a - A; P b - A", "1A 2A", "2A"),
    "three chips": ("P a - A; P b - D; P c - A", "1A 2D 3A", "2D"),
    "two chips and chipless": ("P a - A; P b - A; P - - D", "1D 2A", "3D"),
    "chip that reads like a postcode": ("Q P - A; P - - D", "1A 2D", "1A 2D"),
}
STATUSES = {"A": "Alive", "D": "Dead", "L": "Lost", None: None}


@pytest.fixture(scope="module")
def outcomes(spark):
    """Deduplicate all cases in one run per mode, isolating each case with its own blocking key."""
    rows = []
    for case_index, (name, (text, _, _)) in enumerate(CASES.items()):
        for row_number, row in enumerate(text.split("; "), 1):
            postcode, chip, chip2, status = [
                None if value == "-" else value for value in row.split()
            ]
            fields = {
                "postcode": postcode,
                "chip": chip,
                "chip2": chip2,
                "status": STATUSES[status],
            }
            rows.append(
                {"row_id": 10 * case_index + row_number, "name3": name, **fields}
            )
    results = defaultdict(list)
    for mode in deduplication.MODES:
        for row in deduplication.get_surviving_rows(
            make_df(spark, rows, "raw_records"), mode=mode
        ).collect():
            results[row.block.name3, mode].append(
                f"{row.row_id % 10}{(row.status or '-')[0]}"
            )
    return {key: " ".join(sorted(survivors)) for key, survivors in results.items()}


@pytest.mark.parametrize("name", CASES)
def test_expected_survivors_in_both_modes(outcomes, name):
    assert (outcomes[name, "documented"], outcomes[name, "as_coded"]) == CASES[name][1:]


def test_duplicates_merge_at_sparsity_threshold_but_not_above(spark, tmp_path):
    populated_columns = [
        "provider",
        "name3",
        "birth_month",
        "breed",
        "sex",
        "postcode",
        "status",
        "colour",
        "coat",
    ]
    sparse = dict.fromkeys(populated_columns, "x")
    complete = sparse | {"notes": ""}
    records = [
        row | {"row_id": index}
        for index, row in enumerate([sparse, sparse, complete, complete])
    ]
    deduplicated = deduplication.dedup_complete_rows(
        spark, write_tables(tmp_path, raw_records=records)
    )
    assert to_sorted_rows(deduplicated) == [
        (0, True, 1, 2),
        (1, True, 1, 3),
        (2, False, 2, 1),
    ]


def test_single_run_matches_phased_run(spark, odd_dir, tmp_path):
    path = f"{odd_dir}/raw_records.parquet"
    single_run = deduplication.deduplicate_table(
        spark.read.parquet(path).repartition(7), str(tmp_path)
    )
    phase_outputs = deduplication.deduplicate_in_phases(spark, path, str(tmp_path))
    assert "name_original" not in single_run.columns
    assert_same_rows(phase_outputs[-1].drop("is_sparse"), single_run)


@pytest.mark.usefixtures("either_route")
def test_lineage_and_both_modes_on_colliding_records(spark, tmp_path):
    data_dir = write_tables(tmp_path, raw_records=raw_records(seed=7, size=150))
    assert_matches_sql(
        audits.record_lineage(spark, data_dir), audits_sql.RECORD_LINEAGE, data_dir
    )
    as_coded = deduplication.dedup_records_as_coded(spark, data_dir)
    assert_matches_sql(as_coded, deduplication_sql.DEDUP_RECORDS_AS_CODED, data_dir)


def test_overlap_with_more_providers_than_fit_one_bitmask(spark, tmp_path):
    records = [
        row | {"provider": f"p{index % 70}"}
        for index, row in enumerate(raw_records(seed=3, size=150))
    ]
    data_dir = write_tables(tmp_path, raw_records=records)
    assert_matches_sql(
        audits.provider_overlap(spark, data_dir), audits_sql.PROVIDER_OVERLAP, data_dir
    )


def test_supports_custom_column_names_and_types(spark, tmp_path):
    schema = "`line no` int, `born.on` string, `id 1` bigint, `id 2` bigint, town string, state string, note string"
    rows = [
        (1, "x", 7, 8, "P", "Alive", "a"),
        (2, "x", 8, None, "Q", "Dead", "b"),
        (3, "y", 7, None, "P", None, "c"),
    ]
    spec = DedupSpec(
        "line no", ("born.on",), "id 1", "id 2", "town", "state", dropped=("note",)
    )
    survivors = deduplication.deduplicate_table(
        make_df(spark, rows, schema), str(tmp_path), spec
    )
    assert to_sorted_rows(survivors) == [
        (1, "x", 7, 8, "P", "Dead"),
        (3, "y", 7, None, "P", None),
    ]


def test_error_lists_missing_columns(spark, tmp_path):
    records = make_df(spark, [], "raw_records").drop("chip2", "breed")
    with pytest.raises(ValueError, match=r"\['breed', 'chip2'\]"):
        deduplication.deduplicate_table(records, str(tmp_path))


def test_rejects_unknown_mode(spark):
    with pytest.raises(ValueError, match="mode"):
        deduplication.get_surviving_rows(
            make_df(spark, [], "raw_records"), mode="fuzzy"
        )


def test_rerun_replaces_survivors_without_data_loss(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    records = make_df(
        spark, [{"row_id": 1, "chip": "a"}, {"row_id": 2, "chip": "b"}], "raw_records"
    )
    deduplication.deduplicate_table(records, str(tmp_path))
    deduplication.deduplicate_table(records.filter(col("row_id") == 2), str(tmp_path))
    assert to_sorted_rows(
        spark.read.parquet(str(tmp_path / "survivors")).select("row_id")
    ) == [(2,)]
    assert (tmp_path / "notes.txt").read_text() == "keep me"
    (backup_dir,) = (tmp_path / "_replaced").iterdir()
    assert spark.read.parquet(str(backup_dir)).count() == 2


def test_verification_fails_on_duplicates(spark):
    records = make_df(
        spark, [{"row_id": 1, "chip": "a"}, {"row_id": 2, "chip2": "a"}], "raw_records"
    )
    with pytest.raises(audits.DuplicatesRemainError, match="1 more"):
        audits.verify_deduplicated(to_match_rows(records))
