"""Test job outputs, and job behaviour when interrupted, resumed or rerun."""

import pytest

from tallyhound.operators import categories
from tallyhound.operators.release import assign_provider_codes
from tallyhound.plans import deduplication, profiling, tabulation
from tallyhound.tables import RECORD_FIELDS, load_table
from tests.helpers import (
    to_sorted_rows,
    assert_same_rows,
    read_exported_lines,
    get_file_mtimes,
    make_df,
)


def test_deduplicate_csv_end_to_end(spark, tmp_path):
    # Synthetic test data, including the malformed line.
    lines = [
        ",".join(RECORD_FIELDS),
        "vets,Rex,REX,2020-01,Pug,M,007,,QB1 1AA,Alive",
        'vets,"unclosed',
        '"shelter",Rexy,REX,2020-01,Pug,M,NA,"007",V9 9ZZ,Dead',
        "vets,Bo,BO,2019-05,Pug,F,7",
    ]
    (tmp_path / "pooled.csv").write_text("\n".join(lines))
    output = tmp_path / "out"
    (output / "records_csv").mkdir(parents=True)
    (output / "records_csv" / "part-00099.csv").write_text("left by a run that stopped")

    exported = deduplication.deduplicate_csv(
        spark, str(tmp_path / "pooled.csv"), str(output)
    )

    assert to_sorted_rows(exported.select("row_id", "chip", "status")) == [
        (2, "007", "Dead"),
        (5, "7", None),
    ]
    assert exported.columns == [
        "row_id",
        *(name for name in RECORD_FIELDS if name != "name_original"),
    ]
    quarantine = spark.read.parquet(str(output / "quarantine"))
    assert to_sorted_rows(quarantine) == [
        (3, "pooled.csv", lines[2], "misplaced or unclosed quote")
    ]
    profile = spark.read.parquet(str(output / "completeness")).filter(
        "scope = 'all' AND column_name = 'chip'"
    )
    assert to_sorted_rows(profile.select("n_rows", "n_columns", "n_present")) == [
        (3, 25, 2)
    ]


def test_resume_skips_completed_phases_and_reruns_incomplete_phase(
    spark, odd_dir, tmp_path
):
    path = f"{odd_dir}/raw_records.parquet"
    assert (
        len(
            deduplication.deduplicate_in_phases(
                spark, path, str(tmp_path), last_phase=2
            )
        )
        == 3
    )
    assert not (tmp_path / "phase_3").exists()
    (tmp_path / "phase_2" / "_FINISHED").unlink()
    next((tmp_path / "phase_2").glob("part-*")).write_text("cut short")
    phase_1_mtimes = get_file_mtimes(tmp_path / "phase_1")

    resumed = deduplication.deduplicate_in_phases(spark, path, str(tmp_path))

    assert get_file_mtimes(tmp_path / "phase_1") == phase_1_mtimes
    assert_same_rows(
        deduplication.phase_losses(resumed),
        deduplication.dedup_phase_exports(spark, odd_dir),
    )


def test_survival_curve_matches_worked_example(spark, tmp_path):
    valid_rows = [
        ("Dead", "2020-01", day) for day in ("2021-01-31", "2022-01-01", "2023-01-15")
    ]
    valid_rows += [("Alive", "2022-06", None)]
    invalid_rows = [
        ("Dead", "2020-01", "2021-02-29"),
        ("Alive", "2024-07", None),
        ("dead", "2020-01", "2021-01-01"),
    ]
    records = make_df(
        spark,
        valid_rows + invalid_rows,
        "status string, date_of_birth string, termination_date string",
    )
    expected = [
        (12, 4, 1, 0, 0.75, 2.0, 3.0),
        (24, 3, 1, 1, 0.5, 2.0, 3.0),
        (36, 1, 1, 0, 0.0, 2.0, 3.0),
    ]
    assert_same_rows(tabulation.write_survival_curve(records, str(tmp_path)), expected)
    assert to_sorted_rows(spark.read.parquet(str(tmp_path / "left_out"))) == [(7, 3)]


def test_sparse_and_complete_outputs_contain_every_record_once(
    spark, odd_dir, tmp_path
):
    records = load_table(spark, odd_dir, "raw_records")
    profiling.split_sparse_records(records, str(tmp_path))
    sparse, complete = (
        spark.read.parquet(f"{tmp_path}/by_filling/filling={name}")
        for name in ("sparse", "complete")
    )
    assert sparse.selectExpr("min(missing_count)").first()[0] == 15
    assert complete.selectExpr("max(missing_count)").first()[0] == 14
    assert_same_rows(sparse.union(complete).select(records.columns), records)


def test_provider_codes_are_unique_and_do_not_collide_with_names(spark):
    names = ["A", "B_", "", *[f"vets {index}" for index in range(30)]]
    codes = dict(
        assign_provider_codes(
            make_df(spark, [(name,) for name in [*names, None]], "provider string")
        ).collect()
    )
    assert set(codes) == set(names)
    assert len(set(codes.values()) - set(names)) == len(names)


def test_tabulate_release_writes_count_matrix(spark, tmp_path):
    lines = [
        "provider\tarea",
        "B\tV",
        "A\tQB",
        "A\tQB",
        "C\tNA",
        "NA\tJA",
        "A\tV" + "\t" * 9,
    ]
    (tmp_path / "release.tsv").write_text("\n".join(lines))
    cells = tabulation.tabulate_release(
        spark, str(tmp_path / "release.tsv"), str(tmp_path)
    )
    assert read_exported_lines(tmp_path / "count_matrix") == [
        "area,A,B,C",
        "JA,0,0,0",
        "QB,2,0,0",
        "V,0,1,0",
    ]
    assert to_sorted_rows(cells.filter("n > 0")) == [
        ("QB", "A", 2, 1, 2, 3),
        ("V", "B", 3, 2, 1, 3),
    ]
    assert cells.count() == 9
    assert to_sorted_rows(
        spark.read.parquet(str(tmp_path / "quarantine")).select("line_id")
    ) == [(7,)]


def test_count_matrix_supports_over_ten_thousand_providers(spark, tmp_path):
    expected = [(f"Q{index % 2}", f"P{index:05}", 1) for index in range(10_050)]
    (tmp_path / "release.tsv").write_text(
        "\n".join(f"{provider}\t{area}" for area, provider, _ in expected)
    )
    cells = to_sorted_rows(
        tabulation.tabulate_release(spark, str(tmp_path / "release.tsv"), str(tmp_path))
    )
    assert len(cells) == 2 * 10_050
    assert [(area, provider, n) for area, provider, _, _, n, _ in cells if n] == sorted(
        expected
    )


@pytest.mark.usefixtures("either_route")
def test_category_encoding_round_trips(spark, odd_dir):
    columns = ["area", "breed"]
    records = load_table(spark, odd_dir, "released_records").select(
        "record_id", *columns
    )
    dictionary = categories.build_category_dictionary(records, columns)
    encoded = categories.encode_categories(records, dictionary, columns, "record_id")
    assert_same_rows(
        categories.decode_categories(encoded, dictionary, columns, "record_id"), records
    )
