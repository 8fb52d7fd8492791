"""Test the jobs that read standard CSV, release files with a custom header, and lookup files."""

import csv
import logging

import numpy as np
import pytest
from tallyhound.operators.match_rows import DedupSpec
from tallyhound.plans import deduplication
from tallyhound.sources.standard_csv import infer_column_types
from tests.helpers import to_sorted_rows, make_df

SPEC = DedupSpec(block=("name",))
COUNTS = {"A": (3, 1), "B": (9, 5), "C": (0, 2), "D": (6, 6), "E": (1, 0), "F": (2, 2)}


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_parses_multiline_quoted_fields(spark, tmp_path, ending):
    # Synthetic test data.
    note = 'first line\nshelter,Bo,"9"\n back\\slash '
    rows = [
        ["name", "chip", "chip2", "postcode", "status", "weight", "tag", "notes"],
        ["Rex", "007", "", "P", "Alive", "7", "01", note],
        ["Rex", "007", "NULL", "P", "Alive", "7.0", "01", note],
        ["Rex", "007", "", "Q", "Dead", "NA", "1", "one\ntwo\nthree"],
        ["Rex", "7", "", "P", "Alive", "1e1", "2", ""],
    ]
    with (tmp_path / "pooled.csv").open("w", newline="") as file:
        csv.writer(file, lineterminator=ending).writerows(rows)

    def dedup(source, output, **options):
        survivors = deduplication.deduplicate_standard_csv(
            spark, str(source), str(tmp_path / output), SPEC, **options
        )
        return to_sorted_rows(
            survivors.select(
                "row_id", "chip", "status", "weight", "tag", "notes", "copies"
            )
        )

    unique = (4, "7", "Alive", 10.0, "2", None, 1)
    assert dedup(tmp_path / "pooled.csv", "typed") == [
        (1, "007", "Dead", 7.0, "01", note, 2),
        unique,
    ]
    assert (
        dict(
            to_sorted_rows(spark.read.parquet(str(tmp_path / "typed" / "column_types")))
        )["weight"]
        == "double"
    )
    if ending == "\n":
        assert dedup(tmp_path / "typed" / "records_csv", "again") == [
            (1, "007", "Dead", 7.0, "01", note, 1),
            unique,
        ]
    else:
        assert dedup(tmp_path / "pooled.csv", "text", infer_types=False)[0] == (
            1,
            "007",
            "Dead",
            "7",
            "01",
            note,
            1,
        )


def test_csv_missing_required_columns_raises(spark, tmp_path):
    (tmp_path / "pooled.csv").write_text("name,chip\nRex,1\n")
    with pytest.raises(
        ValueError, match="lack the required columns .'chip2', 'postcode', 'status'"
    ):
        deduplication.deduplicate_standard_csv(
            spark, str(tmp_path), str(tmp_path / "out"), SPEC
        )


def test_inferred_column_type_fits_all_values(spark):
    columns = {
        "a": (["0", "-12", None], "bigint"),
        "b": (["1", "9223372036854775808", None], "decimal(38,0)"),
        "c": (["7", "0.5", "-1.0E10"], "double"),
        "d": (["1", "2", "007"], "string"),
        "e": (["1", "2", "3 "], "string"),
        "f": ([None, None, None], "string"),
    }
    schema = ", ".join(f"{name} string" for name in columns)
    df = make_df(spark, zip(*(values for values, _ in columns.values())), schema)
    assert infer_column_types(df) == {
        name: dtype for name, (_, dtype) in columns.items()
    }


@pytest.fixture
def files(tmp_path):
    """Write synthetic input files with a repeated header, a line with too many fields, and duplicate lookup keys."""
    header = "Sex\tPOSTCODE_AREA\tProvider"
    records = [
        f"F\t{area}\t{name}"
        for area, row in COUNTS.items()
        for name, n in zip("XY", row)
        for _ in range(n)
    ]
    lines_by_file = {
        "release.tsv": [header, *records, header.lower(), "F\tA\tX\textra", "F\tNA\tX"],
        "humans.csv": [
            "area,people",
            "A,100",
            "A,100",
            "B,900",
            '"C",250',
            "D,600",
            "E,1",
            "E,2",
            "F,1,000",
            "G,300",
        ],
        "estimates.csv": ["area,dogs", "A,4", "B,1000", "B,NA", "C,NA"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(lines))
    return [str(tmp_path / name) for name in lines_by_file]
