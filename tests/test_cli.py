"""End-to-end tests of the CLI subcommands, chained as a user would run them."""

import shlex
import shutil

import pytest

from tallyhound.cli import main
from tallyhound.plans.profiling_sql import BIRTH_MONTH_CHECK
from tallyhound.tables import RELEASE_FIELDS
from tests.helpers import (
    to_sorted_rows,
    assert_matches_sql,
    read_exported_lines,
    run_sql,
)


@pytest.fixture
def run(spark, sample_dir, tmp_path):
    def run_command(line):
        main(
            [
                arg.format(data=sample_dir, out=tmp_path)
                for arg in shlex.split(f"{line} --output {{out}}")
            ]
        )

    return run_command


def test_pipeline_from_pooled_records_to_reports(spark, run, tmp_path):
    input_args = (
        "--records {out}/parsed/outcome=accepted --humans {data}/area_humans.parquet"
    )
    run("release --records {data}/raw_records.parquet --census 2024-06-30")
    run("tabulate --input {out}/release_tsv")
    run("ingest release --input {out}/release_tsv")
    run("estimate --draws-per-chain 20 --seed 7 " + input_args)
    run(
        "report --draws {out}/draws --estimates {data}/area_estimates.parquet "
        + input_args
    )

    total = spark.read.parquet(str(tmp_path / "national_total")).first()
    areas = spark.read.parquet(str(tmp_path / "area_report")).collect()
    assert total.n_draws == 60 and total.mean == pytest.approx(
        sum(area.posterior_mean for area in areas)
    )
    assert read_exported_lines(tmp_path / "posterior_summary")[0].startswith(
        "parameter,n_draws,"
    )
    assert spark.read.parquet(str(tmp_path / "figures" / "trend")).count() == len(areas)


def test_as_coded_mode_keeps_every_field(spark, run, tmp_path):
    run("dedup --records {data}/raw_records.parquet --mode as_coded --max-missing 10")
    assert "name_original" in spark.read.parquet(str(tmp_path / "survivors")).columns


def test_dedup_csv_with_custom_header(run, tmp_path):
    # Synthetic test data.
    header = '"Pet.name",Chip 1,ALT,Town,STATUS'
    (tmp_path / "pooled.csv").write_text(
        "\n".join([header, "Rex,007,NA,P,Alive", header, "Rex,,,P,Dead"])
    )
    column_args = (
        "--block Pet.name --chip 'Chip 1' --chip2 ALT --postcode Town --status STATUS"
    )
    run("dedup-csv --input {out}/pooled.csv --own-header " + column_args)
    exported = read_exported_lines(tmp_path / "records_csv")
    assert exported == ["row_id,Pet.name,Chip 1,ALT,Town,STATUS", "2,Rex,007,,P,Dead"]


def test_pools_inconsistent_csv_files_and_finds_near_matches(spark, run, tmp_path):
    # Synthetic test data.
    header = "name3,birth_month,breed,sex,chip,chip2,postcode,status"
    (tmp_path / "a.csv").write_bytes(
        f"{header}\nREX,2020-01,Pug,M,007,,QB1 1AA,Dead\r\n".encode()
    )
    (tmp_path / "b.csv").write_bytes(
        f"{header}\r\nrex,2020-01,Pug,F,,,qb11aa\r\n".encode()
    )
    run("pool --input {out}/*.csv")
    run("near-matches --records {out}/records")
    assert to_sorted_rows(
        spark.read.parquet(str(tmp_path / "records")).select("status")
    ) == [("Dead",), (None,)]
    assert to_sorted_rows(spark.read.parquet(str(tmp_path / "near_matches"))) == [
        (1, 1, 2, "sex"),
        (2, 1, 1, "sex"),
    ]


def test_quoted_and_unquoted_releases_give_same_demographics(spark, run, tmp_path):
    # Synthetic test data.
    rows = [
        list(RELEASE_FIELDS),
        ["A", "QB", "Pug", "N", "F", "Alive", "Y", "2.5", "NA", "NA"],
    ]
    for quote, option in (("", ""), ('"', "--quoted")):
        (tmp_path / "release.tsv").write_text(
            "\n".join("\t".join(quote + x + quote for x in row) for row in rows)
        )
        run(f"demographics --input {{out}}/release.tsv {option}")
        assert to_sorted_rows(spark.read.parquet(str(tmp_path / "demographics"))) == [
            ("QB", 1, 1, 2.5, 1, 0, 1, 1, "Pug")
        ]
    run("ingest release --quoted --input {out}/release.tsv")
    assert dict(spark.read.parquet(str(tmp_path / "records")).dtypes) == RELEASE_FIELDS


def test_pipeline_from_wide_draws_to_reports_and_effective_sizes(spark, run, tmp_path):
    (tmp_path / "draws.csv").write_text(
        '"N","N_i[1]"\n' + "".join(f"{10 * n},{n}\n" for n in (1, 3, 2, 6))
    )
    lookup_args = (
        "--humans {data}/area_humans.parquet --estimates {data}/area_estimates.parquet"
    )
    run(
        "report-csv --input {out}/draws.csv --records {data}/released_records.parquet "
        + lookup_args
    )
    run("effective-sizes --draws {out}/draws")
    for name in ("parameters", "effective_sizes"):
        means = spark.read.parquet(str(tmp_path / name)).select("parameter", "mean")
        assert to_sorted_rows(means) == [("N", 30), ("N_i[1]", 3)]
    assert (
        spark.read.parquet(str(tmp_path / "figures" / "total_dot_bins"))
        .filter("bin = 1")
        .first()
        .bin_lower
        == 10
    )


def test_dedup_phases_stops_after_last_phase(run, tmp_path):
    run("dedup-phases --records {data}/raw_records.parquet --last-phase 1")
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "_matches",
        "phase_1",
        "phase_losses",
    ]


def test_registry_accepts_incremental_updates(run, tmp_path):
    run("update registry --records {data}/raw_records.parquet")
    run("update registry --deliveries {data}/record_feed.parquet")
    assert len(list((tmp_path / "registry").iterdir())) == 2


def test_stream_processes_available_data_and_stops(spark, run, sample_dir, tmp_path):
    (tmp_path / "inbox").mkdir()
    shutil.copyfile(
        f"{sample_dir}/record_feed.parquet", tmp_path / "inbox" / "feed.parquet"
    )
    run("stream store-once --input {out}/inbox")
    distinct_ids = run_sql("SELECT DISTINCT feed_id FROM record_feed", sample_dir)
    assert spark.read.parquet(str(tmp_path / "records")).count() == len(distinct_ids)


def test_named_query(spark, run, sample_dir, tmp_path):
    run("query birth_month_check --tables {data}")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "birth_month_check")),
        BIRTH_MONTH_CHECK,
        sample_dir,
    )


def test_output_is_required(capsys):
    with pytest.raises(SystemExit):
        main(["dedup-csv", "--input", "pooled.csv"])
    assert "--output" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("dedup --records {data}/area_humans.parquet", "lack the required columns"),
        ("lineage --records {out}/nowhere", "does not exist"),
        ("draw --model {out}", "does not exist"),
        (
            "census --records x --humans x --estimates x --max-rate-sd 0",
            "priors must be finite",
        ),
        (
            "census --records x --humans x --estimates x --chains 0",
            "there must be a chain",
        ),
        ("ingest records --input {out}/*.csv --own-header", "one and the same header"),
        (
            "ingest records --input {out}/b.csv --own-header",
            "empty, repeated or reserved",
        ),
    ],
)
def test_invalid_input_exits_with_error_message(run, tmp_path, capsys, line, message):
    (tmp_path / "a.csv").write_text("name,chip")
    (tmp_path / "b.csv").write_text("chip,Chip")
    with pytest.raises(SystemExit):
        run(line)
    assert message in capsys.readouterr().err
