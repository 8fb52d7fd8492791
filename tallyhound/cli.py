"""The command line: one subcommand for each job. Run ``python -m tallyhound --help`` for the list."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyhound.functions.fields import CENSUS_DATE
from tallyhound.model.fitting import Priors
from tallyhound.model.sampling import Sampling
from tallyhound.operators.autocorrelation import effective_sizes
from tallyhound.operators.match_rows import DEFAULT_SPEC, DedupSpec
from tallyhound.plans import (
    audits,
    deduplication,
    estimation,
    from_files,
    ingest,
    profiling,
    reporting,
    small_sites,
    tabulation,
    updates,
)
from tallyhound.session import build_session
from tallyhound.sources.delimited import (
    RECORD_CSV,
    RELEASE_TSV,
    format_from_header,
    parse_lines,
    parse_lookups,
)
from tallyhound.sources.lines import LineLayout, read_lines
from tallyhound.sources.standard_csv import pool_csv, ingest_quoted_release
from tallyhound.storage import releasing_scratch
from tallyhound.streaming.chains import ChainMonitor
from tallyhound.streaming.feed import (
    CurrentAnimals,
    CurrentDedup,
    DailyCompleteness,
    LivingCounts,
    StoreOnce,
)
from tallyhound.streaming.ingest import CsvIngest
from tallyhound.tables import save_table

_PLANS = (
    ingest,
    profiling,
    deduplication,
    audits,
    updates,
    tabulation,
    estimation,
    small_sites,
    reporting,
)
_STORES = {"registry": updates.ChipRegistry, "dedup": updates.IncrementalDedup}
_STREAMING_JOBS = {
    "ingest-csv": CsvIngest,
    "store-once": StoreOnce,
    "current-animals": CurrentAnimals,
    "current-dedup": CurrentDedup,
    "living-counts": LivingCounts,
    "daily-completeness": DailyCompleteness,
    "chain-monitor": ChainMonitor,
}
_PATH_HELP = {
    "input": "the files to read",
    "records": "a Parquet table of records",
    "humans": "a Parquet table of area and human_pop",
    "estimates": "a Parquet table of area and previous_estimate",
    "humans-csv": "a CSV of area and human population",
    "estimates-csv": "a CSV of area and earlier estimate",
    "draws": "a Parquet table of chain, draw, parameter and value",
    "model": "the output folder of an earlier estimate or census",
    "store": "the output folder of 'update dedup'",
    "sites": "a Parquet table of sites with a count column for each provider",
    "tables": "a folder of NAME.parquet tables",
    "output": "the folder in whose subfolders the results go",
}
_ROLE_HELP = {
    "row_id": "the unique column that orders the records",
    "chip": "the column of the identifier",
    "chip2": "the column of the second identifier",
    "postcode": "the column of the locality",
    "status": "the column of the status",
}


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of the plans that take a session and a folder of tables."""
    return {
        name: function
        for plan in _PLANS
        for name, function in inspect.getmembers(plan, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Load text files into a typed table and a quarantine."""
    if args.quoted:
        if args.kind != "release":
            raise ValueError(
                "--quoted is for releases; CSV files may always have quotes"
            )
        ingest_quoted_release(spark, args.input, args.output)
        return
    lines = read_lines(spark, args.input, _build_line_layout(args))
    if args.kind == "lookups":
        parsed = parse_lookups(lines)
    else:
        declared = RECORD_CSV if args.kind == "records" else RELEASE_TSV
        parsed = parse_lines(
            lines, format_from_header(lines, declared) if args.own_header else declared
        )
    ingest.write_parsed_lines(parsed, args.output)


def _pool(spark: SparkSession, args: Namespace) -> None:
    """Pool untidy CSV deliveries, each with its own header, into one table of records and a quarantine."""
    pool_csv(spark, args.input, args.output, args.row_id)


def _dedup(spark: SparkSession, args: Namespace) -> None:
    """Reduce a table of pooled records to one for each animal."""
    deduplication.deduplicate_table(
        spark.read.parquet(args.records),
        args.output,
        _build_dedup_spec(args),
        args.mode,
    )


def _dedup_csv(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate pooled CSV files into a CSV export."""
    job = (spark, args.input, args.output, _build_dedup_spec(args), args.mode)
    if args.standard:
        deduplication.deduplicate_standard_csv(*job, infer_types=args.infer_types)
    elif args.infer_types:
        raise ValueError("--infer-types needs --standard")
    else:
        deduplication.deduplicate_csv(
            *job, layout=_build_line_layout(args), own_header=args.own_header
        )


def _dedup_phases(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate phase by phase, keeping each phase's survivors; resumes after a stop."""
    phases = deduplication.deduplicate_in_phases(
        spark, args.records, args.output, _build_dedup_spec(args), args.last_phase
    )
    save_table(deduplication.phase_losses(phases), args.output, "phase_losses")


def _lineage(spark: SparkSession, args: Namespace) -> None:
    """Trace every pooled record to the survivor that represents it."""
    audits.write_lineage(
        spark.read.parquet(args.records), args.output, _build_dedup_spec(args)
    )


def _near_matches(spark: SparkSession, args: Namespace) -> None:
    """List the survivors of deduplication that only spelling or one match field keeps apart."""
    audits.write_near_matches(spark.read.parquet(args.records), args.output)


def _update(spark: SparkSession, args: Namespace) -> None:
    """Build a store from pooled records if there is none, and merge deliveries of the feed into it."""
    store = _STORES[args.store](spark, args.output)
    if args.records:
        store.load(spark.read.parquet(args.records))
    for delivery in args.deliveries:
        store.merge(spark.read.parquet(delivery))


def _changes(spark: SparkSession, args: Namespace) -> None:
    """Export what deliveries did to the survivors of a stored deduplication; by default the last delivery."""
    store = updates.IncrementalDedup(spark, args.store)
    after = max(store.version() - 1, 0) if args.after is None else args.after
    save_table(store.changes(after), args.output, "changes")


def _recount(spark: SparkSession, args: Namespace) -> None:
    """Bring the living counts of a stored deduplication up to date from its changes, and export them."""
    save_table(
        updates.IncrementalDedup(spark, args.store).living_counts(args.census),
        args.output,
        "counts",
    )


def _trace(spark: SparkSession, args: Namespace) -> None:
    """Look up the survivor that stands for each feed record in a stored deduplication."""
    traced = updates.IncrementalDedup(spark, args.store).trace(
        spark.read.parquet(args.records)
    )
    save_table(traced, args.output, "traced")


def _release(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate and anonymise pooled records for publication."""
    tabulation.write_release(spark.read.parquet(args.records), args.output, args.census)


def _tabulate(spark: SparkSession, args: Namespace) -> None:
    """Count tab-separated release files into the area by provider matrix."""
    tabulation.tabulate_release(
        spark, args.input, args.output, _build_line_layout(args), args.own_header
    )


def _demographics(spark: SparkSession, args: Namespace) -> None:
    """Profile each area's living cohort in tab-separated release files."""
    tabulation.write_demographics(
        spark, args.input, args.output, _build_line_layout(args)
    )


def _survival(spark: SparkSession, args: Namespace) -> None:
    """Work out the survival curve of released records, and the age by which 95% of animals are dead."""
    tabulation.write_survival_curve(
        spark.read.parquet(args.records), args.output, args.census
    )


def _estimate(spark: SparkSession, args: Namespace) -> None:
    """Fit the model to released records, and write its draws and their summary."""
    records, humans = map(spark.read.parquet, (args.records, args.humans))
    estimation.write_population_estimate(
        records, humans, args.output, _build_estimate_settings(args)
    )
    _check_fit(spark, args)


def _estimate_files(spark: SparkSession, args: Namespace) -> None:
    """Go from a release TSV or a count matrix, and two lookup CSVs, to every report and figure table."""
    paths = (args.input, args.humans_csv, args.estimates_csv)
    files = from_files.EstimateFiles(
        *paths,
        is_matrix=args.matrix,
        strict=args.strict,
        layout=_build_line_layout(args),
    )
    from_files.estimate_from_files(
        spark, files, args.output, _build_estimate_settings(args)
    )
    _check_fit(spark, args)


def _draw(spark: SparkSession, args: Namespace) -> None:
    """Make further draws from a saved model."""
    sampling = Sampling(args.seed, args.chains, args.draws_per_chain)
    save_table(
        estimation.draw_from_saved_model(spark, args.model, sampling),
        args.output,
        "draws",
    )


def _census(spark: SparkSession, args: Namespace) -> None:
    """Go from pooled records to the per-area population report; resumes after a stop."""
    paths = (args.records, args.humans, args.estimates, args.output)
    estimation.run_census(spark, *paths, _build_estimate_settings(args), args.census)
    _check_fit(spark, args)


def _fit_sites(spark: SparkSession, args: Namespace) -> None:
    """Fit the model to many small sites, and estimate each site and each area; resumes after a stop."""
    estimates = small_sites.write_site_estimates(
        spark.read.parquet(args.sites), args.output
    )
    save_table(
        small_sites.aggregate_sites_by_area(estimates), args.output, "area_totals"
    )


def _report(spark: SparkSession, args: Namespace) -> None:
    """Write the summary, the area, per-capita and national reports and the figure tables of posterior draws."""
    paths = (args.draws, args.records, args.humans, args.estimates)
    draws, records, humans, earlier = map(spark.read.parquet, paths)
    reporting.write_posterior_summary(draws, args.output)
    report = reporting.write_area_report(draws, records, humans, earlier, args.output)
    reporting.write_figure_tables(draws, report, humans, args.output)
    reporting.write_per_capita_report(draws, humans, args.output)
    save_table(
        reporting.write_national_total(draws, args.output),
        args.output,
        "national_total",
    )


def _report_csv(spark: SparkSession, args: Namespace) -> None:
    """Write the long draws, the summary, the reports and the figure tables of a sampler's wide CSV files."""
    tables = map(spark.read.parquet, (args.records, args.humans, args.estimates))
    save_table(
        from_files.report_sampler_csv(args.input, *tables, args.output),
        args.output,
        "parameters",
    )


def _effective_sizes(spark: SparkSession, args: Namespace) -> None:
    """Measure how many independent draws each chain of each parameter is worth."""
    save_table(
        effective_sizes(spark.read.parquet(args.draws)), args.output, "effective_sizes"
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a result current as files arrive; resumes after a stop."""
    job_type = _STREAMING_JOBS[args.job]
    job = (
        CsvIngest(spark, args.output, _build_line_layout(args))
        if job_type is CsvIngest
        else job_type(spark, args.output)
    )
    job.run(job.watch(args.input, args.files_per_batch), args.every)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of tables, and write its result."""
    save_table(
        get_named_queries()[args.name](spark, args.tables), args.output, args.name
    )


def _check_fit(spark: SparkSession, args: Namespace) -> None:
    if args.check:
        estimation.check_approximation(
            spark, args.output, _build_estimate_settings(args)
        )


def _build_line_layout(args: Namespace) -> LineLayout:
    return LineLayout(args.numbered, quoted=getattr(args, "quoted", False))


def _build_dedup_spec(args: Namespace) -> DedupSpec:
    roles = {role: getattr(args, role) for role in _ROLE_HELP}
    return DedupSpec(
        block=tuple(args.block),
        dropped=tuple(args.drop),
        max_missing=args.max_missing,
        **roles,
    )


def _build_estimate_settings(args: Namespace) -> estimation.EstimateSettings:
    priors = Priors(rate_mean=args.rate_mean, max_rate_sd=args.max_rate_sd)
    return estimation.EstimateSettings(
        args.seed, args.chains, args.draws_per_chain, priors
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "tallyhound",
        description="From overlapping provider records to population estimates.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    commands: dict[Callable, ArgumentParser] = {}

    def command(run: Callable[[SparkSession, Namespace], None], *paths: str) -> None:
        name = run.__name__.strip("_").replace("_", "-")
        commands[run] = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        commands[run].set_defaults(run=run)
        for path in (*paths, "output"):
            commands[run].add_argument(
                f"--{path}", required=True, help=_PATH_HELP[path]
            )

    def option(
        runs: Sequence[Callable], flag: str, purpose: str, **details: object
    ) -> None:
        if "default" in details:
            purpose += " (default: %(default)s)"
        for run in runs:
            commands[run].add_argument(flag, help=purpose, **details)

    command(_ingest, "input")
    command(_pool, "input")
    command(_dedup, "records")
    command(_dedup_csv, "input")
    command(_dedup_phases, "records")
    command(_lineage, "records")
    command(_near_matches, "records")
    command(_update)
    command(_changes, "store")
    command(_recount, "store")
    command(_trace, "store", "records")
    command(_release, "records")
    command(_tabulate, "input")
    command(_demographics, "input")
    command(_survival, "records")
    command(_estimate, "records", "humans")
    command(_estimate_files, "input", "humans-csv", "estimates-csv")
    command(_draw, "model")
    command(_census, "records", "humans", "estimates")
    command(_fit_sites, "sites")
    command(_report, "draws", "records", "humans", "estimates")
    command(_report_csv, "input", "records", "humans", "estimates")
    command(_effective_sizes, "draws")
    command(_stream, "input")
    command(_query, "tables")

    option(
        [_ingest],
        "kind",
        "what the files hold",
        choices=["records", "release", "lookups"],
    )
    reading_releases = [_ingest, _tabulate, _demographics, _estimate_files]
    reading_text = [*reading_releases, _dedup_csv, _stream]
    option(
        reading_releases,
        "--quoted",
        "the release names its fields, and may quote them",
        action="store_true",
    )
    option(
        reading_text,
        "--numbered",
        "each line starts with its own number",
        action="store_true",
    )
    option(
        [_ingest, _dedup_csv, _tabulate],
        "--own-header",
        "take the fields from the header",
        action="store_true",
    )
    option(
        [_dedup_csv],
        "--standard",
        "read as pool does: by header, with multi-line fields",
        action="store_true",
    )
    option(
        [_dedup_csv],
        "--infer-types",
        "compare columns of numbers as numbers",
        action="store_true",
    )
    option(
        [_estimate_files],
        "--matrix",
        "the input is a saved count matrix",
        action="store_true",
    )
    option(
        [_estimate_files],
        "--strict",
        "fail if a lookup gives an area several values",
        action="store_true",
    )

    matching = [_dedup, _dedup_csv, _dedup_phases, _lineage]
    for role, purpose in _ROLE_HELP.items():
        option(
            matching,
            f"--{role.replace('_', '-')}",
            purpose,
            default=getattr(DEFAULT_SPEC, role),
        )
    option(
        matching,
        "--block",
        "the columns in which all matches agree",
        nargs="+",
        default=DEFAULT_SPEC.block,
    )
    option(
        matching,
        "--drop",
        "the columns to ignore and leave out",
        nargs="*",
        default=DEFAULT_SPEC.dropped,
    )
    option(
        matching,
        "--max-missing",
        "records that lack more are sparse",
        type=int,
        default=DEFAULT_SPEC.max_missing,
    )
    option(
        [_dedup, _dedup_csv],
        "--mode",
        "the rules",
        choices=deduplication.MODES,
        default="documented",
    )
    option([_pool], "--row-id", _ROLE_HELP["row_id"], default=DEFAULT_SPEC.row_id)
    option(
        [_dedup_phases], "--last-phase", "the phase to end after", type=int, default=4
    )

    option(
        [_update],
        "store",
        "a registry by chip, or a full deduplication",
        choices=list(_STORES),
    )
    option([_update], "--records", _PATH_HELP["records"])
    option(
        [_update],
        "--deliveries",
        "Parquet tables of feed records",
        nargs="*",
        default=(),
    )
    option(
        [_changes],
        "--after",
        "the number of deliveries that the reader has seen already",
        type=int,
    )
    dated = [_recount, _release, _survival, _census]
    option(
        dated,
        "--census",
        "the day of the census",
        type=date.fromisoformat,
        default=CENSUS_DATE,
    )

    fitting = [_estimate, _estimate_files, _census]
    usual = estimation.EstimateSettings()
    drawing = [*fitting, _draw]
    option(
        drawing,
        "--seed",
        "equal seeds give equal results",
        type=int,
        default=usual.seed,
    )
    option(
        drawing, "--chains", "independent sets of draws", type=int, default=usual.chains
    )
    option(
        drawing, "--draws-per-chain", "draws in each set", type=int, default=usual.draws
    )
    option(
        fitting,
        "--check",
        "score the draws, and test the approximation behind them",
        action="store_true",
    )
    option(
        fitting,
        "--rate-mean",
        "the prior mean of log abundance",
        type=float,
        default=usual.priors.rate_mean,
    )
    option(
        fitting,
        "--max-rate-sd",
        "the bound on its prior sd",
        type=float,
        default=usual.priors.max_rate_sd,
    )

    option([_stream], "job", "the result to keep", choices=list(_STREAMING_JOBS))
    option(
        [_stream],
        "--every",
        "such as '5 minutes'; without it, take what has arrived and end",
    )
    option(
        [_stream], "--files-per-batch", "the most files that one batch takes", type=int
    )
    option(
        [_query],
        "name",
        "one of: %(choices)s",
        choices=sorted(get_named_queries()),
        metavar="NAME",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the subcommand that the arguments name."""
    parser = _build_parser()
    args = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhound").setLevel(logging.INFO)
    try:
        with releasing_scratch():
            args.run(SparkSession.getActiveSession() or build_session(), args)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        first_line = str(error).partition("\n")[0]
        parser.exit(1, f"{parser.prog}: error: {first_line}\n")
