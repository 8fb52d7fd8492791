"""Reports and figure tables built from posterior draws produced by this library or an external sampler."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhound.functions.fields import is_living
from tallyhound.operators import reports, summaries, trend
from tallyhound.operators import draws as draw_tables
from tallyhound.operators.apportion import estimate_category_populations
from tallyhound.operators.autocorrelation import effective_sizes
from tallyhound.operators.quantiles import (
    approximate_quantiles,
    compute_group_quantiles,
    compute_shortest_intervals,
)
from tallyhound.operators.tabulation import count_cells
from tallyhound.sources.exports import write_labelled_csv
from tallyhound.storage import checkpoint, new_scratch_path, subfolder_path
from tallyhound.tables import load_table, save_table

_TOTAL_QUANTILES = {
    "median": 0.5,
    "lower66": 0.17,
    "upper66": 0.83,
    **summaries.EQUAL_TAILED_95,
}
_AREA_REPORT_COLUMNS = (
    "area",
    "posterior_mean",
    "lower95",
    "upper95",
    "raw_count",
    "previous_estimate",
    "human_pop",
    "below_observed",
)


def write_posterior_summary(draws: DataFrame, output: str) -> DataFrame:
    """Write each parameter's summary statistics and convergence diagnostics to the ``posterior_summary`` CSV."""
    summary = checkpoint(summaries.posterior_summary(draws))
    write_labelled_csv(summary, ["parameter"], output, "posterior_summary")
    return summary


def write_area_report(
    draws: DataFrame,
    records: DataFrame,
    humans: DataFrame,
    previous_estimates: DataFrame,
    output: str,
) -> DataFrame:
    """Write each area's estimate, joined with its released record count and lookup values, to ``area_report``."""
    report = reports.area_report(
        draws, count_cells(records), humans, previous_estimates
    )
    return save_table(report.select(*_AREA_REPORT_COLUMNS), output, "area_report")


def write_per_capita_report(
    draws: DataFrame, humans: DataFrame, output: str
) -> DataFrame:
    """Write each area's animals per capita to ``per_capita_report``."""
    return save_table(reports.per_capita(draws, humans), output, "per_capita_report")


def write_national_total(draws: DataFrame, output: str) -> DataFrame:
    """Write each draw's national total to ``draw_totals`` and return a single-row summary."""
    return compute_group_quantiles(
        save_table(draw_tables.draw_totals(draws), output, "draw_totals"),
        [],
        _TOTAL_QUANTILES,
    )


def write_figure_tables(
    draws: DataFrame,
    report: DataFrame,
    humans: DataFrame,
    output: str,
    totals: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Build the figure tables from the draws and area report, write them under ``figures`` and return them by name.

    If ``totals`` is omitted, each draw's national total is computed by summing over areas.
    """
    abundances = draw_tables.filter_vector_elements(draws, draw_tables.ABUNDANCE)
    areas = humans.select("area")
    totals = checkpoint(draw_tables.draw_totals(draws) if totals is None else totals)
    previous_estimates = report.select("area", "previous_estimate")
    means = report.select("area", "human_pop", "posterior_mean")
    tables = {
        "intervals": reports.by_area(
            summaries.point_intervals(abundances, ["parameter"]), areas
        ),
        "densities": reports.by_area(
            summaries.density_curves(abundances, ["parameter"]), areas
        ),
        "total_dot_bins": summaries.dot_bins(totals),
        "total_density": _compute_total_density(totals),
        "comparison": reports.compare_estimates(
            report.drop("previous_estimate"), previous_estimates
        ),
        "trend": trend.quadratic_trend(means, "human_pop", "posterior_mean"),
    }
    return {
        name: save_table(table, subfolder_path(output, "figures"), name)
        for name, table in tables.items()
    }


def _compute_total_density(totals: DataFrame) -> DataFrame:
    return summaries.density_curves(
        totals.selectExpr("*", "'N_total' AS label"), ["label"]
    ).drop("label")


def _load_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "posterior_draws")


def _load_abundance_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    return draw_tables.filter_vector_elements(
        _load_draws(spark, data_dir), draw_tables.ABUNDANCE
    )


def _load_human_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "area_humans")


def posterior_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parameter's mean, standard deviation, quantiles and convergence diagnostics."""
    return write_posterior_summary(
        _load_draws(spark, data_dir), new_scratch_path(spark, "summary")
    )


def chain_effective_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chain's effective sample size and the Monte Carlo standard error of its mean."""
    return effective_sizes(_load_draws(spark, data_dir))


def area_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's abundance, shortest 95% interval, raw count, previous estimate and human population."""
    records = load_table(spark, data_dir, "released_records")
    previous_estimates = load_table(spark, data_dir, "area_estimates")
    output = new_scratch_path(spark, "area_report")
    return write_area_report(
        _load_draws(spark, data_dir),
        records,
        _load_human_population(spark, data_dir),
        previous_estimates,
        output,
    )


def per_capita_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return animals per capita in each area, with an equal-tailed 95% interval."""
    output = new_scratch_path(spark, "per_capita")
    return write_per_capita_report(
        _load_draws(spark, data_dir), _load_human_population(spark, data_dir), output
    )


def national_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national population estimate with 66% and 95% credible intervals."""
    return write_national_total(
        _load_draws(spark, data_dir), new_scratch_path(spark, "national_total")
    )


def draws_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot wide sampler output to one row per draw and parameter, labelling abundances by area."""
    long_draws = draw_tables.to_long(load_table(spark, data_dir, "draw_matrix"))
    labelled = draw_tables.with_labels(
        long_draws, _load_human_population(spark, data_dir)
    )
    return labelled.select("chain", "draw", "parameter", "label", "value")


def draws_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each area's abundance draws into a single array in sampling order."""
    draw_arrays = draw_tables.collect_draws(
        _load_abundance_draws(spark, data_dir), ["parameter"]
    )
    return reports.by_area(
        draw_arrays, _load_human_population(spark, data_dir).select("area")
    )


def draws_by_area_and_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect abundance draws per area and chain for trace plots, in sampling order and chunked to limit row size."""
    traces = draw_tables.collect_chain_traces(
        _load_abundance_draws(spark, data_dir), ["parameter"]
    )
    return reports.by_area(
        traces, _load_human_population(spark, data_dir).select("area")
    )


def hpd_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parameter's highest posterior density (HPD) interval, the shortest containing 95% of its draws."""
    draws = _load_draws(spark, data_dir)
    intervals = summaries.with_draws_inside(
        compute_shortest_intervals(draws, ["parameter"]).drop("mean"),
        draws,
        ["parameter"],
    )
    return intervals.withColumnsRenamed({"lower": "lower95", "upper": "upper95"})


def point_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's median abundance with 66% and 95% credible intervals for the interval plot."""
    intervals = summaries.point_intervals(
        _load_abundance_draws(spark, data_dir), ["parameter"]
    )
    return reports.by_area(
        intervals, _load_human_population(spark, data_dir).select("area")
    )


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a kernel density estimate of each area's abundance for the density plot."""
    curves = summaries.density_curves(
        _load_abundance_draws(spark, data_dir), ["parameter"]
    )
    return reports.by_area(
        curves, _load_human_population(spark, data_dir).select("area")
    )


def total_dot_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the national total draws in 30 equal-width bins for the dot plot."""
    return summaries.dot_bins(
        checkpoint(draw_tables.draw_totals(_load_draws(spark, data_dir)))
    )


def total_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a kernel density estimate of the national total, for plotting above its intervals."""
    return _compute_total_density(
        checkpoint(draw_tables.draw_totals(_load_draws(spark, data_dir)))
    )


def compare_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each area's new and previous estimates and flag outliers."""
    estimates = reports.area_estimates(
        _load_draws(spark, data_dir), _load_human_population(spark, data_dir)
    )
    return reports.compare_estimates(
        estimates, load_table(spark, data_dir, "area_estimates")
    )


def quadratic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quadratic regression of area abundance on human population, with a 95% band."""
    means = (
        _load_abundance_draws(spark, data_dir)
        .groupBy("parameter")
        .avg("value")
        .toDF("parameter", "posterior_mean")
    )
    points = reports.by_area(means, _load_human_population(spark, data_dir)).select(
        "area", "human_pop", "posterior_mean"
    )
    return trend.quadratic_trend(points, "human_pop", "posterior_mean")


def breed_population_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each breed's national population from its share of the living cohort in each area."""
    living_records = load_table(spark, data_dir, "released_records").filter(is_living())
    return estimate_category_populations(
        _load_draws(spark, data_dir),
        living_records,
        _load_human_population(spark, data_dir),
        "breed",
    )


def approx_draw_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate five quantiles per parameter in a single scan, for runs with too many draws to sort."""
    return approximate_quantiles(
        _load_draws(spark, data_dir), ["parameter"], [25, 250, 500, 750, 975]
    )
