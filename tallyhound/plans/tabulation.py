"""Build the release dataset from deduplicated records and aggregate it into counts by area and provider."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from tallyhound.functions.fields import (
    CENSUS_DATE,
    age_in_years,
    is_living,
    postcode_area,
)
from tallyhound.operators import categories, dedup, lookups, survival, tabulation
from tallyhound.operators.demographics import PROFILED_FIELDS, compute_area_demographics
from tallyhound.operators.match_rows import to_match_rows
from tallyhound.operators.release import anonymise, assign_provider_codes
from tallyhound.plans.ingest import write_parsed_lines
from tallyhound.sources.delimited import (
    RELEASE_TSV,
    parse_lines,
    rejected,
    release_format_from_header,
)
from tallyhound.sources.exports import read_matrix, write_matrix, write_tsv
from tallyhound.sources.lines import PLAIN_LINES, LineLayout, open_lines
from tallyhound.sources.standard_csv import ingest_quoted_release
from tallyhound.storage import checkpoint, new_scratch_path
from tallyhound.tables import COUNT_COLUMNS, load_table, save_table

logger = logging.getLogger(__name__)

CATEGORICAL_COLUMNS = (
    "provider",
    "breed",
    "crossbreed",
    "sex",
    "area",
    "status",
    "microchip",
)


def write_release(
    records: DataFrame, output: str, census: date = CENSUS_DATE
) -> DataFrame:
    """Deduplicate and anonymise raw records, then write the ``release`` table and the ``release_tsv`` export."""
    match_rows = to_match_rows(
        records, carry=["provider", "crossbreed", "termination_date"]
    )
    deduplicated = dedup.deduplicate(match_rows).selectExpr(
        "* EXCEPT (block)", "block.*"
    )
    release = save_table(
        anonymise(deduplicated, assign_provider_codes(records), census),
        output,
        "release",
    )
    write_tsv(release.drop("record_id"), output, "release_tsv")
    return release


def get_living_with_area(
    deduplicated: DataFrame, census: date = CENSUS_DATE
) -> DataFrame:
    """Filter deduplicated records to animals alive on the census date and add an ``area`` column."""
    living_records = deduplicated.withColumn(
        "age_yrs", age_in_years(census=census)
    ).filter(is_living())
    return living_records.withColumn("area", postcode_area())


def count_living(deduplicated: DataFrame, census: date = CENSUS_DATE) -> DataFrame:
    """Count deduplicated records of animals alive on the census date for every area and provider combination."""
    return tabulation.complete_grid(
        tabulation.count_cells(get_living_with_area(deduplicated, census))
    )


def write_living_counts(records: DataFrame, output: str) -> DataFrame:
    """Deduplicate raw records and write the living animal counts to ``counts``.

    Filtering runs after deduplication, so an animal is excluded if any provider reported its death.
    """
    deduplicated = dedup.deduplicate(
        to_match_rows(records, carry=["provider"])
    ).selectExpr("*", "block.birth_month")
    return save_table(count_living(deduplicated), output, "counts")


def export_count_matrix(cells: DataFrame, providers: list[str], output: str) -> str:
    """Write counts to the ``count_matrix`` CSV, with one row per area and one column per provider."""
    return write_matrix(
        tabulation.to_matrix(cells, providers),
        "area",
        providers,
        output,
        "count_matrix",
    )


def count_release(
    spark: SparkSession, path: str, output: str, layout: LineLayout, own_header: bool
) -> DataFrame:
    """Count release file records by area and provider, like ``count_cells``. Rejected lines go to ``quarantine``."""
    if layout.quoted:
        return tabulation.count_cells(
            ingest_quoted_release(spark, path, output, ["area", "provider"])
        )
    # Give each rejected line a unique grouping key, so a single parse produces both counts and quarantine rows.
    rejection_key = expr(
        "nvl2(reason, struct(line_id, file_name, line, reason), NULL) AS refusal"
    )
    with open_lines(spark, path, layout) as lines:
        parsed = parse_lines(
            lines, release_format_from_header(lines) if own_header else RELEASE_TSV
        )
        counts = checkpoint(
            parsed.groupBy("area", "provider", rejection_key).agg(count("*").alias("n"))
        )
    save_table(rejected(counts.select("refusal.*")), output, "quarantine")
    return counts.filter("refusal IS NULL").drop("refusal")


def tabulate_release(
    spark: SparkSession,
    input_path: str,
    output: str,
    layout: LineLayout = PLAIN_LINES,
    own_header: bool = False,
) -> DataFrame:
    """Aggregate TSV release files into ``count_matrix``, then read it back and return it in long format.

    Uses the declared schema, or the columns in the file header if ``own_header`` is set. Rejected lines go to
    ``quarantine``.
    """
    cells = count_release(spark, input_path, output, layout, own_header)
    path = export_count_matrix(cells, tabulation.collect_provider_names(cells), output)

    matrix, providers = read_matrix(spark, path, "area")
    grand_total = (
        tabulation.from_matrix(matrix, providers).selectExpr("sum(n)").scalar()
    )
    return tabulation.from_matrix(
        categories.assign_level_codes(matrix, "area", "area_index"), providers
    ).select(
        "area",
        "provider",
        "area_index",
        "provider_index",
        "n",
        grand_total.alias("grand_total"),
    )


def write_demographics(
    spark: SparkSession, path: str, output: str, layout: LineLayout = PLAIN_LINES
) -> DataFrame:
    """Write ``demographics`` for each area's living cohort from release files. Invalid records go to ``quarantine``."""
    if layout.quoted:
        records = ingest_quoted_release(spark, path, output, PROFILED_FIELDS)
    else:
        with open_lines(spark, path, layout) as lines:
            records, _ = write_parsed_lines(parse_lines(lines, RELEASE_TSV), output)
    return save_table(compute_area_demographics(records), output, "demographics")


def write_survival_curve(
    records: DataFrame, output: str, census: date = CENSUS_DATE
) -> DataFrame:
    """Write the released records' survival curve to ``survival`` and the excluded record count to ``left_out``."""
    age_counts = survival.count_by_age(records, census)
    record_counts = age_counts.selectExpr(
        "sum(n) AS n_records", "sum(nvl2(age_months, 0, n)) AS n_left_out"
    ).fillna(0)
    n_records, n_excluded = save_table(record_counts, output, "left_out").first()
    logger.info(
        "%d of %d records have no usable status or age and are left out",
        n_excluded,
        n_records,
    )
    return save_table(survival.compute_survival_curve(age_counts), output, "survival")


def publish_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the release dataset used for estimation, with one anonymised record per animal."""
    return write_release(
        load_table(spark, data_dir, "raw_records"), new_scratch_path(spark, "release")
    )


def living_animal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct living animals by area and provider."""
    return write_living_counts(
        load_table(spark, data_dir, "raw_records"),
        new_scratch_path(spark, "living_counts"),
    )


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the levels of the release's categorical columns, each with its code and count."""
    return categories.build_category_dictionary(
        load_table(spark, data_dir, "released_records"), CATEGORICAL_COLUMNS
    )


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the release's categorical columns as integers and save the ``levels`` dictionary for decoding."""
    records = load_table(spark, data_dir, "released_records").select(
        "record_id", *CATEGORICAL_COLUMNS
    )
    levels = categories.build_category_dictionary(records, CATEGORICAL_COLUMNS)
    saved_levels = save_table(levels, new_scratch_path(spark, "categories"), "levels")
    return categories.encode_categories(
        records, saved_levels, CATEGORICAL_COLUMNS, "record_id"
    )


def living_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the released records of animals that are alive and within the plausible age limit."""
    living_records = load_table(spark, data_dir, "released_records").filter(is_living())
    return living_records.select(
        "record_id", "provider", "area", "breed", "sex", "age_yrs"
    )


def survival_age_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the released records' survival curve and the living cohort age limit derived from it."""
    return write_survival_curve(
        load_table(spark, data_dir, "released_records"),
        new_scratch_path(spark, "survival"),
    )


def area_provider_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count released records for every area and provider combination, in total and for the living cohort."""
    records = load_table(spark, data_dir, "released_records")
    return tabulation.complete_grid(
        tabulation.count_cells(records, {"n_living": is_living()})
    )


def count_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the counts to one row per area and one column per provider."""
    cells = tabulation.count_cells(load_table(spark, data_dir, "released_records"))
    matrix = categories.assign_level_codes(
        tabulation.to_matrix(cells, list(COUNT_COLUMNS)), "area", "area_index"
    )
    count_exprs = [
        f"counts[{index}] AS {name}"
        for index, name in enumerate(COUNT_COLUMNS.values())
    ]
    return matrix.selectExpr("area", "area_index", *count_exprs, "n_other")


def count_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count matrix totals by area, by provider and overall."""
    return tabulation.count_margins(
        tabulation.count_cells(load_table(spark, data_dir, "released_records"))
    )


def lookup_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national control totals for the human population and the previous estimate."""
    human_totals = lookups.sum_truncated(
        load_table(spark, data_dir, "area_humans"), "human_pop"
    )
    return human_totals.unionByName(
        lookups.sum_truncated(
            load_table(spark, data_dir, "area_estimates"), "previous_estimate"
        )
    )


def standardize_human_pop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each area's human population to the z-score used as the detection covariate."""
    return lookups.standardize(load_table(spark, data_dir, "area_humans"))


def lookup_alignment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the records and both lookup tables cover the same areas, and report any mismatches."""
    tables = [
        load_table(spark, data_dir, name)
        for name in ("released_records", "area_humans", "area_estimates")
    ]
    return lookups.check_alignment(*tables)
