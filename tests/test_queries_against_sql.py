"""Compare each named query that has reference SQL against DuckDB on sample, edge-case and empty tables."""

import importlib

import pytest

from tallyhound.cli import get_named_queries
from tallyhound.session import session_settings
from tests.helpers import FORCE_SPLIT_CONF, assert_matches_sql

QUERIES = get_named_queries()
STATEMENTS = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    result = QUERIES[name](spark, data_dir)
    assert_matches_sql(result, STATEMENTS[name], data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "area_provider_counts",
        "breed_population_estimates",
        "chip_link_groups",
        "dedup_records",
        "dedup_by_second_chip",
        "density_curves",
        "hpd_intervals",
        "incremental_dedup",
        "national_total",
        "near_match_review",
        "posterior_summary",
        "provider_overlap",
        "second_chip_trim_audit",
    ],
)
def test_large_data_code_paths_match_sql(spark, odd_dir, name):
    with session_settings(spark, FORCE_SPLIT_CONF):
        assert_matches_sql(QUERIES[name](spark, odd_dir), STATEMENTS[name], odd_dir)
