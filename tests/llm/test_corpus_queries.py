"""Check that corpus queries with a SQL equivalent match DuckDB when run from the command line."""

import pytest

from tallyhound.llm import queries_sql
from tallyhound.llm.__main__ import QUERIES, main
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if hasattr(queries_sql, name.upper())]
)
def test_query_matches_sql(spark, sample_dir, tmp_path, name):
    main([name, "--tables", sample_dir, "--output", str(tmp_path)])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / name)),
        getattr(queries_sql, name.upper()),
        sample_dir,
    )
