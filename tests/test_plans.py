"""Physical plan tests: filter pushdown, column pruning, shuffles and JVM-only execution."""

import re

import pytest

from tallyhound.cli import get_named_queries


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name):
        get_named_queries()[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_cohort_pushes_down_filters_and_prunes_columns(plan_of):
    plan = plan_of("living_cohort")
    assert "EqualTo(status,Alive)" in plan and "LessThanOrEqual(age_yrs,18.3)" in plan
    assert "termination_date" not in plan and count_shuffles(plan) == 0


def test_abundance_filter_is_pushed_down(plan_of):
    assert "StringStartsWith(parameter,N_i[)" in plan_of("point_intervals")


@pytest.mark.parametrize(
    "name", ["dedup_by_chip", "keep_last_per_postcode", "status_conflicts"]
)
def test_uses_partial_aggregation_and_single_shuffle(plan_of, name):
    plan = plan_of(name)
    assert count_shuffles(plan) == 1 and "partial_" in plan
    assert "Window" not in plan and "notes" not in plan


@pytest.mark.parametrize(
    "name", ["area_provider_counts", "detection_probabilities", "density_curves"]
)
def test_grid_queries_avoid_cross_joins_and_python_udfs(plan_of, name):
    assert not re.search("Cartesian|NestedLoop|Python|InArrow|InPandas", plan_of(name))
