"""Demographic summaries of the living animals in each area."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr

from tallyhound.functions.fields import is_living
from tallyhound.operators.joins import lookup_join_materialized, null_safe_join
from tallyhound.operators.ranking import with_exclusive_prefix_sum
from tallyhound.storage import checkpoint

PROFILED_FIELDS = (
    "area",
    "status",
    "age_yrs",
    "sex",
    "crossbreed",
    "microchip",
    "breed",
)
_SHARE_CONDITIONS = {
    "female_share": "sex = 'F'",
    "crossbreed_share": "crossbreed = 'Y'",
    "chipped_share": "microchip = 'Y'",
}


def compute_area_demographics(records: DataFrame) -> DataFrame:
    """Summarise released records by area, including the null area: ``n_records`` and living cohort demographics.

    Shares exclude null values. ``top_breed`` is the most frequent breed, with ties broken by code point order. The
    median age is exact and is computed from the counts per age.
    """
    flagged = records.select(*PROFILED_FIELDS, is_living().alias("is_living"))
    share_aggs = [
        expr(f"avg(int({condition})) FILTER (WHERE is_living) AS {name}")
        for name, condition in _SHARE_CONDITIONS.items()
    ]
    count_aggs = count("*").alias("n_records"), count_if("is_living").alias("n_living")
    area_stats = checkpoint(flagged.groupBy("area").agg(*count_aggs, *share_aggs))

    living = flagged.filter("is_living")
    age_counts = checkpoint(living.groupBy("area", "age_yrs").count())
    cumulative_counts = with_exclusive_prefix_sum(
        age_counts, "area", ["age_yrs"], "count", "before"
    )
    median_terms = [
        f"max(if(before <= {rank} div 2, age_yrs, NULL)) / 2"
        for rank in ("(n_living - 1)", "n_living")
    ]
    medians = lookup_join_materialized(
        cumulative_counts, area_stats, ["area"], spread_by=["age_yrs"]
    ).groupBy("area")
    medians = medians.agg(expr(f"{' + '.join(median_terms)} AS median_age"))
    breed_stats = (
        living.filter("breed IS NOT NULL")
        .groupBy("area", "breed")
        .count()
        .groupBy("area")
    )
    breed_stats = breed_stats.agg(
        count("*").alias("n_breeds"),
        expr("min(struct(-count, breed)).breed AS top_breed"),
    )

    demographics = null_safe_join(
        null_safe_join(area_stats, medians, ["area"], "left"),
        breed_stats,
        ["area"],
        "left",
    )
    columns = (
        "area",
        "n_records",
        "n_living",
        "median_age",
        *_SHARE_CONDITIONS,
        "n_breeds",
        "top_breed",
    )
    return demographics.select(*columns).fillna(0, "n_breeds")
