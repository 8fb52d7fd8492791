"""Anonymise deduplicated records for release outside the providers."""

from __future__ import annotations

import string
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, translate

from tallyhound.functions.fields import CENSUS_DATE, age_in_years, postcode_area
from tallyhound.operators.categories import assign_level_codes
from tallyhound.operators.joins import lookup_join
from tallyhound.operators.tabulation import get_distinct_levels
from tallyhound.storage import checkpoint

# Every null marker contains an N, so excluding it prevents a code from being parsed as a missing provider.
_LETTERS = string.ascii_uppercase.replace("N", "")
_DIGITS = (string.digits + string.ascii_uppercase)[: len(_LETTERS)]


def assign_provider_codes(records: DataFrame) -> DataFrame:
    """Return a ``(provider, code)`` lookup table with codes A, B, ... Z, BA, ..., skipping the letter N.

    If any provider name looks like a code, all codes are padded with trailing underscores to avoid a collision.
    """
    providers = checkpoint(get_distinct_levels(records, "provider"))
    code_like_names = providers.filter(col("provider").rlike(r"\A[A-Z]+_*\z"))
    padding = code_like_names.selectExpr(
        "repeat('_', coalesce(max(regexp_count(provider, '_')) + 1, 0))"
    ).scalar()
    letters = translate(
        expr(f"conv(string(rank - 1), 10, {len(_LETTERS)})"), _DIGITS, _LETTERS
    )
    return assign_level_codes(providers, "provider", "rank").select(
        "provider", concat(letters, padding).alias("code")
    )


def anonymise(
    records: DataFrame, provider_codes: DataFrame, census: date = CENSUS_DATE
) -> DataFrame:
    """Replace the provider with its code, the postcode with its area and the chip with a flag; add age and drop names."""
    return lookup_join(
        records, provider_codes, ["provider"], "left", spread_by=["row_id"]
    ).select(
        expr("row_id AS record_id"),
        expr("code AS provider"),
        postcode_area().alias("area"),
        "breed",
        "crossbreed",
        "sex",
        "status",
        expr("if(chip IS NULL, 'N', 'Y') AS microchip"),
        age_in_years(census=census).alias("age_yrs"),
        expr("birth_month AS date_of_birth"),
        expr("string(termination_date) AS termination_date"),
    )
