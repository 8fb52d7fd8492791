"""Column expressions for animal record fields: status, postcode area, birth month and age."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, when

from tallyhound.functions.names import quoted

ALIVE = "Alive"
DEAD = "Dead"
CENSUS_DATE = date(2024, 6, 30)
# 95% of animals die by this age, so "Alive" records for older animals are treated as stale.
MAX_AGE_YEARS = 18.3


def postcode_area(postcode_col: str = "postcode") -> Column:
    """Extract and uppercase the one or two letters before a postcode's first digit; null if there is no match."""
    return expr(
        f"nullif(upper(regexp_extract({quoted(postcode_col)}, '^ *([A-Za-z]{{1,2}})[0-9]', 1)), '')"
    )


def parse_month_index(month_col: str = "birth_month") -> Column:
    """Parse a strict yyyy-MM string into ``12 * year + month``; null for any other input."""
    column = quoted(month_col)
    index_sql = (
        f"12 * try_cast(left({column}, 4) AS int) + try_cast(right({column}, 2) AS int)"
    )
    return expr(
        rf"if({column} RLIKE r'\A[0-9]{{4}}-(0[1-9]|1[0-2])\z', {index_sql}, NULL)"
    )


def age_in_years(
    birth_month_col: str = "birth_month", census: date = CENSUS_DATE
) -> Column:
    """Compute age at the census as months / 12; null if the birth month is invalid or after the census."""
    age_months = lit(12 * census.year + census.month) - parse_month_index(
        birth_month_col
    )
    return when(age_months >= 0, age_months / 12)


def is_living(
    age_col: str = "age_yrs", status_col: str = "status", max_age: float = MAX_AGE_YEARS
) -> Column:
    """Return true for animals recorded as alive and no older than ``max_age``. A missing age never qualifies."""
    return expr(
        f"{quoted(status_col)} = '{ALIVE}' AND {quoted(age_col)} <= double('{max_age}')"
    )
