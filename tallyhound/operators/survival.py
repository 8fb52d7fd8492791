"""Kaplan-Meier (1958) survival curve for the released records, by age in months."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    month,
    product,
    when,
    year,
)

from tallyhound.functions.fields import ALIVE, CENSUS_DATE, DEAD, parse_month_index
from tallyhound.storage import checkpoint

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Floating-point error can push a product that is exactly on a threshold slightly above it.
_ROUNDING_TOLERANCE = 1e-12


def count_by_age(records: DataFrame, census: date = CENSUS_DATE) -> DataFrame:
    """Compute ``(age_months, deaths, censored, n)`` in one scan. Records without a valid age are grouped under null.

    Age is measured at the month of ``termination_date`` for dead animals, and at the census for living ones.
    """
    termination_date = when(
        col("termination_date").rlike(_DATE_PATTERN),
        col("termination_date").try_cast("date"),
    )
    status = col("status")
    end_month = when(
        status == DEAD, 12 * year(termination_date) + month(termination_date)
    ).when(status == ALIVE, 12 * census.year + census.month)
    age = end_month - parse_month_index("date_of_birth")
    outcome_counts = [
        count_if(status == DEAD).alias("deaths"),
        count_if(status == ALIVE).alias("censored"),
    ]
    by_age = records.groupBy(when(age >= 0, age).alias("age_months"))
    return checkpoint(by_age.agg(*outcome_counts, count("*").alias("n")))


def compute_survival_curve(age_counts: DataFrame) -> DataFrame:
    """Compute ``survival`` by age from ``count_by_age``, and the ages in years at 50% and 95% cumulative mortality.

    Four-digit years allow at most 120,000 distinct ages, so an unpartitioned window is safe.
    """
    age_window = Window.orderBy("age_months")
    at_risk = F.sum("n").over(Window.orderBy(desc("age_months")))
    curve = (
        age_counts.filter("age_months IS NOT NULL")
        .select("age_months", at_risk.alias("at_risk"), "deaths", "censored")
        .withColumn(
            "survival", product(expr("(at_risk - deaths) / at_risk")).over(age_window)
        )
    )
    age_quantiles = {
        name: expr(
            f"min(if(survival <= {threshold * (1 + _ROUNDING_TOLERANCE)}D, age_months / 12, NULL)) OVER ()"
        )
        for name, threshold in (("median_yrs", 0.5), ("age_limit_yrs", 0.05))
    }
    return curve.withColumns(age_quantiles)
