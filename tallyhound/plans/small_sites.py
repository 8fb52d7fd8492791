"""Abundance modelling for many small sites, where providers count independently and may record the same animal."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhound.model import scoring, sites
from tallyhound.model.fitting import Fit, Priors, fit_model
from tallyhound.model.quadrature import RatePrior
from tallyhound.storage import new_scratch_path
from tallyhound.tables import COUNT_COLUMNS, load_table, save_table

SITE_PRIORS = Priors(learn_effect_sds=False)
PRIOR_MEANS = (0.0, 1.0, 2.0)
PRIOR_SDS = (0.5, 1.0, 1.5, 2.0)


def fit_sites(site_counts: DataFrame, output: str) -> Fit:
    """Fit provider effects and abundance dispersion to a wide count table and save them to ``model.json``."""
    valid_sites = sites.sites_from_columns(site_counts, list(COUNT_COLUMNS.values()))
    return fit_model(valid_sites, list(COUNT_COLUMNS), output, SITE_PRIORS)


def build_estimates_table(spark: SparkSession, fit: Fit) -> DataFrame:
    """Return the fitted site model's parameters as ``(quantity, label, estimate, std_error)`` rows."""
    n_providers = len(fit.providers)
    columns = {
        "quantity": ["intercept"] * n_providers + ["slope"] * n_providers + ["sd_site"],
        "label": [*fit.providers, *fit.providers, "all"],
        "estimate": fit.estimates,
        "std_error": np.sqrt(np.diag(fit.covariance)),
    }
    return spark.createDataFrame(pa.table(columns))


def write_site_estimates(site_counts: DataFrame, output: str) -> DataFrame:
    """Fit the model and write each valid site's estimated abundance to ``site_estimates``."""
    fit = fit_sites(site_counts, output)
    valid_sites = sites.sites_from_columns(
        site_counts, list(COUNT_COLUMNS.values()), keep=["site_id", "area"]
    )
    return save_table(
        sites.estimate_sites(valid_sites, fit.effects, fit.rate_prior),
        output,
        "site_estimates",
    )


def aggregate_sites_by_area(estimates: DataFrame) -> DataFrame:
    """Sum site estimates by area. Sites are independent given the parameters, so their variances add."""
    return estimates.groupBy("area").agg(
        expr("count(*) AS n_sites"),
        expr("sum(max_count) AS least_total"),
        expr("sum(posterior_mean) AS estimated_total"),
        expr("sqrt(sum(posterior_sd * posterior_sd)) AS total_sd"),
    )


def _load_sites_with_assumed_effects(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, sites.Effects]:
    effects = sites.collect_effects(
        load_table(spark, data_dir, "provider_effects"), list(COUNT_COLUMNS)
    )
    columns = [COUNT_COLUMNS[provider] for provider in effects.providers]
    return (
        sites.sites_from_columns(
            load_table(spark, data_dir, "site_counts"), columns, keep=["site_id"]
        ),
        effects,
    )


def detection_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detection probability for each site and provider under the assumed effects."""
    site_counts = load_table(spark, data_dir, "site_counts")
    effects = load_table(spark, data_dir, "provider_effects")
    return scoring.detection_probabilities(site_counts, effects).select(
        "site_id", "provider", "z", "p"
    )


def site_abundance_posterior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's posterior abundance under the assumed effects and the most diffuse prior."""
    return sites.estimate_sites(
        *_load_sites_with_assumed_effects(spark, data_dir), RatePrior()
    )


def prior_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how the total and the model fit vary with the abundance prior's mean and standard deviation."""
    valid_sites, effects = _load_sites_with_assumed_effects(spark, data_dir)
    return sites.prior_sensitivity(
        sites.distinct_patterns(valid_sites), effects, PRIOR_MEANS, PRIOR_SDS
    )


def fit_detection_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each provider's detection intercept and slope, and abundance dispersion, from the site counts."""
    fit = fit_sites(
        load_table(spark, data_dir, "site_counts"), new_scratch_path(spark, "site_fit")
    )
    return build_estimates_table(spark, fit)


def site_estimates_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model and aggregate the estimated site abundances by area."""
    estimates = write_site_estimates(
        load_table(spark, data_dir, "site_counts"), new_scratch_path(spark, "sites")
    )
    return aggregate_sites_by_area(estimates)
