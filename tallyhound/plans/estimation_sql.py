"""DuckDB reference SQL for the model queries that do not require model fitting."""

from tallyhound.plans.tabulation_sql import Z_SCORE

_COVARIATES_CTE = f"covariates AS (SELECT *, row_number() OVER (ORDER BY area) AS k, {Z_SCORE} AS z FROM area_humans)"
_COUNTS_CTE = "counts AS (SELECT area, provider, count(*) AS n FROM released_records GROUP BY ALL)"

_CELL_DRAWS_CTES = f"""{_COVARIATES_CTE}, {_COUNTS_CTE},
providers AS (
    SELECT provider, row_number() OVER (ORDER BY provider) AS j FROM counts WHERE provider IS NOT NULL GROUP BY provider
),
pairs AS (
    SELECT area, k, z, unnest((SELECT list(provider) FROM providers)) AS provider FROM covariates WHERE z IS NOT NULL
),
cells AS (
    SELECT * REPLACE (coalesce(n, 0) AS n)
    FROM pairs JOIN providers USING (provider) LEFT JOIN counts USING (area, provider)
),
effects AS (
    SELECT a.chain, a.draw, j, a.value AS intercept, b.value AS slope
    FROM providers
    JOIN posterior_draws a ON a.parameter = 'alpha[' || j || ']'
    JOIN posterior_draws b ON b.parameter = 'beta[' || j || ']' AND b.chain = a.chain AND b.draw = a.draw
),
cell_draws AS (
    SELECT chain, draw, area, provider, n, floor(value) AS size, 1 / (1 + exp(-intercept - slope * z)) AS p
    FROM cells JOIN posterior_draws ON parameter = 'N_i[' || k || ']' JOIN effects USING (chain, draw, j)
)"""

DRAW_DEVIANCE = f"""
WITH {_CELL_DRAWS_CTES}
SELECT chain, draw, count(*) FILTER (n <= size) AS scored_cells, count(*) FILTER (n > size) AS impossible_cells,
    -2 * sum(CASE WHEN n <= size THEN
        lgamma(size + 1) - lgamma(n + 1) - lgamma(size - n + 1) + n * ln(p) + (size - n) * ln(1 - p) END) AS deviance
FROM (SELECT DISTINCT chain, draw FROM posterior_draws) LEFT JOIN cell_draws USING (chain, draw) GROUP BY ALL
"""

DEVIANCE_INFORMATION = f"""
SELECT chain, count(deviance) AS n_draws, count(*) FILTER (impossible_cells > 0) AS impossible_draws,
    avg(deviance) AS mean_deviance, var_samp(deviance) / 2 AS effective_parameters,
    mean_deviance + effective_parameters AS dic
FROM ({DRAW_DEVIANCE}) GROUP BY chain
"""

COUNT_RESIDUALS = f"""
WITH {_CELL_DRAWS_CTES},
means AS (SELECT area, provider, avg(p) AS mean_p, avg(size * p) AS expected FROM cell_draws GROUP BY ALL)
SELECT area, provider, n, mean_p, expected, CASE WHEN expected > 0 THEN (n - expected) / sqrt(expected) END AS residual
FROM cells LEFT JOIN means USING (area, provider)
"""

# The observed discrepancy for each draw, with the exact mean and variance of the replicated discrepancy.
DISCREPANCY_MOMENTS = f"""
WITH {_CELL_DRAWS_CTES},
terms AS (SELECT *, size * p + 0.5 AS scale, size * p * (1 - p) AS spread FROM cell_draws WHERE size >= 0)
SELECT chain, draw, count(*) AS n_cells, sum(pow(n - size * p, 2) / scale) AS observed, sum(spread / scale) AS mean,
    sum(spread * (1 + (2 * size - 6) * p * (1 - p)) / pow(scale, 2)) AS variance
FROM terms GROUP BY ALL
"""

# Abundance is the observed count (between the max and sum of the provider counts) plus a Poisson unobserved count.
ABUNDANCE_DISTRIBUTION = f"""
WITH {_COVARIATES_CTE}, {_COUNTS_CTE},
pairs AS (
    SELECT area, z, previous_estimate AS rate, unnest((SELECT list(provider) FROM provider_effects)) AS provider
    FROM covariates JOIN area_estimates USING (area) WHERE z IS NOT NULL AND rate > 0 AND rate < 1e9
),
cells AS (
    SELECT area, rate, coalesce(n, 0) AS n, 1 / (1 + exp(-intercept - slope * z)) AS p
    FROM pairs JOIN provider_effects USING (provider) LEFT JOIN counts USING (area, provider)
),
ranges AS (
    SELECT area, rate, max(n) AS max_count, sum(n) AS seen, rate * product(1 - p) AS unseen FROM cells GROUP BY 1, 2
),
sizes AS (
    SELECT area, max_count, unnest(range(
        max_count + greatest(unseen - 10 * sqrt(unseen), 0)::bigint, (seen + unseen + 10 * sqrt(unseen) + 40)::bigint
    )) AS abundance
    FROM ranges
),
logs AS (
    SELECT area, max_count, abundance, abundance * ln(rate) - lgamma(abundance + 1)
        + sum(lgamma(abundance + 1) - lgamma(abundance - n + 1) + (abundance - n) * ln(1 - p)) AS log_weight
    FROM sizes JOIN cells USING (area) GROUP BY area, max_count, abundance, rate
),
weights AS (SELECT *, exp(log_weight - max(log_weight) OVER (PARTITION BY area)) AS weight FROM logs)
SELECT area, max_count, abundance, weight / sum(weight) OVER (PARTITION BY area) AS probability,
    sum(weight) OVER (PARTITION BY area ORDER BY abundance) / sum(weight) OVER (PARTITION BY area) AS cumulative
FROM weights
"""

ABUNDANCE_POSTERIOR = f"""
SELECT area, max_count, any_value(mean) AS posterior_mean,
    sqrt(sum(probability * pow(abundance - mean, 2))) AS posterior_sd,
    min(abundance) FILTER (cumulative >= 0.025) AS lower95, min(abundance) FILTER (cumulative >= 0.975) AS upper95
FROM (SELECT *, sum(probability * abundance) OVER (PARTITION BY area) AS mean FROM ({ABUNDANCE_DISTRIBUTION}))
GROUP BY area, max_count
"""
