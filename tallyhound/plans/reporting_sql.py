"""DuckDB reference SQL for the reports on posterior draws."""

from tallyhound.plans.tabulation_sql import IS_LIVING

_AREAS_CTE = "areas AS (SELECT *, 'N_i[' || row_number() OVER (ORDER BY area) || ']' AS parameter FROM area_humans)"
_AREA_DRAWS_CTES = (
    f"{_AREAS_CTE}, area_draws AS (FROM areas JOIN posterior_draws USING (parameter))"
)

_SHORTEST_INTERVAL_CTES = """
sorted AS (
    SELECT parameter, avg(value) AS posterior_mean, list_sort(list(value)) AS x, count(*) AS n,
        greatest(1, least(n - 1, round_even(n * 95 / 100, 0)))::bigint AS gap
    FROM posterior_draws GROUP BY parameter
),
widths AS (SELECT *, [x[i + gap] - x[i] FOR i IN range(1, n - gap + 1)] AS width FROM sorted),
shortest AS (
    SELECT *, list_position(width, list_min(width)) AS i, x[i] AS lower95, x[i + gap] AS upper95 FROM widths
)"""

_TOTALS_CTES = r"""
abundances AS (FROM posterior_draws WHERE regexp_full_match(parameter, 'N_i\[[0-9]+\]')),
totals AS (
    SELECT sum(value) AS value FROM abundances GROUP BY chain, draw
    HAVING count(*) = (SELECT count(DISTINCT parameter) FROM abundances)
)"""

CHAIN_DIAGNOSTICS = """
WITH chains AS (
    SELECT parameter, count(*) AS size, avg(value) AS mean, var_samp(value) AS variance
    FROM posterior_draws GROUP BY parameter, chain
),
mixing AS (
    SELECT parameter, count(*) AS n_chains, sum(size) / count(*) AS n, avg(variance) AS w, n * var_samp(mean) AS b,
        CASE WHEN w > 0 THEN ((n - 1) * w + b) / n END AS v
    FROM chains GROUP BY parameter
),
pooled AS (
    SELECT parameter, count(*) AS n_draws, avg(value) AS mean, stddev_samp(value) AS sd
    FROM posterior_draws GROUP BY parameter
)
SELECT parameter, n_chains, n_draws, mean, sd, sqrt(v / w) AS rhat,
    CASE WHEN v IS NULL THEN NULL WHEN b = 0 THEN n_draws ELSE n_draws * least(v / b, 1) END AS n_eff
FROM pooled JOIN mixing USING (parameter)
"""

POSTERIOR_SUMMARY = f"""
WITH quantiles AS (
    SELECT parameter, quantile_cont(value, [0.025, 0.25, 0.5, 0.75, 0.975]) AS q FROM posterior_draws GROUP BY parameter
)
SELECT parameter, n_draws, mean, sd, q[1] AS q025, q[2] AS q25, q[3] AS q50, q[4] AS q75, q[5] AS q975, rhat, n_eff
FROM ({CHAIN_DIAGNOSTICS}) JOIN quantiles USING (parameter)
"""

AREA_REPORT = f"""
WITH {_AREAS_CTE}, {_SHORTEST_INTERVAL_CTES}, counts AS (SELECT area, count(provider) AS n_records FROM released_records GROUP BY area)
SELECT area, posterior_mean, lower95, upper95, coalesce(n_records, 0) AS raw_count, previous_estimate, human_pop,
    posterior_mean < raw_count AS below_observed
FROM areas JOIN shortest USING (parameter) LEFT JOIN counts USING (area) LEFT JOIN area_estimates USING (area)
"""

PER_CAPITA_REPORT = f"""
WITH {_AREA_DRAWS_CTES}, rates AS (SELECT *, CASE WHEN human_pop > 0 THEN value / human_pop END AS rate FROM area_draws)
SELECT area, avg(rate) AS posterior_mean, quantile_cont(rate, 0.025) AS lower95,
    quantile_cont(rate, 0.975) AS upper95, human_pop
FROM rates GROUP BY area, human_pop
"""

NATIONAL_TOTAL = f"""
WITH {_TOTALS_CTES}
SELECT count(*) AS n_draws, avg(value) AS mean, stddev_samp(value) AS sd, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.17) AS lower66, quantile_cont(value, 0.83) AS upper66,
    quantile_cont(value, 0.025) AS lower95, quantile_cont(value, 0.975) AS upper95
FROM totals
"""

DRAWS_TO_LONG = f"""
WITH {_AREAS_CTE},
long AS (
    SELECT chain, draw, unnest(['N', 'deviance', 'sd.olre', 'sd_p_intercept', 'sd_p_slope']) AS parameter,
        unnest([n, deviance, sd_olre, sd_p_intercept, sd_p_slope]) AS value
    FROM draw_matrix
    UNION ALL SELECT chain, draw, 'alpha[' || generate_subscripts(alpha, 1) || ']', unnest(alpha) FROM draw_matrix
    UNION ALL SELECT chain, draw, 'beta[' || generate_subscripts(beta, 1) || ']', unnest(beta) FROM draw_matrix
    UNION ALL SELECT chain, draw, 'N_i[' || generate_subscripts(n_i, 1) || ']', unnest(n_i) FROM draw_matrix
)
SELECT chain, draw, parameter,
    CASE WHEN parameter = 'N' THEN 'N_total' ELSE coalesce(area, parameter) END AS label, value
FROM long LEFT JOIN areas USING (parameter)
"""

DRAWS_BY_AREA = f"""
WITH {_AREA_DRAWS_CTES}
SELECT area, count(DISTINCT chain) AS n_chains, count(*) AS n_draws, list(value ORDER BY chain, draw) AS draws
FROM area_draws GROUP BY area
"""

DRAWS_BY_AREA_AND_CHAIN = f"""
WITH {_AREA_DRAWS_CTES}
SELECT area, chain, min(draw) AS first_draw, count(*) AS n_draws, list(value ORDER BY draw) AS draws
FROM area_draws GROUP BY area, chain, floor((draw::bigint - 1) / 100000)
"""

HPD_INTERVALS = f"""
WITH {_SHORTEST_INTERVAL_CTES}
SELECT parameter, n AS n_draws, lower95, upper95,
    CASE WHEN n > 1 THEN len([v FOR v IN x IF v BETWEEN lower95 AND upper95]) END AS draws_inside
FROM shortest
"""

POINT_INTERVALS = f"""
WITH {_AREA_DRAWS_CTES}
SELECT area, unnest([66, 95]) AS width_pct, quantile_cont(value, 0.5) AS median,
    unnest(quantile_cont(value, [0.17, 0.025])) AS lower_bound,
    unnest(quantile_cont(value, [0.83, 0.975])) AS upper_bound
FROM area_draws GROUP BY area
"""


def _build_density_ctes(source: str) -> str:
    return f"""
shapes AS (
    SELECT area, min(value) AS low, max(value) AS high, stddev_samp(value) AS sd,
        quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr,
        0.9 * CASE WHEN iqr = 0 THEN sd ELSE least(sd, iqr / 1.34) END * pow(count(*), -0.2) AS bandwidth
    FROM {source} GROUP BY area HAVING low < high
),
points AS (SELECT *, unnest(range(101))::int AS point FROM shapes),
densities AS (
    SELECT area, point, low + point * (high - low) / 100 AS x, bandwidth,
        avg(exp(-pow((low + point * (high - low) / 100 - value) / bandwidth, 2) / 2))
            / (bandwidth * sqrt(2 * pi())) AS density
    FROM points JOIN {source} USING (area) GROUP BY area, point, low, high, bandwidth
)"""


DENSITY_CURVES = (
    f"WITH {_AREA_DRAWS_CTES}, {_build_density_ctes('area_draws')} FROM densities"
)

TOTAL_DENSITY_CURVE = f"""
WITH {_TOTALS_CTES}, nation AS (SELECT 'all' AS area, value FROM totals), {_build_density_ctes("nation")}
SELECT * EXCLUDE (area) FROM densities
"""

TOTAL_DOT_BINS = f"""
WITH {_TOTALS_CTES},
binned AS (
    SELECT min(value) OVER () AS lo, max(value) OVER () AS hi,
        CASE WHEN hi = lo THEN 1 ELSE least(30, 1 + floor(30 * (value - lo) / (hi - lo))) END AS bin
    FROM totals
),
bins AS (SELECT unnest(range(1, 31))::int AS bin, lo, hi FROM (SELECT DISTINCT lo, hi FROM binned))
SELECT bin, lo + (bin - 1) * (hi - lo) / 30 AS bin_lower, lo + bin * (hi - lo) / 30 AS bin_upper,
    (SELECT count(*) FROM binned WHERE binned.bin = bins.bin) AS n_draws
FROM bins
"""

COMPARE_ESTIMATES = f"""
WITH {_AREAS_CTE}, {_SHORTEST_INTERVAL_CTES}
SELECT area, posterior_mean, lower95, upper95, previous_estimate, posterior_mean - previous_estimate AS difference,
    posterior_mean / nullif(previous_estimate, 0) AS ratio,
    previous_estimate < lower95 OR previous_estimate > upper95 AS is_outlier
FROM areas JOIN shortest USING (parameter) JOIN area_estimates USING (area) WHERE isfinite(previous_estimate)
"""

# Input points for the quadratic_trend regression.
AREA_MEANS = f"""
WITH {_AREA_DRAWS_CTES}
SELECT area, human_pop, avg(value) AS posterior_mean FROM area_draws WHERE human_pop IS NOT NULL GROUP BY ALL
"""

BREED_POPULATION_ESTIMATES = f"""
WITH {_AREA_DRAWS_CTES},
shares AS (
    SELECT area, breed, count(*) AS n, n / sum(n) OVER (PARTITION BY area) AS share
    FROM released_records JOIN areas USING (area) WHERE {IS_LIVING} AND breed IS NOT NULL GROUP BY area, breed
),
breeds AS (SELECT breed, sum(n)::bigint AS n_records FROM shares GROUP BY breed),
terms AS (
    SELECT chain, draw, breed, value * share AS term FROM area_draws JOIN shares USING (area)
    UNION ALL SELECT *, unnest((SELECT list(breed) FROM breeds)), 0
    FROM (SELECT DISTINCT chain, draw FROM posterior_draws)
),
totals AS (SELECT breed, sum(term) AS total FROM terms GROUP BY chain, draw, breed)
SELECT breed, n_records, avg(total) AS posterior_mean, quantile_cont(total, 0.025) AS lower95,
    quantile_cont(total, 0.975) AS upper95
FROM breeds LEFT JOIN totals USING (breed) GROUP BY ALL
"""

CHAIN_EFFECTIVE_SIZES = """
WITH chains AS (
    SELECT parameter, chain, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS sd,
        min(value) < max(value) AS moves, list(value ORDER BY draw) AS x
    FROM posterior_draws GROUP BY parameter, chain
),
centred AS (SELECT *, [v - mean FOR v IN x] AS y FROM chains),
lags AS (SELECT *, [list_inner_product(y[1:n - t], y[t + 1:n]) FOR t IN range(n)] AS c FROM centred),
pairs AS (SELECT *, [(c[t] + coalesce(c[t + 1], 0)) / c[1] FOR t IN range(1, n + 1, 2)] AS p FROM lags),
sums AS (SELECT *, list_sum([greatest(list_min(p[1:k]), 0) FOR k IN range(1, len(p) + 1)]) AS s FROM pairs)
SELECT parameter, chain, n AS n_draws, mean, CASE WHEN moves THEN c[2] / c[1] END AS lag1,
    CASE WHEN moves THEN n / greatest(1, 2 * s - 1) END AS ess, sd / sqrt(ess) AS mcse,
    sum(ess) OVER (PARTITION BY parameter) AS total_ess
FROM sums
"""
