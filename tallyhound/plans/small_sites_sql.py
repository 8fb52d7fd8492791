"""DuckDB reference SQL for detection probabilities, the only site query with a closed-form result."""

from tallyhound.plans.tabulation_sql import Z_SCORE

DETECTION_PROBABILITIES = f"""
WITH sites AS (SELECT site_id, {Z_SCORE} AS z FROM site_counts),
pairs AS (SELECT *, unnest((SELECT list(provider) FROM provider_effects)) AS provider FROM sites)
SELECT site_id, provider, z, 1 / (1 + exp(-intercept - slope * z)) AS p
FROM pairs JOIN provider_effects USING (provider)
"""
