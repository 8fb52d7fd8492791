"""DuckDB reference queries for incremental deduplication, which must match a full recomputation over all records."""

from tallyhound.plans.deduplication_sql import (
    CORE,
    DEDUP_RECORDS,
    build_missingness_sql,
    phases,
)
from tallyhound.plans.tabulation_sql import COUNTS_OF_SURVIVORS

_BOTH_SOURCES = f"""
    SELECT * REPLACE ({{'from_feed': false, 'id': row_id}} AS row_id) FROM ({build_missingness_sql()})
    UNION ALL BY NAME
    SELECT DISTINCT {{'from_feed': true, 'id': feed_id}} AS row_id, true AS is_sparse, {CORE} FROM record_feed"""

INCREMENTAL_DEDUP = f"""
WITH RECURSIVE {phases(_BOTH_SOURCES)}
SELECT CASE WHEN row_id.from_feed THEN 'feed' ELSE 'raw' END AS source, row_id.id AS source_id, {CORE} FROM phase_4
"""

DELIVERY_CHANGES = f"""
WITH earlier AS (SELECT 'raw' AS source, row_id AS source_id, {CORE} FROM ({DEDUP_RECORDS})),
later AS ({INCREMENTAL_DEDUP})
SELECT later.*, earlier.status AS earlier_status, if(earlier.source IS NULL, 'inserted', 'updated') AS change
FROM later LEFT JOIN earlier ON earlier.source = later.source AND earlier.source_id = later.source_id
WHERE earlier.source IS NULL OR earlier.status IS DISTINCT FROM later.status
UNION ALL
SELECT * REPLACE (NULL AS status), status, 'removed' FROM earlier ANTI JOIN later USING (source, source_id)
"""

INCREMENTAL_LIVING_COUNTS = (
    f"WITH RECURSIVE {phases(_BOTH_SOURCES)}, {COUNTS_OF_SURVIVORS}"
)

FEED_LINEAGE = f"""
WITH RECURSIVE {phases(_BOTH_SOURCES)}
SELECT s1.row_id.id AS feed_id, CASE WHEN kept.row_id.from_feed THEN 'feed' ELSE 'raw' END AS source,
    kept.row_id.id AS source_id, kept.provider, kept.chip, kept.postcode, kept.status
FROM step_1 s1
JOIN step_2 s2 ON s2.row_id = s1.into_id
JOIN step_3 s3 ON s3.row_id = s2.into_id
JOIN step_4 s4 ON s4.row_id = s3.into_id
JOIN phase_4 kept ON kept.row_id = s4.into_id
WHERE s1.row_id.from_feed
"""
