"""Reference SQL (DuckDB dialect) for the kept activity: one pass over the whole log."""

from ..operators.prepare_sql import WINDOW_CTE

INCREMENTAL_ACTIVITY_SQL = WINDOW_CTE + """
SELECT user_id, item_id, category, NULLIF(geohash, '') AS geohash, ts,
       CAST(count_if(behavior = 1) AS BIGINT) AS clicks, CAST(count_if(behavior = 2) AS BIGINT) AS favorites,
       CAST(count_if(behavior = 3) AS BIGINT) AS carts, CAST(count_if(behavior = 4) AS BIGINT) AS buys,
       CAST(max(loaded_at) AS DATE) AS updated_on
FROM log GROUP BY ALL
"""
