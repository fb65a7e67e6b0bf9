"""Reference SQL (DuckDB dialect) for the category features."""

from .prepare_sql import WINDOW_CTE

CATEGORY_FEATURES_SQL = WINDOW_CTE + """,
c AS (
  SELECT category, count(*) AS c_events, CAST(count_if(behavior = 4) AS BIGINT) AS c_buys,
         count(DISTINCT user_id) AS c_users FROM win GROUP BY category
),
uc AS (
  SELECT category, user_id, count(*) AS uc_events, CAST(count_if(behavior = 4) AS BIGINT) AS uc_buys,
         count(DISTINCT item_id) AS uc_items FROM win GROUP BY category, user_id
),
ic AS (
  SELECT category, item_id, count(*) AS n, rank() OVER (PARTITION BY category
         ORDER BY count_if(behavior = 4) DESC) AS ic_buy_rank FROM win GROUP BY category, item_id
),
own AS (SELECT user_id, item_id, category, count(*) AS n FROM win GROUP BY ALL)
SELECT own.user_id, own.item_id, own.category, c_events, c_buys, c_users, uc_events, uc_buys, uc_items,
       ic.n / c_events AS ic_event_share, ic_buy_rank, own.n / uc_events AS uic_event_share
FROM own JOIN c USING (category) JOIN uc USING (category, user_id) JOIN ic USING (category, item_id)
"""
