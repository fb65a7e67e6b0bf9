"""Reference SQL (DuckDB dialect) for purchase delays and visits."""

from .prepare_sql import WINDOW_CTE

PURCHASE_DELAYS_SQL = WINDOW_CTE + """,
bought AS (
  SELECT user_id, item_id, category, ts, count(*) AS n FROM log WHERE behavior = 4 GROUP BY ALL
),
delays AS (
  SELECT k.behavior, b.n, date_diff('hour', max(l.ts), b.ts) AS delay_hours
  FROM bought b CROSS JOIN (VALUES (1), (2), (3)) k(behavior)
  LEFT JOIN log l ON l.user_id = b.user_id AND l.item_id = b.item_id AND l.category = b.category
    AND l.behavior = k.behavior AND l.ts <= b.ts
  GROUP BY k.behavior, b.user_id, b.item_id, b.category, b.ts, b.n
),
found AS (
  SELECT behavior, delay_hours, CAST(sum(n) AS BIGINT) AS buys FROM delays GROUP BY behavior, delay_hours
)
SELECT f.behavior, f.delay_hours, f.buys,
       CASE WHEN f.delay_hours IS NOT NULL THEN
         (SELECT sum(g.buys) FROM found g WHERE g.behavior = f.behavior AND g.delay_hours <= f.delay_hours)
         / (SELECT sum(n) FROM bought) END AS share_within
FROM found f
"""

VISIT_SESSIONS_SQL = WINDOW_CTE + """,
marked AS (
  SELECT *, CASE WHEN date_diff('hour', lag(ts) OVER (PARTITION BY user_id ORDER BY ts), ts) <= 6
                 THEN 0 ELSE 1 END AS opens FROM log
),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM marked
),
visits AS (
  SELECT user_id, CAST(visit AS BIGINT) AS visit, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS actions,
         count(DISTINCT item_id) AS items, CAST(count_if(behavior = 4) AS BIGINT) AS buys
  FROM numbered GROUP BY user_id, visit
)
SELECT *, visit - 1 - COALESCE((SELECT max(e.visit) FROM visits e WHERE e.user_id = v.user_id
                                AND e.visit < v.visit AND e.buys > 0), 0) AS visits_since_buy
FROM visits v
"""
