"""Reference SQL (DuckDB dialect) for the preparation queries, over tables
registered as views named ``actions``, ``catalog`` and ``periods``.

The statements are deliberately plain, so that they state what a query
returns independently of how the Spark plan computes it.  They use the
``train`` period.  ``WINDOW_CTE`` is the common head: the period row, the
log without its excluded day, the window rows with offset and age, and the
period's purchase labels.
"""


def window_cte(period: str = "train") -> str:
    return f"""
WITH p AS (SELECT * FROM periods WHERE period = '{period}'),
log AS (
  SELECT a.user_id, a.item_id, a.behavior, a.geohash, a.category, a.ts, a.loaded_at
  FROM actions a, p WHERE CAST(a.ts AS DATE) <> p.excluded_day
),
win AS (
  SELECT l.user_id, l.item_id, l.behavior, NULLIF(l.geohash, '') AS geohash, l.category, l.ts,
         CAST(date_diff('hour', p.begin_ts, l.ts) AS BIGINT) AS "offset",
         CAST(date_diff('hour', l.ts, p.end_ts) AS BIGINT) AS age
  FROM log l, p WHERE l.ts >= p.begin_ts AND l.ts < p.end_ts
),
cands AS (SELECT DISTINCT user_id, item_id, category FROM win),
labels AS (
  SELECT DISTINCT l.user_id, l.item_id, l.category FROM log l, p
  WHERE l.behavior = 4 AND CAST(l.ts AS DATE) = p.label_day
),
cat_items AS (SELECT DISTINCT item_id FROM catalog)
"""


WINDOW_CTE = window_cte("train")

EXCLUDE_DAYS_SQL = WINDOW_CTE + "SELECT * FROM log"

HOUR_INDEX_SQL = WINDOW_CTE + """
SELECT *, CAST(date_diff('hour', TIMESTAMP '2014-11-18 00:00:00', ts) AS BIGINT) AS hour FROM log
"""

OBSERVATION_WINDOW_SQL = WINDOW_CTE + "SELECT * FROM win"

CANDIDATE_PAIRS_SQL = WINDOW_CTE + "SELECT * FROM cands"
