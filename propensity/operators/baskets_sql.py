"""Reference SQL (DuckDB dialect) for items that the same people bought."""

from .prepare_sql import window_cte

ALSO_BOUGHT_SQL = window_cte("live") + """,
bought AS (SELECT DISTINCT item_id, user_id FROM win WHERE behavior = 4),
sizes AS (SELECT item_id, count(*) AS n FROM bought GROUP BY item_id),
pairs AS (
  SELECT a.item_id, b.item_id AS also_item_id, count(*) AS common_buyers
  FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.item_id <> b.item_id
  WHERE b.item_id IN (SELECT item_id FROM cat_items) GROUP BY ALL
),
alike AS (
  SELECT p.*, common_buyers / (s.n + t.n - common_buyers) AS similarity
  FROM pairs p JOIN sizes s ON s.item_id = p.item_id JOIN sizes t ON t.item_id = p.also_item_id
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, also_item_id) AS INTEGER) AS rank,
       also_item_id, common_buyers, similarity
FROM alike QUALIFY rank <= 10
"""
