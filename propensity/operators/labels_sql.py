"""Reference SQL (DuckDB dialect) for catalog membership and labels."""

from .prepare_sql import WINDOW_CTE

CATALOG_ITEMS_SQL = "SELECT DISTINCT item_id FROM catalog"

PURCHASE_LABELS_SQL = WINDOW_CTE + "SELECT * FROM labels"

CANDIDATES_IN_CATALOG_SQL = WINDOW_CTE + """
SELECT c.* FROM cands c WHERE c.item_id IN (SELECT item_id FROM cat_items)
"""

LABELS_IN_CATALOG_SQL = WINDOW_CTE + """
SELECT l.* FROM labels l WHERE l.item_id IN (SELECT item_id FROM cat_items)
"""

ATTACH_LABELS_SQL = WINDOW_CTE + """
SELECT c.user_id, c.item_id, c.category,
       CASE WHEN l.user_id IS NULL THEN 0.0 ELSE 1.0 END::DOUBLE AS label
FROM cands c LEFT JOIN labels l USING (user_id, item_id, category)
"""
