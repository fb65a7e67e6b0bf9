"""Reference SQL (DuckDB dialect) for class balance and sampling."""

from .prepare_sql import WINDOW_CTE

_LABELLED = WINDOW_CTE + """,
labelled AS (
  SELECT c.user_id, c.item_id, c.category,
         CASE WHEN l.user_id IS NULL THEN 0.0 ELSE 1.0 END::DOUBLE AS label
  FROM cands c LEFT JOIN labels l USING (user_id, item_id, category)
),
incat AS (SELECT * FROM labelled WHERE item_id IN (SELECT item_id FROM cat_items))
"""


def _balance(source: str) -> str:
    return f"""
SELECT CAST(count_if(label = 1.0) AS BIGINT) AS positives,
       CAST(count_if(label = 0.0) AS BIGINT) AS negatives,
       CASE WHEN count_if(label = 0.0) = 0 THEN NULL
            ELSE least(1.0, count_if(label = 1.0) * (SELECT neg_per_pos FROM p)::DOUBLE
                            / count_if(label = 0.0)) END AS fraction
FROM {source}"""


def _sample(source: str) -> str:
    return f""",
balance AS ({_balance(source)})
SELECT s.user_id, s.item_id, s.category, s.label FROM {source} s, balance b
WHERE s.label = 1.0 OR (s.label = 0.0 AND
  ('0x' || substr(md5('42_' || s.user_id || '_' || s.item_id || '_' || s.category), 1, 8))::BIGINT
    / 4294967296.0 < COALESCE(b.fraction, 0.0))
"""


CLASS_BALANCE_SQL = _LABELLED + _balance("labelled")

DOWNSAMPLE_NEGATIVES_SQL = _LABELLED + _sample("labelled")

DOWNSAMPLE_IN_CATALOG_SQL = _LABELLED + _sample("incat")
