"""Reference SQL (DuckDB dialect) for the model-free ranking and metrics."""

from .prepare_sql import window_cte


def _ranked(period: str) -> str:
    return window_cte(period) + """,
scored AS (
  SELECT user_id, item_id, category,
         CAST(sum(behavior * CASE WHEN age <= 24 THEN 4 WHEN age <= 72 THEN 2 ELSE 1 END) AS BIGINT)
           AS score
  FROM win WHERE item_id IN (SELECT item_id FROM cat_items)
  GROUP BY user_id, item_id, category
),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY s.score DESC,
           CAST(s.user_id AS VARCHAR) || '_' || CAST(s.item_id AS VARCHAR) || '_'
           || CAST(s.category AS VARCHAR) DESC) AS INTEGER) AS rank,
         s.user_id, s.item_id, s.category, s.score,
         CASE WHEN l.user_id IS NULL THEN 0.0 ELSE 1.0 END::DOUBLE AS label
  FROM scored s LEFT JOIN labels l USING (user_id, item_id, category)
  QUALIFY rank <= (SELECT top_k FROM p)
),
cat_labels AS (SELECT * FROM labels WHERE item_id IN (SELECT item_id FROM cat_items)),
metrics AS (
  SELECT r.ranked, r.hits, c.purchases,
         CASE WHEN r.ranked = 0 THEN 0.0 ELSE r.hits::DOUBLE / r.ranked END AS precision,
         CASE WHEN c.purchases = 0 THEN 0.0 ELSE r.hits::DOUBLE / c.purchases END AS recall
  FROM (SELECT CAST(count(*) AS BIGINT) AS ranked,
               CAST(count_if(label = 1.0) AS BIGINT) AS hits FROM ranked) r,
       (SELECT CAST(count(*) AS BIGINT) AS purchases FROM cat_labels) c
)
"""


_F1 = "CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END"

TOP_K_SQL = _ranked("train") + "SELECT * FROM ranked"

PRECISION_RECALL_F1_SQL = _ranked("train") + f"SELECT *, {_F1} AS f1 FROM metrics"

FORMAT_RECOMMENDATIONS_SQL = _ranked("live") + """
SELECT rank, CAST(user_id AS VARCHAR) || ',' || CAST(item_id AS VARCHAR) AS line FROM ranked
"""


def _backtest_row(period: str) -> str:
    return "(" + _ranked(period) + f"""
SELECT '{period}' AS period, (SELECT top_k FROM p) AS k, ranked AS predicted, hits, purchases,
       precision, recall, {_F1} AS f1 FROM metrics)"""


FIXED_SCORE_BACKTEST_SQL = _backtest_row("test") + "\nUNION ALL\n" + _backtest_row("train")


CUTOFF_CURVE_SQL = _ranked("train").replace("QUALIFY rank <= (SELECT top_k FROM p)", "") + """,
curve AS (
  SELECT CAST(rank AS BIGINT) AS k, CAST(sum(label) OVER (ORDER BY rank) AS BIGINT) AS hits,
         (SELECT count(*) FROM cat_labels) AS purchases FROM ranked
)
SELECT k, hits, purchases, hits / k AS precision,
       CASE WHEN purchases = 0 THEN 0.0 ELSE hits / purchases END AS recall, 2 * hits / (k + purchases) AS f1,
       k = first_value(k) OVER (ORDER BY CAST(2 * hits AS HUGEINT) * 1000000000000000 // (k + purchases) DESC, k) AS best
FROM curve
"""
