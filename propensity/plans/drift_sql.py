"""Reference SQL (DuckDB dialect) for feature drift: all candidates of each period with
all their features, then a running share per feature."""

from .matrix import FEATURE_COLUMNS
from .matrix_sql import FEATURE_MATRIX_SQL


def _values(period: str) -> str:
    matrix = FEATURE_MATRIX_SQL.replace("period = 'train'", f"period = '{period}'")
    columns = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in FEATURE_COLUMNS)
    return f"""SELECT '{period}' AS period, feature, x FROM (
      UNPIVOT (SELECT {columns} FROM ({matrix})) ON COLUMNS(*) INTO NAME feature VALUE x)"""


FEATURE_DRIFT_SQL = f"""
WITH v AS ({_values('train')} UNION ALL {_values('test')} UNION ALL {_values('live')}),
means AS (SELECT feature, period, avg(x) AS mean, count(*) AS n FROM v GROUP BY feature, period),
points AS (SELECT DISTINCT feature, round(x, 9) AS value FROM v),
counts AS (SELECT feature, period, round(x, 9) AS value, count(*) AS n FROM v GROUP BY ALL),
shares AS (
  SELECT p.feature, m.period, p.value, sum(COALESCE(c.n, 0)) OVER (
           PARTITION BY p.feature, m.period ORDER BY p.value) / m.n AS share
  FROM points p JOIN means m USING (feature)
  LEFT JOIN counts c ON c.feature = p.feature AND c.period = m.period AND c.value = p.value
)
SELECT s.feature, s.period, any_value(a.mean) AS train_mean, any_value(b.mean) AS mean,
       max(abs(s.share - t.share)) AS gap
FROM shares s JOIN shares t ON t.feature = s.feature AND t.value = s.value AND t.period = 'train'
JOIN means a ON a.feature = s.feature AND a.period = 'train'
JOIN means b ON b.feature = s.feature AND b.period = s.period
WHERE s.period <> 'train' GROUP BY s.feature, s.period
"""
