"""Reference SQL (DuckDB dialect) for the text ingest, over a ``raw_lines``
view of (file, line_no, line)."""


def _lines(prefix: str, header: str) -> str:
    return f"""
WITH c AS (
  SELECT file, line_no, line,
         regexp_replace(regexp_replace(line, '\\r$', ''), '^' || chr(65279), '') AS text
  FROM raw_lines WHERE starts_with(file, '{prefix}')
),
k AS (
  SELECT file, line_no, line, string_split(text, ',') AS f FROM c
  WHERE trim(text) <> '' AND NOT contains(text, '{header}')
)"""


def _int_ok(x: str) -> str:
    return f"(regexp_full_match({x}, '[0-9]+') AND TRY_CAST({x} AS BIGINT) IS NOT NULL)"


_TS = ("CASE WHEN regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}') "
       "AND CAST(split_part(f[6], ' ', 2) AS INTEGER) BETWEEN 0 AND 23 "
       "THEN try_strptime(split_part(f[6], ' ', 1), '%Y-%m-%d') "
       "+ to_hours(CAST(split_part(f[6], ' ', 2) AS INTEGER)) END")

_BEHAVIOR_PARSED = _lines("behavior/", "user_id") + f""",
p AS (
  SELECT *, len(f) = 6 AND {_int_ok('f[1]')} AND {_int_ok('f[2]')}
            AND f[3] IN ('1', '2', '3', '4') AND {_int_ok('f[5]')}
            AND ({_TS}) IS NOT NULL AS good
  FROM k
)"""

INGEST_BEHAVIOR_LOG_SQL = _BEHAVIOR_PARSED + f"""
SELECT CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS item_id,
       CAST(f[3] AS INTEGER) AS behavior, NULLIF(f[4], '') AS geohash,
       CAST(f[5] AS BIGINT) AS category, CAST({_TS} AS TIMESTAMP) AS ts, file, line_no
FROM p WHERE good
"""

BEHAVIOR_QUARANTINE_SQL = _BEHAVIOR_PARSED + """
SELECT file, line_no, line AS text FROM p WHERE NOT good
"""

_CATALOG_PARSED = _lines("catalog/", "item_id") + f""",
p AS (SELECT *, len(f) = 3 AND {_int_ok('f[1]')} AND {_int_ok('f[3]')} AS good FROM k)"""

INGEST_ITEM_CATALOG_SQL = _CATALOG_PARSED + """
SELECT CAST(f[1] AS BIGINT) AS item_id, NULLIF(f[2], '') AS geohash,
       CAST(f[3] AS BIGINT) AS category, file, line_no
FROM p WHERE good
"""

CATALOG_QUARANTINE_SQL = _CATALOG_PARSED + """
SELECT file, line_no, line AS text FROM p WHERE NOT good
"""
