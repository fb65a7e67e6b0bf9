"""Reference SQL (DuckDB dialect) for the histories."""

from .prepare_sql import WINDOW_CTE


def _timeline(keys: str, fields: list[str]) -> str:
    struct = ", ".join(f"'{f}': {'NULLIF(geohash, %s)' % repr('') if f == 'geohash' else f}"
                       for f in fields)
    order = ", ".join(f"{f} NULLS FIRST" if f != "geohash" else "NULLIF(geohash, '') NULLS FIRST"
                      for f in fields)
    return WINDOW_CTE + f"""
SELECT {keys}, list({{{struct}}} ORDER BY {order}) AS events FROM log GROUP BY {keys}
"""


PAIR_TIMELINES_SQL = _timeline("user_id, item_id, category", ["ts", "behavior", "geohash"])
USER_TIMELINES_SQL = _timeline("user_id", ["ts", "item_id", "category", "behavior", "geohash"])
ITEM_TIMELINES_SQL = _timeline("item_id", ["ts", "user_id", "category", "behavior", "geohash"])
CATEGORY_TIMELINES_SQL = _timeline("category", ["ts", "user_id", "item_id", "behavior", "geohash"])

CATALOG_LOCATIONS_SQL = """
SELECT item_id,
       list({'geohash': NULLIF(geohash, ''), 'category': category}
            ORDER BY NULLIF(geohash, '') NULLS FIRST, category) AS locations
FROM catalog GROUP BY item_id
"""
