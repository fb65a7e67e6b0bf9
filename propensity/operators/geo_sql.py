"""Reference SQL (DuckDB dialect) for the location queries.

Affinities are computed here the direct way, comparing a candidate's region
with every region of its item, which checks the Spark plan's prefix join.
"""

from .prepare_sql import WINDOW_CTE


def _lcp(a: str, b: str, n: int) -> str:
    """Common prefix length of a and b, up to n characters; 0 on null."""
    return "(" + " + ".join(
        f"CASE WHEN length({a}) >= {i} AND substr({a}, 1, {i}) = substr({b}, 1, {i}) "
        f"THEN 1 ELSE 0 END" for i in range(1, n + 1)) + ")"


GEO_CTE = WINDOW_CTE + """,
users AS (SELECT DISTINCT user_id FROM win),
ulatest AS (
  SELECT user_id, geohash FROM (
    SELECT user_id, geohash,
           row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, geohash DESC) AS rn
    FROM win WHERE geohash IS NOT NULL) t WHERE rn = 1
),
umodal AS (
  SELECT user_id, region FROM (
    SELECT user_id, substr(geohash, 1, 5) AS region,
           row_number() OVER (PARTITION BY user_id
                              ORDER BY count(*) DESC, substr(geohash, 1, 5) ASC) AS rn
    FROM win WHERE geohash IS NOT NULL GROUP BY user_id, substr(geohash, 1, 5)) t WHERE rn = 1
),
plat AS (
  SELECT user_id, item_id, category, geohash FROM (
    SELECT user_id, item_id, category, geohash,
           row_number() OVER (PARTITION BY user_id, item_id, category
                              ORDER BY ts DESC, geohash DESC) AS rn
    FROM win WHERE geohash IS NOT NULL) t WHERE rn = 1
),
iregions AS (
  SELECT DISTINCT item_id, substr(NULLIF(geohash, ''), 1, 5) AS region
  FROM catalog WHERE NULLIF(geohash, '') IS NOT NULL
),
cregions AS (
  SELECT c.user_id, c.item_id, c.category,
         substr(ul.geohash, 1, 5) AS latest_region, um.region AS modal_region,
         substr(pl.geohash, 1, 5) AS pair_region
  FROM cands c
  LEFT JOIN ulatest ul USING (user_id)
  LEFT JOIN umodal um USING (user_id)
  LEFT JOIN plat pl USING (user_id, item_id, category)
),
geo AS (
  SELECT c.user_id, c.item_id, c.category,
    CAST(COALESCE(MAX(""" + _lcp("c.latest_region", "ir.region", 5) + """), 0) AS BIGINT)
      AS geo_latest_affinity,
    CAST(COALESCE(MAX(""" + _lcp("c.modal_region", "ir.region", 5) + """), 0) AS BIGINT)
      AS geo_modal_affinity,
    CAST(COALESCE(MAX(""" + _lcp("c.pair_region", "ir.region", 5) + """), 0) AS BIGINT)
      AS geo_pair_affinity
  FROM cregions c LEFT JOIN iregions ir ON ir.item_id = c.item_id
  GROUP BY c.user_id, c.item_id, c.category
),
fallback AS (
  SELECT c.user_id, c.item_id, c.category, COALESCE(pl.geohash, ul.geohash) AS geohash,
         pl.geohash IS NULL AS from_user
  FROM cands c
  LEFT JOIN ulatest ul USING (user_id)
  LEFT JOIN plat pl USING (user_id, item_id, category)
)
"""

ASSIGN_REGIONS_SQL = """
SELECT geohash, substr(geohash, 1, 5) AS region FROM (
  SELECT NULLIF(geohash, '') AS geohash FROM actions
  UNION SELECT NULLIF(geohash, '') FROM catalog) t
WHERE geohash IS NOT NULL
"""

ITEM_REGIONS_SQL = """
SELECT item_id, list(DISTINCT substr(NULLIF(geohash, ''), 1, 5) ORDER BY substr(NULLIF(geohash, ''), 1, 5))
         FILTER (WHERE NULLIF(geohash, '') IS NOT NULL) AS regions
FROM catalog GROUP BY item_id HAVING count(NULLIF(geohash, '')) > 0
"""

ITEM_GEOHASHES_SQL = """
SELECT item_id,
       COALESCE(list(NULLIF(geohash, '') ORDER BY NULLIF(geohash, ''))
                FILTER (WHERE NULLIF(geohash, '') IS NOT NULL), []) AS geohashes
FROM catalog GROUP BY item_id
"""

USER_LATEST_REGION_SQL = GEO_CTE + """
SELECT u.user_id, substr(l.geohash, 1, 5) AS region FROM users u LEFT JOIN ulatest l USING (user_id)
"""

USER_MODAL_REGION_SQL = GEO_CTE + """
SELECT u.user_id, m.region FROM users u LEFT JOIN umodal m USING (user_id)
"""

PAIR_LATEST_REGION_SQL = GEO_CTE + """
SELECT user_id, item_id, category, pair_region AS region FROM cregions
"""

LATEST_REGION_AFFINITY_SQL = GEO_CTE + """
SELECT user_id, item_id, category, geo_latest_affinity FROM geo
"""

MODAL_REGION_AFFINITY_SQL = GEO_CTE + """
SELECT user_id, item_id, category, geo_modal_affinity FROM geo
"""

PAIR_REGION_AFFINITY_SQL = GEO_CTE + """
SELECT user_id, item_id, category, geo_pair_affinity FROM geo
"""

GEO_FEATURES_SQL = GEO_CTE + "SELECT * FROM geo"

USER_LATEST_GEOHASH_SQL = GEO_CTE + """
SELECT u.user_id, l.geohash FROM users u LEFT JOIN ulatest l USING (user_id)
"""

PAIR_GEOHASH_WITH_FALLBACK_SQL = GEO_CTE + "SELECT * FROM fallback"

GEOHASH_AFFINITY_SQL = GEO_CTE + """
SELECT f.user_id, f.item_id, f.category,
       CAST(COALESCE(MAX(""" + _lcp("f.geohash", "g.geohash", 12) + """), 0) AS BIGINT)
         AS geo_geohash_affinity
FROM fallback f
LEFT JOIN (SELECT item_id, NULLIF(geohash, '') AS geohash FROM catalog
           WHERE NULLIF(geohash, '') IS NOT NULL) g ON g.item_id = f.item_id
GROUP BY f.user_id, f.item_id, f.category
"""

IMPUTED_ITEM_REGIONS_SQL = GEO_CTE + """,
items AS (SELECT DISTINCT item_id FROM win),
imodal AS (
  SELECT item_id, region FROM (
    SELECT item_id, substr(geohash, 1, 5) AS region,
           row_number() OVER (PARTITION BY item_id
                              ORDER BY count(*) DESC, substr(geohash, 1, 5) ASC) AS rn
    FROM win WHERE geohash IS NOT NULL GROUP BY item_id, substr(geohash, 1, 5)) t WHERE rn = 1
),
known AS (SELECT item_id, list(region ORDER BY region) AS regions FROM iregions GROUP BY item_id)
SELECT i.item_id,
       CASE WHEN k.regions IS NOT NULL THEN k.regions
            WHEN m.region IS NOT NULL THEN [m.region] ELSE []::VARCHAR[] END AS regions,
       k.regions IS NULL AS imputed
FROM items i LEFT JOIN known k USING (item_id) LEFT JOIN imodal m USING (item_id)
"""

USER_LOCATION_TRAILS_SQL = WINDOW_CTE + """
SELECT user_id, list({'ts': ts, 'geohash': geohash} ORDER BY ts, geohash NULLS FIRST) AS trail
FROM win GROUP BY user_id
"""
