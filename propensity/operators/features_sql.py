"""Reference SQL (DuckDB dialect) for the three feature blocks.

Distinct counts are written as plain ``COUNT(DISTINCT ...)`` per horizon, so
they check the Spark plan's min-age rewrite independently.
"""

from .prepare_sql import WINDOW_CTE

_H = {"6h": 6, "12h": 12, "18h": 18, "24h": 24, "3d": 72, "5d": 120}
_B = {"clicks": 1, "favorites": 2, "carts": 3, "buys": 4}


def _counts(prefix: str, spec: list[tuple[str, list[str]]]) -> str:
    return ",\n  ".join(
        f"CAST(COUNT_IF(behavior = {_B[b]} AND age <= {_H[h]}) AS BIGINT) AS {prefix}{b}_{h}"
        for b, hs in spec for h in hs)


def _distinct(name: str, value: str, horizons: list[str], cond: str = "TRUE") -> str:
    parts = []
    for h in horizons:
        within = cond if h == "all" else f"{cond} AND age <= {_H[h]}"
        parts.append(f"CAST(COUNT(DISTINCT CASE WHEN {within} THEN {value} END) AS BIGINT) "
                     f"AS {name}_{h}")
    return ",\n  ".join(parts)


def _totals(prefix: str) -> str:
    return f"""CAST(COUNT(*) AS BIGINT) AS {prefix}events,
  CAST(COUNT_IF(behavior = 4) AS BIGINT) AS {prefix}buys,
  CAST(COUNT_IF(behavior = 2) AS BIGINT) AS {prefix}favorites,
  CAST(COUNT_IF(behavior = 3) AS BIGINT) AS {prefix}carts"""


def _last(prefix: str, name: str, behavior: int) -> str:
    return f'COALESCE(MAX(CASE WHEN behavior = {behavior} THEN "offset" END), 0) AS {prefix}{name}'


def _shares(prefix: str) -> str:
    return (f"COUNT_IF(behavior = 4)::DOUBLE / COUNT(*) AS {prefix}buy_share,\n"
            f"  COUNT_IF(behavior = 2)::DOUBLE / COUNT(*) AS {prefix}favorite_share")


_ALL6 = ["all", "6h", "12h", "24h", "3d", "5d"]
_ALL4 = ["all", "24h", "3d", "5d"]

PAIR_FEATURES_SQL = WINDOW_CTE + f"""
SELECT user_id, item_id, category,
  {_totals('ui_')},
  MIN("offset") AS ui_first_event, MAX("offset") AS ui_last_event,
  COALESCE(MIN(CASE WHEN behavior = 4 THEN "offset" END), 0) AS ui_first_buy,
  {_last('ui_', 'last_buy', 4)}, {_last('ui_', 'last_favorite', 2)}, {_last('ui_', 'last_cart', 3)},
  {_counts('ui_', [("clicks", ["6h", "12h", "18h", "24h", "3d", "5d"]), ("buys", ["24h", "3d", "5d"]),
                   ("favorites", ["6h", "12h", "18h", "24h", "3d", "5d"]),
                   ("carts", ["6h", "12h", "18h", "24h"])])},
  {_distinct('ui_active_hours', 'ts', _ALL6)},
  {_shares('ui_')}
FROM win GROUP BY user_id, item_id, category
"""

ITEM_FEATURES_SQL = WINDOW_CTE + f"""
SELECT item_id, i_events, i_buys, i_favorites, i_carts, i_last_event, i_last_buy, i_last_favorite,
  i_last_cart, i_clicks_12h, i_clicks_24h, i_clicks_3d, i_clicks_5d, i_buys_24h, i_buys_3d, i_buys_5d,
  i_favorites_24h, i_favorites_3d, i_favorites_5d, i_carts_24h,
  i_users_all, i_users_6h, i_users_12h, i_users_24h, i_users_3d, i_users_5d,
  i_buy_share, i_favorite_share,
  i_buyers_all, i_buyers_6h, i_buyers_12h, i_buyers_24h, i_buyers_3d, i_buyers_5d,
  i_buyers_all / (i_users_all::DOUBLE + 1.0::DOUBLE) AS i_conversion_all,
  i_buyers_6h / (i_users_6h::DOUBLE + 1.0::DOUBLE) AS i_conversion_6h,
  i_buyers_12h / (i_users_12h::DOUBLE + 1.0::DOUBLE) AS i_conversion_12h,
  i_buyers_24h / (i_users_24h::DOUBLE + 1.0::DOUBLE) AS i_conversion_24h,
  i_buyers_3d / (i_users_3d::DOUBLE + 1.0::DOUBLE) AS i_conversion_3d,
  i_buyers_5d / (i_users_5d::DOUBLE + 1.0::DOUBLE) AS i_conversion_5d
FROM (
  SELECT item_id,
    {_totals('i_')},
    MAX("offset") AS i_last_event,
    {_last('i_', 'last_buy', 4)}, {_last('i_', 'last_favorite', 2)}, {_last('i_', 'last_cart', 3)},
    {_counts('i_', [("clicks", ["12h", "24h", "3d", "5d"]), ("buys", ["24h", "3d", "5d"]),
                    ("favorites", ["24h", "3d", "5d"]), ("carts", ["24h"])])},
    {_distinct('i_users', 'user_id', _ALL6)},
    {_shares('i_')},
    {_distinct('i_buyers', 'user_id', _ALL6, 'behavior = 4')}
  FROM win GROUP BY item_id
) t
"""

USER_FEATURES_SQL = WINDOW_CTE + f"""
SELECT user_id, u_events, u_buys, u_favorites, u_carts, u_last_event, u_last_buy, u_last_favorite,
  u_last_cart, u_first_event, u_first_buy,
  u_clicks_6h, u_clicks_12h, u_clicks_24h, u_clicks_3d, u_clicks_5d,
  u_buys_24h, u_buys_3d, u_buys_5d,
  u_favorites_6h, u_favorites_12h, u_favorites_24h, u_favorites_3d, u_favorites_5d,
  u_carts_6h, u_carts_12h, u_carts_18h, u_carts_24h,
  u_items_all, u_items_6h, u_items_12h, u_items_24h, u_items_3d, u_items_5d,
  u_buy_share, u_favorite_share,
  u_items_bought_all, u_items_bought_24h, u_items_bought_3d, u_items_bought_5d,
  u_categories_all, u_categories_24h, u_categories_3d, u_categories_5d,
  u_items_bought_all / (u_items_all::DOUBLE + 0.1::DOUBLE) AS u_conversion_all,
  u_items_bought_24h / (u_items_24h::DOUBLE + 0.1::DOUBLE) AS u_conversion_24h,
  u_items_bought_3d / (u_items_3d::DOUBLE + 0.1::DOUBLE) AS u_conversion_3d,
  u_items_bought_5d / (u_items_5d::DOUBLE + 0.1::DOUBLE) AS u_conversion_5d,
  u_categories_all / (u_items_all::DOUBLE + 0.1::DOUBLE) AS u_category_diversity_all,
  u_categories_24h / (u_items_24h::DOUBLE + 0.1::DOUBLE) AS u_category_diversity_24h,
  u_categories_3d / (u_items_3d::DOUBLE + 0.1::DOUBLE) AS u_category_diversity_3d,
  u_categories_5d / (u_items_5d::DOUBLE + 0.1::DOUBLE) AS u_category_diversity_5d
FROM (
  SELECT user_id,
    {_totals('u_')},
    MAX("offset") AS u_last_event,
    {_last('u_', 'last_buy', 4)}, {_last('u_', 'last_favorite', 2)}, {_last('u_', 'last_cart', 3)},
    MIN("offset") AS u_first_event,
    COALESCE(MIN(CASE WHEN behavior = 4 THEN "offset" END), 0) AS u_first_buy,
    {_counts('u_', [("clicks", ["6h", "12h", "24h", "3d", "5d"]), ("buys", ["24h", "3d", "5d"]),
                    ("favorites", ["6h", "12h", "24h", "3d", "5d"]),
                    ("carts", ["6h", "12h", "18h", "24h"])])},
    {_distinct('u_items', 'item_id', _ALL6)},
    {_shares('u_')},
    {_distinct('u_items_bought', 'item_id', _ALL4, 'behavior = 4')},
    {_distinct('u_categories', 'category', _ALL4)}
  FROM win GROUP BY user_id
) t
"""


def _subset(sql: str, keys: str, cols: list[str]) -> str:
    return f"SELECT {keys}, {', '.join(cols)} FROM (\n{sql}\n) block"


_PAIR_KEYS = "user_id, item_id, category"
_H6 = ["6h", "12h", "18h", "24h", "3d", "5d"]

PAIR_TOTALS_SQL = _subset(PAIR_FEATURES_SQL, _PAIR_KEYS,
                          ["ui_events", "ui_buys", "ui_favorites", "ui_carts"])
PAIR_RECENCY_SQL = _subset(PAIR_FEATURES_SQL, _PAIR_KEYS,
                           ["ui_first_event", "ui_last_event", "ui_first_buy", "ui_last_buy",
                            "ui_last_favorite", "ui_last_cart"])
PAIR_TRAILING_COUNTS_SQL = _subset(
    PAIR_FEATURES_SQL, _PAIR_KEYS,
    [f"ui_clicks_{h}" for h in _H6] + [f"ui_buys_{h}" for h in ["24h", "3d", "5d"]]
    + [f"ui_favorites_{h}" for h in _H6] + [f"ui_carts_{h}" for h in ["6h", "12h", "18h", "24h"]])
PAIR_ACTIVE_HOURS_SQL = _subset(PAIR_FEATURES_SQL, _PAIR_KEYS,
                                [f"ui_active_hours_{h}" for h in _ALL6])
PAIR_BEHAVIOR_SHARES_SQL = _subset(PAIR_FEATURES_SQL, _PAIR_KEYS,
                                   ["ui_buy_share", "ui_favorite_share"])

ITEM_TOTALS_SQL = _subset(ITEM_FEATURES_SQL, "item_id",
                          ["i_events", "i_buys", "i_favorites", "i_carts"])
ITEM_RECENCY_SQL = _subset(ITEM_FEATURES_SQL, "item_id",
                           ["i_last_event", "i_last_buy", "i_last_favorite", "i_last_cart"])
ITEM_TRAILING_COUNTS_SQL = _subset(
    ITEM_FEATURES_SQL, "item_id",
    ["i_clicks_12h", "i_clicks_24h", "i_clicks_3d", "i_clicks_5d", "i_buys_24h", "i_buys_3d",
     "i_buys_5d", "i_favorites_24h", "i_favorites_3d", "i_favorites_5d", "i_carts_24h"])
ITEM_DISTINCT_USERS_SQL = _subset(ITEM_FEATURES_SQL, "item_id", [f"i_users_{h}" for h in _ALL6])
ITEM_DISTINCT_BUYERS_SQL = _subset(ITEM_FEATURES_SQL, "item_id", [f"i_buyers_{h}" for h in _ALL6])
ITEM_BEHAVIOR_SHARES_SQL = _subset(ITEM_FEATURES_SQL, "item_id", ["i_buy_share", "i_favorite_share"])
ITEM_CONVERSION_SQL = _subset(ITEM_FEATURES_SQL, "item_id", [f"i_conversion_{h}" for h in _ALL6])

USER_TOTALS_SQL = _subset(USER_FEATURES_SQL, "user_id",
                          ["u_events", "u_buys", "u_favorites", "u_carts"])
USER_RECENCY_SQL = _subset(USER_FEATURES_SQL, "user_id",
                           ["u_last_event", "u_last_buy", "u_last_favorite", "u_last_cart",
                            "u_first_event", "u_first_buy"])
USER_TRAILING_COUNTS_SQL = _subset(
    USER_FEATURES_SQL, "user_id",
    ["u_clicks_6h", "u_clicks_12h", "u_clicks_24h", "u_clicks_3d", "u_clicks_5d", "u_buys_24h",
     "u_buys_3d", "u_buys_5d", "u_favorites_6h", "u_favorites_12h", "u_favorites_24h",
     "u_favorites_3d", "u_favorites_5d", "u_carts_6h", "u_carts_12h", "u_carts_18h", "u_carts_24h"])
USER_DISTINCT_ITEMS_SQL = _subset(USER_FEATURES_SQL, "user_id", [f"u_items_{h}" for h in _ALL6])
USER_DISTINCT_PURCHASES_SQL = _subset(USER_FEATURES_SQL, "user_id",
                                      [f"u_items_bought_{h}" for h in _ALL4])
USER_DISTINCT_CATEGORIES_SQL = _subset(USER_FEATURES_SQL, "user_id",
                                       [f"u_categories_{h}" for h in _ALL4])
USER_BEHAVIOR_SHARES_SQL = _subset(USER_FEATURES_SQL, "user_id", ["u_buy_share", "u_favorite_share"])
USER_CONVERSION_SQL = _subset(USER_FEATURES_SQL, "user_id", [f"u_conversion_{h}" for h in _ALL4])
USER_CATEGORY_DIVERSITY_SQL = _subset(USER_FEATURES_SQL, "user_id",
                                      [f"u_category_diversity_{h}" for h in _ALL4])
