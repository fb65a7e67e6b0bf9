"""Point-in-time behaviour features at three grains: candidate, item and user.

All three blocks come from one per-candidate summary, itself built from the
hour-grain activity table (``operators.activity``):

    log rows    --(user, item, category, hour)-> hourly activity
                --(user, item, category)-------> candidate summary  -> pair block
                                                                    -> item block
                                                                    -> user block
                --(user, category)-------------> user-category ages -> user block

The log is dealt by user and item once, which serves the first two steps.  The item
and user blocks are aggregated in each map task first, so hot keys (the flash-sale
item, the crawler account) are combined before anything is shuffled.  Exact distinct
counts over nested trailing horizons use one fact: a value is inside horizon
``h`` exactly when its smallest age is ``<= h``.  Taking ``min(age)`` per
(entity, value) and then ``count_if(min_age <= h)`` needs no ``Expand`` and no
per-horizon distinct aggregation.

Offsets count hours from the window start (larger is more recent); ages count
hours back from the window end, from 1.  Missing recency offsets stay null
through the rollups and become 0 only in the final projections.

Each block is first a table of counts; shares and conversions follow from them by
``feature_values``.  Joins carry only the counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import KEY, safe_ratio
from ..periods import Period

# Trailing horizons in hours; "all" is the whole window.
HORIZONS = {"6h": 6, "12h": 12, "18h": 18, "24h": 24, "3d": 72, "5d": 120}

# Behavior codes of the log.
BEHAVIORS = {"clicks": 1, "favorites": 2, "carts": 3, "buys": 4}

# Trailing-count columns of each block, in output order: (behavior, horizons).
PAIR_TRAILING = [("clicks", ["6h", "12h", "18h", "24h", "3d", "5d"]),
                 ("buys", ["24h", "3d", "5d"]),
                 ("favorites", ["6h", "12h", "18h", "24h", "3d", "5d"]),
                 ("carts", ["6h", "12h", "18h", "24h"])]
ITEM_TRAILING = [("clicks", ["12h", "24h", "3d", "5d"]),
                 ("buys", ["24h", "3d", "5d"]),
                 ("favorites", ["24h", "3d", "5d"]),
                 ("carts", ["24h"])]
USER_TRAILING = [("clicks", ["6h", "12h", "24h", "3d", "5d"]),
                 ("buys", ["24h", "3d", "5d"]),
                 ("favorites", ["6h", "12h", "24h", "3d", "5d"]),
                 ("carts", ["6h", "12h", "18h", "24h"])]

# Horizons of the exact distinct counts.
WIDE_HORIZONS = ["all", "6h", "12h", "24h", "3d", "5d"]
NARROW_HORIZONS = ["all", "24h", "3d", "5d"]

# Recency offsets: (name, behavior or None for any, "min" or "max").
PAIR_RECENCY = [("first_event", None, "min"), ("last_event", None, "max"),
                ("first_buy", "buys", "min"), ("last_buy", "buys", "max"),
                ("last_favorite", "favorites", "max"), ("last_cart", "carts", "max")]
ITEM_RECENCY = ["last_event", "last_buy", "last_favorite", "last_cart"]
USER_RECENCY = ["last_event", "last_buy", "last_favorite", "last_cart",
                "first_event", "first_buy"]

TOTALS = ["events", "buys", "favorites", "carts"]


def _trailing_names(spec) -> list[str]:
    return [f"{b}_{h}" for b, hs in spec for h in hs]


# The candidate summary carries every trailing count any block needs.
SUMMARY_TRAILING = _trailing_names(PAIR_TRAILING)
assert set(_trailing_names(ITEM_TRAILING)) <= set(SUMMARY_TRAILING)
assert set(_trailing_names(USER_TRAILING)) <= set(SUMMARY_TRAILING)


def _within(h: str) -> Column:
    return F.lit(True) if h == "all" else F.col("age") <= F.lit(HORIZONS[h])


def candidate_summary(hourly: DataFrame, period: Period) -> DataFrame:
    """One row per candidate with raw (nullable) recency offsets, totals,
    trailing counts, active hours, smallest ages and ``latest_location``, the
    greatest (offset, geohash) among its located rows.

    An item logged under two categories counts once in distinct-user and
    distinct-item counts: ``item_age`` and ``item_buy_age`` are the smallest ages
    over all categories of the item, on one row of each user and item.

    ``hourly`` is the period's hour-grain activity (``activity.for_period``):
    one row per (candidate, hour) with counts per behavior and its age."""
    offset = F.lit(period.hours) - F.col("age")

    def of(behavior: str | None, value: Column) -> Column:
        return value if behavior is None else F.when(F.col(f"n_{behavior}") > 0, value)

    aggs = [F.sum("n_events").alias("events")]
    aggs += [F.sum(f"n_{b}").alias(b) for b in ("buys", "favorites", "carts")]
    for name, behavior, fn in PAIR_RECENCY:
        agg = F.min if fn == "min" else F.max
        aggs.append(agg(of(behavior, offset)).alias(name))
    for b, hs in PAIR_TRAILING:
        for h in hs:
            aggs.append(F.sum(F.when(_within(h), F.col(f"n_{b}")).otherwise(F.lit(0)))
                        .alias(f"{b}_{h}"))
    aggs += [F.count_if(_within(h)).alias(f"active_hours_{h}") for h in WIDE_HORIZONS]
    aggs += [F.min("age").alias("min_age"),
             F.min(of("buys", F.col("age"))).alias("min_buy_age"),
             F.max(F.when(F.col("geohash").isNotNull(), F.struct("offset", "geohash"))).alias("latest_location")]
    item = Window.partitionBy("user_id", "item_id")
    first = F.col("category").eqNullSafe(F.min("category").over(item))
    return hourly.groupBy(*KEY).agg(*aggs).withColumns({
        "item_age": F.when(first, F.min("min_age").over(item)),
        "item_buy_age": F.when(first, F.min("min_buy_age").over(item))})


def _zero_if_null(value: str | Column) -> Column:
    return F.coalesce(F.col(value) if isinstance(value, str) else value, F.lit(0).cast("bigint"))


def pair_counts(summary: DataFrame, more: Sequence[Column] = ()) -> DataFrame:
    """The counts and offsets of the candidate block (``ui_`` columns), and ``more``."""
    return summary.select(
        *KEY, *[F.col(t).alias(f"ui_{t}") for t in TOTALS],
        *[_zero_if_null(name).alias(f"ui_{name}") for name, _, _ in PAIR_RECENCY],
        *[F.col(n).alias(f"ui_{n}") for n in _trailing_names(PAIR_TRAILING)],
        *[F.col(f"active_hours_{h}").alias(f"ui_active_hours_{h}") for h in WIDE_HORIZONS], *more)


def pair_features(summary: DataFrame) -> DataFrame:
    """The 37-column candidate block (``ui_`` columns)."""
    return pair_counts(summary).select(*KEY, *feature_values("pair"))


_LATEST = ["last_event", "last_buy", "last_favorite", "last_cart"]
_EARLIEST = ["first_event", "first_buy"]


def _count_within(age_col: str, h: str) -> Column:
    if h == "all":
        return F.count(F.col(age_col))
    return F.count_if(F.col(age_col) <= F.lit(HORIZONS[h]))


def item_counts(summary: DataFrame) -> DataFrame:
    """The counts and offsets of the item block (``i_`` columns)."""
    return summary.groupBy("item_id").agg(
        *[F.sum(c).alias(f"i_{c}") for c in TOTALS + _trailing_names(ITEM_TRAILING)],
        *[_zero_if_null(F.max(c)).alias(f"i_{c}") for c in ITEM_RECENCY],
        *[_count_within("item_age", h).alias(f"i_users_{h}") for h in WIDE_HORIZONS],
        *[_count_within("item_buy_age", h).alias(f"i_buyers_{h}") for h in WIDE_HORIZONS])


def item_features(summary: DataFrame) -> DataFrame:
    """The 39-column item block (``i_`` columns), over all users."""
    return item_counts(summary).select("item_id", *feature_values("item"))


def user_category_counts(summary: DataFrame) -> DataFrame:
    """Distinct categories touched per user, over the narrow horizons."""
    per_category = summary.groupBy("user_id", "category").agg(F.min("min_age").alias("min_age"))
    return per_category.groupBy("user_id").agg(
        *[_count_within("min_age", h).alias(f"u_categories_{h}") for h in NARROW_HORIZONS])


def user_counts(summary: DataFrame) -> DataFrame:
    """The counts and offsets of the user block (``u_`` columns)."""
    counts = summary.groupBy("user_id").agg(
        *[F.sum(c).alias(f"u_{c}") for c in TOTALS + _trailing_names(USER_TRAILING)],
        *[_zero_if_null(F.max(c)).alias(f"u_{c}") for c in _LATEST],
        *[_zero_if_null(F.min(c)).alias(f"u_{c}") for c in _EARLIEST],
        *[_count_within("item_age", h).alias(f"u_items_{h}") for h in WIDE_HORIZONS],
        *[_count_within("item_buy_age", h).alias(f"u_items_bought_{h}") for h in NARROW_HORIZONS])
    return counts.join(user_category_counts(summary), "user_id", "inner")


def user_features(summary: DataFrame) -> DataFrame:
    """The 51-column user block (``u_`` columns), over all items."""
    return user_counts(summary).select("user_id", *feature_values("user"))


def _ratios() -> dict[str, Column]:
    """The features that follow from others of their block."""
    c = F.col
    out = {f"{p}_{name}_share": safe_ratio(c(f"{p}_{name}s"), c(f"{p}_events"))
           for p in ("ui", "i", "u") for name in ("buy", "favorite")}
    out |= {f"i_conversion_{h}": c(f"i_buyers_{h}") / (c(f"i_users_{h}") + F.lit(1.0)) for h in WIDE_HORIZONS}
    for name, part in (("conversion", "items_bought"), ("category_diversity", "categories")):
        out |= {f"u_{name}_{h}": c(f"u_{part}_{h}") / (c(f"u_items_{h}") + F.lit(0.1)) for h in NARROW_HORIZONS}
    return out


def feature_values(block: str) -> list[Column]:
    """The block's features in output order, from its table of counts."""
    ratios = _ratios()
    return [ratios[name].alias(name) if name in ratios else F.col(name) for name in columns_of(block)]


def columns_of(block: str) -> list[str]:
    """Feature column names of a block, in output order."""
    if block == "pair":
        return (["ui_" + t for t in TOTALS] + ["ui_" + n for n, _, _ in PAIR_RECENCY]
                + ["ui_" + n for n in _trailing_names(PAIR_TRAILING)]
                + [f"ui_active_hours_{h}" for h in WIDE_HORIZONS]
                + ["ui_buy_share", "ui_favorite_share"])
    if block == "item":
        return (["i_" + t for t in TOTALS] + ["i_" + c for c in ITEM_RECENCY]
                + ["i_" + n for n in _trailing_names(ITEM_TRAILING)]
                + [f"i_users_{h}" for h in WIDE_HORIZONS]
                + ["i_buy_share", "i_favorite_share"]
                + [f"i_buyers_{h}" for h in WIDE_HORIZONS]
                + [f"i_conversion_{h}" for h in WIDE_HORIZONS])
    if block == "user":
        return (["u_" + t for t in TOTALS] + ["u_" + c for c in USER_RECENCY]
                + ["u_" + n for n in _trailing_names(USER_TRAILING)]
                + [f"u_items_{h}" for h in WIDE_HORIZONS]
                + ["u_buy_share", "u_favorite_share"]
                + [f"u_items_bought_{h}" for h in NARROW_HORIZONS]
                + [f"u_categories_{h}" for h in NARROW_HORIZONS]
                + [f"u_conversion_{h}" for h in NARROW_HORIZONS]
                + [f"u_category_diversity_{h}" for h in NARROW_HORIZONS])
    raise ValueError(block)
