"""Location operators: regions, latest and modal locations, and affinities.

A region is the first five characters of a geohash.  Affinity is a common
prefix length (higher means closer); geohashes are never decoded.  Ties are
pinned so results do not depend on shuffle order: "latest" takes the greatest
(hour, geohash) and "modal" the smallest region among the most frequent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.affinity import item_prefixes, shared_prefix
from ..functions.columns import KEY, known_geohash, region


def assign_regions(actions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every distinct known geohash of the log and the catalog with its region."""
    hashes = (actions.select(known_geohash("geohash").alias("geohash"))
              .union(catalog.select(known_geohash("geohash").alias("geohash")))
              .filter(F.col("geohash").isNotNull())
              .distinct())
    return hashes.select("geohash", region("geohash").alias("region"))


def item_region_rows(catalog: DataFrame) -> DataFrame:
    """Distinct (item, region) pairs of the catalog's known locations."""
    return (catalog.select("item_id", region("geohash").alias("region"))
            .filter(F.col("region").isNotNull()).distinct())


def item_regions(catalog: DataFrame) -> DataFrame:
    """Per catalog item with a known location, its sorted distinct regions."""
    return (item_region_rows(catalog).groupBy("item_id")
            .agg(F.sort_array(F.collect_list("region")).alias("regions")))


def item_geohashes(catalog: DataFrame) -> DataFrame:
    """Per catalog item, all known full geohashes, repeats kept, sorted; items
    without a known location get an empty array."""
    return catalog.groupBy("item_id").agg(
        F.sort_array(F.collect_list(known_geohash("geohash"))).alias("geohashes"))


def user_latest_geohash(candidates: DataFrame) -> DataFrame:
    """Per window user, the latest known geohash (null if never located).

    ``candidates`` have their ``latest_location``, and a user's is the greatest."""
    return candidates.groupBy("user_id").agg(F.max("latest_location").alias("latest")).select(
        "user_id", F.col("latest.geohash").alias("geohash"))


def user_latest_region(candidates: DataFrame) -> DataFrame:
    return user_latest_geohash(candidates).select("user_id", region("geohash").alias("region"))


def user_modal_region(located: DataFrame) -> DataFrame:
    """Per located user, the region of most located window rows, smallest on
    ties.  ``located`` is the period's located activity."""
    per_region = (located.select("user_id", region("geohash").alias("region"), "n")
                  .groupBy("user_id", "region").agg(F.sum("n").alias("n")))
    return (per_region.groupBy("user_id")
            .agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("region"))).alias("modal"))
            .select("user_id", F.col("modal.region").alias("region")))


def user_regions(candidates: DataFrame, located: DataFrame) -> DataFrame:
    """Per window user: the latest and the modal region."""
    modal = user_modal_region(located).withColumnRenamed("region", "modal_region")
    return user_latest_region(candidates).withColumnRenamed("region", "latest_region").join(modal, "user_id", "left")


def pair_region() -> Column:
    """The region of a candidate's own latest location."""
    return region(F.col("latest_location.geohash"))


def pair_latest_region(candidates: DataFrame) -> DataFrame:
    return candidates.select(*KEY, pair_region().alias("region"))


def candidate_regions(candidates: DataFrame, located: DataFrame) -> DataFrame:
    """Per candidate: the user's latest and modal regions and its own latest."""
    return candidates.select(*KEY, pair_region().alias("pair_region")).join(
        user_regions(candidates, located), "user_id", "inner")


REGION_FEATURES = [("latest_region", "geo_latest_affinity"),
                   ("modal_region", "geo_modal_affinity"),
                   ("pair_region", "geo_pair_affinity")]


def region_prefixes(catalog: DataFrame) -> DataFrame:
    """Per item with a catalog region, the prefixes that ``affinities`` compares with."""
    return item_prefixes(item_region_rows(catalog), target="region")


def affinities(columns: list[tuple[str, str]] = REGION_FEATURES) -> list[Column]:
    """For each (region column, output) pair, the best prefix match of that region
    against the ``prefixes`` of the row's item (0 when either is unknown)."""
    return [shared_prefix(F.col("prefixes"), F.col(column)).alias(name) for column, name in columns]


def region_affinities(regions: DataFrame, catalog: DataFrame,
                      columns: list[tuple[str, str]] = REGION_FEATURES) -> DataFrame:
    """The affinities per candidate from a ``candidate_regions`` table."""
    return regions.join(region_prefixes(catalog), "item_id", "left").select(*KEY, *affinities(columns))


def pair_geohash_with_fallback(candidates: DataFrame) -> DataFrame:
    """Per candidate, its own latest known geohash, else the user's latest."""
    users = user_latest_geohash(candidates).withColumnRenamed("geohash", "user_geohash")
    own = candidates.select(*KEY, F.col("latest_location.geohash").alias("own_geohash"))
    return own.join(users, "user_id", "inner").select(
        *KEY, F.coalesce("own_geohash", "user_geohash").alias("geohash"),
        F.col("own_geohash").isNull().alias("from_user"))


def geohash_affinity(candidates: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per candidate, the longest common prefix of its fallback geohash with
    any known full geohash of the item in the catalog."""
    rows = pair_geohash_with_fallback(candidates).join(item_prefixes(catalog, target="geohash"), "item_id", "left")
    return rows.select(*KEY, *affinities([("geohash", "geo_geohash_affinity")]))


def imputed_item_regions(window: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per item seen in the window: its catalog regions, else the most
    frequent region of its located window rows (an empty list if none)."""
    per_region = (window.select("item_id", region("geohash").alias("region"))
                  .groupBy("item_id", "region").agg(F.count(F.lit(1)).alias("n")))
    modal = per_region.groupBy("item_id").agg(
        F.min(F.when(F.col("region").isNotNull(),
                     F.struct((-F.col("n")).alias("neg_n"), F.col("region"))))
        .alias("modal"))
    known = item_regions(catalog)
    joined = modal.join(known, "item_id", "left")
    imputed = F.when(F.col("modal").isNull(), F.array().cast("array<string>")) \
        .otherwise(F.array(F.col("modal.region")))
    return joined.select(
        "item_id",
        F.coalesce(F.col("regions"), imputed).alias("regions"),
        F.col("regions").isNull().alias("imputed"))


def user_location_trails(window: DataFrame) -> DataFrame:
    """Per window user, every (ts, geohash) of its window rows in time order."""
    return window.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("ts", "geohash"))).alias("trail"))
