"""Metres from people to items, from the geohashes of both."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import KEY

# The digits of a geohash in the order of their values.
DIGITS = "0123456789bcdefghjkmnpqrstuvwxyz"
EARTH_RADIUS_M = 6_371_000.0


def is_geohash(text: Column) -> Column:
    return text.rlike(rf"^[{DIGITS}]+\z")


def geohash_centre(geohash: Column) -> Column:
    """The middle of a geohash's cell as ``struct<lat, lon>``; null for a text that is none.

    Each digit cuts the cell by five bits that alternate between the two directions,
    so digits at even places cut longitude into 8 and latitude into 4, the others the
    reverse.
    """
    def cut(cell: Column, digit: Column) -> Column:
        value = F.call_function("instr", F.lit(DIGITS), digit) - 1
        bit = lambda n: F.shiftright(value, n).bitwiseAND(1)
        fine, coarse = bit(4) * 4 + bit(2) * 2 + bit(0), bit(3) * 2 + bit(1)
        wide = cell["wide"] / F.when(cell["even"], 8.0).otherwise(4.0)
        high = cell["high"] / F.when(cell["even"], 4.0).otherwise(8.0)
        return F.struct(
            (cell["lat"] + high * F.when(cell["even"], coarse).otherwise(fine)).alias("lat"),
            (cell["lon"] + wide * F.when(cell["even"], fine).otherwise(coarse)).alias("lon"),
            high.alias("high"), wide.alias("wide"), (~cell["even"]).alias("even"))

    world = F.struct(F.lit(-90.0).alias("lat"), F.lit(-180.0).alias("lon"), F.lit(180.0).alias("high"),
                     F.lit(360.0).alias("wide"), F.lit(True).alias("even"))
    centre = F.aggregate(F.split(geohash, ""), world, cut, lambda c: F.struct(
        (c["lat"] + c["high"] / 2).alias("lat"), (c["lon"] + c["wide"] / 2).alias("lon")))
    return F.when(is_geohash(geohash), centre)


def metres_between(a: Column, b: Column) -> Column:
    """The great-circle distance of two places."""
    lat_a, lat_b = F.radians(a["lat"]), F.radians(b["lat"])
    half = lambda x: F.pow(F.sin(x / 2), F.lit(2.0))
    share = half(lat_b - lat_a) + F.cos(lat_a) * F.cos(lat_b) * half(F.radians(b["lon"] - a["lon"]))
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.when(share > 1, 1.0).otherwise(share)))


def nearest_item_distance(candidates: DataFrame, catalog: DataFrame, located: DataFrame) -> DataFrame:
    """Per candidate, the whole metres from the user to the item's nearest place.

    ``candidates`` has the key and the user's ``geohash``; ``located`` has the window's
    rows ``n`` per candidate and known geohash.  An item without a catalog place
    (``source`` catalog) is taken to be where its visitors were on average (visits), else
    where those of its category were (category).  No pairs of places are written out: an
    item's distinct places stand in one row and are compared in place, so they have to
    fit in memory; most items have a few.
    """
    # The text is tested, not the place: Spark filters before it groups, and a place takes long to work out.
    known = is_geohash(F.col("geohash"))
    spots = catalog.where(known).select("item_id", "geohash").distinct().withColumn("spot", geohash_centre(F.col("geohash")))
    places = spots.groupBy("item_id").agg(F.collect_set("spot").alias("places"))
    visits = located.where(known).groupBy("item_id", "category", "geohash").agg(
        F.sum("n").alias("n")).withColumn("spot", geohash_centre(F.col("geohash")))
    sums = visits.groupBy("item_id", "category").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("spot.lat")).alias("lat"),
        F.sum(F.col("n") * F.col("spot.lon")).alias("lon"))
    middle = lambda key, name: sums.groupBy(key).agg(F.array(F.struct(
        (F.sum("lat") / F.sum("n")).alias("lat"), (F.sum("lon") / F.sum("n")).alias("lon"))).alias(name))
    joined = (candidates.join(places, "item_id", "left").join(middle("item_id", "visited"), "item_id", "left")
              .join(middle("category", "usual"), "category", "left"))
    source = F.when(F.col("places").isNotNull(), "catalog").when(F.col("visited").isNotNull(), "visits").when(
        F.col("usual").isNotNull(), "category")
    metres = F.array_min(F.transform(F.coalesce("places", "visited", "usual"),
                                     lambda spot: metres_between(F.col("here"), spot)))
    return joined.withColumn("here", geohash_centre(F.col("geohash"))).select(
        *KEY, source.alias("source"), F.round(metres).alias("metres"))
