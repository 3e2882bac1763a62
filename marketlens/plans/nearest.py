"""The nearest sellers of each customer area, found by narrowing a grid of cells.

Places are points on a unit sphere, and a grid of cubes divides the space
around it.  Every area starts with the whole grid and passes to ever smaller
cubes.  At each step it keeps only those that may hold one of its nearest
sellers, judged by how many sellers the closer cubes are sure to hold.  An area
therefore looks at a handful of cubes a step, however far away or crowded its
sellers are, and straight lines through the sphere order places as distances
along its surface do.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.geo import haversine_km
from marketlens.plans.reports import geolocation_per_prefix, seller_coordinates
from marketlens.session import shared_dir

# The smallest cubes are 2 / 2**12 of the radius wide, about 3 km; each step halves the width twice.
BITS, STEP = 12, 2
AXES = ("x", "y", "z")
# About 6 m: more than what rounding distances to metres can reorder.
SLACK = 1e-6


def _located(places: DataFrame) -> DataFrame:
    """Places with usable coordinates, and the point on the unit sphere of each."""
    lat, lng = F.radians("latitude"), F.radians("longitude")
    known = places.where("latitude is not null and longitude is not null and not isnan(latitude + longitude)")
    return known.select("*", (F.cos(lat) * F.cos(lng)).alias("x"), (F.cos(lat) * F.sin(lng)).alias("y"),
                        F.sin(lat).alias("z"))


def _cube(bits: int) -> Column:
    """Number of the cube that a point lies in, among ``2**bits`` along each axis."""
    along = [F.least(F.floor((F.col(a) + 1) * 2 ** (bits - 1)), F.lit(2**bits - 1)) for a in AXES]
    return reduce(lambda number, a: number * 2**BITS + a, along)


def _distances(bits: int) -> tuple[Column, Column]:
    """Straight distance from a point to the nearest and the farthest spot of ``cube``."""
    near, far = F.lit(0.0), F.lit(0.0)
    for place, axis in enumerate(reversed(AXES)):
        low = F.shiftright("cube", BITS * place).bitwiseAND(2**BITS - 1) * 2.0 ** (1 - bits) - 1
        below, above = low - F.col(axis), F.col(axis) - low - 2.0 ** (1 - bits)
        near += F.pow(F.greatest(below, above, F.lit(0.0)), 2)
        far += F.pow(F.greatest(-below, -above), 2)
    return F.sqrt(near), F.sqrt(far)


def nearest_sellers(customers: DataFrame, sellers: DataFrame, geo: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` nearest sellers of each ZIP prefix that has customers, nearest first.

    Distances are rounded to metres and ties go to the smaller seller id.
    Prefixes and sellers without coordinates take no part.
    """
    shared_dir(geo.sparkSession)
    first_of_place = Window.partitionBy("latitude", "longitude").orderBy("seller_id")
    # Of sellers at one place, only the first n can be among anybody's n nearest.
    shops = (_located(seller_coordinates(sellers, geo)).withColumn("place", F.row_number().over(first_of_place))
             .where(F.col("place") <= n).drop("place", "seller_zip_code_prefix").checkpoint())
    prefixes = customers.select(F.col("customer_zip_code_prefix").alias("zip_code_prefix")).distinct()
    areas = _located(geolocation_per_prefix(geo).select("zip_code_prefix", "latitude", "longitude")
                     .join(prefixes, "zip_code_prefix"))

    of_area = Window.partitionBy("zip_code_prefix")
    looking = areas.withColumn("within", F.lit(0).cast("long"))
    for bits in range(STEP, BITS + 1, STEP):
        within = _cube(bits - STEP) if bits > STEP else F.lit(0).cast("long")
        cubes = shops.groupBy(within.alias("within"), _cube(bits).alias("cube")).agg(F.count(F.lit(1)).alias("shops"))
        near, far = _distances(bits)
        surely = F.sum("shops").over(of_area.orderBy("far"))
        looking = (looking.join(cubes, "within").withColumns({"near": near, "far": far})
                   .withColumn("enough", F.when(surely >= n, F.col("far")))
                   .withColumn("reach", F.min("enough").over(of_area))
                   .where(F.col("reach").isNull() | (F.col("near") <= F.col("reach") + SLACK))
                   .select(*areas.columns, F.col("cube").alias("within")))

    found = (looking.select("zip_code_prefix", "within", F.col("latitude").alias("lat"), F.col("longitude").alias("lng"))
             .join(shops.withColumn("within", _cube(BITS)), "within")
             .withColumn("distance_km", F.round(haversine_km(F.col("lat"), F.col("lng"), F.col("latitude"),
                                                             F.col("longitude")), 3)))
    return (found.withColumn("rank", F.row_number().over(of_area.orderBy("distance_km", "seller_id")))
            .where(F.col("rank") <= n).select("zip_code_prefix", "rank", "seller_id", "distance_km"))


# Equivalent SQL (DuckDB dialect): all pairs.
NEAREST_SELLERS_SQL = """
WITH places AS (
  SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
  FROM geolocation WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL GROUP BY 1),
located AS (SELECT * FROM places WHERE NOT isnan(lat) AND NOT isnan(lng)),
areas AS (SELECT * FROM located WHERE zip IN (SELECT customer_zip_code_prefix FROM customers)),
shops AS (SELECT seller_id, lat, lng FROM sellers JOIN located ON zip = seller_zip_code_prefix),
pairs AS (
  SELECT zip, seller_id, round(2 * 6371.0 * asin(least(1.0, sqrt(
      pow(sin(radians(s.lat - a.lat) / 2), 2)
      + cos(radians(a.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lng - a.lng) / 2), 2)))), 3) AS distance_km
  FROM areas a CROSS JOIN shops s)
SELECT zip AS zip_code_prefix,
       CAST(row_number() OVER (PARTITION BY zip ORDER BY distance_km, seller_id) AS INTEGER) AS rank,
       seller_id, distance_km
FROM pairs QUALIFY rank <= 5
"""
