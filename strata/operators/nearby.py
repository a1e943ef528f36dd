"""The nearest other places within a distance, by cells of a grid over the globe."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir

EARTH_KM = 6371.0
#: While a cell holds more places than this, places are first looked for at a quarter of the distance.
CROWD = 200


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance of points in degrees, rounded to metres."""
    a = F.sin(F.radians(lat2 - lat1) / 2) ** 2
    b = F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.sin(F.radians(lon2 - lon1) / 2) ** 2
    return F.round(2 * EARTH_KM * F.asin(F.sqrt(F.least(a + b, F.lit(1.0)))), 3)


def _columns(band: Column, height: float) -> Column:
    """Cells of a band of latitude: as many as keep them at least as wide as high, fewer towards the poles."""
    edge = F.greatest(F.abs(band * height), F.abs((band + 1) * height))
    return F.greatest(F.floor(F.cos(F.radians(F.least(edge, F.lit(90.0)))) * 360 / height), F.lit(1))


def _cell(longitude: Column, columns: Column) -> Column:
    return F.floor((longitude + 180) / 360 * columns)


def _within(asking: DataFrame, places: DataFrame, km: float) -> DataFrame:
    """Every place at most ``km`` from those asking; both have ``id, lat, lon``."""
    height = math.degrees((km + 0.001) / EARTH_KM)
    band = F.floor(F.col("lat") / height)
    held = places.select(F.col("id").alias("other"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), band.alias("band"))
    held = held.withColumn("cell", _cell(F.col("lon2"), _columns(F.col("band"), height)) % _columns(F.col("band"), height))

    # How far the circle reaches east and west; around a pole, everywhere.
    reach = F.sin(F.radians(F.lit(height))) / F.cos(F.radians("lat"))
    reach = F.when(F.abs("lat") + height < 90, F.degrees(F.asin(F.least(reach, F.lit(1.0))))).otherwise(180.0)
    asked = asking.select("*", reach.alias("reach"), F.explode(F.sequence(band - 1, band + 1)).alias("band"))
    columns = _columns(F.col("band"), height)
    west, east = _cell(F.col("lon") - F.col("reach"), columns), _cell(F.col("lon") + F.col("reach"), columns)
    cells = F.array_distinct(F.transform(F.sequence(west, F.least(east, west + columns - 1)), lambda c: F.pmod(c, columns)))
    pairs = asked.withColumn("cell", F.explode(cells)).join(held, ["band", "cell"])
    pairs = pairs.withColumn("km", distance_km(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2")))
    return pairs.where((F.col("km") <= km) & (F.col("id") != F.col("other"))).select("id", "lat", "lon", "other", "km")


def nearest(places: DataFrame, id_col: str, latitude: str, longitude: str, km: float = 10.0, n: int = 5) -> DataFrame:
    """``id, place, neighbour_id, distance_km``: for each place its ``n`` nearest others within ``km``.

    Ties go to the smaller id. Coordinates are degrees; rows with a null or impossible one are left
    out. ``id_col`` is unique. Distances hold across the 180th meridian and at the poles.

    Places are paired only with those in cells around them. Where cells are crowded, a smaller
    circle is searched first, and only places with fewer than ``n`` neighbours in it go on to a
    larger one. Of places at the very same point, only the first can be among anyone's nearest.
    """
    ensure_checkpoint_dir(places.sparkSession)
    lat, lon = F.col(latitude).cast("double"), F.col(longitude).cast("double")
    left = places.select(F.col(id_col).alias("id"), lat.alias("lat"), lon.alias("lon"))
    left = left.where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)).checkpoint()
    point = Window.partitionBy("lat", "lon").orderBy("id")
    held = left.withColumn("nth", F.row_number().over(point)).where(F.col("nth") <= n + 1).drop("nth").checkpoint()

    steps = [km]
    while True:
        height = math.degrees(steps[-1] / EARTH_KM)
        band = F.floor(F.col("lat") / height)
        cells = held.groupBy(band, _cell(F.col("lon"), _columns(band, height))).count()
        if (cells.agg(F.max("count")).first()[0] or 0) <= CROWD or steps[-1] < 0.005:
            break
        steps.append(steps[-1] / 4)

    found = None
    order = Window.partitionBy("id").orderBy("km", "other")
    for radius in reversed(steps):
        near = _within(left, held, radius).withColumn("place", F.row_number().over(order)).where(F.col("place") <= n)
        if radius < km:
            near = near.checkpoint()
            full = near.where(F.col("place") == n).select("id")
            left = left.join(full, "id", "left_anti").checkpoint()
            near = near.join(full, "id", "left_semi")
        found = near if found is None else found.unionByName(near)
    return found.select("id", "place", F.col("other").alias("neighbour_id"), F.col("km").cast("decimal(9,3)").alias("distance_km"))
