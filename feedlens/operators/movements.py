"""Accounts that post from places too far apart for one traveller."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
PLACE = ("time", "latitude", "longitude")


def distance_km(latitude: Column, longitude: Column, to_latitude: Column, to_longitude: Column) -> Column:
    """Great-circle distance between two points given in degrees."""
    half = F.sin(F.radians(to_latitude - latitude) / 2), F.sin(F.radians(to_longitude - longitude) / 2)
    part = half[0] * half[0] + F.cos(F.radians(latitude)) * F.cos(F.radians(to_latitude)) * half[1] * half[1]
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def location_jumps(places: DataFrame, least_km: float = 100, km_per_hour: float = 1000) -> DataFrame:
    """Neighbouring posts of one poster that are over ``least_km`` apart and need more than ``km_per_hour``.

    places: columns poster_name, time, latitude and longitude, none of them NULL.
    Equal rows count once. A poster's rows are ordered by time, latitude and longitude.

    Neighbours are compared within each month of a poster. Where a month begins, the
    last row before it comes from a table with one row for each poster and month. So
    no task has to order all rows of a very active poster.
    """
    month = F.date_trunc("month", "time").alias("month")
    rows = places.select("poster_name", *PLACE).distinct().select("poster_name", month, F.struct(*PLACE).alias("to"))
    within = Window.partitionBy("poster_name", "month").orderBy("to")
    inside = rows.select("poster_name", F.lag("to").over(within).alias("from"), "to")
    months = rows.groupBy("poster_name", "month").agg(F.min("to").alias("first"), F.max("to").alias("last"))
    between = Window.partitionBy("poster_name").orderBy("month")
    across = months.select("poster_name", F.lag("last").over(between).alias("from"), F.col("first").alias("to"))
    pairs = inside.union(across).where(F.col("from").isNotNull()).withColumn(
        "distance_km", distance_km(*(F.col(f"{end}.{part}") for end in ("from", "to") for part in PLACE[1:])))
    hours = (F.unix_micros("to.time") - F.unix_micros("from.time")) / 3_600_000_000
    return (pairs.where((F.col("distance_km") > least_km) & (F.col("distance_km") > km_per_hour * hours))
            .select("poster_name", *[F.col(f"{end}.{part}").alias(f"{end}_{part}") for end in ("from", "to") for part in PLACE],
                    "distance_km"))
