"""Checks on packed ``[latitude, longitude]`` coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _parts(coords: Column | str) -> tuple[Column, Column]:
    coords = F.col(coords) if isinstance(coords, str) else coords
    return coords.getItem(0), coords.getItem(1)


def valid_coordinates(coords: Column | str) -> Column:
    """Both parts present, latitude in [-90, 90] and longitude in [-180, 180]."""
    lat, lon = _parts(coords)
    return (lat.isNotNull() & lon.isNotNull()
            & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0))


def coordinates_problem(coords: Column | str) -> Column:
    """'missing' when a part is NULL, 'out_of_range' when a part is impossible."""
    lat, lon = _parts(coords)
    return (F.when(lat.isNull() | lon.isNull(), F.lit("missing"))
            .when(~lat.between(-90.0, 90.0) | ~lon.between(-180.0, 180.0),
                  F.lit("out_of_range")))
