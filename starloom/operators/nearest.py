"""Nearest places on the globe, found by descending a grid instead of comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import bounded_broadcast
from starloom.session import checkpointed

EARTH_RADIUS_KM = 6371.0
#: Each level cuts a cell into 4 parts a side; at the last one cells are some 50 m wide.
_LEVELS = 9
_AXES = ("x", "y", "z")
#: Distances on the unit sphere that are this close count as equal: about a millimetre.
_EQUAL = 2e-10


def on_sphere(latitude: str, longitude: str) -> dict[str, Column]:
    """Coordinates of a position on the unit sphere, where neither poles nor the 180th meridian are special."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}


def great_circle_km(latitude: str, longitude: str, other_latitude: str, other_longitude: str) -> Column:
    """Haversine distance of two positions."""
    lat, other = F.radians(latitude), F.radians(other_latitude)
    half = F.pow(F.sin((other - lat) / 2), 2) + F.cos(lat) * F.cos(other) * F.pow(F.sin((F.radians(other_longitude) - F.radians(longitude)) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def _cell(level: int) -> Column:
    """The cell that holds a target at ``level``; the whole globe lies in one at level 0."""
    parts = [F.shiftright(f"cell_{a}", 2 * (_LEVELS - level)).cast("long") for a in _AXES]
    return F.shiftleft(parts[0], 40) + F.shiftleft(parts[1], 20) + parts[2]


def _length(parts: list[Column]) -> Column:
    return F.sqrt(sum(p * p for p in parts))


def nearest_places(places: DataFrame, targets: DataFrame) -> DataFrame:
    """(place_id, near_place_id, distance_km) of the nearest target of every place; both have place_id, latitude and longitude.

    Ties go to the smallest place_id.  Without targets there are no rows.  Coordinates must be numbers within their range.

    All places go down a grid of cells together.  At each level a place keeps
    only the cells that may hold something nearer than the best target known by
    then, which are a few around it however many targets there are.
    """
    most = 4**_LEVELS
    located = targets.select("place_id", "latitude", "longitude", *[c.alias(a) for a, c in on_sphere("latitude", "longitude").items()])
    located = checkpointed(located.select("*", *[F.least(F.floor((F.col(a) + 1) / 2 * most), F.lit(most - 1)).alias(f"cell_{a}") for a in _AXES]))
    near = places.select("place_id", *[c.alias(f"own_{a}") for a, c in on_sphere("latitude", "longitude").items()], F.lit(0).cast("long").alias("cell"))
    positions = located.select(*_AXES).distinct().count()
    for level in range(1, _LEVELS + 1):
        one = F.min(F.struct(*_AXES)).alias("one")
        bounds = [f(a).alias(f"{name}_{a}") for a in _AXES for name, f in (("least", F.min), ("most", F.max))]
        cells = checkpointed(located.groupBy(_cell(level - 1).alias("cell"), _cell(level).alias("inner")).agg(one, *bounds))
        gaps = [F.greatest(F.lit(0.0), F.col(f"least_{a}") - F.col(f"own_{a}"), F.col(f"own_{a}") - F.col(f"most_{a}")) for a in _AXES]
        own = ["place_id", *[f"own_{a}" for a in _AXES]]
        seen = near.join(bounded_broadcast(cells), "cell").select(
            *own, "inner", _length(gaps).alias("at_least"), _length([F.col(f"one.{a}") - F.col(f"own_{a}") for a in _AXES]).alias("known"))
        # the few cells of a place: its best known target, and each cell with the least distance there
        around = seen.groupBy(*own).agg(F.min("known").alias("best"), F.collect_list(F.struct("inner", "at_least")).alias("cells"))
        near = checkpointed(around.select(*own, "best", F.explode("cells").alias("at")).where(F.col("at.at_least") <= F.col("best") + _EQUAL)
                            .select(*own, F.col("at.inner").alias("cell")))
        if cells.count() == positions:
            break
    found = located.select(_cell(level).alias("cell"), F.col("place_id").alias("near_place_id"), "latitude", "longitude")
    own = places.select("place_id", F.col("latitude").alias("own_latitude"), F.col("longitude").alias("own_longitude"))
    distance = great_circle_km("own_latitude", "own_longitude", "latitude", "longitude")
    pairs = near.select("place_id", "cell").join(found, "cell").join(own, "place_id").withColumn("distance_km", distance)
    best = F.min(F.struct(F.round("distance_km", 6), "near_place_id", "distance_km")).alias("best")
    return pairs.groupBy("place_id").agg(best).select("place_id", "best.near_place_id", "best.distance_km")
