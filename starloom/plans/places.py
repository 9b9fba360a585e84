"""Jobs over the list of requested places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.joins import bounded_broadcast
from starloom.operators.nearest import nearest_places
from starloom.session import checkpointed
from starloom.sources.tables import SourceTables


def nearest_reporting_city(spark: SparkSession, folder: str) -> DataFrame:
    """For every active place whose city has no fact, the nearest place whose city has some, to stand in for its readings.

    Places without a valid position are left out.
    """
    t = SourceTables(spark, folder)
    reporting = t.wh_city.join(t.wh_temperature.select("city_id").distinct(), "city_id", "left_semi").select(F.col("city_name").alias("city")).distinct()
    valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)  # NaN is above all numbers
    places = t.places.where(valid).select("place_id", "city", "active", "latitude", "longitude")
    reporting = bounded_broadcast(checkpointed(reporting))
    covered = places.join(reporting, "city", "left_semi")
    found = nearest_places(places.where("active").join(reporting, "city", "left_anti"), covered)
    names = covered.select(F.col("place_id").alias("near_place_id"), F.col("city").alias("near_city"))
    return found.join(names, "near_place_id").select("place_id", "near_place_id", "near_city", "distance_km")


# Reference SQL ---------------------------------------------------------------

NEAREST_REPORTING_CITY_SQL = """
WITH p AS (SELECT * FROM places WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
r AS (SELECT city_name FROM wh_city WHERE city_id IN (SELECT city_id FROM wh_temperature)),
c AS (SELECT * FROM p WHERE city IN (SELECT city_name FROM r)),
d AS (SELECT q.place_id, c.place_id AS near_place_id, c.city AS near_city,
             2 * 6371.0 * asin(least(1.0, sqrt(power(sin((radians(c.latitude) - radians(q.latitude)) / 2), 2)
               + cos(radians(q.latitude)) * cos(radians(c.latitude))
                 * power(sin((radians(c.longitude) - radians(q.longitude)) / 2), 2)))) AS distance_km
      FROM p q CROSS JOIN c WHERE q.active AND q.city NOT IN (SELECT city_name FROM r))
SELECT place_id, near_place_id, near_city, distance_km FROM d
QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY round(distance_km, 6), near_place_id) = 1"""
