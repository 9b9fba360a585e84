"""The nearest-place search against reference SQL and a plain comparison of all pairs."""

import math
import random

import pytest

from starloom.operators.nearest import nearest_places
from starloom.plans import places
from tests.oracle import assert_same, duck_result

SCHEMA = "place_id long, latitude double, longitude double"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, root, scale):
    folder = f"{root}/{scale}"
    got = places.nearest_reporting_city(spark, folder)
    expected = duck_result(folder, places.NEAREST_REPORTING_CITY_SQL)
    assert len(expected) > 0
    assert_same(got, expected, rel=1e-7)


def km(a, b):
    (p, q), (r, s) = (map(math.radians, x[1:]) for x in (a, b))
    half = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(half)))


def test_crowded_targets_poles_and_the_date_line(spark):
    rng = random.Random(8)
    targets = [(i, 40 + rng.random() / 50, -74 + rng.random() / 50) for i in range(300)]  # a crowd in one city
    targets += [(300 + i, rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(60)]
    targets += [(500, 10.0, 180.0), (499, 10.0, -180.0), (600, 90.0, 5.0), (700, *targets[3][1:])]
    asked = [(1000 + i, rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(80)]
    asked += [(2000, 10.0, 179.9), (2001, 90.0, -100.0), (2002, *targets[3][1:]), (2003, 40.5, -74.0)]
    got = nearest_places(spark.createDataFrame(asked, SCHEMA), spark.createDataFrame(targets, SCHEMA)).collect()
    expected = {a[0]: min((round(km(a, t), 6), t[0]) for t in targets) for a in asked}
    assert {r["place_id"]: r["near_place_id"] for r in got} == {a: near for a, (_, near) in expected.items()}
    assert {r["place_id"]: r["distance_km"] for r in got} == pytest.approx({a: far for a, (far, _) in expected.items()}, abs=1e-5)


def test_no_targets(spark):
    assert nearest_places(spark.createDataFrame([(1, 0.0, 0.0)], SCHEMA), spark.createDataFrame([], SCHEMA)).collect() == []
