"""Temperature forecasts: quality against a plain computation of the usual value, later facts, and odd rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from starloom.operators.forecast import forecast_days, monthly_sums
from starloom.plans import dashboard, series
from tests.test_plans import plan_of

FIRST, LAST = dt.date(2025, 10, 1), dt.date(2025, 12, 31)
SCHEMA = "city_name string, country_name string, full_date date, temp double"


def by_day(frame):
    return {(r["city_name"], r["full_date"]): r["forecast"] for r in frame.collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_closer_than_the_usual_value(spark, root, scale):
    found = by_day(series.temperature_forecast(spark, f"{root}/{scale}"))
    facts = dashboard.load_report_frame(spark, f"{root}/{scale}").select("city_name", "full_date", "temp").toPandas().dropna()
    known, later = facts[facts.full_date < FIRST], facts[(facts.full_date >= FIRST) & (facts.full_date <= LAST)]
    assert set(found) == {(city, FIRST + dt.timedelta(k)) for city in set(known.city_name) for k in range(92)}
    assert all(math.isfinite(v) for v in found.values())
    month = known.full_date.map(lambda d: d.month)
    usual, level = known.groupby(["city_name", month]).temp.mean().to_dict(), known.groupby("city_name").temp.mean().to_dict()
    rows = [(c, d, t) for c, d, t in later.itertuples(index=False) if c in level]
    error = sum(abs(t - found[c, d]) for c, d, t in rows)
    assert 0 < error <= sum(abs(t - usual.get((c, d.month), level[c])) for c, d, t in rows)


def test_later_facts_play_no_part(spark, root):
    frame = dashboard.load_report_frame(spark, f"{root}/sf0.001")
    changed = frame.withColumn("temp", F.when(F.col("full_date") >= F.lit(FIRST), -50.0).otherwise(F.col("temp")))
    assert by_day(forecast_days(frame, FIRST, LAST)) == by_day(forecast_days(changed.repartition(3), FIRST, LAST))


def test_odd_readings(spark):
    day = dt.date(2025, 7, 1)
    rows = [("One", "A", day, 20.0), ("Endless", "A", day, math.inf), ("Endless", "A", day, -1e300), ("Gone", "A", day, None),
            ("Gone", "A", day, math.nan), ("Late", "A", FIRST, 3.0), ("Nowhere", None, day, 5.0)]
    found = by_day(forecast_days(spark.createDataFrame(rows, SCHEMA), FIRST, FIRST))
    assert found == pytest.approx({("One", FIRST): 20.0, ("Endless", FIRST): 0.0, ("Nowhere", FIRST): 5.0}, abs=1e-5)  # sums hold millionths
    assert by_day(forecast_days(spark.createDataFrame([], SCHEMA), FIRST, LAST)) == {}


def test_the_usual_value_where_it_was_closer(spark):
    # made up: every October is 30 degrees, all other months are 10, which is no wave
    days = [dt.date(2022, 1, 1) + dt.timedelta(k) for k in range(1369)]
    rows = [("Jump", "A", d, 30.0 if d.month == 10 else 10.0) for d in days]
    found = by_day(forecast_days(spark.createDataFrame(rows, SCHEMA), FIRST, LAST))
    assert found == pytest.approx({("Jump", d): 30.0 if d.month == 10 else 10.0 for _, d in found}, abs=1e-5)


def test_facts_are_summed_without_a_sort(spark, root):
    frame = dashboard.load_report_frame(spark, f"{root}/sf0.001")
    plan = plan_of(monthly_sums(frame))
    assert "HashAggregate" in plan and "SortAggregate" not in plan
