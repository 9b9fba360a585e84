"""Daily temperature forecasts: a yearly wave for each city, measured against the city's usual value for the month."""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import month_key
from starloom.functions.ranges import is_missing
from starloom.session import checkpointed

YEAR_DAYS = 365.2425
# Sums are kept in whole millionths, so they don't depend on the order of rows.
UNITS = 1_000_000
# No place is hotter or colder, in °C; readings beyond count as this, infinite ones too.
FARTHEST = 100.0
# How many readings' worth of say a country's wave has in that of each of its cities.
COUNTRY_READINGS = 3.0


def _wave(date: Column) -> tuple[Column, Column]:
    angle = F.datediff(date, F.lit("2000-01-01").cast("date")) * (2 * math.pi / YEAR_DAYS)
    return F.cos(angle), F.sin(angle)


def _reading() -> Column:
    return F.greatest(F.lit(-FARTHEST), F.least(F.lit(FARTHEST), F.col("temp")))


def _exact_sum(value: Column) -> Column:
    return F.sum(F.round(value * UNITS).cast("long"))


def monthly_sums(known: DataFrame) -> DataFrame:
    """What the forecasts need of report rows: a few sums per city and month, which add up to those of longer times.

    The country is a key, not an aggregate: Spark would sort all facts to take a city's first country.
    """
    t, (c, s) = _reading(), _wave(F.col("full_date"))
    terms = {"t": t, "c": c, "s": s, "cc": c * c, "cs": c * s, "tc": t * c, "ts": t * s}
    return (known.filter(~is_missing("temp")).groupBy("city_name", "country_name", month_key("full_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), *[_exact_sum(term).alias(name) for name, term in terms.items()]))


def _solved(prior_c: Column, prior_s: Column) -> Column:
    """The wave (c, s) that fits centred sums best, drawn towards a prior wave."""
    cc, ss = F.col("vcc") + COUNTRY_READINGS, F.col("vss") + COUNTRY_READINGS
    tc, ts = F.col("vtc") + COUNTRY_READINGS * prior_c, F.col("vts") + COUNTRY_READINGS * prior_s
    scale = cc * ss - F.col("vcs") * F.col("vcs")
    return F.struct(((ss * tc - F.col("vcs") * ts) / scale).alias("c"), ((cc * ts - F.col("vcs") * tc) / scale).alias("s"))


def forecasts(sums: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """``forecast`` and ``usual`` temperature of every city in ``sums`` for each day from ``first`` to ``last``.

    A city's forecast is its level plus a yearly wave.  The fewer readings it has,
    the closer its wave is to that of its country.  ``usual`` is the city's mean in the
    same month of all years, or its mean of all readings if it has none in that month.
    """
    parts = ("t", "c", "s", "cc", "cs", "tc", "ts")
    months = (sums.groupBy("city_name", (F.col("month") % 100).alias("month"))
              .agg(F.min("country_name").alias("country_name"), *[F.sum(p).alias(p) for p in ("n", *parts)]))
    mean = (F.col("t") / F.col("n") / UNITS).alias("mean")
    cities = (months.groupBy("city_name")
              .agg(F.coalesce(F.min("country_name"), F.lit("")).alias("country_name"), F.sum("n").alias("n"),
                   F.map_from_entries(F.collect_list(F.struct("month", mean))).alias("usual"),
                   *[(F.sum(p) / F.sum("n") / UNITS).alias(p) for p in parts]))
    n, t, c, s = (F.col(x) for x in ("n", "t", "c", "s"))
    centred = cities.select("*", (n * (F.col("cc") - c * c)).alias("vcc"), (n * (F.col("cs") - c * s)).alias("vcs"),
                            (n * (1 - F.col("cc") - s * s)).alias("vss"), (n * (F.col("tc") - t * c)).alias("vtc"),
                            (n * (F.col("ts") - t * s)).alias("vts"))
    countries = (centred.groupBy("country_name").agg(*[(_exact_sum(F.col(v)) / UNITS).alias(v) for v in ("vcc", "vcs", "vss", "vtc", "vts")])
                 .select("country_name", _solved(F.lit(0.0), F.lit(0.0)).alias("shared")))
    fitted = centred.join(countries, "country_name").withColumn("wave", _solved(F.col("shared.c"), F.col("shared.s")))
    days = fitted.withColumn("full_date", F.explode(F.sequence(F.lit(first), F.lit(last))))
    day_c, day_s = _wave(F.col("full_date"))
    return days.select("city_name", "full_date",
                       (t + F.col("wave.c") * (day_c - c) + F.col("wave.s") * (day_s - s)).alias("forecast"),
                       F.coalesce(F.try_element_at("usual", F.month("full_date")), t).alias("usual"))


def forecast_errors(found: DataFrame, actual: DataFrame) -> DataFrame:
    """One row: compared readings, and the mean absolute errors of ``forecast`` and ``usual`` on them (NULL without any)."""
    readings = actual.filter(~is_missing("temp")).select("city_name", "full_date", _reading().alias("temp"))
    return found.join(readings, ["city_name", "full_date"]).agg(
        F.count(F.lit(1)).alias("readings"), F.avg(F.abs(F.col("temp") - F.col("forecast"))).alias("forecast_error"),
        F.avg(F.abs(F.col("temp") - F.col("usual"))).alias("usual_error"))


def forecast_days(frame: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """The expected temperature of each city for each day from ``first`` to ``last``, from report rows before ``first`` alone.

    The method is first tried on the same season one year earlier.  If a city's usual
    value for the month was closer there, that is returned instead.  Cities without an earlier reading get no rows.
    """
    known = frame.filter(F.col("full_date") < F.lit(first))
    sums = checkpointed(monthly_sums(known))
    start = _dt.date(first.year - 1, first.month, 1)
    trial = forecasts(sums.filter(F.col("month") < start.year * 100 + start.month), start, start + (last - first))
    errors = forecast_errors(trial, known.filter(F.col("full_date") >= F.lit(start))).first()
    better = "usual" if errors["readings"] and errors["forecast_error"] > errors["usual_error"] else "forecast"
    return forecasts(sums, first, last).select("city_name", "full_date", F.col(better).alias("forecast"))
