"""Dimension builders.  New members get keys after the current maximum in
code-point order of their name; existing rows never change."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import CALENDAR_END, CALENDAR_START, is_weekend, weekday_sunday0
from starloom.operators.cleaning import first_per_key
from starloom.operators.joins import bounded_broadcast
from starloom.operators.keys import max_key, new_members, number_rows
from starloom.session import checkpointed


def dim_date(spark: SparkSession, start: _dt.date = CALENDAR_START, end: _dt.date = CALENDAR_END,
             existing: DataFrame | None = None) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, keyed by day number.

    Generated with ``spark.range``, so every task builds its own slice.
    Dates already present in ``existing`` are skipped.
    """
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    cal = spark.range(days).select(
        (F.col("id") + 1).alias("date_id"), d.alias("full_date"), F.year(d).alias("year"),
        F.month(d).alias("month"), F.dayofmonth(d).alias("day"),
        weekday_sunday0(d).alias("weekday"), is_weekend(d).alias("is_weekend"))
    if existing is not None:
        cal = new_members(cal, existing.select("full_date"), "full_date")
    return cal


def load_dimension(candidates: DataFrame, existing: DataFrame | None, name_col: str, id_col: str,
                   existing_name_col: str | None = None) -> DataFrame:
    """Candidates (one row per name) absent from ``existing``, numbered after its largest key."""
    if existing is None:
        return number_rows(candidates, [F.col(name_col)], id_col, 0)
    known = existing.select(F.col(existing_name_col or name_col).alias(name_col))
    fresh = new_members(candidates, known, name_col)
    return number_rows(fresh, [F.col(name_col)], id_col, max_key(existing, id_col))


def new_countries(stage: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Distinct non-NULL stage countries the country dimension lacks."""
    names = stage.filter(F.col("country").isNotNull()).select(F.col("country").alias("country_name")).distinct()
    return load_dimension(names, existing, "country_name", "country_id").select("country_id", "country_name")


def new_cities(stage: DataFrame, countries: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Stage cities the city dimension lacks, each with the country of its lowest-id row.

    Only cities with some non-NULL country qualify; namesakes in several
    countries become one city.
    """
    rows = stage.filter(F.col("city").isNotNull() & F.col("country").isNotNull())
    firsts = first_per_key(rows, ["city"], ["country"], "id").select(
        F.col("city").alias("city_name"), F.col("country").alias("country_name"))
    numbered = load_dimension(firsts, existing, "city_name", "city_id")
    ids = bounded_broadcast(countries.select("country_id", "country_name"))
    return numbered.join(ids, "country_name").select("city_id", "city_name", "country_id")


def new_conditions(stage: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Stage conditions the dimension lacks, with the description of their lowest-id row."""
    rows = stage.filter(F.col("conditions").isNotNull())
    firsts = first_per_key(rows, ["conditions"], ["description"], "id").select(
        F.col("conditions").alias("condition_name"), "description")
    numbered = load_dimension(firsts, existing, "condition_name", "condition_id")
    return numbered.select("condition_id", "condition_name", "description")


# Dimensions built together, and their (name, attribute) columns.
DIMENSIONS = {
    "country": ("country_id", "country_name", None),
    "city": ("city_id", "city_name", "country_name"),
    "conditions": ("condition_id", "condition_name", "description"),
}


def dimension_firsts(stage: DataFrame) -> DataFrame:
    """Per dimension and name, the attribute of the lowest-id stage row, from one scan.

    Columns: dim, name, attr.  Cities count only rows with a country (their
    attribute is that country); conditions carry the row's description.
    """
    rows = stage.selectExpr(
        "id", "stack(3, 'country', country, CAST(NULL AS STRING), 'city', city, country, "
        "'conditions', conditions, description) AS (dim, name, attr)")
    rows = rows.filter(F.col("name").isNotNull() & ((F.col("dim") != "city") | F.col("attr").isNotNull()))
    # The lowest id per name is a hash aggregate on fixed-width values; the
    # attribute is then fetched by sending the few (dim, name, id) winners to
    # the rows, instead of carrying strings through a shuffle of the stage.
    lowest = bounded_broadcast(checkpointed(rows.groupBy("dim", "name").agg(F.min("id").alias("id"))))
    return rows.join(lowest, ["dim", "name", "id"], "left_semi").dropDuplicates(["dim", "name"]).drop("id")


def new_dimension_rows(stage: DataFrame, existing: dict | None = None) -> dict:
    """New country, city and conditions rows, numbered together in one pass.

    ``existing`` maps each dimension to its current table (or is None for an
    empty warehouse).  Each dimension's new names get keys after its own
    largest key, in code-point order of the name.
    """
    firsts = dimension_firsts(stage)
    starts = {}
    if existing:
        known = None
        for dim, (id_col, name_col, _) in DIMENSIONS.items():
            names = existing[dim].select(F.lit(dim).alias("dim"), F.col(name_col).alias("name"))
            known = names if known is None else known.unionByName(names)
            starts[dim] = max_key(existing[dim], id_col)
        firsts = firsts.join(known, ["dim", "name"], "left_anti")
    numbered = number_rows(firsts, ["name"], "key", group="dim", starts=starts).persist()
    out = {}
    for dim, (id_col, name_col, attr) in DIMENSIONS.items():
        rows = numbered.filter(F.col("dim") == dim).select(F.col("key").alias(id_col), F.col("name").alias(name_col),
                                                          *([F.col("attr").alias(attr)] if attr else []))
        out[dim] = rows
    countries = out["country"] if not existing else existing["country"].unionByName(out["country"])
    out["city"] = (out["city"].join(bounded_broadcast(countries.select("country_id", "country_name")), "country_name")
                   .select("city_id", "city_name", "country_id"))
    return out
