"""Temperature fact: winners per grain, key resolution and the upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import date_id_of
from starloom.operators.joins import bounded_broadcast
from starloom.operators.keys import number_rows
from starloom.operators.stage import latest_per_grain, usable

FACT_COLUMNS = ("temperature_id", "date_id", "city_id", "condition_id", "temp", "insert_time")


class DuplicateGrainError(ValueError):
    """A batch holds two usable rows for one (date, city) and no winner rule was chosen."""


def winners(stage: DataFrame, cities: DataFrame, conditions: DataFrame, on_duplicate: str = "last") -> DataFrame:
    """Usable stage rows of known cities, the highest id per (date, city), as keys.

    Columns: date_id, city_id, condition_id, temp, id.  With
    ``on_duplicate="error"`` a (date, city) held by two distinct ids raises
    before anything is written, as an upsert without a winner rule would.
    """
    city_ids = bounded_broadcast(cities.select(F.col("city_name").alias("city"), "city_id"))
    cond_ids = bounded_broadcast(conditions.select(F.col("condition_name").alias("conditions"), "condition_id"))
    known = stage.filter(usable()).join(city_ids.select("city"), "city", "left_semi")
    if on_duplicate == "error":
        clash = known.groupBy("city", "date").agg(F.count_distinct("id").alias("ids")).filter("ids > 1")
        if not clash.isEmpty():
            raise DuplicateGrainError(f"{clash.count()} (city, date) keys have several stage rows")
    elif on_duplicate != "last":
        raise ValueError(f"unknown on_duplicate {on_duplicate}")
    best = latest_per_grain(known, ("id", "city", "date", "temp", "conditions"))
    return (best.join(city_ids, "city").join(cond_ids, "conditions")
            .select(date_id_of("date").alias("date_id"), "city_id", "condition_id", "temp", "id"))


def new_fact(best: DataFrame, load_time, start: int = 0) -> DataFrame:
    """Facts for winners, keyed start+1.. in (date_id, city_id) order."""
    numbered = number_rows(best, ["date_id", "city_id"], "temperature_id", start)
    return numbered.select("temperature_id", "date_id", "city_id", "condition_id", "temp",
                           F.lit(load_time).alias("insert_time"))


def upsert_fact(existing: DataFrame, best: DataFrame, load_time, start: int) -> DataFrame:
    """Merge winners into existing facts on (date_id, city_id).

    A match keeps its temperature_id and takes the new condition, temp and
    load time; other winners are inserted with keys after ``start``; all
    other existing rows are returned unchanged.  ``existing`` may be just
    the partitions the batch touches.
    """
    incoming = best.select("date_id", "city_id", F.col("condition_id").alias("_cond"),
                           F.col("temp").alias("_temp"), F.lit(True).alias("_incoming"))
    j = existing.select(*FACT_COLUMNS).join(incoming, ["date_id", "city_id"], "full_outer")
    incoming_row = F.coalesce(F.col("_incoming"), F.lit(False))
    is_new = incoming_row & F.col("temperature_id").isNull()
    kept = j.filter(~is_new).select(
        "temperature_id", "date_id", "city_id",
        F.when(incoming_row, F.col("_cond")).otherwise(F.col("condition_id")).alias("condition_id"),
        F.when(incoming_row, F.col("_temp")).otherwise(F.col("temp")).alias("temp"),
        F.when(incoming_row, F.lit(load_time)).otherwise(F.col("insert_time")).alias("insert_time"))
    inserted = new_fact(j.filter(is_new).select("date_id", "city_id", F.col("_cond").alias("condition_id"),
                                                F.col("_temp").alias("temp")), load_time, start)
    return kept.unionByName(inserted)
