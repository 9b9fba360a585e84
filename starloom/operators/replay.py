"""Rebuild a warehouse as if each daily run of the stage had been merged in
load order, computed for all runs at once.

Merging runs one after another is a fold whose result has a closed form:

* a country, city or condition gets its key in the first run that carries
  it (for a city: with a non-NULL country), ordered by (that run, name);
  a city's country and a condition's description come from the lowest-id
  row of that first run;
* a stage row can reach the fact only from the run its city joined the
  dimension onwards;
* a (date, city) fact is created in the first run with an eligible row, so
  its key follows (that run, date_id, city_id), and it ends with the values
  of the highest-id eligible row of the last such run.

Each part is one aggregate over the stage, so the rebuild is a handful of
shuffles however many runs the stage holds, instead of one job per run.
The aggregates combine, too: those of some runs can be saved and later be
merged with those of others, in any grouping, as long as the members known
by a run are at hand when its days are summed up.  The same aggregates give
each run's changes (``run_changes``: members and facts a run inserted, facts
it updated), the record a run-by-run merge would have kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import date_id_of
from starloom.operators.joins import bounded_broadcast
from starloom.operators.keys import number_rows
from starloom.operators.stage import usable
from starloom.session import checkpointed

RUN = "insert_time"
MEMBERS_SCHEMA = "dim STRING, name STRING, loaded TIMESTAMP_NTZ, id BIGINT, attr STRING"
DAYS_SCHEMA = ("city STRING, date_id BIGINT, first_run TIMESTAMP_NTZ, loaded TIMESTAMP_NTZ, id BIGINT, "
               "conditions STRING, temp DOUBLE")
RUNS_SCHEMA = "city STRING, date_id BIGINT, loaded TIMESTAMP_NTZ"

# Every aggregate below (min, and min_by / max_by over (load time, id)) gives the
# same answer whether or not a row's exact copies are present, so the stage is
# used as it is, without a deduplicating shuffle.
_ORDER = "struct(loaded, id)"


def first_members(stage: DataFrame) -> DataFrame:
    """The first run of each country, city (with a country) and condition, and the attribute of its lowest-id row there."""
    rows = stage.selectExpr(
        f"{RUN} AS loaded", "id", "stack(3, 'country', country, CAST(NULL AS STRING), 'city', city, country, "
        "'conditions', conditions, description) AS (dim, name, attr)")
    return combined_members(rows.filter(F.col("name").isNotNull() & ((F.col("dim") != "city") | F.col("attr").isNotNull())))


def combined_members(parts: DataFrame) -> DataFrame:
    first = parts.groupBy("dim", "name").agg(F.min_by(F.struct("loaded", "id", "attr"), F.expr(_ORDER)).alias("f"))
    return first.select("dim", "name", "f.loaded", "f.id", "f.attr")


def eligible_rows(stage: DataFrame, members: DataFrame) -> DataFrame:
    """Usable rows of runs that know their city; ``members`` must hold those of all runs up to these."""
    cities = members.filter(F.col("dim") == "city").select(F.col("name").alias("city"), F.col("loaded").alias("city_run"))
    return (stage.filter(usable()).join(bounded_broadcast(cities), "city").filter(F.col(RUN) >= F.col("city_run"))
            .select("city", date_id_of("date").alias("date_id"), F.col(RUN).alias("loaded"), "id", "conditions", "temp"))


def city_days(eligible: DataFrame) -> DataFrame:
    """Per city and day: the first run with an eligible row, and the values of the last one's highest id."""
    return combined_days(eligible.withColumn("first_run", F.col("loaded")))


def combined_days(parts: DataFrame) -> DataFrame:
    last = F.max_by(F.struct("loaded", "id", "conditions", "temp"), F.expr(_ORDER))
    return (parts.groupBy("city", "date_id").agg(F.min("first_run").alias("first_run"), last.alias("w"))
            .select("city", "date_id", "first_run", "w.loaded", "w.id", "w.conditions", "w.temp"))


def number_replay(members: DataFrame, days: DataFrame, runs: DataFrame) -> dict[str, DataFrame]:
    """The warehouse's tables from all members, all city-days, and the runs (city, date_id, loaded) that touched each.

    New keys follow (first run, name), and for facts (first run, date, city).
    """
    numbered = number_rows(members.select("dim", "name", "loaded", "attr"), ["loaded", "name"], "key", group="dim").persist()

    def dim(name: str) -> DataFrame:
        return numbered.filter(F.col("dim") == name)

    countries = dim("country").select(F.col("key").alias("country_id"), F.col("name").alias("country_name"))
    cities = (dim("city").select(F.col("key").alias("city_id"), F.col("name").alias("city_name"), F.col("attr").alias("country_name"))
              .join(bounded_broadcast(countries), "country_name").select("city_id", "city_name", "country_id"))
    conditions = dim("conditions").select(F.col("key").alias("condition_id"), F.col("name").alias("condition_name"),
                                          F.col("attr").alias("description"))
    city_ids = bounded_broadcast(cities.select(F.col("city_name").alias("city"), "city_id"))
    condition_ids = bounded_broadcast(conditions.select(F.col("condition_name").alias("conditions"), "condition_id"))
    keyed = number_rows(days.join(city_ids, "city"), ["first_run", "date_id", "city_id"], "temperature_id").persist()
    fact = keyed.join(condition_ids, "conditions").select(
        "temperature_id", "date_id", "city_id", "condition_id", "temp", F.col("loaded").alias("insert_time"))

    updates = (runs.join(keyed.select("city", "date_id", "temperature_id", "first_run"), ["city", "date_id"])
               .filter(F.col("loaded") > F.col("first_run"))
               .select(F.col("loaded").alias("run"), F.lit("temperature").alias("table_name"), F.col("temperature_id").alias("key"),
                       F.lit("update").alias("action")))
    inserts = keyed.select(F.col("first_run").alias("run"), F.lit("temperature").alias("table_name"),
                           F.col("temperature_id").alias("key"), F.lit("insert").alias("action"))
    added = numbered.select(F.col("loaded").alias("run"), F.col("dim").alias("table_name"), "key", F.lit("insert").alias("action"))
    return {"country": countries, "city": cities, "conditions": conditions, "temperature": fact,
            "run_changes": added.unionByName(inserts).unionByName(updates)}


def replay_runs(stage: DataFrame) -> dict[str, DataFrame]:
    """The tables that merging all of the stage's runs in load order would leave, computed in one go."""
    members = checkpointed(first_members(stage))
    eligible = eligible_rows(stage, members)
    return number_replay(members, city_days(eligible), eligible.select("city", "date_id", "loaded").distinct())
