"""Warehouse loads: full reload from the stage, batch merge into existing
tables, the three dimension merges and the replay of the stage's daily runs.

Every load computes and checkpoints its new rows, checks keys and
references, and only then writes.  Results are pure functions of the stage,
the existing tables and ``load_time``, so rerunning a load after a stop
writes the same tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import ntz_literal
from starloom.operators.checks import assert_no_violations, constraint_report
from starloom.operators.dimensions import dim_date, new_cities, new_conditions, new_countries, new_dimension_rows
from starloom.operators.facts import new_fact, upsert_fact, winners
from starloom.operators.replay import (DAYS_SCHEMA, MEMBERS_SCHEMA, RUN, RUNS_SCHEMA, city_days, combined_days, combined_members,
                                       eligible_rows, first_members, number_replay, replay_runs)
from starloom.session import checkpointed, scratch_path
from starloom.sources.snapshots import TableStore
from starloom.sources.tables import SourceTables
from starloom.sources.warehouse import Warehouse, fact_month

# Load time of the scheduled run these jobs reproduce.
RUN_LOAD_TIME = _dt.datetime(2026, 1, 1, 0, 0, 0)

# Keys and references every load must satisfy before it replaces tables.
LOAD_CONSTRAINTS = (
    ("country", "not_null", ("country_name",)),
    ("country", "unique", ("country_id",)),
    ("country", "unique", ("country_name",)),
    ("city", "not_null", ("city_name",)),
    ("city", "unique", ("city_id",)),
    ("city", "unique", ("city_name",)),
    ("city", "foreign_key", ("country_id",), ("country", "country_id")),
    ("conditions", "not_null", ("condition_name",)),
    ("conditions", "unique", ("condition_id",)),
    ("conditions", "unique", ("condition_name",)),
    ("temperature", "unique", ("temperature_id",)),
    ("temperature", "unique", ("date_id", "city_id")),
    ("temperature", "foreign_key", ("city_id",), ("city", "city_id")),
    ("temperature", "foreign_key", ("condition_id",), ("conditions", "condition_id")),
)


def check_load(tables: dict[str, DataFrame]) -> None:
    """Raise IntegrityError when the tables about to be written break a constraint."""
    specs = [c for c in LOAD_CONSTRAINTS if c[0] in tables and (len(c) < 4 or c[3][0] in tables)]
    assert_no_violations(constraint_report(tables, specs))


def build_reload(spark: SparkSession, stage: DataFrame, load_time, on_duplicate: str = "last") -> dict[str, DataFrame]:
    """Calendar, dimensions and fact rebuilt from the stage, keys 1..n."""
    dims = new_dimension_rows(stage)
    countries, cities, conditions = dims["country"], dims["city"], dims["conditions"]
    best = winners(stage, cities, conditions, on_duplicate)
    fact = new_fact(best, ntz_literal(load_time))
    return {"date": dim_date(spark), "country": countries, "city": cities,
            "conditions": conditions, "temperature": fact}


def full_reload(stage: DataFrame, warehouse: Warehouse, load_time, on_duplicate: str = "last") -> None:
    """Replace the warehouse with tables rebuilt from the stage.

    The new tables are checkpointed and checked, and replace the old ones
    together when all are written.
    """
    tables = build_reload(warehouse.spark, stage, load_time, on_duplicate)
    check_load(tables)
    with warehouse.changes():
        for name in ("date", "country", "city", "conditions", "temperature"):
            warehouse.overwrite(name, tables[name])


def merge_dimensions(stage: DataFrame, warehouse: Warehouse, which=("country", "city", "conditions")) -> None:
    """Append stage members new to the dimensions; existing rows never change.

    Merging all three builds them in one pass (countries are appended
    first, so each new city finds its country).
    """
    if tuple(which) == ("country", "city", "conditions"):
        dims = new_dimension_rows(stage, {d: warehouse.read(d) for d in which})
        with warehouse.changes():
            for d in which:
                warehouse.append(d, dims[d])
        return
    with warehouse.changes():
        if "country" in which:
            warehouse.append("country", new_countries(stage, warehouse.read("country")))
        if "city" in which:
            warehouse.append("city", new_cities(stage, warehouse.read("country"), warehouse.read("city")))
        if "conditions" in which:
            warehouse.append("conditions", new_conditions(stage, warehouse.read("conditions")))


def merge_batch(stage: DataFrame, warehouse: Warehouse, load_time, on_duplicate: str = "last") -> None:
    """Upsert one stage batch into the warehouse, keeping existing keys.

    Only the fact months the batch touches are read and rewritten; their rows
    outside the batch are written back unchanged and every other month is left
    alone.  Dimensions and fact change together, after the checks.
    """
    with warehouse.changes():
        merge_dimensions(stage, warehouse)
        # reused by the month list and the upsert; the upsert result is checkpointed before writing
        best = winners(stage, warehouse.read("city"), warehouse.read("conditions"), on_duplicate).persist()
        # One value per calendar month the batch touches: bounded by the calendar.
        months = [r[0] for r in best.select(fact_month().alias("m")).distinct().collect()]
        if months:
            touched = warehouse.read("temperature", with_partition=True).filter(F.col("month").isin(months)).drop("month")
            merged = checkpointed(upsert_fact(touched, best, ntz_literal(load_time), warehouse.largest_fact_key()))
            check_load({"temperature": merged})
            # references of the rows that this batch wrote; older rows are as they were
            check_load({"temperature": merged.filter(F.col("insert_time") == ntz_literal(load_time)),
                        **{t: warehouse.read(t) for t in ("country", "city", "conditions")}})
            warehouse.overwrite_fact_months(merged)
        best.unpersist()


def fact_with_names(warehouse: Warehouse) -> DataFrame:
    """The fact with its calendar date, city name and condition name, from the stored tables."""
    return (warehouse.read("temperature")
            .join(warehouse.read("date").select("date_id", "full_date"), "date_id")
            .join(warehouse.read("city").select("city_id", "city_name"), "city_id")
            .join(warehouse.read("conditions").select("condition_id", "condition_name"), "condition_id")
            .select("temperature_id", "date_id", "full_date", "city_id", "city_name", "condition_id",
                    "condition_name", "temp", "insert_time"))


def seeded_warehouse(spark: SparkSession, folder: str, with_fact: bool, root: str | None = None) -> Warehouse:
    """A writable warehouse holding copies of a data folder's dimensions (and fact)."""
    t = SourceTables(spark, folder)
    return Warehouse.seeded(spark, root or scratch_path(spark, "warehouse"), t.wh_country, t.wh_city,
                            t.wh_condition, t.wh_temperature if with_fact else None)


def warehouse_full_reload(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rebuild every warehouse table from the stage; returns the fact with names."""
    wh = Warehouse(spark, root or scratch_path(spark, "warehouse"))
    full_reload(SourceTables(spark, folder).observations, wh, RUN_LOAD_TIME)
    return fact_with_names(wh)


def warehouse_merge_batch(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Upsert the stage into a copy of the existing warehouse; returns the whole fact."""
    wh = seeded_warehouse(spark, folder, with_fact=True, root=root)
    merge_batch(SourceTables(spark, folder).observations, wh, RUN_LOAD_TIME)
    return wh.read("temperature")


def country_dimension_merge(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Append new stage countries to a copy of the country dimension; returns the dimension."""
    wh = seeded_warehouse(spark, folder, with_fact=False, root=root)
    merge_dimensions(SourceTables(spark, folder).observations, wh, ("country",))
    return wh.read("country")


def city_dimension_merge(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge countries, then append new stage cities; returns the city dimension."""
    wh = seeded_warehouse(spark, folder, with_fact=False, root=root)
    merge_dimensions(SourceTables(spark, folder).observations, wh, ("country", "city"))
    return wh.read("city")


def conditions_dimension_merge(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Append new stage conditions with their first description; returns the dimension."""
    wh = seeded_warehouse(spark, folder, with_fact=False, root=root)
    merge_dimensions(SourceTables(spark, folder).observations, wh, ("conditions",))
    return wh.read("conditions")


def save_run_ranges(stage: DataFrame, store: TableStore, months: int) -> None:
    """Sum up the stage's runs, ``months`` at a time in load order, and save each range's part when it is complete.

    Ranges that ``store`` already holds are left as they are.
    """
    month = F.year(RUN) * 12 + F.month(RUN) - 1
    # one value per calendar month with runs
    ranges = sorted({r[0] // months for r in stage.select(month).distinct().collect() if r[0] is not None})
    for number in ranges:
        if store.noted(f"range {number}"):
            continue
        first, last = (_dt.datetime(m // 12, m % 12 + 1, 1) for m in (number * months, (number + 1) * months))
        rows = stage.filter((F.col(RUN) >= ntz_literal(first)) & (F.col(RUN) < ntz_literal(last)))
        with store.changes():
            store.store("members", first_members(rows).withColumn("part", F.lit(number)), "part", keep=True)
            eligible = eligible_rows(rows, combined_members(store.load("members", MEMBERS_SCHEMA, "part"))).persist()
            store.store("days", city_days(eligible).withColumn("part", F.lit(number)), "part", keep=True)
            runs = eligible.select("city", "date_id", "loaded").distinct()
            store.store("runs", runs.withColumn("part", F.lit(number)), "part", keep=True)
            store.note(f"range {number}", 1)
        eligible.unpersist()


def replay(stage: DataFrame, warehouse: Warehouse, months: int = 12) -> None:
    """Write the warehouse that merging every daily run in load order would leave.

    Runs are summed up in ranges of ``months`` calendar months (see
    ``starloom.operators.replay``), and each finished range is saved beside the
    warehouse.  After a stop, call it again with the same stage: it
    goes on after the last finished range.  Once the tables are written, the next
    call begins anew.
    """
    parts = TableStore(warehouse.spark, f"{warehouse.root}/replay")
    save_run_ranges(stage, parts, months)
    if not parts.exists("members"):  # an empty stage
        tables = replay_runs(stage)
    else:
        tables = number_replay(combined_members(parts.load("members", MEMBERS_SCHEMA, "part")),
                               combined_days(parts.load("days", DAYS_SCHEMA, "part")), parts.load("runs", RUNS_SCHEMA, "part"))
    # the tables' lineage reads only saved parts, so caching (not a lineage cut)
    # is enough for the checks and the writes to share them
    tables = {k: v.persist() for k, v in tables.items()}
    check_load({k: v for k, v in tables.items() if k != "run_changes"})
    with warehouse.changes():
        # one table sorted by run inside each file: readers filtering on run skip
        # row groups by their statistics, without a folder per run day
        warehouse.store("run_changes", tables["run_changes"].sortWithinPartitions("run", "table_name", "key"))
        warehouse.overwrite("date", dim_date(warehouse.spark))
        for name in ("country", "city", "conditions", "temperature"):
            warehouse.overwrite(name, tables[name])
    parts.forget()
    for table in tables.values():
        table.unpersist()


def replay_stage_runs(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The final fact of merging each daily stage run in load order, with city names."""
    wh = Warehouse(spark, root or scratch_path(spark, "replay"))
    replay(SourceTables(spark, folder).observations, wh, months=36)
    return (wh.read("temperature").join(wh.read("city").select("city_id", "city_name"), "city_id")
            .select("temperature_id", "date_id", "city_id", "city_name", "condition_id", "temp", "insert_time"))


# Reference SQL ---------------------------------------------------------------

_CAL = "BETWEEN DATE '2000-01-01' AND DATE '2099-01-01'"
_LT = "TIMESTAMP '2026-01-01 00:00:00'"

_MERGED_COUNTRY_SQL = """
mco AS (
  SELECT country_id, country_name FROM wh_country
  UNION ALL
  SELECT (SELECT coalesce(max(country_id), 0) FROM wh_country) + row_number() OVER (ORDER BY country), country
  FROM (SELECT DISTINCT country FROM observations o WHERE country IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM wh_country d WHERE d.country_name = o.country)))"""

_MERGED_CITY_SQL = """
firsts AS (SELECT city, arg_min(country, id) AS country FROM observations
           WHERE city IS NOT NULL AND country IS NOT NULL GROUP BY city),
mci AS (
  SELECT city_id, city_name, country_id FROM wh_city
  UNION ALL
  SELECT (SELECT coalesce(max(city_id), 0) FROM wh_city) + row_number() OVER (ORDER BY f.city), f.city, c.country_id
  FROM firsts f JOIN mco c ON c.country_name = f.country
  WHERE NOT EXISTS (SELECT 1 FROM wh_city d WHERE d.city_name = f.city))"""

_MERGED_CONDITION_SQL = """
cfirst AS (SELECT conditions, arg_min({'d': description}, id).d AS description FROM observations
           WHERE conditions IS NOT NULL GROUP BY conditions),
mcd AS (
  SELECT condition_id, condition_name, description FROM wh_condition
  UNION ALL
  SELECT (SELECT coalesce(max(condition_id), 0) FROM wh_condition) + row_number() OVER (ORDER BY f.conditions),
         f.conditions, f.description
  FROM cfirst f WHERE NOT EXISTS (SELECT 1 FROM wh_condition d WHERE d.condition_name = f.conditions))"""

COUNTRY_DIMENSION_MERGE_SQL = f"WITH {_MERGED_COUNTRY_SQL}\nSELECT country_id, country_name FROM mco"
CITY_DIMENSION_MERGE_SQL = f"WITH {_MERGED_COUNTRY_SQL},\n{_MERGED_CITY_SQL}\nSELECT city_id, city_name, country_id FROM mci"
CONDITIONS_DIMENSION_MERGE_SQL = (f"WITH {_MERGED_CONDITION_SQL}\n"
                                  "SELECT condition_id, condition_name, description FROM mcd")

WAREHOUSE_FULL_RELOAD_SQL = f"""
WITH ci AS (SELECT row_number() OVER (ORDER BY city) AS city_id, city AS city_name
            FROM (SELECT DISTINCT city FROM observations WHERE city IS NOT NULL AND country IS NOT NULL)),
cd AS (SELECT row_number() OVER (ORDER BY conditions) AS condition_id, conditions AS condition_name
       FROM (SELECT DISTINCT conditions FROM observations WHERE conditions IS NOT NULL)),
w AS (SELECT o.* FROM observations o
      WHERE o.date IS NOT NULL AND o.temp IS NOT NULL AND o.conditions IS NOT NULL AND o.date {_CAL}
        AND EXISTS (SELECT 1 FROM ci WHERE ci.city_name = o.city)
      QUALIFY row_number() OVER (PARTITION BY o.city, o.date ORDER BY o.id DESC) = 1),
f AS (SELECT CAST(date_diff('day', DATE '2000-01-01', w.date) + 1 AS BIGINT) AS date_id, w.date AS full_date,
             ci.city_id, ci.city_name, cd.condition_id, cd.condition_name, w.temp
      FROM w JOIN ci ON ci.city_name = w.city JOIN cd ON cd.condition_name = w.conditions)
SELECT row_number() OVER (ORDER BY date_id, city_id) AS temperature_id, date_id, full_date, city_id, city_name,
       condition_id, condition_name, temp, {_LT} AS insert_time
FROM f"""

WAREHOUSE_MERGE_BATCH_SQL = f"""
WITH {_MERGED_COUNTRY_SQL},
{_MERGED_CITY_SQL},
{_MERGED_CONDITION_SQL},
w AS (SELECT o.* FROM observations o
      WHERE o.date IS NOT NULL AND o.temp IS NOT NULL AND o.conditions IS NOT NULL AND o.date {_CAL}
        AND EXISTS (SELECT 1 FROM mci WHERE mci.city_name = o.city)
      QUALIFY row_number() OVER (PARTITION BY o.city, o.date ORDER BY o.id DESC) = 1),
k AS (SELECT CAST(date_diff('day', DATE '2000-01-01', w.date) + 1 AS BIGINT) AS date_id, mci.city_id,
             mcd.condition_id, w.temp
      FROM w JOIN mci ON mci.city_name = w.city JOIN mcd ON mcd.condition_name = w.conditions)
SELECT f.temperature_id, f.date_id, f.city_id,
       CASE WHEN k.city_id IS NULL THEN f.condition_id ELSE k.condition_id END AS condition_id,
       CASE WHEN k.city_id IS NULL THEN f.temp ELSE k.temp END AS temp,
       CASE WHEN k.city_id IS NULL THEN f.insert_time ELSE {_LT} END AS insert_time
FROM wh_temperature f LEFT JOIN k ON k.date_id = f.date_id AND k.city_id = f.city_id
UNION ALL
SELECT (SELECT coalesce(max(temperature_id), 0) FROM wh_temperature) + row_number() OVER (ORDER BY k.date_id, k.city_id),
       k.date_id, k.city_id, k.condition_id, k.temp, {_LT}
FROM k WHERE NOT EXISTS (SELECT 1 FROM wh_temperature f WHERE f.date_id = k.date_id AND f.city_id = k.city_id)"""

REPLAY_STAGE_RUNS_SQL = f"""
WITH s AS (SELECT * FROM observations QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1),
ci AS (SELECT city, min(insert_time) AS city_run FROM s WHERE city IS NOT NULL AND country IS NOT NULL GROUP BY city),
cin AS (SELECT city, city_run, row_number() OVER (ORDER BY city_run, city) AS city_id FROM ci),
cd AS (SELECT conditions, row_number() OVER (ORDER BY min(insert_time), conditions) AS condition_id
       FROM s WHERE conditions IS NOT NULL GROUP BY conditions),
e AS (SELECT s.*, cin.city_id FROM s JOIN cin ON cin.city = s.city
      WHERE s.insert_time >= cin.city_run AND s.date IS NOT NULL AND s.temp IS NOT NULL
        AND s.conditions IS NOT NULL AND s.date {_CAL}),
g AS (SELECT city_id, CAST(date_diff('day', DATE '2000-01-01', date) + 1 AS BIGINT) AS date_id,
             min(insert_time) OVER (PARTITION BY city_id, date) AS first_run,
             city, conditions, temp, insert_time,
             row_number() OVER (PARTITION BY city_id, date ORDER BY insert_time DESC, id DESC) AS rn
      FROM e)
SELECT row_number() OVER (ORDER BY g.first_run, g.date_id, g.city_id) AS temperature_id, g.date_id, g.city_id,
       g.city AS city_name, cd.condition_id, g.temp, g.insert_time
FROM g JOIN cd ON cd.conditions = g.conditions WHERE g.rn = 1"""
