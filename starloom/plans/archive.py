"""Jobs over older data: loading a historical JSON-lines export into the
stage, proving that staged rows are what archived replies delivered, and
building one warehouse from all history at hand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import ntz_literal
from starloom.operators.joins import bounded_broadcast
from starloom.operators.stage import STAGE_COLUMNS, latest_per_grain, usable
from starloom.plans.loads import RUN_LOAD_TIME, fact_with_names, full_reload
from starloom.session import checkpointed, scratch_path
from starloom.sources.replies import DEFAULT_COUNTRY, classify_replies, flatten_days, json_date, json_number, json_object, stage_batch
from starloom.sources.tables import read_source
from starloom.sources.warehouse import Warehouse

LINE_COLUMNS = ("city", "country", "date", "temp", "conditions", "description", "insert_time")
_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def read_lines(lines: DataFrame, load_time) -> DataFrame:
    """Stage values of each JSON line (line_no, line), or the reason why it can't be staged.

    ``reason`` is ``invalid_json`` (not one object), ``missing_required`` (no
    city or date) or ``bad_value`` (a value of the wrong type).  An omitted
    country or load time gets its default, an explicit null stays NULL.
    """
    doc, is_object = json_object(lines, "line")
    found = lines.select("*", is_object.alias("_is_object"),
                         *[F.try_variant_get(doc, f"$[0].{c}", "variant").alias(f"_{c}") for c in LINE_COLUMNS])

    def kind(c: str) -> Column:
        return F.coalesce(F.schema_of_variant(f"_{c}"), F.lit("VOID"))

    text = {c: F.when(kind(c) == "STRING", F.try_variant_get(F.col(f"_{c}"), "$", "string")) for c in LINE_COLUMNS}
    time = F.when(text["insert_time"].rlike(_TIME_TEXT), text["insert_time"].try_cast("timestamp_ntz"))
    values = {**text, "date": json_date(text["date"]), "temp": json_number(F.col("_temp")), "insert_time": time}
    defaults = {"country": F.lit(DEFAULT_COUNTRY), "insert_time": ntz_literal(load_time)}
    misfit = F.lit(False)
    for c in LINE_COLUMNS:
        misfit = misfit | ((kind(c) != "VOID") & values[c].isNull())
    reason = (F.when(~F.col("_is_object"), "invalid_json")
              .when((kind("city") == "VOID") | (kind("date") == "VOID"), "missing_required")
              .when(misfit, "bad_value"))
    filled = {c: F.when(F.col(f"_{c}").isNull(), defaults[c]).otherwise(v) if c in defaults else v
              for c, v in values.items()}
    return (found.withColumn("reason", reason)
            .select("line_no", "line", "reason", *[F.when(F.col("reason").isNull(), v).alias(c) for c, v in filled.items()]))


def load_lines(lines: DataFrame, warehouse: Warehouse, load_time) -> DataFrame:
    """Replace the stage with the lines that fit, and keep the others with their reason.

    Staged rows take their line number as id.  Both tables change together,
    and the old stage stays if no line fits.  Returns ``read_lines``.
    """
    read = checkpointed(read_lines(lines, load_time))
    fitting = read.filter("reason IS NULL").withColumnRenamed("line_no", "id")
    with warehouse.changes():
        if not fitting.isEmpty():
            warehouse.overwrite("stage", fitting)
        warehouse.overwrite("line_rejects", read.filter("reason IS NOT NULL"))
    return read


def history_stage_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the historical export into the stage; returns every line's staged values or its reason."""
    wh = Warehouse(spark, root or scratch_path(spark, "history"))
    read = load_lines(read_source(spark, folder, "history_lines"), wh, RUN_LOAD_TIME)
    return read.select("line_no", "reason", *LINE_COLUMNS)


def reconcile(replies: DataFrame, staged: DataFrame) -> DataFrame:
    """Compare the days that each accepted reply delivered with the rows staged from it.

    Days and rows pair off one to one if city, date, temperature and
    conditions are equal.  What is left over is ``missing`` (days) or ``surplus``
    (rows).  Equal rows are counted, so that nothing is joined.
    """
    values = ("city", "date", "temp", "conditions")
    accepted = classify_replies(replies).filter("reason IS NULL")
    delivered = flatten_days(accepted, keep_empty=True).select(
        "response_id", *values, F.lit(True).alias("accepted"),
        F.col("day_index").isNotNull().cast("long").alias("days"), F.lit(0).cast("long").alias("staged_rows"))
    rows = staged.select("response_id", *values, F.lit(False).alias("accepted"), F.lit(0).cast("long").alias("days"),
                         F.lit(1).cast("long").alias("staged_rows"))
    equal = (delivered.unionByName(rows).groupBy("response_id", *values)
             .agg(F.max("accepted").alias("accepted"), F.sum("days").alias("days"), F.sum("staged_rows").alias("staged_rows")))
    over = F.col("days") - F.col("staged_rows")
    return equal.groupBy("response_id").agg(
        F.max("accepted").alias("accepted"), F.sum("days").alias("days"), F.sum("staged_rows").alias("staged_rows"),
        F.sum(F.greatest(over, F.lit(0))).alias("missing"), F.sum(F.greatest(-over, F.lit(0))).alias("surplus"))


def stage_reply_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the older ingest staged exactly what its archived replies delivered, reply by reply."""
    return reconcile(read_source(spark, folder, "reply_archive"), read_source(spark, folder, "reply_stage"))


def rebuild_from_history(sources: dict[str, DataFrame], warehouse: Warehouse, load_time) -> dict[str, tuple[int, int]]:
    """Stage rows of several sources one after the other and reload the warehouse from them all.

    ``sources`` maps a name to stage rows whose ids give their order within the
    source; a later source counts as newer.  Ids are shifted so that sources follow
    each other, and the highest id wins a city and day as in any other load.  Stage,
    dimensions and fact change together after the checks, so a stopped rebuild
    leaves the old tables and can simply run again.  Returns each source's first and
    last id in the stage; a source without rows has none.
    """
    staged, ranges, last = warehouse.empty("stage"), {}, 0
    for name, rows in sources.items():
        low, high = rows.agg(F.min("id"), F.max("id")).first()
        if low is None:
            continue
        staged = staged.unionByName(rows.select(*STAGE_COLUMNS).withColumn("id", F.col("id") - low + last + 1))
        ranges[name] = (last + 1, high - low + last + 1)
        last = ranges[name][1]
    with warehouse.changes():
        warehouse.overwrite("stage", staged)
        full_reload(warehouse.read("stage"), warehouse, load_time)
    return ranges


def full_history_rebuild(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """One warehouse from the old export, the archived replies and the current stage, newest last.

    Lines and replies that can't be staged are kept with their reason.  Returns every fact with its names and the
    table that its value came from.
    """
    wh = Warehouse(spark, root or scratch_path(spark, "history"))
    lines = checkpointed(read_lines(read_source(spark, folder, "history_lines"), RUN_LOAD_TIME))
    replies = classify_replies(read_source(spark, folder, "reply_archive")).persist()
    with wh.changes():
        wh.create()
        wh.overwrite("line_rejects", lines.filter("reason IS NOT NULL"))
        wh.quarantine(replies.filter("reason IS NOT NULL"), RUN_LOAD_TIME)
        ranges = rebuild_from_history({
            "history_lines": lines.filter("reason IS NULL").withColumnRenamed("line_no", "id"),
            "reply_archive": checkpointed(stage_batch(flatten_days(replies.filter("reason IS NULL")), RUN_LOAD_TIME)),
            "observations": read_source(spark, folder, "observations")}, wh, RUN_LOAD_TIME)
    replies.unpersist()
    source = F.lit(None).cast("string")
    for name, (first, last) in ranges.items():
        source = F.when(F.col("id").between(first, last), name).otherwise(source)
    origin = latest_per_grain(wh.read("stage").filter(usable()), ("id", "city", "date")).select(
        F.col("city").alias("city_name"), F.col("date").alias("full_date"), source.alias("source"))
    countries = wh.read("city").join(wh.read("country"), "country_id").select("city_id", "country_name")
    return (fact_with_names(wh).join(bounded_broadcast(countries), "city_id").join(origin, ["city_name", "full_date"])
            .select("full_date", "city_name", "country_name", "condition_name", "temp", "source"))


# Reference SQL ---------------------------------------------------------------

_NUMBER = "'-?(0|[1-9][0-9]*)(\\.[0-9]+)?([eE][+-]?[0-9]+)?'"


def _kind(key: str) -> str:
    return f"coalesce(json_type(j, '$.{key}'), 'NULL')"


def _string(key: str) -> str:
    return f"CASE WHEN json_type(j, '$.{key}') = 'VARCHAR' THEN json_extract_string(j, '$.{key}') END"


def _number(key: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"OR regexp_full_match({_string(key)}, {_NUMBER}) THEN TRY_CAST(json_extract_string(j, '$.{key}') AS DOUBLE) END")


def _day(key: str) -> str:
    return (f"CASE WHEN regexp_full_match({_string(key)}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({_string(key)}, '%Y-%m-%d') AS DATE) END")


HISTORY_STAGE_LOAD_SQL = f"""
WITH p AS (SELECT line_no, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j FROM history_lines),
v AS (SELECT line_no, j, {_string('city')} AS city, {_string('country')} AS country, {_day('date')} AS date,
             {_number('temp')} AS temp, {_string('conditions')} AS conditions, {_string('description')} AS description,
             CASE WHEN regexp_full_match({_string('insert_time')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                  THEN try_strptime({_string('insert_time')}, '%Y-%m-%d %H:%M:%S') END AS insert_time
      FROM p),
r AS (SELECT *, CASE WHEN coalesce(json_type(j), '') <> 'OBJECT' THEN 'invalid_json'
                     WHEN {_kind('city')} = 'NULL' OR {_kind('date')} = 'NULL' THEN 'missing_required'
                     WHEN {" OR ".join(f"({_kind(c)} <> 'NULL' AND {c} IS NULL)" for c in LINE_COLUMNS)}
                     THEN 'bad_value' END AS reason FROM v)
SELECT line_no, reason, CASE WHEN reason IS NULL THEN city END AS city,
       CASE WHEN reason IS NULL THEN CASE WHEN json_exists(j, '$.country') THEN country ELSE 'Brazil' END END AS country,
       CASE WHEN reason IS NULL THEN date END AS date, CASE WHEN reason IS NULL THEN temp END AS temp,
       CASE WHEN reason IS NULL THEN conditions END AS conditions,
       CASE WHEN reason IS NULL THEN description END AS description,
       CASE WHEN reason IS NULL THEN CASE WHEN json_exists(j, '$.insert_time') THEN insert_time
                                          ELSE TIMESTAMP '2026-01-01 00:00:00' END END AS insert_time
FROM r"""

STAGE_REPLY_RECONCILIATION_SQL = f"""
WITH b AS (SELECT response_id, city, CAST(body AS JSON) AS body FROM reply_archive
           WHERE status = 200 AND json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'),
e AS (SELECT response_id, city, unnest(CAST(json_extract(body, '$.days') AS JSON[])) AS j
      FROM b WHERE json_type(body, '$.days') = 'ARRAY'),
d AS (SELECT response_id, city, {_day('datetime')} AS date, {_number('temp')} AS temp, {_string('conditions')} AS conditions FROM e),
refused AS (SELECT DISTINCT response_id FROM d WHERE date IS NULL),
a AS (SELECT response_id FROM b WHERE response_id NOT IN (SELECT response_id FROM refused)),
numbered_days AS (SELECT *, row_number() OVER (PARTITION BY response_id, city, date, temp, conditions) AS k
                  FROM d WHERE response_id IN (SELECT response_id FROM a)),
numbered_rows AS (SELECT *, row_number() OVER (PARTITION BY response_id, city, date, temp, conditions) AS k FROM reply_stage),
pairs AS (SELECT coalesce(d.response_id, s.response_id) AS response_id, d.k AS day, s.k AS staged
          FROM numbered_days d FULL JOIN numbered_rows s ON d.response_id = s.response_id AND d.city = s.city
            AND d.date = s.date AND d.temp IS NOT DISTINCT FROM s.temp
            AND d.conditions IS NOT DISTINCT FROM s.conditions AND d.k = s.k),
ids AS (SELECT response_id FROM a UNION SELECT response_id FROM reply_stage)
SELECT i.response_id, i.response_id IN (SELECT response_id FROM a) AS accepted, count(p.day) AS days,
       count(p.staged) AS staged_rows, count(*) FILTER (WHERE p.day IS NOT NULL AND p.staged IS NULL) AS missing,
       count(*) FILTER (WHERE p.staged IS NOT NULL AND p.day IS NULL) AS surplus
FROM ids i LEFT JOIN pairs p ON p.response_id = i.response_id GROUP BY i.response_id"""

FULL_HISTORY_REBUILD_SQL = f"""
WITH b AS (SELECT response_id, city, CAST(body AS JSON) AS body FROM reply_archive
           WHERE status = 200 AND json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'),
l AS (SELECT response_id, city, CAST(json_extract(body, '$.days') AS JSON[]) AS days FROM b WHERE json_type(body, '$.days') = 'ARRAY'),
e AS (SELECT response_id, city, unnest(days) AS j, unnest(range(len(days))) AS place FROM l),
d AS (SELECT response_id, place, city, {_day('datetime')} AS date, {_number('temp')} AS temp, {_string('conditions')} AS conditions FROM e),
a AS (SELECT 1 AS part, line_no AS id, 0 AS place, city, country, date, temp, conditions, 'history_lines' AS source
      FROM ({HISTORY_STAGE_LOAD_SQL}) WHERE reason IS NULL
      UNION ALL
      SELECT 2, response_id, place, city, 'Brazil', date, temp, conditions, 'reply_archive' FROM d
      WHERE response_id NOT IN (SELECT response_id FROM d WHERE date IS NULL)
      UNION ALL
      SELECT 3, id, 0, city, country, date, temp, conditions, 'observations' FROM observations),
c AS (SELECT city, country FROM a WHERE city IS NOT NULL AND country IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY city ORDER BY part, id, place) = 1)
SELECT a.date AS full_date, a.city AS city_name, c.country AS country_name, a.conditions AS condition_name, a.temp, a.source
FROM a JOIN c ON c.city = a.city
WHERE a.temp IS NOT NULL AND a.conditions IS NOT NULL AND a.date BETWEEN DATE '2000-01-01' AND DATE '2099-01-01'
QUALIFY row_number() OVER (PARTITION BY a.city, a.date ORDER BY a.part DESC, a.id DESC, a.place DESC) = 1"""
