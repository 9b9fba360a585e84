"""Parsing of daily-weather API replies.

A reply is accepted when its status is 200, its body is a JSON object, and
every element of its ``days`` array carries a valid ``YYYY-MM-DD``
``datetime``.  Bodies are parsed once into Spark's VARIANT type, inside the
JVM; no Python runs per reply.  Rejected replies keep the first reason that
applies: ``http_status``, ``invalid_json`` or ``missing_date``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import ntz_literal
from starloom.operators.keys import number_rows
from starloom.operators.partitioning import ensure_parallel

# Country given to every staged row: the daily run only requests cities of one country.
DEFAULT_COUNTRY = "Brazil"
# Schema-of-variant names of JSON numbers.
_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
# Replies that one task parses: with its parsed days, each takes a few kilobytes.
REPLIES_PER_TASK = 20_000
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_OBJECT = r"(?s)^[ \t\r\n]*\{.*\}[ \t\r\n]*$"
# A JSON number, which a quoted temperature must be: not NaN, Infinity, 30f or 0x1p3.
_NUMBER_TEXT = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def json_object(rows: DataFrame, column: str) -> tuple[Column, Column]:
    """(``column`` parsed as the only element of an array, whether it is one JSON object and nothing else).

    The array is there because the parser overlooks text after a value.  A text
    that closes the array itself would hide what follows, so it must be valid
    as the value of a key, too.  Where a key repeats, its last value counts, for
    which the session's ``spark.sql.variant.allowDuplicateKeys`` is set.
    """
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    doc = F.try_parse_json(F.concat(F.lit("["), F.col(column), F.lit("]")))
    alone = F.size(F.try_variant_get(doc, "$", "array<variant>")) == 1
    closed = F.try_parse_json(F.concat(F.lit('{"v":'), F.col(column), F.lit("}"))).isNotNull()
    return doc, F.coalesce(F.col(column).rlike(_OBJECT) & alone & closed, F.lit(False))


def json_date(text: Column) -> Column:
    """The day that a text names as YYYY-MM-DD, else NULL."""
    return F.when(text.rlike(_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def json_number(value: Column) -> Column:
    """A JSON number, or a string that is exactly one, as DOUBLE; else NULL."""
    kind, text = F.schema_of_variant(value), F.try_variant_get(value, "$", "string")
    return (F.when(kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL"), F.try_variant_get(value, "$", "double"))
            .when((kind == "STRING") & text.rlike(_NUMBER_TEXT), text.try_cast("double")))


def _valid_day(day: Column) -> Column:
    return json_date(F.try_variant_get(day, "$.datetime", "string")).isNotNull()


def classify_replies(responses: DataFrame, status: str = "status", body: str = "body") -> DataFrame:
    """Add ``days`` (the parsed day elements, NULL when absent) and ``reason``
    (NULL for an accepted reply).  Bodies are spread over the cluster first
    when the input arrives in too few or too large partitions.

    The body must be one object and nothing else.
    """
    key = "response_id" if "response_id" in responses.columns else None
    responses = ensure_parallel(responses, key=key, rows=REPLIES_PER_TASK)
    doc, is_object = json_object(responses, body)
    days = F.try_variant_get(doc, "$[0].days", "array<variant>")
    reason = (F.when(F.col(status) != 200, F.lit("http_status"))
              .when(~is_object, F.lit("invalid_json"))
              .when(F.coalesce(F.exists(days, lambda d: ~F.coalesce(_valid_day(d), F.lit(False))), F.lit(False)),
                    F.lit("missing_date")))
    return responses.withColumn("days", F.when(F.col(status) == 200, days)).withColumn("reason", reason)


def split_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted replies with their days, rejected replies with a reason)."""
    classified = classify_replies(responses)
    return (classified.filter(F.col("reason").isNull()),
            classified.filter(F.col("reason").isNotNull()).drop("days"))


def _text(day: Column, key: str) -> Column:
    kind = F.schema_of_variant(F.try_variant_get(day, f"$.{key}", "variant"))
    return F.when(kind == "STRING", F.try_variant_get(day, f"$.{key}", "string"))


def flatten_days(accepted: DataFrame, country: str = DEFAULT_COUNTRY, keep_empty: bool = False) -> DataFrame:
    """One row per day element: response_id, day_index, city, country, date, temp,
    conditions, description.

    temp is a JSON number, or a string holding one; conditions a JSON
    string.  description is the description value when the key is present
    (an explicit null stays NULL), otherwise the conditions value.  With
    ``keep_empty`` a reply without days gives one row, whose day_index is NULL.
    """
    each = F.posexplode_outer if keep_empty else F.posexplode
    d = accepted.select("response_id", "city", each("days").alias("day_index", "day"))
    day = F.col("day")
    conditions = _text(day, "conditions")
    described = F.try_variant_get(day, "$.description", "variant").isNotNull()
    return d.select(
        "response_id", F.col("day_index").cast("int"), "city", F.lit(country).alias("country"),
        F.to_date(F.try_variant_get(day, "$.datetime", "string")).alias("date"),
        json_number(F.try_variant_get(day, "$.temp", "variant")).alias("temp"), conditions.alias("conditions"),
        F.when(described, F.try_variant_get(day, "$.description", "string")).otherwise(conditions)
        .alias("description"))


def stage_batch(days: DataFrame, load_time) -> DataFrame:
    """Staged observations: ids 1..n in (response_id, day_index) order, one load time."""
    numbered = number_rows(days, ["response_id", "day_index"], "id")
    return numbered.select("id", "city", "country", "date", "temp", "conditions", "description",
                           ntz_literal(load_time).alias("insert_time"))
