"""Schemas of the stage and warehouse tables, and the Parquet reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Staged observations: one row per fetched city-day.
STAGE_SCHEMA = ("id BIGINT, city STRING, country STRING, date DATE, temp DOUBLE, "
                "conditions STRING, description STRING, insert_time TIMESTAMP_NTZ")
# Raw replies of the daily-weather API, one per request.
RESPONSES_SCHEMA = ("response_id BIGINT, city STRING, window_start DATE, window_end DATE, "
                    "status INT, body STRING, fetched_at TIMESTAMP_NTZ")
# Cities the daily run requests.
PLACES_SCHEMA = ("place_id BIGINT, city STRING, country STRING, admin_area STRING, "
                 "latitude DOUBLE, longitude DOUBLE, active BOOLEAN, added_at TIMESTAMP_NTZ")
COUNTRY_SCHEMA = "country_id BIGINT, country_name STRING"
CITY_SCHEMA = "city_id BIGINT, city_name STRING, country_id BIGINT"
CONDITION_SCHEMA = "condition_id BIGINT, condition_name STRING, description STRING"
DATE_SCHEMA = ("date_id BIGINT, full_date DATE, year INT, month INT, day INT, weekday INT, "
               "is_weekend BOOLEAN")
FACT_SCHEMA = ("temperature_id BIGINT, date_id BIGINT, city_id BIGINT, condition_id BIGINT, "
               "temp DOUBLE, insert_time TIMESTAMP_NTZ")

# Rows staged by an older ingest, each with the reply it came from.
REPLY_STAGE_SCHEMA = ("stage_id BIGINT, response_id BIGINT, city STRING, date DATE, temp DOUBLE, "
                      "conditions STRING, insert_time TIMESTAMP_NTZ")

# Input tables of a data folder and their schemas.
SOURCE_SCHEMAS = {
    "observations": STAGE_SCHEMA,
    "weather_responses": RESPONSES_SCHEMA,
    "places": PLACES_SCHEMA,
    "wh_country": COUNTRY_SCHEMA,
    "wh_city": CITY_SCHEMA,
    "wh_condition": CONDITION_SCHEMA,
    "wh_temperature": FACT_SCHEMA,
    "reply_archive": RESPONSES_SCHEMA,
    "reply_stage": REPLY_STAGE_SCHEMA,
    "history_lines": "line_no BIGINT, line STRING",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table of a data folder with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(folder, name))


class SourceTables:
    """The input tables of one data folder, read lazily by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS:
            return read_source(self.spark, self.folder, name)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return table_path(self.folder, name)
