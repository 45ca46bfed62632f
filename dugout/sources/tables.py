"""Readers for the delivered tables, each with its declared schema.

Reading with a declared schema keeps Spark from inferring anything and lets
the Parquet scan prune columns and push filters (``ReadSchema`` and
``PushedFilters`` in the plan).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GAME_LINES = T.StructType(
    [
        T.StructField("season", T.IntegerType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

TEAMS = T.StructType(
    [
        T.StructField("team_id", T.StringType()),
        T.StructField("league", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("nickname", T.StringType()),
        T.StructField("park_id", T.StringType()),
        T.StructField("first_season", T.IntegerType()),
        T.StructField("last_season", T.IntegerType()),
    ]
)

PARKS = T.StructType(
    [
        T.StructField("park_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("opened", T.DateType()),
        T.StructField("capacity", T.IntegerType()),
        T.StructField("surface", T.StringType()),
    ]
)

PEOPLE = T.StructType(
    [
        T.StructField("person_id", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("team_id", T.StringType()),
        T.StructField("bats", T.StringType()),
        T.StructField("throws", T.StringType()),
        T.StructField("birth_date", T.DateType()),
        T.StructField("debut_date", T.DateType()),
    ]
)

FORECASTS = T.StructType(
    [
        T.StructField("forecast_id", T.LongType()),
        T.StructField("game_key", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("issued_at", T.TimestampType()),
        T.StructField("home_win_prob", T.DoubleType()),
        T.StructField("pick", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "game_lines": GAME_LINES,
    "teams": TEAMS,
    "parks": PARKS,
    "people": PEOPLE,
    "forecasts": FORECASTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One delivered table, read from ``<tables_dir>/<name>.parquet`` with its schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def game_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered game-log lines."""
    return read_table(spark, tables_dir, "game_lines")


def teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "teams")


def parks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "parks")


def people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "people")


def forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "forecasts")
