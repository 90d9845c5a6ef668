"""Readers for the raw tables.

Every table is stored as Parquet under one folder, one ``NAME.parquet`` per
table. Readers only select columns; Catalyst prunes the scan to the columns a
job needs and pushes filters into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ADVERT_COLUMNS = [
    "advert_id", "scraped_at", "title", "price", "city", "district", "posted",
    "bedrooms", "bathrooms", "area", "url", "deal", "property_type",
]

ADVERT_SCHEMA = T.StructType(
    [
        T.StructField("advert_id", T.LongType()),
        T.StructField("scraped_at", T.TimestampType()),
    ]
    + [T.StructField(c, T.StringType()) for c in ADVERT_COLUMNS[2:]]
)

RECOMMENDATION_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("city", T.StringType()),
        T.StructField("budget", T.DoubleType()),
        T.StructField("min_bedrooms", T.IntegerType()),
    ]
)

VALUATION_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("city", T.StringType()),
        T.StructField("property_type", T.StringType()),
        T.StructField("area", T.DoubleType()),
        T.StructField("bedrooms", T.DoubleType()),
        T.StructField("bathrooms", T.DoubleType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_adverts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The advert fetch log: one row per fetch of an advert page."""
    return read_table(spark, tables_dir, "adverts").select(*ADVERT_COLUMNS)


def read_recommendation_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "recommendation_requests").select(
        *RECOMMENDATION_REQUEST_SCHEMA.names
    )


def read_valuation_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "valuation_requests").select(
        *VALUATION_REQUEST_SCHEMA.names
    )


def read_dashboard_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dashboard_filters")
