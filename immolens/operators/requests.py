"""Request tables: de-duplication, validation and requests that nothing can serve."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def once(requests: DataFrame, key: str = "request_id") -> DataFrame:
    """One row per request: a repeated id always repeats the whole row."""
    return requests.dropDuplicates([key])


def prepare_valuation_requests(requests: DataFrame) -> DataFrame:
    """One row per valuation request with the estimate that can serve it.

    'invalid' when city, type or a positive area is missing; 'short' when rooms
    are missing (only the simple estimate applies); otherwise 'full'.
    """
    r = once(requests)
    invalid = (F.col("city").isNull() | F.col("property_type").isNull()
               | F.col("area").isNull() | F.isnan("area") | ~(F.col("area") > 0))
    short = (F.col("bedrooms").isNull() | F.isnan("bedrooms")
             | F.col("bathrooms").isNull() | F.isnan("bathrooms"))
    status = F.when(invalid, "invalid").when(short, "short").otherwise("full")
    return r.select("request_id", "city", "property_type", "area", "bedrooms", "bathrooms",
                    status.alias("status"))


def available_types_text(listings: DataFrame):
    """All distinct property types, sorted and joined by ', ', as a scalar column."""
    return listings.select(
        F.array_join(F.array_sort(F.collect_set("property_type")), ", ")).scalar()


def unmatched_requests(listings: DataFrame, requests: DataFrame) -> DataFrame:
    """Valuation requests whose exact (city, type) pair has no listings.

    An anti-join against the distinct segments; null labels never match. Each
    row carries the list of types that do exist.
    """
    segments = listings.select("city", "property_type").distinct()
    r = once(requests).select("request_id", "city", "property_type")
    cond = (r["city"] == segments["city"]) & (r["property_type"] == segments["property_type"])
    unmatched = r.join(segments, cond, "left_anti")
    return unmatched.withColumn("available_types", available_types_text(listings))
