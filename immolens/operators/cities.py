"""One name for every city, however adverts, requests and filters spell it."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def plain(spelling: str) -> str:
    """The spelling without accents, in lower case, with single spaces between its words."""
    letters = (c for c in unicodedata.normalize("NFD", spelling) if unicodedata.category(c) != "Mn")
    return " ".join("".join(letters).lower().split())


@F.pandas_udf(StringType())
def _plain(spellings: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in spellings:
        yield batch.map(plain)


def city_names(listings: DataFrame, *tables: DataFrame) -> DataFrame:
    """Every spelling in the ``city`` column of ``tables``, with its listings and the city's name.

    The name is the spelling with most listings, the first in code-point order among
    equals, and null for a city without listings. Listings are counted and spellings made distinct before anything
    is compared, so Python sees each spelling once.
    """
    seen = [t.select(F.col("city").alias("spelling"), F.lit(0).alias("n")) for t in tables]
    every = listings.select(F.col("city").alias("spelling"), F.lit(1).alias("n"))
    for table in seen:
        every = every.unionByName(table)
    spellings = every.where("spelling is not null").groupBy("spelling").agg(F.sum("n").alias("n_listings"))
    keyed = spellings.withColumn("key", _plain("spelling"))
    best = F.min(F.when(F.col("n_listings") > 0, F.struct(-F.col("n_listings"), "spelling")))["spelling"]
    names = keyed.groupBy("key").agg(best.alias("city"))
    return keyed.join(names, "key").select("spelling", "city", "n_listings")
