"""The dated history of every listing, from the advert fetch log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immolens.operators.cleaning import REQUIRED_FIELDS, is_complete, parse_fields


def listing_history(adverts: DataFrame) -> DataFrame:
    """One row per stretch of time in which a listing stayed the same.

    A row lasts from the first fetch that shows its values to the next fetch that
    shows others or is incomplete; the current one has no end. An incomplete fetch takes
    the listing off the market until a complete one returns. Copies of a fetch change nothing,
    so they need no removal, and one sort by advert and time serves both windows.
    """
    parsed = parse_fields(adverts)
    fetches = parsed.select("advert_id", "scraped_at", F.when(is_complete(parsed), F.struct(*REQUIRED_FIELDS)).alias("shown"))
    by_time = Window.partitionBy("advert_id").orderBy("scraped_at")
    is_first = F.lag("scraped_at").over(by_time).isNull()
    changes = fetches.withColumn("changed", is_first | ~F.col("shown").eqNullSafe(F.lag("shown").over(by_time))).where("changed")
    return changes.withColumn("valid_to", F.lead("scraped_at").over(by_time)).where("shown is not null").select(
        F.col("advert_id").alias("listing_id"), F.col("scraped_at").alias("valid_from"), "valid_to", "shown.*")
