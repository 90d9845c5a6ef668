"""The most similar other listings of every listing.

Listings are compared by surface and rooms, each measured in the standard deviations of
its city and type. Listings with the same surface and rooms stand for each other, so the search runs
over the distinct combinations of a market, of which there are far fewer than
listings, with the few ids of each that can be among the nearest.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MARKET = ["city", "property_type", "deal"]
MEASURES = ["area", "bedrooms", "bathrooms"]
NEAREST = 5


def nearest_items(points: np.ndarray, items: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The distances and ids of the ``k`` nearest ``items`` of each point, nearest first; missing ones are infinitely far.

    Both have (surface, bedrooms, bathrooms) as columns. Among items with the same rooms, the nearest are
    the next ``k`` smaller and the next ``k`` larger surfaces.
    """
    far, found = np.full((len(points), k), np.inf), np.zeros((len(points), k), np.int64)
    order = np.lexsort(items.T)
    items, ids = items[order], ids[order]
    opens = np.flatnonzero(np.append(True, (np.diff(items[:, 1:], axis=0) != 0).any(axis=1)))
    for a, b in zip(opens, np.append(opens[1:], len(items))):
        at = a + np.searchsorted(items[a:b, 0], points[:, 0])[:, None] + np.arange(-k, k)
        near = np.clip(at, a, b - 1)
        distance = np.sqrt(((points[:, None, :] - items[near]) ** 2).sum(axis=2))
        distance[near != at] = np.inf
        distance, near = np.hstack([far, distance]), np.hstack([found, ids[near]])
        best = np.argsort(distance, axis=1, kind="stable")[:, :k]
        far, found = np.take_along_axis(distance, best, 1), np.take_along_axis(near, best, 1)
    return far, found


def similar_listings(listings: DataFrame, k: int = NEAREST) -> DataFrame:
    """The ``k`` nearest other listings of each listing's city, type and deal, or all if there are fewer."""
    spread = listings.groupBy("city", "property_type").agg(
        *[F.coalesce(F.stddev_samp(c), F.lit(0.0)).alias(f"{c}_spread") for c in MEASURES])
    alike = Window.partitionBy(*MARKET, *MEASURES).orderBy("listing_id")
    few = listings.select("listing_id", *MARKET, *MEASURES).withColumn("place", F.row_number().over(alike)).where(F.col("place") <= k + 1)

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        spreads = rows[[f"{c}_spread" for c in MEASURES]].to_numpy(float)
        scaled = np.divide(rows[MEASURES].to_numpy(float), spreads, out=np.zeros_like(spreads), where=spreads > 0)
        first = (rows["place"] == 1).to_numpy()
        # one more than asked for, since a listing finds itself
        distance, ids = nearest_items(scaled[first], scaled, rows["listing_id"].to_numpy(), k + 1)
        out = rows.loc[first, MARKET + MEASURES]
        return out.assign(near=[[{"distance": d, "similar_id": i} for d, i in zip(*pair) if np.isfinite(d)]
                                for pair in zip(distance.tolist(), ids.tolist())])

    kinds = ", ".join(f"{c} {listings.schema[c].dataType.simpleString()}" for c in MARKET + MEASURES)
    near = few.join(spread, ["city", "property_type"]).groupBy(*MARKET).applyInPandas(
        search, f"{kinds}, near array<struct<distance:double,similar_id:bigint>>")
    others = F.filter("near", lambda n: n["similar_id"] != F.col("listing_id"))
    ranked = listings.join(near, MARKET + MEASURES).select("listing_id", F.posexplode(F.slice(others, 1, k)).alias("place", "other"))
    return ranked.select("listing_id", (F.col("place") + 1).alias("rank"), "other.similar_id", "other.distance")
