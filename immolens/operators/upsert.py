"""A listings table kept current by merging batches of advert fetches.

The store holds, per advert, the latest fetch seen so far (complete or not), as
Parquet versions ``version=N`` under one folder; a merge writes version N + 1
and never rewrites a version in place. The published listings are the stored
fetches that pass the cleaning rules. A fetch replaces its advert's stored
fetch only when it is newer, so late fetches and exact repeats change nothing
and merging the same batch twice gives the same table.

Most versions hold the merged batch only. Every ``FOLD_EVERY`` merges a version
holds the whole table instead: one aggregation keyed by ``advert_id`` over all that
came since the last such version. A reader does the same over the versions since then.
A merge thus costs what its batch costs, plus a small share of the table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from immolens.operators.cleaning import latest_fetches, parse_fields, to_listings
from immolens.sources.tables import ADVERT_COLUMNS, ADVERT_SCHEMA

VERSION_PREFIX = "version="
FOLD_EVERY = 16


def _versions(spark: SparkSession, store: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(store)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


def stored_fetches(spark: SparkSession, store: str) -> DataFrame:
    """The latest stored fetch per advert (empty before the first merge)."""
    versions = _versions(spark, store)
    if not versions:
        return spark.createDataFrame([], ADVERT_SCHEMA)
    whole = versions[-1] - versions[-1] % FOLD_EVERY
    live = [os.path.join(store, f"{VERSION_PREFIX}{v}") for v in versions if v >= whole]
    return latest_fetches(spark.read.parquet(*live).select(*ADVERT_COLUMNS))


def merge_fetches(spark: SparkSession, store: str, batch: DataFrame) -> int:
    """Merges a batch of fetches into the store; returns the new version number."""
    versions = _versions(spark, store)
    version = (versions[-1] + 1) if versions else 1
    merged = batch.select(*ADVERT_COLUMNS)
    if version % FOLD_EVERY == 0:
        merged = latest_fetches(stored_fetches(spark, store).unionByName(merged))
    merged.write.mode("overwrite").parquet(os.path.join(store, f"{VERSION_PREFIX}{version}"))
    return version


def published_listings(spark: SparkSession, store: str) -> DataFrame:
    """The clean listings of the store: stored fetches that pass the rules."""
    return to_listings(parse_fields(stored_fetches(spark, store)))
