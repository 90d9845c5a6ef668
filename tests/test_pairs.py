"""Pairs of requests and listings: all of them, in files that stay small."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from comparing import tables_dir
from immolens.operators import  valuation
from immolens.plans import jobs


@pytest.fixture(scope="module")
def many(spark):
    """2,000 listings and 500 requests of two cities, with values that are null here and there."""
    listings = spark.range(2000).selectExpr(
        "id * 7919 % 100003 AS listing_id", "if(id % 5 = 0, 'Salé', 'Rabat') AS city", "if(id % 3 = 0, 'villas', 'studios') AS property_type",
        "1000.0D * (id * 37 % 701) AS price", "CAST(20 + id * 13 % 61 AS int) AS area", "CAST(id % 6 AS double) AS bedrooms",
        "CAST(id % 4 AS double) AS bathrooms", "'s' AS segment_id", "CAST(id % 2 AS int) AS cluster")
    requests = spark.range(500).selectExpr(
        "id * 104729 % 1000003 AS request_id", "if(id % 50 = 0, null, if(id % 4 = 0, 'Salé', 'Rabat')) AS city",
        "if(id % 2 = 0, 'villas', 'studios') AS property_type", "if(id % 41 = 0, null, 1000.0D * (id * 11 % 800)) AS budget",
        "if(id % 43 = 0, null, CAST(id % 5 AS int)) AS min_bedrooms", "if(id % 47 = 0, null, 25.5D + id * 17 % 50) AS area",
        "CAST(id % 6 AS double) AS bedrooms", "CAST(id % 4 AS double) AS bathrooms", "'s' AS segment_id", "CAST(id % 2 AS int) AS cluster")
    return listings.cache(), requests.cache()


def near(column, tolerance):
    return F.abs(F.col(f"l.{column}") - F.col(f"r.{column}")) <= tolerance


def check(pairs, many, condition, size, path):
    """``pairs`` are those of a plain join, and a written one takes at most ``size`` bytes."""
    found = pairs.select("request_id", "listing_id")
    want = many[0].alias("l").join(many[1].alias("r"), condition).select("request_id", "listing_id")
    assert found.exceptAll(want).isEmpty() and want.exceptAll(found).isEmpty()
    pairs.coalesce(1).write.parquet(path)
    written = sum(os.path.getsize(f"{path}/{f}") for f in os.listdir(path) if f.endswith(".parquet"))
    assert want.count() > 10_000 and written <= size * want.count()


def test_requests_of_the_same_comparables_are_looked_up_once(spark):
    requests = spark.createDataFrame(
        [(i, "Rabat", "villas", area, 2.0, 1.0) for i, area in enumerate([80.2, 80.4, 80.0, 81.0, 80.3])],
        "request_id long, city string, property_type string, area double, bedrooms double, bathrooms double")
    estimates = spark.createDataFrame(
        [(0, "ok", 1.0, 0.5, 3), (1, "ok", 1.0, 0.5, 3), (2, "ok", 1.0, 0.5, 3), (3, "ok", 1.0, 0.5, 3), (4, "no_model", None, None, None)],
        "request_id long, status string, prediction double, rmse double, cluster int")
    asked = valuation.sharing_comparables(estimates, requests)
    assert sorted(map(tuple, asked.collect())) == [(0, 0), (1, 0), (2, 2), (3, 3)]
    found = spark.createDataFrame([(i, p) for i in (0, 1) for p in (5.0, 5.0, 7.0)], "request_id long, price double")
    prices = valuation.looked_up_prices(found, asked)
    assert sorted(map(tuple, prices.collect())) == [(0, 5.0, 2), (0, 7.0, 1)]
    report = {r.request_id: (r.n, r.low, r.high) for r in valuation.valuation_report(estimates, asked, prices).collect()}
    assert report == {0: (3, 5.0, 7.0), 1: (3, 5.0, 7.0), 2: (0, None, None), 3: (0, None, None), 4: (0, None, None)}


def test_written_comparables_keep_their_order(spark, scratch_dir):
    d = tables_dir("sf0.001")
    os.symlink(f"{d}/adverts.parquet", f"{scratch_dir}/adverts.parquet")
    # Made up for the test: every request comes from 40 visitors.
    spark.read.parquet(f"{d}/valuation_requests.parquet").join(spark.range(40).withColumnRenamed("id", "visitor")).withColumn(
        "request_id", F.col("request_id") * 40 + F.col("visitor")).drop("visitor").write.parquet(f"{scratch_dir}/valuation_requests.parquet")
    rows = runs = 0
    for file in jobs.clustered_comparables(spark, scratch_dir).inputFiles():
        ids = pq.read_table(file.removeprefix("file://"), columns=["listing_id"])["listing_id"].to_numpy()
        rows, runs = rows + len(ids), runs + (len(ids) > 0) + int((ids[1:] != ids[:-1]).sum())
    assert 0 < runs <= rows / 40
