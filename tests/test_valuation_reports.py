"""Estimates with their errors, distributions and deals: laws that any correct fit keeps."""

import math

import numpy as np
from pyspark.sql import functions as F

from comparing import tables_dir
from immolens.operators import features, valuation
from immolens.operators.features import category_codes, train_test_split
from immolens.plans import jobs


def test_accuracy_of_every_segment(spark):
    d = tables_dir("sf0.01")
    rows = jobs.estimate_accuracy(spark, d).collect()
    base = {(r.city, r.property_type): r for r in jobs.holdout_rmse_baseline(spark, d).collect()}
    assert len(rows) == len(base)
    for r in rows:
        b = base[r.city, r.property_type]
        assert (r.n_train, r.n_test) == (b.n_train, b.n_test)
        assert (r.model_rmse is None) == (r.baseline_rmse is None) == (r.n_train == 0 or r.n_test == 0)


def test_forests_beat_the_mean_price_of_sales(spark):
    # Sales only, and the median segment: pooled rents and a few stray prices of 99,999,999 outweigh any model's error.
    sales = jobs.listings(spark, tables_dir("sf0.01")).where("deal = 'vendre'")
    model = valuation.fit_price_model(sales, category_codes(sales))
    large = valuation.estimate_accuracy(model, sales).where("n_train >= 50 and n_test > 0").collect()
    assert len(large) > 10 and np.median([r.model_rmse / r.baseline_rmse for r in large]) < 0.9


def test_clustered_report(spark):
    rows = jobs.clustered_valuation_report(spark, tables_dir("sf0.001")).collect()
    asked = jobs.valuation_requests(spark, tables_dir("sf0.001")).select("request_id").distinct().count()
    assert len(rows) == asked == len({r.request_id for r in rows}) and any(r.n > 1 for r in rows)
    for r in rows:
        assert (r.n == 0) == (r.counts is None) == (r.low is None) and (r.n == 0 or sum(r.counts) == r.n)
        assert r.status == "ok" or r.n == 0


def test_rents_and_sales_are_estimated_apart(spark):
    d = tables_dir("sf0.001")
    rows = jobs.estimate_price_by_deal(spark, d)
    asked = jobs.valuation_requests(spark, d).dropDuplicates(["request_id"])
    assert rows.count() == 2 * asked.count() == rows.select("request_id", "deal").distinct().count()
    short = F.col("bedrooms").isNull() | F.col("bathrooms").isNull()
    assert rows.join(asked, "request_id").where((F.col("method") == "simple") != short).count() == 0
    assert rows.where((F.col("status") == "ok") != F.col("prediction").isNotNull()).count() == 0
    train = train_test_split(jobs.listings(spark, d)).where("split = 'train'").groupBy("deal", "city", "property_type").agg(
        F.min("price").alias("low"), F.max("price").alias("high"))
    simple = rows.where("method = 'simple' and status = 'ok'").join(asked, "request_id").join(train, ["deal", "city", "property_type"])
    assert simple.count() == rows.where("method = 'simple' and status = 'ok'").count() > 0
    assert simple.where((F.col("prediction") < F.col("low") - 1e-6) | (F.col("prediction") > F.col("high") + 1e-6)).count() == 0


def test_price_models_keep_their_codes_without_the_listings(spark, scratch_dir):
    spark.range(40).selectExpr(
        "id AS listing_id", "if(id % 2 = 0, 'Rabat', 'Salé') AS city", "'Centre' AS district", "'vendre' AS deal", "'villas' AS property_type",
        "CAST(80 + id AS int) AS area", "1000.0D * id AS price").write.parquet(f"{scratch_dir}/listings")
    listings = spark.read.parquet(f"{scratch_dir}/listings")
    codes = category_codes(listings)
    model = valuation.fit_price_model(listings, codes, num_trees=2)
    assert codes.inputFiles() and not model.codes.inputFiles()
    assert sorted(map(tuple, model.codes.collect())) == sorted(map(tuple, codes.collect()))
