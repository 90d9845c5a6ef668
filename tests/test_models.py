"""Invariants of the fitted models and of the distributed running sums.

Model outputs depend on the fit, so the tests check laws that any correct fit
keeps. The synthetic rows are made up for the tests.
"""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from comparing import tables_dir
from immolens.operators import  valuation
from immolens.plans import jobs


@pytest.fixture(scope="module")
def planted(spark):
    rnd = random.Random(3)
    rows = []
    for g in ("a", "b"):
        for i in range(300):
            area = rnd.uniform(30, 300)
            rooms = float(rnd.randint(1, 6))
            slope = 7000 if g == "a" else 2000
            rows.append((g, i + (0 if g == "a" else 10_000), [area, rooms, 1.0], slope * area + rnd.gauss(0, 20000)))
    return spark.createDataFrame(rows, "group string, row_id long, x array<double>, y double")


def test_fit_clusters_laws_on_listings(spark):
    out = jobs.fit_clusters(spark, tables_dir("sf0.001"))
    rows = out.collect()
    z = jobs.standardize(spark, tables_dir("sf0.001")).collect()
    zs = {r.listing_id: r.z for r in z}
    assert len(rows) == len(zs)
    groups = {}
    for r in rows:
        groups.setdefault((r.city, r.property_type), []).append(r)
    for members in groups.values():
        cents = {r.cluster: r.centroid for r in members}
        for cl, cen in cents.items():
            mean = np.mean([zs[r.listing_id] for r in members if r.cluster == cl], axis=0)
            assert np.allclose(mean, cen, atol=1e-3)
        for r in members:
            d = {c: sum((a - b) ** 2 for a, b in zip(zs[r.listing_id], v)) for c, v in cents.items()}
            assert d[r.cluster] <= min(d.values()) * (1 + 1e-6) + 1e-9


def test_recommendations_without_listings_of_a_deal(spark, scratch_dir):
    for name in ("adverts", "recommendation_requests"):
        table = spark.read.parquet(f"{tables_dir('sf0.001')}/{name}.parquet")
        (table.where("deal = 'vendre'") if name == "adverts" else table).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert {r.deal for r in jobs.recommend_listings_by_deal(spark, scratch_dir).select("deal").distinct().collect()} == {"vendre"}


def test_recommendations_are_written_compressed(spark, scratch_dir):
    fetch = ("'2024-01-01 10:00:00'", "'Villa'", "'1 000 000 DH'", "'Rabat'", "'Agdal'", "'hier'", "'3'", "'2'", "'120 m²'", "'u'", "'vendre'", "'villas'")
    names = ("scraped_at", "title", "price", "city", "district", "posted", "bedrooms", "bathrooms", "area", "url", "deal", "property_type")
    spark.range(300).selectExpr("id AS advert_id", *[f"{v} AS {n}" for v, n in zip(fetch, names)]).withColumn(
        "scraped_at", F.to_timestamp("scraped_at")).write.parquet(f"{scratch_dir}/adverts.parquet")
    spark.range(50).selectExpr("id AS request_id", "timestamp'2024-02-01' AS requested_at", "'Rabat' AS city", "2e6D AS budget",
                               "1 AS min_bedrooms").write.parquet(f"{scratch_dir}/recommendation_requests.parquet")
    recs = jobs.recommend_listings(spark, scratch_dir)
    assert recs.select("request_id", "listing_id").distinct().count() == recs.count() == 50 * 300
    assert recs.inputFiles() and all(f.endswith(".json.gz") for f in recs.inputFiles())


def test_recommendations_are_affordable_rows(spark):
    d = tables_dir("sf0.001")
    recs = jobs.recommend_listings(spark, d)
    affordable = jobs.affordable_listings(spark, d)
    assert recs.select("request_id", "listing_id").exceptAll(affordable.select("request_id", "listing_id")).count() == 0
    per_request = recs.groupBy("request_id").agg(F.countDistinct("property_type").alias("t"))
    assert per_request.where(F.col("t") > 5).count() == 0


def test_recommendations_by_deal_keep_rents_and_sales_apart(spark):
    d = tables_dir("sf0.001")
    recs = jobs.recommend_listings_by_deal(spark, d).cache()
    listed = jobs.listings(spark, d).select("listing_id", "deal")
    assert recs.count() > 0 and recs.join(listed, ["listing_id", "deal"], "left_anti").count() == 0
    assert recs.groupBy("request_id", "listing_id").count().where("count > 1").count() == 0
    assert recs.groupBy("request_id", "deal").agg(F.countDistinct("property_type").alias("t")).where("t > 5").count() == 0


def test_estimates_respect_segment_range_and_reload(spark, scratch_dir):
    d = tables_dir("sf0.01")
    lst = jobs.listings(spark, d)
    model = jobs.price_model(spark, d)
    model.save(f"{scratch_dir}/price")
    loaded = valuation.PriceModel.load(spark, f"{scratch_dir}/price")
    reqs = jobs.valuation_requests(spark, d)
    a = valuation.estimate_price(model, reqs)
    b = valuation.estimate_price(loaded, reqs)
    j = a.alias("a").join(b.alias("b"), "request_id")
    assert j.where(~F.col("a.status").eqNullSafe(F.col("b.status"))
                   | (F.abs(F.col("a.prediction") - F.col("b.prediction")) > 1e-6)).count() == 0
    from immolens.operators.features import train_test_split
    train = train_test_split(lst).where(F.col("split") == "train").groupBy("city", "property_type").agg(
        F.min("price").alias("lo"), F.max("price").alias("hi"))
    ok = a.where(F.col("status") == "ok").join(reqs, "request_id").join(train, ["city", "property_type"])
    assert ok.where((F.col("prediction") < F.col("lo") - 1e-6) | (F.col("prediction") > F.col("hi") + 1e-6)).count() == 0
    assert a.count() == reqs.count()


def test_clustered_estimates_statuses_and_comparables(spark):
    d = tables_dir("sf0.001")
    lst = jobs.listings(spark, d)
    from immolens.operators import features
    est, comps = valuation.estimate_price_clustered(lst, features.category_codes(lst),
                                                    jobs.valuation_requests(spark, d))
    rows = est.collect()
    assert {r.status for r in rows} <= {"invalid", "no_listings", "no_model", "ok"}
    for r in rows:
        assert (r.prediction is None) == (r.status != "ok")
    ok = {r.request_id: r for r in rows if r.status == "ok"}
    req = {r.request_id: r for r in jobs.valuation_requests(spark, d).collect()}
    for c in comps.collect():
        q = req[c.request_id]
        assert c.request_id in ok and c.cluster == ok[c.request_id].cluster
        assert abs(c.area - q.area) <= 20 and abs(c.bedrooms - q.bedrooms) <= 1
        assert abs(c.bathrooms - q.bathrooms) <= 1
