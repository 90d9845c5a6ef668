"""Price estimates: segment forests, clustered forests and their hold-out errors.

Two estimators serve valuation requests:

- the simple estimate trains a forest of price on (area, city code, type code)
  per exact (city, property_type) segment;
- the clustered estimate standardises (area, bedrooms, bathrooms, city code,
  type code) within a segment, groups the segment's listings with k-means and
  trains a forest per cluster on the unscaled features.

Models are fitted for every segment at once (``forest`` and ``kmeans``), saved
as tables, and scored against whole request tables with joins.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immolens.functions.parsing import unify_property_type
from immolens.operators import forest, kmeans
from immolens.operators.comparables import AREA_TOLERANCE, cluster_comparables
from immolens.operators.features import (
    FEATURES3,
    FEATURES5,
    category_codes,
    cluster_count,
    double_array,
    holdout_rmse_baseline,
    segment_moments,
    train_test_split,
    with_codes,
    z_scores,
)
from immolens.operators.requests import once
from immolens.operators.stats import price_distribution

SEED = 123
SIMPLE_TREES = 20
CLUSTER_TREES = 50


def segment_key(*labels) -> Column:
    """An unambiguous text key for a tuple of labels (JSON array)."""
    return F.to_json(F.array(*[F.col(c) if isinstance(c, str) else c for c in labels]))


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


# Simple estimate


@dataclass
class PriceModel:
    """Segment forests with the codes their features use and the segment sizes."""

    nodes: DataFrame   # forest nodes, group = segment_key(city, property_type)
    codes: DataFrame   # category codes
    sizes: DataFrame   # group, n, n_train

    def save(self, path: str) -> None:
        for name in ("nodes", "codes", "sizes"):
            getattr(self, name).write.mode("overwrite").parquet(os.path.join(path, name))

    @staticmethod
    def load(spark: SparkSession, path: str) -> PriceModel:
        return PriceModel(*[spark.read.parquet(os.path.join(path, n))
                            for n in ("nodes", "codes", "sizes")])


def fit_price_model(listings: DataFrame, codes: DataFrame, num_trees: int = SIMPLE_TREES,
                    seed: int = SEED) -> PriceModel:
    """Forests of every exact segment, trained on its 'train' listings."""
    codes = _checkpoint(codes)
    split = train_test_split(listings)
    train = with_codes(split.where(F.col("split") == "train"), codes)
    rows = train.select(segment_key("city", "property_type").alias("group"),
                        F.col("listing_id").alias("row_id"),
                        double_array(FEATURES3).alias("x"), F.col("price").alias("y"))
    nodes = _checkpoint(forest.train_forests(rows, 3, num_trees, seed))
    sizes = split.groupBy(segment_key("city", "property_type").alias("group")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("split") == "train").alias("n_train"))
    return PriceModel(nodes, codes, _checkpoint(sizes))


def estimate_price(model: PriceModel, requests: DataFrame) -> DataFrame:
    """One estimate per request from its exact segment's forest, with a status.

    'invalid' (no area), 'no_listings' (empty segment), 'no_training_rows'
    (segment without training listings) or 'ok'.
    """
    req = with_codes(once(requests), model.codes).withColumn(
        "group", segment_key("city", "property_type"))
    # One row per segment.
    req = req.join(F.broadcast(model.sizes), "group", "left")
    status = (F.when(F.col("area").isNull() | F.isnan("area"), "invalid")
              .when(F.col("n").isNull(), "no_listings")
              .when(F.col("n_train") == 0, "no_training_rows")
              .otherwise("ok"))
    req = req.withColumn("status", status)
    queries = req.where(F.col("status") == "ok").select(
        "group", F.col("request_id").alias("query_id"), double_array(FEATURES3).alias("x"))
    preds = forest.predict(model.nodes, queries).drop("group")
    return req.join(preds, req["request_id"] == preds["query_id"], "left").select(
        "request_id", F.when(F.col("status") == "ok", F.col("prediction")).alias("prediction"),
        "status")


def holdout_errors(nodes: DataFrame, test: DataFrame) -> DataFrame:
    """(group, rmse): the error of each group's forest on the test listings, given as group, x and price.

    Listings of equal features have one prediction, so their prices are added up before they
    meet the forest: their mean squared error is the variance of the prices plus the squared
    distance of the mean price from the prediction.
    """
    alike = test.groupBy("group", "x").agg(
        F.count("price").alias("n"), F.avg("price").alias("mean"), F.var_pop("price").alias("variance"))
    error = F.col("variance") + (F.col("prediction") - F.col("mean")) ** 2
    return forest.predict(nodes, alike.withColumn("query_id", F.xxhash64("x")), keep=("n", "mean", "variance")).groupBy("group").agg(
        F.sqrt(F.sum(F.col("n") * error) / F.sum("n")).alias("rmse"))


def estimate_accuracy(model: PriceModel, listings: DataFrame) -> DataFrame:
    """Hold-out error of each segment's forest beside that of the segment's mean training price.

    One row per exact segment; both errors are null where nothing was trained or
    nothing can be tested. ``listings`` are those the model was fitted on.
    """
    test = with_codes(train_test_split(listings).where(F.col("split") == "test"), model.codes).select(
        segment_key("city", "property_type").alias("group"), double_array(FEATURES3).alias("x"), "price")
    errors = holdout_errors(model.nodes, test).withColumnRenamed("rmse", "model_rmse")
    means = holdout_rmse_baseline(listings).withColumn("group", segment_key("city", "property_type"))
    return means.join(errors, "group", "left").select(
        "city", "property_type", "n_train", "n_test", "model_rmse", F.col("rmse").alias("baseline_rmse"))


# Clustered estimate


@dataclass
class ClusteredModel:
    """Per segment: feature moments, centroids, cluster forests and their errors."""

    moments: DataFrame     # group, _n, mean, std
    members: DataFrame     # group, listing_id, city, property_type, area, bedrooms,
    #                        bathrooms, price, split, features5, z, cluster, centroid
    centroids: DataFrame   # group, cluster, centroid
    nodes: DataFrame       # forest nodes, group = cluster_key(segment, cluster)
    errors: DataFrame      # group, cluster, n_train, n_test, rmse, has_forest

    def save(self, path: str) -> None:
        for name in ("moments", "members", "centroids", "nodes", "errors"):
            getattr(self, name).write.mode("overwrite").parquet(os.path.join(path, name))

    @staticmethod
    def load(spark: SparkSession, path: str) -> ClusteredModel:
        return ClusteredModel(*[spark.read.parquet(os.path.join(path, n))
                                for n in ("moments", "members", "centroids", "nodes", "errors")])


def cluster_key(group: Column, cluster: Column) -> Column:
    return F.to_json(F.array(group, cluster.cast("string")))


def cluster_members(members: DataFrame, seed: int = SEED) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Standardises and clusters every segment in ``members``.

    ``members`` holds ``group`` (segment key, string), ``features5`` (unscaled,
    with codes) and any other columns. Returns the segments' moments, the members
    with ``z``, ``cluster`` and ``centroid``, and the centroids.
    """
    moments = _checkpoint(segment_moments(members, "features5", 5, by=["group"]))
    z = members.join(F.broadcast(moments.select("group", "mean", "std")), "group").withColumn(
        "z", z_scores(F.col("features5"), F.col("mean"), F.col("std"))).drop("mean", "std")
    z = _checkpoint(z)
    k = moments.select("group", cluster_count(F.col("_n")).alias("k"))
    fitted = kmeans.fit(z.select("group", "z"), k, 5, seed)
    assigned = _checkpoint(kmeans.assign(z, fitted))
    return moments, assigned, fitted.select("group", F.inline("centroids"))


def fit_clustered(members: DataFrame, num_trees: int = CLUSTER_TREES,
                  seed: int = SEED) -> ClusteredModel:
    """Clusters every segment in ``members`` and fits a forest per cluster.

    Besides the columns for clustering, ``members`` holds ``listing_id``, ``price`` and ``split``.
    """
    moments, assigned, centroids = cluster_members(members, seed)
    ckey = cluster_key(F.col("group"), F.col("cluster"))
    train = assigned.where(F.col("split") == "train").select(
        ckey.alias("group"), F.col("listing_id").alias("row_id"),
        F.col("features5").alias("x"), F.col("price").alias("y"))
    nodes = _checkpoint(forest.train_forests(train, 5, num_trees, seed))
    test = assigned.where(F.col("split") == "test").select(
        ckey.alias("group"), F.col("features5").alias("x"), "price")
    rmse = holdout_errors(nodes, test).withColumnRenamed("group", "_ckey")
    errors = assigned.groupBy("group", "cluster").agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"),
    ).withColumn("_ckey", ckey).join(rmse, "_ckey", "left").select(
        "group", "cluster", "n_train", "n_test", "rmse", (F.col("n_train") > 0).alias("has_forest"))
    return ClusteredModel(moments, assigned, centroids, nodes, _checkpoint(errors))


def segment_members(listings: DataFrame, codes: DataFrame) -> DataFrame:
    """Listings keyed by their exact segment, with split and five features."""
    coded = with_codes(train_test_split(listings), codes)
    return coded.select(
        segment_key("city", "property_type").alias("group"), "listing_id", "city",
        "property_type", "area", "bedrooms", "bathrooms", "price", "split",
        double_array(FEATURES5).alias("features5"))


def request_segments(listings: DataFrame, requests: DataFrame) -> DataFrame:
    """Listings of each request segment: city containing the text, same type.

    A request segment is its (lower-cased city text, lower-cased type). The
    text match runs between the distinct request segments and the distinct
    listing label pairs, two dictionary-sized tables joined on the type; the
    matched label pairs then select listings with an equi-join.
    """
    keys = requests.where(F.col("city").isNotNull() & F.col("property_type").isNotNull()).select(
        F.lower("city").alias("_text"),
        F.lower(unify_property_type("property_type")).alias("_type")).distinct()
    labels = listings.select("city", "property_type").distinct()
    matched = keys.join(labels, (F.lower(labels["property_type"]) == F.col("_type"))
                        & F.lower(labels["city"]).contains(F.col("_text")))
    matched = matched.select(segment_key("_text", "_type").alias("group"), "city", "property_type")
    # One row per matched pair of labels.
    return listings.join(F.broadcast(matched), ["city", "property_type"])


def request_group(requests: DataFrame) -> Column:
    return segment_key(F.lower("city"), F.lower(unify_property_type("property_type")))


def fit_for_requests(listings: DataFrame, codes: DataFrame, requests: DataFrame,
                     seed: int = SEED) -> tuple[ClusteredModel, DataFrame]:
    """Fits the clustered model of every request segment.

    Returns the model and, per segment, the lowest city and type codes among
    its listings (the codes a request of that segment is scored with).
    """
    seg = request_segments(listings, once(requests))
    coded = with_codes(train_test_split(seg), codes)
    members = coded.select(
        "group", "listing_id", "city", "property_type", "area", "bedrooms", "bathrooms",
        "price", "split", "city_code", "type_code", double_array(FEATURES5).alias("features5"))
    model = fit_clustered(members, seed=seed)
    seg_codes = members.groupBy("group").agg(F.min("city_code").alias("_cc"),
                                             F.min("type_code").alias("_tc"))
    return model, _checkpoint(seg_codes)


def estimate_price_clustered(listings: DataFrame, codes: DataFrame, requests: DataFrame,
                             seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Clustered estimates and their comparables for a request table.

    Returns (estimates, comparables), both keyed by request_id.
    """
    model, seg_codes = fit_for_requests(listings, codes, requests, seed)
    return score_clustered(model, seg_codes, once(requests))


def score_clustered(model: ClusteredModel, seg_codes: DataFrame,
                    requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Scores requests with a fitted clustered model; returns (estimates, comparables)."""
    req = requests.withColumn("group", request_group(requests))
    req = req.join(F.broadcast(model.moments.select("group", "mean", "std")), "group", "left") \
        .join(F.broadcast(seg_codes), "group", "left")
    invalid = F.col("area").isNull() | F.col("bedrooms").isNull() | F.col("bathrooms").isNull()
    invalid = invalid | F.isnan("area") | F.isnan("bedrooms") | F.isnan("bathrooms")
    fitted = model.errors.groupBy("group").agg(
        F.min(F.when(F.col("has_forest"), F.col("cluster"))).alias("_fallback"))
    req = req.join(F.broadcast(fitted), "group", "left")
    status = (F.when(invalid, "invalid").when(F.col("mean").isNull(), "no_listings")
              .when(F.col("_fallback").isNull(), "no_model").otherwise("ok"))
    req = req.withColumn("status", status)
    ok = req.where(F.col("status") == "ok").withColumn(
        "features5", F.array(*[F.col(c).cast("double") for c in ("area", "bedrooms", "bathrooms",
                                                                  "_cc", "_tc")]))
    ok = ok.withColumn("z", z_scores(F.col("features5"), F.col("mean"), F.col("std")))
    live = model.errors.select("group", "cluster").join(model.centroids, ["group", "cluster"])
    table = live.groupBy("group").agg(F.collect_list(F.struct("cluster", "centroid")).alias("centroids"))
    near = ok.join(F.broadcast(table), "group").withColumn(
        "_near", kmeans.nearest(F.col("z"), F.col("centroids"))["cluster"])
    near = near.join(F.broadcast(model.errors.select(
        "group", F.col("cluster").alias("_near"), F.col("has_forest").alias("_near_ok"))),
        ["group", "_near"], "left")
    near = near.withColumn("used_fallback", ~F.coalesce(F.col("_near_ok"), F.lit(False))) \
        .withColumn("cluster", F.when(F.col("used_fallback"), F.col("_fallback")).otherwise(F.col("_near")))
    near = near.join(F.broadcast(model.errors.select("group", "cluster", "rmse")), ["group", "cluster"], "left")
    queries = near.select(cluster_key(F.col("group"), F.col("cluster")).alias("group"),
                          F.col("request_id").alias("query_id"), F.col("features5").alias("x"))
    preds = forest.predict(model.nodes, queries).drop("group")
    scored = near.join(preds, near["request_id"] == preds["query_id"], "left").select(
        "request_id", "prediction", "rmse", "cluster", "used_fallback")
    estimates = req.select("request_id", "status").join(scored, "request_id", "left").select(
        "request_id", "prediction", "rmse", "cluster", "used_fallback", "status")
    used = near.select("request_id", F.col("group").alias("segment_id"), "cluster", "area",
                       "bedrooms", "bathrooms")
    members = model.members.select(F.col("group").alias("segment_id"), "cluster", "listing_id",
                                   "area", "bedrooms", "bathrooms", "price")
    comparables = cluster_comparables(members, used)
    return estimates, comparables


def sharing_comparables(estimates: DataFrame, requests: DataFrame) -> DataFrame:
    """(request_id, looked_up): each estimated request with the one whose comparables stand for its own.

    Listings have whole surfaces, so requests of one cluster and equal rooms whose bands hold the same surfaces
    have the same comparables.
    """
    surfaces = F.ceil(F.col("area") - F.lit(AREA_TOLERANCE)), F.floor(F.col("area") + F.lit(AREA_TOLERANCE))
    alike = Window.partitionBy("group", "cluster", "bedrooms", "bathrooms", *surfaces)
    used = estimates.where("status = 'ok'").select("request_id", "cluster")
    return requests.withColumn("group", request_group(requests)).join(used, "request_id").select(
        "request_id", F.min("request_id").over(alike).alias("looked_up"))


def looked_up_prices(comparables: DataFrame, asked: DataFrame) -> DataFrame:
    """(request_id, price, n): how many comparables of each request that ``asked`` looks up have each price."""
    looked_up = asked.select(F.col("looked_up").alias("request_id")).distinct()
    # One id per kind of request, so that the comparables stay where they are read.
    return comparables.join(F.broadcast(looked_up), "request_id", "left_semi").groupBy("request_id", "price").agg(
        F.count(F.lit(1)).alias("n"))


def valuation_report(estimates: DataFrame, asked: DataFrame, prices: DataFrame) -> DataFrame:
    """Each clustered estimate with the price distribution of its comparables.

    ``asked`` and ``prices`` are those of ``sharing_comparables`` and ``looked_up_prices``. Requests
    without any comparables have n = 0 and no distribution.
    """
    found = price_distribution(prices, "request_id", weight="n").withColumnRenamed("request_id", "looked_up")
    return estimates.join(asked, "request_id", "left").join(found, "looked_up", "left").select(
        "request_id", "status", "prediction", "rmse", F.coalesce("n", F.lit(0)).alias("n"), "low", "high", "counts", "density")


# Rents and sales apart

DEALS = ("louer", "vendre")


def fit_deal(listings: DataFrame, requests: DataFrame, path: str) -> None:
    """Fits and saves both estimates' models for the listings of one deal, for use by ``estimate_deal``."""
    model = fit_price_model(listings, category_codes(listings))
    model.save(os.path.join(path, "simple"))
    estimate_accuracy(model, listings).write.parquet(os.path.join(path, "accuracy"))
    full = once(requests).where(~_short_form())
    clustered, segment_codes = fit_for_requests(listings, model.codes, full)
    clustered.save(os.path.join(path, "clustered"))
    segment_codes.write.parquet(os.path.join(path, "segment_codes"))


def _short_form() -> Column:
    return F.col("bedrooms").isNull() | F.col("bathrooms").isNull()


def estimate_deal(requests: DataFrame, path: str) -> DataFrame:
    """One estimate per request from saved models: simple for short forms without rooms, else clustered.

    ``rmse`` is the hold-out error of the forest used.
    """
    spark = requests.sparkSession
    asked = once(requests)
    short = asked.where(_short_form())
    errors = spark.read.parquet(os.path.join(path, "accuracy")).select("city", "property_type", "model_rmse")
    simple = estimate_price(PriceModel.load(spark, os.path.join(path, "simple")), short)
    simple = simple.join(short.select("request_id", "city", "property_type"), "request_id").join(errors, ["city", "property_type"], "left").select(
        "request_id", F.lit("simple").alias("method"), "status", "prediction", F.when(F.col("status") == "ok", F.col("model_rmse")).alias("rmse"))
    clustered, _ = score_clustered(ClusteredModel.load(spark, os.path.join(path, "clustered")),
                                   spark.read.parquet(os.path.join(path, "segment_codes")), asked.where(~_short_form()))
    return simple.unionByName(clustered.select("request_id", F.lit("clustered").alias("method"), "status", "prediction", "rmse"))
