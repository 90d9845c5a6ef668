"""Jobs over the raw tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds one Parquet file per table (``adverts.parquet``,
``valuation_requests.parquet``...). The jobs wire readers to operators; the
operators themselves take DataFrames and can be reused on any source.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolens.operators import (
    cities, cleaning, comparables as comp, dashboard, features, history, market, recommend, requests, selection,
    similar, stats, valuation,
)
from immolens.sources import sinks, storage, tables
from immolens.streaming import listings as streams


def listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean listings of the advert log in ``tables_dir``."""
    return cleaning.clean_listings(tables.read_adverts(spark, tables_dir))


# Cleaning


def clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the clean listings as a Parquet table and returns it."""
    return sinks.written_table(listings(spark, tables_dir),
                               storage.work_dir(spark, "clean_listings"))


def parse_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.parse_fields(tables.read_adverts(spark, tables_dir))


def validate_adverts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the rejected fetches and their reasons to a quarantine table."""
    rejected = cleaning.rejected_fetches(tables.read_adverts(spark, tables_dir))
    return sinks.written_table(rejected, storage.work_dir(spark, "quarantine"))


def impute_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.impute_means(tables.read_adverts(spark, tables_dir))


def price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.price_changes(tables.read_adverts(spark, tables_dir))


def price_cut_share_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.price_cut_share_by_segment(tables.read_adverts(spark, tables_dir))


def monthly_price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.monthly_price_trend(tables.read_adverts(spark, tables_dir))


def listing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the dated history of every listing as a table and returns it."""
    return sinks.written_table(history.listing_history(tables.read_adverts(spark, tables_dir)),
                               storage.work_dir(spark, "listing_history"))


def city_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    asking = ("recommendation_requests", "valuation_requests", "dashboard_filters")
    return cities.city_names(listings(spark, tables_dir), tables.read_adverts(spark, tables_dir),
                             *[tables.read_table(spark, tables_dir, name) for name in asking])


# Market statistics


def avg_price_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.avg_price(listings(spark, tables_dir), "property_type")


def avg_price_by_deal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.avg_price(listings(spark, tables_dir), "deal")


def avg_price_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.avg_price(listings(spark, tables_dir), "city")


def deal_share_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.deal_share_by_type(listings(spark, tables_dir))


def avg_bedrooms_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.avg_by_city_and_type(listings(spark, tables_dir), "bedrooms", "avg_bedrooms")


def avg_area_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.avg_by_city_and_type(listings(spark, tables_dir), "area", "avg_area")


def market_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.market_summary(listings(spark, tables_dir))


def city_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.distinct_values(listings(spark, tables_dir), "city")


def property_type_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.distinct_values(listings(spark, tables_dir), "property_type")


def types_in_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.types_in_city(listings(spark, tables_dir))


def segment_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.segment_sizes(listings(spark, tables_dir))


def segment_market_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.segment_market_stats(listings(spark, tables_dir))


def price_quantiles_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.price_quantiles(listings(spark, tables_dir))


def market_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.market_report(listings(spark, tables_dir))


def format_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.format_report(listings(spark, tables_dir))


# Chart statistics


def price_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listings(spark, tables_dir).select("listing_id", "bedrooms", "bathrooms", "area", "price")


def price_trend_bedrooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.price_trend(listings(spark, tables_dir), "bedrooms")


def price_trend_bathrooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.price_trend(listings(spark, tables_dir), "bathrooms")


def price_trend_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.price_trend(listings(spark, tables_dir), "area")


def price_trend_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.price_trend(listings(spark, tables_dir), "area",
                             by=("city", "property_type", "deal"))


def trend_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.trend_band(listings(spark, tables_dir))


def price_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.price_histogram(listings(spark, tables_dir))


def price_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.price_density(listings(spark, tables_dir))


# Selection


def segment_exact(spark: SparkSession, tables_dir: str, city: str | None = "Casablanca",
                  property_type: str | None = "appartements", deal: str | None = None) -> DataFrame:
    return selection.segment_exact(listings(spark, tables_dir), city, property_type, deal).select(
        "listing_id", "city", "district", "property_type", "deal", "price", "area", "bedrooms",
        "bathrooms")


def segment_normalized(spark: SparkSession, tables_dir: str, city: str = "Rabat") -> DataFrame:
    return selection.segment_normalized(listings(spark, tables_dir), city).select(
        "listing_id", "city", "property_type")


def segment_contains(spark: SparkSession, tables_dir: str, city: str = "el",
                     property_type: str = "Maisons") -> DataFrame:
    return selection.segment_contains(listings(spark, tables_dir), city, property_type).select(
        "listing_id", "city", "property_type")


def filter_listings(spark: SparkSession, tables_dir: str, city: str | None = "Marrakech",
                    property_type: str | None = None, min_price: float | None = 500000,
                    max_price: float | None = 0) -> DataFrame:
    return selection.filter_listings(listings(spark, tables_dir), city, property_type,
                                     min_price, max_price).select(
        "listing_id", "city", "property_type", "price")


def search_listings(spark: SparkSession, tables_dir: str,
                    text: str | None = "  Villa  PISCINE ") -> DataFrame:
    return selection.search_listings(listings(spark, tables_dir), text).select("listing_id", "title")


def page_listings(spark: SparkSession, tables_dir: str, order_by: str = "price",
                  ascending: bool = True, page: int = 2, size: int = 10) -> DataFrame:
    return selection.page_listings(listings(spark, tables_dir), order_by, ascending, page, size) \
        .select("position", "listing_id", "price")


def recommendation_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.once(tables.read_recommendation_requests(spark, tables_dir))


def valuation_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.once(tables.read_valuation_requests(spark, tables_dir))


def affordable_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.affordable_listings(
        listings(spark, tables_dir).select("listing_id", "city", "price", "bedrooms"), recommendation_requests(spark, tables_dir)
    ).select("request_id", "listing_id", "price", "bedrooms")


# Features


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.train_test_split(listings(spark, tables_dir)).select(
        "listing_id", "bucket", "split")


def category_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.category_codes(listings(spark, tables_dir))


def lookup_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    codes = features.category_codes(listings(spark, tables_dir))
    return features.lookup_codes(valuation_requests(spark, tables_dir), codes)


def assembled(spark: SparkSession, tables_dir: str) -> DataFrame:
    lst = listings(spark, tables_dir)
    return features.assemble_features(lst, features.category_codes(lst))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assembled(spark, tables_dir).select("listing_id", "features3", "features5")


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.standardize(assembled(spark, tables_dir)).select("listing_id", "z")


def cluster_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    sizes = market.segment_sizes(listings(spark, tables_dir))
    return sizes.withColumn("k", features.cluster_count(F.col("n")))


def holdout_rmse_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.holdout_rmse_baseline(listings(spark, tables_dir))


# Requests and comparables


def prepare_valuation_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.prepare_valuation_requests(tables.read_valuation_requests(spark, tables_dir))


def unmatched_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.unmatched_requests(listings(spark, tables_dir),
                                       valuation_requests(spark, tables_dir))


def comparables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comp.comparables(listings(spark, tables_dir), valuation_requests(spark, tables_dir))


def comparable_price_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    asked, prices = comp.comparable_prices(listings(spark, tables_dir), valuation_requests(spark, tables_dir))
    return _for_each_request(stats.price_histogram(prices, keys=["request_id"], small_groups=False, weight="n"), asked)


def comparable_price_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    asked, prices = comp.comparable_prices(listings(spark, tables_dir), valuation_requests(spark, tables_dir))
    return _for_each_request(stats.price_density(prices, keys=["request_id"], small_groups=False, weight="n"), asked)


def _for_each_request(found: DataFrame, asked: DataFrame) -> DataFrame:
    """The rows found for the request that was looked up, for every request that shares its comparables."""
    return asked.join(found.withColumnRenamed("request_id", "looked_up"), "looked_up").drop("looked_up")


def listing_price_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comp.listing_price_position(listings(spark, tables_dir))


def rental_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comp.rental_yield(listings(spark, tables_dir))


def similar_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similar.similar_listings(listings(spark, tables_dir))


# Recommendations


def _affinity(spark: SparkSession, tables_dir: str):
    lst = listings(spark, tables_dir)
    codes = features.category_codes(lst)
    ratings = recommend.affinity_ratings(lst, codes)
    return lst, codes, ratings


def affinity_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _affinity(spark, tables_dir)[2]


_saved_affinity: dict[tuple, str] = {}     # where this application keeps the model of each rating table


def affinity_model(spark: SparkSession, tables_dir: str) -> recommend.AffinityModel:
    """The affinity model of the listings, fitted and saved when first asked for.

    Later calls load it as long as the ratings have the same sums.
    """
    _, codes, ratings = _affinity(spark, tables_dir)
    sums = recommend.rating_sums(ratings)
    figures = sums.agg(F.count(F.lit(1)), F.sum(F.xxhash64("city", "type", "n", F.round("total", 3)).cast("decimal(20,0)"))).first()
    key = (spark.sparkContext.applicationId, tables_dir, *figures)
    if key not in _saved_affinity:
        path = storage.work_dir(spark, "affinity-model")
        recommend.fit_affinity(ratings, codes).save(path)
        _saved_affinity[key] = path
    return recommend.AffinityModel.load(spark, _saved_affinity[key])


def fit_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The learned factors: one row per city and per type, with their labels."""
    model = affinity_model(spark, tables_dir)
    cities, types = (
        factors.join(model.codes.where(F.col("column_name") == side), F.col("id") == F.col("code")).select(
            F.lit(side).alias("side"), "label", "code", "features")
        for side, factors in (("city", model.cities), ("property_type", model.types)))
    return cities.unionByName(types)


def top_types_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommend.top_types_per_city(recommend.affinity_scores(affinity_model(spark, tables_dir)))


def affinity_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores = recommend.affinity_scores(affinity_model(spark, tables_dir))
    return recommend.affinity_accuracy(listings(spark, tables_dir), scores)


def top_cities_per_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommend.top_cities_per_type(recommend.affinity_scores(affinity_model(spark, tables_dir)))


def recommend_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fits the affinity model once, saves it with its codes, and writes JSON records.

    The records are compressed: each listing is repeated for every request it suits.
    """
    work = storage.work_dir(spark, "recommend_listings")
    recs = _recommended(listings(spark, tables_dir), recommendation_requests(spark, tables_dir), f"{work}/model")
    return sinks.written_records(recs, f"{work}/recommendations", compression="gzip")


def _recommended(lst: DataFrame, asked: DataFrame, model_dir: str) -> DataFrame:
    """Recommendations from ``lst`` by an affinity model of its own, saved in ``model_dir``."""
    codes = features.category_codes(lst)
    recommend.fit_affinity(recommend.affinity_ratings(lst, codes), codes).save(model_dir)
    model = recommend.AffinityModel.load(lst.sparkSession, model_dir)
    top = recommend.top_types_per_city(recommend.affinity_scores(model))
    return recommend.recommend_listings(lst, asked, top)


def recommend_listings_by_deal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rents and sales recommended apart, each ranked by its own affinity model."""
    work = storage.work_dir(spark, "recommend_listings_by_deal")
    lst = sinks.written_table(listings(spark, tables_dir), f"{work}/listings")
    asked = recommendation_requests(spark, tables_dir)
    rents, sales = (
        _recommended(lst.where(F.col("deal") == deal), asked, f"{work}/{deal}").withColumn("deal", F.lit(deal))
        for deal in ("louer", "vendre"))
    return rents.unionByName(sales).select(
        "request_id", "listing_id", "deal", "property_type", "price", "bedrooms", "score", "rank", "match_score")


def unmatched_recommendation_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, codes, ratings = _affinity(spark, tables_dir)
    return recommend.unmatched_recommendation_requests(
        ratings, codes, recommendation_requests(spark, tables_dir))


# Price estimates


def price_model(spark: SparkSession, tables_dir: str) -> valuation.PriceModel:
    """Forests of every segment; the listings are cleaned once and read from a table in every pass."""
    lst = sinks.written_table(listings(spark, tables_dir), storage.work_dir(spark, "listings"))
    return valuation.fit_price_model(lst, features.category_codes(lst))


def fit_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forest nodes of every segment, keyed by city and property type."""
    nodes = price_model(spark, tables_dir).nodes
    labels = F.from_json("group", "array<string>")
    return nodes.select(labels[0].alias("city"), labels[1].alias("property_type"), "tree", "node",
                        "feature", "threshold", "prediction")


def estimate_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fits every segment forest once, saves them with the codes, writes JSON records."""
    work = storage.work_dir(spark, "estimate_price")
    price_model(spark, tables_dir).save(f"{work}/model")
    model = valuation.PriceModel.load(spark, f"{work}/model")
    answers = valuation.estimate_price(model, valuation_requests(spark, tables_dir))
    return sinks.written_records(answers, f"{work}/estimates")


def _exact_clusters(spark: SparkSession, tables_dir: str) -> valuation.ClusteredModel:
    lst = listings(spark, tables_dir)
    members = valuation.segment_members(lst, features.category_codes(lst))
    return valuation.fit_clustered(members)


def _segment_labels(df: DataFrame) -> list:
    labels = F.from_json("group", "array<string>")
    return [labels[0].alias("city"), labels[1].alias("property_type")]


def estimate_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out error of every segment's forest next to that of its mean price."""
    lst = sinks.written_table(listings(spark, tables_dir), storage.work_dir(spark, "listings"))
    return valuation.estimate_accuracy(valuation.fit_price_model(lst, features.category_codes(lst)), lst)


def estimate_price_by_deal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each property would rent for and sell for, from models fitted once per deal and saved."""
    work = storage.work_dir(spark, "estimate_price_by_deal")
    lst = sinks.written_table(listings(spark, tables_dir), f"{work}/listings")
    asked = valuation_requests(spark, tables_dir)

    def fit(deal: str) -> None:
        valuation.fit_deal(lst.where(F.col("deal") == deal), asked, f"{work}/{deal}")

    # A fit is a long chain of short Spark jobs; those of one deal fill the cores that the other leaves idle.
    with ThreadPoolExecutor(len(valuation.DEALS)) as pool:
        list(pool.map(inheritable_thread_target(fit), valuation.DEALS))
    rents, sales = (valuation.estimate_deal(asked, f"{work}/{deal}").withColumn("deal", F.lit(deal)) for deal in valuation.DEALS)
    return sinks.written_records(
        rents.unionByName(sales).select("request_id", "deal", "method", "status", "prediction", "rmse"), f"{work}/estimates")


def fit_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    lst = listings(spark, tables_dir)
    _, members, _ = valuation.cluster_members(valuation.segment_members(lst, features.category_codes(lst)))
    return members.select("listing_id", "city", "property_type", "cluster", "centroid")


def fit_cluster_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forest nodes of every cluster of every segment."""
    model = _exact_clusters(spark, tables_dir)
    key = F.from_json("group", "array<string>")
    seg = F.from_json(key[0], "array<string>")
    return model.nodes.select(seg[0].alias("city"), seg[1].alias("property_type"),
                              key[1].cast("int").alias("cluster"), "tree", "node", "feature",
                              "threshold", "prediction")


def holdout_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = _exact_clusters(spark, tables_dir)
    return model.errors.select(*_segment_labels(model.errors), "cluster", "n_train", "n_test", "rmse")


def _clustered_outputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Fits and saves the clustered models once; writes estimates and comparables, both with their request_id.

    The comparables are written in the order in which they are found, which keeps their files small.
    """
    work = storage.work_dir(spark, "estimate_price_clustered")
    lst = listings(spark, tables_dir)
    reqs = valuation_requests(spark, tables_dir)
    model, seg_codes = valuation.fit_for_requests(lst, features.category_codes(lst), reqs)
    model.save(f"{work}/model")
    sinks.write_table(seg_codes, f"{work}/model/segment_codes")
    loaded = valuation.ClusteredModel.load(spark, f"{work}/model")
    estimates, comparables_ = valuation.score_clustered(
        loaded, spark.read.parquet(f"{work}/model/segment_codes"), reqs)
    return (sinks.written_records(estimates, f"{work}/estimates"),
            sinks.written_table(comparables_, f"{work}/comparables"))


def estimate_price_clustered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clustered_outputs(spark, tables_dir)[0]


def clustered_comparables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clustered_outputs(spark, tables_dir)[1].drop("price")


def clustered_valuation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One run's clustered estimates with the price distributions of their comparables."""
    estimates, comparables_ = _clustered_outputs(spark, tables_dir)
    asked = valuation.sharing_comparables(estimates, valuation_requests(spark, tables_dir))
    prices = sinks.written_buckets(valuation.looked_up_prices(comparables_, asked),
                                   f"{storage.work_dir(spark, 'clustered_valuation_report')}/prices", "request_id")
    return valuation.valuation_report(estimates, asked, prices)


# Streams: each run keeps its sink and progress in a new folder under the
# session's checkpoint folder and reads the table as a stream of fetches.


def _stream_source(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    """The table, one file or a folder of files, as a stream; a missing table is an error."""
    spark.read.parquet(tables.table_path(tables_dir, name))
    # A plain path must be a folder for a stream; a pattern may match a file too.
    return streams.read_stream(spark, tables.table_path(tables_dir, f"[{name[0]}]{name[1:]}"), schema)


def stream_current_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = storage.work_dir(spark, "stream_current_listings")
    fetches = _stream_source(spark, tables_dir, "adverts", tables.ADVERT_SCHEMA)
    query = streams.start_current_listings(fetches, f"{work}/sink", f"{work}/progress")
    query.awaitTermination()
    return streams.read_current_listings(spark, f"{work}/sink")


def stream_avg_price_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = storage.work_dir(spark, "stream_avg_price_by_city")
    fetches = _stream_source(spark, tables_dir, "adverts", tables.ADVERT_SCHEMA)
    query = streams.start_city_prices(fetches, f"{work}/sink", f"{work}/progress")
    query.awaitTermination()
    return streams.read_city_prices(spark, f"{work}/sink")


def stream_estimate_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = storage.work_dir(spark, "stream_estimate_price")
    price_model(spark, tables_dir).save(f"{work}/model")
    model = valuation.PriceModel.load(spark, f"{work}/model")
    requests_stream = _stream_source(spark, tables_dir, "valuation_requests",
                                     tables.VALUATION_REQUEST_SCHEMA)
    query = streams.start_price_answers(requests_stream, model, f"{work}/sink", f"{work}/progress")
    query.awaitTermination()
    return streams.read_price_answers(spark, f"{work}/sink")


# Dashboard replay


def dashboard_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.dashboard_metrics(listings(spark, tables_dir),
                                       tables.read_dashboard_filters(spark, tables_dir))


def dashboard_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    lst = sinks.written_table(listings(spark, tables_dir), storage.work_dir(spark, "listings"))
    return dashboard.dashboard_pages(lst, tables.read_dashboard_filters(spark, tables_dir))


def dashboard_search_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What visitors type into the search box, and how many listings each word finds."""
    return dashboard.search_terms(listings(spark, tables_dir), tables.read_dashboard_filters(spark, tables_dir))
