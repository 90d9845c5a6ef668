"""Edge cases of the operators on small tables built here.

All rows below are made up for the tests.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from immolens.operators import cleaning, features, market, requests
from immolens.sources.tables import ADVERT_SCHEMA

LISTING_SCHEMA = ("listing_id long, city string, district string, property_type string, deal string, "
                  "price double, area int, bedrooms double, bathrooms double")


def listings(spark, rows):
    return spark.createDataFrame(rows, LISTING_SCHEMA)


@pytest.mark.parametrize("text,expected", [
    ("1 250 000 DH", 1250000.0), ("1,250,000 DH", 1250000.0), ("1.250 DH", 1.25),
    ("1.250.000 DH", None), ("1,5 M DH", 15.0), ("-500 DH", 500.0), ("16 777 217 DH", 16777217.0),
    ("Prix non spécifié", None), ("4 500 DH/mois", 4500.0), ("3 660 000 DH", 3660000.0),
    ("", None), (None, None),
])
def test_parse_price(spark, text, expected):
    from immolens.functions.parsing import parse_price
    got = spark.createDataFrame([(text,)], "t string").select(parse_price("t").alias("p")).first()["p"]
    assert got == expected


@pytest.mark.parametrize("text,expected", [
    ("120 m²", 120), ("120", 120), ("85.5 m²", 85), ("120m²", None), ("1 200 m²", None),
    ("99999999999 m²", None), ("120 m2", None), ("n/a", None), (None, None),
])
def test_parse_area(spark, text, expected):
    from immolens.functions.parsing import parse_area
    got = spark.createDataFrame([(text,)], "t string").select(parse_area("t").alias("a")).first()["a"]
    assert got == expected


@pytest.mark.parametrize("text,expected", [("3", 3.0), ("2.5", 2.5), ("7+", None), ("", None), ("4+", None)])
def test_parse_count(spark, text, expected):
    from immolens.functions.parsing import parse_count
    got = spark.createDataFrame([(text,)], "t string").select(parse_count("t").alias("c")).first()["c"]
    assert got == expected


def _fetch(advert_id, day, price="100 DH", district="Centre", area="80 m²"):
    # An invented advert fetch.
    return (advert_id, dt.datetime(2024, 1, day), "Titre", price, "Rabat", district, "2024-01-01",
            "2", "1", area, "https://example.invalid/a", "vendre", "villa & riad")


def test_clean_listings_latest_fetch_and_completeness(spark):
    rows = [
        _fetch(1, 1), _fetch(1, 3, price="90 DH"), _fetch(1, 3, price="90 DH"),  # repeat of the latest
        _fetch(2, 1), _fetch(2, 2, district=None),                               # latest is incomplete
        _fetch(3, 5), _fetch(3, 2, price="50 DH"),                               # late arrival, older
    ]
    out = cleaning.clean_listings(spark.createDataFrame(rows, ADVERT_SCHEMA))
    got = {r["listing_id"]: (r["price"], r["property_type"]) for r in out.collect()}
    assert got == {1: (90.0, "villa&riad"), 3: (100.0, "villa&riad")}


def test_mean_prices_shuffle_no_long_texts(spark):
    log = spark.createDataFrame([_fetch(1, 1)], ADVERT_SCHEMA)
    plan = cleaning.clean_listings(log).groupBy("city").agg(F.avg("price"))._jdf.queryExecution().optimizedPlan().toString()
    assert "max_by(price" in plan and "max_by(title" not in plan and "max_by(url" not in plan


def test_price_cut_share_counts_refetched_listings(spark):
    rows = [
        _fetch(1, 1, price="120 DH"), _fetch(1, 2, price="10 DH"), _fetch(1, 3, price="90 DH"),     # cut
        _fetch(2, 1), _fetch(2, 1),                                                                 # a repeat only
        _fetch(3, 1, price=None), _fetch(3, 2, district=None), _fetch(3, 4),                        # same price
        _fetch(4, 1, price=None), _fetch(4, 2),                                                     # priced once
        _fetch(5, 1), _fetch(5, 2, price="50 DH", district=None),                                   # now incomplete
    ]
    out = cleaning.price_cut_share_by_segment(spark.createDataFrame(rows, ADVERT_SCHEMA))
    assert [tuple(r) for r in out.collect()] == [("Rabat", "villa&riad", 2, 1, 50.0)]


def test_monthly_price_trend_looks_one_month_back(spark):
    def at(moment, advert_id, price):
        row = _fetch(advert_id, 1, price=price)
        return (row[0], moment, *row[2:])

    rows = [
        at(dt.datetime(2023, 12, 31, 23, 59), 1, "100 DH"), at(dt.datetime(2024, 1, 1), 1, "80 DH"),
        at(dt.datetime(2024, 1, 31), 1, "60 DH"), at(dt.datetime(2024, 1, 5), 2, "40 DH"),
        at(dt.datetime(2024, 3, 1), 1, "30 DH"),
    ]
    out = cleaning.monthly_price_trend(spark.createDataFrame(rows, ADVERT_SCHEMA)).orderBy("month").collect()
    assert [(r.month, r.n, r.avg_price, r.previous_avg_price) for r in out] == [
        (dt.date(2023, 12, 1), 1, 100.0, None), (dt.date(2024, 1, 1), 2, 50.0, 100.0), (dt.date(2024, 3, 1), 1, 30.0, None)]


def test_rejected_fetches_report_reasons_once(spark):
    rows = [_fetch(2, 2, district=None, area="120m²"), _fetch(2, 2, district=None, area="120m²"), _fetch(4, 1)]
    out = cleaning.rejected_fetches(spark.createDataFrame(rows, ADVERT_SCHEMA)).collect()
    assert len(out) == 1
    assert out[0]["reasons"] == ["area", "district"] and out[0]["raw_area"] == "120m²"


def test_impute_means_fills_from_segment(spark):
    rows = [_fetch(1, 1, area="80 m²"), _fetch(2, 1, area="91 m²"), _fetch(3, 1, area="n/a")]
    out = cleaning.impute_means(spark.createDataFrame(rows, ADVERT_SCHEMA))
    assert {r["listing_id"]: r["area"] for r in out.collect()} == {1: 80, 2: 91, 3: 85}


def test_deal_share(spark):
    df = listings(spark, [(i, "A", "C", "maisons", d, 1.0, 50, 1.0, 1.0)
                          for i, d in enumerate(["louer", "vendre", "vendre", "vendre", "vacances"])]
                  + [(10, "A", "C", "studios", "vacances", 1.0, 50, 1.0, 1.0)])
    got = {r.property_type: (r.rent_share, r.sale_share) for r in market.deal_share_by_type(df).collect()}
    assert got == {"maisons": (25.0, 75.0), "studios": (None, None)}


def test_market_summary_empty(spark):
    row = market.market_summary(listings(spark, [])).collect()
    assert len(row) == 1 and row[0]["n"] == 0 and row[0]["avg_price"] is None


def test_unmatched_requests(spark):
    df = listings(spark, [(1, "A", "C", "maisons", "vendre", 1.0, 50, 1.0, 1.0),
                          (2, "B", "C", "studios", "vendre", 1.0, 50, 1.0, 1.0)])
    req = spark.createDataFrame([(1, "A", "maisons"), (2, "Nowhere", "maisons"), (3, None, "maisons")],
                                "request_id long, city string, property_type string")
    out = requests.unmatched_requests(df, req).collect()
    assert sorted(r.request_id for r in out) == [2, 3]
    assert {r.available_types for r in out} == {"maisons, studios"}


def test_category_codes_order_and_unseen(spark):
    df = listings(spark, [(i, c, "C", "maisons", "vendre", 1.0, 50, 1.0, 1.0)
                          for i, c in enumerate(["z", "z", "b", "a", "C"])])
    codes = features.category_codes(df, ["city"])
    assert {r.label: r.code for r in codes.collect()} == {"z": 0, "C": 1, "a": 2, "b": 3}
    req = spark.createDataFrame([(1, "q", "maisons"), (2, None, "maisons"), (3, "a", "maisons")],
                                "request_id long, city string, property_type string")
    got = features.attach_codes(req, codes, [("city", "city", "city_code")]).collect()
    assert {r.request_id: r.city_code for r in got} == {1: 4, 2: 4, 3: 2}


@pytest.mark.parametrize("n,k", [(5, 2), (6, 2), (9, 2), (10, 2), (15, 3), (25, 5), (100, 5)])
def test_cluster_count(spark, n, k):
    assert spark.range(1).select(features.cluster_count(F.lit(n)).alias("k")).first()["k"] == k


def test_split_ignores_partitioning(spark):
    ids = spark.range(0, 5000).withColumnRenamed("id", "listing_id")
    a = features.train_test_split(ids).select("listing_id", "split")
    b = features.train_test_split(ids.repartition(13)).select("listing_id", "split")
    assert a.exceptAll(b).count() == 0
    share = a.where(F.col("split") == "train").count() / 5000
    assert 0.77 < share < 0.83


def test_price_quantiles_within_rank_bounds(spark):
    import random
    rnd = random.Random(7)
    prices = [float(rnd.randint(1, 500)) for _ in range(2000)]
    df = listings(spark, [(i, "A", "C", "maisons", "vendre", p, 50, 1.0, 1.0) for i, p in enumerate(prices)])
    row = market.price_quantiles(df).first()
    ordered = sorted(prices)
    n = len(ordered)
    for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
        first = ordered.index(v) + 1
        last = n - ordered[::-1].index(v)
        target = q * n
        assert first - (0.01 * n + 1) <= target <= last + (0.01 * n + 1)
    assert row.p25 <= row.p50 <= row.p75 and row.n == n
