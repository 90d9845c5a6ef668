"""City names, similar listings, the history of listings and the accuracy of affinity scores."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from comparing import tables_dir
from immolens.operators import cities, history, similar
from immolens.operators.features import train_test_split
from immolens.plans import jobs


def test_spellings_share_the_name_with_most_listings(spark):
    listed = ["Fès"] * 3 + ["fes"] * 3 + [" FÈS "] + ["Salé"] * 2 + ["SALE"]
    typed = ["fès", "Fès", "sale ", "Béni  Mellal", "beni mellal", "", None, "İzmir", "izmir"]
    rows = cities.city_names(*[spark.createDataFrame([(c,) for c in names], "city string") for names in (listed, typed)]).collect()
    assert {r.spelling: (r.city, r.n_listings) for r in rows} == {
        "Fès": ("Fès", 3), "fes": ("Fès", 3), " FÈS ": ("Fès", 1), "fès": ("Fès", 0), "Salé": ("Salé", 2), "SALE": ("Salé", 1),
        "sale ": ("Salé", 0), "Béni  Mellal": (None, 0), "beni mellal": (None, 0), "": (None, 0), "İzmir": (None, 0), "izmir": (None, 0),
    }


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_city_names_of_all_tables(spark, scale):
    rows = jobs.city_names(spark, tables_dir(scale)).collect()
    listed = Counter(r.city for r in jobs.listings(spark, tables_dir(scale)).select("city").collect())
    assert len({r.spelling for r in rows}) == len(rows)
    assert {r.spelling: r.n_listings for r in rows if r.n_listings} == listed
    groups = defaultdict(list)
    for r in rows:
        groups[cities.plain(r.spelling)].append(r)
    for group in groups.values():
        best = min(group, key=lambda r: (-r.n_listings, r.spelling))
        assert {r.city for r in group} == {best.spelling if best.n_listings else None}


def test_history_ends_when_a_fetch_is_incomplete(spark):
    # Made-up fetches: a price cut, a repeated fetch, a fetch without a title, and a return.
    prices = [(1, "900", "a"), (2, "900", "a"), (2, "900", "a"), (3, "800", "a"), (4, "800", None), (5, "800", None), (6, "800", "a")]
    columns = "advert_id long, scraped_at timestamp_ntz, title string, price string, city string, district string, posted string, " \
              "bedrooms string, bathrooms string, area string, url string, deal string, property_type string"
    fetches = spark.createDataFrame([(7, None, t, p, "c", "d", str(n), "1", "1", "50 m²", "u", "vendre", "x") for n, p, t in prices], columns)
    fetches = fetches.selectExpr("* except (scraped_at, posted)", "timestamp_seconds(cast(posted as int)) scraped_at", "'p' posted")
    rows = history.listing_history(fetches).selectExpr("unix_seconds(valid_from) a", "unix_seconds(valid_to) b", "price").collect()
    assert sorted(tuple(r) for r in rows if r.b) == [(1, 3, 900.0), (3, 4, 800.0)]
    assert [tuple(r) for r in rows if not r.b] == [(6, None, 800.0)]


def test_open_history_is_the_clean_listings(spark):
    current = jobs.listing_history(spark, tables_dir()).where("valid_to is null").drop("valid_from", "valid_to")
    clean = jobs.listings(spark, tables_dir()).drop("scraped_at")
    assert current.exceptAll(clean).isEmpty() and clean.exceptAll(current).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_similar_listings_are_the_nearest(spark, scale):
    d = tables_dir(scale)
    z = {r.listing_id: np.array(r.z) for r in jobs.standardize(spark, d).select("listing_id", "z").collect()}
    markets = defaultdict(list)
    for r in jobs.listings(spark, d).collect():
        markets[r.city, r.property_type, r.deal].append(r.listing_id)
    found = defaultdict(dict)
    for r in jobs.similar_listings(spark, d).collect():
        found[r.listing_id][r.rank] = r
    for ids in markets.values():
        points = np.array([z[i] for i in ids])
        for i in ids:
            far = np.sqrt(((points - z[i]) ** 2).sum(axis=1))
            want = np.sort(np.delete(far, ids.index(i)))[:similar.NEAREST]
            got = [found[i][n] for n in sorted(found[i])]
            assert sorted(found[i]) == list(range(1, len(want) + 1))
            assert np.allclose([r.distance for r in got], want, atol=1e-6)
            others = [r.similar_id for r in got]
            assert i not in others and len(set(others)) == len(others) and set(others) <= set(ids)
            assert np.allclose([np.linalg.norm(z[o] - z[i]) for o in others], want, atol=1e-6)


def test_affinity_errors_follow_from_scores(spark):
    d = tables_dir()
    listings = train_test_split(jobs.listings(spark, d)).collect()
    train = [r for r in listings if r.split == "train"]
    tested = defaultdict(list)
    for r in listings:
        if r.split == "test":
            tested[r.city, r.property_type].append(r.price / 1e6)
    rows = jobs.affinity_accuracy(spark, d).collect()
    top = {(r.city, r.property_type): r.score for r in jobs.top_types_per_city(spark, d).collect()}
    known = {r.city for r in train}, {r.property_type for r in train}
    assert {(r.city, r.property_type) for r in rows} == set(tested) and len(rows) == len(tested)
    for r in rows:
        ratings = np.array(tested[r.city, r.property_type])
        assert r.n_test == len(ratings)
        assert (r.score is None) == (r.city not in known[0] or r.property_type not in known[1])
        means = [t.price / 1e6 for t in train if t.property_type == r.property_type]
        for guess, error in ((r.score, r.model_rmse), (np.mean(means) if means else None, r.baseline_rmse)):
            assert (guess is None) == (error is None)
            assert guess is None or math.isclose(error, np.sqrt(((ratings - guess) ** 2).mean()), rel_tol=1e-6, abs_tol=1e-9)
        assert top.get((r.city, r.property_type), r.score) == r.score
