"""Streaming jobs survive stops and restarts and end where the batch jobs do.

The adverts are split here into several files that arrive one per micro-batch;
the query is stopped and restarted between files.
"""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from comparing import tables_dir
from immolens.operators import market, upsert
from immolens.plans import jobs
from immolens.sources import csv_adverts, tables
from immolens.streaming import listings as streams

PARTS = 4


def _split_source(spark, root):
    adverts = spark.read.parquet(tables.table_path(tables_dir("sf0.001"), "adverts"))
    with_pos = adverts.select("*", F.col("_metadata.row_index").alias("_pos"))
    n = with_pos.count()
    folder = os.path.join(root, "incoming")
    for b in range(PARTS):
        part = with_pos.where(F.floor(F.col("_pos") * PARTS / n) == b).drop("_pos")
        part.coalesce(1).write.parquet(os.path.join(folder, f"part{b}"))
    return folder


def _run_in_steps(spark, root, start, reader_schema):
    # Each run picks up one new file; the folder is read as the files arrive.
    staged = _split_source(spark, root)
    live = os.path.join(root, "live")
    os.makedirs(live)
    for b in range(PARTS):
        src = os.path.join(staged, f"part{b}")
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), os.path.join(live, f"part{b}-{name}"))
        stream = streams.read_stream(spark, live, reader_schema, max_files_per_trigger=1)
        start(stream).awaitTermination()


def test_current_listings_across_restarts(spark, scratch_dir):
    sink, ck = f"{scratch_dir}/sink", f"{scratch_dir}/ck"
    _run_in_steps(spark, scratch_dir, lambda s: streams.start_current_listings(s, sink, ck),
                  tables.ADVERT_SCHEMA)
    got = streams.read_current_listings(spark, sink)
    want = jobs.clean_listings(spark, tables_dir("sf0.001"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_city_prices_across_restarts(spark, scratch_dir):
    sink, ck = f"{scratch_dir}/sink", f"{scratch_dir}/ck"
    _run_in_steps(spark, scratch_dir, lambda s: streams.start_city_prices(s, sink, ck),
                  tables.ADVERT_SCHEMA)
    got = {r.city: (r.n, r.avg_price) for r in streams.read_city_prices(spark, sink).collect()}
    lst = jobs.clean_listings(spark, tables_dir("sf0.001"))
    want = {r.city: (r.n, r.avg_price) for r in lst.groupBy("city").agg(
        F.count(F.lit(1)).alias("n"), F.avg("price").alias("avg_price")).collect()}
    assert got.keys() == want.keys()
    for city, (n, avg) in want.items():
        assert got[city][0] == n and abs(got[city][1] - avg) <= 1e-9 * max(1.0, abs(avg))


def test_upsert_any_cut_and_remerge(spark, scratch_dir):
    adverts = tables.read_adverts(spark, tables_dir("sf0.001"))
    store = f"{scratch_dir}/store"
    parts = adverts.randomSplit([1.0, 1.0, 1.0], seed=9)
    for p in parts:
        upsert.merge_fetches(spark, store, p)
    upsert.merge_fetches(spark, store, parts[1])
    got = upsert.published_listings(spark, store)
    want = jobs.clean_listings(spark, tables_dir("sf0.001"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_csv_round_trip(spark, scratch_dir):
    adverts = tables.read_adverts(spark, tables_dir("odd"))
    csv_adverts.write_adverts_csv(adverts, f"{scratch_dir}/csv")
    back = csv_adverts.read_adverts_csv(spark, f"{scratch_dir}/csv")
    empty_as_null = adverts.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c)
                                     if dict(adverts.dtypes)[c] == "string" else F.col(c)
                                     for c in adverts.columns])
    assert back.exceptAll(empty_as_null).count() == 0 and empty_as_null.exceptAll(back).count() == 0


def test_market_on_stream_output_equals_batch(spark, scratch_dir):
    sink, ck = f"{scratch_dir}/sink", f"{scratch_dir}/ck"
    fetches = streams.read_stream(spark, tables_dir("sf0.001"), tables.ADVERT_SCHEMA, file_glob="adverts.parquet")
    streams.start_current_listings(fetches, sink, ck).awaitTermination()
    got = {r.city: r.avg_price for r in market.avg_price(streams.read_current_listings(spark, sink), "city").collect()}
    want = {r.city: r.avg_price for r in jobs.avg_price_by_city(spark, tables_dir("sf0.001")).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[c] - want[c]) <= 1e-9 * max(1.0, abs(want[c])) for c in want)


def test_streams_read_tables_stored_as_several_files(spark, scratch_dir):
    adverts = spark.read.parquet(tables.table_path(tables_dir("sf0.001"), "adverts"))
    adverts.repartition(3).write.parquet(tables.table_path(scratch_dir, "adverts"))
    got, want = jobs.stream_current_listings(spark, scratch_dir), jobs.clean_listings(spark, tables_dir("sf0.001"))
    assert want.count() > 0 and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    with pytest.raises(AnalysisException):
        jobs.stream_current_listings(spark, f"{scratch_dir}/nowhere")


def test_csv_files_stay_small_enough_for_one_task(spark, scratch_dir):
    n = csv_adverts.RECORDS_PER_FILE + 1
    row = [F.lit(None).cast(f.dataType).alias(f.name) for f in tables.ADVERT_SCHEMA.fields[1:]]
    adverts = spark.range(0, n, numPartitions=1).select(F.col("id").alias("advert_id"), *row)
    csv_adverts.write_adverts_csv(adverts, f"{scratch_dir}/csv")
    assert len([name for name in os.listdir(f"{scratch_dir}/csv") if name.endswith(".csv")]) == 2
    assert csv_adverts.read_adverts_csv(spark, f"{scratch_dir}/csv").count() == n


def _fetches(spark, *rows):
    """Complete adverts made up for the test: (advert_id, day of the fetch, city, price)."""
    made = spark.createDataFrame(list(rows), "advert_id long, day int, city string, price string")
    given = {"scraped_at": F.make_timestamp(F.lit(2024), F.lit(1), "day", F.lit(0), F.lit(0), F.lit(0)), "city": F.col("city"),
             "price": F.col("price"), "advert_id": F.col("advert_id"), "area": F.lit("80 m²"), "bedrooms": F.lit("2"), "bathrooms": F.lit("1")}
    return made.select(*[given.get(c, F.lit("text")).alias(c) for c in tables.ADVERT_COLUMNS])


def test_a_merge_writes_its_batch_and_not_the_whole_table(spark, scratch_dir):
    store = f"{scratch_dir}/store"
    upsert.merge_fetches(spark, store, _fetches(spark, *[(i, 1, "Rabat", "100 DH") for i in range(50)]))
    version = upsert.merge_fetches(spark, store, _fetches(spark, (7, 2, "Rabat", "200 DH")))
    assert spark.read.parquet(f"{store}/version={version}").count() == 1
    assert {r.price for r in upsert.published_listings(spark, store).where("listing_id = 7").collect()} == {200.0}
    for day in range(3, upsert.FOLD_EVERY + 2):     # past the version that holds the whole table
        version = upsert.merge_fetches(spark, store, _fetches(spark, (day, day, "Rabat", "300 DH"), (7, 1, "Rabat", "1 DH")))
    assert version > upsert.FOLD_EVERY
    prices = {r.listing_id: r.price for r in upsert.published_listings(spark, store).collect()}
    assert prices == {i: 300.0 if 3 <= i <= upsert.FOLD_EVERY + 1 else 100.0 for i in range(50)}


def test_city_prices_take_back_replaced_fetches_without_python_per_advert(spark, scratch_dir):
    batches = [[(1, 2, "Rabat", "100 DH"), (2, 2, "Rabat", "300 DH")], [(1, 3, "Fès", "500 DH"), (2, 1, "Fès", "900 DH")], [(2, 4, "Rabat", None)]]
    for rows in batches:
        _fetches(spark, *rows).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/live")
        stream = streams.read_stream(spark, f"{scratch_dir}/live", tables.ADVERT_SCHEMA)
        query = streams.start_city_prices(stream, f"{scratch_dir}/sink", f"{scratch_dir}/ck")
        query.awaitTermination()
        assert [s["operatorName"] for s in query.lastProgress["stateOperators"]] == ["stateStoreSave"]
    assert [tuple(r) for r in streams.read_city_prices(spark, f"{scratch_dir}/sink").collect()] == [("Fès", 1, 500.0)]
