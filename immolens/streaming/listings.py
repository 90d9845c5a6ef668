"""Structured Streaming jobs over arriving advert fetches and valuation requests.

All three jobs keep their progress and state in a checkpoint folder, so a
stopped query resumes where it left off, and their sinks are idempotent: each
micro-batch writes its own ``batch_id=N`` folder with overwrite, so a batch
replayed after a failure replaces its earlier output instead of adding to it.

- Current listings: a streaming aggregation keeps, per advert, the fetch with
  the greatest ``scraped_at`` (state in the state store). Update mode emits the
  adverts changed by a batch; the published table is the newest emitted fetch
  per advert that passes the cleaning rules. Late fetches never overwrite newer
  ones and nothing is dropped for lateness.
- City prices: a streaming aggregation keeps each advert's newest city and price and
  emits those that a batch changed. For the published figures, a newer fetch adds its
  price to its city and retracts what the advert's fetch before it had added; decimal
  sums make a retraction cancel exactly.
- Price answers: requests are de-duplicated by id in the state store and scored
  in each micro-batch with saved segment forests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from immolens.operators.cleaning import is_complete, latest_fetches, parse_fields, to_listings
from immolens.operators.requests import once
from immolens.operators.valuation import PriceModel, estimate_price
from immolens.sources.tables import ADVERT_COLUMNS, ADVERT_SCHEMA, VALUATION_REQUEST_SCHEMA

PRICE_SUM_TYPE = "decimal(38,6)"


def read_stream(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` (optionally only names matching a glob)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _batch_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(sink, f"batch_id={batch_id}"))
    return write


def _start(frame: DataFrame, mode: str, sink: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (frame.writeStream.outputMode(mode).foreachBatch(_batch_writer(sink))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _written(spark: SparkSession, sink: str, schema) -> DataFrame:
    try:
        return spark.read.parquet(sink)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


# Current listings


def start_current_listings(fetches: DataFrame, sink: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Keeps the latest fetch per advert from a stream of fetches."""
    latest = fetches.select(*ADVERT_COLUMNS).groupBy("advert_id").agg(
        F.max(F.struct(*[F.col(c) for c in ADVERT_COLUMNS[1:]])).alias("latest"))
    return _start(latest.select("advert_id", "latest.*"), "update", sink, checkpoint, available_now)


def read_current_listings(spark: SparkSession, sink: str) -> DataFrame:
    """The clean listings of everything the stream has processed so far."""
    written = _written(spark, sink, ADVERT_SCHEMA).select(*ADVERT_COLUMNS)
    return to_listings(parse_fields(latest_fetches(written)))


# Mean price per city


def start_city_prices(fetches: DataFrame, sink: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Keeps what each advert adds to its city's figures current from a stream of fetches."""
    parsed = parse_fields(fetches.select(*ADVERT_COLUMNS))
    fetch = F.struct("scraped_at", is_complete(parsed).alias("listed"), "city", "price")
    latest = parsed.select("advert_id", fetch.alias("fetch")).groupBy("advert_id").agg(F.max("fetch").alias("fetch"))
    return _start(latest.select("advert_id", "fetch.*"), "update", sink, checkpoint, available_now)


def read_city_prices(spark: SparkSession, sink: str) -> DataFrame:
    """Count and mean price per city of the current listings seen so far.

    Every written fetch adds its price to its city and takes back what the fetch before it had added.
    """
    written = _written(spark, sink, "advert_id long, scraped_at timestamp, listed boolean, city string, price double")
    price = F.col("price").cast(PRICE_SUM_TYPE)
    added = F.when(F.col("listed"), F.struct("city", F.lit(1).alias("n"), price.alias("price")))
    replaced = F.lag("added").over(Window.partitionBy("advert_id").orderBy("scraped_at"))
    taken_back = F.when(F.col("replaced").isNotNull(), F.struct(
        F.col("replaced.city").alias("city"), F.lit(-1).alias("n"), (-F.col("replaced.price")).alias("price")))
    changes = written.where("advert_id is not null").select("advert_id", "scraped_at", added.alias("added")).withColumn("replaced", replaced).select(
        F.inline(F.array_compact(F.array("added", taken_back))))
    sums = changes.groupBy("city").agg(F.sum("n").alias("n"), F.sum("price").alias("sp"))
    return sums.where(F.col("n") > 0).select(
        "city", "n", (F.col("sp") / F.col("n")).cast("double").alias("avg_price"))


# Price answers


def start_price_answers(requests: DataFrame, model: PriceModel, sink: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Answers each arriving valuation request once with saved segment forests."""
    fresh = requests.select(*VALUATION_REQUEST_SCHEMA.names).dropDuplicates(["request_id"])

    def answer(batch: DataFrame, batch_id: int) -> None:
        answers = estimate_price(model, once(batch))
        answers.write.mode("overwrite").parquet(os.path.join(sink, f"batch_id={batch_id}"))

    writer = (fresh.writeStream.outputMode("append").foreachBatch(answer)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_price_answers(spark: SparkSession, sink: str) -> DataFrame:
    written = _written(spark, sink, "request_id long, prediction double, status string")
    return written.select("request_id", "prediction", "status")
