"""From the advert fetch log to clean listings.

The log holds one row per fetch of an advert page: the same advert is fetched
again later (often with a lower price), some rows are exact copies, and rows can
arrive out of order. A listing is the latest fetch of its advert, parsed, kept
only when every public field is present.

Scale notes: the latest fetch is a single aggregation keyed by ``advert_id``
with a map-side partial phase, so repeats and re-fetches collapse before the
shuffle; ``advert_id`` has no hot key. Fetches are parsed and checked for
completeness before it, and each column is aggregated on its own, so a query
shuffles only the columns it uses: mean prices move no titles or links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immolens.functions.parsing import (
    missing,
    parse_area,
    parse_count,
    parse_price,
    unify_property_type,
)

# The fields a listing must have after parsing, in table order.
REQUIRED_FIELDS = [
    "title", "price", "city", "district", "posted", "bedrooms", "bathrooms",
    "area", "url", "deal", "property_type",
]
NUMERIC_FIELDS = {"price", "bedrooms", "bathrooms", "area"}

LISTING_COLUMNS = ["listing_id", "scraped_at"] + REQUIRED_FIELDS


def parse_fields(adverts: DataFrame) -> DataFrame:
    """Parses price, area and room counts and unifies the villa spelling.

    One row per input row; other columns are copied unchanged.
    """
    return adverts.select(
        "advert_id",
        "scraped_at",
        "title",
        parse_price("price").alias("price"),
        "city",
        "district",
        "posted",
        parse_count("bedrooms").alias("bedrooms"),
        parse_count("bathrooms").alias("bathrooms"),
        parse_area("area").alias("area"),
        "url",
        "deal",
        unify_property_type("property_type").alias("property_type"),
    )


def latest_fetches(adverts: DataFrame, *keys: str) -> DataFrame:
    """One row per advert, and per value of ``keys``: its fetch with the greatest ``scraped_at``.

    Rows equal in ``advert_id`` and ``scraped_at`` are copies, so it does not
    matter which of them a column is taken from.
    """
    group = ["advert_id", *keys]
    newest = [F.max_by(c, "scraped_at").alias(c) for c in adverts.columns if c not in group]
    return adverts.groupBy(*group).agg(*newest).select(adverts.columns)


def is_complete(df: DataFrame) -> Column:
    """True when no required field is null or NaN (on parsed columns)."""
    cond = F.lit(True)
    for c in REQUIRED_FIELDS:
        cond = cond & ~missing(c, numeric=c in NUMERIC_FIELDS and c != "area")
    return cond


def missing_fields(parsed: DataFrame) -> Column:
    """The names of the required fields that are null or NaN, in code-point order."""
    flags = [
        F.when(missing(c, numeric=c in NUMERIC_FIELDS and c != "area"), F.lit(c))
        for c in sorted(REQUIRED_FIELDS)
    ]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def to_listings(parsed: DataFrame) -> DataFrame:
    """Keeps complete parsed fetches and names the advert the listing id."""
    return parsed.where(is_complete(parsed)).select(
        F.col("advert_id").alias("listing_id"), *LISTING_COLUMNS[1:]
    )


def latest_complete(parsed: DataFrame, *keys: str) -> DataFrame:
    """The latest of the parsed fetches per advert and ``keys``, where that one is complete."""
    flagged = parsed.withColumn("complete", is_complete(parsed))
    return latest_fetches(flagged, *keys).where("complete").select(
        *keys, F.col("advert_id").alias("listing_id"), *LISTING_COLUMNS[1:])


def clean_listings(adverts: DataFrame) -> DataFrame:
    """The current clean listings: latest fetch per advert, parsed, complete.

    An advert whose latest fetch is incomplete is dropped even when an older
    fetch was complete. City, district and deal keep their spelling.
    """
    return latest_complete(parse_fields(adverts))


def write_listings(listings: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Stores clean listings as Parquet, the input of every analysis."""
    listings.write.mode(mode).parquet(path)


def rejected_fetches(adverts: DataFrame) -> DataFrame:
    """Fetches that fail the completeness rule, each with the reasons it fails.

    Copies of a fetch are reported once. ``reasons`` names the fields that are
    missing after parsing; the raw text of the four parsed fields is kept so a
    reader can see why a value did not parse.
    """
    parsed = adverts.select(
        "advert_id",
        "scraped_at",
        "title",
        parse_price("price").alias("price"),
        "city",
        "district",
        "posted",
        parse_count("bedrooms").alias("bedrooms"),
        parse_count("bathrooms").alias("bathrooms"),
        parse_area("area").alias("area"),
        "url",
        "deal",
        unify_property_type("property_type").alias("property_type"),
        F.col("price").alias("raw_price"),
        F.col("area").alias("raw_area"),
        F.col("bedrooms").alias("raw_bedrooms"),
        F.col("bathrooms").alias("raw_bathrooms"),
    )
    rejected = parsed.select(
        "advert_id",
        "scraped_at",
        missing_fields(parsed).alias("reasons"),
        "raw_price",
        "raw_area",
        "raw_bedrooms",
        "raw_bathrooms",
    ).where(F.size("reasons") > 0)
    return rejected.dropDuplicates(["advert_id", "scraped_at"])


def write_quarantine(rejected: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Stores rejected fetches and their reasons as a Parquet quarantine table."""
    rejected.write.mode(mode).parquet(path)


IMPUTED_FIELDS = ["area", "bedrooms", "bathrooms"]


def impute_means(adverts: DataFrame) -> DataFrame:
    """Latest priced adverts with missing area and rooms filled by segment means.

    Kept: latest fetches whose price, city and property type are present. A
    segment is an exact (city, property_type) pair. A missing value takes the
    mean of the present values of its segment (an area is truncated to an int);
    it stays null when the segment has none.

    The per-segment means are one small aggregate (one row per segment label
    pair) broadcast back to the adverts, so no segment is gathered in one task.
    """
    parsed = latest_fetches(parse_fields(adverts))
    kept = parsed.where(
        F.col("price").isNotNull() & ~F.isnan("price")
        & F.col("city").isNotNull() & F.col("property_type").isNotNull()
    ).select(
        F.col("advert_id").alias("listing_id"), "city", "property_type", "price",
        *IMPUTED_FIELDS,
    )
    means = kept.groupBy("city", "property_type").agg(
        *[F.avg(c).alias(f"mean_{c}") for c in IMPUTED_FIELDS]
    )
    # One row per segment: bounded by the city and type label sets.
    joined = kept.join(F.broadcast(means), ["city", "property_type"], "left")
    return joined.select(
        "listing_id",
        "city",
        "property_type",
        "price",
        F.coalesce("area", F.col("mean_area").cast("int")).alias("area"),
        F.coalesce("bedrooms", "mean_bedrooms").alias("bedrooms"),
        F.coalesce("bathrooms", "mean_bathrooms").alias("bathrooms"),
    )


def price_changes(adverts: DataFrame) -> DataFrame:
    """Adverts fetched more than once: first and latest asking price and the change.

    Copies of a fetch count once. Prices are parsed as for listings; the change
    is null when either price does not parse. One aggregation keyed by
    ``advert_id`` with a map-side partial phase.
    """
    fetches = adverts.select("advert_id", "scraped_at", parse_price("price").alias("price")) \
        .dropDuplicates(["advert_id", "scraped_at"])
    per_advert = fetches.groupBy("advert_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.min("scraped_at").alias("first_seen"),
        F.max("scraped_at").alias("last_seen"),
        F.min_by("price", "scraped_at").alias("first_price"),
        F.max_by("price", "scraped_at").alias("last_price"),
    ).where(F.col("fetches") > 1)
    change = F.col("last_price") - F.col("first_price")
    return per_advert.select(
        "advert_id", "fetches", "first_seen", "last_seen", "first_price", "last_price",
        change.alias("change"),
        F.when(F.col("first_price") > 0, F.lit(100.0) * change / F.col("first_price")).alias("change_pct"),
    )


def price_cut_share_by_segment(adverts: DataFrame) -> DataFrame:
    """Share of re-fetched listings per city and type that now ask less than at first.

    The first price is that of the earliest fetch with a price. A listing counts
    as re-fetched when that fetch is older than its latest one.
    """
    parsed = parse_fields(adverts)
    priced_at = F.when(F.col("price").isNotNull(), F.col("scraped_at"))
    latest = [F.max_by(c, "scraped_at").alias(c) for c in ("city", "property_type", "complete")]
    per_advert = parsed.withColumn("complete", is_complete(parsed)).groupBy("advert_id").agg(
        *latest,
        F.max_by("price", "scraped_at").alias("last_price"),
        F.min_by("price", priced_at).alias("first_price"),
        F.max("scraped_at").alias("last_seen"),
        F.min(priced_at).alias("first_priced"),
    )
    refetched = per_advert.where(F.col("complete") & (F.col("first_priced") < F.col("last_seen")))
    counts = refetched.groupBy("city", "property_type").agg(
        F.count(F.lit(1)).alias("n_refetched"),
        F.count_if(F.col("last_price") < F.col("first_price")).alias("n_cut"))
    return counts.withColumn("cut_share", F.lit(100.0) * F.col("n_cut") / F.col("n_refetched"))


def monthly_price_trend(adverts: DataFrame) -> DataFrame:
    """Adverts and mean price per month, city, type and deal, next to the month before.

    Each UTC month is cleaned on its own: an advert counts in every month it was
    fetched in, as its latest fetch of that month shows it.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("scraped_at") / 86_400).cast("int"))
    fetches = parse_fields(adverts).withColumn("month", F.trunc(day, "month"))
    segment = ["city", "property_type", "deal"]
    months = latest_complete(fetches, "month").groupBy("month", *segment).agg(
        F.count(F.lit(1)).alias("n"), F.avg("price").alias("avg_price"))
    by_month = Window.partitionBy(*segment).orderBy("month")
    follows = F.lag("month").over(by_month) == F.add_months("month", -1)
    return months.withColumn("previous_avg_price", F.when(follows, F.lag("avg_price").over(by_month)))
