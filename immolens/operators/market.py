"""Market statistics over clean listings.

Each function is one hash aggregation with a map-side partial phase, so a hot
group (one city can hold a large share of the adverts) is pre-reduced in every
task before the shuffle. Group values are compared exactly as stored: spelling,
case and padding are never folded unless a function says so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RENT = "louer"
SALE = "vendre"

TREND_FEATURES = ["bedrooms", "bathrooms", "area"]


def avg_price(listings: DataFrame, by: str = "property_type") -> DataFrame:
    """Mean price per value of ``by`` (property type, deal or city)."""
    return listings.groupBy(by).agg(F.avg("price").alias("avg_price"))


def _share(part: Column, other: Column) -> Column:
    total = part + other
    return F.when(total > 0, F.lit(100.0) * part / total)


def deal_share_by_type(listings: DataFrame) -> DataFrame:
    """Rent and sale counts per property type and each as a share of the two.

    Only deals spelled exactly 'louer' and 'vendre' count; a type with neither
    keeps its row with null shares.
    """
    counts = listings.groupBy("property_type").agg(
        F.count_if(F.col("deal") == RENT).alias("rent_count"),
        F.count_if(F.col("deal") == SALE).alias("sale_count"),
    )
    return counts.select(
        "property_type",
        "rent_count",
        "sale_count",
        _share(F.col("rent_count"), F.col("sale_count")).alias("rent_share"),
        _share(F.col("sale_count"), F.col("rent_count")).alias("sale_share"),
    )


def avg_by_city_and_type(listings: DataFrame, column: str, name: str) -> DataFrame:
    """Mean of ``column`` per exact (city, property_type) pair, for every city."""
    return listings.groupBy("city", "property_type").agg(F.avg(column).alias(name))


def market_summary(listings: DataFrame) -> DataFrame:
    """One row: listing count and mean price, area and bedrooms (null when empty)."""
    return listings.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("price").alias("avg_price"),
        F.avg("area").alias("avg_area"),
        F.avg("bedrooms").alias("avg_bedrooms"),
    )


def distinct_values(listings: DataFrame, column: str) -> DataFrame:
    """Distinct values of a column exactly as spelled (city or type choices)."""
    return listings.select(column).distinct()


def city_key(city) -> Column:
    """A city folded for matching: spaces trimmed at both ends, lower-cased."""
    c = F.col(city) if isinstance(city, str) else city
    return F.lower(F.trim(c))


def types_in_city(listings: DataFrame) -> DataFrame:
    """For each folded city, the sorted distinct property types on offer."""
    return listings.groupBy(city_key("city").alias("city_key")).agg(
        F.array_sort(F.collect_set("property_type")).alias("property_types")
    )


def segment_sizes(listings: DataFrame, by=("city", "property_type")) -> DataFrame:
    """Number of listings per segment."""
    return listings.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))


def segment_market_stats(listings: DataFrame) -> DataFrame:
    """Count, price mean and range, mean area and rooms per (city, type, deal)."""
    return listings.groupBy("city", "property_type", "deal").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("area").alias("avg_area"),
        F.avg("bedrooms").alias("avg_bedrooms"),
        F.avg("bathrooms").alias("avg_bathrooms"),
    )


def price_quantiles(listings: DataFrame, by=("city", "property_type"),
                    accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of price per segment with its exact size.

    ``percentile_approx`` keeps a mergeable sketch per group, so the partial
    phase bounds memory for any segment size; its rank error is about
    ``n / accuracy``.
    """
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return listings.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        *by, "n",
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"),
    )


def market_report(listings: DataFrame) -> DataFrame:
    """Every figure of the market analysis page as (metric, grp, value) rows.

    One aggregation with grouping sets (type, deal, city and the whole market)
    computes all charts in a single scan and shuffle; the rows are then
    unpivoted into a long table.
    """
    x = {f: F.col(f).cast("double") for f in TREND_FEATURES}
    agg = listings.groupingSets(
        [["property_type"], ["deal"], ["city"], []], "property_type", "deal", "city"
    ).agg(
        F.grouping_id().alias("gid"),
        F.avg("price").alias("avg_price"),
        F.count_if(F.col("deal") == RENT).alias("rent_count"),
        F.count_if(F.col("deal") == SALE).alias("sale_count"),
        *[F.regr_slope("price", x[f]).alias(f"slope_{f}") for f in TREND_FEATURES],
        *[F.regr_intercept("price", x[f]).alias(f"intercept_{f}") for f in TREND_FEATURES],
    )
    # grouping_id bits follow the column order (type, deal, city); 0 = grouped.
    by_type, by_deal, by_city, overall = 0b011, 0b101, 0b110, 0b111
    rent = _share(F.col("rent_count"), F.col("sale_count"))
    sale = _share(F.col("sale_count"), F.col("rent_count"))

    def entry(metric: str, grp: Column, value: Column) -> Column:
        return F.struct(F.lit(metric).alias("metric"), grp.alias("grp"),
                        value.cast("double").alias("value"))

    trend = [entry(f"trend_{kind}", F.lit(f), F.col(f"{kind}_{f}"))
             for f in TREND_FEATURES for kind in ("slope", "intercept")]
    rows = (
        F.when(F.col("gid") == by_type, F.array(
            entry("avg_price_by_type", F.col("property_type"), F.col("avg_price")),
            entry("rent_share_by_type", F.col("property_type"), rent),
            entry("sale_share_by_type", F.col("property_type"), sale),
        ))
        .when(F.col("gid") == by_deal, F.array(
            entry("avg_price_by_deal", F.col("deal"), F.col("avg_price"))))
        .when(F.col("gid") == by_city, F.array(
            entry("avg_price_by_city", F.col("city"), F.col("avg_price"))))
        .when(F.col("gid") == overall, F.array(*trend))
    )
    return agg.select(F.explode(rows).alias("r")).select("r.*")


def format_report(listings: DataFrame) -> DataFrame:
    """Chart labels: mean price per type in MAD and rent and sale shares in %.

    Both inputs are per-type aggregates of the same listings, computed in one
    aggregation here rather than joined.
    """
    per_type = listings.groupBy("property_type").agg(
        F.avg("price").alias("avg_price"),
        F.count_if(F.col("deal") == RENT).alias("rent_count"),
        F.count_if(F.col("deal") == SALE).alias("sale_count"),
    )
    rent = _share(F.col("rent_count"), F.col("sale_count"))
    sale = _share(F.col("sale_count"), F.col("rent_count"))
    return per_type.select(
        "property_type",
        F.concat(F.format_number("avg_price", 2), F.lit("MAD")).alias("avg_price_text"),
        F.concat(F.format_number(rent, 1), F.lit("%")).alias("rent_share_text"),
        F.concat(F.format_number(sale, 1), F.lit("%")).alias("sale_share_text"),
    )
