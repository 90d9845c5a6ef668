"""Features for the price and affinity models: codes, splits, vectors, scaling.

Dictionaries (category codes) and per-segment moments are small tables with one
row per label or segment label pair; they are joined back to the listings as
broadcasts, never by gathering a segment into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CODED_COLUMNS = ["city", "district", "deal", "property_type"]
SPLIT_SEED = 123
TRAIN_PERCENT = 80

FEATURES3 = ["area", "city_code", "type_code"]
FEATURES5 = ["area", "bedrooms", "bathrooms", "city_code", "type_code"]
SEGMENT = ["city", "property_type"]


def split_bucket(listing_id, seed: int = SPLIT_SEED) -> Column:
    """A bucket 0..99 from the MD5 of 'seed:id': first 8 hex digits, modulo 100.

    It depends only on the id, so the split never changes with row order or
    partitioning.
    """
    lid = F.col(listing_id) if isinstance(listing_id, str) else listing_id
    digest = F.md5(F.concat(F.lit(f"{seed}:"), lid.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 100).cast("int")


def train_test_split(listings: DataFrame, seed: int = SPLIT_SEED,
                     train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """Tags every listing 'train' or 'test' by its hash bucket."""
    bucket = split_bucket("listing_id", seed)
    return listings.withColumn("bucket", bucket).withColumn(
        "split", F.when(F.col("bucket") < train_percent, "train").otherwise("test"))


def category_codes(listings: DataFrame, columns=CODED_COLUMNS) -> DataFrame:
    """Codes per label: most frequent first, ties by label in code-point order.

    One scan counts every (column, label) pair; the codes are a window over
    each column's labels, a dictionary whose size is the number of labels.
    """
    pairs = listings.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("label")) for c in columns
    ])).alias("p")).select("p.*")
    counts = pairs.groupBy("column_name", "label").agg(F.count(F.lit(1)).alias("count"))
    order = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("label").asc())
    return counts.withColumn("code", (F.row_number().over(order) - 1).cast("int"))


def attach_codes(df: DataFrame, codes: DataFrame, pairs) -> DataFrame:
    """Adds the code of each (value column, dictionary column, output name).

    A label absent from the dictionary, or null, takes the column's unseen code:
    its number of labels.
    """
    out = df
    for value_col, dict_col, name in pairs:
        d = codes.where(F.col("column_name") == dict_col)
        unseen = d.select(F.count(F.lit(1)).cast("int")).scalar()
        lookup = d.select(F.col("label").alias(f"_label_{name}"), F.col("code").alias(f"_code_{name}"))
        # The dictionary has one row per label.
        out = (out.join(F.broadcast(lookup), F.col(value_col) == F.col(f"_label_{name}"), "left")
               .withColumn(name, F.coalesce(F.col(f"_code_{name}"), unseen))
               .drop(f"_label_{name}", f"_code_{name}"))
    return out


def with_codes(listings: DataFrame, codes: DataFrame) -> DataFrame:
    """Adds ``city_code`` and ``type_code`` to listings or requests."""
    return attach_codes(listings, codes, [("city", "city", "city_code"),
                                          ("property_type", "property_type", "type_code")])


def lookup_codes(requests: DataFrame, codes: DataFrame) -> DataFrame:
    """The city and type codes of each request's labels, exact match."""
    return with_codes(requests, codes).select("request_id", "city_code", "type_code")


def double_array(columns) -> Column:
    return F.array(*[F.col(c).cast("double") for c in columns])


def assemble_features(listings: DataFrame, codes: DataFrame) -> DataFrame:
    """Three-feature and five-feature vectors of every listing, as double arrays."""
    coded = with_codes(listings, codes)
    return coded.select(
        "*",
        double_array(FEATURES3).alias("features3"),
        double_array(FEATURES5).alias("features5"),
    )


def segment_moments(rows: DataFrame, column: str, width: int, by=SEGMENT) -> DataFrame:
    """Per segment: size, and mean and sample deviation of each array position."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i in range(width):
        aggs += [F.avg(F.col(column)[i]).alias(f"_m{i}"),
                 F.stddev_samp(F.col(column)[i]).alias(f"_s{i}")]
    moments = rows.groupBy(*by).agg(*aggs)
    return moments.select(
        *by, "_n",
        F.array(*[F.col(f"_m{i}") for i in range(width)]).alias("mean"),
        F.array(*[F.col(f"_s{i}") for i in range(width)]).alias("std"),
    )


def z_scores(values: Column, mean: Column, std: Column) -> Column:
    """(value - mean) / std per position; 0 where std is 0 or undefined."""
    return F.transform(values, lambda v, i: F.when(
        std[i].isNull() | F.isnan(std[i]) | (std[i] == 0), F.lit(0.0)
    ).otherwise((v - mean[i]) / std[i]))


def standardize(rows: DataFrame, column: str = "features5", width: int = 5,
                by=SEGMENT, moments: DataFrame | None = None) -> DataFrame:
    """Adds ``z``: each position standardised with its segment's mean and deviation."""
    m = moments if moments is not None else segment_moments(rows, column, width, by)
    # One row per segment label pair.
    joined = rows.join(F.broadcast(m.select(*by, "mean", "std")), list(by))
    return joined.withColumn("z", z_scores(F.col(column), F.col("mean"), F.col("std"))) \
        .drop("mean", "std")


def cluster_count(n: Column) -> Column:
    """Clusters for a segment of n listings: 2 up to 9 listings, else min(5, n // 5)."""
    return F.when(n <= 9, F.lit(2)).otherwise(F.least(F.lit(5), F.floor(n / 5))).cast("int")


def holdout_rmse_baseline(listings: DataFrame, by=SEGMENT) -> DataFrame:
    """Hold-out error of predicting each segment's mean training price.

    The training means are one row per segment, joined back as a broadcast;
    the error is then a second aggregation over the test rows.
    """
    split = train_test_split(listings)
    is_train = F.col("split") == "train"
    means = split.groupBy(*by).agg(
        F.count_if(is_train).alias("n_train"),
        F.count_if(~is_train).alias("n_test"),
        F.avg(F.when(is_train, F.col("price"))).alias("_mean"),
    )
    err = split.where(~is_train).join(F.broadcast(means.select(*by, "_mean")), list(by)) \
        .groupBy(*by).agg(F.avg((F.col("price") - F.col("_mean")) ** 2).alias("_mse"))
    out = means.join(err, list(by), "left")
    return out.select(
        *by, "n_train", "n_test",
        F.when((F.col("n_train") > 0) & (F.col("n_test") > 0), F.sqrt("_mse")).alias("rmse"),
    )
