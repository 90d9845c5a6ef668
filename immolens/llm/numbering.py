"""Gapless row numbers within groups of any size.

A window over a whole group would sort the group in one task. Here each group
is cut into buckets: rows are numbered within their bucket, and a bucket starts
where the buckets before it end. Only the bucket counts (groups x buckets rows)
are added up per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immolens.sources.sinks import written_table


def salt(df: DataFrame, *columns: str) -> Column:
    """A bucket number from the row's own values, one bucket per shuffle partition."""
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return F.pmod(F.xxhash64(*columns), F.lit(buckets)).cast("int")


def number_rows(df: DataFrame, group: str, buckets: list[str], order: list[str], name: str) -> DataFrame:
    """Adds ``name``: 0, 1, 2, ... within each value of ``group`` (null is a group too).

    Rows are ordered by the ``buckets`` columns, then by ``order``. Equal rows
    are numbered in any order. ``df`` is read twice; store it first if it is
    expensive.
    """
    starts = (
        df.groupBy(group, *buckets).agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_start", F.sum("_n").over(Window.partitionBy(group).orderBy(*buckets)) - F.col("_n"))
        .select(*[F.col(c).alias(f"_{c}") for c in [group, *buckets]], "_start")
    )
    within = F.row_number().over(Window.partitionBy(group, *buckets).orderBy(*order))
    match = F.col(group).eqNullSafe(F.col(f"_{group}"))
    for c in buckets:
        match = match & (F.col(c) == F.col(f"_{c}"))
    return (
        df.withColumn("_within", within).join(starts, match)
        .withColumn(name, F.col("_start") + F.col("_within") - 1)
        .select(*df.columns, name)
    )


def number_in_order(df: DataFrame, group: str, order: list[str], name: str, total: str, path: str) -> DataFrame:
    """Adds ``name``: 0, 1, 2, ... in the order of ``order`` within each ``group``, and ``total``, the group's rows.

    Rows are dealt by ranges of group and order, so a large group spreads over
    many tasks, and stored at ``path`` with their number in their part. Only the
    counts of each part's groups are added up.
    """
    stored = written_table(
        df.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn("_row", F.monotonically_increasing_id()), path)
    part = F.shiftright("_row", 33).alias("_part")      # the number of the task, by definition of the increasing id
    runs = stored.groupBy(part, group).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select("_part", group, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
                         F.sum("_n").over(Window.partitionBy(group)).alias(total))
    return (
        stored.withColumn("_part", part).join(starts, ["_part", group])
        .withColumn(name, F.col("_start") + F.col("_row") - F.col("_first"))
        .select(*df.columns, name, total)
    )
