"""Writing results: JSON records for services, Parquet tables for analyses.

A job that writes its result and returns the written table also cuts its
lineage: later actions read the files instead of recomputing the plan.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame


RECORDS_PER_FILE = 1_000_000      # one task reads a whole compressed file


def write_records(df: DataFrame, path: str, mode: str = "overwrite", compression: str = "none") -> None:
    """One JSON object per row (JSON lines), nulls kept as explicit nulls."""
    df.write.mode(mode).option("ignoreNullFields", "false").option("maxRecordsPerFile", RECORDS_PER_FILE).json(
        path, compression=compression)


def read_records(df_like: DataFrame, path: str) -> DataFrame:
    """Reads JSON records back with the schema of the DataFrame that wrote them."""
    return df_like.sparkSession.read.schema(df_like.schema).json(path)


def written_records(df: DataFrame, path: str, compression: str = "none") -> DataFrame:
    write_records(df, path, compression=compression)
    return read_records(df, path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def written_table(df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def written_buckets(df: DataFrame, path: str, key: str) -> DataFrame:
    """Writes a table whose rows are dealt by ``key``, so that grouping and joining on it need no shuffle.

    The catalog knows the table by the last part of ``path``.
    """
    spark = df.sparkSession
    name = re.sub(r"\W", "_", path.rsplit("/", 2)[-2] + "_" + path.rsplit("/", 1)[-1])
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name)
    return spark.table(name)
