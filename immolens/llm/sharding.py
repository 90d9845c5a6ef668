"""Stable shards for rows by jump consistent hashing.

The shard of a key follows from the key and the number of shards alone, so no
ring table is kept. When shards are appended, only the rows that belong in the
new shards move, 1/n of all rows for the n-th shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immolens.llm.numbering import number_rows, salt
from immolens.sources.tables import read_table

# Multiplier of the generator that jump consistent hashing draws its jumps from.
JUMP_MULTIPLIER = 2862933555777941757


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, 0 to ``shards`` - 1, of each 64-bit key."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        state[moving] = state[moving] * np.uint64(JUMP_MULTIPLIER) + np.uint64(1)
        draw = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        jump = ((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        moving, jump = moving[jump < shards], jump[jump < shards]
        shard[moving] = jump
    return shard.astype(np.int32)


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key column of any type; a null key has a fixed shard too."""

    @F.pandas_udf("int")
    def jump(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy(np.int64), shards))

    return jump(F.xxhash64(key))


def assign_shards(df: DataFrame, key: str, shards: int) -> DataFrame:
    """Adds ``shard``, ``grown_shard`` (with one more shard) and ``slot``.

    Slots run from 0 without gaps within a shard. Repeated rows share a shard
    and get slots of their own. An empty table stays empty. Columns named like
    the added ones are replaced.
    """
    placed = df.drop("shard", "grown_shard", "slot").withColumns({
        "shard": shard_of(F.col(key), shards),
        "grown_shard": shard_of(F.col(key), shards + 1),
        "_bucket": salt(df, key),
    })
    return number_rows(placed, "shard", ["_bucket"], [key], "slot").drop("_bucket")


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Every document with its size, checksum, shard and slot.

    The size is the text's UTF-8 bytes plus one; a null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(documents, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
