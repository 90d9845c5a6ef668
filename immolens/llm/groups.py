"""Comparing the members of groups of any size, in parts that fit into a task.

A large group is cut into parts, and each two parts meet in a cell of their own,
so that any two members meet and no task holds more than two parts. Cells are
read in order from sorted partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def meet(members: DataFrame, group: str, member: str, part_rows: int, order: list[str]) -> DataFrame:
    """Rows sorted by ``cell`` and ``order``, with each cell whole in one partition.

    Adds ``cell`` and ``side``: in a cell for two parts, they are 0 and 1; in a
    cell for one part, all rows are 0. Groups of one row are left out. ``members``
    is read twice; store it first if it is expensive.
    """
    sizes = members.groupBy(group).count().where("count > 1").withColumn(
        "_parts", F.ceil(F.col("count") / part_rows).cast("int")).drop("count")
    part = F.pmod(F.xxhash64(member), F.col("_parts"))
    other = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    cells = (
        members.join(sizes, group).withColumn("_part", part).select("*", other.alias("_other"))
        .withColumn("cell", F.xxhash64(group, F.least("_part", "_other"), F.greatest("_part", "_other")))
        .withColumn("side", (F.col("_part") > F.col("_other")).cast("int"))
        .drop("_parts", "_part", "_other", group)
    )
    return cells.repartition("cell").sortWithinPartitions("cell", *order)


def whole_cells(batches: Iterator[pa.RecordBatch], rows: int = 20_000) -> Iterator[pa.Table]:
    """Joins the batches of a partition sorted by ``cell`` into tables of whole cells."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) < rows:
            continue
        table = pa.Table.from_batches(waiting)
        last = table.column("cell")[-1]
        cut = pc.index(table.column("cell"), last).as_py()
        if cut:
            yield table.slice(0, cut)
            waiting = table.slice(cut).to_batches()
    if waiting:
        yield pa.Table.from_batches(waiting)
