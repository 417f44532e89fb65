"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, group: str, order: list[str], name: str, pieces: int) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, as column ``name``.

    A group is cut by the hash of its ``order`` columns into ``pieces`` parts
    that are numbered on their own; a small table of part sizes gives each part
    its first number.  No task has to hold a whole group, however large it is.
    ``df`` is read twice, so pass a stored table or a cheap scan.
    """
    cut = df.withColumn("_piece", F.pmod(F.xxhash64(*order), F.lit(max(1, pieces))))
    sizes = cut.groupBy(group, "_piece").agg(F.count(F.lit(1)).alias("_size"))
    before = (Window.partitionBy("_group").orderBy("_part")
              .rowsBetween(Window.unboundedPreceding, -1))
    first = (sizes.select(F.col(group).alias("_group"), F.col("_piece").alias("_part"), "_size")
             .withColumn("_first", F.coalesce(F.sum("_size").over(before), F.lit(0)))
             .drop("_size"))
    inside = Window.partitionBy(group, "_piece").orderBy(*order)
    return (cut.withColumn("_rank", F.row_number().over(inside) - 1)
            .join(first, (F.col(group) == F.col("_group")) & (F.col("_piece") == F.col("_part")))
            .withColumn(name, F.col("_first") + F.col("_rank"))
            .drop("_piece", "_rank", "_group", "_part", "_first"))
