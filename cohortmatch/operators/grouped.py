"""Grouped pandas work with many groups per Python call.

``groupBy().applyInPandas`` pays a fixed cost per group.  When a job has many
small groups (strata, buckets), :func:`map_sorted_groups` instead hash-partitions
the rows on the group key, sorts each partition by it and runs ``mapInPandas``:
every Arrow batch is cut at key changes, a group that continues into the next
batch is carried over, and the per-group function sees exactly one whole group.
The explicit partition count keeps adaptive execution from packing every group
into one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def _empty(schema: T.StructType) -> pd.DataFrame:
    kinds = {T.LongType: "int64", T.IntegerType: "int32", T.DoubleType: "float64",
             T.BooleanType: "bool"}
    return pd.DataFrame({f.name: pd.Series([], dtype=kinds.get(type(f.dataType), "object"))
                         for f in schema.fields})


def _boundaries(pdf: pd.DataFrame, keys: Sequence[str]) -> np.ndarray:
    """Start offsets of each run of equal keys (plus the end offset)."""
    n = len(pdf)
    change = np.zeros(n, dtype=bool)
    if n:
        change[0] = True
    for k in keys:
        v = pdf[k].to_numpy()
        if n > 1:
            change[1:] |= v[1:] != v[:-1]
    starts = np.flatnonzero(change)
    return np.append(starts, n)


def map_sorted_groups(df: DataFrame, keys: Sequence[str],
                      fn: Callable[[pd.DataFrame], pd.DataFrame | None],
                      schema: T.StructType, partitions: int | None = None) -> DataFrame:
    """Apply ``fn`` to every group of ``keys``; each call sees one whole group.

    Group keys must not be null.  The output of ``fn`` must match ``schema``.
    """
    keys = list(keys)
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_parts = df.repartition(n, *keys).sortWithinPartitions(*keys)

    def same_key(a: pd.DataFrame, b: pd.DataFrame) -> bool:
        return all(a[k].iloc[-1] == b[k].iloc[0] for k in keys)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending: list[pd.DataFrame] = []
        for pdf in batches:
            if pdf.empty:
                continue
            pdf = pdf.reset_index(drop=True)
            bounds = _boundaries(pdf, keys)
            outs = []
            first = 0
            if pending and same_key(pending[-1], pdf):
                pending.append(pdf.iloc[:bounds[1]])
                if len(bounds) == 2:
                    continue
                outs.append(fn(pd.concat(pending, ignore_index=True)))
                first = 1
            elif pending:
                outs.append(fn(pd.concat(pending, ignore_index=True)))
            for i in range(first, len(bounds) - 2):
                outs.append(fn(pdf.iloc[bounds[i]:bounds[i + 1]].reset_index(drop=True)))
            pending = [pdf.iloc[bounds[-2]:bounds[-1]]]
            outs = [o for o in outs if o is not None and len(o)]
            if outs:
                yield pd.concat(outs, ignore_index=True)
        if pending:
            out = fn(pd.concat(pending, ignore_index=True))
            if out is not None and len(out):
                yield out

    return sorted_parts.mapInPandas(run, schema)
