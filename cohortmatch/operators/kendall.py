"""Kendall's tau-b with exact pair counts, computed on Spark.

Notation: ``n0 = n(n-1)/2``; ``n1``, ``n2``, ``n3`` count pairs tied in x, in y
and in both; ``D`` counts discordant pairs.  Then ``C = n0 - n1 - n2 + n3 - D``.

Duplicate points are first collapsed to weights.  Where a group has too many
points for one task, x and y are cut into value buckets at approximate quantiles,
and ``D`` is the sum of three parts:

1. pairs in different x buckets and different y buckets, counted on the small
   grid of bucket cells;
2. pairs in the same x bucket, counted inside each x bucket;
3. pairs in the same y bucket but different x buckets, counted inside each
   y bucket with the x bucket standing in for x.

Each part is a weighted inversion count (Knight's sort-based method) with NumPy.
Buckets that are still too large are cut in the same way, so no task holds more
than a fixed number of points, and the grid is bounded by the bucket count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortmatch.operators.grouped import map_sorted_groups
from cohortmatch.operators.ranks import count_below
from cohortmatch.session import stored

#: Value buckets per axis and group.
TAU_BUCKETS = 128
#: Distinct points that one task counts at a time.
TASK_POINTS = 200_000


def weighted_inversions(a: np.ndarray, b: np.ndarray, w: np.ndarray) -> int:
    """Sum of ``w_i * w_j`` over pairs with ``a_i < a_j`` and ``b_i > b_j`` (both strict).

    Points are sorted by (a, b); ties in a then never look inverted, and the
    weighted inversions of b are counted by a bottom-up merge in which every
    level is a handful of vectorised sorts and binary searches.
    """
    n = len(a)
    if n < 2:
        return 0
    order = np.lexsort((b, a))
    _, vals = np.unique(np.asarray(b)[order], return_inverse=True)
    vals = vals.astype(np.int64)
    ws = np.asarray(w, dtype=np.int64)[order]
    m = int(vals.max()) + 1
    idx = np.arange(n, dtype=np.int64)
    total = 0
    size = 1
    while size < n:
        blk = idx // (2 * size)
        right = (idx % (2 * size)) >= size
        left = ~right
        lkeys = blk[left] * m + vals[left]
        lcw = np.concatenate(([0], np.cumsum(ws[left])))
        rblk = blk[right]
        pos_v = np.searchsorted(lkeys, rblk * m + vals[right], side="right")
        pos_end = np.searchsorted(lkeys, rblk * m + (m - 1), side="right")
        total += int(np.dot(ws[right], lcw[pos_end] - lcw[pos_v]))
        order = np.argsort(blk * m + vals, kind="stable")
        vals = vals[order]
        ws = ws[order]
        size *= 2
    return total


def _inversions_by_group(key_cols: Sequence[str], a: str, b: str):
    def run(pdf: pd.DataFrame) -> pd.DataFrame | None:
        d = weighted_inversions(pdf[a].to_numpy(), pdf[b].to_numpy(), pdf["w"].to_numpy())
        row = {k: [pdf[k].iloc[0]] for k in key_cols}
        row["d"] = [d]
        return pd.DataFrame(row)
    return run


def _erfc_udf():
    @F.pandas_udf(T.DoubleType())
    def erfc(z: pd.Series) -> pd.Series:
        return z.map(lambda v: math.erfc(v) if v == v else float("nan"))
    return erfc


def _tie_sums(points: DataFrame, group_cols: list[str], col: str, prefix: str) -> DataFrame:
    t = points.groupBy(*group_cols, col).agg(F.sum("w").cast("bigint").alias("t"))
    return t.groupBy(*group_cols).agg(
        F.sum(F.expr("t * (t - 1) div 2")).cast("bigint").alias(f"{prefix}_pairs"),
        F.sum(F.expr("double(t) * (t - 1) * (2.0 * t + 5)")).alias(f"{prefix}_v1"),
        F.sum(F.expr("double(t) * (t - 1) * (t - 2)")).alias(f"{prefix}_v2"))


def _group_schema(df: DataFrame, cols: Sequence[str]) -> list[T.StructField]:
    return [df.schema[c] for c in cols]


def discordant_pairs(points: DataFrame, group_cols: Sequence[str], buckets: int = TAU_BUCKETS,
                     task_points: int = TASK_POINTS) -> DataFrame:
    """Exact discordant pair count per group from weighted points (x, y, w).

    Groups of up to ``task_points`` points are counted whole; larger ones are cut
    into buckets, and buckets that are still larger are cut again.
    """
    group_cols = list(group_cols)
    # pairs that agree in x or y are not discordant
    sizes = stored(points.groupBy(*group_cols).agg(
        F.count("w").alias("size"), F.min("x").alias("low"), F.percentile_approx("x", _shares(buckets), 10_000).alias("cx"),
        F.min("y").alias("left"), F.percentile_approx("y", _shares(buckets), 10_000).alias("cy"),
        (F.min("x") < F.max("x")).alias("x_varies"), (F.min("y") < F.max("y")).alias("y_varies"))
        .where("x_varies and y_varies"), "tau-groups")
    out_schema = T.StructType([*_group_schema(points, group_cols), T.StructField("d", T.LongType())])
    small = sizes.where(F.col("size") <= task_points).select(group_cols)
    parts = [map_sorted_groups(points.join(small, group_cols, "left_semi"), group_cols,
                               _inversions_by_group(group_cols, "x", "y"), out_schema)]
    large = sizes.where(F.col("size") > task_points)
    if not large.isEmpty():
        bx, by = f"bx{len(group_cols)}", f"by{len(group_cols)}"
        # the least value is a cut of its own, so that every group falls apart
        cuts = large.select(*group_cols, F.array_insert("cx", 1, F.col("low")).alias("cx"),
                            F.array_insert("cy", 1, F.col("left")).alias("cy"))
        p = stored(points.join(cuts, group_cols).select(
            *group_cols, "x", "y", "w", count_below("cx", F.col("x"), buckets + 1).alias(bx),
            count_below("cy", F.col("y"), buckets + 1).alias(by)), "tau-buckets")
        across = p.groupBy(*group_cols, by, F.col(bx).alias("x"), "y").agg(F.sum("w").alias("w"))
        cells = p.groupBy(*group_cols, F.col(bx).alias("x"), F.col(by).alias("y")).agg(F.sum("w").alias("w"))
        parts += [discordant_pairs(p.drop(by), [*group_cols, bx], buckets, task_points),
                  discordant_pairs(stored(across, "tau-rows"), [*group_cols, by], buckets, task_points),
                  map_sorted_groups(cells, group_cols, _inversions_by_group(group_cols, "x", "y"), out_schema)]
    found = reduce(DataFrame.unionByName, [part.select(*group_cols, F.col(part.columns[-1]).alias("d")) for part in parts])
    return found.groupBy(*group_cols).agg(F.sum("d").cast("bigint").alias("discordant"))


def _shares(buckets: int) -> list[float]:
    return [i / buckets for i in range(1, buckets)]


def kendall_tau(rows: DataFrame, group_cols: Sequence[str], x: str, y: str,
                buckets: int = TAU_BUCKETS, task_points: int = TASK_POINTS) -> DataFrame:
    """Tau-b and its two-sided large-sample p-value per group, with exact counts.

    Rows with a null in x or y are left out.  Returns n, concordant,
    discordant, tau_b and p_value; tau_b and p_value are null when a score is
    constant or n < 2.
    """
    group_cols = list(group_cols)
    rows = rows.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    points = stored(rows.groupBy(*group_cols, F.col(x).alias("x"), F.col(y).alias("y"))
                    .agg(F.count(F.lit(1)).alias("w")), "points")
    base = points.groupBy(*group_cols).agg(
        F.sum("w").cast("bigint").alias("n"),
        F.sum(F.expr("w * (w - 1) div 2")).cast("bigint").alias("n3"))
    tx = _tie_sums(points, group_cols, "x", "tx")
    ty = _tie_sums(points, group_cols, "y", "ty")
    disc = discordant_pairs(points, group_cols, buckets, task_points)
    s = (base.join(tx, group_cols).join(ty, group_cols).join(disc, group_cols, "left")
         .withColumn("discordant", F.coalesce("discordant", F.lit(0).cast("bigint"))))
    s = s.withColumn("_n0", F.expr("n * (n - 1) div 2"))
    s = s.withColumn("concordant", F.col("_n0") - F.col("tx_pairs") - F.col("ty_pairs")
                     + F.col("n3") - F.col("discordant"))
    n = F.col("n").cast("double")
    diff = (F.col("concordant") - F.col("discordant")).cast("double")
    denom = ((F.col("_n0") - F.col("tx_pairs")).cast("double")
             * (F.col("_n0") - F.col("ty_pairs")).cast("double"))
    m = n * (n - 1)
    v = ((m * (F.lit(2.0) * n + 5) - F.col("tx_v1") - F.col("ty_v1")) / F.lit(18.0)
         + F.lit(2.0) * F.col("tx_pairs").cast("double") * F.col("ty_pairs").cast("double") / m
         + F.when(n > 2, F.col("tx_v2") * F.col("ty_v2") / (F.lit(9.0) * m * (n - 2)))
         .otherwise(F.lit(0.0)))
    ok = (F.col("n") >= 2) & (denom > 0)
    erfc = _erfc_udf()
    s = s.withColumn("_z", F.when(ok & (v > 0), F.abs(diff) / F.sqrt(F.lit(2.0) * v)))
    return s.select(*group_cols, "n", "concordant", "discordant",
                    F.when(ok, diff / F.sqrt(denom)).alias("tau_b"),
                    F.when(F.col("_z").isNotNull(), erfc(F.col("_z"))).alias("p_value"))


def approx_kendall_tau(rows: DataFrame, group_cols: Sequence[str], x: str, y: str,
                       buckets: int = 512) -> DataFrame:
    """Tau-b per group from counts of all rows on a grid of quantile buckets.

    Pairs in different buckets of x and of y are counted exactly, and so are
    ties.  Untied pairs that share a bucket are taken as half concordant and
    half discordant; they are about ``2 / buckets`` of all pairs, which bounds
    the error.  ``n`` is the exact row count.  Rows and cells are stored, since
    several counts read them.
    """
    group_cols = list(group_cols)
    points = stored(rows.where(F.col(x).isNotNull() & F.col(y).isNotNull())
                    .select(*group_cols, F.col(x).alias("x"), F.col(y).alias("y"),
                            F.lit(1).cast("bigint").alias("w")), "points")
    fr = [i / buckets for i in range(1, buckets)]
    cuts = stored(points.groupBy(*group_cols).agg(F.percentile_approx("x", fr, 10_000).alias("_cx"),
                                                  F.percentile_approx("y", fr, 10_000).alias("_cy")), "tau-cuts")
    cells = stored(points.join(cuts, group_cols)
                   .select(*group_cols, count_below("_cx", F.col("x"), buckets).alias("bx"),
                           count_below("_cy", F.col("y"), buckets).alias("by"))
                   .groupBy(*group_cols, "bx", "by").agg(F.count(F.lit(1)).alias("w")), "tau-cells")
    discordant = map_sorted_groups(
        cells, group_cols, _inversions_by_group(group_cols, "bx", "by"),
        T.StructType([*_group_schema(points, group_cols), T.StructField("d", T.LongType())]))

    def together(*cols: str) -> DataFrame:
        """Pairs that agree in ``cols``, as column pairs_<cols>."""
        sizes = cells.groupBy(*group_cols, *cols).agg(F.sum("w").alias("t"))
        return sizes.groupBy(*group_cols).agg(
            F.sum(F.expr("t * (t - 1) div 2")).alias("_".join(["pairs", *cols])),
            F.sum("t").cast("bigint").alias("n_" + "_".join(cols)))

    s = together().join(together("bx"), group_cols).join(together("by"), group_cols)
    s = s.join(together("bx", "by"), group_cols).join(discordant, group_cols, "left")
    s = (s.join(_tie_sums(points, group_cols, "x", "tx"), group_cols)
         .join(_tie_sums(points, group_cols, "y", "ty"), group_cols))
    apart = F.col("pairs") - F.col("pairs_bx") - F.col("pairs_by") + F.col("pairs_bx_by")
    diff = (apart - 2 * F.coalesce("d", F.lit(0))).cast("double")
    free = ((F.col("pairs") - F.col("tx_pairs")).cast("double")
            * (F.col("pairs") - F.col("ty_pairs")).cast("double"))
    return s.select(*group_cols, F.col("n_").alias("n"),
                    F.when(free > 0, diff / F.sqrt(free)).alias("tau_b"))
