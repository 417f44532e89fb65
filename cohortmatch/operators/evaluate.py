"""Score evaluation: ROC curves, AUC, histograms, densities and quantiles.

Each statistic is a distributed job that returns a small table; no score
column is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortmatch.operators.ranks import count_below, prefix_sums
from cohortmatch.session import stored

HIST_BINS = 20
DENSITY_POINTS = 200


def _class_counts(rows: DataFrame, group_cols: Sequence[str], score: str, label: str) -> DataFrame:
    return rows.groupBy(*group_cols, score).agg(
        F.sum(F.col(label)).cast("bigint").alias("pos"),
        F.sum(F.lit(1) - F.col(label)).cast("bigint").alias("neg"),
        F.lit(1).cast("bigint").alias("one"))


def _totals(rows: DataFrame, group_cols: Sequence[str], label: str) -> DataFrame:
    return rows.groupBy(*group_cols).agg(
        F.sum(F.col(label)).cast("bigint").alias("n_pos"),
        F.sum(F.lit(1) - F.col(label)).cast("bigint").alias("n_neg"))


def roc_curve(rows: DataFrame, group_cols: Sequence[str] = ("run_id",), score: str = "pscore",
              label: str = "label") -> DataFrame:
    """One ROC point per distinct score, in descending score order, plus (0, 0).

    ``rows`` holds a non-null ``score`` and a 0/1 ``label``.  Groups with no
    positive or no negative give no rows.
    """
    group_cols = list(group_cols)
    counts = _class_counts(rows, group_cols, score, label)
    pre = prefix_sums(counts, group_cols, score, ["pos", "neg", "one"], descending=True)
    totals = stored(_totals(rows, group_cols, label)
                               .where((F.col("n_pos") > 0) & (F.col("n_neg") > 0)))
    pts = pre.join(totals, group_cols, "inner").select(
        *group_cols,
        (F.col("before_one") + F.lit(1)).cast("int").alias("point_index"),
        F.col(score).cast("double").alias("threshold"),
        ((F.col("before_neg") + F.col("neg")) / F.col("n_neg")).alias("fpr"),
        ((F.col("before_pos") + F.col("pos")) / F.col("n_pos")).alias("tpr"))
    origin = totals.select(*group_cols, F.lit(0).alias("point_index"),
                           F.lit(None).cast("double").alias("threshold"),
                           F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(pts)


def roc_auc(rows: DataFrame, group_cols: Sequence[str] = ("run_id",), score: str = "pscore",
            label: str = "label") -> DataFrame:
    """Exact trapezoid AUC: share of (positive, negative) pairs ordered right, ties 1/2."""
    group_cols = list(group_cols)
    counts = _class_counts(rows, group_cols, score, label)
    pre = prefix_sums(counts, group_cols, score, ["pos"], descending=True)
    part = pre.groupBy(*group_cols).agg(
        F.sum(F.col("neg").cast("double") * (F.col("before_pos") + F.col("pos") / F.lit(2.0)))
        .alias("_area"))
    totals = _totals(rows, group_cols, label)
    out = totals.join(part, group_cols, "left")
    ok = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    return out.select(*group_cols, "n_pos", "n_neg",
                      F.when(ok, F.col("_area") / (F.col("n_pos").cast("double") * F.col("n_neg")))
                      .alias("auc"))


def roc_auc_hard(rows: DataFrame, group_cols: Sequence[str] = ("run_id",), score: str = "pscore",
                 label: str = "label", cut: float = 0.5) -> DataFrame:
    """AUC of hard predictions (score > cut): (TPR + TNR) / 2."""
    pred = F.col(score) > F.lit(cut)
    out = rows.groupBy(*group_cols).agg(
        F.sum(F.col(label)).cast("bigint").alias("n_pos"),
        F.sum(F.lit(1) - F.col(label)).cast("bigint").alias("n_neg"),
        F.count_if(pred & (F.col(label) == 1)).alias("_tp"),
        F.count_if(~pred & (F.col(label) == 0)).alias("_tn"))
    ok = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    auc = (F.col("_tp") / F.col("n_pos") + F.col("_tn") / F.col("n_neg")) / F.lit(2.0)
    return out.select(*group_cols, "n_pos", "n_neg", F.when(ok, auc).alias("auc_hard"))


def approx_roc_auc(rows: DataFrame, group_cols: Sequence[str] = ("run_id",),
                   score: str = "pscore", label: str = "label", bins: int = 2000,
                   accuracy: int = 20000) -> DataFrame:
    """AUC from quantile bins, within about 1/bins + 2/accuracy of the exact value.

    Scores are cut at approximate quantiles; each cut value is its own bin and
    the open intervals between cuts are bins.  Pairs inside one bin count as
    ties, and an interval bin holds at most (1/bins + 2/accuracy) of the rows,
    which bounds the error.  Only one sketch pass and a small aggregate run.
    """
    group_cols = list(group_cols)
    fr = [i / bins for i in range(1, bins)]
    cuts = rows.groupBy(*group_cols).agg(
        F.array_distinct(F.percentile_approx(score, fr, accuracy)).alias("_cuts"))
    b = rows.join(stored(cuts), group_cols, "inner")
    below = count_below("_cuts", F.col(score), bins)
    is_cut = F.array_contains("_cuts", F.col(score)).cast("int")
    b = b.withColumn("_bin", below * F.lit(2) + is_cut)
    per_bin = b.groupBy(*group_cols, "_bin").agg(
        F.sum(F.col(label)).cast("double").alias("pos"),
        F.sum(F.lit(1) - F.col(label)).cast("double").alias("neg"))
    w = (Window.partitionBy(*group_cols).orderBy(F.col("_bin").desc())
         .rowsBetween(Window.unboundedPreceding, -1))
    per_bin = per_bin.withColumn("_above", F.coalesce(F.sum("pos").over(w), F.lit(0.0)))
    area = per_bin.groupBy(*group_cols).agg(
        F.sum(F.col("neg") * (F.col("_above") + F.col("pos") / F.lit(2.0))).alias("_area"))
    totals = _totals(rows, group_cols, label)
    ok = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    return totals.join(area, group_cols, "left").select(
        *group_cols, "n_pos", "n_neg",
        F.when(ok, F.col("_area") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("auc"))


def _bin_stats(rows: DataFrame, group_cols: Sequence[str], score: str) -> DataFrame:
    s = rows.groupBy(*group_cols).agg(F.min(score).alias("_min"), F.max(score).alias("_max"))
    same = F.col("_min") == F.col("_max")
    lo = F.when(same, F.col("_min") - F.lit(0.5)).otherwise(F.col("_min"))
    hi = F.when(same, F.col("_max") + F.lit(0.5)).otherwise(F.col("_max"))
    return s.select(*group_cols, lo.alias("_lo"), hi.alias("_hi")).withColumn(
        "_w", (F.col("_hi") - F.col("_lo")) / F.lit(HIST_BINS))


def _bin_of(score: str, bins: int = HIST_BINS) -> F.Column:
    """Bin b covers [lo + b w, lo + (b + 1) w); the last bin also holds hi.

    The quotient is corrected against the stated edges, so floating-point
    rounding never moves a value across an edge.
    """
    s = F.col(score)
    b0 = F.floor((s - F.col("_lo")) / F.col("_w")).cast("int")
    b1 = (F.when(s < F.col("_lo") + b0 * F.col("_w"), b0 - 1)
          .when(s >= F.col("_lo") + (b0 + 1) * F.col("_w"), b0 + 1).otherwise(b0))
    return F.least(F.greatest(b1, F.lit(0)), F.lit(bins - 1))


def _all_bins(stats: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return stats.select(*group_cols, "_lo", "_w",
                        F.explode(F.sequence(F.lit(0), F.lit(HIST_BINS - 1))).alias("bin")).select(
        *group_cols, "bin",
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lower"),
        (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("upper"))


def histogram(rows: DataFrame, group_cols: Sequence[str] = ("run_id",), score: str = "pscore",
              count_cols: dict[str, F.Column] | None = None) -> DataFrame:
    """Counts in 20 equal-width bins over each group's own range; empty bins are 0.

    ``count_cols`` maps output names to boolean conditions; by default one
    column ``n`` counts every row.
    """
    group_cols = list(group_cols)
    count_cols = count_cols or {"n": F.lit(True)}
    rows = rows.where(F.col(score).isNotNull())
    stats = stored(_bin_stats(rows, group_cols, score))
    binned = rows.join(stats, group_cols, "inner").withColumn("bin", _bin_of(score))
    counts = binned.groupBy(*group_cols, "bin").agg(
        *[F.count_if(cond).cast("bigint").alias(name) for name, cond in count_cols.items()])
    grid = _all_bins(stats, group_cols)
    out = grid.join(counts, [*group_cols, "bin"], "left")
    zero = F.lit(0).cast("bigint")
    return out.select(*group_cols, F.col("bin").cast("int").alias("bin"), "lower", "upper",
                      *[F.coalesce(F.col(n), zero).alias(n) for n in count_cols])


def _density_partials(points: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict = {}
        idx = np.arange(points, dtype=np.float64)
        for pdf in batches:
            if pdf.empty:
                continue
            for gid, g in pdf.groupby("_gid", sort=False):
                lo = float(g["_lo"].iloc[0])
                step = float(g["_step"].iloc[0])
                h = float(g["_h"].iloc[0])
                xs = lo + idx * step
                s = g["_s"].to_numpy(dtype=np.float64)
                total = acc.get(gid)
                part = np.zeros(points)
                for start in range(0, len(s), 4096):
                    z = (xs[None, :] - s[start:start + 4096, None]) / h
                    part += np.exp(-0.5 * z * z).sum(axis=0)
                acc[gid] = part if total is None else total + part
        for gid, part in acc.items():
            yield pd.DataFrame({"_gid": np.repeat(gid, points),
                                "point_index": np.arange(points, dtype=np.int32),
                                "_sum": part})
    return run


def kernel_density(rows: DataFrame, group_cols: Sequence[str] = ("run_id",),
                   score: str = "pscore", points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density on a grid, bandwidth sd * n^(-1/5) (Scott).

    The grid runs from min - 3h to max + 3h.  Each task sums the kernel of its
    own rows at every grid point with NumPy (Arrow batches) and emits one
    partial row per grid point; a small aggregation adds the partials.  Groups
    with fewer than two rows or a constant score give no rows.
    """
    group_cols = list(group_cols)
    rows = rows.where(F.col(score).isNotNull())
    stats = rows.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.stddev_samp(score).alias("_sd"),
        F.min(score).alias("_min"), F.max(score).alias("_max"))
    stats = stats.where((F.col("_n") >= 2) & (F.col("_max") > F.col("_min")) & (F.col("_sd") > 0))
    h = F.col("_sd") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))
    stats = stats.withColumn("_h", h).withColumn("_lo", F.col("_min") - F.lit(3.0) * F.col("_h"))
    stats = stats.withColumn("_hi", F.col("_max") + F.lit(3.0) * F.col("_h"))
    stats = stats.withColumn("_step", (F.col("_hi") - F.col("_lo")) / F.lit(points - 1))
    stats = stats.withColumn("_gid", F.xxhash64(*group_cols))
    stats = stored(stats)
    feed = rows.join(stats, group_cols, "inner").select(
        "_gid", F.col(score).cast("double").alias("_s"), "_lo", "_step", "_h")
    schema = T.StructType([T.StructField("_gid", T.LongType()),
                           T.StructField("point_index", T.IntegerType()),
                           T.StructField("_sum", T.DoubleType())])
    partial = feed.mapInPandas(_density_partials(points), schema)
    sums = partial.groupBy("_gid", "point_index").agg(F.sum("_sum").alias("_sum"))
    out = sums.join(stats, "_gid", "inner")
    norm = F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi))
    return out.select(*group_cols, "point_index",
                      (F.col("_lo") + F.col("point_index") * F.col("_step")).alias("x"),
                      (F.col("_sum") / norm).alias("density"))


#: Percentiles of the quick distribution check.
QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_quantiles(rows: DataFrame, group_cols: Sequence[str] = ("run_id",),
                     score: str = "pscore", probs: Sequence[float] = QUANTILES,
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles (rank error about n/accuracy), one sketch pass."""
    group_cols = list(group_cols)
    q = rows.where(F.col(score).isNotNull()).groupBy(*group_cols).agg(
        F.percentile_approx(score, list(probs), accuracy).alias("_q"))
    ps = F.array(*[F.lit(float(p)) for p in probs])
    return q.select(*group_cols, F.explode(F.arrays_zip(ps.alias("p"), F.col("_q").alias("value")))
                    .alias("_z")).select(*group_cols, F.col("_z.p").alias("p"),
                                         F.col("_z.value").alias("value"))
