"""Ordered prefix sums and global ranks without a single-partition window.

An unpartitioned ``rank().over(Window.orderBy(x))`` moves every row into one
task.  Here the rows are first reduced to one row per distinct value, then cut
into value buckets at approximate quantiles of the group.  Equal values always
land in the same bucket, so the cut points only affect balance, never the
answer.  Running sums are taken inside each (group, bucket), and each bucket
adds the total of the buckets before it, taken from a small table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortmatch.session import stored

#: Buckets per group; each bucket holds about 1/BUCKETS of a group's values.
BUCKETS = 512
#: Accuracy of the quantile sketch used for the cut points.
CUT_ACCURACY = 10_000


def count_below(cuts: str, value: F.Column, max_len: int) -> F.Column:
    """Number of entries of the sorted array ``cuts`` strictly below ``value``.

    A binary search unrolled into ceil(log2(max_len + 1)) steps of one
    higher-order ``aggregate``, instead of comparing against every cut.
    """
    steps = max(1, int(max_len).bit_length() + 1)
    start = F.struct(F.lit(0).alias("lo"), F.size(cuts).alias("hi"))

    def step(acc, _):
        lo, hi = acc["lo"], acc["hi"]
        mid = F.floor((lo + hi) / 2).cast("int")
        below = F.element_at(F.col(cuts), mid + 1) < value
        more = lo < hi
        return F.struct(F.when(more & below, mid + 1).otherwise(lo).alias("lo"),
                        F.when(more & ~below, mid).otherwise(hi).alias("hi"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step, lambda acc: acc["lo"])


def prefix_sums(distinct_values: DataFrame, group_cols: Sequence[str], value_col: str,
                sum_cols: Sequence[str], descending: bool = False,
                buckets: int = BUCKETS) -> DataFrame:
    """Exclusive running sums over a per-group ordering of distinct values.

    ``distinct_values`` must hold one row per (group, value).  For every row
    the result adds ``before_<c>`` = the sum of ``c`` over rows of the same
    group whose value comes strictly earlier in the order (ascending unless
    ``descending``).
    """
    group_cols = list(group_cols)
    key = F.col(value_col) * F.lit(-1.0) if descending else F.col(value_col)
    rows = stored(distinct_values.withColumn("_ord", key.cast("double")), "values")
    fractions = [i / buckets for i in range(1, buckets)]
    cuts = rows.groupBy(*group_cols).agg(
        F.percentile_approx("_ord", fractions, CUT_ACCURACY).alias("_cuts"))
    rows = rows.join(stored(cuts), group_cols, "inner")
    rows = rows.withColumn("_bucket", count_below("_cuts", F.col("_ord"), buckets))
    rows = rows.drop("_cuts")

    totals = rows.groupBy(*group_cols, "_bucket").agg(
        *[F.sum(c).alias(f"_tot_{c}") for c in sum_cols])
    wb = (Window.partitionBy(*group_cols).orderBy("_bucket")
          .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        *group_cols, "_bucket",
        *[F.coalesce(F.sum(f"_tot_{c}").over(wb), F.lit(0)).alias(f"_off_{c}") for c in sum_cols])

    wr = (Window.partitionBy(*group_cols, "_bucket").orderBy("_ord")
          .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.select(
        "*", *[F.coalesce(F.sum(c).over(wr), F.lit(0)).alias(f"_run_{c}") for c in sum_cols])
    rows = rows.join(stored(offsets), [*group_cols, "_bucket"], "inner")
    out = rows.select(
        *distinct_values.columns,
        *[(F.col(f"_run_{c}") + F.col(f"_off_{c}")).alias(f"before_{c}") for c in sum_cols])
    return out


def value_ranks(df: DataFrame, group_cols: Sequence[str], value_col: str, rank_col: str = "rank") -> DataFrame:
    """(group, value, rank) for every distinct value: 1 + rows of the group with a smaller one."""
    counts = (df.where(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col)
              .agg(F.count(F.lit(1)).alias("_n")))
    ranked = prefix_sums(counts, group_cols, value_col, ["_n"])
    return ranked.select(*group_cols, value_col, (F.col("before__n") + F.lit(1)).cast("bigint").alias(rank_col))


def min_rank(df: DataFrame, group_cols: Sequence[str], value_col: str,
             rank_col: str = "rank") -> DataFrame:
    """``rank()`` semantics per group: 1 + rows with a smaller value; ties share.

    Rows with a null value are left out.  ``df`` is read twice, so pass a stored
    table or a cheap scan.  A heavily tied value is a skewed join key that adaptive
    execution splits.
    """
    return df.join(value_ranks(df, group_cols, value_col, rank_col), [*group_cols, value_col])
