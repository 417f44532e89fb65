"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Study arm values.
TREATED = "Vaccinated"
CONTROL = "Unvaccinated"

#: Support kept for matching: 1e-9 <= pscore < 1.
TRIM_LOW = 1e-9
TRIM_HIGH = 1.0

#: Set id and iteration given to every row of a singleton day.
SINGLETON_MATCHED_ID = 9999999999
#: Weight of a singleton day's controls.
SINGLETON_CONTROL_WEIGHT = 0.33

#: Age bands: upper bounds (exclusive) and labels; ages at or above the last
#: bound, and missing ages, fall into the last label.
AGE_EDGES = (20, 40, 60)
AGE_LABELS = ("Under 20", "20-39", "40-59", "60+")

#: Seed of the study's hash-based random numbers.
SEED = 42


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def arm_value(vax: str | Column = "vax") -> Column:
    """The arm text with trailing blanks removed (case is kept)."""
    return F.rtrim(col(vax))


def is_treated(vax: str | Column = "vax", treated_value: str | Column = TREATED) -> Column:
    tv = F.lit(treated_value) if isinstance(treated_value, str) else treated_value
    return F.coalesce(arm_value(vax) == tv, F.lit(False))


def is_control(vax: str | Column = "vax", control_value: str = CONTROL) -> Column:
    return F.coalesce(arm_value(vax) == F.lit(control_value), F.lit(False))


def treated_flag(vax: str | Column = "vax") -> Column:
    """1 for the treated arm, 0 for controls, null for anything else."""
    a = arm_value(vax)
    return (F.when(a == TREATED, F.lit(1)).when(a == CONTROL, F.lit(0))
            .otherwise(F.lit(None).cast("int")))


def nan_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def usable_score(c: str | Column = "pscore") -> Column:
    c = col(c)
    return c.isNotNull() & ~F.isnan(c)


def in_support(c: str | Column = "pscore", low: float = TRIM_LOW,
               high: float = TRIM_HIGH) -> Column:
    """``low <= c < high``; ``between`` would wrongly keep ``high``."""
    c = col(c)
    return F.coalesce(usable_score(c) & (c >= F.lit(low)) & (c < F.lit(high)), F.lit(False))


def index_day(c: str | Column = "index_dt") -> Column:
    """Calendar day of a timestamp without time zone (no zone shift)."""
    return F.to_date(col(c))


def day_text(c: str | Column) -> Column:
    """A date as ``01MAR2021``: two-digit day, upper-case English month, year."""
    return F.upper(F.date_format(col(c), "ddMMMyyyy"))


def parse_day_text(c: str | Column) -> Column:
    """Inverse of :func:`day_text`."""
    s = col(c)
    return F.to_date(F.concat(F.substring(s, 1, 2), F.initcap(F.substring(s, 3, 3)),
                              F.substring(s, 6, 4)), "ddMMMyyyy")


def days_since_epoch(c: str | Column = "index_dt") -> Column:
    """Days since 1970-01-01 as a double, fractional for times of day."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, col(c))
    return micros.cast("double") / F.lit(86_400_000_000.0)


def year_start(yr: str | Column = "yr") -> Column:
    """Days from 1970-01-01 to the first of January of a year."""
    return F.unix_date(F.make_date(col(yr), F.lit(1), F.lit(1)))


def band(c: str | Column, edges: Sequence[float] = AGE_EDGES,
         labels: Sequence[str] = AGE_LABELS) -> Column:
    """Label a number by exclusive upper bounds; null falls to the last label."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    c = col(c)
    expr = None
    for edge, label in zip(edges, labels):
        expr = (F.when(c < F.lit(edge), F.lit(label)) if expr is None
                else expr.when(c < F.lit(edge), F.lit(label)))
    return expr.otherwise(F.lit(labels[-1]))


def seeded_uniform(*parts: str | Column, seed: int = SEED) -> Column:
    """A reproducible number in [0, 1) from the md5 of ``'<seed>:' + parts``.

    The first 8 hex digits of the digest are read as an unsigned integer and
    divided by 2**32.  Parts are joined with ``':'``.  The value depends only
    on the row's own fields, never on partitioning.
    """
    pieces: list[Column] = [F.lit(f"{seed}:")]
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(":"))
        pieces.append(col(p).cast("string"))
    digest = F.md5(F.concat(*pieces))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def seeded_order_key(*parts: str | Column, seed: int = SEED) -> Column:
    """Lower-case hex md5 of ``'<seed>:' + parts``; sorts rows in a seeded random order."""
    pieces: list[Column] = [F.lit(f"{seed}:")]
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(":"))
        pieces.append(col(p).cast("string"))
    return F.md5(F.concat(*pieces))


def class_probability(vector_col: str | Column, class_index: int) -> Column:
    """One class's probability from an ML probability vector (0-based index)."""
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(col(vector_col))[class_index]
