"""Cohort preparation: current state, validation, recoding and day routing.

The cohort extract is append-only: a subject's row can be delivered more than
once and restated later.  Everything downstream works on the *current* cohort,
the latest version of each (study, yr, enrolid).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortmatch.functions import columns as C

#: Key of a subject within a study-year.
SUBJECT_KEY = ("study", "yr", "enrolid")
#: Key of one delivered version of a subject.
VERSION_KEY = ("study", "yr", "enrolid", "extracted_at")
#: Columns of the cohort extract in stored order.
EXTRACT_COLUMNS = ("enrolid", "study", "yr", "vax", "index_dt", "agegrp", "age",
                   "medication_use", "sex", "race", "region", "cost_lvl", "comor",
                   "conco_vax", "prev_use", "nb_inpat", "nb_outpt_er", "extracted_at")
#: Covariates other than the exact-match keys.
OTHER_COVARIATES = ("sex", "race", "region", "cost_lvl", "comor", "conco_vax",
                    "prev_use", "nb_inpat", "nb_outpt_er")
#: Default exact-match keys.
EXACT_KEYS = ("agegrp", "medication_use")


def latest_version(df: DataFrame, key: Sequence[str] = SUBJECT_KEY,
                   order_col: str = "extracted_at") -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``order_col``.

    Rows equal in key and ``order_col`` are copies, so which copy survives does
    not matter.  One shuffle on the key; no key is hot because a key is one
    subject.  Spark plans a partial group limit before the exchange.
    """
    w = Window.partitionBy(*key).orderBy(F.col(order_col).desc())
    return (df.withColumn("_version_rank", F.row_number().over(w))
            .where(F.col("_version_rank") == 1).drop("_version_rank"))


def current_cohort(extract: DataFrame) -> DataFrame:
    """The current cohort: one row per (study, yr, enrolid), latest extraction."""
    return latest_version(extract, SUBJECT_KEY, "extracted_at")


def repeated_rows(extract: DataFrame) -> DataFrame:
    """Rows delivered more than once, with the number of copies.

    Rows are compared on every column with nulls equal (grouping semantics).
    """
    cols = extract.columns
    return (extract.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select("study", "yr", "enrolid", "extracted_at", "copies"))


def validation_reason(missing_date: str = "missing_index_dt") -> F.Column:
    """The first problem that keeps a row out of matching, else null."""
    arm = C.arm_value("vax")
    other_null = None
    for c in OTHER_COVARIATES:
        term = F.col(c).isNull()
        other_null = term if other_null is None else (other_null | term)
    return (F.when(F.col("index_dt").isNull(), F.lit(missing_date))
            .when(F.col("vax").isNull() | ~arm.isin(C.TREATED, C.CONTROL), F.lit("unknown_arm"))
            .when(F.col("agegrp").isNull() | F.col("medication_use").isNull(),
                  F.lit("missing_exact_key"))
            .when(other_null, F.lit("missing_covariate"))
            .otherwise(F.lit(None).cast("string")))



def validate_rows(extract: DataFrame) -> DataFrame:
    """Each distinct delivered row with the first matching problem found."""
    return (extract.dropDuplicates(list(VERSION_KEY))
            .select(*VERSION_KEY, validation_reason().alias("reason")))


def age_band_check(extract: DataFrame) -> DataFrame:
    """Recode ``age`` into bands and compare with the stored ``agegrp``."""
    banded = extract.dropDuplicates(list(VERSION_KEY)).withColumn("age_band", C.band("age"))
    agrees = F.when(F.col("agegrp").isNull(), F.lit(None).cast("boolean")).otherwise(
        F.col("age_band") == F.col("agegrp"))
    return banded.select(*VERSION_KEY, "age", "age_band", agrees.alias("agrees"))


def encode_treatment(cohort: DataFrame) -> DataFrame:
    return cohort.select("study", "yr", "enrolid", "vax", C.treated_flag("vax").alias("treated"))


def complete_rows(cohort: DataFrame) -> DataFrame:
    """Rows without a null in any column (empty text is a value)."""
    return cohort.dropna(how="any")


def train_test_split(cohort: DataFrame, train_fraction: float = 0.8,
                     seed: int = C.SEED) -> DataFrame:
    """Seeded split by subject id: the same subject gets the same split everywhere."""
    u = C.seeded_uniform("enrolid", seed=seed)
    return (cohort.select("study", "yr", "enrolid", u.alias("u"))
            .withColumn("split", F.when(F.col("u") < F.lit(train_fraction), F.lit("train"))
                        .otherwise(F.lit("test"))))


def arm_counts_per_day(cohort: DataFrame) -> DataFrame:
    """Treated, control and other rows per (study, yr, index_day).

    Partial aggregation runs before the shuffle, so a hot day costs one row
    per map task.
    """
    arm = C.arm_value("vax")
    return (cohort.groupBy("study", "yr", C.index_day("index_dt").alias("index_day"))
            .agg(F.count_if(F.coalesce(arm == C.TREATED, F.lit(False))).cast("bigint").alias("n_treated"),
                 F.count_if(F.coalesce(arm == C.CONTROL, F.lit(False))).cast("bigint").alias("n_control"),
                 F.count_if(~F.coalesce(arm.isin(C.TREATED, C.CONTROL), F.lit(False)))
                 .cast("bigint").alias("n_other")))


def singleton_dates(day_counts: DataFrame) -> DataFrame:
    return (day_counts.where((F.col("n_treated") == 1) & F.col("index_day").isNotNull())
            .select("study", "yr", "index_day", F.lit(1).cast("bigint").alias("bad_ind")))


def match_dates(day_counts: DataFrame) -> DataFrame:
    """Days with two or more treated rows, numbered per study-year by date.

    The window runs over the small table of days, not over subjects.
    """
    days = day_counts.where((F.col("n_treated") >= 2) & F.col("index_day").isNotNull())
    w = Window.partitionBy("study", "yr").orderBy("index_day")
    wall = Window.partitionBy("study", "yr")
    return days.select(
        "study", "yr", "index_day", C.day_text("index_day").alias("day_text"),
        F.row_number().over(w).alias("iteration"),
        F.count(F.lit(1)).over(wall).cast("bigint").alias("n_dates"))


def index_date_labels(extract: DataFrame) -> DataFrame:
    days = extract.select("index_dt").where(F.col("index_dt").isNotNull()).distinct()
    return days.select("index_dt", C.index_day("index_dt").alias("index_day"),
                       C.day_text(C.index_day("index_dt")).alias("day_text"))


def stratum_sizes(cohort: DataFrame, exact_keys: Sequence[str] = EXACT_KEYS) -> DataFrame:
    arm = C.arm_value("vax")
    rows = cohort.where(arm.isin(C.TREATED, C.CONTROL) & F.col("index_dt").isNotNull())
    for k in exact_keys:
        rows = rows.where(F.col(k).isNotNull())
    return (rows.groupBy("study", "yr", C.index_day("index_dt").alias("index_day"), *exact_keys)
            .agg(F.count_if(arm == C.TREATED).cast("bigint").alias("n_treated"),
                 F.count_if(arm == C.CONTROL).cast("bigint").alias("n_control")))
