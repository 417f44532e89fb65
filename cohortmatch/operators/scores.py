"""Stored model scores: current runs, alignment, coverage and drift.

``model_runs`` is a register with one row per fit; ``score_runs`` holds one
row per run and subject and is the largest table.  A run is *current* when it
is the latest succeeded fit of its (model, study, yr).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortmatch.functions import columns as C
from cohortmatch.session import stored

CLOGLOG = "cloglog"
RIDGE = "logit_ridge"


def succeeded_runs(model_runs: DataFrame) -> DataFrame:
    return model_runs.where(F.col("status") == "succeeded")


def current_runs(model_runs: DataFrame) -> DataFrame:
    """Latest succeeded run of each (model, study, yr); the register is small."""
    w = Window.partitionBy("model", "study", "yr").orderBy(F.col("fitted_at").desc(),
                                                          F.col("run_id").desc())
    return (succeeded_runs(model_runs).withColumn("_r", F.row_number().over(w))
            .where(F.col("_r") == 1).drop("_r"))


def distinct_scores(score_runs: DataFrame) -> DataFrame:
    """One row per (run_id, enrolid); repeated writes are identical copies."""
    return score_runs.dropDuplicates(["run_id", "enrolid"])


def current_scores(score_runs: DataFrame, model_runs: DataFrame) -> DataFrame:
    """Scores of current runs, one per (run, subject), NaN read as null.

    The small register of runs is broadcast, so score rows are filtered before the
    de-duplicating shuffle.
    """
    runs = stored(current_runs(model_runs).select(
        "run_id", "model", "study", "yr", "fitted_at"))
    scored = score_runs.join(runs, "run_id", "inner")
    return (distinct_scores(scored)
            .select("model", "study", "yr", "run_id", "enrolid",
                    C.nan_to_null("pscore").alias("pscore"), "scored_at"))


def model_scores(current: DataFrame, model: str) -> DataFrame:
    return current.where(F.col("model") == model)


def align_scores(current: DataFrame) -> DataFrame:
    """Cloglog and ridge scores of each subject side by side (left join on the key)."""
    clog = model_scores(current, CLOGLOG).select(
        "study", "yr", "enrolid", F.col("pscore").alias("pred_cloglog"))
    ridge = model_scores(current, RIDGE).select(
        "study", "yr", "enrolid", F.col("pscore").alias("pred_ridge"))
    return clog.join(ridge, ["study", "yr", "enrolid"], "left")


#: Covariates of the original comparison join.
ALIGN_COVARIATES = ("agegrp", "cost_lvl", "comor", "prev_use", "medication_use", "conco_vax",
                    "race", "sex", "nb_inpat", "nb_outpt_er", "index_dt", "region")


def align_on_covariates(current: DataFrame, cohort: DataFrame) -> DataFrame:
    """The original comparison join on twelve covariates instead of the key.

    m subjects sharing covariates yield m x m rows, as the original did; a
    null covariate equals nothing.  The join shuffles on (study, yr) and the
    twelve covariates, so repeated covariate profiles are the only hot keys.
    """
    cov = cohort.select("study", "yr", "enrolid", *ALIGN_COVARIATES)
    clog = (model_scores(current, CLOGLOG).join(cov, ["study", "yr", "enrolid"], "inner")
            .select("study", "yr", F.col("enrolid").alias("cloglog_enrolid"),
                    F.col("pscore").alias("pred_cloglog"), *ALIGN_COVARIATES))
    ridge = (model_scores(current, RIDGE).join(cov, ["study", "yr", "enrolid"], "inner")
             .select("study", "yr", F.col("enrolid").alias("ridge_enrolid"),
                     F.col("pscore").alias("pred_ridge"), *ALIGN_COVARIATES))
    keys = ["study", "yr", *ALIGN_COVARIATES]
    cond = [clog[k] == ridge[k] for k in keys]
    joined = clog.join(ridge, cond, "left")
    return joined.select(clog["study"], clog["yr"], "cloglog_enrolid", "ridge_enrolid",
                         "pred_cloglog", "pred_ridge")


def trimmed_scores(current: DataFrame, model: str = CLOGLOG) -> DataFrame:
    return (model_scores(current, model).where(C.in_support("pscore"))
            .select("study", "yr", "run_id", "enrolid", "pscore"))


def seeded_sample(score_runs: DataFrame, fraction: float = 0.2, seed: int = C.SEED) -> DataFrame:
    """A reproducible sample of distinct score rows, by a hash of (run_id, enrolid)."""
    u = C.seeded_uniform("run_id", "enrolid", seed=seed)
    return (score_runs.where(u < F.lit(fraction)).dropDuplicates(["run_id", "enrolid"])
            .select("run_id", "enrolid", "pscore", "scored_at"))


def score_coverage(cohort: DataFrame, score_runs: DataFrame, model_runs: DataFrame) -> DataFrame:
    """Per current run: cohort rows with a usable, null or missing score, late rows, orphans."""
    runs = stored(current_runs(model_runs).select(
        "run_id", "model", "study", "yr", "fitted_at"))
    raw = distinct_scores(score_runs.join(runs.select("run_id"), "run_id", "inner")).select(
        "run_id", "enrolid", "pscore")
    members = cohort.select("study", "yr", "enrolid", "extracted_at").join(
        runs, ["study", "yr"], "inner")
    flagged = (members.join(raw.withColumn("_has_row", F.lit(True)), ["run_id", "enrolid"], "left")
               .withColumn("_has_row", F.coalesce(F.col("_has_row"), F.lit(False))))
    per_run = flagged.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_cohort"),
        F.count_if(F.col("_has_row") & C.usable_score("pscore")).cast("bigint").alias("n_scored"),
        F.count_if(F.col("_has_row") & ~C.usable_score("pscore")).cast("bigint").alias("n_null"),
        F.count_if(~F.col("_has_row")).cast("bigint").alias("n_missing"),
        F.count_if(F.col("extracted_at") > F.col("fitted_at")).cast("bigint").alias("n_late"))
    subjects = cohort.select("study", "yr", "enrolid")
    orphans = (raw.select("run_id", "enrolid").distinct().join(runs, "run_id", "inner")
               .join(subjects, ["study", "yr", "enrolid"], "left_anti")
               .groupBy("run_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_orphan")))
    out = runs.join(per_run, "run_id", "left").join(orphans, "run_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "run_id", "model", "study", "yr",
        *[F.coalesce(F.col(c), zero).alias(c) for c in
          ("n_cohort", "n_scored", "n_null", "n_missing", "n_late", "n_orphan")])


def unscored_rows(cohort: DataFrame, score_runs: DataFrame, model_runs: DataFrame,
                  model: str = CLOGLOG) -> DataFrame:
    """Current rows without a usable score in their study-year's current run."""
    runs = stored(current_runs(model_runs).where(F.col("model") == model)
                             .select("run_id", "study", "yr", "fitted_at"))
    raw = distinct_scores(score_runs.join(runs.select("run_id"), "run_id", "inner")).select(
        "run_id", "enrolid", "pscore", F.lit(True).alias("_has_row"))
    rows = cohort.select("study", "yr", "enrolid", "extracted_at").join(runs, ["study", "yr"], "left")
    rows = rows.join(raw, ["run_id", "enrolid"], "left")
    reason = (F.when(F.col("run_id").isNull(), F.lit("no_run"))
              .when(F.col("_has_row").isNull(), F.lit("not_scored"))
              .otherwise(F.lit("null_score")))
    late = F.when(F.col("run_id").isNull(), F.lit(None).cast("boolean")).otherwise(
        F.col("extracted_at") > F.col("fitted_at"))
    return (rows.where(F.col("_has_row").isNull() | ~C.usable_score("pscore"))
            .select("study", "yr", "enrolid", "extracted_at", reason.alias("reason"),
                    late.alias("late")))


def rerun_drift(score_runs: DataFrame, model_runs: DataFrame, model: str = CLOGLOG) -> DataFrame:
    """Score movement between the two latest succeeded runs of a study-year."""
    w = Window.partitionBy("study", "yr").orderBy(F.col("fitted_at").desc(), F.col("run_id").desc())
    ranked = (succeeded_runs(model_runs).where(F.col("model") == model)
              .withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 2))
    pairs = (ranked.groupBy("study", "yr")
             .agg(F.max(F.when(F.col("_r") == 1, F.col("run_id"))).alias("latest_run_id"),
                  F.max(F.when(F.col("_r") == 2, F.col("run_id"))).alias("previous_run_id"))
             .where(F.col("previous_run_id").isNotNull()))
    pairs = stored(pairs)
    role = stored(
        pairs.select("study", "yr", F.col("latest_run_id").alias("run_id"), F.lit(1).alias("_latest"))
        .unionByName(pairs.select("study", "yr", F.col("previous_run_id").alias("run_id"),
                                  F.lit(0).alias("_latest"))))
    scores = (distinct_scores(score_runs.join(role.select("run_id"), "run_id", "inner"))
              .join(role, "run_id", "inner")
              .where(C.usable_score("pscore")))
    per_subject = scores.groupBy("study", "yr", "enrolid").agg(
        F.max(F.when(F.col("_latest") == 1, F.col("pscore"))).alias("s_latest"),
        F.max(F.when(F.col("_latest") == 0, F.col("pscore"))).alias("s_prev"))
    both = F.col("s_latest").isNotNull() & F.col("s_prev").isNotNull()
    diff = F.abs(F.col("s_latest") - F.col("s_prev"))
    stats = per_subject.groupBy("study", "yr").agg(
        F.count_if(both).cast("bigint").alias("n_both"),
        F.max(F.when(both, diff)).alias("max_abs_diff"),
        F.avg(F.when(both, diff)).alias("mean_abs_diff"),
        F.count_if(F.col("s_latest").isNotNull() & F.col("s_prev").isNull()).cast("bigint")
        .alias("n_only_latest"),
        F.count_if(F.col("s_latest").isNull() & F.col("s_prev").isNotNull()).cast("bigint")
        .alias("n_only_previous"))
    out = pairs.join(stats, ["study", "yr"], "left")
    zero = F.lit(0).cast("bigint")
    return out.select("study", "yr", "latest_run_id", "previous_run_id",
                      F.coalesce("n_both", zero).alias("n_both"), "max_abs_diff", "mean_abs_diff",
                      F.coalesce("n_only_latest", zero).alias("n_only_latest"),
                      F.coalesce("n_only_previous", zero).alias("n_only_previous"))
