"""Inputs shared by the jobs: the current cohort, current scores and labelled scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmatch.functions import columns as C
from cohortmatch.operators import cohort as cohort_ops
from cohortmatch.operators import scores as score_ops
from cohortmatch.sources import tables


def current_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_ops.current_cohort(tables.cohort_extract(spark, data_dir))


def current_scores(spark: SparkSession, data_dir: str, model: str | None = None,
                   years: DataFrame | None = None) -> DataFrame:
    """Current scores, of one ``model`` or the (study, yr) of ``years`` only where given.

    Scores of other runs are then left out before the shuffle that removes copies.
    """
    runs = tables.model_runs(spark, data_dir)
    if model:
        runs = runs.where(F.col("model") == model)
    if years is not None:
        runs = runs.join(years, ["study", "yr"], "left_semi")
    return score_ops.current_scores(tables.score_runs(spark, data_dir), runs)


def aligned_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_ops.align_scores(current_scores(spark, data_dir))


def labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null current scores of subjects in an arm: run_id, pscore, label (1 treated)."""
    cohort = current_cohort(spark, data_dir).select(
        "study", "yr", "enrolid", C.treated_flag("vax").alias("label"))
    scored = current_scores(spark, data_dir).where(F.col("pscore").isNotNull())
    return (scored.join(cohort, ["study", "yr", "enrolid"], "inner")
            .where(F.col("label").isNotNull())
            .select("run_id", "model", "study", "yr", "enrolid", "pscore", "label"))


def current_run_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_ops.current_runs(tables.model_runs(spark, data_dir)).select(
        "run_id", "model", "study", "yr")


# Reference SQL (DuckDB) for the shared inputs, used by the SQL statements of the
# jobs that state their results independently of the Spark code.

#: The current cohort: latest extraction per (study, yr, enrolid).
CURRENT_COHORT_SQL = """
current_cohort AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY study, yr, enrolid
                                 ORDER BY extracted_at DESC) AS _rn
    FROM cohort_extract) WHERE _rn = 1)"""

#: Current runs and their de-duplicated scores, NaN read as null.
CURRENT_SCORES_SQL = """
current_runs AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY model, study, yr
                                 ORDER BY fitted_at DESC, run_id DESC) AS _rn
    FROM model_runs WHERE status = 'succeeded') WHERE _rn = 1),
current_scores AS (
  SELECT DISTINCT r.model, r.study, r.yr, s.run_id, s.enrolid,
         CASE WHEN isnan(s.pscore) THEN NULL ELSE s.pscore END AS pscore, s.scored_at
  FROM (SELECT DISTINCT * FROM score_runs) s JOIN current_runs r USING (run_id))"""

#: Cloglog and ridge scores side by side per subject.
ALIGNED_SCORES_SQL = """
aligned AS (
  SELECT c.study, c.yr, c.enrolid, c.pscore AS pred_cloglog, r.pscore AS pred_ridge
  FROM current_scores c LEFT JOIN current_scores r
    ON r.model = 'logit_ridge' AND r.study = c.study AND r.yr = c.yr AND r.enrolid = c.enrolid
  WHERE c.model = 'cloglog')"""

#: Non-null current scores of subjects in an arm, label 1 for treated.
LABELLED_SCORES_SQL = """
labelled AS (
  SELECT s.run_id, s.model, s.study, s.yr, s.enrolid, s.pscore,
         CASE WHEN rtrim(c.vax) = 'Vaccinated' THEN 1 ELSE 0 END AS label
  FROM current_scores s JOIN current_cohort c USING (study, yr, enrolid)
  WHERE s.pscore IS NOT NULL AND rtrim(c.vax) IN ('Vaccinated', 'Unvaccinated'))"""


def with_sql(*parts: str) -> str:
    """Join CTE fragments into one WITH clause."""
    return "WITH " + ",".join(p.strip() for p in parts) + "\n"
