"""Jobs over stored scores: current runs, alignment, evaluation and comparison.

Each function takes a session and the folder holding the study tables and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortmatch.operators import evaluate as ev
from cohortmatch.operators import kendall as kd
from cohortmatch.operators import ranks
from cohortmatch.operators import scores as score_ops
from cohortmatch.plans import common
from cohortmatch.session import stored
from cohortmatch.sources import tables

STUDY_YEAR = ["study", "yr"]


def score_runs_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the latest succeeded run per model and study-year, one per subject."""
    return common.current_scores(spark, data_dir)


def live_study_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest matching request of each study-year."""
    plans = tables.study_plan(spark, data_dir)
    w = Window.partitionBy("study", "yr").orderBy(F.col("requested_at").desc(),
                                                  F.col("plan_id").desc())
    return (plans.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select("plan_id", "study", "yr", "treated_value", "exact_keys", "k", "caliper",
                    "max_dates", "requested_at"))


def score_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cloglog and ridge scores side by side, keyed by subject."""
    return common.aligned_scores(spark, data_dir)


def score_alignment_covariate_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original twelve-covariate comparison join (m x m rows per shared profile)."""
    return score_ops.align_on_covariates(common.current_scores(spark, data_dir),
                                         common.current_cohort(spark, data_dir))


def score_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cloglog scores inside the matching support [1e-9, 1)."""
    return score_ops.trimmed_scores(common.current_scores(spark, data_dir))


def seeded_row_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible 20% sample of distinct score rows."""
    return score_ops.seeded_sample(tables.score_runs(spark, data_dir))


def score_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_ops.score_coverage(common.current_cohort(spark, data_dir),
                                    tables.score_runs(spark, data_dir),
                                    tables.model_runs(spark, data_dir))


def unscored_current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_ops.unscored_rows(common.current_cohort(spark, data_dir),
                                   tables.score_runs(spark, data_dir),
                                   tables.model_runs(spark, data_dir))


def rerun_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_ops.rerun_drift(tables.score_runs(spark, data_dir),
                                 tables.model_runs(spark, data_dir))


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled scores, stored for the several aggregations that read them."""
    return stored(common.labelled_scores(spark, data_dir), "labelled-scores")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_curve(_labelled(spark, data_dir))


def _per_run(spark: SparkSession, data_dir: str, stats: DataFrame, cols: list[str]) -> DataFrame:
    runs = common.current_run_ids(spark, data_dir).select("run_id")
    out = runs.join(stats, "run_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("run_id", *[F.coalesce(c, zero).alias(c) if c.startswith("n_")
                                  else F.col(c) for c in cols])


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = ev.roc_auc(_labelled(spark, data_dir))
    return _per_run(spark, data_dir, stats, ["n_pos", "n_neg", "auc"])


def roc_auc_hard_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = ev.roc_auc_hard(common.labelled_scores(spark, data_dir))
    return _per_run(spark, data_dir, stats, ["n_pos", "n_neg", "auc_hard"])


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = ev.approx_roc_auc(common.labelled_scores(spark, data_dir))
    return _per_run(spark, data_dir, stats, ["n_pos", "n_neg", "auc"])


def score_global_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = stored(common.current_scores(spark, data_dir).select("run_id", "enrolid", "pscore"), "scores")
    return ranks.min_rank(scored, ["run_id"], "pscore", "score_rank").select(
        "run_id", "enrolid", "pscore", "score_rank")


def highest_scored_subjects(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ten highest scores of each current run (a top-k report)."""
    scored = common.current_scores(spark, data_dir).where(F.col("pscore").isNotNull())
    w = Window.partitionBy("run_id").orderBy(F.col("pscore").desc(), F.col("enrolid").asc())
    return (scored.withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= top)
            .select("run_id", "position", "enrolid", "pscore"))


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = common.current_scores(spark, data_dir).select("run_id", "pscore")
    return ev.kernel_density(scored)


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = common.current_scores(spark, data_dir).select("run_id", "pscore")
    return ev.histogram(scored)


def score_overlap_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = common.labelled_scores(spark, data_dir)
    return ev.histogram(rows, count_cols={"n_treated": F.col("label") == 1,
                                          "n_control": F.col("label") == 0})


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = common.current_scores(spark, data_dir).select("run_id", "pscore")
    return ev.approx_quantiles(scored)


def kendall_tau(spark: SparkSession, data_dir: str) -> DataFrame:
    aligned = common.aligned_scores(spark, data_dir)
    return kd.kendall_tau(aligned, STUDY_YEAR, "pred_cloglog", "pred_ridge")


def approx_kendall_tau(spark: SparkSession, data_dir: str) -> DataFrame:
    aligned = common.aligned_scores(spark, data_dir)
    return kd.approx_kendall_tau(aligned, STUDY_YEAR, "pred_cloglog", "pred_ridge")


def rank_disagreement(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Per study-year, the subjects whose two model ranks differ most."""
    return largest_rank_gaps(stored(common.aligned_scores(spark, data_dir), "aligned-scores"), top)


def largest_rank_gaps(aligned: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` rank differences of each study-year; ``aligned`` is read often, so pass a stored table."""
    both = aligned.where(F.col("pred_cloglog").isNotNull() & F.col("pred_ridge").isNotNull())
    own = ranks.value_ranks(both, STUDY_YEAR, "pred_cloglog", "rank_cloglog")
    other = ranks.value_ranks(both, STUDY_YEAR, "pred_ridge", "rank_ridge")
    r2 = both.join(own, [*STUDY_YEAR, "pred_cloglog"]).join(other, [*STUDY_YEAR, "pred_ridge"])
    diff = F.abs(F.col("rank_cloglog") - F.col("rank_ridge")).cast("bigint")
    w = Window.partitionBy(*STUDY_YEAR).orderBy(F.col("rank_diff").desc(), F.col("enrolid"))
    return (r2.withColumn("rank_diff", diff)
            .withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= top)
            .select("study", "yr", "enrolid", "pred_cloglog", "pred_ridge", "rank_cloglog",
                    "rank_ridge", "rank_diff"))


def run_comparison_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per study-year with a current cloglog run: tau, both AUCs, mean gap."""
    runs = common.current_run_ids(spark, data_dir)
    clog_years = runs.where(F.col("model") == score_ops.CLOGLOG).select(*STUDY_YEAR)
    aligned = common.aligned_scores(spark, data_dir)
    tau = kd.kendall_tau(aligned, STUDY_YEAR, "pred_cloglog", "pred_ridge").select(
        *STUDY_YEAR, F.col("n").alias("n_aligned"), "tau_b")
    gap = (aligned.where(F.col("pred_cloglog").isNotNull() & F.col("pred_ridge").isNotNull())
           .groupBy(*STUDY_YEAR)
           .agg(F.avg(F.abs(F.col("pred_cloglog") - F.col("pred_ridge"))).alias("mean_abs_diff")))
    auc = ev.roc_auc(common.labelled_scores(spark, data_dir)).join(runs, "run_id", "inner")
    auc = auc.groupBy(*STUDY_YEAR).agg(
        F.max(F.when(F.col("model") == score_ops.CLOGLOG, F.col("auc"))).alias("auc_cloglog"),
        F.max(F.when(F.col("model") == score_ops.RIDGE, F.col("auc"))).alias("auc_ridge"))
    out = (clog_years.join(tau, STUDY_YEAR, "left").join(auc, STUDY_YEAR, "left")
           .join(gap, STUDY_YEAR, "left"))
    return out.select(*STUDY_YEAR, F.coalesce("n_aligned", F.lit(0).cast("bigint"))
                      .alias("n_aligned"), "tau_b", "auc_cloglog", "auc_ridge", "mean_abs_diff")


def model_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank agreement, largest rank gaps, densities and histograms in one long table.

    ``section`` names the part; ``key`` and ``value`` hold its figures, so the
    four parts stack into a single table a reviewer can filter.  All parts read the
    same stored scores.
    """
    scores = stored(common.current_scores(spark, data_dir)
                    .where(F.col("model").isin(score_ops.CLOGLOG, score_ops.RIDGE))
                    .select("study", "yr", "model", "run_id", "enrolid", "pscore"), "scores")
    aligned = stored(score_ops.align_scores(scores), "aligned-scores")
    tau = kd.kendall_tau(aligned, STUDY_YEAR, "pred_cloglog", "pred_ridge")
    tau_rows = tau.select(*STUDY_YEAR, F.lit("kendall_tau").alias("section"),
                          F.lit(None).cast("string").alias("model"),
                          F.lit(None).cast("bigint").alias("item"),
                          F.to_json(F.struct("n", "concordant", "discordant", "tau_b", "p_value"))
                          .alias("detail"))
    gaps = largest_rank_gaps(aligned).select(
        *STUDY_YEAR, F.lit("rank_disagreement").alias("section"),
        F.lit(None).cast("string").alias("model"), F.col("enrolid").alias("item"),
        F.to_json(F.struct("pred_cloglog", "pred_ridge", "rank_cloglog", "rank_ridge",
                           "rank_diff")).alias("detail"))
    long = scores.drop("enrolid")
    dens = ev.kernel_density(long, ["study", "yr", "model"]).select(
        *STUDY_YEAR, F.lit("density").alias("section"), "model",
        F.col("point_index").cast("bigint").alias("item"),
        F.to_json(F.struct("x", "density")).alias("detail"))
    hist = ev.histogram(long, ["study", "yr", "model"]).select(
        *STUDY_YEAR, F.lit("histogram").alias("section"), "model",
        F.col("bin").cast("bigint").alias("item"),
        F.to_json(F.struct("lower", "upper", "n")).alias("detail"))
    return tau_rows.unionByName(gaps).unionByName(dens).unionByName(hist)


# Reference SQL (DuckDB) stating what some of these jobs return.

_CS = common.with_sql(common.CURRENT_SCORES_SQL)
_CSA = common.with_sql(common.CURRENT_SCORES_SQL, common.ALIGNED_SCORES_SQL)
_CSL = common.with_sql(common.CURRENT_COHORT_SQL, common.CURRENT_SCORES_SQL,
                       common.LABELLED_SCORES_SQL)

CURRENT_SCORES_SQL = _CS + "SELECT * FROM current_scores"

LIVE_PLANS_SQL = """
SELECT plan_id, study, yr, treated_value, exact_keys, k, caliper, max_dates, requested_at
FROM (SELECT *, row_number() OVER (PARTITION BY study, yr
                                   ORDER BY requested_at DESC, plan_id DESC) AS _rn
      FROM study_plan) WHERE _rn = 1"""

ALIGNED_SCORES_SQL = _CSA + "SELECT * FROM aligned"

SUPPORT_TRIM_SQL = _CS + """
SELECT study, yr, run_id, enrolid, pscore FROM current_scores
WHERE model = 'cloglog' AND pscore >= 1e-9 AND pscore < 1"""

SEEDED_SAMPLE_SQL = """
SELECT DISTINCT run_id, enrolid, pscore, scored_at FROM score_runs
WHERE CAST(('0x' || substr(md5('42:' || CAST(run_id AS VARCHAR) || ':'
                                || CAST(enrolid AS VARCHAR)), 1, 8)) AS BIGINT)
      / 4294967296.0 < 0.2"""

EXACT_AUC_SQL = _CSL + """
, per_score AS (
  SELECT run_id, pscore, sum(label) AS pos, sum(1 - label) AS neg FROM labelled GROUP BY ALL),
ranked AS (
  SELECT *, coalesce(sum(pos) OVER (PARTITION BY run_id ORDER BY pscore DESC
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pos_above
  FROM per_score),
area AS (SELECT run_id, sum(neg * (pos_above + pos / 2.0)) AS a,
                sum(pos) AS n_pos, sum(neg) AS n_neg FROM ranked GROUP BY ALL)
SELECT r.run_id, coalesce(CAST(n_pos AS BIGINT), 0) AS n_pos,
       coalesce(CAST(n_neg AS BIGINT), 0) AS n_neg,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN a / (n_pos * n_neg) END AS auc
FROM current_runs r LEFT JOIN area USING (run_id)"""

HARD_PREDICTION_AUC_SQL = _CSL + """
, t AS (SELECT run_id, sum(label) AS n_pos, sum(1 - label) AS n_neg,
               count(*) FILTER (WHERE pscore > 0.5 AND label = 1) AS tp,
               count(*) FILTER (WHERE pscore <= 0.5 AND label = 0) AS tn
        FROM labelled GROUP BY ALL)
SELECT r.run_id, coalesce(CAST(n_pos AS BIGINT), 0) AS n_pos,
       coalesce(CAST(n_neg AS BIGINT), 0) AS n_neg,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN (tp / n_pos + tn / n_neg) / 2 END AS auc_hard
FROM current_runs r LEFT JOIN t USING (run_id)"""

ROC_POINTS_SQL = _CSL + """
, per_score AS (
  SELECT run_id, pscore, sum(label) AS pos, sum(1 - label) AS neg FROM labelled GROUP BY ALL),
tot AS (SELECT run_id, sum(pos) AS p, sum(neg) AS n FROM per_score GROUP BY ALL
        HAVING sum(pos) > 0 AND sum(neg) > 0)
SELECT run_id, 0 AS point_index, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr
FROM tot
UNION ALL
SELECT s.run_id, CAST(row_number() OVER w AS INTEGER) AS point_index, s.pscore AS threshold,
       sum(s.neg) OVER w / t.n AS fpr, sum(s.pos) OVER w / t.p AS tpr
FROM per_score s JOIN tot t USING (run_id)
WINDOW w AS (PARTITION BY s.run_id ORDER BY s.pscore DESC
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

SCORE_RANK_SQL = _CS + """
SELECT run_id, enrolid, pscore, rank() OVER (PARTITION BY run_id ORDER BY pscore) AS score_rank
FROM current_scores WHERE pscore IS NOT NULL"""

TOP_SCORES_SQL = _CS + """
SELECT run_id, position, enrolid, pscore FROM (
  SELECT run_id, enrolid, pscore,
         row_number() OVER (PARTITION BY run_id ORDER BY pscore DESC, enrolid) AS position
  FROM current_scores WHERE pscore IS NOT NULL) WHERE position <= 10"""

RANK_GAPS_SQL = _CSA + """
SELECT study, yr, enrolid, pred_cloglog, pred_ridge, rank_cloglog, rank_ridge, rank_diff FROM (
  SELECT *, row_number() OVER (PARTITION BY study, yr ORDER BY rank_diff DESC, enrolid) AS _p
  FROM (SELECT *, abs(rank_cloglog - rank_ridge) AS rank_diff FROM (
    SELECT *, rank() OVER (PARTITION BY study, yr ORDER BY pred_cloglog) AS rank_cloglog,
              rank() OVER (PARTITION BY study, yr ORDER BY pred_ridge) AS rank_ridge
    FROM aligned WHERE pred_cloglog IS NOT NULL AND pred_ridge IS NOT NULL)))
WHERE _p <= 10"""

SCORE_BINS_SQL = _CS + """
, s AS (SELECT run_id, pscore FROM current_scores WHERE pscore IS NOT NULL),
st AS (SELECT run_id,
              CASE WHEN min(pscore) = max(pscore) THEN min(pscore) - 0.5 ELSE min(pscore) END AS lo,
              CASE WHEN min(pscore) = max(pscore) THEN max(pscore) + 0.5 ELSE max(pscore) END AS hi
       FROM s GROUP BY ALL),
b AS (SELECT st.run_id, g.bin, st.lo + g.bin * ((st.hi - st.lo) / 20) AS lower,
             st.lo + (g.bin + 1) * ((st.hi - st.lo) / 20) AS upper
      FROM st, (SELECT CAST(range AS INTEGER) AS bin FROM range(20)) g)
SELECT b.run_id, b.bin, b.lower, b.upper, count(s.pscore) AS n
FROM b LEFT JOIN s ON s.run_id = b.run_id
  AND s.pscore >= b.lower AND (s.pscore < b.upper OR b.bin = 19)
GROUP BY ALL"""

COVERAGE_SQL = common.with_sql(common.CURRENT_COHORT_SQL, common.CURRENT_SCORES_SQL) + """
, raw AS (SELECT DISTINCT run_id, enrolid, pscore FROM score_runs
          WHERE run_id IN (SELECT run_id FROM current_runs)),
m AS (SELECT r.run_id, c.enrolid, c.extracted_at, r.fitted_at, s.run_id IS NOT NULL AS has_row,
             s.pscore FROM current_runs r JOIN current_cohort c USING (study, yr)
      LEFT JOIN raw s ON s.run_id = r.run_id AND s.enrolid = c.enrolid)
SELECT r.run_id, r.model, r.study, r.yr,
  (SELECT count(*) FROM m WHERE m.run_id = r.run_id) AS n_cohort,
  (SELECT count(*) FROM m WHERE m.run_id = r.run_id AND has_row AND pscore IS NOT NULL
                                AND NOT isnan(pscore)) AS n_scored,
  (SELECT count(*) FROM m WHERE m.run_id = r.run_id AND has_row
                                AND (pscore IS NULL OR isnan(pscore))) AS n_null,
  (SELECT count(*) FROM m WHERE m.run_id = r.run_id AND NOT has_row) AS n_missing,
  (SELECT count(*) FROM m WHERE m.run_id = r.run_id AND extracted_at > fitted_at) AS n_late,
  (SELECT count(DISTINCT enrolid) FROM raw WHERE raw.run_id = r.run_id AND enrolid NOT IN (
     SELECT enrolid FROM current_cohort c WHERE c.study = r.study AND c.yr = r.yr)) AS n_orphan
FROM current_runs r"""

UNSCORED_ROWS_SQL = common.with_sql(common.CURRENT_COHORT_SQL, common.CURRENT_SCORES_SQL) + """
, run AS (SELECT * FROM current_runs WHERE model = 'cloglog'),
raw AS (SELECT DISTINCT run_id, enrolid, pscore FROM score_runs
        WHERE run_id IN (SELECT run_id FROM run))
SELECT c.study, c.yr, c.enrolid, c.extracted_at,
  CASE WHEN r.run_id IS NULL THEN 'no_run' WHEN s.run_id IS NULL THEN 'not_scored'
       ELSE 'null_score' END AS reason,
  CASE WHEN r.run_id IS NULL THEN NULL ELSE c.extracted_at > r.fitted_at END AS late
FROM current_cohort c LEFT JOIN run r USING (study, yr)
LEFT JOIN raw s ON s.run_id = r.run_id AND s.enrolid = c.enrolid
WHERE s.run_id IS NULL OR s.pscore IS NULL OR isnan(s.pscore)"""

RERUN_DRIFT_SQL = """
WITH runs AS (
  SELECT *, row_number() OVER (PARTITION BY study, yr ORDER BY fitted_at DESC, run_id DESC) AS r
  FROM model_runs WHERE status = 'succeeded' AND model = 'cloglog'),
pairs AS (SELECT a.study, a.yr, a.run_id AS latest_run_id, b.run_id AS previous_run_id
          FROM runs a JOIN runs b ON a.study = b.study AND a.yr = b.yr AND a.r = 1 AND b.r = 2),
sc AS (SELECT DISTINCT run_id, enrolid, pscore FROM score_runs
       WHERE pscore IS NOT NULL AND NOT isnan(pscore))
SELECT p.study, p.yr, p.latest_run_id, p.previous_run_id,
  (SELECT count(*) FROM sc l JOIN sc o ON l.enrolid = o.enrolid
   WHERE l.run_id = p.latest_run_id AND o.run_id = p.previous_run_id) AS n_both,
  (SELECT max(abs(l.pscore - o.pscore)) FROM sc l JOIN sc o ON l.enrolid = o.enrolid
   WHERE l.run_id = p.latest_run_id AND o.run_id = p.previous_run_id) AS max_abs_diff,
  (SELECT avg(abs(l.pscore - o.pscore)) FROM sc l JOIN sc o ON l.enrolid = o.enrolid
   WHERE l.run_id = p.latest_run_id AND o.run_id = p.previous_run_id) AS mean_abs_diff,
  (SELECT count(*) FROM sc l WHERE l.run_id = p.latest_run_id AND l.enrolid NOT IN
     (SELECT enrolid FROM sc o WHERE o.run_id = p.previous_run_id)) AS n_only_latest,
  (SELECT count(*) FROM sc o WHERE o.run_id = p.previous_run_id AND o.enrolid NOT IN
     (SELECT enrolid FROM sc l WHERE l.run_id = p.latest_run_id)) AS n_only_previous
FROM pairs p"""
