"""Matching jobs: singleton and greedy branches, the stacked cohort and its summaries."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cohortmatch.operators import matching as M
from cohortmatch.operators.scores import CLOGLOG
from cohortmatch.plans import common
from cohortmatch.session import new_work_dir, stored
from cohortmatch.sources import catalog, tables

DAY = list(M.DAY)


def matching_rows(spark: SparkSession, data_dir: str, spec: M.MatchSpec = M.MatchSpec()
                  ) -> DataFrame:
    """Current-cohort rows of either arm with their current cloglog score, stored once."""
    scores = M.cloglog_subject_scores(common.current_scores(spark, data_dir, CLOGLOG))
    return stored(M.prepare_rows(common.current_cohort(spark, data_dir), scores, spec), "match-rows")


def singleton_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = matching_rows(spark, data_dir)
    return M.singleton_candidates(rows, M.day_routes(rows)).select(
        *DAY, "treated_enrolid", "control_enrolid", "abs_diff")


def singleton_nearest_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = matching_rows(spark, data_dir)
    near = M.singleton_nearest(M.singleton_candidates(rows, M.day_routes(rows)))
    return near.select(*DAY, "treated_enrolid", "control_enrolid",
                       F.col("control_rank").cast("int").alias("control_rank"), "abs_diff")


def singleton_match(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = matching_rows(spark, data_dir)
    return M.singleton_sets(rows, M.day_routes(rows)).select(*M.MATCH_COLUMNS)


def caliper_width(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = matching_rows(spark, data_dir)
    routes = M.day_routes(rows)
    return M.caliper_widths(M.greedy_rows(rows, routes), routes)


def _greedy(spark: SparkSession, data_dir: str, spec: M.MatchSpec = M.MatchSpec()):
    rows = matching_rows(spark, data_dir, spec)
    routes = M.day_routes(rows)
    grows = M.greedy_rows(rows, routes)
    widths = M.caliper_widths(grows, routes)
    return rows, routes, grows, widths, M.greedy_match(grows, widths)


def greedy_match_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = _greedy(spark, data_dir)[-1]
    return pairs.select(*DAY, "treated_enrolid", "control_enrolid", "match_round", "abs_diff")


def unmatched_treated(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, grows, widths, pairs = _greedy(spark, data_dir)
    return M.unmatched_treated(grows, widths, pairs)


def matched_cohort_given_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stacked matched cohort of every study-year from stored cloglog scores."""
    return M.matched_cohort(matching_rows(spark, data_dir)).select(*M.MATCH_COLUMNS)


def legacy_five_date_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the first five greedy days of each study-year, plus all singleton days."""
    spec = M.MatchSpec(max_dates=5)
    return M.matched_cohort(matching_rows(spark, data_dir, spec)).select(*M.MATCH_COLUMNS)


def matched_set_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.set_sizes(matched_cohort_given_scores(spark, data_dir))


def control_reuse_across_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.control_reuse(matched_cohort_given_scores(spark, data_dir))


def matched_covariate_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.covariate_balance(common.current_cohort(spark, data_dir),
                               matched_cohort_given_scores(spark, data_dir))


def matched_cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.matched_summary(matched_cohort_given_scores(spark, data_dir))


def greedy_match_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every greedy match with what made it delicate.

    Adds how many free controls had the chosen one's score, the length of the pair's
    medication text, and how many versions of either subject were extracted.
    """
    _, _, grows, _, pairs = _greedy(spark, data_dir)
    versions = tables.cohort_extract(spark, data_dir).groupBy("study", "yr", "enrolid").agg(
        F.count_distinct("extracted_at").alias("versions"))
    rows = stored(grows.join(versions, ["study", "yr", "enrolid"]).select(
        *DAY, "enrolid", "versions", F.char_length("medication_use").alias("key_length")), "versions")
    treated = rows.withColumnsRenamed({"enrolid": "treated_enrolid", "versions": "treated_versions"})
    control = rows.drop("key_length").withColumnsRenamed(
        {"enrolid": "control_enrolid", "versions": "control_versions"})
    return pairs.join(treated, [*DAY, "treated_enrolid"]).join(control, [*DAY, "control_enrolid"]).select(
        *DAY, "treated_enrolid", "control_enrolid", "match_round", "abs_diff", "n_same_score", "key_length",
        "treated_versions", "control_versions")


#: What an outcome analysis adjusts for, beside the match columns.
OUTCOME_COVARIATES = ("agegrp", "sex", "race", "region", "nb_inpat", "nb_outpt_er", "cost_lvl", "comor",
                      "conco_vax", "prev_use", "medication_use")


def matched_cohort_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The matched cohort with each subject's covariates as stored, saved by study and year."""
    matched = matched_cohort_given_scores(spark, data_dir).drop("agegrp", "medication_use")
    subject = common.current_cohort(spark, data_dir).select(
        "study", "yr", "enrolid", "index_dt", *OUTCOME_COVARIATES)
    rows = matched.join(subject, ["study", "yr", "enrolid"]).select(
        *DAY, "enrolid", "vax", "index_dt", *OUTCOME_COVARIATES, "pscore", "match_weight", "matched_id",
        "iteration")
    return catalog.export_and_read(rows, new_work_dir(spark, "matched-covariates"))


def matched_cohort_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the matched cohort partitioned by study and yr, rewrite one partition, read back.

    An error if the rows read back are not those written.
    """
    matched = matched_cohort_given_scores(spark, data_dir).persist()
    folder = new_work_dir(spark, "matched_export")
    catalog.export_partitioned(matched, folder)
    first = matched.select("study", "yr").distinct().orderBy("study", "yr").limit(1)
    catalog.export_partitioned(matched.join(first, ["study", "yr"], "left_semi"), folder)
    back = spark.read.parquet(folder).select(*M.MATCH_COLUMNS)
    differ = back.exceptAll(matched.select(*M.MATCH_COLUMNS)).unionAll(
        matched.select(*M.MATCH_COLUMNS).exceptAll(back)).count()
    matched.unpersist()
    if differ:
        raise ValueError(f"{differ} rows of the export differ from the matched cohort")
    return back


def validate_plans(plans: DataFrame) -> None:
    """Raise when a live plan has parameters matching cannot run with."""
    allowed = F.array(*[F.lit(k) for k in M.KEY_CANDIDATES])
    bad = plans.where(
        F.col("treated_value").isNull() | (F.col("k") < 1) | F.col("k").isNull()
        | F.col("caliper").isNull() | (F.col("caliper") <= 0) | F.isnan("caliper")
        | F.col("exact_keys").isNull() | (F.size("exact_keys") == 0)
        | ~F.forall("exact_keys", lambda k: F.array_contains(allowed, k))
        | (F.col("max_dates").isNotNull() & (F.col("max_dates") < 1)))
    found = bad.select("plan_id", "study", "yr").take(20)
    if found:
        raise ValueError(f"invalid matching plans: {[tuple(r) for r in found]}")


PLAN_KEY = ["plan_id", "study", "yr"]


def export_plans(spark: SparkSession, data_dir: str, plans: DataFrame, out_dir: str) -> Iterator[Row]:
    """Match every plan without a finished export and write its study-year, one after the other.

    Yields each plan once its study-year lies in ``<out_dir>/matched`` and is recorded
    in ``<out_dir>/finished``.  Stopped at any point, the next call leaves out what is
    recorded and replaces what is not.
    """
    validate_plans(plans)
    finished = f"{out_dir}/finished"
    if catalog.path_exists(spark, finished):
        plans = plans.join(spark.read.parquet(finished), PLAN_KEY, "left_anti")
    plans = stored(plans, "open-plans")
    if plans.isEmpty():
        return
    scores = M.cloglog_subject_scores(common.current_scores(spark, data_dir, CLOGLOG, plans))
    rows = stored(M.prepare_plan_rows(common.current_cohort(spark, data_dir), scores, plans), "match-rows")
    matched = M.matched_cohort(rows).select("plan_id", *M.MATCH_COLUMNS)
    matched = catalog.export_and_read(matched, new_work_dir(spark, "matched-plans"))
    for plan in plans.select(PLAN_KEY).orderBy("plan_id").collect():
        own = matched.where((F.col("study") == plan["study"]) & (F.col("yr") == plan["yr"]))
        catalog.export_partitioned(own, f"{out_dir}/matched")
        spark.createDataFrame([plan], plans.select(PLAN_KEY).schema).write.mode("append").parquet(finished)
        yield plan


def run_plans(spark: SparkSession, data_dir: str, plans: DataFrame, out_dir: str) -> DataFrame:
    """Export every plan that isn't yet and return the folder's rows of ``plans``."""
    for _ in export_plans(spark, data_dir, plans, out_dir):
        pass
    schema = f"plan_id bigint, {M.MATCH_DDL}"
    return (spark.read.schema(schema).parquet(f"{out_dir}/matched")
            .join(plans.select(PLAN_KEY), PLAN_KEY, "left_semi").select("plan_id", *M.MATCH_COLUMNS))


def plan_matching_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every live study plan with its own parameters into one partitioned folder."""
    from cohortmatch.plans.score_jobs import live_study_plans

    out_dir = new_work_dir(spark, "plan_matching")
    return run_plans(spark, data_dir, live_study_plans(spark, data_dir), out_dir)


def study_matched_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full study run: fit cloglog scores on the current cohort, then match."""
    from cohortmatch.operators import models as MD

    cohort = common.current_cohort(spark, data_dir)
    rows = MD.model_rows(cohort, MD.CLOGLOG)
    scores = MD.score_rows(rows, MD.fit(spark, rows, MD.CLOGLOG))
    # matching reads its rows many times
    return M.matched_cohort(stored(M.prepare_rows(cohort, scores), "match-rows")).select(*M.MATCH_COLUMNS)


# Reference SQL (DuckDB) stating what some of these jobs return.

MATCH_ROWS_SQL = common.with_sql(common.CURRENT_COHORT_SQL, common.CURRENT_SCORES_SQL) + """
, rows AS (
  SELECT c.study, c.yr, CAST(c.index_dt AS DATE) AS index_day, c.enrolid, rtrim(c.vax) AS vax,
         c.agegrp, c.medication_use, rtrim(c.vax) = 'Vaccinated' AS is_treated, s.pscore
  FROM current_cohort c
  LEFT JOIN current_scores s ON s.model = 'cloglog' AND s.study = c.study AND s.yr = c.yr
                            AND s.enrolid = c.enrolid
  WHERE c.index_dt IS NOT NULL AND rtrim(c.vax) IN ('Vaccinated', 'Unvaccinated')),
days AS (SELECT study, yr, index_day, count(*) FILTER (WHERE is_treated) AS t
         FROM rows GROUP BY ALL),
single AS (SELECT r.* FROM rows r JOIN days d USING (study, yr, index_day) WHERE d.t = 1),
pairs AS (
  SELECT t.study, t.yr, t.index_day, t.enrolid AS treated_enrolid, c.enrolid AS control_enrolid,
         abs(c.pscore - t.pscore) AS abs_diff, c.vax, c.agegrp, c.medication_use, c.pscore
  FROM single t JOIN single c ON t.study = c.study AND t.yr = c.yr
   AND t.index_day = c.index_day AND t.agegrp = c.agegrp AND t.medication_use = c.medication_use
  WHERE t.is_treated AND NOT c.is_treated AND t.pscore IS NOT NULL AND c.pscore IS NOT NULL),
nearest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY study, yr, index_day
                                              ORDER BY abs_diff, control_enrolid) AS control_rank
                 FROM pairs) WHERE control_rank <= 3)
"""

SINGLETON_PAIRS_SQL = MATCH_ROWS_SQL + """
SELECT study, yr, index_day, treated_enrolid, control_enrolid, abs_diff FROM pairs"""

SINGLETON_NEAREST_SQL = MATCH_ROWS_SQL + """
SELECT study, yr, index_day, treated_enrolid, control_enrolid,
       CAST(control_rank AS INTEGER) AS control_rank, abs_diff FROM nearest"""

SINGLETON_SETS_SQL = MATCH_ROWS_SQL + """
SELECT study, yr, index_day, enrolid, vax, agegrp, medication_use, pscore, CAST(1.0 AS DOUBLE) AS match_weight,
       CAST(9999999999 AS BIGINT) AS matched_id, 0 AS iteration
FROM single WHERE is_treated
UNION ALL
SELECT study, yr, index_day, control_enrolid, vax, agegrp, medication_use, pscore,
       CAST(0.33 AS DOUBLE),
       CAST(9999999999 AS BIGINT), 0
FROM nearest"""

CALIPER_WIDTH_SQL = MATCH_ROWS_SQL + """
, kept AS (SELECT r.* FROM rows r JOIN days d USING (study, yr, index_day)
           WHERE d.t >= 2 AND r.pscore >= 1e-9 AND r.pscore < 1),
st AS (SELECT study, yr, index_day,
              count(*) FILTER (WHERE is_treated) AS n_treated,
              count(*) FILTER (WHERE NOT is_treated) AS n_control,
              var_samp(pscore) FILTER (WHERE is_treated) AS vt,
              var_samp(pscore) FILTER (WHERE NOT is_treated) AS vc
       FROM kept GROUP BY ALL)
SELECT d.study, d.yr, d.index_day, coalesce(st.n_treated, 0) AS n_treated,
       coalesce(st.n_control, 0) AS n_control,
       CASE WHEN st.n_treated >= 2 AND st.n_control >= 2 THEN 0.1 * sqrt((vt + vc) / 2) END
         AS width
FROM days d LEFT JOIN st USING (study, yr, index_day) WHERE d.t >= 2"""
