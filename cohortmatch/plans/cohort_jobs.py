"""Jobs over the cohort extract: current state, validation, recoding and day routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmatch.operators import cohort as cohort_ops
from cohortmatch.plans import common
from cohortmatch.session import new_work_dir
from cohortmatch.sources import catalog, tables


def cohort_current_state(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Merge the extract into a keyed current-state table and return the table.

    The extract is applied in ``batches`` slices (by a hash of the version
    key) through :func:`catalog.upsert_latest`, the same merge a nightly load
    runs; the last slice is applied twice, as a restarted merge would.
    """
    extract = tables.cohort_extract(spark, data_dir)
    table = new_work_dir(spark, "cohort_state")
    slot = F.pmod(F.xxhash64("study", "yr", "enrolid", "extracted_at"), F.lit(batches))
    for b in list(range(batches)) + [batches - 1]:
        catalog.upsert_latest(spark, extract.where(slot == b), table,
                              key=cohort_ops.SUBJECT_KEY, order_col="extracted_at")
    return catalog.read_upserted(spark, table).select(*cohort_ops.EXTRACT_COLUMNS)


def cohort_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct row tagged with its first matching problem; bad rows are quarantined."""
    checked = cohort_ops.validate_rows(tables.cohort_extract(spark, data_dir))
    quarantine = new_work_dir(spark, "cohort_quarantine")
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine)
    return checked


def cohort_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_ops.repeated_rows(tables.cohort_extract(spark, data_dir))


def age_band_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_ops.age_band_check(tables.cohort_extract(spark, data_dir))


def treatment_label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_ops.encode_treatment(common.current_cohort(spark, data_dir))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_ops.complete_rows(common.current_cohort(spark, data_dir)).select(
        *cohort_ops.EXTRACT_COLUMNS)


def seeded_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_ops.train_test_split(common.current_cohort(spark, data_dir))


def index_date_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_ops.index_date_labels(tables.cohort_extract(spark, data_dir))


def arm_counts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_ops.arm_counts_per_day(common.current_cohort(spark, data_dir))


def singleton_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_ops.singleton_dates(arm_counts_per_day(spark, data_dir))


def match_dates_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_ops.match_dates(arm_counts_per_day(spark, data_dir))


def stratum_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_ops.stratum_sizes(common.current_cohort(spark, data_dir))


def approx_distinct_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct subjects per study across its years, from a HyperLogLog++ sketch (1% rsd)."""
    extract = tables.cohort_extract(spark, data_dir)
    return extract.groupBy("study").agg(
        F.approx_count_distinct("enrolid", rsd=0.01).cast("bigint").alias("approx_subjects"))


# Reference SQL (DuckDB) stating what some of these jobs return.

_CC = common.with_sql(common.CURRENT_COHORT_SQL)
_ARM = "rtrim(vax)"

CURRENT_STATE_SQL = _CC + "SELECT * FROM current_cohort"

REPEATED_ROWS_SQL = """
SELECT study, yr, enrolid, extracted_at, count(*) AS copies
FROM cohort_extract GROUP BY ALL HAVING count(*) >= 2"""

FIRST_PROBLEM_SQL = """
SELECT DISTINCT study, yr, enrolid, extracted_at,
  CASE WHEN index_dt IS NULL THEN 'missing_index_dt'
       WHEN vax IS NULL OR rtrim(vax) NOT IN ('Vaccinated', 'Unvaccinated') THEN 'unknown_arm'
       WHEN agegrp IS NULL OR medication_use IS NULL THEN 'missing_exact_key'
       WHEN sex IS NULL OR race IS NULL OR region IS NULL OR cost_lvl IS NULL OR comor IS NULL
         OR conco_vax IS NULL OR prev_use IS NULL OR nb_inpat IS NULL OR nb_outpt_er IS NULL
       THEN 'missing_covariate' END AS reason
FROM cohort_extract"""

AGE_BAND_SQL = """
SELECT DISTINCT study, yr, enrolid, extracted_at, age,
  CASE WHEN age < 20 THEN 'Under 20' WHEN age < 40 THEN '20-39'
       WHEN age < 60 THEN '40-59' ELSE '60+' END AS age_band,
  CASE WHEN agegrp IS NULL THEN NULL ELSE agegrp = (
    CASE WHEN age < 20 THEN 'Under 20' WHEN age < 40 THEN '20-39'
         WHEN age < 60 THEN '40-59' ELSE '60+' END) END AS agrees
FROM cohort_extract"""

TREATMENT_LABEL_SQL = _CC + f"""
SELECT study, yr, enrolid, vax,
  CASE WHEN {_ARM} = 'Vaccinated' THEN 1 WHEN {_ARM} = 'Unvaccinated' THEN 0 END AS treated
FROM current_cohort"""

COMPLETE_ROWS_SQL = _CC + """
SELECT * FROM current_cohort
WHERE enrolid IS NOT NULL AND study IS NOT NULL AND yr IS NOT NULL AND vax IS NOT NULL
  AND index_dt IS NOT NULL AND agegrp IS NOT NULL AND age IS NOT NULL
  AND medication_use IS NOT NULL AND sex IS NOT NULL AND race IS NOT NULL
  AND region IS NOT NULL AND cost_lvl IS NOT NULL AND comor IS NOT NULL
  AND conco_vax IS NOT NULL AND prev_use IS NOT NULL AND nb_inpat IS NOT NULL
  AND nb_outpt_er IS NOT NULL AND extracted_at IS NOT NULL"""

SEEDED_SPLIT_SQL = _CC + """
SELECT study, yr, enrolid, u, CASE WHEN u < 0.8 THEN 'train' ELSE 'test' END AS split
FROM (SELECT study, yr, enrolid,
        CAST(('0x' || substr(md5('42:' || CAST(enrolid AS VARCHAR)), 1, 8)) AS BIGINT)
          / 4294967296.0 AS u
      FROM current_cohort)"""

DATE_LABELS_SQL = """
SELECT DISTINCT index_dt, CAST(index_dt AS DATE) AS index_day,
       upper(strftime(CAST(index_dt AS DATE), '%d%b%Y')) AS day_text
FROM cohort_extract WHERE index_dt IS NOT NULL"""

ARM_COUNTS_SQL = _CC + f"""
SELECT study, yr, CAST(index_dt AS DATE) AS index_day,
  count(*) FILTER (WHERE {_ARM} = 'Vaccinated') AS n_treated,
  count(*) FILTER (WHERE {_ARM} = 'Unvaccinated') AS n_control,
  count(*) FILTER (WHERE vax IS NULL OR {_ARM} NOT IN ('Vaccinated', 'Unvaccinated')) AS n_other
FROM current_cohort GROUP BY ALL"""

SINGLETON_DATES_SQL = _CC + f"""
SELECT study, yr, CAST(index_dt AS DATE) AS index_day, CAST(1 AS BIGINT) AS bad_ind
FROM current_cohort WHERE index_dt IS NOT NULL
GROUP BY ALL HAVING count(*) FILTER (WHERE {_ARM} = 'Vaccinated') = 1"""

MATCH_DATES_SQL = _CC + f"""
SELECT study, yr, index_day, upper(strftime(index_day, '%d%b%Y')) AS day_text,
  row_number() OVER (PARTITION BY study, yr ORDER BY index_day) AS iteration,
  count(*) OVER (PARTITION BY study, yr) AS n_dates
FROM (SELECT study, yr, CAST(index_dt AS DATE) AS index_day
      FROM current_cohort WHERE index_dt IS NOT NULL GROUP BY ALL
      HAVING count(*) FILTER (WHERE {_ARM} = 'Vaccinated') >= 2)"""

STRATUM_SIZES_SQL = _CC + f"""
SELECT study, yr, CAST(index_dt AS DATE) AS index_day, agegrp, medication_use,
  count(*) FILTER (WHERE {_ARM} = 'Vaccinated') AS n_treated,
  count(*) FILTER (WHERE {_ARM} = 'Unvaccinated') AS n_control
FROM current_cohort
WHERE {_ARM} IN ('Vaccinated', 'Unvaccinated') AND index_dt IS NOT NULL
  AND agegrp IS NOT NULL AND medication_use IS NOT NULL
GROUP BY ALL"""
