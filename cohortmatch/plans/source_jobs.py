"""Source and sink jobs: census lines, the stand-in cohort, stored tables and history."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmatch.plans import common
from cohortmatch.session import new_work_dir, shared_root
from cohortmatch.sources import catalog, census, tables

#: Namespace of the stored study tables.
STUDY_NAMESPACE = "cohort_study"


def _study_namespace(spark: SparkSession) -> str:
    catalog.reset_namespace(spark, STUDY_NAMESPACE,
                            location=f"{shared_root(spark)}/{STUDY_NAMESPACE}.db")
    return STUDY_NAMESPACE


def census_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the census lines that parse; the rest go to a quarantine folder."""
    parsed = census.parse_lines(tables.census_lines(spark, data_dir))
    quarantine = new_work_dir(spark, "census_quarantine")
    census.rejected_lines(parsed).write.mode("overwrite").parquet(quarantine)
    return census.accepted_rows(parsed)


def label_noise_flip(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = census.parse_lines(tables.census_lines(spark, data_dir))
    rows = census.accepted_rows(parsed).select("line_no", F.col("vax").alias("class"))
    return census.flip_labels(rows, "class").select("line_no", "class", "flipped",
                                                    "noisy_class", "label")


def standin_cohort_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the stand-in cohort table from raw census lines."""
    parsed = census.parse_lines(tables.census_lines(spark, data_dir))
    quarantine = new_work_dir(spark, "census_quarantine")
    census.rejected_lines(parsed).write.mode("overwrite").parquet(quarantine)
    cohort = census.standin_cohort(census.accepted_rows(parsed))
    ns = _study_namespace(spark)
    catalog.reset_namespace(spark, ns, "standin_cohort")
    catalog.overwrite_table(cohort, f"{ns}.standin_cohort")
    return spark.table(f"{ns}.standin_cohort")


def study_table_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current cohort and current scores, then list the namespace's stored tables.

    Temporary views are not stored tables and do not appear in the listing.
    """
    ns = _study_namespace(spark)
    catalog.overwrite_table(common.current_cohort(spark, data_dir), f"{ns}.current_cohort")
    catalog.overwrite_table(common.current_scores(spark, data_dir), f"{ns}.current_scores")
    common.current_scores(spark, data_dir).createOrReplaceTempView("current_scores_view")
    return catalog.list_tables(spark, ns)


#: The run comes last: the table is partitioned by it, and rows are appended by position.
HISTORY_COLUMNS = ("enrolid", "pscore", "scored_at", "run_id")


def new_score_history(spark: SparkSession) -> str:
    """The name of an empty history table and, with ``_finished`` behind it, of its record of runs."""
    name = f"{_study_namespace(spark)}.score_history_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE TABLE {name} (enrolid BIGINT, pscore DOUBLE, scored_at TIMESTAMP_NTZ, run_id BIGINT) "
              "USING parquet PARTITIONED BY (run_id)")
    spark.sql(f"CREATE TABLE {name}_finished (run_id BIGINT) USING parquet")
    return name


def score_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each run's scores to a history table by position, skipping runs already there.

    The append is run twice, as a restart would; the second pass adds nothing.
    """
    scores = tables.score_runs(spark, data_dir).select(*HISTORY_COLUMNS)
    name = new_score_history(spark)
    for _ in range(2):
        catalog.append_runs(scores, name, "run_id")
    return spark.table(name).select("run_id", "enrolid", "pscore", "scored_at")


def census_file_rows(spark: SparkSession, path: str) -> DataFrame:
    """Typed rows of a headerless census file or folder; what doesn't parse goes to a quarantine folder.

    Records end at a line feed, a carriage return or both.
    """
    parsed = census.parse_lines(census.read_lines(spark, path))
    census.rejected_lines(parsed).write.parquet(new_work_dir(spark, "census-quarantine"))
    return census.accepted_rows(parsed).drop("line_no", "education_num")


# Reference SQL (DuckDB) stating what some of these jobs return.

_INT_FIELD = ("(trim(f[{i}]) SIMILAR TO '[+-]?[0-9]+' "
              "AND TRY_CAST(trim(f[{i}]) AS BIGINT) IS NOT NULL)")

PARSED_LINES_SQL = """
WITH p AS (
  SELECT line_no, regexp_replace(line, '\\r$', '') AS t,
         string_split(regexp_replace(line, '\\r$', ''), ',') AS f
  FROM census_lines),
ok AS (
  SELECT * FROM p WHERE length(t) > 0 AND len(f) = 15 AND """ + " AND ".join(
    _INT_FIELD.format(i=i) for i in (1, 3, 5, 11, 12, 13)) + """)
"""

CENSUS_ROWS_SQL = PARSED_LINES_SQL + """
SELECT line_no, CAST(trim(f[1]) AS BIGINT) AS agegrp, f[2] AS cost_lvl,
       CAST(trim(f[3]) AS BIGINT) AS age, f[4] AS comor,
       CAST(trim(f[5]) AS BIGINT) AS education_num, f[6] AS prev_use, f[7] AS medication_use,
       f[8] AS conco_vax, f[9] AS race, f[10] AS sex, CAST(trim(f[11]) AS BIGINT) AS nb_inpat,
       CAST(trim(f[12]) AS BIGINT) AS nb_outpt_er, CAST(trim(f[13]) AS BIGINT) AS index_dt,
       f[14] AS region, f[15] AS vax
FROM ok"""

LABEL_FLIP_SQL = PARSED_LINES_SQL + """
, u AS (SELECT line_no, f[15] AS class,
          CAST(('0x' || substr(md5('42:' || CAST(line_no AS VARCHAR)), 1, 8)) AS BIGINT)
            / 4294967296.0 >= 0.9 AS flipped FROM ok)
SELECT line_no, class, flipped,
       CASE WHEN flipped THEN (CASE WHEN class = ' <=50K' THEN ' >50K' ELSE ' <=50K' END)
            ELSE class END AS noisy_class,
       CASE WHEN (CASE WHEN flipped THEN (CASE WHEN class = ' <=50K' THEN ' >50K'
                                               ELSE ' <=50K' END) ELSE class END) = ' <=50K'
            THEN 1 ELSE 0 END AS label
FROM u"""
