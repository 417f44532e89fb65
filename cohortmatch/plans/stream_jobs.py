"""Streaming jobs over the study tables, each run to completion on what has arrived.

Each call gets fresh checkpoint and output folders under the shared work
folder, runs the stream with an ``availableNow`` trigger and returns the final
table.  Pointing a later run at the same folders resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmatch.operators import cohort as cohort_ops
from cohortmatch.session import new_work_dir
from cohortmatch.sources import tables
from cohortmatch.streaming import cohort_streams as S


def _source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = tables.table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    # A one-character class turns the file name into a glob of itself, so the
    # stream source lists the table's folder and picks this table only.
    pattern = f"{data_dir.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"
    return S.read_stream(spark, pattern, schema)


def cohort_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "cohort_upsert")
    out = S.upsert_stream(spark, _source(spark, data_dir, tables.COHORT_EXTRACT),
                          f"{work}/table", f"{work}/checkpoint")
    return out.select(*cohort_ops.EXTRACT_COLUMNS)


def _arm_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "arm_counts")
    deltas = S.arm_count_deltas(spark, _source(spark, data_dir, tables.COHORT_EXTRACT),
                                f"{work}/deltas", f"{work}/checkpoint")
    return S.counts_from_deltas(deltas)


def arm_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _arm_counts(spark, data_dir)


def singleton_day_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = _arm_counts(spark, data_dir)
    return cohort_ops.singleton_dates(counts)


def score_dedupe_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "score_dedupe")
    out = S.dedupe_stream(spark, _source(spark, data_dir, tables.SCORE_RUNS),
                          f"{work}/out", f"{work}/checkpoint")
    return out.select("run_id", "enrolid", "pscore", "scored_at")


def extraction_volume_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "extraction_volume")
    out = S.volume_stream(spark, _source(spark, data_dir, tables.COHORT_EXTRACT),
                          f"{work}/table", f"{work}/checkpoint")
    return out.select("study", F.col("month").cast("date").alias("month"), "n_rows", "n_late")
