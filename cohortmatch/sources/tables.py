"""Readers for the study's stored tables.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Parquet carries its own schema, so no inference happens; Catalyst pushes
filters and column pruning into these scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Names of the study tables.
COHORT_EXTRACT = "cohort_extract"
SCORE_RUNS = "score_runs"
MODEL_RUNS = "model_runs"
STUDY_PLAN = "study_plan"
CENSUS_LINES = "census_lines"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def cohort_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, COHORT_EXTRACT)


def score_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SCORE_RUNS)


def model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MODEL_RUNS)


def study_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STUDY_PLAN)


def census_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CENSUS_LINES)
