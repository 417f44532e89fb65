"""Stored tables, restarts after a stop, and jobs with expected rows written out."""

import os
import time

import pytest
from pyspark.sql import functions as F
from cohortmatch.plans import common, matching_jobs, score_jobs, source_jobs
from cohortmatch.session import FREE_SHUFFLES, stored
from cohortmatch.sources import tables


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_stored_tables_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files():
        return {name for name in str(disk.getAllFiles().mkString(" ")).split() if "shuffle_" in name}

    before = shuffle_files()
    table = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    deadline = time.monotonic() + 20  # they are deleted in the background
    while shuffle_files() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffle_files() - before
    assert table.count() == 7 and spark.conf.get(FREE_SHUFFLES, None) is None


def test_reports_read_only_stored_scores(spark, folder):
    source = set(tables.score_runs(spark, folder).inputFiles())
    for job in (score_jobs.approx_kendall_tau, score_jobs.model_comparison_report):
        assert not source & set(job(spark, folder).inputFiles())


def test_scores_of_one_model_and_some_years(spark, folder):
    whole = common.current_scores(spark, folder).where("model = 'cloglog'")
    first = whole.select("study", "yr").distinct().orderBy("study", "yr").limit(1)
    some = common.current_scores(spark, folder, "cloglog", first)
    assert rows(some) == rows(whole.join(first, ["study", "yr"], "left_semi").select(some.columns))


def test_covariates_beside_the_matched_cohort(spark, folder):
    matched = matching_jobs.matched_cohort_given_scores(spark, folder)
    wide = matching_jobs.matched_cohort_covariates(spark, folder)
    assert rows(wide.select(matched.columns)) == rows(matched)
    stored = common.current_cohort(spark, folder).select("study", "yr", "enrolid", "index_dt", "sex", "nb_inpat")
    assert wide.select(stored.columns).exceptAll(stored.join(matched, ["study", "yr", "enrolid"]).select(
        "study", "yr", "enrolid", "index_dt", "sex", "nb_inpat")).count() == 0


def test_match_details(spark, folder):
    pairs = matching_jobs.greedy_match_pairs(spark, folder)
    wide = matching_jobs.greedy_match_details(spark, folder)
    assert rows(wide.select(pairs.columns)) == rows(pairs)
    versions = {(r.study, r.yr, r.enrolid): r.n for r in tables.cohort_extract(spark, folder).groupBy(
        "study", "yr", "enrolid").agg(F.count_distinct("extracted_at").alias("n")).collect()}
    for r in wide.collect():
        assert r.treated_versions == versions[r.study, r.yr, r.treated_enrolid]
        assert r.control_versions == versions[r.study, r.yr, r.control_enrolid]
        assert r.n_same_score >= 1 and r.key_length >= 1


def test_census_file_in_any_division(spark, tmp_path):
    # made-up census-style lines with each kind of line end
    line = "39, Gov, 77516, BA, 13, Single, Adm, None, A, Male, 2174, 0, 40, US, <=50K"
    other = line.replace("39", "50", 1).replace("Gov", '"?\\\\')
    (tmp_path / "one").mkdir()
    (tmp_path / "two").mkdir()
    (tmp_path / "one" / "a").write_bytes(f"{line}\r\n{other}\r{line}\n\nage, x\n".encode())
    (tmp_path / "two" / "a").write_bytes(f"{line}\n".encode())
    (tmp_path / "two" / "b").write_bytes(f"{other}\n{line}".encode())
    one, two = (source_jobs.census_file_rows(spark, str(tmp_path / n)) for n in ("one", "two"))
    assert rows(one) == rows(two) and one.count() == 3
    first = one.where("agegrp = 39").first()
    assert first.asDict() == {
        "agegrp": 39, "cost_lvl": " Gov", "age": 77516, "comor": " BA", "prev_use": " Single", "medication_use": " Adm",
        "conco_vax": " None", "race": " A", "sex": " Male", "nb_inpat": 2174, "nb_outpt_er": 0, "index_dt": 40,
        "region": " US", "vax": " <=50K"}
