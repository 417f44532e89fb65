"""Model fits on closed-form cases, census parsing, seeded draws and the job entry points."""

import datetime as dt
import math

import pytest
from pyspark.sql import types as T

from cohortmatch.functions import columns as C
from cohortmatch.sources import census


def _one_factor(spark, events_at_0, events_at_1, n=10):
    rows = []
    eid = 0
    for level, events in (("a", events_at_0), ("b", events_at_1)):
        for i in range(n):
            eid += 1
            rows.append((eid, "ZK", 2018, "Vaccinated" if i < events else "Unvaccinated",
                         dt.datetime(2018, 1, 1), level))
    return spark.createDataFrame(rows, "enrolid long, study string, yr int, vax string, "
                                       "index_dt timestamp_ntz, agegrp string")


def test_census_parsing_and_quarantine(spark):
    # Made-up census-style lines for the test, including broken ones.
    lines = [
        (1, "39, State-gov, 77516, Bachelors, 13, Never-married, Adm, Not-in-family, White, Male, 2174, 0, 40, US, <=50K"),
        (2, "50, ?, 83311, Bachelors, 13, Married, Exec, Husband, White, Male, 0, 0, 13, US, >50K.\r"),
        (3, ""),
        (4, "age, workclass, fnlwgt, education, education-num, a, b, c, d, e, f, g, h, i, class"),
        (5, "39, State-gov, 77516, Bachelors, 13, Never-married, Adm, Not-in-family, White, Male, 2174, 0, 40, US"),
        (6, "39, State-gov, 77516, Bachelors, n/a, Never-married, Adm, Not-in-family, White, Male, 2174, 0, 40, US, <=50K"),
        (7, "39, State-gov, 99999999999999999999, Bachelors, 13, Never-married, Adm, Not-in-family, White, Male, 1, 0, 40, US, <=50K"),
    ]
    parsed = census.parse_lines(spark.createDataFrame(lines, "line_no long, line string"))
    reasons = {r.line_no: r.reason for r in parsed.collect()}
    assert reasons == {1: None, 2: None, 3: "empty_line", 4: "not_integer", 5: "field_count",
                       6: "not_integer", 7: "not_integer"}
    ok = {r.line_no: r for r in census.accepted_rows(parsed).collect()}
    assert ok[2].cost_lvl == " ?" and ok[2].vax == " >50K." and ok[1].age == 77516
    cohort = {r.line_no: r for r in census.standin_cohort(census.accepted_rows(parsed)).collect()}
    assert cohort[1].agegrp == "20-39" and cohort[2].agegrp == "40-59"
    assert cohort[2].vax in (0, 1)


def test_seeded_uniform_is_md5_prefix(spark):
    import hashlib
    got = spark.range(5).select(C.seeded_uniform("id").alias("u")).collect()
    for i, r in enumerate(got):
        h = hashlib.md5(f"42:{i}".encode()).hexdigest()
        assert r.u == int(h[:8], 16) / 2 ** 32


def test_day_text_round_trip(spark):
    df = spark.createDataFrame([(dt.date(2021, 3, 1),), (dt.date(2020, 12, 15),)], "d date")
    got = df.select(C.day_text("d").alias("t"), C.parse_day_text(C.day_text("d")).alias("b"),
                    "d").collect()
    assert got[0].t == "01MAR2021" and all(r.b == r.d for r in got)


def test_trim_keeps_lower_bound_only(spark):
    df = spark.createDataFrame([(v,) for v in (0.0, 1e-10, 1e-9, 0.5, 1.0, None, float("nan"))],
                               "p double")
    kept = sorted(r.p for r in df.where(C.in_support("p")).collect())
    assert kept == [1e-9, 0.5]


def test_age_bands(spark):
    df = spark.createDataFrame([(v,) for v in (19, 20, 39, 40, 59, 60, None)], "a int")
    assert [r.b for r in df.select(C.band("a").alias("b")).collect()] == [
        "Under 20", "20-39", "20-39", "40-59", "40-59", "60+", "60+"]


def test_only_one_trailing_carriage_return_goes(spark):
    line = "39, State-gov, 77516, Bachelors, 13, Never-married, Adm-clerical, Not-in-family, A, Male, 1, 0, 40, X, <=50K"
    lines = spark.createDataFrame([(1, line + "\r"), (2, line + "\r\r")], "line_no long, line string")
    last = {r.line_no: r._f[-1] for r in census.parse_lines(lines).select("line_no", "_f").collect()}
    assert last == {1: " <=50K", 2: " <=50K\r"}
