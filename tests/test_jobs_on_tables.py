"""Jobs over the smallest data folder and the folder of odd rows."""

import os

import pytest

from cohortmatch.plans import cohort_jobs, matching_jobs, score_jobs, stream_jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_matched_cohort_invariants(spark, folder):
    rows = matching_jobs.matched_cohort_given_scores(spark, folder).collect()
    keys = [(r.study, r.yr, r.index_day, r.enrolid) for r in rows]
    assert len(keys) == len(set(keys))
    sets = {}
    for r in rows:
        if r.iteration > 0:
            sets.setdefault((r.study, r.yr, r.index_day, r.matched_id), []).append(r)
    for members in sets.values():
        treated = [r for r in members if r.vax == "Vaccinated"]
        ctrl = [r for r in members if r.vax == "Unvaccinated"]
        assert len(treated) == 1 and 1 <= len(ctrl) <= 3
        assert abs(sum(r.match_weight for r in ctrl) - 1.0) < 1e-9
        assert all((c.agegrp, c.medication_use) == (treated[0].agegrp, treated[0].medication_use)
                   for c in ctrl)


def test_greedy_pairs_within_caliper(spark, folder):
    widths = {(r.study, r.yr, r.index_day): r.width
              for r in matching_jobs.caliper_width(spark, folder).collect()}
    pairs = matching_jobs.greedy_match_pairs(spark, folder).collect()
    for p in pairs:
        assert p.abs_diff <= widths[(p.study, p.yr, p.index_day)] + 1e-15
    controls = [(p.study, p.yr, p.index_day, p.control_enrolid) for p in pairs]
    assert len(controls) == len(set(controls))


def test_streams_equal_batch(spark, folder):
    a = sorted(map(tuple, stream_jobs.arm_counts_stream(spark, folder).collect()), key=repr)
    b = sorted(map(tuple, cohort_jobs.arm_counts_per_day(spark, folder).collect()), key=repr)
    assert a == b


def test_singleton_day_stream_equals_batch(spark, folder):
    a = sorted(map(tuple, stream_jobs.singleton_day_stream(spark, folder).collect()), key=repr)
    assert a == sorted(map(tuple, cohort_jobs.singleton_dates(spark, folder).collect()), key=repr)


def test_score_jobs_run(spark, folder):
    assert score_jobs.kendall_tau(spark, folder).count() >= 1
    assert score_jobs.roc_auc(spark, folder).count() >= 1
