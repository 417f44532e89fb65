"""Greedy and singleton matching on small hand-built cohorts, checked by brute force."""

import datetime as dt
import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from cohortmatch.operators import matching as M


def brute_greedy(treated, controls, width, k):
    """Plain loop: k rounds, treated in order, nearest unused control (ties: smaller id)."""
    used = set()
    pairs = []
    for rnd in range(1, k + 1):
        for tid, ts in treated:
            best = None
            for cid, cs in controls:
                if cid in used:
                    continue
                d = abs(cs - ts)
                if d <= width and (best is None or (d, cid) < best[:2]):
                    best = (d, cid)
            if best:
                used.add(best[1])
                pairs.append((tid, best[1], rnd))
    return pairs


def test_greedy_local_matches_brute_force_with_ties():
    rng = random.Random(7)
    for _ in range(200):
        nt, nc = rng.randint(1, 8), rng.randint(0, 12)
        treated = [(i, round(rng.random(), 1)) for i in range(nt)]
        controls = [(100 + j, round(rng.random(), 1)) for j in range(nc)]
        width, k = rng.choice([0.05, 0.1, 0.3, 1.0]), rng.randint(1, 3)
        order = [f"{rng.getrandbits(32):08x}" for _ in treated]
        ranked = [treated[i] for i in sorted(range(nt), key=lambda i: order[i])]
        expect = brute_greedy(ranked, controls, width, k)
        got = M.greedy_pairs_local(np.array([s for _, s in treated]), order,
                                   np.array([s for _, s in controls], dtype=float),
                                   np.array([c for c, _ in controls], dtype=np.int64), width, k)
        got = [(treated[t][0], controls[c][0], r) for t, c, r, _, _ in got]
        assert sorted(got) == sorted(expect)


def _cohort(spark, rows):
    schema = ("enrolid long, study string, yr int, vax string, index_dt timestamp_ntz, "
              "agegrp string, medication_use string")
    return spark.createDataFrame(rows, schema)


def _scores(spark, rows):
    return spark.createDataFrame(rows, "study string, yr int, enrolid long, pscore double")


def test_small_cohort_routes_and_matches(spark):
    d = dt.datetime
    a, b = ("40-59", "oral"), ("40-59", "none")
    rows = [
        # 1 January: two treated in stratum A, controls around them, 18/19 outside the trim.
        (1, "ZK", 2018, "Vaccinated", d(2018, 1, 1), *a), (2, "ZK", 2018, "Vaccinated ", d(2018, 1, 1, 9), *a),
        (11, "ZK", 2018, "Unvaccinated", d(2018, 1, 1), *a), (12, "ZK", 2018, "Unvaccinated", d(2018, 1, 1), *a),
        (13, "ZK", 2018, "Unvaccinated", d(2018, 1, 1), *a), (14, "ZK", 2018, "Unvaccinated", d(2018, 1, 1), *a),
        (15, "ZK", 2018, "Unvaccinated", d(2018, 1, 1), *a), (18, "ZK", 2018, "Unvaccinated", d(2018, 1, 1), *a),
        (19, "ZK", 2018, "Unvaccinated", d(2018, 1, 1), *a), (3, "ZK", 2018, "Vaccinated", d(2018, 1, 1), *b),
        (16, "ZK", 2018, "Unvaccinated", d(2018, 1, 1), *b),
        # 2 January: one treated, four controls, one control in another stratum.
        (4, "ZK", 2018, "Vaccinated", d(2018, 1, 2), *a), (21, "ZK", 2018, "Unvaccinated", d(2018, 1, 2), *a),
        (22, "ZK", 2018, "Unvaccinated", d(2018, 1, 2), *a), (23, "ZK", 2018, "Unvaccinated", d(2018, 1, 2), *a),
        (24, "ZK", 2018, "Unvaccinated", d(2018, 1, 2), *a), (25, "ZK", 2018, "Unvaccinated", d(2018, 1, 2), *b),
        # 4 January: a lone treated row with no control; odd rows: unknown arm, null day.
        (6, "ZK", 2018, "Vaccinated", d(2018, 1, 4), *a), (7, "ZK", 2018, "Unknown", d(2018, 1, 4), *a),
        (8, "ZK", 2018, "Vaccinated", None, *a), (9, "ZK", 2018, None, d(2018, 1, 4), *a),
    ]
    scores = [(1, .50), (2, .53), (11, .51), (12, .48), (13, .56), (14, .46), (15, .90), (18, 1.0),
              (19, 0.0), (3, .30), (16, .70), (4, .50), (21, .4375), (22, .625), (23, .25), (24, .75),
              (25, .50), (6, .5)]
    cohort = _cohort(spark, rows)
    sc = _scores(spark, [("ZK", 2018, e, s) for e, s in scores])
    spec = M.MatchSpec(caliper=0.1)
    prepared = M.prepare_rows(cohort.withColumn("index_dt", F.col("index_dt")), sc, spec)
    out = {(r.index_day.day, r.enrolid): r for r in M.matched_cohort(prepared).collect()}
    # 2 January is a singleton day: three nearest by |difference|, ties by id, weight 0.33.
    assert {e for (day, e) in out if day == 2} == {4, 21, 22, 23}
    assert out[(2, 21)].match_weight == 0.33 and out[(2, 4)].match_weight == 1.0
    assert out[(2, 4)].matched_id == 9999999999 and out[(2, 4)].iteration == 0
    # 4 January: the lone treated row is kept without controls.
    assert {e for (day, e) in out if day == 4} == {6}
    # 1 January is a greedy day; every control weight is 1/m of its set.
    jan1 = [r for (day, _), r in out.items() if day == 1]
    assert all(r.iteration == 1 for r in jan1)
    for mid in {r.matched_id for r in jan1}:
        ctrl = [r for r in jan1 if r.matched_id == mid and r.vax == "Unvaccinated"]
        assert abs(sum(r.match_weight for r in ctrl) - 1.0) < 1e-12
    assert 18 not in {e for (_, e) in out} and 19 not in {e for (_, e) in out}
    # The default caliper on 1 January is 0.1 * sqrt((var_t + var_c) / 2) = 0.014328,
    # so only row 1 finds a control (row 11); row 2 and stratum B stay unmatched.
    assert {e for (day, e) in out if day == 1} == {1, 11}


def test_absolute_width_rounds(spark):
    """With a wide caliper every treated row takes one control per round."""
    d = dt.datetime(2018, 1, 1)
    rows = [(1, "ZK", 2018, "Vaccinated", d, "x", "y"), (2, "ZK", 2018, "Vaccinated", d, "x", "y")]
    rows += [(10 + i, "ZK", 2018, "Unvaccinated", d, "x", "y") for i in range(4)]
    scores = [(1, .5), (2, .53), (10, .51), (11, .48), (12, .56), (13, .46)]
    cohort = _cohort(spark, rows)
    sc = _scores(spark, [("ZK", 2018, e, s) for e, s in scores])
    prepared = M.prepare_rows(cohort, sc, M.MatchSpec(caliper=10.0, k=3))
    routes = M.day_routes(prepared)
    grows = M.greedy_rows(prepared, routes)
    pairs = M.greedy_match(grows, M.caliper_widths(grows, routes)).collect()
    per_treated = {}
    for p in pairs:
        per_treated.setdefault(p.treated_enrolid, []).append(p.match_round)
    assert sorted(len(v) for v in per_treated.values()) == [2, 2]


def test_day_of_equal_scores_matches_at_width_zero(spark):
    day, key = dt.datetime(2018, 1, 1), ("40-59", "oral")
    rows = [(e, "ZK", 2018, "Vaccinated", day, *key) for e in (1, 2)]
    rows += [(e, "ZK", 2018, "Unvaccinated", day, *key) for e in (11, 12, 13)]
    scores = _scores(spark, [("ZK", 2018, r[0], 0.5) for r in rows])
    prepared = M.prepare_rows(_cohort(spark, rows), scores, M.MatchSpec(caliper=0.2))
    assert {r.enrolid for r in M.matched_cohort(prepared).collect()} == {1, 2, 11, 12, 13}


def test_dense_stratum_in_many_ranges_equals_plain_loop(spark):
    rng = random.Random(11)
    day = dt.datetime(2018, 1, 1)
    # two strata without gaps: one with too few controls and many equal scores, one with plenty
    people = [(i, rng.random() < share, key, round(rng.random(), digits))
              for i, (share, key, digits) in enumerate([(0.6, "a", 2)] * 500 + [(0.2, "b", 6)] * 500)]
    cohort = _cohort(spark, [(i, "ZK", 2018, "Vaccinated" if t else "Unvaccinated", day, key, "none")
                             for i, t, key, _ in people])
    scores = _scores(spark, [("ZK", 2018, i, s) for i, _, _, s in people])
    rows = M.prepare_rows(cohort, scores, M.MatchSpec(caliper=0.5))
    routes = M.day_routes(rows)
    grows = M.greedy_rows(rows, routes)
    widths = M.caliper_widths(grows, routes)
    width = widths.first().width
    want = []
    for stratum in "ab":
        own = [(i, t, s) for i, t, key, s in people if key == stratum and s >= 1e-9 and s < 1]
        treated = sorted([(i, s) for i, t, s in own if t], key=lambda x: hashlib.md5(f"42:{x[0]}".encode()).hexdigest())
        want += brute_greedy(treated, [(i, s) for i, t, s in own if not t], width, 3)
    whole = sorted(map(tuple, M.greedy_match(grows, widths).collect()))
    assert sorted(r[3:6] for r in whole) == sorted(want)
    # 500 rows in ranges of 90: several tasks for each stratum
    assert sorted(map(tuple, M.greedy_match(grows, widths, stratum_rows=90).collect())) == whole
