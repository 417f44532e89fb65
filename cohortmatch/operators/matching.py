"""Propensity-score matching by index day.

A study-year's current cohort is routed day by day:

* **Singleton days** (exactly one treated row, counted before scoring) keep the
  treated row and up to three nearest scored controls with the same exact keys,
  without trim or caliper.  Controls weigh 0.33.
* **Greedy days** (two or more treated rows) trim scores to [1e-9, 1), set a
  caliper of ``caliper * sqrt((var_treated + var_control) / 2)`` from the
  trimmed scores of the day, and match greedily without replacement inside
  exact strata: k rounds, treated rows in a seeded random order, each taking
  the nearest unused control within the caliper.  A matched treated row weighs
  1 and each of its m controls 1/m.

Strata are independent, so the greedy step runs as one grouped job over all
days at once.  A stratum too large for one task is cut into ranges of scores that
are matched side by side, with the same result (see ``operators.proposals``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortmatch.functions import columns as C
from cohortmatch.operators.grouped import map_sorted_groups
from cohortmatch.operators.proposals import FreeControls, match_in_ranges
from cohortmatch.session import stored

DAY = ("study", "yr", "index_day")
#: Columns of a matched cohort.
MATCH_COLUMNS = ("study", "yr", "index_day", "enrolid", "vax", "agegrp", "medication_use",
                 "pscore", "match_weight", "matched_id", "iteration")
MATCH_DDL = ("study string, yr int, index_day date, enrolid bigint, vax string, agegrp string, "
             "medication_use string, pscore double, match_weight double, matched_id bigint, iteration int")
#: Columns that may serve as exact-match keys.
KEY_CANDIDATES = ("agegrp", "medication_use", "sex", "race", "region", "cost_lvl", "comor",
                  "conco_vax", "prev_use", "nb_inpat", "nb_outpt_er")


@dataclass(frozen=True)
class MatchSpec:
    """Matching parameters; the defaults are the study's."""

    treated_value: str = C.TREATED
    control_value: str = C.CONTROL
    exact_keys: tuple[str, ...] = ("agegrp", "medication_use")
    k: int = 3
    caliper: float = 0.1
    max_dates: int | None = None
    singleton_k: int = 3
    singleton_weight: float = C.SINGLETON_CONTROL_WEIGHT
    seed: int = C.SEED


# ---------------------------------------------------------------------------
# Preparing rows
# ---------------------------------------------------------------------------

def cloglog_subject_scores(current_scores: DataFrame) -> DataFrame:
    """(study, yr, enrolid, pscore) from the current cloglog run."""
    return (current_scores.where(F.col("model") == "cloglog")
            .select("study", "yr", "enrolid", "pscore"))


def prepare_rows(cohort: DataFrame, subject_scores: DataFrame,
                 spec: MatchSpec = MatchSpec()) -> DataFrame:
    """Rows of either arm with a day, a stratum key and a usable score or null.

    Output: study, yr, index_day, enrolid, vax (trailing blanks removed),
    agegrp, medication_use, is_treated, is_control, skey, pscore, and the
    parameters _k, _caliper, _max_dates, _sk, _sw.
    """
    params = {"_k": F.lit(spec.k), "_caliper": F.lit(float(spec.caliper)),
              "_max_dates": F.lit(spec.max_dates).cast("int"), "_sk": F.lit(spec.singleton_k),
              "_sw": F.lit(float(spec.singleton_weight)), "_tv": F.lit(spec.treated_value),
              "plan_id": F.lit(None).cast("bigint")}
    skey = F.array(*[F.col(k).cast("string") for k in spec.exact_keys])
    return _prepare(cohort, subject_scores, skey, params, spec.control_value, spec.seed)


def prepare_plan_rows(cohort: DataFrame, subject_scores: DataFrame, plans: DataFrame,
                      control_value: str = C.CONTROL, singleton_k: int = 3,
                      singleton_weight: float = C.SINGLETON_CONTROL_WEIGHT,
                      seed: int = C.SEED) -> DataFrame:
    """Like :func:`prepare_rows`, with each study-year's own plan parameters.

    ``plans`` holds one row per (study, yr) with plan_id, treated_value,
    exact_keys (array of column names), k, caliper and max_dates.  The stratum
    key is built per row from the plan's key list, so every plan runs in the
    same job.
    """
    names = F.array(*[F.lit(k) for k in KEY_CANDIDATES])
    values = F.array(*[F.col(k).cast("string") for k in KEY_CANDIDATES])
    lookup = F.map_from_arrays(names, values)
    skey = F.transform("exact_keys", lambda k: F.try_element_at(lookup, k))
    p = stored(plans.select("study", "yr", "plan_id", "treated_value", "exact_keys",
                                       "k", "caliper", "max_dates"))
    joined = cohort.join(p, ["study", "yr"], "inner")
    params = {"_k": F.col("k"), "_caliper": F.col("caliper").cast("double"),
              "_max_dates": F.col("max_dates").cast("int"), "_sk": F.lit(singleton_k),
              "_sw": F.lit(float(singleton_weight)), "_tv": F.col("treated_value"),
              "plan_id": F.col("plan_id")}
    return _prepare(joined, subject_scores, skey, params, control_value, seed)


def _prepare(cohort: DataFrame, subject_scores: DataFrame, skey: Column,
             params: dict[str, Column], control_value: str, seed: int) -> DataFrame:
    arm = C.arm_value("vax")
    base = cohort.select(
        "study", "yr", C.index_day("index_dt").alias("index_day"), "enrolid",
        arm.alias("vax"), "agegrp", "medication_use", skey.alias("skey"),
        *[v.alias(k) for k, v in params.items()])
    base = base.withColumn("is_treated", F.coalesce(F.col("vax") == F.col("_tv"), F.lit(False)))
    base = base.withColumn("is_control", F.coalesce(F.col("vax") == F.lit(control_value),
                                                    F.lit(False)) & ~F.col("is_treated"))
    base = base.where(F.col("index_day").isNotNull() & (F.col("is_treated") | F.col("is_control")))
    scores = subject_scores.select("study", "yr", "enrolid",
                                   F.when(C.usable_score("pscore"), F.col("pscore")).alias("pscore"))
    rows = base.join(scores, ["study", "yr", "enrolid"], "left")
    keys_ok = ~F.exists("skey", lambda v: v.isNull()) & (F.size("skey") > 0)
    return (rows.withColumn("keys_ok", F.coalesce(keys_ok, F.lit(False)))
            .withColumn("_order", C.seeded_order_key("enrolid", seed=seed)))


# ---------------------------------------------------------------------------
# Routing days
# ---------------------------------------------------------------------------

def day_routes(rows: DataFrame) -> DataFrame:
    """Treated count per day (before scoring) and the greedy days' ordinal.

    Returns study, yr, index_day, n_treated, branch ('singleton' or 'greedy'),
    iteration (0 for singletons) and the plan parameters.  Days without a
    treated row are dropped.  Only the small table of days is windowed.
    """
    days = rows.groupBy(*DAY).agg(
        F.count_if("is_treated").cast("bigint").alias("n_treated"),
        F.first("_max_dates", ignorenulls=True).alias("_max_dates"))
    days = days.where(F.col("n_treated") >= 1)
    w = Window.partitionBy("study", "yr", F.col("n_treated") >= 2).orderBy("index_day")
    ordinal = F.when(F.col("n_treated") >= 2, F.row_number().over(w)).otherwise(F.lit(0))
    return days.select(*DAY, "n_treated",
                       F.when(F.col("n_treated") == 1, F.lit("singleton"))
                       .otherwise(F.lit("greedy")).alias("branch"),
                       ordinal.cast("int").alias("iteration"), "_max_dates")


# ---------------------------------------------------------------------------
# Singleton days
# ---------------------------------------------------------------------------

def singleton_candidates(rows: DataFrame, routes: DataFrame) -> DataFrame:
    """Every scored control that shares the lone treated row's day and exact keys."""
    sdays = stored(routes.where(F.col("branch") == "singleton").select(*DAY))
    srows = rows.join(sdays, list(DAY), "left_semi")
    treated = (srows.where(F.col("is_treated") & F.col("pscore").isNotNull() & F.col("keys_ok"))
               .select(*DAY, "skey", F.col("enrolid").alias("treated_enrolid"),
                       F.col("pscore").alias("_tscore")))
    controls = srows.where(F.col("is_control") & F.col("pscore").isNotNull() & F.col("keys_ok"))
    pairs = controls.join(stored(treated), [*DAY, "skey"], "inner")
    return pairs.select(*DAY, "treated_enrolid", F.col("enrolid").alias("control_enrolid"),
                        F.abs(F.col("pscore") - F.col("_tscore")).alias("abs_diff"),
                        "vax", "agegrp", "medication_use", "pscore", "_sk", "_sw", "plan_id")


def singleton_nearest(candidates: DataFrame) -> DataFrame:
    """The nearest candidates per singleton day, numbered from 1, ties by id.

    The row-number filter becomes a group limit that Spark applies partially
    before the shuffle, so a day with many candidates sends only its best rows.
    """
    w = Window.partitionBy(*DAY).orderBy("abs_diff", "control_enrolid")
    return (candidates.withColumn("control_rank", F.row_number().over(w))
            .where(F.col("control_rank") <= F.col("_sk")))


def singleton_sets(rows: DataFrame, routes: DataFrame) -> DataFrame:
    """Matched rows of singleton days: the treated row plus its nearest controls."""
    sdays = stored(routes.where(F.col("branch") == "singleton").select(*DAY))
    treated = rows.join(sdays, list(DAY), "left_semi").where(F.col("is_treated")).select(
        *DAY, "enrolid", "vax", "agegrp", "medication_use", "pscore",
        F.lit(1.0).alias("match_weight"), "plan_id")
    near = singleton_nearest(singleton_candidates(rows, routes)).select(
        *DAY, F.col("control_enrolid").alias("enrolid"), "vax", "agegrp", "medication_use",
        "pscore", F.col("_sw").alias("match_weight"), "plan_id")
    both = treated.unionByName(near)
    return both.select(*both.columns,
                       F.lit(C.SINGLETON_MATCHED_ID).cast("bigint").alias("matched_id"),
                       F.lit(0).alias("iteration"))


# ---------------------------------------------------------------------------
# Greedy days
# ---------------------------------------------------------------------------

def greedy_rows(rows: DataFrame, routes: DataFrame) -> DataFrame:
    """Rows of greedy days (within ``max_dates`` when set), with the day's ordinal."""
    g = routes.where((F.col("branch") == "greedy")
                     & (F.col("_max_dates").isNull() | (F.col("iteration") <= F.col("_max_dates"))))
    return rows.join(stored(g.select(*DAY, "iteration")), list(DAY), "inner")


def caliper_widths(grows: DataFrame, routes: DataFrame) -> DataFrame:
    """Per greedy day: kept rows per arm and the caliper width (null when undefined)."""
    kept = grows.where(C.in_support("pscore"))
    stats = kept.groupBy(*DAY).agg(
        F.count_if("is_treated").cast("bigint").alias("n_treated"),
        F.count_if("is_control").cast("bigint").alias("n_control"),
        F.var_samp(F.when(F.col("is_treated"), F.col("pscore"))).alias("_vt"),
        F.var_samp(F.when(F.col("is_control"), F.col("pscore"))).alias("_vc"),
        F.first("_caliper", ignorenulls=True).alias("_caliper"))
    days = grows.select(*DAY).distinct()
    out = days.join(stats, list(DAY), "left")
    zero = F.lit(0).cast("bigint")
    ok = (F.col("n_treated") >= 2) & (F.col("n_control") >= 2)
    width = F.when(ok, F.col("_caliper") * F.sqrt((F.col("_vt") + F.col("_vc")) / F.lit(2.0)))
    return out.select(*DAY, F.coalesce("n_treated", zero).alias("n_treated"),
                      F.coalesce("n_control", zero).alias("n_control"), width.alias("width"))


#: Columns of greedy pairs: the day, both subjects, the choice and what both rows carry on.
PAIR_SCHEMA = T.StructType([
    T.StructField("study", T.StringType()),
    T.StructField("yr", T.IntegerType()),
    T.StructField("index_day", T.DateType()),
    T.StructField("treated_enrolid", T.LongType()),
    T.StructField("control_enrolid", T.LongType()),
    T.StructField("match_round", T.IntegerType()),
    T.StructField("abs_diff", T.DoubleType()),
    T.StructField("n_same_score", T.LongType()),
])
#: Rows of a stratum that one task matches on its own.
STRATUM_ROWS = 500_000


def greedy_pairs_local(t_score: np.ndarray, t_order: Sequence[str], c_score: np.ndarray,
                       c_id: np.ndarray, width: float, k: int) -> list[tuple[int, int, int, float, int]]:
    """Greedy nearest-neighbour matching without replacement inside one stratum.

    Returns (treated index, control index, round, |difference|, free controls of
    that score).  In each of ``k`` rounds every treated row, in ``t_order`` order,
    takes the unused control with the smallest |difference| (ties: smaller id) if
    it is at most ``width``.
    """
    free = FreeControls(c_score, c_id)
    ranked = sorted(range(len(t_score)), key=lambda i: t_order[i])
    scores = t_score.tolist()
    out = []
    for number in range(1, k + 1):
        for t in ranked:
            diff, _, group = min(free.below(scores[t]), free.above(scores[t]))
            if diff <= width and group is not None:
                control, left = free.take(group)
                out.append((t, control, number, diff, left))
    return out


def _greedy_group(pdf: pd.DataFrame) -> pd.DataFrame | None:
    treated = pdf[pdf["is_treated"]]
    controls = pdf[pdf["is_control"]]
    if treated.empty or controls.empty:
        return None
    t_id, c_id = treated["enrolid"].to_numpy(), controls["enrolid"].to_numpy()
    first = pdf.iloc[0]
    pairs = greedy_pairs_local(treated["pscore"].to_numpy(), treated["_order"].tolist(),
                               controls["pscore"].to_numpy(), c_id, float(first["width"]), int(first["_k"]))
    return pd.DataFrame([(first["study"], first["yr"], first["index_day"], t_id[t], c_id[c], *rest)
                         for t, c, *rest in pairs], columns=PAIR_SCHEMA.names)


def greedy_match(grows: DataFrame, widths: DataFrame, stratum_rows: int = STRATUM_ROWS) -> DataFrame:
    """All greedy pairs: one row of ``PAIR_SCHEMA`` per control taken.

    Strata of more than ``stratum_rows`` rows are matched in ranges of about that
    size, side by side.
    """
    kept = grows.where(C.in_support("pscore") & F.col("keys_ok")).join(
        widths.where(F.col("width").isNotNull()).select(*DAY, "width"), list(DAY))
    kept = stored(kept.select(*DAY, F.sha2(F.to_json("skey"), 256).alias("stratum"), "enrolid", "is_treated",
                              "is_control", "pscore", "width", "_k", "_order"), "greedy-rows")
    stratum = [*DAY, "stratum"]
    large = stored(kept.groupBy(*stratum).agg(F.count(F.lit(1)).alias("n"))
                   .where(F.col("n") > stratum_rows), "large-strata")
    small = kept.join(large, stratum, "left_anti")
    pairs = map_sorted_groups(small, stratum, _greedy_group, PAIR_SCHEMA)
    if not large.isEmpty():
        wide = match_in_ranges(kept.join(large, stratum), stratum, stratum_rows)
        pairs = pairs.unionByName(wide.select(*PAIR_SCHEMA.names))
    return stored(pairs, "greedy-pairs")


def greedy_sets(pairs: DataFrame, grows: DataFrame) -> DataFrame:
    """Matched rows of greedy days: treated weight 1, each of m controls 1/m.

    A set's number is the id of its treated subject.
    """
    sizes = pairs.groupBy(*DAY, "treated_enrolid").agg(F.count(F.lit(1)).alias("_m"))
    treated = sizes.select(*DAY, F.col("treated_enrolid").alias("enrolid"),
                           F.lit(1.0).alias("match_weight"), F.col("treated_enrolid").alias("matched_id"))
    controls = pairs.join(sizes, [*DAY, "treated_enrolid"]).select(
        *DAY, F.col("control_enrolid").alias("enrolid"), (F.lit(1.0) / F.col("_m")).alias("match_weight"),
        F.col("treated_enrolid").alias("matched_id"))
    details = grows.select(*DAY, "enrolid", "vax", "agegrp", "medication_use", "pscore", "iteration", "plan_id")
    return treated.unionByName(controls).join(details, [*DAY, "enrolid"])


def matched_cohort(rows: DataFrame) -> DataFrame:
    """The stacked matched cohort (singleton and greedy sets) of prepared rows."""
    routes = day_routes(rows)
    single = singleton_sets(rows, routes)
    grows = greedy_rows(rows, routes)
    widths = caliper_widths(grows, routes)
    pairs = greedy_match(grows, widths)
    greedy = greedy_sets(pairs, grows)
    out = single.unionByName(greedy, allowMissingColumns=True)
    return out.select(*MATCH_COLUMNS, "plan_id")


def unmatched_treated(grows: DataFrame, widths: DataFrame, pairs: DataFrame) -> DataFrame:
    """Treated rows of greedy days without a pair, with the first reason that applies."""
    treated = grows.where(F.col("is_treated"))
    matched = pairs.select(*DAY, F.col("treated_enrolid").alias("enrolid")).distinct()
    left = treated.join(matched, [*DAY, "enrolid"], "left_anti").join(
        stored(widths.select(*DAY, "width")), list(DAY), "left")
    reason = (F.when(F.col("pscore").isNull(), F.lit("no_score"))
              .when(~C.in_support("pscore"), F.lit("trimmed"))
              .when(F.col("width").isNull(), F.lit("no_width"))
              .otherwise(F.lit("no_control")))
    return left.select(*DAY, "enrolid", reason.alias("reason"))


# ---------------------------------------------------------------------------
# Summaries of a matched cohort
# ---------------------------------------------------------------------------

def set_sizes(matched: DataFrame, control_value: str = C.CONTROL) -> DataFrame:
    """How many sets per day have 0, 1, 2, ... controls.

    On singleton days the lone treated row and all controls of the day form
    one set.
    """
    is_ctrl = F.col("vax") == F.lit(control_value)
    per_set = matched.groupBy(*DAY, "matched_id", "iteration").agg(
        F.count_if(is_ctrl).cast("int").alias("n_controls"),
        F.count_if(~is_ctrl).alias("_nt"))
    per_set = per_set.where(F.col("_nt") > 0)
    return per_set.groupBy(*DAY, "iteration", "n_controls").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_sets"))


def control_reuse(matched: DataFrame, control_value: str = C.CONTROL) -> DataFrame:
    ctrl = matched.where(F.col("vax") == F.lit(control_value))
    return (ctrl.groupBy("study", "yr", "enrolid").agg(
        F.count_distinct("index_day").cast("bigint").alias("n_days"),
        F.min("index_day").alias("first_day"), F.max("index_day").alias("last_day"),
        F.sum("match_weight").alias("total_weight"))
        .where(F.col("n_days") >= 2))


def matched_summary(matched: DataFrame, treated_value: str = C.TREATED,
                    control_value: str = C.CONTROL) -> DataFrame:
    t = F.col("vax") == F.lit(treated_value)
    c = F.col("vax") == F.lit(control_value)
    return matched.groupBy("study", "yr").agg(
        F.count_distinct(F.when(F.col("iteration") == 0, F.col("index_day"))).cast("bigint")
        .alias("n_singleton_days"),
        F.count_distinct(F.when(F.col("iteration") > 0, F.col("index_day"))).cast("bigint")
        .alias("n_greedy_days"),
        F.count_if(t).cast("bigint").alias("n_treated"),
        F.count_if(c).cast("bigint").alias("n_controls"),
        F.coalesce(F.sum(F.when(t, F.col("match_weight"))), F.lit(0.0)).alias("treated_weight"),
        F.coalesce(F.sum(F.when(c, F.col("match_weight"))), F.lit(0.0)).alias("control_weight"))


#: Covariates compared before and after matching.
BALANCE_COVARIATES = ("sex", "race", "region", "cost_lvl", "comor", "conco_vax", "prev_use")


def covariate_balance(cohort: DataFrame, matched: DataFrame,
                      covariates: Sequence[str] = BALANCE_COVARIATES) -> DataFrame:
    """Level shares of treated and controls before and (weighted) after matching."""
    arm = C.arm_value("vax")
    before = cohort.where(arm.isin(C.TREATED, C.CONTROL)).select(
        "study", "yr", arm.alias("_arm"), F.lit(1.0).alias("_w"), *covariates)
    after = matched.select("study", "yr", "enrolid", F.col("vax").alias("_arm"),
                           F.col("match_weight").alias("_w")).join(
        cohort.select("study", "yr", "enrolid", *covariates), ["study", "yr", "enrolid"], "inner")

    def shares(df: DataFrame, tag: str) -> DataFrame:
        stacked = df.select("study", "yr", "_arm", "_w", F.explode(F.array(*[
            F.struct(F.lit(c).alias("covariate"), F.col(c).cast("string").alias("level"))
            for c in covariates])).alias("_cv")).select(
            "study", "yr", "_arm", "_w", "_cv.covariate", "_cv.level")
        lvl = stacked.groupBy("study", "yr", "covariate", "level").agg(
            F.sum(F.when(F.col("_arm") == C.TREATED, F.col("_w"))).alias(f"_t_{tag}"),
            F.sum(F.when(F.col("_arm") == C.CONTROL, F.col("_w"))).alias(f"_c_{tag}"))
        tot = df.groupBy("study", "yr").agg(
            F.sum(F.when(F.col("_arm") == C.TREATED, F.col("_w"))).alias(f"_tt_{tag}"),
            F.sum(F.when(F.col("_arm") == C.CONTROL, F.col("_w"))).alias(f"_ct_{tag}"))
        return lvl, tot

    lb, tb = shares(before, "b")
    la, ta = shares(after, "a")
    keys = ["study", "yr", "covariate", "level"]
    levels = lb.join(la, [lb[k].eqNullSafe(la[k]) for k in keys], "full").select(
        *[F.coalesce(lb[k], la[k]).alias(k) for k in keys],
        "_t_b", "_c_b", "_t_a", "_c_a")
    out = levels.join(tb, ["study", "yr"], "left").join(ta, ["study", "yr"], "left")

    def share(num: str, den: str) -> Column:
        return F.when(F.col(den).isNull() | (F.col(den) == 0), F.lit(None).cast("double")) \
            .otherwise(F.coalesce(F.col(num), F.lit(0.0)) / F.col(den))

    return out.select(*keys,
                      share("_t_b", "_tt_b").alias("treated_share_before"),
                      share("_c_b", "_ct_b").alias("control_share_before"),
                      share("_t_a", "_tt_a").alias("treated_share_after"),
                      share("_c_a", "_ct_a").alias("control_share_after"))
