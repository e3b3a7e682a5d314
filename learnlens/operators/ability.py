"""Ability estimation (EAP on a 61-point grid), trajectories, stop rule and score reports.

A session's estimate comes from 61 summed log-factors, one column per grid point: a plain hash
aggregate with partial sums on the map side. A trajectory needs the sums after every
answer; they are computed behind the shuffle by session, which carries only item parameters (see
:mod:`learnlens.operators.replay`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlens.functions import irt
from learnlens.operators.answers import (COUNTING_COLUMNS, SESSION_KEYS, counted_answers, distinct_sessions,
                                         session_keys)
from learnlens.operators.replay import answer_steps

BASIC_SEM_THRESHOLD = 0.30
BALANCED_SEM_THRESHOLD = 0.28
MAX_ITEMS = 30
MIN_ITEMS = 5


def with_loglik(counted: DataFrame) -> DataFrame:
    """Add the 61 per-grid-point log-factor columns of each counted answer."""
    return counted.select("*", *irt.loglik_columns("a", "b", "c", "response"))


def estimate_ability(item_bank: DataFrame, test_sessions: DataFrame, answer_log: DataFrame,
                     sem_method: str = "prior_grid") -> DataFrame:
    """EAP theta and sem for every roster session; theta 0, sem 1 without answers."""
    # Keyed by answer_id for the dedup, then partial sums per session: no task
    # needs all answers of one session.
    counted = with_loglik(counted_answers(item_bank, test_sessions, answer_log, by_session=False))
    names = irt.loglik_names()
    sums = counted.groupBy(*SESSION_KEYS).agg(
        F.count(F.lit(1)).alias("n_answers"), *[F.expr(f"sum({n})").alias(n) for n in names])
    joined = session_keys(test_sessions).join(sums, SESSION_KEYS, "left").selectExpr(
        *SESSION_KEYS, "CAST(coalesce(n_answers, 0) AS BIGINT) AS n_answers",
        *[f"coalesce({c}, 0D) AS {c}" for c in names])
    return irt.with_eap(joined, names, "n_answers", SESSION_KEYS + ["n_answers"], sem_method)


def ability_trajectory(item_bank: DataFrame, test_sessions: DataFrame, answer_log: DataFrame,
                       sem_method: str = "prior_grid") -> DataFrame:
    """Ability after every counted answer, in answer_id order within each session."""
    items = item_bank.select("item_id", "a", "b", "c")
    counted = answer_log.select(*COUNTING_COLUMNS).join(session_keys(test_sessions), SESSION_KEYS, "left_semi").join(items, "item_id")
    return answer_steps(counted, sem_method=sem_method).select(
        "answer_id", *SESSION_KEYS, "item_id", F.col("n").alias("step"), "theta", "sem")


def stop_decision(ability: DataFrame, threshold: float = BASIC_SEM_THRESHOLD) -> DataFrame:
    """Stop flag and reason from (n_answers, sem) of an ability table."""
    reason = irt.stop_reason(F.col("n_answers"), F.col("sem"), threshold, MAX_ITEMS, MIN_ITEMS)
    return ability.select(*SESSION_KEYS, "n_answers", "sem",
                          (reason != "").alias("stop_test"), reason.alias("stop_reason"))


def final_scores(item_bank: DataFrame, test_sessions: DataFrame, answer_log: DataFrame,
                 sem_method: str = "prior_grid",
                 threshold: float = BASIC_SEM_THRESHOLD) -> DataFrame:
    """Score report for every roster session, answered or not.

    One pass over the trajectory gives both the final estimate (the last step)
    and whether the precision rule fired at any step.
    """
    traj = ability_trajectory(item_bank, test_sessions, answer_log, sem_method)
    precise = (F.col("step") >= MIN_ITEMS) & (F.col("sem") <= F.lit(threshold))
    last = traj.groupBy(*SESSION_KEYS).agg(
        F.max("step").alias("items_administered"),
        F.max_by(F.struct("theta", "sem"), "step").alias("_last"),
        F.max(precise).alias("_precise"))
    joined = session_keys(test_sessions).join(last, SESSION_KEYS, "left")
    n = F.coalesce(F.col("items_administered"), F.lit(0)).cast("long")
    theta = F.coalesce(F.col("_last.theta"), F.lit(0.0))
    sem = F.coalesce(F.col("_last.sem"), F.lit(1.0))
    reason = (F.when(n >= MAX_ITEMS, F.lit("max_items_reached"))
              .when(F.coalesce(F.col("_precise"), F.lit(False)), F.lit("precision_target_met"))
              .otherwise(F.lit("")))
    return joined.select(*SESSION_KEYS, theta.alias("ability_estimate"), sem.alias("sem"),
                         *irt.score_columns(theta), n.alias("items_administered"),
                         reason.alias("stopped_reason"))


def score_band_distribution(scores: DataFrame) -> DataFrame:
    """Sessions per assessment and performance band, with share and mean score."""
    per = scores.groupBy("assessment_id", "performance_band").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.avg("scaled_score").alias("mean_scaled_score"))
    total = F.sum("n_sessions").over(Window.partitionBy("assessment_id"))
    return per.select("assessment_id", "performance_band", "n_sessions",
                      (F.col("n_sessions") / total).alias("share"), "mean_scaled_score")


def scale_scores(item_bank: DataFrame) -> DataFrame:
    """Item difficulties reported on the 200-800 scale."""
    return item_bank.select("item_id", F.col("b").alias("theta"),
                            *irt.score_columns(F.col("b")))


__all__ = ["estimate_ability", "ability_trajectory", "stop_decision", "final_scores",
           "score_band_distribution", "scale_scores", "with_loglik", "distinct_sessions"]
