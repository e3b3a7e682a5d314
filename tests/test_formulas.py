"""Hand-sized cases for the IRT formulas, score scale, stop rule and number formatting."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from learnlens.functions import irt
from learnlens.operators import ability as ab
from learnlens.operators.ability import stop_decision

ITEMS = "item_id string, competency_id string, sub_competency string, difficulty_band string, " \
        "bloom_level string, item_type string, exposure_cap int, a double, b double, c double, " \
        "calibrated boolean, response_count bigint, pool_pos bigint"
SESSIONS = "session_id string, student_id string, assessment_id string, competency_id string, " \
           "started_at timestamp"
ANSWERS = "answer_id bigint, student_id string, assessment_id string, item_id string, " \
          "response int, seq int, competency_id string, event_time timestamp"
T0 = dt.datetime(2026, 9, 1)


def _bank(spark):
    rows = [("I1", "C", None, "Easy", "Apply", "MCQ", 500, 1.0, -1.0, 0.25, True, 0, 0),
            ("I2", "C", None, "Medium", "Apply", "MCQ", 300, 1.2, 0.0, 0.25, True, 0, 1),
            ("I3", "C", None, "Hard", "Apply", "Coding", 200, 1.5, 1.0, 0.0, True, 0, 2)]
    return spark.createDataFrame(rows, ITEMS)


def _session(spark):
    return spark.createDataFrame([("s::A", "s", "A", "C", T0)], SESSIONS)


def _answers(spark, rows):
    return spark.createDataFrame(
        [(i + 1, "s", "A", item, resp, i + 1, "C", T0) for i, (item, resp) in enumerate(rows)],
        ANSWERS)


def test_eap_example_prior_grid_and_posterior(spark):
    answers = _answers(spark, [("I1", 1), ("I2", 1), ("I3", 0)])
    prior = ab.estimate_ability(_bank(spark), _session(spark), answers).first()
    post = ab.estimate_ability(_bank(spark), _session(spark), answers, "posterior").first()
    assert (prior["theta"], prior["sem"]) == (0.1479, 0.4042)
    assert (post["theta"], post["sem"]) == (0.1479, 0.7068)


def test_eap_single_answer_and_no_answers(spark):
    one = ab.estimate_ability(_bank(spark), _session(spark), _answers(spark, [("I1", 1)]),
                              "posterior").first()
    assert (one["theta"], one["sem"]) == (0.1957, 0.9166)
    none = ab.estimate_ability(_bank(spark), _session(spark), _answers(spark, [])).first()
    assert (none["n_answers"], none["theta"], none["sem"]) == (0, 0.0, 1.0)


def test_responses_other_than_one_are_wrong(spark):
    # 0, 2, -1 and null all count as a wrong answer
    answers = _answers(spark, [("I1", 0), ("I2", 2), ("I3", None), ("I1", -1)])
    zeros = _answers(spark, [("I1", 0), ("I2", 0), ("I3", 0), ("I1", 0)])
    a = ab.estimate_ability(_bank(spark), _session(spark), answers).first()
    b = ab.estimate_ability(_bank(spark), _session(spark), zeros).first()
    assert (a["theta"], a["sem"]) == (b["theta"], b["sem"])


def test_long_sessions_do_not_underflow(spark):
    rows = [("I3", 1)] * 3000
    est = ab.estimate_ability(_bank(spark), _session(spark), _answers(spark, rows)).first()
    assert est["theta"] > 2.5


def test_trajectory_last_step_equals_estimate(spark):
    answers = _answers(spark, [("I1", 1), ("I2", 0), ("I3", 1), ("I2", 1)])
    traj = ab.ability_trajectory(_bank(spark), _session(spark), answers)
    last = traj.orderBy(F.col("step").desc()).first()
    est = ab.estimate_ability(_bank(spark), _session(spark), answers).first()
    assert (last["step"], last["theta"], last["sem"]) == (4, est["theta"], est["sem"])


def test_item_information_example(spark):
    df = spark.createDataFrame([(-2.0,), (0.0,)], "t double").select(
        irt.information("t", F.lit(1.439), F.lit(-1.475), F.lit(0.25)).alias("i"))
    got = [round(r[0], 6) for r in df.collect()]
    assert got == [0.400801, 0.114327]


@pytest.mark.parametrize("theta,score,pct,band", [(-2.0, 300, 2.3, "Beginner"),
                                                  (0.125, 512, 55.0, "Good"),
                                                  (1.01, 601, 84.4, "Excellent"),
                                                  (0.005, 500, 50.2, "Good"),
                                                  (-9.0, 200, 0.0, "Beginner")])
def test_score_scale(spark, theta, score, pct, band):
    row = spark.createDataFrame([(theta,)], "t double").select(*irt.score_columns("t")).first()
    assert (row["scaled_score"], row["percentile"], row["performance_band"]) == (score, pct, band)


@pytest.mark.parametrize("n,sem,stop,reason", [(4, 0.1, False, ""),
                                               (5, 0.30, True, "precision_target_met"),
                                               (30, 0.1, True, "max_items_reached"),
                                               (29, 0.31, False, "")])
def test_stop_rule_boundaries(spark, n, sem, stop, reason):
    df = spark.createDataFrame([("s", "A", n, sem)],
                               "student_id string, assessment_id string, n_answers long, sem double")
    row = stop_decision(df).first()
    assert (row["stop_test"], row["stop_reason"]) == (stop, reason)
