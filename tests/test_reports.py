"""Reports whose values reference SQL doesn't state."""

from __future__ import annotations

import math
import os
import statistics
import tempfile

from learnlens.operators.profiling import FEATURES
from learnlens.operators.proctoring import shared_faces
from learnlens.plans import learners
from learnlens.sources.tables import read_table


def test_density_equals_a_direct_sum(spark, small_dir):
    rows = [r.asDict() for r in learners.clean_learner_table(spark, small_dir).collect()]
    got = {(r["feature"], r["final_completion_status"], r["j"]): r for r in learners.feature_density(spark, small_dir).collect()}
    assert len(got) == len(FEATURES) * 2 * 200
    for feature in FEATURES:
        for label in (0, 1):
            values = [float(r[feature]) for r in rows if r["final_completion_status"] == label]
            h = statistics.stdev(values) * len(values) ** -0.2
            for j in (0, 77, 199):
                x = min(values) + j * (max(values) - min(values)) / 199
                direct = sum(math.exp(-((x - v) / h) ** 2 / 2) for v in values) / (math.sqrt(2 * math.pi) * h * len(values))
                r = got[feature, label, j]
                assert r["n"] == len(values) and math.isclose(r["x"], x) and math.isclose(r["density"], direct, rel_tol=1e-9)


def test_interventions_come_from_one_saved_linear_model(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="interventions-")
    report = sorted(map(tuple, learners.run_intervention_report(spark, odd_dir, out).collect()))
    saved = {f: os.path.getmtime(os.path.join(d, f)) for d, _, files in os.walk(f"{out}/model") for f in files}
    again = sorted(map(tuple, learners.run_intervention_report(spark, odd_dir, out).collect()))
    assert again == report and saved == {f: os.path.getmtime(os.path.join(d, f)) for d, _, files in os.walk(f"{out}/model") for f in files}
    raw = {r["student_id"]: r for r in read_table(spark, odd_dir, "learner_records").collect()}
    assert [r[0] for r in report] == sorted(raw)
    terms = {r["term"]: r["coefficient"] for r in learners.logistic_regression(spark, odd_dir).collect()}
    scaled = {r["student_id"]: r for r in learners.standardize(spark, odd_dir).collect()}
    for student, _, p, tier, priority, low_attendance, low_score in report:
        r = raw[student]
        assert (p is None) == any(r[f] is None for f in FEATURES)
        assert tier == (None if p is None else "High Risk" if p < 0.4 else "Moderate Risk" if p <= 0.55 else "Low Risk")
        below = lambda value, bound: value is not None and value < bound
        assert low_attendance == below(r["attendance_percentage"], 70) and low_score == below(r["assessment_score"], 50)
        if student in scaled:
            z = terms["intercept"] + sum(terms[f] * scaled[student][f] for f in FEATURES)
            assert math.isclose(math.log(p / (1 - p)), z, rel_tol=1e-6, abs_tol=1e-9)
    high = sorted((r[2], r[0], r[4]) for r in report if r[3] == "High Risk")
    assert [r[2] for r in high] == list(range(1, len(high) + 1)) and all(r[4] is None for r in report if r[3] != "High Risk")


def test_shared_faces_are_found_near_the_threshold(spark):
    """Embeddings are made up: 400 pairs with a cosine just above the threshold among unrelated ones."""
    import numpy as np

    pick = np.random.default_rng(2)
    base = pick.normal(size=(400, 128))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    other = pick.normal(size=base.shape)
    other -= (other * base).sum(axis=1, keepdims=True) * base
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    near = 0.86 * base + math.sqrt(1 - 0.86 ** 2) * other
    rows = [(i, f"s{i}", "registration", e.tolist()) for i, e in enumerate(np.concatenate([base, near]))]
    rows += [(900, "x", "registration", None), (901, "x", "registration", [float("nan")] * 128), (902, "y", "registration", [0.0] * 128),
             (903, "s0", "registration", base[0].tolist()), (904, "z", "live_capture", base[0].tolist())]
    found = {(r[0], r[1]): r[4] for r in shared_faces(spark.createDataFrame(rows, "capture_id long, student_id string, source string, embedding array<double>")).collect()}
    wanted = {(i, i + 400) for i in range(400)} | {(400, 903)}
    assert set(found) <= wanted and len(found) >= 0.98 * len(wanted) and set(found.values()) == {0.86}


def test_embeddings_are_moved_only_for_faces_with_like_signs(spark):
    faces = spark.createDataFrame([(i, f"s{i}", "registration", [1.0, float(i)]) for i in range(4)],
                                  "capture_id long, student_id string, source string, embedding array<double>")
    plan = shared_faces(faces)._jdf.queryExecution().optimizedPlan().toString()
    assert "bit_count" in plan  # of the signs in which two faces differ
